"""The actor leaderboard as it stood at the end of each month.

Instead of ranking a rebuilt table for every month, changes of a film's popularity are
passed on to its actors as differences.  Each actor's sum is then constant from one change
to the next.  Such a span of months is cut into blocks of 1, 2, 4, ... months that begin at
multiples of their length, at most two of each length.  Only the best of each block can be
among the best of a month in it, so the work grows with the changes, not with actors times months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.measures import fixed, scale_of, unscale
from ..operators.matches import ACTOR, labelled_persons, person_film_counts
from ..operators.ranking import top_k_per_group
from ..settings import stored
from ..sources.tables import Graph
from .feed import ACCEPTED_SQL, RECENCY, accepted_records
from .leaderboards import popularity_order
from .sqlparts import ACTOR_CREDITS

SCHEMA = ("month date, rank int, actor_id bigint, name string, popularity double, "
          "previous_rank int")
#: What an actor's place depends on: metadata rows, those with a popularity, and its sum.
SUMS = ("rows", "known", "total")


def _month_number(time: str):
    utc = F.to_utc_timestamp(time, F.current_timezone())
    return F.year(utc) * 12 + F.month(utc) - 1


def _film_changes(meta: DataFrame, last_of_month: DataFrame, first: int) -> DataFrame:
    """(imdb_id, at, rows, known, total): by how much a key's sums change in month ``at``.

    Months count from 0; the stored table's own sums belong to month 0.
    """
    value = fixed("popularity")
    stored_sums = meta.where(F.col("imdb_id").isNotNull()).groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count("popularity").alias("known"),
        F.coalesce(F.sum(value), F.lit(0)).cast("decimal(38,0)").alias("total"))
    # A change applies to all rows of its key, and adds one where there is none.
    old = stored_sums.select("imdb_id", *[F.col(c).alias(f"old_{c}") for c in SUMS])
    rows = F.coalesce("old_rows", F.lit(1))
    new = last_of_month.join(old, "imdb_id", "left").select(
        "imdb_id", (F.col("month") - first).alias("at"), *[f"old_{c}" for c in SUMS],
        rows.alias("rows"), F.when(F.col("popularity").isNull(), 0).otherwise(rows).alias("known"),
        F.coalesce(value * rows, F.lit(0)).cast("decimal(38,0)").alias("total"))
    by_month = Window.partitionBy("imdb_id").orderBy("at")
    changes = new.select("imdb_id", "at", *[
        (F.col(c) - F.coalesce(F.lag(c).over(by_month), f"old_{c}", F.lit(0))).alias(c)
        for c in SUMS])
    return stored_sums.withColumn("at", F.lit(0)).unionByName(changes)


def _blocks(months: int):
    """The (first, last) months of the blocks that make up the span from ``at`` to ``until``."""
    found = []
    for level in range(months.bit_length()):
        size = 1 << level
        start = F.floor((F.col("at") + size - 1) / size)
        end = F.floor(F.col("until") / size)
        for edge, block in ((start, start), (end, end - 1)):
            found.append(F.when((start < end) & (edge % 2 == 1), F.struct(
                (block * size).alias("first"), (block * size + size - 1).alias("last"))))
    return F.filter(F.array(*found), lambda b: b.isNotNull())


def monthly_top_actors(g: Graph, meta: DataFrame, feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most popular actors at the end of each month from the first to the last
    valid change in ``feed``, with their rank in the month before.

    A month's ranking is that of the metadata table with all changes up to the month's
    end merged in.  Without valid changes there are no rows.
    """
    last = F.max(F.struct(*RECENCY, "popularity"))["popularity"].alias("popularity")
    last_of_month = stored(
        accepted_records(feed).groupBy(F.col("key").alias("imdb_id"),
                                       _month_number("changed_at").alias("month"))
        .agg(last), "monthly_changes")
    first, final = last_of_month.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return meta.sparkSession.createDataFrame([], SCHEMA)
    months = final - first + 1
    films = (g.movies.select(F.col("node_id").alias("movie_node"), "imdb_id")
             .join(_film_changes(meta, last_of_month, first), "imdb_id"))
    per_node = (person_film_counts(g, ACTOR).join(films, "movie_node")
                .groupBy("person_node", "at").agg(*[F.sum(F.col(c) * F.col("k")).alias(c)
                                                    for c in SUMS]))
    actor = ["actor_id", "name"]
    changes = (per_node.join(labelled_persons(g, ACTOR[0]), "person_node")
               .groupBy(F.col("person_id").alias("actor_id"), "name", "at")
               .agg(*[F.sum(c).alias(c) for c in SUMS]))
    by_month = Window.partitionBy(*actor).orderBy("at")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    spans = changes.select(*actor, "at", F.lead("at", 1, months).over(by_month).alias("until"),
                           *[F.sum(c).over(so_far).alias(c) for c in SUMS])
    popularity = F.when(F.col("known") > 0, unscale(F.col("total"), scale_of("popularity")))
    blocks = (spans.where(F.col("rows") > 0)
              .select(*actor, popularity.alias("popularity"), F.explode(_blocks(months)).alias("b"))
              .select(*actor, "popularity", "b.*"))
    best = top_k_per_group(blocks, ["first", "last"], popularity_order(), k)
    per_month = best.select(*actor, "popularity", F.explode(F.sequence("first", "last")).alias("at"))
    top = top_k_per_group(per_month, ["at"], popularity_order(), k)
    before = F.when(F.lag("at").over(by_month) == F.col("at") - 1, F.lag("rank").over(by_month))
    start = F.make_date(F.lit(first // 12), F.lit(first % 12 + 1), F.lit(1))
    return top.select(F.add_months(start, F.col("at").cast("int")).alias("month"), "rank", *actor,
                      "popularity", before.alias("previous_rank"))


MONTHLY_TOP_ACTORS_SQL = f"""
WITH a AS ({ACCEPTED_SQL}),
months AS (SELECT unnest(generate_series(date_trunc('month', min(changed_at)),
             date_trunc('month', max(changed_at)), INTERVAL 1 MONTH)) AS month FROM a),
w AS (SELECT month, key, popularity FROM months JOIN a ON changed_at < month + INTERVAL 1 MONTH
      QUALIFY row_number() OVER (PARTITION BY month, key ORDER BY changed_at DESC,
        received_at DESC, file_name DESC, line_no DESC) = 1),
t AS (SELECT n.month, m.imdb_id,
             CASE WHEN w.key IS NULL THEN m.popularity ELSE w.popularity END AS popularity
      FROM movie_metadata m CROSS JOIN months n
      LEFT JOIN w ON w.key = m.imdb_id AND w.month = n.month
      UNION ALL SELECT month, key, popularity FROM w
      WHERE key NOT IN (SELECT imdb_id FROM movie_metadata WHERE imdb_id IS NOT NULL)),
f AS (SELECT month, imdb_id, sum(popularity) AS popularity FROM t GROUP BY ALL),
s AS (SELECT month, person_id AS actor_id, name, sum(popularity)::DOUBLE AS popularity
      FROM ({ACTOR_CREDITS}) c JOIN f ON f.imdb_id = c.imdb_id GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY popularity DESC NULLS LAST,
        actor_id ASC NULLS FIRST, name ASC NULLS FIRST) AS rank FROM s QUALIFY rank <= 10)
SELECT r.month::DATE AS month, r.rank::INTEGER AS rank, r.actor_id, r.name, r.popularity,
       p.rank::INTEGER AS previous_rank
FROM r LEFT JOIN r p ON p.month + INTERVAL 1 MONTH = r.month
  AND p.actor_id IS NOT DISTINCT FROM r.actor_id AND p.name IS NOT DISTINCT FROM r.name
"""
