"""Leaderboards: people ranked by summed or averaged measures of their films.

Groups are (person_id, name) as stored, nulls being group values, so nodes
of one person imported twice merge while namesakes with different ids stay
apart.  Sums are exact (decimal) and ties break on id, then name, so every
leaderboard is one deterministic total order.  A top-k plan compiles to a
partial aggregate, a final aggregate and ``TakeOrderedAndProject``; the full
ranked tables use the distributed ``rank_all``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonout import json_ranked_array
from ..operators.matches import ACTOR, DIRECTOR
from ..operators.totals import person_totals, total_mean, total_sum
from ..operators.ranking import asc, desc, rank_all, top_k, top_k_per_group
from ..sources.tables import Graph
from .sqlparts import ACTOR_CREDITS, DIRECTOR_CREDITS


def actor_popularity(g: Graph, meta: DataFrame) -> DataFrame:
    """Every actor group: actor_id, name, popularity (sum), count_movies."""
    t = person_totals(g, meta, ACTOR, [F.col("person_id").alias("actor_id"), "name"])
    return t.select("actor_id", "name", total_sum("popularity").alias("popularity"),
                    F.col("m_rows").cast("bigint").alias("count_movies"))


def popularity_order():
    return [desc("popularity"), asc("actor_id"), asc("name")]


def top_actors_by_popularity(g: Graph, meta: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` actor groups with the largest summed film popularity."""
    return top_k(actor_popularity(g, meta).drop("count_movies"),
                 popularity_order(), k)


def top_actors_json(g: Graph, meta: DataFrame, k: int = 10) -> DataFrame:
    """The popularity top ten as one JSON array in rank order."""
    return json_ranked_array(top_actors_by_popularity(g, meta, k), "rank",
                             ["actor_id", "name", "popularity"])


def actor_popularity_table(g: Graph, meta: DataFrame) -> DataFrame:
    """Every actor group ranked by summed popularity (distinct ranks)."""
    return rank_all(actor_popularity(g, meta), popularity_order())


def top_directors_by_popularity(g: Graph, meta: DataFrame, k: int = 10) -> DataFrame:
    t = person_totals(g, meta, DIRECTOR,
                      [F.col("person_id").alias("director_id"), "name"])
    groups = t.select("director_id", "name",
                      total_sum("popularity").alias("popularity"))
    return top_k(groups, [desc("popularity"), asc("director_id"), asc("name")], k)


def top_actors_by_revenue(g: Graph, meta: DataFrame, k: int = 10) -> DataFrame:
    t = person_totals(g, meta, ACTOR, [F.col("person_id").alias("actor_id"), "name"])
    groups = t.select("actor_id", "name",
                      total_sum("revenue", "bigint").alias("revenue"),
                      F.col("m_rows").cast("bigint").alias("count_movies"))
    return top_k(groups, [desc("revenue"), asc("actor_id"), asc("name")], k)


def director_profit_leaderboard(g: Graph, meta: DataFrame, k: int = 10) -> DataFrame:
    """Directors by mean per-film profit over rows with both measures known."""
    t = person_totals(g, meta, DIRECTOR,
                      [F.col("person_id").alias("director_id"), "name"])
    groups = (t.where(F.col("n_profit") > 0)
              .select("director_id", "name", total_mean("profit").alias("profit"),
                      F.col("n_profit").cast("bigint").alias("count_movies")))
    return top_k(groups, [desc("profit"), desc("count_movies"),
                          asc("director_id"), asc("name")], k)


def decade_top_actors(g: Graph, meta: DataFrame, k: int = 3) -> DataFrame:
    """Per release decade, the ``k`` actors with the largest summed popularity."""
    decade = F.when(F.col("released").isNotNull(),
                    (F.floor(F.year("released") / 10) * 10).cast("int")).alias("decade")
    t = person_totals(g, meta, ACTOR, [F.col("person_id").alias("actor_id"), "name"],
                      film_keys=[decade])
    groups = (t.where(F.col("decade").isNotNull())
              .select("decade", "actor_id", "name",
                      total_sum("popularity").alias("popularity")))
    ranked = top_k_per_group(groups, ["decade"], popularity_order(), k)
    return ranked.select("decade", "rank", "actor_id", "name", "popularity")


def _leaderboard_sql(credits: str, id_name: str, measure_sql: str, order: str,
                     k: int, extra: str = "", where: str = "") -> str:
    return f"""
WITH c AS ({credits}),
j AS (SELECT c.person_id AS {id_name}, c.name, md.* EXCLUDE (imdb_id, title)
      FROM c JOIN movie_metadata md ON md.imdb_id = c.imdb_id {where}),
g AS (SELECT {id_name}, name, {measure_sql}{extra} FROM j GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS rank, *
FROM g ORDER BY {order} LIMIT {k}
"""


TOP_ACTORS_BY_POPULARITY_SQL = _leaderboard_sql(
    ACTOR_CREDITS, "actor_id", "sum(popularity)::DOUBLE AS popularity",
    "popularity DESC NULLS LAST, actor_id ASC NULLS FIRST, name ASC NULLS FIRST", 10)

TOP_DIRECTORS_BY_POPULARITY_SQL = _leaderboard_sql(
    DIRECTOR_CREDITS, "director_id", "sum(popularity)::DOUBLE AS popularity",
    "popularity DESC NULLS LAST, director_id ASC NULLS FIRST, name ASC NULLS FIRST", 10)

TOP_ACTORS_BY_REVENUE_SQL = _leaderboard_sql(
    ACTOR_CREDITS, "actor_id", "CAST(sum(revenue) AS BIGINT) AS revenue",
    "revenue DESC NULLS LAST, actor_id ASC NULLS FIRST, name ASC NULLS FIRST", 10,
    extra=", count(*) AS count_movies")

DIRECTOR_PROFIT_LEADERBOARD_SQL = _leaderboard_sql(
    DIRECTOR_CREDITS, "director_id",
    "sum(revenue - budget)::DOUBLE / count(*) AS profit",
    "profit DESC NULLS LAST, count_movies DESC, director_id ASC NULLS FIRST, "
    "name ASC NULLS FIRST", 10, extra=", count(*) AS count_movies",
    where="WHERE md.revenue IS NOT NULL AND md.budget IS NOT NULL")

ACTOR_POPULARITY_TABLE_SQL = f"""
WITH c AS ({ACTOR_CREDITS}),
g AS (SELECT c.person_id AS actor_id, c.name,
             sum(md.popularity)::DOUBLE AS popularity, count(*) AS count_movies
      FROM c JOIN movie_metadata md ON md.imdb_id = c.imdb_id GROUP BY ALL)
SELECT row_number() OVER (ORDER BY popularity DESC NULLS LAST,
       actor_id ASC NULLS FIRST, name ASC NULLS FIRST) AS rank, * FROM g
"""

DECADE_TOP_ACTORS_SQL = f"""
WITH c AS ({ACTOR_CREDITS}),
d AS (SELECT c.*, CAST(floor(year(m.released) / 10) * 10 AS INTEGER) AS decade
      FROM c JOIN movies m ON m.node_id = c.movie_node WHERE m.released IS NOT NULL),
g AS (SELECT decade, d.person_id AS actor_id, d.name,
             sum(md.popularity)::DOUBLE AS popularity
      FROM d JOIN movie_metadata md ON md.imdb_id = d.imdb_id GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY
        popularity DESC NULLS LAST, actor_id ASC NULLS FIRST,
        name ASC NULLS FIRST) AS INTEGER) AS rank FROM g)
SELECT decade, rank, actor_id, name, popularity FROM r WHERE rank <= 3
"""
