"""Linking records that stand for one film or one person.

Films live in two sources whose keys are not always spelt alike, and some people were
imported as several nodes.  The plans here find what belongs together, so that the other
questions can be asked of linked or merged tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.keys import repaired_key
from ..operators.pairing import spread
from ..settings import stored
from ..sources.snapshot_load import split_credits
from ..sources.tables import PERSONS_SCHEMA, Graph, conform

LINKED = ("vote_average", "revenue", "budget", "popularity")


def link_films_to_metadata(movies: DataFrame, meta: DataFrame,
                           carried: Sequence[str] = LINKED) -> DataFrame:
    """Every film node with its metadata rows, found by the first rule that finds any.

    'exact' compares keys as stored, 'repaired' without blanks, case and a missing
    prefix.  'title' compares title and date, with metadata rows that the other rules
    leave over.  Each rule works on the nodes that earlier ones left.  A node without
    metadata stays, with method 'none'.  Repeated metadata rows are repeated links.
    ``carried`` are the metadata columns that links take along.
    """
    films = movies.select("node_id", "imdb_id", repaired_key("imdb_id").alias("repaired"),
                          "title", F.col("released").alias("date"))
    rows = meta.select(F.col("imdb_id").alias("metadata_key"), "imdb_id",
                       repaired_key("imdb_id").alias("repaired"), "title",
                       F.col("release_date").alias("date"), *carried)

    def linked(nodes: DataFrame, found: DataFrame, on: list[str], method: str) -> DataFrame:
        return nodes.select("node_id", *on).join(found.select(*on, "metadata_key", *carried), on).select(
            "node_id", F.lit(method).alias("method"), "metadata_key", *carried)

    unmatched = stored(films.join(rows.select("imdb_id"), "imdb_id", "left_anti"), "films_left")
    left = stored(unmatched.join(rows.select("repaired"), "repaired", "left_anti"), "films_left")
    spare = stored(rows.join(films.select("imdb_id"), "imdb_id", "left_anti")
                   .join(unmatched.select("repaired"), "repaired", "left_anti"), "metadata_left")
    by_title = ["title", "date"]
    none = left.join(spare.select(*by_title), by_title, "left_anti").select(
        "node_id", F.lit("none").alias("method"),
        *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("metadata_key", *carried)])
    return (linked(films, rows, ["imdb_id"], "exact")
            .unionByName(linked(unmatched, rows, ["repaired"], "repaired"))
            .unionByName(linked(left, spare, by_title, "title")).unionByName(none))


def _first_known(column: str) -> Column:
    """The value of the smallest node that has one."""
    return F.min(F.when(F.col(column).isNotNull(), F.struct("node_id", column)))[column]


def merged_persons(persons: DataFrame) -> DataFrame:
    """One row per person: nodes equal in name and (known) person_id are one.

    The smallest node stays, with the labels of all.  Columns are those of persons, so
    the result can take its place.
    """
    alone = F.when(F.col("person_id").isNull(), F.col("node_id"))
    same = ["person_id", "name", "alone"]
    return conform(spread(persons.withColumn("alone", alone), persons.count(), *same).groupBy(*same).agg(
        F.min("node_id").alias("node_id"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("labels")))).alias("labels"),
        _first_known("birthday").alias("birthday"), _first_known("biography").alias("biography")),
        PERSONS_SCHEMA)


def merged_credits(g: Graph, people: DataFrame) -> DataFrame:
    """The distinct credits between known nodes, moved to the nodes of ``people``
    (:func:`merged_persons`); edges counts the rows that each stands for."""
    known = g.persons.where(F.col("person_id").isNotNull())
    gone = known.join(people.select("node_id"), "node_id", "left_anti")
    stays = people.select("person_id", F.col("name").alias("_name"), F.col("node_id").alias("_stays"))
    moved = stored(gone.join(stays, (gone["person_id"] == stays["person_id"])
                             & gone["name"].eqNullSafe(stays["_name"]))
                   .select(F.col("node_id").alias("person_node"), "_stays"), "moved_nodes")
    kept, _ = split_credits(g)
    settled = (kept.join(moved, "person_node", "left")
               .withColumn("person_node", F.coalesce("_stays", "person_node")))
    return (spread(settled, g.credits.count(), "person_node", "movie_node")
            .groupBy("person_node", "movie_node", "rel_type", "role")
            .agg(F.count(F.lit(1)).alias("edges")))


#: A film key without blanks and case, and with its prefix; null if nothing is left.
_REPAIRED_SQL = """
CASE WHEN regexp_full_match(trim({0}, ' '), '[0-9]+') THEN 'tt' || trim({0}, ' ')
     ELSE nullif(translate(trim({0}, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz'), '') END
"""

#: Links of film nodes (m) and numbered metadata rows (d), for use after WITH.
LINKS_SQL = f"""
m AS (SELECT *, {_REPAIRED_SQL.format('imdb_id')} AS k FROM movies),
d AS (SELECT *, row_number() OVER () AS id, {_REPAIRED_SQL.format('imdb_id')} AS k
      FROM movie_metadata),
exact AS (SELECT m.node_id, 'exact' AS method, d.id FROM m JOIN d ON m.imdb_id = d.imdb_id),
repaired AS (SELECT m.node_id, 'repaired' AS method, d.id FROM m JOIN d ON m.k = d.k
             WHERE m.node_id NOT IN (SELECT node_id FROM exact)),
keyed AS (SELECT * FROM exact UNION ALL SELECT * FROM repaired),
titled AS (SELECT m.node_id, 'title' AS method, d.id FROM m JOIN d
           ON m.title = d.title AND m.released = d.release_date
           WHERE m.node_id NOT IN (SELECT node_id FROM keyed)
             AND d.id NOT IN (SELECT id FROM keyed)),
links AS (SELECT * FROM keyed UNION ALL SELECT * FROM titled)
"""

LINK_FILMS_TO_METADATA_SQL = f"""
WITH {LINKS_SQL}
SELECT m.node_id, coalesce(l.method, 'none') AS method, d.imdb_id AS metadata_key,
       d.vote_average, d.revenue, d.budget, d.popularity
FROM m LEFT JOIN links l ON l.node_id = m.node_id LEFT JOIN d ON d.id = l.id
"""

MERGE_PERSON_NODES_SQL = """
WITH p AS (SELECT node_id, CASE WHEN person_id IS NULL THEN node_id ELSE
           min(node_id) OVER (PARTITION BY person_id, name) END AS stays FROM persons)
SELECT p.stays AS person_node, c.movie_node, c.rel_type, c.role, count(*) AS edges
FROM credits c JOIN p ON p.node_id = c.person_node
JOIN movies m ON m.node_id = c.movie_node
GROUP BY ALL
"""
