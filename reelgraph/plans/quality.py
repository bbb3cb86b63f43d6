"""Data-quality reports over the graph export and the metadata table.

Each report surfaces rows that silently drop out of, or inflate, the
answers: films whose key matches no metadata, metadata that matches no film,
edges with a missing endpoint or a missing label, people imported as several
nodes, repeated credits and metadata keys, and malformed keys.  All are
grouped aggregates or anti/outer joins; none collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import IMDB_KEY, loose_key
from ..sources.tables import METADATA_SCHEMA, Graph

NUMERIC_METADATA = ("vote_average", "vote_count", "revenue", "budget", "popularity")


def duplicate_metadata_keys(meta: DataFrame) -> DataFrame:
    """Keys held by two or more metadata rows, and how many distinct versions."""
    cols = [f.name for f in METADATA_SCHEMA.fields]
    versions = (meta.where(F.col("imdb_id").isNotNull())
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows")))
    per_key = versions.groupBy("imdb_id").agg(
        F.sum("_rows").alias("row_count"), F.count(F.lit(1)).alias("versions"))
    return (per_key.where(F.col("row_count") >= 2)
            .select("imdb_id", F.col("row_count").cast("bigint"),
                    F.col("versions").cast("bigint"),
                    (F.col("versions") > 1).alias("conflicting")))


def films_missing_metadata(movies: DataFrame, meta: DataFrame) -> DataFrame:
    """Film nodes with a null key or a key no metadata row holds exactly.

    near_match flags a key that matches some metadata key once both are
    trimmed and lower-cased, i.e. a spelling variant that could be repaired.
    """
    keys = meta.where(F.col("imdb_id").isNotNull()).select("imdb_id").distinct()
    loose = (meta.where(F.col("imdb_id").isNotNull())
             .select(loose_key("imdb_id").alias("_loose")).distinct()
             .withColumn("_near", F.lit(True)))
    films = movies.select("node_id", "imdb_id")
    null_key = films.where(F.col("imdb_id").isNull()).select(
        "node_id", "imdb_id", F.lit("null_key").alias("reason"),
        F.lit(False).alias("near_match"))
    unmatched = (films.where(F.col("imdb_id").isNotNull())
                 .join(keys, "imdb_id", "left_anti")
                 .withColumn("_loose", loose_key("imdb_id"))
                 .join(loose, "_loose", "left")
                 .select("node_id", "imdb_id", F.lit("no_match").alias("reason"),
                         F.coalesce("_near", F.lit(False)).alias("near_match")))
    return null_key.unionByName(unmatched)


def orphan_metadata(movies: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct metadata keys that no film node holds, with their row counts."""
    film_keys = movies.where(F.col("imdb_id").isNotNull()).select("imdb_id").distinct()
    return (meta.where(F.col("imdb_id").isNotNull())
            .join(film_keys, "imdb_id", "left_anti")
            .groupBy("imdb_id").agg(F.count(F.lit(1)).alias("rows")))


def _node_flags(g: Graph) -> tuple[DataFrame, DataFrame]:
    persons = g.persons.select(F.col("node_id").alias("person_node"),
                               F.lit(True).alias("_has_person"))
    movies = g.movies.select(F.col("node_id").alias("movie_node"),
                             F.lit(True).alias("_has_movie"))
    return persons, movies


def dangling_credits(g: Graph) -> DataFrame:
    """Edges whose person or film endpoint is missing: 'person', 'movie', 'both'."""
    persons, movies = _node_flags(g)
    flagged = (g.credits.select("person_node", "movie_node", "rel_type")
               .join(persons, "person_node", "left")
               .join(movies, "movie_node", "left"))
    no_p = F.col("_has_person").isNull()
    no_m = F.col("_has_movie").isNull()
    missing = (F.when(no_p & no_m, "both").when(no_p, "person")
               .when(no_m, "movie"))
    return (flagged.where(no_p | no_m)
            .select("person_node", "movie_node", "rel_type", missing.alias("missing")))


def credit_label_mismatch(g: Graph) -> DataFrame:
    """ACTS_IN edges from non-Actors and DIRECTED edges from non-Directors."""
    persons = g.persons.select(F.col("node_id").alias("person_node"), "labels")
    movies = g.movies.select(F.col("node_id").alias("movie_node"))
    edges = (g.credits.where(F.col("rel_type").isin("ACTS_IN", "DIRECTED"))
             .select("person_node", "movie_node", "rel_type")
             .join(persons, "person_node").join(movies, "movie_node"))
    lacks = F.when(F.col("rel_type") == "ACTS_IN",
                   ~F.array_contains("labels", "Actor")).otherwise(
        ~F.array_contains("labels", "Director"))
    return (edges.where(F.coalesce(lacks, F.lit(True)))
            .select("person_node", "movie_node", "rel_type", "labels"))


def duplicate_person_nodes(persons: DataFrame) -> DataFrame:
    """Person ids carried by two or more nodes."""
    grouped = (persons.where(F.col("person_id").isNotNull())
               .groupBy("person_id").agg(
                   F.count(F.lit(1)).alias("node_count"),
                   F.array_sort(F.collect_list("node_id")).alias("node_ids"),
                   F.count("name").alias("_named"),
                   F.min("name").alias("_lo"), F.max("name").alias("_hi")))
    same = (F.col("_named") == F.col("node_count")) & (F.col("_lo") == F.col("_hi"))
    return (grouped.where(F.col("node_count") >= 2)
            .select("person_id", "node_count", "node_ids",
                    F.coalesce(same, F.lit(False)).alias("same_name")))


def repeated_credits(credits: DataFrame) -> DataFrame:
    """(person, film, type) credited more than once: second roles vs repeats."""
    grouped = credits.groupBy("person_node", "movie_node", "rel_type").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("role").alias("_roles"),
        F.max(F.col("role").isNull().cast("int")).alias("_has_null"))
    distinct_rows = F.col("_roles") + F.col("_has_null")
    return (grouped.where(F.col("rows") >= 2)
            .select("person_node", "movie_node", "rel_type", "rows",
                    distinct_rows.cast("bigint").alias("distinct_rows"),
                    (F.col("rows") - distinct_rows).cast("bigint")
                    .alias("exact_repeats")))


def metadata_column_profile(meta: DataFrame) -> DataFrame:
    """Per numeric column: rows, nulls, zeros, distinct values, min and max."""
    wide = meta.select(*[F.col(c).cast("decimal(38,6)").alias(c)
                         for c in NUMERIC_METADATA])
    long = wide.unpivot([], list(NUMERIC_METADATA), "column_name", "v")
    found = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("v").isNull()).alias("nulls"),
        F.count_if(F.col("v") == 0).alias("zeros"),
        F.count_distinct("v").alias("distinct_values"),
        F.min("v").cast("double").alias("min_value"),
        F.max("v").cast("double").alias("max_value"))
    # An empty table still has its columns.
    names = meta.agg(F.count(F.lit(1))).select(
        F.explode(F.array(*map(F.lit, NUMERIC_METADATA))).alias("column_name"))
    return names.join(found, "column_name", "left").fillna(
        0, ["rows", "nulls", "zeros", "distinct_values"])


def malformed_imdb_keys(movies: DataFrame, meta: DataFrame) -> DataFrame:
    """Distinct keys per table that are not 'tt' plus 7 or 8 digits."""
    keys = (movies.select(F.lit("movies").alias("source"), "imdb_id")
            .unionByName(meta.select(F.lit("movie_metadata").alias("source"),
                                     "imdb_id")))
    return (keys.where(F.col("imdb_id").isNotNull() & ~F.col("imdb_id").rlike(IMDB_KEY))
            .groupBy("source", "imdb_id").agg(F.count(F.lit(1)).alias("rows")))


_TRIM = "trim({c})"

DUPLICATE_METADATA_KEYS_SQL = """
WITH v AS (SELECT imdb_id, count(*) AS n FROM movie_metadata WHERE imdb_id IS NOT NULL
           GROUP BY imdb_id, title, release_date, vote_average, vote_count, revenue,
                    budget, popularity, overview)
SELECT imdb_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS versions,
       count(*) > 1 AS conflicting
FROM v GROUP BY imdb_id HAVING sum(n) >= 2
"""

FILMS_MISSING_METADATA_SQL = f"""
SELECT node_id, imdb_id, 'null_key' AS reason, false AS near_match
FROM movies WHERE imdb_id IS NULL
UNION ALL
SELECT m.node_id, m.imdb_id, 'no_match',
       EXISTS (SELECT 1 FROM movie_metadata md WHERE md.imdb_id IS NOT NULL AND
               lower({_TRIM.format(c='md.imdb_id')}) = lower({_TRIM.format(c='m.imdb_id')}))
FROM movies m WHERE m.imdb_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movie_metadata md WHERE md.imdb_id = m.imdb_id)
"""

ORPHAN_METADATA_SQL = """
SELECT imdb_id, count(*) AS rows FROM movie_metadata md
WHERE imdb_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM movies m WHERE m.imdb_id = md.imdb_id)
GROUP BY imdb_id
"""

DANGLING_CREDITS_SQL = """
SELECT c.person_node, c.movie_node, c.rel_type,
       CASE WHEN p.node_id IS NULL AND m.node_id IS NULL THEN 'both'
            WHEN p.node_id IS NULL THEN 'person' ELSE 'movie' END AS missing
FROM credits c LEFT JOIN persons p ON p.node_id = c.person_node
LEFT JOIN movies m ON m.node_id = c.movie_node
WHERE p.node_id IS NULL OR m.node_id IS NULL
"""

CREDIT_LABEL_MISMATCH_SQL = """
SELECT c.person_node, c.movie_node, c.rel_type, p.labels
FROM credits c JOIN persons p ON p.node_id = c.person_node
JOIN movies m ON m.node_id = c.movie_node
WHERE (c.rel_type = 'ACTS_IN' AND NOT list_contains(p.labels, 'Actor'))
   OR (c.rel_type = 'DIRECTED' AND NOT list_contains(p.labels, 'Director'))
"""

DUPLICATE_PERSON_NODES_SQL = """
SELECT person_id, count(*) AS node_count, list_sort(list(node_id)) AS node_ids,
       coalesce(count(name) = count(*) AND min(name) = max(name), false) AS same_name
FROM persons WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(*) >= 2
"""

REPEATED_CREDITS_SQL = """
SELECT person_node, movie_node, rel_type, count(*) AS rows,
       count(DISTINCT role) + max(CASE WHEN role IS NULL THEN 1 ELSE 0 END) AS distinct_rows,
       count(*) - count(DISTINCT role) - max(CASE WHEN role IS NULL THEN 1 ELSE 0 END)
         AS exact_repeats
FROM credits GROUP BY ALL HAVING count(*) >= 2
"""

METADATA_COLUMN_PROFILE_SQL = """
WITH w AS (SELECT CAST(vote_average AS DECIMAL(38,6)) AS vote_average,
                  CAST(vote_count AS DECIMAL(38,6)) AS vote_count,
                  CAST(revenue AS DECIMAL(38,6)) AS revenue,
                  CAST(budget AS DECIMAL(38,6)) AS budget,
                  CAST(popularity AS DECIMAL(38,6)) AS popularity
           FROM movie_metadata),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS
      (v FOR column_name IN (vote_average, vote_count, revenue, budget, popularity)))
SELECT column_name, count(*) AS rows, count(*) - count(v) AS nulls,
       count(*) FILTER (WHERE v = 0) AS zeros, count(DISTINCT v) AS distinct_values,
       min(v)::DOUBLE AS min_value, max(v)::DOUBLE AS max_value
FROM l GROUP BY column_name
"""

MALFORMED_IMDB_KEYS_SQL = """
WITH k AS (SELECT 'movies' AS source, imdb_id FROM movies
           UNION ALL SELECT 'movie_metadata', imdb_id FROM movie_metadata)
SELECT source, imdb_id, count(*) AS rows FROM k
WHERE imdb_id IS NOT NULL AND NOT regexp_full_match(imdb_id, 'tt[0-9]{7,8}')
GROUP BY ALL
"""
