"""Profiles of people and films: degrees, summaries, careers, yearly stats.

Per-node profiles group on node identity, so namesakes stay apart.  Every
profile is one or two grouped aggregates joined on keys; distinct counts are
taken by grouping first (``(node, film)`` pairs), not by ``count(DISTINCT)``
over a wide row, which keeps the shuffles narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import exact_mean, fixed, mean_of, unscale
from ..operators.matches import (ACTOR, DIRECTOR, collapsed_role_credits,
                                 film_nodes, labelled_persons, role_credits)
from ..operators.metadata import metadata_measures
from ..sources.tables import Graph
from .sqlparts import ACTOR_CREDITS, DIRECTOR_CREDITS


def person_credit_degree(g: Graph) -> DataFrame:
    """Per person node: ACTS_IN, DIRECTED, RATED edge counts, distinct films."""
    per_film = g.credits.groupBy("person_node", "movie_node").agg(
        F.count_if(F.col("rel_type") == "ACTS_IN").alias("acts_in"),
        F.count_if(F.col("rel_type") == "DIRECTED").alias("directed"),
        F.count_if(F.col("rel_type") == "RATED").alias("rated"))
    films = g.movies.select(F.col("node_id").alias("movie_node"),
                            F.lit(1).alias("_film"))
    per_person = (per_film.join(films, "movie_node", "left")
                  .groupBy("person_node").agg(
                      F.sum("acts_in").alias("acts_in"),
                      F.sum("directed").alias("directed"),
                      F.sum("rated").alias("rated"),
                      F.count("_film").alias("distinct_films")))
    zero = F.lit(0).cast("bigint")
    return (g.persons.select("node_id")
            .join(per_person, F.col("node_id") == F.col("person_node"), "left")
            .select("node_id",
                    *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                      for c in ("acts_in", "directed", "rated", "distinct_films")]))


def self_directed_credits(g: Graph) -> DataFrame:
    """People who act in and direct the same film, with how many such films."""
    acted = collapsed_role_credits(g, ACTOR).select("person_node", "movie_node")
    directed = collapsed_role_credits(g, DIRECTOR).select("person_node", "movie_node")
    both = acted.join(directed, ["person_node", "movie_node"])
    names = g.persons.where(F.array_contains("labels", "Actor")
                            & F.array_contains("labels", "Director")).select(
        F.col("node_id").alias("person_node"), "name")
    return (both.groupBy("person_node").agg(F.count(F.lit(1)).alias("films"))
            .join(names, "person_node")
            .select(F.col("person_node").alias("node_id"), "name", "films"))


def director_favorite_actor(g: Graph) -> DataFrame:
    """Per director node, the other actor node in most of its directed films.

    shared_films counts distinct films; ties go to the smallest actor node.
    The pick is a max over a struct, which aggregates partially on the map
    side instead of sorting each director's candidates in one task.
    """
    directed = collapsed_role_credits(g, DIRECTOR).select(
        F.col("person_node").alias("director_node"), "movie_node")
    acted = collapsed_role_credits(g, ACTOR).select(
        F.col("person_node").alias("actor_node"), "movie_node")
    shared = (directed.join(acted, "movie_node")
              .where(F.col("director_node") != F.col("actor_node"))
              .groupBy("director_node", "actor_node")
              .agg(F.count(F.lit(1)).alias("shared_films")))
    best = shared.groupBy("director_node").agg(F.max(F.struct(
        F.col("shared_films"), (-F.col("actor_node")).alias("neg"),
        F.col("actor_node"))).alias("b"))
    names = g.persons.select("node_id", "name")
    return (best.select("director_node", "b.actor_node", "b.shared_films")
            .join(names.select(F.col("node_id").alias("director_node"),
                               F.col("name").alias("director_name")),
                  "director_node")
            .join(names.select(F.col("node_id").alias("actor_node"),
                               F.col("name").alias("actor_name")), "actor_node")
            .select("director_node", "director_name", "actor_node", "actor_name",
                    "shared_films"))


def cast_size_histogram(g: Graph) -> DataFrame:
    """Films per cast size n, and the n * (n - 1) co-actor matches they give."""
    casts = role_credits(g, ACTOR).groupBy("movie_node").agg(
        F.count(F.lit(1)).alias("n"))
    sizes = (g.movies.select(F.col("node_id").alias("movie_node"))
             .join(casts, "movie_node", "left")
             .select(F.coalesce("n", F.lit(0)).cast("bigint").alias("cast_size")))
    hist = sizes.groupBy("cast_size").agg(F.count(F.lit(1)).alias("films"))
    return hist.select("cast_size", "films",
                       (F.col("films") * F.col("cast_size") * (F.col("cast_size") - 1))
                       .alias("pair_matches"))


def film_summary(g: Graph, meta: DataFrame) -> DataFrame:
    """Per film node: credit counts and mean measures of its metadata rows."""
    actors = collapsed_role_credits(g, ACTOR).groupBy("movie_node").agg(
        F.sum("k").alias("actor_credits"),
        F.count(F.lit(1)).alias("distinct_actors"))
    directors = collapsed_role_credits(g, DIRECTOR).groupBy("movie_node").agg(
        F.sum("k").alias("director_credits"))
    per_key = metadata_measures(meta).groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("metadata_rows"),
        *[exact_mean(c).alias(c) for c in ("vote_average", "revenue", "budget",
                                           "popularity")])
    zero = F.lit(0).cast("bigint")
    return (g.movies.select("node_id", "imdb_id")
            .join(actors.withColumnRenamed("movie_node", "node_id"), "node_id", "left")
            .join(directors.withColumnRenamed("movie_node", "node_id"), "node_id", "left")
            .join(per_key, "imdb_id", "left")
            .select("node_id", "imdb_id",
                    *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c)
                      for c in ("actor_credits", "distinct_actors",
                                "director_credits", "metadata_rows")],
                    "vote_average", "revenue", "budget", "popularity"))


def actor_summary_by_node(g: Graph, meta: DataFrame) -> DataFrame:
    """Per actor node with an acting credit: joined count and measures."""
    collapsed = collapsed_role_credits(g, ACTOR)
    m = metadata_measures(meta)
    joined = collapsed.join(m, "imdb_id")
    k = F.col("k")
    stats = joined.groupBy("person_node").agg(
        F.sum(k).alias("count_movies"),
        F.count_distinct("movie_node").alias("distinct_films"),
        mean_of(F.sum(fixed("vote_average") * k),
                F.sum(F.when(F.col("vote_average").isNotNull(), k)), 6)
        .alias("vote_average"),
        mean_of(F.sum(fixed("revenue") * k),
                F.sum(F.when(F.col("revenue").isNotNull(), k)), 0)
        .alias("revenue"),
        unscale(F.sum(fixed("popularity") * k), 6).alias("popularity"))
    nodes = collapsed.select("person_node", "name").distinct()
    return (nodes.join(stats, "person_node", "left")
            .select(F.col("person_node").alias("node_id"), "name",
                    F.coalesce(F.col("count_movies").cast("bigint"),
                               F.lit(0).cast("bigint")).alias("count_movies"),
                    F.coalesce(F.col("distinct_films"),
                               F.lit(0).cast("bigint")).alias("distinct_films"),
                    "vote_average", "revenue", "popularity"))


def actor_career_span(g: Graph) -> DataFrame:
    """Per actor node: distinct films, first and last release, span in years."""
    released = g.movies.select(F.col("node_id").alias("movie_node"), "released")
    spans = (collapsed_role_credits(g, ACTOR).join(released, "movie_node")
             .groupBy("person_node", "name").agg(
                 F.count(F.lit(1)).alias("films"),
                 F.min("released").alias("first_release"),
                 F.max("released").alias("last_release")))
    return spans.select(
        F.col("person_node").alias("node_id"), "name", "films", "first_release",
        "last_release",
        (F.year("last_release") - F.year("first_release")).cast("int")
        .alias("span_years"))


def yearly_film_stats(g: Graph, meta: DataFrame) -> DataFrame:
    """Per release year: films, actor credits, joined metadata pairs, measures."""
    films = (g.movies.where(F.col("released").isNotNull())
             .select(F.col("node_id").alias("movie_node"), "imdb_id",
                     F.year("released").cast("int").alias("year")))
    casts = role_credits(g, ACTOR).groupBy("movie_node").agg(
        F.count(F.lit(1)).alias("_credits"))
    per_key = metadata_measures(meta, ("vote_average", "revenue")).groupBy(
        "imdb_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("vote_average").alias("_votes"),
        F.sum(fixed("vote_average")).alias("_vote_sum"),
        F.count("revenue").alias("_revenues"),
        F.sum("revenue").alias("_revenue"))
    per_film = (films.join(casts, "movie_node", "left")
                .join(per_key, "imdb_id", "left"))
    return per_film.groupBy("year").agg(
        F.count(F.lit(1)).alias("films"),
        F.coalesce(F.sum("_credits"), F.lit(0)).cast("bigint").alias("actor_credits"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("joined"),
        mean_of(F.sum("_vote_sum"), F.sum("_votes"), 6)
        .alias("vote_average"),
        F.sum("_revenue").cast("bigint").alias("revenue"))


PERSON_CREDIT_DEGREE_SQL = """
SELECT p.node_id,
       count(*) FILTER (WHERE c.rel_type = 'ACTS_IN') AS acts_in,
       count(*) FILTER (WHERE c.rel_type = 'DIRECTED') AS directed,
       count(*) FILTER (WHERE c.rel_type = 'RATED') AS rated,
       count(DISTINCT m.node_id) AS distinct_films
FROM persons p LEFT JOIN credits c ON c.person_node = p.node_id
LEFT JOIN movies m ON m.node_id = c.movie_node
GROUP BY p.node_id
"""

SELF_DIRECTED_CREDITS_SQL = f"""
WITH a AS ({ACTOR_CREDITS}), d AS ({DIRECTOR_CREDITS})
SELECT a.person_node AS node_id, any_value(a.name) AS name,
       count(DISTINCT a.movie_node) AS films
FROM a JOIN d ON a.person_node = d.person_node AND a.movie_node = d.movie_node
GROUP BY a.person_node
"""

DIRECTOR_FAVORITE_ACTOR_SQL = f"""
WITH d AS (SELECT DISTINCT person_node, movie_node FROM ({DIRECTOR_CREDITS})),
a AS (SELECT DISTINCT person_node, movie_node FROM ({ACTOR_CREDITS})),
s AS (SELECT d.person_node AS director_node, a.person_node AS actor_node,
             count(*) AS shared_films
      FROM d JOIN a ON a.movie_node = d.movie_node AND a.person_node <> d.person_node
      GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY director_node
                ORDER BY shared_films DESC, actor_node) AS rn FROM s)
SELECT director_node, pd.name AS director_name, actor_node, pa.name AS actor_name,
       shared_films
FROM r JOIN persons pd ON pd.node_id = director_node
JOIN persons pa ON pa.node_id = actor_node WHERE rn = 1
"""

CAST_SIZE_HISTOGRAM_SQL = f"""
WITH n AS (SELECT m.node_id, count(c.movie_node) AS n
           FROM movies m LEFT JOIN ({ACTOR_CREDITS}) c ON c.movie_node = m.node_id
           GROUP BY m.node_id)
SELECT n AS cast_size, count(*) AS films, count(*) * n * (n - 1) AS pair_matches
FROM n GROUP BY n
"""

FILM_SUMMARY_SQL = f"""
WITH a AS (SELECT movie_node, count(*) AS actor_credits,
                  count(DISTINCT person_node) AS distinct_actors
           FROM ({ACTOR_CREDITS}) GROUP BY movie_node),
d AS (SELECT movie_node, count(*) AS director_credits
      FROM ({DIRECTOR_CREDITS}) GROUP BY movie_node),
k AS (SELECT imdb_id, count(*) AS metadata_rows,
             sum(vote_average)::DOUBLE / nullif(count(vote_average), 0) AS vote_average,
             sum(revenue)::DOUBLE / nullif(count(revenue), 0) AS revenue,
             sum(budget)::DOUBLE / nullif(count(budget), 0) AS budget,
             sum(popularity)::DOUBLE / nullif(count(popularity), 0) AS popularity
      FROM movie_metadata WHERE imdb_id IS NOT NULL GROUP BY imdb_id)
SELECT m.node_id, m.imdb_id, coalesce(a.actor_credits, 0) AS actor_credits,
       coalesce(a.distinct_actors, 0) AS distinct_actors,
       coalesce(d.director_credits, 0) AS director_credits,
       coalesce(k.metadata_rows, 0) AS metadata_rows,
       k.vote_average, k.revenue, k.budget, k.popularity
FROM movies m LEFT JOIN a ON a.movie_node = m.node_id
LEFT JOIN d ON d.movie_node = m.node_id LEFT JOIN k ON k.imdb_id = m.imdb_id
"""

ACTOR_SUMMARY_BY_NODE_SQL = f"""
WITH c AS ({ACTOR_CREDITS}),
j AS (SELECT c.person_node, c.name, c.movie_node, md.imdb_id AS k, md.vote_average,
             md.revenue, md.popularity
      FROM c LEFT JOIN movie_metadata md ON md.imdb_id = c.imdb_id)
SELECT person_node AS node_id, any_value(name) AS name, count(k) AS count_movies,
       count(DISTINCT CASE WHEN k IS NOT NULL THEN movie_node END) AS distinct_films,
       sum(vote_average)::DOUBLE / nullif(count(vote_average), 0) AS vote_average,
       sum(revenue)::DOUBLE / nullif(count(revenue), 0) AS revenue,
       sum(popularity)::DOUBLE AS popularity
FROM j GROUP BY person_node
"""

ACTOR_CAREER_SPAN_SQL = f"""
WITH c AS ({ACTOR_CREDITS})
SELECT c.person_node AS node_id, any_value(c.name) AS name,
       count(DISTINCT c.movie_node) AS films, min(m.released) AS first_release,
       max(m.released) AS last_release,
       CAST(year(max(m.released)) - year(min(m.released)) AS INTEGER) AS span_years
FROM c JOIN movies m ON m.node_id = c.movie_node GROUP BY c.person_node
"""

YEARLY_FILM_STATS_SQL = f"""
WITH f AS (SELECT node_id, imdb_id, CAST(year(released) AS INTEGER) AS year
           FROM movies WHERE released IS NOT NULL),
a AS (SELECT movie_node, count(*) AS n FROM ({ACTOR_CREDITS}) GROUP BY movie_node),
j AS (SELECT f.year, count(md.imdb_id) AS joined,
             sum(md.vote_average) AS vs, count(md.vote_average) AS vn,
             sum(md.revenue) AS rs
      FROM f LEFT JOIN movie_metadata md ON md.imdb_id = f.imdb_id GROUP BY f.year),
y AS (SELECT f.year, count(*) AS films, coalesce(sum(a.n), 0) AS actor_credits
      FROM f LEFT JOIN a ON a.movie_node = f.node_id GROUP BY f.year)
SELECT y.year, y.films, CAST(y.actor_credits AS BIGINT) AS actor_credits,
       j.joined, j.vs::DOUBLE / nullif(j.vn, 0) AS vote_average,
       CAST(j.rs AS BIGINT) AS revenue
FROM y JOIN j USING (year)
"""
