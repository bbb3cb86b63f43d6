"""Film recommendations from shared ratings.

A film's score for a person adds up, over everybody else who rated it, the number of
films that both have rated.  That sum is the same taken film by film: how many people
rated the film together with each film that the person rated.  So no pairs of people are
formed, of which a popular film would make very many, only pairs of films that someone
rated together, and the popular ones are split over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.pairing import joined_in_blocks
from ..operators.ranking import top_k_per_group
from ..settings import stored
from ..sources.snapshot_load import split_credits
from ..sources.tables import Graph


def ratings(g: Graph) -> DataFrame:
    """Distinct (person_node, movie_node) of people who rated films."""
    rated = g.credits.where(F.col("rel_type") == "RATED")
    return (split_credits(Graph(g.persons, g.movies, rated))[0]
            .select("person_node", "movie_node").distinct())


def recommend_films(g: Graph, k: int = 10) -> DataFrame:
    """Each person's ``k`` films with the highest scores among those not rated yet."""
    rated = stored(ratings(g), "ratings")
    seen = rated.withColumnRenamed("movie_node", "seen")
    together = stored(
        joined_in_blocks(seen, rated, "person_node").where(F.col("seen") != F.col("movie_node"))
        .groupBy("seen", "movie_node").agg(F.count(F.lit(1)).alias("people")), "films_together")
    scores = (joined_in_blocks(seen, together, "seen")
              .groupBy("person_node", "movie_node").agg(F.sum("people").alias("score"))
              .join(rated, ["person_node", "movie_node"], "left_anti"))
    best = top_k_per_group(scores, ["person_node"], [F.desc("score"), F.asc("movie_node")], k)
    titles = g.movies.select(F.col("node_id").alias("movie_node"), "title")
    return best.join(titles, "movie_node").select("person_node", "rank", "movie_node", "title", "score")


RECOMMEND_FILMS_SQL = """
WITH r AS (SELECT DISTINCT c.person_node AS p, c.movie_node AS f FROM credits c
           JOIN persons ON persons.node_id = c.person_node
           JOIN movies ON movies.node_id = c.movie_node WHERE c.rel_type = 'RATED'),
shared AS (SELECT a.p, b.p AS q, count(*) AS n FROM r a JOIN r b ON a.f = b.f AND a.p <> b.p
           GROUP BY ALL),
scores AS (SELECT s.p, r.f, sum(s.n)::BIGINT AS score FROM shared s JOIN r ON r.p = s.q
           WHERE NOT EXISTS (SELECT 1 FROM r own WHERE own.p = s.p AND own.f = r.f) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY p ORDER BY score DESC, f) AS rank FROM scores)
SELECT p AS person_node, rank::INTEGER AS rank, f AS movie_node, title, score
FROM ranked JOIN movies ON movies.node_id = f WHERE rank <= 10
"""
