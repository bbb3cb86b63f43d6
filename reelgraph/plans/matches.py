"""Raw match tables: every one-hop match, and acting matches with measures.

These are the building blocks of the aggregated answers, exposed whole:
one row per credit (repeats stay repeated), film keys as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.matches import ACTOR, DIRECTOR, filmography
from ..operators.metadata import join_metadata
from ..sources.tables import Graph
from .sqlparts import ACTOR_CREDITS, DIRECTOR_CREDITS


def actor_filmography(g: Graph) -> DataFrame:
    """imdb_id, actor_id, name per acting credit of a labelled actor."""
    return filmography(g, ACTOR, "actor_id")


def director_filmography(g: Graph) -> DataFrame:
    """imdb_id, director_id, name per directing credit of a labelled director."""
    return filmography(g, DIRECTOR, "director_id")


def actor_credits_with_metadata(g: Graph, meta: DataFrame) -> DataFrame:
    """Each acting match joined to every metadata row with its exact key."""
    joined = join_metadata(actor_filmography(g), meta)
    return joined.select("imdb_id", "actor_id", "name",
                         F.col("vote_average").cast("double").alias("vote_average"),
                         "revenue", "budget",
                         F.col("popularity").cast("double").alias("popularity"))


ACTOR_FILMOGRAPHY_SQL = f"""
SELECT imdb_id, person_id AS actor_id, name FROM ({ACTOR_CREDITS})
"""

DIRECTOR_FILMOGRAPHY_SQL = f"""
SELECT imdb_id, person_id AS director_id, name FROM ({DIRECTOR_CREDITS})
"""

ACTOR_CREDITS_WITH_METADATA_SQL = f"""
SELECT c.imdb_id, c.person_id AS actor_id, c.name, md.vote_average::DOUBLE AS vote_average,
       md.revenue, md.budget, md.popularity::DOUBLE AS popularity
FROM ({ACTOR_CREDITS}) c JOIN movie_metadata md ON md.imdb_id = c.imdb_id
"""
