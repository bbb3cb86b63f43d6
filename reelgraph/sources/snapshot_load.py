"""Loading an exported graph snapshot into typed tables.

The export's three tables are read with fixed schemas and written as
tables; edges whose person or film endpoint is missing are not kept but go
to a quarantine table, with the endpoint that is missing.  Edge validity is
decided by two semi/anti joins on node ids (broadcast by AQE when the node
tables are small, shuffled otherwise), never by collecting ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .snapshots import read_version, write_version
from .tables import CREDITS_SCHEMA, MOVIES_SCHEMA, PERSONS_SCHEMA, Graph, read_graph


def split_credits(g: Graph) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): edges with both endpoints, and the others."""
    persons = g.persons.select(F.col("node_id").alias("person_node"),
                               F.lit(True).alias("_p"))
    movies = g.movies.select(F.col("node_id").alias("movie_node"),
                             F.lit(True).alias("_m"))
    flagged = (g.credits.join(persons, "person_node", "left")
               .join(movies, "movie_node", "left"))
    ok = F.col("_p").isNotNull() & F.col("_m").isNotNull()
    cols = [f.name for f in CREDITS_SCHEMA.fields]
    kept = flagged.where(ok).select(*cols)
    missing = (F.when(F.col("_p").isNull() & F.col("_m").isNull(), "both")
               .when(F.col("_p").isNull(), "person").otherwise("movie"))
    quarantined = flagged.where(~ok).select(*cols, missing.alias("missing"))
    return kept, quarantined


def load_graph_snapshot(spark: SparkSession, source_root: str,
                        target_root: str) -> Graph:
    """Write persons, movies, kept credits and the quarantine under target_root.

    Returns the written graph, read back with its fixed schemas.
    """
    g = read_graph(spark, source_root)
    kept, quarantined = split_credits(g)
    out = {}
    for name, df, schema in (("persons", g.persons, PERSONS_SCHEMA),
                             ("movies", g.movies, MOVIES_SCHEMA),
                             ("credits", kept, CREDITS_SCHEMA)):
        path = f"{target_root.rstrip('/')}/{name}"
        v = write_version(df, path)
        out[name] = read_version(spark, path, v, schema)
    write_version(quarantined, f"{target_root.rstrip('/')}/credits_quarantine")
    return Graph(out["persons"], out["movies"], out["credits"])


LOAD_GRAPH_SNAPSHOT_SQL = """
SELECT c.person_node, c.movie_node, c.rel_type, c.role FROM credits c
WHERE EXISTS (SELECT 1 FROM persons p WHERE p.node_id = c.person_node)
  AND EXISTS (SELECT 1 FROM movies m WHERE m.node_id = c.movie_node)
"""
