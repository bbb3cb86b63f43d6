"""One record per film, settled from all that both sources say about it.

A film can stand in the graph as several nodes and in the metadata as several rows that
disagree.  Nodes are one film if they link to one metadata row or share a repaired key,
also through chains of other nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.keys import repaired_key
from ..operators.components import smallest_reachable
from ..settings import stored
from .linking import LINKED, LINKS_SQL, link_films_to_metadata


def linked_rows(movies: DataFrame, meta: DataFrame) -> DataFrame:
    """(node_id, metadata_row, measures): links with a number for each metadata row, so that
    repeated rows can be told apart."""
    rows = stored(meta.select("imdb_id", "title", "release_date", *LINKED,
                              F.monotonically_increasing_id().alias("metadata_row")), "metadata_rows")
    links = link_films_to_metadata(movies, rows, ("metadata_row", *LINKED))
    return stored(links.where(F.col("metadata_row").isNotNull())
                  .select("node_id", "metadata_row", *LINKED), "film_links")


def films_of_nodes(movies: DataFrame, links: DataFrame) -> DataFrame:
    """(node_id, film_node) for every film node; film_node is the smallest node of the film."""
    row = F.concat(F.lit("row "), F.col("metadata_row")).alias("shared")
    key = F.concat(F.lit("key "), repaired_key("imdb_id")).alias("shared")
    shared = links.select("node_id", row).unionByName(
        movies.select("node_id", key).where(F.col("shared").isNotNull()))
    first = shared.groupBy("shared").agg(F.min("node_id").alias("node_a"),
                                         F.max("node_id").alias("last"))
    several = first.where(F.col("node_a") != F.col("last")).drop("last")
    edges = shared.join(several, "shared").select("node_a", F.col("node_id").alias("node_b"))
    return movies.select("node_id").join(smallest_reachable(edges), "node_id", "left").select(
        "node_id", F.coalesce("component", "node_id").alias("film_node"))


def film_catalogue(films: DataFrame, links: DataFrame) -> DataFrame:
    """One row per film of ``films`` (:func:`films_of_nodes`).

    Each measure takes the value that most of the film's metadata rows hold, the greatest
    of equally frequent ones.  ``links`` are :func:`linked_rows`.
    """
    # All nodes of a metadata row are one film, so any of them leads there.
    rows = (links.groupBy("metadata_row", *LINKED).agg(F.min("node_id").alias("node_id"))
            .join(films, "node_id"))
    wide = "decimal(38,6)"
    values = rows.select("film_node", F.explode(F.array(
        F.struct(F.lit("row").alias("measure"), F.lit(None).cast(wide).alias("value")),
        *[F.struct(F.lit(c).alias("measure"), F.col(c).cast(wide).alias("value"))
          for c in LINKED])).alias("x")).select("film_node", "x.*")
    votes = (values.where((F.col("measure") == "row") | F.col("value").isNotNull())
             .groupBy("film_node", "measure", "value").agg(F.count(F.lit(1)).alias("votes")))
    settled = votes.groupBy("film_node").agg(
        F.max(F.when(F.col("measure") == "row", F.col("votes"))).alias("metadata_rows"),
        *[F.max(F.when(F.col("measure") == c, F.struct("votes", "value")))["value"]
          .cast(links.schema[c].dataType).alias(c) for c in LINKED])
    nodes = films.groupBy("film_node").agg(F.count(F.lit(1)).alias("nodes"))
    return nodes.join(settled, "film_node", "left").select(
        "film_node", "nodes", F.coalesce("metadata_rows", F.lit(0)).alias("metadata_rows"), *LINKED)


def _settled_sql(measure: str) -> str:
    return f"""(SELECT film_node, {measure} FROM r WHERE {measure} IS NOT NULL
    GROUP BY film_node, {measure}
    QUALIFY row_number() OVER (PARTITION BY film_node ORDER BY count(*) DESC, {measure} DESC) = 1)"""


FILM_CATALOGUE_SQL = f"""
WITH RECURSIVE {LINKS_SQL},
shared AS (SELECT node_id, 'row ' || id AS s FROM links
           UNION SELECT node_id, 'key ' || k FROM m WHERE k IS NOT NULL),
pairs AS (SELECT node_id AS a, min(node_id) OVER (PARTITION BY s) AS b FROM shared),
edges AS (SELECT a, b FROM pairs WHERE a <> b UNION SELECT b, a FROM pairs WHERE a <> b),
reach(a, b) AS (SELECT node_id, node_id FROM movies
                UNION SELECT r.a, e.b FROM reach r JOIN edges e ON e.a = r.b),
film AS (SELECT a AS node_id, min(b) AS film_node FROM reach GROUP BY a),
r AS (SELECT DISTINCT f.film_node, d.id, {', '.join('d.' + c for c in LINKED)}
      FROM links l JOIN film f ON f.node_id = l.node_id JOIN d ON d.id = l.id)
SELECT f.film_node, f.nodes, coalesce(c.n, 0) AS metadata_rows, {', '.join(LINKED)}
FROM (SELECT film_node, count(*) AS nodes FROM film GROUP BY film_node) f
LEFT JOIN (SELECT film_node, count(*) AS n FROM r GROUP BY film_node) c USING (film_node)
{' '.join(f'LEFT JOIN {_settled_sql(c)} USING (film_node)' for c in LINKED)}
"""
