"""Connected components of an undirected edge table, at any component size.

Alternates two steps that keep the number of edges at most linear: the large
star links every larger neighbour of a node to the smallest node around it,
the small star links a node and its smaller neighbours to the smallest of
them.  Both hook whole trees together, so the number of rounds grows with the
logarithm of the component's size, not with its diameter.  The loop ends only
when every component is a star around its smallest node.

The minimum per node is aggregated on the map side.  It goes back to the edges by
node and part, a part being a share of the node's neighbours, so the edges of a
hub are spread over up to ``PARTS`` tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import checkpoint_root

PARTS = 64


def _part(neighbour: str) -> Column:
    return F.pmod(F.xxhash64(neighbour), F.lit(PARTS))


def _smallest_around(pairs: DataFrame) -> DataFrame:
    """(n, part, _m): the smallest neighbour of each n of ``pairs(n, m)``, once for
    each part that n has neighbours in."""
    low = (pairs.groupBy("n", _part("m").alias("part")).agg(F.min("m").alias("_m"))
           .groupBy("n").agg(F.min("_m").alias("_m"), F.collect_list("part").alias("_parts")))
    return low.select("n", "_m", F.explode("_parts").alias("part"))


def _link_to_smallest_around(e: DataFrame) -> DataFrame:
    around = (e.select(F.col("lo").alias("n"), F.col("hi").alias("m"))
              .unionByName(e.select(F.col("hi").alias("n"), F.col("lo").alias("m"))))
    low = _smallest_around(around).withColumnRenamed("n", "lo")
    return (e.withColumn("part", _part("hi")).join(low, ["lo", "part"])
            .select("hi", F.least("lo", "_m").alias("lo")))


def _link_smaller_together(e: DataFrame) -> DataFrame:
    low = _smallest_around(e.select(F.col("hi").alias("n"), F.col("lo").alias("m")))
    joined = (e.withColumn("part", _part("lo"))
              .join(low.withColumnRenamed("n", "hi"), ["hi", "part"]))
    # The smallest neighbour's own edge stays; every other one moves to it.
    smallest = F.col("lo") == F.col("_m")
    return joined.select(F.when(smallest, F.col("hi")).otherwise(F.col("lo")).alias("hi"),
                         F.col("_m").alias("lo"))


def _all_stars(e: DataFrame) -> bool:
    ends = (e.select(F.col("hi").alias("n"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionByName(e.select(F.col("lo").alias("n"), F.lit(0).alias("up"),
                                  F.lit(1).alias("down"))))
    per_node = ends.groupBy("n").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return per_node.where((F.col("up") > 1)
                          | ((F.col("up") == 1) & (F.col("down") == 1))).isEmpty()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """(node_id, component) for every node with an edge to another node.

    ``edges`` has node_a and node_b; direction, repeats and self-links do not
    matter, and rows with a null end are ignored.  ``component`` is the
    smallest node id reachable.  Nodes without an edge are not returned.
    """
    checkpoint_root(edges.sparkSession)
    e = (edges.where(F.col("node_a") != F.col("node_b"))
         .select(F.greatest("node_a", "node_b").alias("hi"),
                 F.least("node_a", "node_b").alias("lo"))
         .distinct().checkpoint())
    while not _all_stars(e):
        e = _link_smaller_together(_link_to_smallest_around(e)).distinct().checkpoint()
    return (e.select(F.col("hi").alias("node_id"), F.col("lo").alias("component"))
            .unionByName(e.select(F.col("lo").alias("node_id"),
                                  F.col("lo").alias("component")).distinct()))
