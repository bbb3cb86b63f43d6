"""Ordering, top-k and positional picks.

Ties are broken on the grouping keys, so every ranking is a total order and
one plan gives one answer.  ``top_k`` and ``nth_ranked`` become Spark's
``TakeOrderedAndProject`` (a top-k kept per partition, then merged from at
most k rows per partition; never a full sort).  ``rank_all`` numbers every row of a
large table without moving it into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..settings import stored


def desc(c: str) -> Column:
    """Descending, nulls last."""
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    """Ascending, nulls first."""
    return F.col(c).asc_nulls_first()


def top_k(df: DataFrame, order: Sequence[Column], k: int,
          rank_col: str = "rank", rank_type: str = "int") -> DataFrame:
    """The first ``k`` rows by ``order``, numbered 1..k in ``rank_col``."""
    head = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast(rank_type)
    return head.select(rank.alias(rank_col), *df.columns)


def nth_ranked(df: DataFrame, order: Sequence[Column], n: int = 2) -> DataFrame:
    """Only the row at position ``n`` (1-based); empty if there are fewer."""
    return df.orderBy(*order).offset(n - 1).limit(1)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                    k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group, numbered 1..k.

    ``row_number() <= k`` lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so each map task forwards at most ``k`` rows per
    group and a huge group never reaches one task whole.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k)
            .withColumn(rank_col, F.col(rank_col).cast("int")))


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank",
             partitions: int | None = None) -> DataFrame:
    """Number every row 1..n by a total ``order``, fully distributed.

    The rows are range-partitioned and sorted within partitions; each row
    takes its position inside its partition, and a per-partition count
    (one row per partition, so a bounded broadcast) supplies the offset of
    the partitions before it.  The partitioned table is stored in the
    shared work folder first: the count and the numbering must see the
    same partition boundaries, and range boundaries come from sampling, so
    two separate evaluations could disagree.  Parquet keeps sorted rows in a
    fraction of the space that a checkpoint takes.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    ranged = stored(ranged, "ranked_rows")
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                        F.min("_pos").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(
        F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    rank = F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1
    return (ranged.join(F.broadcast(offsets), "_pid")
            .select(rank.cast("bigint").alias(rank_col), *df.columns))
