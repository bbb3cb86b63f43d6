"""Order-dependent values without sending a group or the table to one task.

``next_within`` gives each row the next larger value of its group (what
``lead`` over ``partitionBy(key)`` gives) and ``max_before`` the largest value
over all strictly earlier rows (a global running maximum).  A window over a
hot key, or over the whole table, would put all its rows in one task.
Here the rows are range-partitioned on (key, order), so a hot key spans
several partitions; each partition is solved locally and a small table with
one row per (partition, key) stitches the partition boundaries together.
The partitioned rows are checkpointed so that both uses see the same
partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..settings import checkpoint_root


def _ranged(df: DataFrame, cols: Sequence[str], partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (df.repartitionByRange(n, *cols)
            .withColumn("_pid", F.spark_partition_id())
            .checkpoint(eager=True))


def next_within(df: DataFrame, keys: Sequence[str], order: str, out: str,
                partitions: int | None = None) -> DataFrame:
    """Add ``out`` = the smallest ``order`` value of the same key that is larger.

    ``df`` must hold distinct (keys, order) rows; null when there is none.
    """
    keys = list(keys)
    r = _ranged(df, keys + [order], partitions)
    local = r.withColumn(out, F.lead(order).over(
        Window.partitionBy("_pid", *keys).orderBy(order)))
    firsts = r.groupBy("_pid", *keys).agg(F.min(order).alias("_first"))
    stitched = firsts.withColumn("_next_first", F.lead("_first").over(
        Window.partitionBy(*keys).orderBy("_pid"))).drop("_first")
    return (local.join(stitched, ["_pid", *keys], "left")
            .withColumn(out, F.coalesce(out, "_next_first"))
            .drop("_pid", "_next_first"))


def max_before(df: DataFrame, order: str, value: str, out: str,
               partitions: int | None = None) -> DataFrame:
    """Add ``out`` = max of ``value`` over rows with a strictly smaller ``order``.

    Rows sharing an ``order`` value see none of each other.  Null for the
    rows with the smallest ``order``.
    """
    per_order = df.groupBy(order).agg(F.max(value).alias("_m"))
    r = _ranged(per_order, [order], partitions)
    within = r.withColumn("_prev", F.max("_m").over(
        Window.partitionBy("_pid").orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)))
    part_max = r.groupBy("_pid").agg(F.max("_m").alias("_pm"))
    carried = part_max.withColumn("_carry", F.max("_pm").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
    table = (within.join(F.broadcast(carried.select("_pid", "_carry")), "_pid")
             .select(order, F.greatest("_prev", "_carry").alias(out)))
    return df.join(table, order)
