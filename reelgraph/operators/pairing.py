"""Joins whose output grows with the square of a key's rows.

Spark splits large inputs over tasks, but a key with 100,000 rows on both sides is a
small input that makes ten billion pairs.  Here the rows of such keys are cut into
blocks, and every block of one side meets every block of the other in its own group, so
no task has to make all pairs of a key.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..settings import stored

#: Rows of a key from which on it is cut, and of its blocks.
BLOCK = 4096

#: Rows that one task groups, on average, at most.
TASK_ROWS = 1_000_000


def spread(rows: DataFrame, count: int, *keys: str) -> DataFrame:
    """``rows`` dealt out by ``keys``, so that a task gets about ``TASK_ROWS`` of them.

    ``count`` is how many rows to expect.  The session's number of shuffle partitions does
    not grow with the input, so the memory that a task needs to group its rows would.
    While that number is enough, ``rows`` are returned as they are.
    """
    parts = ceil(count / TASK_ROWS)
    if parts <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return rows
    return rows.repartition(parts, *keys)


def joined_evenly(many: DataFrame, few: DataFrame, key: str, count: int) -> DataFrame:
    """``many.join(few, key)``, where a task sorts about ``TASK_ROWS`` rows of ``many``.

    ``count`` is how many rows ``many`` has.  A key with more rows than a task should get is
    cut, and its rows of ``few`` go to every piece.  While the session's number of shuffle
    partitions is enough, this is the plain join.
    """
    parts = ceil(count / TASK_ROWS)
    if parts <= int(many.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return many.join(few, key)
    # At most count / TASK_ROWS keys.
    frequent = F.broadcast(stored(
        many.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / TASK_ROWS).cast("int").alias("_cut"))
        .where("_cut > 1"), "frequent_keys"))
    cut = F.coalesce("_cut", F.lit(1))
    pieces = many.join(frequent, key, "left").select(
        *many.columns, F.pmod(F.xxhash64(*many.columns), cut).cast("int").alias("_piece"))
    copies = few.join(frequent, key, "left").select(
        *few.columns, F.explode(F.sequence(F.lit(0), cut - 1)).alias("_piece"))
    return (pieces.repartition(parts, key, "_piece")
            .join(copies.repartition(parts, key, "_piece"), [key, "_piece"]).drop("_piece"))


def _counted(rows: DataFrame, key: str, name: str) -> DataFrame:
    return rows.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias(name))


def _numbers(below: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(below) - 1))


def joined_in_blocks(left: DataFrame, right: DataFrame, key: str,
                     left_rows: DataFrame | None = None,
                     right_rows: DataFrame | None = None) -> DataFrame:
    """``left.join(right, key)``, with frequent keys cut into blocks.

    ``left_rows`` and ``right_rows`` may name tables that are cheaper to count and hold at
    least as many rows of every key.  Without frequent keys this is the plain join.
    """
    cut = stored(_counted(left if left_rows is None else left_rows, key, "_ls")
                 .join(_counted(right if right_rows is None else right_rows, key, "_rs"), key)
                 .where(F.greatest("_ls", "_rs") > 1), "frequent_keys")
    if cut.isEmpty():
        return left.join(right, key)
    rest = left.join(cut, key, "left_anti").join(right, key)

    def block(rows: DataFrame, blocks: str) -> Column:
        return F.pmod(F.xxhash64(*rows.columns), F.col(blocks)).cast("int")

    lefts = left.join(cut, key).select(*left.columns, block(left, "_ls").alias("_l"),
                                       _numbers("_rs").alias("_r"))
    rights = right.join(cut, key).select(*right.columns, _numbers("_ls").alias("_l"),
                                         block(right, "_rs").alias("_r"))
    return rest.unionByName(lefts.join(rights, [key, "_l", "_r"]).drop("_l", "_r"))
