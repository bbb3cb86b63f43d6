"""Mix sources to target weights by nested hash thresholds.

Documents of a source are taken in the order of a hash of their id.  Where that
order reaches the source's budget is found without sorting: words are summed by
source and leading hash bits, the running sum shows the bucket that holds the
boundary, and only that bucket is summed again by the next bits.  A larger budget
always takes a superset of a smaller one, and reruns take the same documents.

All steps are aggregates and equi-joins; a frequent source is summed on the map
side first and never gathered.

Edge cases: null ids share one hash, as repeated ids do, so such rows are taken
together or not at all.  A null source is a source of its own, ordered last.  A
source without words has target 0.  An empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..settings import stored

HASH_BITS, STEP_BITS = 60, 10
WORD = r"[^\x20\x09-\x0D]+"


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def hash_of(doc_id: Column) -> Column:
    """A document's place in the order of its source, from 0 to 2**60 - 1."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, F.lit("mix")), 64 - HASH_BITS)


def source_targets(totals: DataFrame, weights: Sequence[float] = (5, 2, 1),
                   share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to ``totals(source, source_size)``: one row per source.

    Sources in order take the weights in turn and split ``share`` times all words
    by weight.  No target exceeds ``most`` times its source; the excess goes to
    the others by weight until none is above.  That fill level is solved directly:
    sorted by capacity per weight, the full sources come first.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    t = totals.select("*", weight.alias("_w"), (F.col("source_size") * most).alias("_cap"))
    everything = Window.partitionBy(F.lit(1))
    filling = (Window.partitionBy(F.lit(1)).orderBy(F.col("_cap") / F.col("_w"), "source")
               .rowsBetween(Window.unboundedPreceding, 0))
    t = t.select("*", (share * F.sum("source_size").over(everything)).alias("_budget"),
                 (F.sum("_cap").over(filling) + F.col("_cap") / F.col("_w")
                  * (F.sum("_w").over(everything) - F.sum("_w").over(filling))).alias("_used"))
    full = F.col("_used") <= F.col("_budget")
    left = F.col("_budget") - F.sum(F.when(full, F.col("_cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(full, 0.0).otherwise(F.col("_w"))).over(everything)
    target = F.when(full, F.col("_cap")).otherwise(left * F.col("_w") / open_weight)
    return t.select(*totals.columns, target.alias("target"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: source_size, target, rounds and threshold.

    ``sized`` has source, hash (see :func:`hash_of`) and size.  Every document is
    taken ``rounds`` times, and once more if its hash is below ``threshold``.
    Buckets are refined until no boundary bucket holds more than one document;
    that document is taken if this brings the source nearer to its target.
    """
    rounds = F.when(F.col("source_size") > 0,
                    F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = stored(targets.select("*", rounds.cast("bigint").alias("rounds")).select(
        "*", (F.col("target") - F.col("rounds") * F.col("source_size")).alias("_left"),
        F.lit(0).cast("bigint").alias("threshold"), F.lit(2).cast("bigint").alias("_docs")),
        "mix_budgets")
    for low in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        bounds = found.select(F.col("source").alias("_s"), "threshold", "_left", "_docs")
        inside = sized.join(bounds, F.col("source").eqNullSafe(F.col("_s")) & (F.col("_docs") > 1)
                            & (F.shiftright("hash", low + STEP_BITS)
                               == F.shiftright("threshold", low + STEP_BITS)))
        sums = inside.groupBy("_s", F.shiftright("hash", low).alias("bucket")).agg(
            F.sum("size").alias("_size"), F.count(F.lit(1)).alias("_n"),
            F.first("_left").alias("_left"))
        before = F.sum("_size").over(Window.partitionBy("_s").orderBy("bucket")) - F.col("_size")
        boundary = (sums.withColumn("_before", before)
                    .where((F.col("_before") <= F.col("_left"))
                           & (F.col("_before") + F.col("_size") > F.col("_left")))
                    .select("_s", F.shiftleft("bucket", low).alias("_t"), "_size", "_n",
                            (F.col("_left") - F.col("_before")).alias("_rest"), F.lit(low)
                            .alias("_low")))
        take = (F.col("_n") == 1) & (F.col("_rest") * 2 >= F.col("_size"))
        step = F.shiftleft(F.lit(1).cast("bigint"), low)
        found = stored(found.join(boundary, F.col("source").eqNullSafe(F.col("_s")), "left").select(
            "source", "source_size", "target", "rounds",
            F.coalesce("_rest", "_left").alias("_left"),
            F.when(take, F.col("_t") + step).otherwise(F.coalesce("_t", "threshold"))
            .alias("threshold"),
            F.coalesce("_n", F.lit(0)).cast("bigint").alias("_docs")), "mix_budgets")
        if found.where(F.col("_docs") > 1).isEmpty():
            break
    return found.drop("_left", "_docs")


def budgets(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
            most: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """(sizes, thresholds) of ``docs(doc_id, source, text)``."""
    sized = stored(docs.select("doc_id", "source", hash_of(F.col("doc_id")).alias("hash"),
                               count_words(F.col("text")).alias("size")), "mix_sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sized, thresholds(sized, source_targets(totals, weights, share, most))


def copies(hash_: Column) -> Column:
    """How often a document is taken, beside its source's row of thresholds."""
    return F.col("rounds") + F.when(hash_ < F.col("threshold"), 1).otherwise(0)


def document_shares(docs: DataFrame, **options) -> DataFrame:
    """Per document: doc_id, source, size, source_size, target and taken words."""
    sized, found = budgets(docs, **options)
    found = found.withColumnRenamed("source", "_s")
    return sized.join(found, F.col("source").eqNullSafe(F.col("_s"))).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("size") * copies(F.col("hash"))).alias("taken"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as it is taken."""
    _, found = budgets(docs, **options)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))
    taken = rows.join(found, F.col("_row.source").eqNullSafe(F.col("source")))
    n = copies(hash_of(F.col("_row.doc_id"))).cast("int")
    return (taken.select("_row", F.explode(F.array_repeat(F.lit(0), n)).alias("_copy"))
            .select("_row.*"))
