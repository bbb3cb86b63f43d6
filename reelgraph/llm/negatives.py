"""Hard negatives for contrastive training: the rows of other labels that an anchor
takes almost for its own.

Vectors are scaled to whole numbers, so scores are exact and ties are real ties.
Scores come from matrix products in a residue number system: the vectors' remainders
for a few small primes are multiplied as 32-bit floats, too small to lose a digit, and
Chinese remaindering puts the signed 64-bit scores together again.

Every anchor is compared with every row.  Rows and anchors are dealt into parts of
bounded size, and each task compares one part of the rows with one of the anchors.
It passes on only what may be among an anchor's best.  A first run finds each anchor's
positives, a second the negatives in the window of scores below each positive.

Edge cases: rows with a null label, a null vector or a component that is null, not
finite or too large for 64-bit scores take no part.  Shorter vectors are continued with
zeros.  Repeated rows are rows of their own, so a copy of an anchor is its first
positive.  Equal scores stand by vec_id.  Without anchors, or rows of another label,
the result is empty.  Other columns, whatever their names, are not read.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..settings import stored

#: Rows and anchors of one task, and of the matrices that it multiplies at once.
ROWS, ANCHORS = 8192, 16384
BLOCK_ROWS, BLOCK_ANCHORS = 4096, 256
#: Components summed at once: with remainders below 128, sums stay below 2^24, up to
#: which 32-bit floats are exact.
SLICE = 1024
LOWEST = np.iinfo(np.int64).min


def primes_for(bound: int) -> list[int]:
    """Odd primes below 256, largest first, that tell whole numbers up to ``bound`` and
    their negatives apart."""
    chosen: list[int] = []
    for p in range(255, 2, -2):
        if math.prod(chosen) > 2 * bound:
            break
        if all(p % d for d in range(3, 16, 2) if d < p):
            chosen.append(p)
    return chosen


def _balanced(x: np.ndarray, p: int) -> np.ndarray:
    """Remainders from -(p - 1) / 2 to (p - 1) / 2."""
    return (x + p // 2) % p - p // 2


def remainders(vectors: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    return [_balanced(vectors.astype(np.int64), p).astype(np.float32) for p in primes]


def exact_scores(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of two lists of vectors from their :func:`remainders`.

    Each prime adds one digit in mixed radix.  Digits may be negative, so their sum is
    the signed score itself.
    """
    digits: list[np.ndarray] = []
    scores, step = np.zeros((len(a[0]), len(b[0])), np.int64), 1
    for i, p in enumerate(primes):
        digit = np.zeros(scores.shape, np.int32)
        for at in range(0, a[i].shape[1], SLICE):
            product = a[i][:, at:at + SLICE] @ b[i][:, at:at + SLICE].T
            digit = _balanced(digit + product.astype(np.int32), p)
        for q, known in zip(primes, digits):
            digit = _balanced((digit - known) * pow(q, -1, p), p)
        digits.append(digit)
        scores += digit.astype(np.int64) * ((step + 2 ** 63) % 2 ** 64 - 2 ** 63)
        step *= p
    return scores


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(line, column) of the ``k`` highest allowed scores of each line, earlier columns
    first where scores are equal."""
    if scores.shape[1] > k:
        masked = np.where(allowed, scores, LOWEST)
        allowed = allowed & (masked >= np.partition(masked, -k, axis=1)[:, -k][:, None])
    line, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[line, column], line))
    line, column = line[order], column[order]
    nth = np.arange(len(line)) - np.searchsorted(line, line)
    return line[nth < k], column[nth < k]


def _matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)


def _pick_positives(scores, rows, anchors, k):
    same = anchors["label"][:, None] == rows["label"]
    line, column = highest(scores, same & (anchors["row"][:, None] != rows["row"]), k)
    yield 0, line, column


def _percent(scores: np.ndarray, percent: int) -> np.ndarray:
    """The share rounded down, without exceeding 64 bits on the way."""
    return scores // 100 * percent + scores % 100 * percent // 100


def _pick_negatives(window, scores, rows, anchors, k):
    other = anchors["label"][:, None] != rows["label"]
    for nth, positive in enumerate(anchors["positive"].T[:, :, None]):
        low, high = -_percent(-positive, window[0]), _percent(positive, window[1])
        inside = (scores >= low) & (scores <= high) & (positive != LOWEST)
        yield nth, *highest(scores, other & inside, k)


FOUND = "anchor bigint, nth int, vec_id bigint, row bigint, score bigint"


def _compare(rows: DataFrame, anchors: DataFrame, counts: tuple[int, int], primes: list[int],
             pick: Callable[..., Iterator], k: int) -> DataFrame:
    """What ``pick`` takes from the scores of all anchors and rows, part by part."""
    row_parts, anchor_parts = -(-counts[0] // ROWS), -(-counts[1] // ANCHORS)

    def compare(row_part: pa.Table, anchor_part: pa.Table) -> pa.Table:
        out = [[np.empty(0, np.int64)] for _ in range(5)]
        if len(row_part) and len(anchor_part):
            row_part = row_part.sort_by([("vec_id", "ascending"), ("row", "ascending")])
            r = {c: row_part[c].to_numpy() for c in ("vec_id", "row", "label")}
            a = {c: anchor_part[c].to_numpy() for c in ("row", "label")}
            if "positive" in anchor_part.column_names:
                a["positive"] = _matrix(anchor_part["positive"])
            right, left = (remainders(_matrix(t["v"]), primes) for t in (row_part, anchor_part))
            for i in range(0, len(anchor_part), BLOCK_ANCHORS):
                some = {c: v[i:i + BLOCK_ANCHORS] for c, v in a.items()}
                for j in range(0, len(row_part), BLOCK_ROWS):
                    block = {c: v[j:j + BLOCK_ROWS] for c, v in r.items()}
                    scores = exact_scores([x[i:i + BLOCK_ANCHORS] for x in left],
                                          [x[j:j + BLOCK_ROWS] for x in right], primes)
                    for nth, line, column in pick(scores, block, some, k):
                        for values, found in zip(out, (
                                some["row"][line], np.full(len(line), nth), block["vec_id"][column],
                                block["row"][column], scores[line, column])):
                            values.append(found)
        names = ("anchor", "nth", "vec_id", "row", "score")
        return pa.table({n: pa.array(np.concatenate(v), pa.int32() if n == "nth" else pa.int64())
                         for n, v in zip(names, out)})

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.select("*", (F.col("row") % parts).alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(copies - 1))
                                   .cast("array<bigint>")).alias(other))

    left = dealt(rows, "_r", row_parts, "_a", anchor_parts)
    right = dealt(anchors, "_a", anchor_parts, "_r", row_parts)
    found = (left.groupBy("_r", "_a").cogroup(right.groupBy("_r", "_a"))
             .applyInArrow(compare, FOUND))
    best = Window.partitionBy("anchor", "nth").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(row, vec_id, label, v): the usable rows with components as whole numbers."""
    size = vectors.agg(F.max(F.size("embedding"))).first()[0] or 0
    limit = min(math.isqrt((2 ** 63 - 1) // max(size, 1)), 2 ** 31 - 1)
    usable = F.forall("embedding", lambda x: F.coalesce(
        F.abs(x.cast("double") * scale) < limit, F.lit(False)))
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int"))
    return stored(vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & usable)
                  .select(F.monotonically_increasing_id().alias("row"),
                          F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"),
                          F.concat(v, F.array_repeat(F.lit(0), F.lit(size) - F.size("embedding")))
                          .alias("v")), "vectors")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256) -> DataFrame:
    """The hardest ``negatives`` for each anchor and each of its first ``positives``.

    ``vectors`` has vec_id, embedding and label, ``is_anchor`` is a condition on vec_id.
    Positives are the anchor's best rows of its label.  Negatives are the best rows of
    other labels whose score is within ``window``, in percent of the positive's.

    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score.
    """
    rows = whole_vectors(vectors, scale)
    anchors = stored(rows.where(is_anchor), "anchors")
    n, size, largest = rows.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(F.greatest(
        F.array_max("v"), -F.array_min("v")))).first()
    counts = max(n, 1), max(anchors.count(), 1)
    primes = primes_for((size or 0) * (largest or 0) ** 2)

    own = _compare(rows, anchors, counts, primes, _pick_positives, positives)
    own = own.groupBy("anchor").agg(F.array_sort(F.collect_list(F.struct(
        "rank", F.col("vec_id").alias("id"), "score"))).alias("positives"))
    scores = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(
        F.get("positives", i)["score"], F.lit(int(LOWEST))))
    own = stored(own.select(F.col("anchor").alias("row"), "positives", scores.alias("positive")),
                 "positives")
    found = _compare(rows, anchors.join(own.drop("positives"), "row"), counts, primes,
                     partial(_pick_negatives, window), negatives)
    ids = anchors.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    chosen = F.col("positives")[F.col("nth")]
    return (found.join(own.select(F.col("row").alias("anchor"), "positives"), "anchor")
            .join(ids, "anchor")
            .select("anchor_id", chosen["id"].alias("positive_id"), F.col("rank").cast("int"),
                    F.col("vec_id").alias("negative_id"), chosen["score"].alias("positive_score"),
                    F.col("score").alias("negative_score")))
