"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A table holds each fingerprint's Hamming distances to many reference
fingerprints (pivots), for the whole fingerprint and for each of its segments.
If two fingerprints differ in at most k of 64 bits, then

- of k + 2 segments at least two hold no difference, so in both all distances
  to the pivots are equal: the pairs to look at come from an equi-join on the
  distances of two segments;
- no whole distance differs by more than k (triangle inequality): the largest
  coordinate difference discards pairs without looking at the fingerprints.

The survivors are verified.  All three tests stand in the join, so it gives out
linked pairs only.  Equal fingerprints are one row of the table, so a group of
copies costs as much as one document.

Edge cases: a document without words, also a null text, has fingerprint zero
and links like any other.  Null ids get fingerprints but name no component.
Repeated rows share a component.  An empty table gives an empty result.
"""

from __future__ import annotations

import random
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import smallest_reachable
from ..settings import stored

SEED = 42
N_PIVOTS = 12


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles, as a signed 64-bit number.

    A-Z are lower-cased and words end at ASCII white space.  A bit is 1 if it is
    1 in over half of the shingles' XXH64 hashes, repeats included.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    h = np.array([digest(s, SEED) for s in shingles], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(h), 1 << 16):
        bits = np.unpackbits(h[at:at + (1 << 16)].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(h), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fp) for every row of ``docs(doc_id, text)``."""
    def rows(batches):
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            fps = pa.array((fingerprint(t.as_py(), shingle_words) for t in texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        rows, "doc_id bigint, fp bigint")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _segments(n: int) -> list[int]:
    """Masks that cut 64 bits into ``n`` nearly equal segments."""
    edges = [64 * i // n for i in range(n + 1)]
    return [_signed(((1 << hi) - 1) ^ ((1 << lo) - 1)) for lo, hi in zip(edges, edges[1:])]


def _packed(fp: Column, pivots: list[int], mask: int, width: int) -> Column:
    """Distances to the pivots under ``mask``, ``width`` bits each, as one number."""
    parts = [F.shiftleft(F.bit_count(fp.bitwiseXOR(F.lit(p)).bitwiseAND(F.lit(mask)))
                         .cast("bigint"), width * i) for i, p in enumerate(pivots)]
    return reduce(Column.bitwiseOR, parts)


def distance_table(points: DataFrame, max_bits: int) -> DataFrame:
    """``points(rep, fp)`` with distances to the pivots.

    near: an array with the packed distances of each segment; far_0, far_1: the
    packed distances of the whole fingerprint.
    """
    rnd = random.Random(SEED)
    pivots = [_signed(rnd.getrandbits(64)) for _ in range(N_PIVOTS)]
    width = (64 // (max_bits + 2) + 1).bit_length()
    per_number = 63 // width
    fp, half = F.col("fp"), N_PIVOTS // 2
    near = [F.struct(*[_packed(fp, pivots[i:i + per_number], m, width).alias(f"d{i}")
                       for i in range(0, N_PIVOTS, per_number)])
            for m in _segments(max_bits + 2)]
    return points.select("rep", "fp", F.array(*near).alias("near"),
                         _packed(fp, pivots[:half], -1, 8).alias("far_0"),
                         _packed(fp, pivots[half:], -1, 8).alias("far_1"))


def _coordinate(packed: Column, i: int) -> Column:
    return F.shiftright(packed, 8 * i).bitwiseAND(F.lit(255))


def linked_pairs(points: DataFrame, max_bits: int) -> DataFrame:
    """(node_a, node_b): reps of different fingerprints within ``max_bits`` bits."""
    near = F.col("near")
    keys = F.explode(F.array(*[
        F.struct(F.lit(i * 64 + j).alias("segments"), near[i].alias("x"), near[j].alias("y"))
        for i, j in combinations(range(max_bits + 2), 2)]))
    t = (distance_table(points, max_bits)
         .select("rep", "fp", "far_0", "far_1", keys.alias("key")))
    a, b = t.alias("a"), t.alias("b")
    apart = [F.abs(_coordinate(F.col(f"a.far_{n}"), i) - _coordinate(F.col(f"b.far_{n}"), i))
             for n in (0, 1) for i in range(N_PIVOTS // 2)]
    differing = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp")))
    return (a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp"))
                   & (F.greatest(*apart) <= max_bits) & (differing <= max_bits))
            .select(F.col("a.rep").alias("node_a"), F.col("b.rep").alias("node_b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per document: doc_id, fp and component_id.

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    component_id is the smallest doc_id reachable over links.
    """
    found = stored(fingerprints(docs, shingle_words), "fingerprints")
    points = stored(found.groupBy("fp").agg(F.min("doc_id").alias("rep")), "fingerprint_points")
    components = smallest_reachable(linked_pairs(points, max_bits))
    labels = points.join(components, points.rep == components.node_id, "left").select(
        "fp", F.coalesce("component", "rep").alias("component_id"))
    return found.join(labels, "fp").select("doc_id", "fp", "component_id")
