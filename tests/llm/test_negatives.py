"""Hard negatives against all scores in Python's whole numbers."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelgraph.llm import negatives


@settings(max_examples=50, deadline=None)
@given(st.integers(1, 40), st.integers(1, 2 ** 29), st.integers(0, 2 ** 32))
def test_scores_are_exact(size, largest, seed):
    rng = np.random.default_rng(seed)
    a, b = (rng.integers(-largest, largest, (n, size), endpoint=True) for n in (3, 5))
    a[0], b[0] = largest, -largest
    largest = min(largest, math.isqrt((2 ** 63 - 1) // size))
    a, b = np.clip(a, -largest, largest), np.clip(b, -largest, largest)
    primes = negatives.primes_for(size * largest ** 2)
    got = negatives.exact_scores(negatives.remainders(a, primes), negatives.remainders(b, primes),
                                 primes)
    want = [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]
    assert got.tolist() == want


def test_long_vectors_are_summed_in_slices():
    a = np.full((1, 3 * negatives.SLICE + 1), 127)
    primes = negatives.primes_for(a.size * 127 ** 2)
    parts = negatives.remainders(a, primes)
    assert negatives.exact_scores(parts, parts, primes).tolist() == [[a.size * 127 ** 2]]


def expected(rows, positives=5, wanted=3):
    used = []
    for vec_id, v, label in rows:
        if vec_id is None or v is None or label is None:
            continue
        if all(x is not None and abs(x) < 1e6 for x in v):
            used.append((vec_id, [math.floor(256 * x) for x in v], label))
    out = []
    for i, (anchor, v, label) in enumerate(used):
        if anchor % 50:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), other, j, mine == label)
                        for j, (other, w, mine) in enumerate(used) if j != i)
        for p, positive, _, _ in [s for s in scored if s[3]][:positives]:
            fit = [s for s in scored if not s[3] and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(anchor, positive, rank, s[1], -p, -s[0])
                    for rank, s in enumerate(fit[:wanted], 1)]
    return sorted(out)


def mined(spark, rows, **options):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    df = df.selectExpr("*", "1 AS row", "'x' AS anchor", "2 AS v", "3 AS rank").repartition(3)
    found = negatives.hard_negatives(df, F.col("vec_id") % 50 == 0, **options)
    return sorted(tuple(r) for r in found.collect())


def test_equals_all_scores(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(4, 6))
    rows = [(i, (centres[i % 4] + rng.normal(size=6)).tolist(), int(rng.integers(4)))
            for i in range(700)]
    rows += [(i, rows[0][1], i % 3) for i in range(700, 740)]
    rows += [rows[50], rows[51], rows[0]]
    rows += [(750, None, 1), (800, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (850, [], 1),
             (900, [math.nan] * 6, 1), (950, [math.inf] * 6, 1), (1000, [1.0, 2.0], 1),
             (1050, [1.0] * 6, None), (None, [1.0] * 6, 2), (1100, [3e38] * 6, 1),
             (1150, [-1.0] * 6, 9)]
    rows = [(i, v and np.float32(v).tolist() if v and None not in v else v, label)
            for i, v, label in rows]
    want = expected(rows)
    assert len(want) > 100
    assert mined(spark, rows) == want
    monkeypatch.setattr(negatives, "ROWS", 100)
    monkeypatch.setattr(negatives, "ANCHORS", 4)
    assert mined(spark, rows) == want


def test_without_rows_anchors_or_other_labels(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(i, [1.0, 2.0], i % 2) for i in range(1, 9)]) == []
    assert mined(spark, [(50 * i, [1.0, 2.0], 1) for i in range(9)]) == []
    assert mined(spark, [(50, [1.0], 1), (1, [1.0], 1), (2, [0.5], 2), (3, [1.0], 2)]) == [
        (50, 1, 1, 2, 256 ** 2, 128 * 256)]
