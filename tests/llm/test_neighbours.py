"""Links and groups against a comparison of all vectors."""

import numpy as np

from reelgraph.llm import neighbours


def _brute(rows, threshold):
    good = {}
    for i, (_, e) in enumerate(rows):
        x = np.array([np.nan if c is None else c for c in e or [np.nan]], float)
        if np.isfinite(x).all() and x.any():
            good[i] = x / np.linalg.norm(x)
    links = {i: {j for j in good if j != i and len(good[i]) == len(good[j])
                 and good[i] @ good[j] >= threshold} for i in good}
    out = []
    for i, (vec, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            for j in links.get(todo.pop(), ()):
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        first = min(rows[j][0] for j in seen)
        out.append((vec, len(links.get(i, ())), first, first == vec))
    return sorted(out)


def test_links_and_groups(spark):
    rnd = np.random.default_rng(3)
    centres = rnd.normal(size=(200, 16))
    x = np.concatenate([
        centres, centres[rnd.integers(0, 20, 600)] + 0.2 * rnd.normal(size=(600, 16)),
        centres[0] + 0.05 * rnd.normal(size=(300, 16)), np.repeat(centres[50:51], 40, 0)])
    rows = [(i, e.astype(np.float32).tolist()) for i, e in enumerate(x)]
    rows += [(5000, None), (5001, []), (5002, [0.0] * 16), (5003, [None] + [1.0] * 15),
             (5004, [float("nan")] * 16), (5005, [float("inf")] + [0.0] * 15), (5006, [1.0, 2.0]),
             (5007, [2.0, 4.0]), (5008, [1e30] * 16)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>").selectExpr(
        "*", "1 AS v", "2 AS id").repartition(3)
    rows = [(i, e and [None if c is None else float(np.float32(c)) for c in e]) for i, e in rows]
    found = neighbours.near_duplicates(df, 0.95)
    got = sorted((r.vec_id, r.n_links, r.component_id, r.kept) for r in found.collect())
    want = _brute(rows, 0.95)
    assert sum(w[1] for w in want) > 100_000
    assert got == want


def test_links_between_groups_larger_than_the_lists(spark):
    # Twice 20 vectors closer to each other than to the other 20, all of them linked.
    rnd = np.random.default_rng(5)
    centres = np.zeros((2, 32))
    centres[:, 0], centres[1, 1] = 1, 0.2
    x = np.repeat(centres, 20, 0) + 0.002 * rnd.normal(size=(40, 32))
    far = rnd.normal(size=(60, 32))
    rows = [(i, e.tolist()) for i, e in enumerate(np.concatenate([x, far]))]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = sorted(map(tuple, neighbours.near_duplicates(df, 0.95).collect()))
    assert got[:40] == [(i, 39, 0, i == 0) for i in range(40)]
    assert got == _brute(rows, 0.95)


def test_the_audit_sees_lost_pairs_beside_a_large_group(spark):
    rnd = np.random.default_rng(6)
    pairs = np.repeat(rnd.normal(size=(50, 32)), 2, 0) + 0.01 * rnd.normal(size=(100, 32))
    group = rnd.normal(size=32) + 0.01 * rnd.normal(size=(300, 32))
    x = np.concatenate([group, pairs])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    points = spark.createDataFrame([(i, bytearray(e.tobytes()), 1) for i, e in enumerate(x)],
                                   "id bigint, v binary, copies bigint")
    links = spark.createDataFrame([(i, 299 if i < 300 else 1) for i in range(400)],
                                  "id bigint, links bigint")
    assert neighbours.audit(points, links, 0.95) == 1
    assert neighbours.audit(points, links.where("id < 300"), 0.95) == 0.75


def test_more_points_get_more_projections():
    assert [neighbours.projections(n) for n in (0, 100_000, 200_000, 10_000_000)] == [4, 4, 5, 11]


def test_no_links_and_nothing(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0])],
                               "vec_id bigint, embedding array<double>")
    assert sorted(map(tuple, neighbours.near_duplicates(df).collect())) == [
        (1, 0, 1, True), (2, 0, 2, True)]
    assert neighbours.near_duplicates(df.where("1 = 0")).count() == 0
