"""Components against a plain union-find, on chains, hubs and random graphs."""

import random

from reelgraph.operators.components import smallest_reachable


def _expected(edges):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, b in edges:
        if a is not None and b is not None and a != b:
            a, b = sorted((find(a), find(b)))
            root[b] = a
    return {x: find(x) for x in root}


def _got(spark, edges):
    df = spark.createDataFrame(edges, "node_a bigint, node_b bigint")
    rows = smallest_reachable(df).collect()
    assert len(rows) == len({r.node_id for r in rows})
    return {r.node_id: r.component for r in rows}


def test_long_chain_with_shuffled_ids(spark):
    ids = list(range(2000))
    random.Random(5).shuffle(ids)
    edges = list(zip(ids, ids[1:]))
    assert _got(spark, edges) == {i: 0 for i in ids}


def test_random_graph_hub_repeats_loops_and_nulls(spark):
    rnd = random.Random(1)
    edges = [(rnd.randrange(600), rnd.randrange(600)) for _ in range(330)]
    edges += [(7000, i) for i in range(7001, 7300)] + edges[:20]
    edges += [(5, 5), (None, 3), (9001, 9000)]
    assert _got(spark, edges) == _expected(edges)


def test_no_edges(spark):
    assert _got(spark, []) == {}
