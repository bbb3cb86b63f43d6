"""Graph algorithms and estimates against brute force on the same data."""

import collections
import math
import os

import numpy as np
import pytest

from reelgraph import jobs
from reelgraph.plans import estimates
from reelgraph.sources.tables import (CREDITS_SCHEMA, MOVIES_SCHEMA, PERSONS_SCHEMA,
                                      Graph)

from .compare import duck
from .conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_approx_distinct_coactors_within_bounds(spark, root):
    exact = {r["node_id"]: (r["films"], r["coactors"])
             for r in jobs.distinct_coactor_counts(spark, root).collect()}
    est = {r["node_id"]: (r["films"], r["coactors_est"])
           for r in jobs.approx_distinct_coactors(spark, root).collect()}
    assert set(est) == set(exact)
    close = 0
    for node, (films, c) in exact.items():
        f2, e = est[node]
        assert f2 == films
        assert abs(e - c) <= 0.2 * c + 2
        close += abs(e - c) <= 0.05 * c + 1
    assert close >= 0.95 * len(exact)


def _rank_ok(values, v, q):
    s = sorted(values)
    n = len(s)
    ranks = [i + 1 for i, x in enumerate(s) if x == v]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approx_median_vote_rank(spark, root):
    votes = collections.defaultdict(list)
    for node, v in duck(root).execute(estimates.DIRECTOR_VOTES_SQL).fetchall():
        votes[node].append(v)
    got = jobs.approx_median_vote_by_director(spark, root).collect()
    assert {r["node_id"] for r in got} == set(votes)
    for r in got:
        assert r["n"] == len(votes[r["node_id"]])
        assert _rank_ok(votes[r["node_id"]], r["median_est"], 0.5)


def test_approx_revenue_quantiles_rank(spark, root):
    rows = duck(root).execute("""
        SELECT CAST(year(m.released) AS INTEGER), md.revenue FROM movies m
        JOIN movie_metadata md ON md.imdb_id = m.imdb_id
        WHERE m.released IS NOT NULL AND md.revenue > 0""").fetchall()
    by_year = collections.defaultdict(list)
    for y, v in rows:
        by_year[y].append(v)
    got = jobs.approx_revenue_quantiles_by_year(spark, root).collect()
    assert {r["year"] for r in got} == set(by_year)
    for r in got:
        vals = by_year[r["year"]]
        assert r["n"] == len(vals)
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, r[c], q)


def test_heavy_actors_bounds(spark, root):
    counts = dict(duck(root).execute(
        "SELECT person_node, count(*) FROM credits WHERE rel_type = 'ACTS_IN' "
        "GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["person_node"]: r["credits_est"]
           for r in jobs.approx_heavy_actors(spark, root).collect()}
    for node, c in counts.items():
        if c >= 0.001 * total:
            assert node in got
        if c < 0.0009 * total:
            assert node not in got
    for node, e in got.items():
        assert abs(e - counts[node]) <= 0.0001 * total


def _clique_graph(spark):
    # Made-up graph: two five-actor casts that each share three films, and
    # one film bridging actor 5 and actor 6; actor 11 acts alone.
    persons = spark.createDataFrame(
        [(i, i, f"A{i}", ["Actor"], None, None) for i in range(1, 12)], PERSONS_SCHEMA)
    films = [101, 102, 103, 201, 202, 203, 300, 400]
    movies = spark.createDataFrame([(f, f"tt{f:07d}", None, None, None, None)
                                    for f in films], MOVIES_SCHEMA)
    credits = ([(a, f, "ACTS_IN", None) for f in (101, 102, 103) for a in range(1, 6)]
               + [(a, f, "ACTS_IN", None) for f in (201, 202, 203) for a in range(6, 11)]
               + [(5, 300, "ACTS_IN", None), (6, 300, "ACTS_IN", None),
                  (11, 400, "ACTS_IN", None)])
    return Graph(persons, movies, spark.createDataFrame(credits, CREDITS_SCHEMA))
