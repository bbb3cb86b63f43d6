"""Film links rule by rule, merged people, and frequent keys cut into blocks.

All titles, names and keys are made up for the tests.
"""

import datetime as dt
import random

from reelgraph.operators import pairing
from reelgraph.plans import linking, recommendations
from reelgraph.sources.tables import (CREDITS_SCHEMA, METADATA_SCHEMA, MOVIES_SCHEMA,
                                      PERSONS_SCHEMA, Graph)

DAY = dt.date(2001, 2, 3)


def _movies(spark, rows):
    return spark.createDataFrame([(n, k, t, d, None, None) for n, k, t, d in rows], MOVIES_SCHEMA)


def _meta(spark, rows):
    return spark.createDataFrame(
        [(k, t, d, None, None, i, None, None, None) for i, (k, t, d) in enumerate(rows)],
        METADATA_SCHEMA)


def test_each_rule_works_on_what_is_left(spark):
    movies = _movies(spark, [
        (1, "tt1", "A", DAY), (2, " TT1 ", "B", DAY), (3, "22", "C", DAY), (4, None, "D", DAY),
        (5, "tt9", "A", DAY), (6, " ", "E", None), (7, None, None, DAY), (8, "", "F", DAY)])
    meta = _meta(spark, [
        ("tt1", "A", DAY), ("tt1", "A", DAY), ("tt22 ", "D", DAY), ("tt5", "D", DAY),
        (None, "D", DAY), ("", "E", None), (None, None, DAY), ("TT1", "x", DAY), ("  ", "x", DAY)])
    found = sorted((r.node_id, r.method, r.revenue if r.revenue is not None else -1)
                   for r in linking.link_films_to_metadata(movies, meta).collect())
    assert found == [
        (1, "exact", 0), (1, "exact", 1), (2, "repaired", 0), (2, "repaired", 1),
        (2, "repaired", 7), (3, "repaired", 2), (4, "title", 3), (4, "title", 4),
        (5, "none", -1), (6, "none", -1), (7, "none", -1), (8, "exact", 5)]


def test_merged_people_keep_labels_and_edges(spark):
    persons = spark.createDataFrame([
        (5, 1, "Ann", ["Actor"], None, None), (3, 1, "Ann", ["Director", "Actor"], None, "life"),
        (4, 1, "Bob", [], None, None), (6, None, "Ann", ["Actor"], None, None),
        (7, None, "Ann", ["Actor"], None, None), (8, 2, None, ["Actor"], DAY, None),
        (9, 2, None, ["User"], None, None)], PERSONS_SCHEMA)
    movies = _movies(spark, [(100, "tt1", None, None)])
    credits = spark.createDataFrame(
        [(p, 100, "ACTS_IN", None) for p in (5, 3, 3, 4, 6, 7, 8, 9, 999)]
        + [(5, 100, "ACTS_IN", "x"), (5, 101, "ACTS_IN", None)], CREDITS_SCHEMA)
    people = linking.merged_persons(persons)
    assert sorted((r.node_id, r.labels, r.birthday, r.biography) for r in people.collect()) == [
        (3, ["Actor", "Director"], None, "life"), (4, [], None, None), (6, ["Actor"], None, None),
        (7, ["Actor"], None, None), (8, ["Actor", "User"], DAY, None)]
    rows = linking.merged_credits(Graph(persons, movies, credits), people).collect()
    assert sorted((r.person_node, r.role or "", r.edges) for r in rows) == [
        (3, "", 3), (3, "x", 1), (4, "", 1), (6, "", 1), (7, "", 1), (8, "", 2)]


def test_frequent_keys_in_blocks_join_alike(spark, monkeypatch):
    rnd = random.Random(1)
    rows = [(rnd.choice([1, 1, 1, 2, 3]), i) for i in range(200)]
    left = spark.createDataFrame(rows, "k int, a int")
    right = spark.createDataFrame(rows[:90] + [(4, 4)], "k int, b int")
    want = sorted(map(tuple, left.join(right, "k").collect()))
    monkeypatch.setattr(pairing, "BLOCK", 20)
    joined = pairing.joined_in_blocks(left, right, "k")
    assert sorted(map(tuple, joined.collect())) == want


def test_recommendations_equal_going_person_by_person(spark, monkeypatch):
    rnd = random.Random(2)
    rated = {p: {rnd.choice([100, 101, rnd.randrange(100, 130)]) for _ in range(rnd.randrange(1, 9))}
             for p in range(25)}
    persons = spark.createDataFrame([(p, p, None, [], None, None) for p in rated], PERSONS_SCHEMA)
    movies = _movies(spark, [(f, None, f"film {f}", None) for f in range(100, 130)])
    credits = spark.createDataFrame(
        [(p, f, "RATED", None) for p, films in rated.items() for f in films] * 2
        + [(77, 100, "RATED", None), (1, 555, "RATED", None)], CREDITS_SCHEMA)
    want = {}
    for p, own in rated.items():
        scores = {f: sum(len(own & rated[q]) for q in rated if f in rated[q]) for f in range(100, 130)}
        best = sorted((-s, f) for f, s in scores.items() if s and f not in own)[:10]
        want |= {(p, i + 1): (f, f"film {f}", -s) for i, (s, f) in enumerate(best)}
    monkeypatch.setattr(pairing, "BLOCK", 5)
    rows = recommendations.recommend_films(Graph(persons, movies, credits)).collect()
    assert {(r.person_node, r.rank): (r.movie_node, r.title, r.score) for r in rows} == want
