"""Answers on the hand-built graph, worked out by hand from the definitions."""

import os

import pytest
from reelgraph.plans import answers, leaderboards

from .fixture_graph import fixture


@pytest.fixture(scope="module")
def gm(spark):
    return fixture(spark)


def one(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == 1
    return rows[0]


@pytest.mark.parametrize("name,expected", [
    ("Ana", (8.4, 6)), ("Bruno", (6.666666666666667, 3)), ('Eva "E"', (None, 1)),
    ("Gil", (None, 0)), ("ana", (None, 0)),
])
def test_actor_avg_vote(gm, name, expected):
    assert one(answers.actor_avg_vote(*gm, name)) == pytest.approx(expected)


def test_actor_avg_revenue(gm):
    assert one(answers.actor_avg_revenue(*gm, "Ana")) == (100.0, 6)


@pytest.mark.parametrize("name,expected", [
    ("Davi", (7.0, 3)), ("Célia", (9.333333333333334, 3))])
def test_director_avg_vote(gm, name, expected):
    assert one(answers.director_avg_vote(*gm, name)) == pytest.approx(expected)


def test_director_avg_revenue(gm):
    assert one(answers.director_avg_revenue(*gm, "Davi")) == (200.0, 3)


def test_director_avg_profit_is_a_difference_of_means(gm):
    assert one(answers.director_avg_profit(*gm, "Davi")) == (200.0, 35.0, 165.0, 3)
    assert one(answers.director_avg_profit(*gm, "Fábio")) == (None, None, None, 0)


def test_director_avg_film_profit_is_a_mean_of_differences(gm):
    assert one(answers.director_avg_film_profit(*gm, "Davi")) == (60.0, 3)


def test_top_actors_by_popularity(gm):
    rows = [tuple(r) for r in leaderboards.top_actors_by_popularity(*gm).collect()]
    assert rows == [(1, 2, "Bruno", 20.0), (2, 1, "Ana", 16.0), (3, 3, "Célia", 15.0),
                    (4, 5, "Ana", 4.0), (5, 6, 'Eva "E"', None)]


def test_json_renderings_keep_nulls(gm):
    import json
    g, meta = gm
    obj = json.loads(one(answers.actor_avg_vote_json(g, meta, 'Eva "E"'))[0])
    assert obj == {"vote_average": None, "count_movies": 1}
    arr = json.loads(one(leaderboards.top_actors_json(g, meta))[0])
    assert [o["actor_id"] for o in arr] == [2, 1, 3, 5, 6]
    assert arr[4] == {"actor_id": 6, "name": 'Eva "E"', "popularity": None}
