"""Rows that are grouped go to more tasks as they grow in number."""

import pytest

from reelgraph.operators import matches, metadata, pairing
from reelgraph.plans import linking, model
from reelgraph.sources.tables import (CREDITS_SCHEMA, METADATA_SCHEMA, MOVIES_SCHEMA,
                                      PERSONS_SCHEMA, Graph)

PEOPLE, FILMS = 12, 40


@pytest.fixture
def tables(spark):
    # Made-up graph: twelve people act in forty films, which three of them direct.
    persons = spark.createDataFrame(
        [(i, i, f"P{i}", ["Actor", "Director"], None, None) for i in range(PEOPLE)], PERSONS_SCHEMA)
    films = range(100, 100 + FILMS)
    movies = spark.createDataFrame([(f, f"tt{f:07d}", None, None, None, None) for f in films],
                                   MOVIES_SCHEMA)
    credits = ([(i, f, "ACTS_IN", None) for f in films for i in range(PEOPLE)]
               + [(f % 3, f, "DIRECTED", None) for f in films])
    meta = spark.createDataFrame(
        [(f"tt{f:07d}", None, None, None, None, f, 1, None, None) for f in films], METADATA_SCHEMA)
    return Graph(persons, movies, spark.createDataFrame(credits, CREDITS_SCHEMA)), meta


@pytest.fixture
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(pairing, "TASK_ROWS", 1)
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rated(meta):
    return meta.selectExpr("imdb_id", "title", "release_date",
                           "cast(revenue % 7 as decimal(18,6)) as vote_average", "vote_count",
                           "revenue", "budget", "popularity", "overview")


def test_credits_and_metadata(tables, small_tasks):
    g, meta = tables
    assert matches.role_edges(g).rdd.getNumPartitions() == PEOPLE * FILMS > small_tasks
    assert metadata.measures_by_key(meta).rdd.getNumPartitions() == FILMS > small_tasks


def test_credits_of_a_frequent_person_go_to_many_tasks(spark, monkeypatch, small_tasks):
    monkeypatch.setattr(pairing, "TASK_ROWS", 20)
    # Made-up credits: person 0 has half of them, person 9 isn't known.
    many = spark.createDataFrame([(0 if f % 2 else f % 10, f) for f in range(400)] + [(9, 1)],
                                 "person_node bigint, movie_node bigint")
    few = spark.createDataFrame([(i, f"P{i}") for i in range(9)], "person_node bigint, name string")
    joined = pairing.joined_evenly(many, few, "person_node", 401)
    parts = joined.rdd.glom().map(len).collect()
    assert len(parts) == 21 > small_tasks and max(parts) < 120
    want = many.join(few, "person_node")
    assert joined.columns == want.columns
    assert sorted(joined.collect()) == sorted(want.collect())


def test_persons_join_credits_evenly(tables, monkeypatch, small_tasks):
    g, _ = tables
    monkeypatch.setattr(pairing, "TASK_ROWS", 30)
    dealt = []
    evenly = matches.joined_evenly
    monkeypatch.setattr(matches, "joined_evenly",
                        lambda *args: dealt.append(evenly(*args)) or dealt[-1])
    counts, _ = matches.group_film_counts(g)
    assert counts.count() == matches.distinct_actor_films(g).count() == PEOPLE * FILMS
    assert [d.rdd.getNumPartitions() for d in dealt] == [PEOPLE * FILMS // 30] * 2


def test_merged_credits(tables, monkeypatch, small_tasks):
    g, _ = tables
    monkeypatch.setattr(pairing, "TASK_ROWS", 10)
    moved = linking.merged_credits(g, linking.merged_persons(g.persons))
    assert moved.rdd.getNumPartitions() == (PEOPLE + 1) * FILMS // 10 > small_tasks
    assert moved.count() == (PEOPLE + 1) * FILMS


def test_film_features_are_made_once(tables, capsys):
    g, meta = tables
    scored = model.vote_from_cast_model(g, rated(meta))
    assert scored.count() == FILMS
    capsys.readouterr()
    scored.explain()
    assert "Join" not in capsys.readouterr().out
