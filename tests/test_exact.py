"""Sums near a column's limits and exact ties.  All films here are made up."""

import json
from datetime import date
from decimal import Decimal

import pytest

from reelgraph.plans import answers, leaderboards, quality
from reelgraph.sources.feed_csv import read_metadata_csv
from reelgraph.sources.tables import (CREDITS_SCHEMA, METADATA_SCHEMA, MOVIES_SCHEMA,
                                      PERSONS_SCHEMA, Graph)


@pytest.fixture(scope="module")
def films(spark):
    """Ann and Bob share nine films, Ann and Cy one; Dee directs all."""
    people = [(i, i, n, ["Actor", "Director"], None, None) for i, n in enumerate(
        ["Ann", "Bob", "Cy", "Dee"])]
    movies = [(100 + i, f"tt{i:08d}", "t", date(2000, 1, 1), 90, "en") for i in range(10)]
    credits = [(0, m[0], "ACTS_IN", None) for m in movies] + [(3, m[0], "DIRECTED", None) for m in movies]
    credits += [(1, m[0], "ACTS_IN", None) for m in movies[:9]] + [(2, 109, "ACTS_IN", None)]
    big = Decimal("999999999999.999999")
    meta = [(m[1], "t", date(2000, 1, 1), Decimal("9.9"), 5, 9 * 10 ** 18, -9 * 10 ** 17, big, None)
            for m in movies]
    graph = Graph(spark.createDataFrame(people, PERSONS_SCHEMA),
                  spark.createDataFrame(movies, MOVIES_SCHEMA),
                  spark.createDataFrame(credits, CREDITS_SCHEMA))
    return graph, spark.createDataFrame(meta, METADATA_SCHEMA)


def test_large_measures_do_not_overflow(films):
    assert answers.actor_avg_revenue(*films, "Ann").first().revenue == 9e18
    assert answers.director_avg_film_profit(*films, "Dee").first().profit == 9.9e18
    top = leaderboards.top_actors_by_popularity(*films).first()
    assert top.name == "Ann" and top.popularity == pytest.approx(1e13)


def test_answers_as_json_keep_nulls(films):
    for make in (answers.actor_avg_revenue_json, answers.director_avg_vote_json,
                 answers.director_avg_revenue_json, answers.director_avg_profit_json):
        record = json.loads(make(*films, "Nobody").first().json)
        assert record.pop("count_movies") == 0 and set(record.values()) == {None}


def test_profile_of_an_empty_table(films):
    rows = quality.metadata_column_profile(films[1].where("1 = 0")).collect()
    assert len(rows) == len(quality.NUMERIC_METADATA) and {r.rows for r in rows} == {0}


def test_csv_headers_in_another_order_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("imdb_id,budget,revenue\ntt1,7,900\n")
    assert read_metadata_csv(spark, str(tmp_path)).first().budget == "7"
    (tmp_path / "b.csv").write_text("imdb_id,revenue,budget\ntt2,900,7\n")
    with pytest.raises(Exception, match="header"):
        read_metadata_csv(spark, str(tmp_path)).collect()
