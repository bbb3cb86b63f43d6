"""Plan shapes: JVM-only, no Cartesian products, top-k and pushdown where due."""

import os

import pytest

from reelgraph import jobs
from reelgraph.operators.ranking import desc, rank_all
from reelgraph.plans import answers
from reelgraph.sources.tables import read_graph, read_metadata

from .conftest import data_root

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas", "MapInPandas")

PLANNED = ["actor_avg_vote", "director_avg_profit", "top_actors_by_popularity",
           "actor_director_partnership", "coactor_partnership",
           "most_profitable_partnership", "best_rated_coactors", "coactor_pairs",
           "actor_summary_by_name", "director_summary_by_name", "film_summary",
           "coactor_graph", "similar_actors", "approx_distinct_coactors",
           "decade_top_actors", "director_favorite_actor", "dangling_credits",
           "films_missing_metadata", "dedupe_feed_deliveries",
           "approx_median_vote_by_director", "revenue_budget_fit"]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("name", PLANNED)
def test_plan_stays_in_the_jvm_without_cartesian_products(spark, root, name):
    plan = plan_of(getattr(jobs, name)(spark, root))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


@pytest.mark.parametrize("name", ["top_actors_by_popularity", "actor_director_partnership",
                                  "coactor_partnership", "most_profitable_partnership",
                                  "best_rated_coactors", "top_directors_by_popularity"])
def test_top_k_is_take_ordered(spark, root, name):
    assert "TakeOrderedAndProject" in plan_of(getattr(jobs, name)(spark, root))


def test_name_filter_reaches_the_scan(spark, root):
    g, meta = read_graph(spark, root), read_metadata(spark, root)
    plan = plan_of(answers.actor_avg_vote(g, meta, "Uncredited"))
    assert "EqualTo(name,Uncredited)" in plan


def test_scans_read_only_needed_columns(spark, root):
    plan = plan_of(jobs.top_actors_by_popularity(spark, root))
    assert "biography" not in plan and "overview" not in plan and "role" not in plan


def test_top_k_per_decade_limits_before_the_shuffle(spark, root):
    plan = plan_of(jobs.decade_top_actors(spark, root))
    assert "WindowGroupLimit" in plan


@pytest.mark.parametrize("name", ["similar_actors", "coactor_pairs"])
def test_pairs_of_a_film_are_joined_to_nothing_more(spark, root, name):
    plan = getattr(jobs, name)(spark, root)._jdf.queryExecution().optimizedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join " in line)
    assert last_join.count("movie_node") == 2


def test_full_rankings_keep_their_sorted_rows_as_parquet(spark):
    ranked = rank_all(spark.range(5), [desc("id")])
    assert "FileScan parquet" in plan_of(ranked)
    assert sorted(map(tuple, ranked.collect())) == [(i + 1, 4 - i) for i in range(5)]
