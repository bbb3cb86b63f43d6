"""Laws that hold on any input, checked on the smallest stored tables."""

import os

import pytest
from pyspark.sql import functions as F

from reelgraph import jobs

from .conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.001")


def test_pair_matches_are_n_times_n_minus_one(spark, root):
    expected = jobs.cast_size_histogram(spark, root).agg(F.sum("pair_matches")).first()[0]
    assert jobs.coactor_pairs(spark, root).count() == expected


def test_mirrored_coactor_groups_have_equal_measures(spark, root):
    t = jobs.coactor_vote_table(spark, root).drop("rank")
    m = t.select(F.col("actor2_id").alias("actor1_id"),
                 F.col("name_actor2").alias("name_actor1"),
                 F.col("actor1_id").alias("actor2_id"),
                 F.col("name_actor1").alias("name_actor2"), "vote_average", "count_movies")
    keys = ["actor1_id", "name_actor1", "actor2_id", "name_actor2"]
    diff = t.join(m, [t[k].eqNullSafe(m[k]) for k in keys], "left_anti")
    assert diff.count() == 0
    assert t.count() == m.count()


def test_ranks_are_one_to_n(spark, root):
    t = jobs.actor_popularity_table(spark, root)
    n = t.count()
    row = t.agg(F.min("rank"), F.max("rank"), F.count_distinct("rank")).first()
    assert tuple(row) == (1, n, n)


def test_component_sizes_add_up(spark, root):
    c = jobs.coactor_components(spark, root)
    sizes = c.groupBy("component").agg(F.count(F.lit(1)).alias("n"), F.max("size").alias("s"))
    assert sizes.where(F.col("n") != F.col("s")).count() == 0
    assert c.where(F.col("component") > F.col("node_id")).count() == 0


def test_triangle_total_is_divisible_by_three(spark, root):
    total = jobs.coactor_triangles(spark, root).agg(F.sum("triangles")).first()[0]
    assert total % 3 == 0
