"""Estimates: sketches, approximate quantiles, heavy hitters and a linear fit.

The approximate plans trade a bounded error for fixed-size, mergeable
per-group state: Spark's ``percentile_approx`` (a Greenwald-Khanna style
summary merged across partitions) and DataSketches HyperLogLog.  Neither
needs a group's values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.matches import DIRECTOR, role_credits
from ..operators.metadata import join_metadata, metadata_measures
from ..settings import checkpoint_root
from ..sources.tables import Graph
from .sqlparts import DIRECTOR_CREDITS

#: percentile_approx accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000


def approx_median_vote_by_director(g: Graph, meta: DataFrame) -> DataFrame:
    """Per director node, the exact count and an approximate median rating."""
    joined = join_metadata(role_credits(g, DIRECTOR), meta, ("vote_average",))
    votes = joined.where(F.col("vote_average").isNotNull())
    return votes.groupBy(F.col("person_node").alias("node_id")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.col("vote_average").cast("double"), 0.5, ACCURACY)
        .alias("median_est"))


def approx_revenue_quantiles_by_year(movies: DataFrame, meta: DataFrame) -> DataFrame:
    """Per release year: count and approximate p50, p90, p99 of known revenue."""
    films = (movies.where(F.col("released").isNotNull())
             .select("imdb_id", F.year("released").cast("int").alias("year")))
    known = (films.join(metadata_measures(meta, ("revenue",)), "imdb_id")
             .where(F.col("revenue") > 0))
    q = F.percentile_approx("revenue", [0.5, 0.9, 0.99], ACCURACY)
    return (known.groupBy("year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("year", "n", *[F.col("q")[i].cast("bigint").alias(name)
                                   for i, name in enumerate(("p50", "p90", "p99"))]))


def approx_heavy_actors(credits: DataFrame, share: float = 0.001) -> DataFrame:
    """Person nodes holding at least ``share`` of all acting credits.

    One pass over the credits builds the per-node counts (partially
    aggregated on the map side, so a hub costs one row per task); that much
    smaller table is checkpointed, and the total and the threshold test run
    on it.  Counts are exact, so they are within any error bound.
    """
    checkpoint_root(credits.sparkSession)
    counts = (credits.where(F.col("rel_type") == "ACTS_IN")
              .groupBy("person_node").agg(F.count(F.lit(1)).alias("credits_est"))
              .checkpoint())
    total = counts.agg(F.sum("credits_est")).first()[0] or 0
    return counts.where(F.col("credits_est") >= F.lit(share * total))


def revenue_budget_fit(meta: DataFrame) -> DataFrame:
    """Least-squares line revenue = intercept + slope * budget, and its r2.

    Over rows with revenue > 0 and budget > 0 (zero means unknown).  Uses
    Spark's one-pass, mergeable regression aggregates.
    """
    rows = meta.where((F.col("revenue") > 0) & (F.col("budget") > 0))
    y = F.col("revenue").cast("double")
    x = F.col("budget").cast("double")
    fit = rows.agg(F.count(F.lit(1)).alias("n"),
                   F.regr_slope(y, x).alias("slope"),
                   F.regr_intercept(y, x).alias("intercept"),
                   F.regr_r2(y, x).alias("r2"))
    ok = F.col("n") >= 2
    return fit.select("n", *[F.when(ok, F.col(c)).alias(c)
                             for c in ("slope", "intercept", "r2")])


REVENUE_BUDGET_FIT_SQL = """
SELECT count(*) AS n,
       CASE WHEN count(*) >= 2 THEN regr_slope(revenue::DOUBLE, budget::DOUBLE) END AS slope,
       CASE WHEN count(*) >= 2 THEN regr_intercept(revenue::DOUBLE, budget::DOUBLE) END
         AS intercept,
       CASE WHEN count(*) >= 2 THEN regr_r2(revenue::DOUBLE, budget::DOUBLE) END AS r2
FROM movie_metadata WHERE revenue > 0 AND budget > 0
"""

#: Exact per-director rating multisets, to check the approximate median.
DIRECTOR_VOTES_SQL = f"""
SELECT c.person_node AS node_id, md.vote_average::DOUBLE AS v
FROM ({DIRECTOR_CREDITS}) c JOIN movie_metadata md ON md.imdb_id = c.imdb_id
WHERE md.vote_average IS NOT NULL
"""
