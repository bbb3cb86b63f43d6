"""The cross-source join from graph matches to film measures.

Matches carry the film's imdb_id; every metadata row with exactly the same
key joins (case and blanks matter, null never matches), so repeated credits
and repeated metadata rows multiply, as in the pattern-then-join answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import exact_profit, fixed
from .pairing import spread

MEASURES = ("vote_average", "revenue", "budget", "popularity")


def metadata_measures(meta: DataFrame, measures=MEASURES) -> DataFrame:
    """imdb_id plus the wanted measure columns, null keys removed."""
    return meta.where(F.col("imdb_id").isNotNull()).select("imdb_id", *measures)


def measures_by_key(meta: DataFrame, measures=MEASURES) -> DataFrame:
    """:func:`metadata_measures` for grouping by imdb_id, many rows by many tasks."""
    return spread(metadata_measures(meta, measures), meta.count(), "imdb_id")


def join_metadata(matches: DataFrame, meta: DataFrame, measures=MEASURES) -> DataFrame:
    """Inner equi-join of matches to metadata rows on the exact imdb_id."""
    return matches.join(metadata_measures(meta, measures), "imdb_id")


def film_vote_stats(movies: DataFrame, meta: DataFrame, cap=None) -> DataFrame:
    """Per film node: joined metadata rows and their rating sum.

    Columns: movie_node, m_rows (metadata rows joined), m_votes (rows with a
    rating), m_vote_sum (exact sum of ratings, in millionths).  With ``cap`` only rows rated
    strictly below it count, and rows without a rating are dropped, so a
    film whose rows all fail the cap disappears.

    Pre-aggregating per key turns "every pair joins every metadata row" into
    one row per film, which the pair expansion then carries on one side.
    """
    m = measures_by_key(meta, ("vote_average",))
    if cap is not None:
        m = m.where(F.col("vote_average") < F.lit(cap))
    per_key = m.groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("m_rows"),
        F.count("vote_average").alias("m_votes"),
        F.sum(fixed("vote_average")).alias("m_vote_sum"))
    return (movies.select(F.col("node_id").alias("movie_node"), "imdb_id")
            .join(per_key, "imdb_id").drop("imdb_id"))


def film_measures(movies: DataFrame, meta: DataFrame) -> DataFrame:
    """Per film node: joined metadata row count and exact per-measure sums.

    Columns: movie_node, m_rows, and for each measure x: n_x (non-null
    count) and s_x (exact fixed-point sum, see ``functions.measures``); plus n_profit / s_profit over rows where
    both revenue and budget are known.  Sums and counts are distributive,
    so any per-person total is a k-weighted sum of these per-film values.
    """
    m = measures_by_key(meta)
    profit = exact_profit()
    aggs = [F.count(F.lit(1)).alias("m_rows")]
    for c in MEASURES:
        aggs += [F.count(c).alias(f"n_{c}"), F.sum(fixed(c)).alias(f"s_{c}")]
    aggs += [F.count(profit).alias("n_profit"),
             F.sum(fixed(profit, 0)).alias("s_profit")]
    per_key = m.groupBy("imdb_id").agg(*aggs)
    return (movies.select(F.col("node_id").alias("movie_node"), "imdb_id")
            .join(per_key, "imdb_id").drop("imdb_id"))
