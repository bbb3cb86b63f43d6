"""Per-name answers: mean rating, revenue, budget and profit of a person's films.

A person is chosen by exact name (case, blanks and Unicode as stored), so
namesakes merge.  Each credit of the role joins every metadata row with the
film's exact imdb_id; ``count_movies`` counts joined rows, so repeated
credits and repeated metadata rows each add one and weight the means.  The
answer is always one row: with no match the means are null and the count 0.

``director_avg_profit`` is a difference of means (mean revenue minus mean
budget, each over its own non-null values); ``director_avg_film_profit`` is
the mean of per-film differences over rows where both are known.  They differ
whenever a row lacks just one of the two.

The ``*_summary_by_name`` plans answer for every name at once with one
grouped aggregate instead of one job per name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.jsonout import json_object
from ..functions.measures import exact_mean, exact_profit, profit
from ..operators.matches import ACTOR, DIRECTOR, role_credits
from ..operators.metadata import join_metadata
from ..operators.totals import person_totals, total_mean
from ..sources.tables import Graph
from .sqlparts import ACTOR_CREDITS, BUSIEST_NAME, DIRECTOR_CREDITS


def named_matches(g: Graph, meta: DataFrame, role, name: str) -> DataFrame:
    """Joined rows of every credit of ``role`` held by persons named ``name``.

    The name test sits on the person side, so it reaches the persons scan as
    a pushed filter and the credits join sees only the chosen nodes.
    """
    creds = role_credits(g, role).where(F.col("name") == F.lit(name))
    return join_metadata(creds, meta)


def busiest_name(g: Graph, role) -> str | None:
    """The non-null name holding the most credits of ``role`` (ties: smallest).

    A default parameter for the per-name answers; returns one scalar.
    """
    row = (role_credits(g, role).where(F.col("name").isNotNull())
           .groupBy("name").count()
           .orderBy(F.col("count").desc(), F.col("name").asc()).first())
    return None if row is None else row["name"]


def _answer(joined: DataFrame, *aggs) -> DataFrame:
    return joined.agg(*aggs, F.count(F.lit(1)).alias("count_movies"))


def actor_avg_vote(g: Graph, meta: DataFrame, actor_name: str) -> DataFrame:
    """vote_average, count_movies over an actor name's joined credits."""
    return _answer(named_matches(g, meta, ACTOR, actor_name),
                   exact_mean("vote_average").alias("vote_average"))


def actor_avg_revenue(g: Graph, meta: DataFrame, actor_name: str) -> DataFrame:
    """revenue (mean, zeros included), count_movies for an actor name."""
    return _answer(named_matches(g, meta, ACTOR, actor_name),
                   exact_mean("revenue").alias("revenue"))


def director_avg_vote(g: Graph, meta: DataFrame, director_name: str) -> DataFrame:
    return _answer(named_matches(g, meta, DIRECTOR, director_name),
                   exact_mean("vote_average").alias("vote_average"))


def director_avg_revenue(g: Graph, meta: DataFrame, director_name: str) -> DataFrame:
    return _answer(named_matches(g, meta, DIRECTOR, director_name),
                   exact_mean("revenue").alias("revenue"))


def director_avg_profit(g: Graph, meta: DataFrame, director_name: str) -> DataFrame:
    """revenue, budget (separate means), profit = their difference, count."""
    means = _answer(named_matches(g, meta, DIRECTOR, director_name),
                    exact_mean("revenue").alias("revenue"),
                    exact_mean("budget").alias("budget"))
    return means.select("revenue", "budget",
                        profit("revenue", "budget").alias("profit"),
                        "count_movies")


def director_avg_film_profit(g: Graph, meta: DataFrame,
                             director_name: str) -> DataFrame:
    """Mean of per-film (revenue - budget) where both are known, and count."""
    return _answer(named_matches(g, meta, DIRECTOR, director_name),
                   exact_mean(exact_profit()).alias("profit"))


def actor_avg_vote_json(g: Graph, meta: DataFrame, actor_name: str) -> DataFrame:
    """The rating answer for an actor name as one JSON object, nulls kept."""
    return json_object(actor_avg_vote(g, meta, actor_name),
                       ["vote_average", "count_movies"])


def actor_avg_revenue_json(g: Graph, meta: DataFrame, actor_name: str) -> DataFrame:
    return json_object(actor_avg_revenue(g, meta, actor_name))


def director_avg_vote_json(g: Graph, meta: DataFrame, director_name: str) -> DataFrame:
    return json_object(director_avg_vote(g, meta, director_name))


def director_avg_revenue_json(g: Graph, meta: DataFrame, director_name: str) -> DataFrame:
    return json_object(director_avg_revenue(g, meta, director_name))


def director_avg_profit_json(g: Graph, meta: DataFrame, director_name: str) -> DataFrame:
    return json_object(director_avg_profit(g, meta, director_name))


def actor_summary_by_name(g: Graph, meta: DataFrame) -> DataFrame:
    """Per non-null actor name: mean rating, mean revenue, joined count.

    Names with credits but no joined metadata appear with null means and 0.
    """
    t = person_totals(g, meta, ACTOR, ["name"], keep_unjoined=True)
    return t.where(F.col("name").isNotNull()).select(
        "name", total_mean("vote_average").alias("vote_average"),
        total_mean("revenue").alias("revenue"),
        F.col("m_rows").cast("bigint").alias("count_movies"))


def director_summary_by_name(g: Graph, meta: DataFrame) -> DataFrame:
    """Per non-null director name: every per-name director answer at once."""
    t = person_totals(g, meta, DIRECTOR, ["name"], keep_unjoined=True)
    return t.where(F.col("name").isNotNull()).select(
        "name", total_mean("vote_average").alias("vote_average"),
        total_mean("revenue").alias("revenue"), total_mean("budget").alias("budget"),
        (total_mean("revenue") - total_mean("budget")).alias("profit"),
        total_mean("profit").alias("film_profit"),
        F.col("m_rows").cast("bigint").alias("count_movies"))


def _named_sql(credits: str, select: str) -> str:
    return f"""
WITH c AS ({credits}),
pick AS ({BUSIEST_NAME.format(credits=credits)}),
j AS (SELECT md.* FROM c JOIN pick USING (name)
      JOIN movie_metadata md ON md.imdb_id = c.imdb_id)
SELECT {select}, count(*) AS count_movies FROM j
"""


def _mean_sql(c: str) -> str:
    return f"sum({c})::DOUBLE / nullif(count({c}), 0)"


#: Reference SQL, for the busiest name of each role.
ACTOR_AVG_VOTE_SQL = _named_sql(
    ACTOR_CREDITS, f"{_mean_sql('vote_average')} AS vote_average")
ACTOR_AVG_REVENUE_SQL = _named_sql(
    ACTOR_CREDITS, f"{_mean_sql('revenue')} AS revenue")
DIRECTOR_AVG_VOTE_SQL = _named_sql(
    DIRECTOR_CREDITS, f"{_mean_sql('vote_average')} AS vote_average")
DIRECTOR_AVG_REVENUE_SQL = _named_sql(
    DIRECTOR_CREDITS, f"{_mean_sql('revenue')} AS revenue")
DIRECTOR_AVG_PROFIT_SQL = _named_sql(
    DIRECTOR_CREDITS,
    f"{_mean_sql('revenue')} AS revenue, {_mean_sql('budget')} AS budget, "
    f"{_mean_sql('revenue')} - {_mean_sql('budget')} AS profit")
DIRECTOR_AVG_FILM_PROFIT_SQL = _named_sql(
    DIRECTOR_CREDITS, f"{_mean_sql('revenue - budget')} AS profit")

ACTOR_SUMMARY_BY_NAME_SQL = f"""
WITH c AS ({ACTOR_CREDITS}),
j AS (SELECT c.name, md.vote_average, md.revenue, md.imdb_id AS k FROM c
      LEFT JOIN movie_metadata md ON md.imdb_id = c.imdb_id)
SELECT name, {_mean_sql('vote_average')} AS vote_average,
       {_mean_sql('revenue')} AS revenue, count(k) AS count_movies
FROM j WHERE name IS NOT NULL GROUP BY name
"""

DIRECTOR_SUMMARY_BY_NAME_SQL = f"""
WITH c AS ({DIRECTOR_CREDITS}),
j AS (SELECT c.name, md.vote_average, md.revenue, md.budget, md.imdb_id AS k
      FROM c LEFT JOIN movie_metadata md ON md.imdb_id = c.imdb_id)
SELECT name, {_mean_sql('vote_average')} AS vote_average,
       {_mean_sql('revenue')} AS revenue, {_mean_sql('budget')} AS budget,
       {_mean_sql('revenue')} - {_mean_sql('budget')} AS profit,
       {_mean_sql('revenue - budget')} AS film_profit,
       count(k) AS count_movies
FROM j WHERE name IS NOT NULL GROUP BY name
"""
