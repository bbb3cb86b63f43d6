"""Predicting a film's rating from its cast's and director's history.

Target: a film node's mean rating over its metadata rows.  Films are split
by a hash of the node id (a stable split: the same film is always in the
same part).  Features come from *training* films only and leave the film
itself out, so no film's own rating leaks into its features:

* cast_mean: mean over the film's actors of each actor's mean rating on
  their other training films (actors without such films are skipped);
* cast_known: how many of the film's actors have such a history;
* director_mean / director_known: the same for its directors;
* log_cast: log(1 + number of actor nodes).

Missing means are filled with the training mean and flagged by the
``*_known`` counts.  A linear regression (Spark ML, fitted by distributed
normal equations) is trained on the training films and every film is scored.
All feature building is joins and grouped sums over (film, person) pairs, done once: the
features are stored, since training and scoring read them several times.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import exact_mean
from ..operators.matches import ACTOR, DIRECTOR, collapsed_role_credits
from ..operators.metadata import metadata_measures
from ..settings import stored
from ..sources.tables import Graph

FEATURES = ["cast_mean", "cast_known", "director_mean", "director_known", "log_cast"]


def film_ratings(g: Graph, meta: DataFrame, test_share: int = 5) -> DataFrame:
    """Per rated film node: rating and split (one in ``test_share`` is 'test')."""
    per_key = (metadata_measures(meta, ("vote_average",)).groupBy("imdb_id")
               .agg(exact_mean("vote_average").alias("rating")))
    films = (g.movies.select(F.col("node_id").alias("movie_node"), "imdb_id")
             .join(per_key, "imdb_id").where(F.col("rating").isNotNull()))
    test = F.pmod(F.xxhash64("movie_node"), F.lit(test_share)) == 0
    return films.withColumn("split", F.when(test, "test").otherwise("train"))


def _history(people: DataFrame, films: DataFrame, prefix: str) -> DataFrame:
    """Per film: mean of its people's leave-one-out training means, and count."""
    train = films.where(F.col("split") == "train")
    per_person = (people.join(train.select("movie_node", "rating"), "movie_node")
                  .groupBy("person_node").agg(
                      F.sum("rating").alias("_s"), F.count(F.lit(1)).alias("_n")))
    own = films.select("movie_node", F.when(F.col("split") == "train", F.col("rating"))
                       .alias("_own"))
    loo = (people.join(films.select("movie_node"), "movie_node")
           .join(per_person, "person_node")
           .join(own, "movie_node")
           .select("movie_node",
                   (F.col("_s") - F.coalesce("_own", F.lit(0.0))).alias("_s"),
                   (F.col("_n") - F.when(F.col("_own").isNotNull(), 1).otherwise(0))
                   .alias("_n"))
           .where(F.col("_n") > 0))
    return loo.groupBy("movie_node").agg(
        F.avg(F.col("_s") / F.col("_n")).alias(f"{prefix}_mean"),
        F.count(F.lit(1)).alias(f"{prefix}_known"))


def vote_from_cast_model(g: Graph, meta: DataFrame) -> DataFrame:
    """Every rated film with its actual and predicted rating and its split."""
    films = film_ratings(g, meta)
    actors = collapsed_role_credits(g, ACTOR).select("movie_node", "person_node")
    directors = collapsed_role_credits(g, DIRECTOR).select("movie_node", "person_node")
    cast_size = actors.groupBy("movie_node").agg(F.count(F.lit(1)).alias("_cast"))
    prior = films.where(F.col("split") == "train").agg(F.avg("rating")).first()[0]
    prior = 0.0 if prior is None else float(prior)
    feats = (films.join(_history(actors, films, "cast"), "movie_node", "left")
             .join(_history(directors, films, "director"), "movie_node", "left")
             .join(cast_size, "movie_node", "left")
             .select("movie_node", "imdb_id", "rating", "split",
                     F.coalesce("cast_mean", F.lit(prior)).alias("cast_mean"),
                     F.coalesce("cast_known", F.lit(0)).cast("double").alias("cast_known"),
                     F.coalesce("director_mean", F.lit(prior)).alias("director_mean"),
                     F.coalesce("director_known", F.lit(0)).cast("double")
                     .alias("director_known"),
                     F.log1p(F.coalesce("_cast", F.lit(0))).alias("log_cast")))
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        stored(feats, "film_features"))
    model = LinearRegression(featuresCol="features", labelCol="rating",
                             predictionCol="predicted", regParam=0.01,
                             solver="normal").fit(
        assembled.where(F.col("split") == "train"))
    scored = model.transform(assembled)
    return scored.select(F.col("movie_node").alias("node_id"), "imdb_id", "split",
                         F.col("rating").alias("vote_average"), "predicted")


def held_out_rmse(scored: DataFrame) -> tuple[float, float]:
    """(model RMSE, RMSE of predicting the training mean) on the test films."""
    prior = scored.where(F.col("split") == "train").agg(F.avg("vote_average")).first()[0]
    test = scored.where(F.col("split") == "test")
    row = test.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("vote_average")) ** 2)).alias("m"),
        F.sqrt(F.avg((F.lit(prior) - F.col("vote_average")) ** 2)).alias("b")).first()
    return row["m"], row["b"]
