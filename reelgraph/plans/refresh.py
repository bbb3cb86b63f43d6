"""Per-name answers kept current as film measures change.

Most changes reach few people.  The films whose measures differ between two versions of
the metadata table lead to the names whose answers may change, and only those names are
answered again, from all of their credits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsonout import KEEP_NULLS
from ..functions.measures import fixed
from ..operators.matches import ACTOR, DIRECTOR, role_credits
from ..settings import stored
from ..sources.tables import Graph
from .answers import actor_summary_by_name, director_summary_by_name

ANSWERED = ("count_movies", "vote_average", "revenue", "budget")
#: The fields of each per-name question: a change of any is a new answer.
QUESTIONS = {
    ("actor", "actor_avg_vote"): ("vote_average",),
    ("actor", "actor_avg_revenue"): ("revenue",),
    ("director", "director_avg_vote"): ("vote_average",),
    ("director", "director_avg_revenue"): ("revenue",),
    ("director", "director_avg_profit"): ("revenue", "budget", "profit"),
}


def changed_keys(before: DataFrame, after: DataFrame) -> DataFrame:
    """The imdb_ids whose rows, ratings, revenues or budgets differ between two tables."""
    columns = ("vote_average", "revenue", "budget")

    def totals(meta: DataFrame, sign: int) -> list[Column]:
        return meta.where(F.col("imdb_id").isNotNull()).select(
            "imdb_id", F.lit(sign).alias("rows"),
            *[(F.lit(sign) * F.col(c).isNotNull().cast("int")).alias(f"n_{c}") for c in columns],
            *[(F.lit(sign) * F.coalesce(fixed(c), F.lit(0))).alias(f"s_{c}") for c in columns])

    sums = ["rows", *[f"{kind}_{c}" for c in columns for kind in "ns"]]
    both = totals(after, 1).unionByName(totals(before, -1)).groupBy("imdb_id").agg(
        *[F.sum(s).alias(s) for s in sums])
    return both.where(F.greatest(*[F.abs(s).cast("decimal(38,0)") for s in sums]) > 0).select("imdb_id")


def _answers(g: Graph, meta: DataFrame, role: str) -> DataFrame:
    if role == "actor":
        found = actor_summary_by_name(g, meta).withColumn("budget", F.lit(None).cast("double"))
    else:
        found = director_summary_by_name(g, meta)
    return found.select("name", *ANSWERED)


def changed_answers(g: Graph, before: DataFrame, after: DataFrame) -> DataFrame:
    """role, name and all answers before and after, for the names whose answers differ."""
    keys = stored(changed_keys(before, after), "changed_keys")
    films = g.movies.join(keys, "imdb_id", "left_semi")
    out = []
    for role, part in (("actor", ACTOR), ("director", DIRECTOR)):
        names = stored(role_credits(Graph(g.persons, films, g.credits), part)
                       .where(F.col("name").isNotNull()).select("name").distinct(), "changed_names")
        own = Graph(g.persons.join(names, "name", "left_semi"), g.movies, g.credits)
        old, new = (_answers(own, meta, role).select("name", *[F.col(c).alias(f"{c}_{when}")
                                                               for c in ANSWERED])
                    for meta, when in ((before, "before"), (after, "after")))
        same = [F.col(f"{c}_before").eqNullSafe(F.col(f"{c}_after")) for c in ANSWERED]
        out.append(old.join(new, "name").where(~F.forall(F.array(*same), lambda s: s)).select(
            F.lit(role).alias("role"), "name",
            *[f"{c}_{when}" for c in ANSWERED for when in ("before", "after")]))
    return out[0].unionByName(out[1])


def answers_as_json(changed: DataFrame) -> DataFrame:
    """(question, json): the new answer to every per-name question whose answer changed, as
    an object with the name and null fields kept."""
    def value(field: str, when: str) -> Column:
        if field == "profit":
            return F.col(f"revenue_{when}") - F.col(f"budget_{when}")
        return F.col(f"{field}_{when}")

    answers = []
    for (role, question), fields in QUESTIONS.items():
        fields = (*fields, "count_movies")
        differs = ~F.forall(F.array(*[value(f, "before").eqNullSafe(value(f, "after"))
                                      for f in fields]), lambda s: s)
        text = F.to_json(F.struct("name", *[value(f, "after").alias(f) for f in fields]), KEEP_NULLS)
        answers.append(F.when((F.col("role") == role) & differs, F.struct(
            F.lit(question).alias("question"), text.alias("json"))))
    return changed.select(F.explode(F.array_compact(F.array(*answers))).alias("a")).select("a.*")
