"""Per-person totals of film measures, aggregated before names are attached.

The credits table is the big one.  Instead of joining every credit row to
the person table (wide name strings, shuffled by person node, with the
placeholder node holding a tenth of the rows) and then to the metadata,
the plan

1. counts credits per (film, person) on the film-partitioned edges,
2. joins the per-film measure sums (one row per film),
3. sums k-weighted film totals per person node, partially on the map side,
4. and only then joins the person table, one row per node, and re-groups
   by (person_id, name) so that nodes of one person imported twice merge.

Every measure is carried as an exact (count, sum) pair, so the result is
identical to aggregating the joined rows one by one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import mean_of, scale_of, unscale
from ..sources.tables import Graph
from .matches import labelled_persons, person_film_counts
from .metadata import MEASURES, film_measures

TOTALS = ["m_rows", *[f"{p}_{c}" for c in (*MEASURES, "profit") for p in ("n", "s")]]


def person_totals(g: Graph, meta: DataFrame, role, group: Sequence,
                  film_keys: Sequence = (), keep_unjoined: bool = False) -> DataFrame:
    """Totals per group of persons of ``role``.

    ``group`` lists grouping columns over (person_id, name, node_id) and
    ``film_keys`` extra per-film columns taken from the movies table (for
    example a decade).  Output: the group columns, m_rows (joined rows) and
    n_<measure> / s_<measure> exact counts and sums.  With
    ``keep_unjoined`` persons whose credits join no metadata row stay, with
    zero totals.
    """
    label = role[0]
    counts = person_film_counts(g, role)
    films = film_measures(g.movies, meta)
    extra = [F.col(c) if isinstance(c, str) else c for c in film_keys]
    if extra:
        keys = g.movies.select(F.col("node_id").alias("movie_node"), *extra)
        counts = counts.join(keys, "movie_node")
        key_names = keys.columns[1:]
    else:
        key_names = []
    how = "left" if keep_unjoined else "inner"
    joined = counts.join(films, "movie_node", how)
    per_node = joined.groupBy("person_node", *key_names).agg(
        *[F.sum(F.coalesce(F.col(c), F.lit(0)) * F.col("k")).alias(c)
          if not c.startswith("s_") else F.sum(F.col(c) * F.col("k")).alias(c)
          for c in TOTALS])
    persons = labelled_persons(g, label).withColumnRenamed("person_node", "node_id")
    named = per_node.withColumnRenamed("person_node", "node_id").join(persons, "node_id")
    return named.groupBy(*key_names, *group).agg(
        *[F.sum(c).alias(c) for c in TOTALS])


def total_sum(measure: str, as_type: str = "double"):
    """Sum of a measure over joined rows; null when no row has it."""
    value = unscale(F.col(f"s_{measure}"), scale_of(measure))
    if as_type == "bigint" and not scale_of(measure):
        value = F.col(f"s_{measure}")
    return F.when(F.col(f"n_{measure}") > 0, value).cast(as_type)


def total_mean(measure: str):
    """Mean of a measure over joined rows that have it; null when none do."""
    return mean_of(F.col(f"s_{measure}"), F.col(f"n_{measure}"), scale_of(measure))
