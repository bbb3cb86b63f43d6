"""JSON rendering of answers.

Nulls are kept as JSON ``null`` (Spark's ``to_json`` drops null fields unless
``ignoreNullFields`` is false).  A ranked answer becomes one array in rank
order; the ordering is done with ``array_sort`` on the collected structs, so
it does not depend on the order in which rows reach the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP_NULLS = {"ignoreNullFields": "false"}


def json_object(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One ``json`` column per row: an object with the given columns."""
    cols = list(columns or df.columns)
    return df.select(F.to_json(F.struct(*cols), KEEP_NULLS).alias("json"))


def json_ranked_array(df: DataFrame, rank_col: str,
                      columns: Sequence[str]) -> DataFrame:
    """One row holding a JSON array of ``columns``, ordered by ``rank_col``.

    Meant for bounded answers such as a top ten: the rows are gathered into
    one array by a global aggregate.  An empty input gives ``[]``.
    """
    rows = F.collect_list(F.struct(F.col(rank_col).alias("_rank"),
                                   F.struct(*columns).alias("_row")))
    ordered = F.transform(F.array_sort(rows), lambda r: r["_row"])
    return df.agg(F.to_json(ordered, KEEP_NULLS)
                  .alias("json"))
