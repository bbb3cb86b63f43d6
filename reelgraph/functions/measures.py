"""Aggregate expressions with reproducible results.

Floating-point sums depend on the order in which partitions are merged, so
two runs of the same plan could rank tied groups differently.  Sums here
are exact: each measure is summed as a whole number of DECIMAL type (ratings
and popularity in millionths, money in whole units), wide enough for any
number of rows with values near the column's maximum, and converted to DOUBLE
once at the end.

A mean divides the exact sum once, by the count times the scale.  Dividing
twice would round twice, and groups with equal means could then differ in the
last bit and be ranked by it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

#: Decimal places kept by the fixed-point sums of each measure; others are
#: whole numbers.
SCALES = {"vote_average": 6, "popularity": 6}

#: Wide exact type for the few sums that are not on a hot path.
EXACT_SUM = DecimalType(38, 6)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale_of(c, scale: int | None = None) -> int:
    if scale is not None:
        return scale
    return SCALES.get(c, 0) if isinstance(c, str) else 0


def fixed(c, scale: int | None = None) -> Column:
    """The value times 10 to the power of ``scale``, as a whole number."""
    s = scale_of(c, scale)
    v = _col(c)
    return (v * F.lit(10 ** s) if s else v).cast("decimal(20,0)")


def exact_sum(c, scale: int | None = None) -> Column:
    """Exact fixed-point sum; null when every value is null."""
    return F.sum(fixed(c, scale))


def unscale(total: Column, scale: int) -> Column:
    """A fixed-point total as DOUBLE."""
    return total.cast("double") / F.lit(float(10 ** scale)) if scale else total.cast("double")


def mean_of(total: Column, count: Column, scale: int) -> Column:
    """Mean by one division of a fixed-point total; null for a count of 0."""
    return F.try_divide(total.cast("double"), count.cast("double") * F.lit(float(10 ** scale)))


def sum_double(c, scale: int | None = None) -> Column:
    """Exact sum, returned as DOUBLE."""
    return unscale(exact_sum(c, scale), scale_of(c, scale))


def sum_long(c) -> Column:
    """Sum of a BIGINT column as BIGINT; raises on overflow under ANSI mode."""
    return F.sum(_col(c).cast("bigint"))


def exact_mean(c, scale: int | None = None) -> Column:
    """Mean of the non-null values, as DOUBLE; null when there are none."""
    return mean_of(exact_sum(c, scale), F.count(_col(c)), scale_of(c, scale))


def profit(revenue="revenue", budget="budget") -> Column:
    """Revenue minus budget; null when either is null."""
    return _col(revenue) - _col(budget)


def exact_profit() -> Column:
    """The same per film, in a type that no two BIGINT values overflow."""
    return _col("revenue").cast("decimal(20,0)") - _col("budget").cast("decimal(20,0)")
