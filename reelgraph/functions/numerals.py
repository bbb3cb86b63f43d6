"""Strict parsing of numbers sent as text.

A field becomes a number only if, once trimmed of blanks, it is a plain
numeral: an optional sign, digits, and optionally a point followed by
digits.  Separators (``1,200``), exponents (``1e7``), ``NaN``, infinities,
decimal commas (``7,5``) and words are not numerals.  Integer columns accept
only a zero fraction (``12.0`` is 12) and decimal columns at most six
places.  A numeral that does not fit the column type becomes null.

Everything is a built-in expression (regex match plus ``try_cast``), so the
parse runs inside whole-stage code generation and never raises under ANSI
mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain numeral shapes, matched against the trimmed text.
NUMERAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
INTEGER_NUMERAL = r"^[+-]?[0-9]+(\.0+)?\z"
DECIMAL6_NUMERAL = r"^[+-]?[0-9]+(\.[0-9]{1,6})?\z"
# A numeral whose value is zero, so a leading '-' does not make it negative.
ZERO_NUMERAL = r"^[+-]?0+(\.0+)?\z"


def trimmed(c) -> Column:
    """Text trimmed of blanks at both ends."""
    return F.trim(c)


def is_blank(c) -> Column:
    """True for null or empty-after-trim text."""
    t = trimmed(c)
    return t.isNull() | (t == "")


def parse_bigint(c) -> Column:
    """BIGINT from a plain integer numeral (zero fraction allowed), else null."""
    t = trimmed(c)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INTEGER_NUMERAL), _try_cast(whole, "bigint"))


def parse_decimal6(c) -> Column:
    """DECIMAL(18,6) from a numeral with at most six places, else null."""
    t = trimmed(c)
    return F.when(t.rlike(DECIMAL6_NUMERAL), _try_cast(t, "decimal(18,6)"))


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def is_negative(c) -> Column:
    """True for a numeral with a minus sign and a non-zero value."""
    t = trimmed(c)
    return t.startswith("-") & ~t.rlike(ZERO_NUMERAL)


def above(c, bound: int) -> Column:
    """True for a non-negative numeral greater than ``bound``."""
    t = trimmed(c)
    wide = _try_cast(t, "decimal(38,6)")
    # A numeral too long for DECIMAL(38,6) is far above any bound.
    return ~is_negative(t) & F.coalesce(wide > F.lit(bound), F.lit(True))
