"""Checks on IMDb-style film keys."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from .numerals import trimmed

#: A well-formed key: lower-case 'tt' and seven or eight ASCII digits, with
#: nothing before or after.
IMDB_KEY = r"^tt[0-9]{7,8}\z"


def is_well_formed_key(c) -> Column:
    """True when the key, exactly as stored, is well formed (null stays null)."""
    c = F.col(c) if isinstance(c, str) else c
    return c.rlike(IMDB_KEY)


def loose_key(c) -> Column:
    """Key trimmed of blanks and lower-cased, to spot spelling variants."""
    return F.lower(trimmed(c))


def repaired_key(c) -> Column:
    """Key without blanks at its ends, A-Z lower-cased, digits alone prefixed with 'tt';
    null if nothing is left."""
    t = F.nullif(F.translate(trimmed(c), ascii_uppercase, ascii_lowercase), F.lit(""))
    return F.when(t.rlike(r"^[0-9]+\z"), F.concat(F.lit("tt"), t)).otherwise(t)
