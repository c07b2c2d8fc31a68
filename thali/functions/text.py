"""Text predicates and matching modes shared by the cleaning and star code.

Two matching modes exist:

* ``exact`` compares strings byte for byte (case, spaces and Unicode form all
  distinguish values). This is the default everywhere.
* ``fold`` compares the way a case-insensitive, pad-insensitive database
  collation does: trailing U+0020 spaces are removed and the value is mapped
  to lower case. Leading and inner spaces and Unicode composition still count.

Both are plain JVM expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT = "exact"
FOLD = "fold"
TEXT_MATCH_MODES = (EXACT, FOLD)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the value is non-NULL and only U+0020 spaces (or empty).

    NULL is not blank: the result is false, never NULL, so it can be OR-ed.
    """
    c = col(c)
    return F.coalesce(F.rtrim(c) == F.lit(""), F.lit(False))


def fold(c: str | Column) -> Column:
    """Collation-style match key: trailing spaces removed, then lower case."""
    return F.lower(F.rtrim(col(c)))


def match_key(c: str | Column, text_match: str = EXACT) -> Column:
    """The value used to compare text under ``text_match``."""
    if text_match == EXACT:
        return col(c)
    if text_match == FOLD:
        return fold(c)
    raise ValueError(f"text_match must be one of {TEXT_MATCH_MODES}, got {text_match!r}")


def char_length(c: str | Column) -> Column:
    """Length in Unicode code points (not bytes)."""
    return F.char_length(col(c))
