"""Words of a text, as column expressions.

A word is a maximal run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE_CHARS = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; a null or blank text has none."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    empty = F.array().cast("array<string>")
    return F.when(F.coalesce(F.length(trimmed), F.lit(0)) > 0, F.split(trimmed, SPACES)).otherwise(empty)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")
