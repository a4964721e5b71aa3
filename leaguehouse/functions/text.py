"""Cleaning of annotated text cells (capacities, years)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_annotations(col: Column | str) -> Column:
    """Delete commas, strip trailing daggers, then cut before the first '['.

    '30,500†[1]' gives '30500†' (the dagger is not trailing until the note is
    cut), '30,500†' gives '30500', '30,500[3]' gives '30500'.
    """
    c = F.replace(_c(col), F.lit(","), F.lit(""))
    c = F.regexp_replace(c, "†+\\z", "")
    return F.substring_index(c, "[", 1)


def _digits(col: Column | str) -> Column:
    return F.nullif(F.regexp_replace(_c(col), "[^0-9]", ""), F.lit(""))


def digits_to_int(col: Column | str) -> Column:
    """All digits of the text joined into one integer; NULL when there are none,
    or more than an integer holds ('25000 (12000 seated)')."""
    return _digits(col).try_cast("int")


def leading_year(col: Column | str) -> Column:
    """The integer of the first four digits found ('1 May 1999' gives 1199)."""
    return F.left(_digits(col), F.lit(4)).cast("int")


def contains_ci(col: Column | str, text: str) -> Column:
    """Case-insensitive substring test."""
    return F.lower(_c(col)).contains(text.lower())
