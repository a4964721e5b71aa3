"""Match results, points, slugs and rounded means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def match_outcome(home: Column | str, away: Column | str) -> Column:
    """'H' when home scored more, 'A' when fewer, otherwise 'D' (also when a
    score is missing)."""
    h, a = _c(home), _c(away)
    return F.when(h > a, "H").when(h < a, "A").otherwise("D")


def match_points(result: Column | str) -> tuple[Column, Column]:
    """(home_points, away_points): 3 for a win, 1 for a draw, 0 for a loss."""
    r = _c(result)
    home = F.when(r == "H", 3).when(r == "D", 1).otherwise(0)
    away = F.when(r == "A", 3).when(r == "D", 1).otherwise(0)
    return home, away


def match_slug(ts: Column | str, home_code: Column | str, away_code: Column | str) -> Column:
    """'YYYY-MM-DD_HOM_AWY' from the UTC date and the two team codes; NULL if
    any part is NULL."""
    return F.concat(
        F.date_format(_c(ts), "yyyy-MM-dd"), F.lit("_"), _c(home_code), F.lit("_"), _c(away_code)
    )


def round_mean(total: Column | str, n: Column | str) -> Column:
    """total / n rounded half-up to one decimal, exactly, as decimal(4,1).

    floor((20 * total + n) / (2 * n)) is the integer nearest to 10 * total / n,
    halves rounded up; NULL when n is 0 or NULL.
    """
    t = _c(total).cast("long")
    k = _c(n).cast("long")
    tenths = F.floor((F.lit(20) * t + k) / (F.lit(2) * k))
    return F.when(k > 0, (tenths.cast("decimal(8,0)") / F.lit(10)).cast("decimal(4,1)"))
