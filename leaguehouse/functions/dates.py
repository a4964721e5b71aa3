"""Season windows, birth dates and the calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A valid birth date is an existing calendar day written YYYY-MM-DD, optionally
# followed by a space and a time of day.
_BIRTH_DATE = r"\A(\d{4}-\d{2}-\d{2})( ([01]?\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def season_of(date_col: Column | str, seasons: list[int] | None = None) -> Column:
    """Season start year of a date: season Y runs 1 August Y to 30 June Y+1.

    July belongs to no season; with ``seasons`` given, dates outside those
    seasons are NULL too. Returns the season as text, e.g. '2023'.
    """
    d = _c(date_col)
    year = F.year(d) - (F.month(d) < 8).cast("int")
    season = F.when(F.month(d) != 7, year)
    if seasons is not None:
        season = F.when(season.isin([int(s) for s in seasons]), season)
    return season.cast("string")


def valid_birth_date(col: Column | str) -> Column:
    """Lenient birth date: the date when the text is a real YYYY-MM-DD day
    (optionally with a time), else NULL."""
    day = F.regexp_extract(_c(col), _BIRTH_DATE, 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")


def age_in_season(birth_date: Column | str, season: Column | str) -> Column:
    """Season start year minus birth year; NULL without a birth date."""
    return (_c(season).cast("int") - F.year(_c(birth_date))).cast("int")


def season_attributes(season: Column | str) -> tuple[Column, Column, Column]:
    """(start_year, end_year, label) of a season id such as '1999' -> 1999, 2000, '1999/00'."""
    start = _c(season).cast("int")
    end = start + 1
    label = F.concat(start.cast("string"), F.lit("/"), F.right(end.cast("string"), F.lit(2)))
    return start, end, label


def date_spine(df: DataFrame, ts_col: str, name: str = "date_key") -> DataFrame:
    """Every UTC day from the earliest to the latest value of ``ts_col``.

    The bounds are one global aggregate (partial per task, then one row); the
    spine's length is the number of days spanned, not the number of rows.
    """
    bounds = df.agg(F.min(F.to_date(ts_col)).alias("lo"), F.max(F.to_date(ts_col)).alias("hi"))
    return bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias(name)
    )


def calendar_attributes(date_col: str = "date_key") -> list[Column]:
    """Calendar columns: year, month, day, full month and day names, weekday
    (Sunday = 0), weekend flag, ISO week number and quarter."""
    d = F.col(date_col)
    dow = (F.dayofweek(d) - 1).cast("int")
    return [
        d,
        F.year(d).cast("int").alias("year"),
        F.month(d).cast("int").alias("month"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.alias("day_of_week"),
        dow.isin(0, 6).alias("is_weekend"),
        F.weekofyear(d).cast("int").alias("week_number"),
        F.quarter(d).cast("int").alias("quarter"),
    ]
