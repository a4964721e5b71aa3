"""Join shapes the warehouse needs beyond plain equi-joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_valid_interval(fact: DataFrame, history: DataFrame, on: list[tuple[str, str]],
                        at: Column, opened: str, closed: str, how: str = "left") -> DataFrame:
    """Join each fact row to the history rows of its key that are valid at
    ``at``: (opened, or 0 when NULL) <= at, and closed NULL or at < closed.

    The equality part keeps this a hash or sort-merge join; the interval test
    is a residual filter, never a cartesian product. Overlapping intervals
    repeat the fact row, by design.
    """
    cond = [fact[f] == history[h] for f, h in on]
    cond.append(F.coalesce(history[opened], F.lit(0)) <= at)
    cond.append(history[closed].isNull() | (at < history[closed]))
    return fact.join(history, cond, how)


def close_superseded(history: DataFrame, keys: list[str], opened: str, closed: str,
                     flag: str | None = None) -> DataFrame:
    """Close open tenures superseded by a later open one.

    A row with NULL ``closed`` and non-NULL ``opened`` closes when its group
    has a row with a greater ``opened`` and NULL ``closed``; it takes the
    smallest greater ``opened`` of the group, open or closed. Equal or NULL
    openings never close a row.

    The group's rows are first reduced to distinct opening years (an
    aggregate, combined map-side), so the ranking window only ever sees one
    row per year, however many tenures a group holds.
    """
    years = history.where(F.col(opened).isNotNull()).groupBy(*keys, opened).agg(
        F.max(F.col(closed).isNull().cast("int")).alias("_open_here")
    )
    later = Window.partitionBy(*keys).orderBy(F.col(opened).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    years = years.select(
        *keys,
        opened,
        F.min(opened).over(later).alias("_next_opened"),
        F.max("_open_here").over(later).alias("_open_later"),
    )
    joined = history.join(years, [*keys, opened], "left")
    closes = F.col(closed).isNull() & F.col(opened).isNotNull() & (F.col("_open_later") == 1)
    out = joined.withColumn("_closes", F.coalesce(closes, F.lit(False)))
    out = out.withColumn(closed, F.when(F.col("_closes"), F.col("_next_opened")).otherwise(F.col(closed)))
    if flag:
        out = out.withColumnRenamed("_closes", flag)
    else:
        out = out.drop("_closes")
    return out.drop("_next_opened", "_open_later").select(
        *history.columns, *([flag] if flag else [])
    )
