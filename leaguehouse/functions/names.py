"""Team-name matching: the canonical form every source spelling is joined on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Affixes dropped from a lower-cased name: a leading "afc " and a trailing
# " afc" or " fc". \z anchors at the true end (Java's $ also matches before a
# final newline).
_AFFIXES = r"(^afc | afc\z| fc\z)"


def normalize_name(col: Column | str) -> Column:
    """Canonical team name, in this order: lower-case; delete '.'; '&' becomes
    'and'; drop a leading 'afc ' and a trailing ' afc' or ' fc'; collapse white
    space runs to one space; trim.

    Affixes are removed before trimming, so 'X FC ' keeps its 'fc'. NULL in,
    NULL out.
    """
    c = F.col(col) if isinstance(col, str) else col
    c = F.lower(c)
    c = F.replace(c, F.lit("."), F.lit(""))
    c = F.replace(c, F.lit("&"), F.lit("and"))
    c = F.regexp_replace(c, _AFFIXES, "")
    c = F.regexp_replace(c, r"\s+", " ")
    return F.trim(c)


def remap_values(df: DataFrame, col: str, mapping: DataFrame, key: str, value: str) -> DataFrame:
    """Exact-match corrections of ``col`` from a (key, value) table.

    Values without an entry pass through unchanged. When a key has several
    values the smallest wins, so the result never depends on row order. The
    corrections are aggregated to one row per key before the join; the join
    itself is left to AQE, which broadcasts the table when it measures small.
    """
    fixes = (
        mapping.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("_fix_key"))
        .agg(F.min(value).alias("_fix_value"))
    )
    joined = df.join(fixes, df[col] == fixes["_fix_key"], "left")
    return joined.withColumn(col, F.coalesce(F.col("_fix_value"), F.col(col))).drop(
        "_fix_key", "_fix_value"
    )
