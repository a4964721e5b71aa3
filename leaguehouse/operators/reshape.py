"""Unions and unpivots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: list[DataFrame]) -> DataFrame:
    """Union by column name, keeping repeats."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def unpivot_struct(df: DataFrame, keep: list[str], variants: list[dict[str, Column]]) -> DataFrame:
    """One output row per variant of each input row, in a single scan:
    ``inline(array(struct(...), ...))``."""
    structs = [F.struct(*[c.alias(k) for k, c in v.items()]) for v in variants]
    return df.select(*keep, F.inline(F.array(*structs)))
