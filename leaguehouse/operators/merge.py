"""Next state of a keyed table from its previous state and a batch.

Parquet tables cannot be updated in place, so a merge computes the next
state as a DataFrame; the caller writes it to a new folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def insert_if_absent(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Add source rows whose keys are not in target; target rows never change."""
    if target is None:
        return source
    fresh = source.join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def new_rows(target: DataFrame | None, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows whose keys are not yet in target."""
    if target is None:
        return source
    return source.join(target.select(*keys), keys, "left_anti")


def upsert(target: DataFrame | None, source: DataFrame, keys: list[str],
           update_cols: list[str]) -> DataFrame:
    """Insert new keys whole; for existing keys overwrite only ``update_cols``
    (NULLs included, unlike a coalesce); never delete.

    One full outer join on the keys; the other columns keep the stored value.
    """
    if target is None:
        return source
    cols = target.columns
    t = target.withColumn("_in_target", F.lit(True))
    s = source.select(*cols).withColumn("_in_source", F.lit(True))
    joined = t.alias("t").join(s.alias("s"), keys, "full_outer")
    out = []
    for c in cols:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(F.col("s._in_source"), F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(F.col("t._in_target"), F.col(f"t.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    return joined.select(*out)
