"""Tables that keep what was true when (validity periods instead of overwritten rows)."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.sources.tables import new_version, publish, published_version


def unchanged_periods(observed: DataFrame, keys: list[str], at: str, attributes: list[str], carry: bool = False) -> DataFrame:
    """The longest periods in which all ``attributes`` of a key stay the same (null equals null).

    ``observed`` has one row per key and instant ``at``. Returns keys, attributes,
    valid_from and valid_to, which is the start of the key's next period or null. With
    ``carry`` a null says nothing, and the value before it holds on.
    """
    so_far = Window.partitionBy(*keys).orderBy(at)
    if carry:
        observed = observed.withColumns({c: F.last(c, ignorenulls=True).over(so_far) for c in attributes})
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.lag(c).over(so_far)) for c in attributes))
    starts = observed.withColumn("_starts", ~same | F.lag(at).over(so_far).isNull()).where("_starts")
    return starts.select(*keys, *attributes, F.col(at).alias("valid_from"), F.lead(at).over(so_far).alias("valid_to"))


def extend_history(root: str, name: str, new: DataFrame, combine: Callable[[DataFrame], DataFrame],
                   derive: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add observations to the history ``name`` stored under ``root`` and return its periods.

    ``combine`` reduces old and new observations to one row per key and instant, whatever
    their order and however often they come, so a rerun changes nothing and late ones find
    their place. ``derive`` makes the periods. Both tables are written as a new version,
    which readers get once it is complete.
    """
    spark = new.sparkSession
    before = published_version(spark, root, name)
    if before is not None:
        new = spark.read.parquet(f"{before}/observed").unionByName(new)
    version = new_version(root, name)
    combine(new).write.parquet(f"{version}/observed")
    derive(spark.read.parquet(f"{version}/observed")).write.parquet(f"{version}/periods")
    publish(spark, root, name, version)
    return spark.read.parquet(f"{version}/periods")
