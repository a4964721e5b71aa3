"""Surrogate keys and top-1-per-group selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.session import store

_ROW_BITS = (1 << 33) - 1  # low bits of monotonically_increasing_id: row within partition


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_surrogate_keys(df: DataFrame, order_by: list, key: str, start: Column | int = 0,
                          ordered: bool = False, partitions: int | None = None) -> DataFrame:
    """Add ``key``: distinct integers start+1 .. start+n, without a global
    single-partition sort.

    ``order_by`` must be a total order on the rows (include a unique column); nulls
    of named columns come last.
    Rows are split into ``partitions`` buckets and numbered within each
    bucket; a table of per-bucket row counts (one row per bucket, so its
    size is bounded by the bucket count, not the data) gives each bucket its
    offset, and is broadcast back.

    Default: the bucket is a hash of ``order_by``, a value of the row itself,
    so keys are dense and repeatable whatever the physical plan (numbering
    within a bucket follows ``order_by``), but not globally ordered.

    ``ordered=True``: buckets are consecutive ranges of ``order_by`` (range
    partitioning on the unique key, so one hot value cannot overload a task)
    and ``key`` is start + the row's rank in that order. The bucket id comes
    from the range partitioning, so the tagged rows are stored once to
    fix it before it is used twice.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    hashed = _cols(order_by)
    order_cols = [F.asc_nulls_last(c) if isinstance(c, str) else c for c in order_by]
    if ordered:
        tagged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols).select(
            "*",
            F.spark_partition_id().alias("_key_part"),
            F.monotonically_increasing_id().bitwiseAND(F.lit(_ROW_BITS)).alias("_key_row"),
        )
    else:
        bucketed = df.withColumn("_key_part", F.pmod(F.xxhash64(*hashed), F.lit(n)))
        in_bucket = Window.partitionBy("_key_part").orderBy(*order_cols)
        tagged = bucketed.withColumn("_key_row", F.row_number().over(in_bucket) - F.lit(1))
    tagged = store(tagged, "surrogate-keys")  # used twice: for the rows and for their counts
    counts = tagged.groupBy("_key_part").agg(F.count(F.lit(1)).alias("_key_n"))
    offsets = counts.select(
        "_key_part",
        (F.sum("_key_n").over(Window.orderBy("_key_part")) - F.col("_key_n")).alias("_key_off"),
    )
    base = start if isinstance(start, Column) else F.lit(int(start))
    return (
        tagged.join(F.broadcast(offsets), "_key_part")
        .withColumn(key, (base + F.col("_key_off") + F.col("_key_row") + F.lit(1)).cast("long"))
        .drop("_key_part", "_key_row", "_key_off")
    )


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[Column]) -> DataFrame:
    """The first row of each ``keys`` group in ``order_by`` order (a newest-wins
    DISTINCT ON).

    Planned as a partial top-1 per task before the shuffle and a final top-1
    after it, so a key holding many rows is cut down map-side and never
    reaches one task whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def survive_by_priority(df: DataFrame, keys: list[str], priority: str, value: str,
                        out: str) -> DataFrame:
    """Per ``keys`` group the ``value`` with the lowest ``priority``, ties to the
    smallest value. An aggregate, so it combines map-side before shuffling."""
    best = F.min(F.struct(F.col(priority), F.col(value)))
    return df.groupBy(*keys).agg(best.alias("_best")).select(*keys, F.col("_best")[value].alias(out))
