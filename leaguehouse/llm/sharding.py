"""Contiguous shards of nearly equal byte size from global prefix sums.

Whole rows are put in order by text and stored so, once. The partition totals of
that order give every partition its offset, and running sums inside partitions give
every row its place among all bytes. Cutting the byte line at equal distances makes the
shards. A group of equal texts that a cut would split goes whole to the shard in
which it begins, unless it is too large for shards to stay even.

A row's size is that of its text in UTF-8 plus one; null counts as empty.
Repeated rows keep places of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.session import discard, store

SHARDS = 16
#: Groups of equal texts up to this share of a shard are never split.
WHOLE_SHARE = 0.002


def sharded_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, more) with all their columns, a shard and a gapless slot in it.

    Columns of these two names are replaced.
    """
    docs = docs.drop("shard", "slot")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    order = ["__content", "doc_id", "__row"]
    rows = docs.withColumns({"__size": (F.octet_length(text) + 1).cast("long"), "__content": F.xxhash64(text), "__row": F.monotonically_increasing_id()})
    # The new ids count the rows of each partition in order, with its number above bit 33.
    ordered = store(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("__at", F.monotonically_increasing_id()).drop("__row"), "byte-order"
    )
    part = F.shiftright("__at", 33)
    sizes = ordered.select(F.col("__at").alias("at"), part.alias("part"), F.col("__size").alias("size"), F.col("__content").alias("content"))
    parts = Window.orderBy("part")  # one row per partition
    totals = sizes.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", (F.sum("bytes").over(parts) - F.col("bytes")).alias("bytes_before"), (F.sum("rows").over(parts) - F.col("rows")).alias("rows_before")
    )
    running = F.sum("size").over(Window.partitionBy("part").orderBy("at"))
    placed = store(sizes.withColumn("running", running).join(F.broadcast(totals), "part").select(
        "at", "part", "size", "content", (F.col("bytes_before") + F.col("running") - F.col("size")).alias("begin"),
        (F.col("rows_before") + F.col("at").bitwiseAND((1 << 33) - 1)).alias("place"),
    ), "byte-places")
    total = placed.agg(F.sum("size")).first()[0] or 1

    def shard(begin: str) -> Column:
        return F.expr(f"cast(least({shards - 1}, {begin} * {shards} div {total}) as int)")

    # Only groups that a cut would split matter, so there are fewer than shards.
    split = placed.groupBy("content").agg(F.min("begin").alias("group_begin"), F.max("begin").alias("last"), F.sum("size").alias("bytes")).where(
        (F.col("bytes") <= WHOLE_SHARE * total / shards) & (shard("group_begin") < shard("last"))
    ).select("content", "group_begin")
    cut = placed.join(F.broadcast(split), "content", "left").withColumn("shard", shard("coalesce(group_begin, begin)"))
    runs = store(cut.groupBy("part", "shard").agg(F.min("at").alias("from"), F.max("at").alias("to"), F.min("place").alias("place")), "shard-runs")
    first = runs.groupBy("shard").agg(F.min("place").alias("first"))
    runs = runs.join(F.broadcast(first), "shard").select(
        F.col("part").alias("__part"), "shard", F.col("from").alias("__from"), F.col("to").alias("__to"), (F.col("place") - F.col("first") - F.col("from")).alias("__shift")
    )
    discard(placed)
    return ordered.join(F.broadcast(runs), (part == F.col("__part")) & F.col("__at").between(F.col("__from"), F.col("__to"))).select(
        *docs.columns, "shard", (F.col("__at") + F.col("__shift")).alias("slot")
    )


def shard_by_bytes(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """A digest of the sharded rows of ``docs`` (doc_id, text).

    Returns doc_id, size, text_crc32, law, shard, slot and grown_shard (null:
    under this law another shard moves rows between all shards).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return sharded_documents(docs, shards).select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, data: str) -> DataFrame:
    """Sixteen shards of all ``documents``, even in bytes."""
    return shard_by_bytes(spark.read.parquet(f"{data}/documents.parquet"))
