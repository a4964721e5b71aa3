"""A smaller raw match log that builds the same matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.functions.payload import MATCH_PAYLOAD_SCHEMA
from leaguehouse.plans import bronze, silver
from leaguehouse.session import configure, discard, store, work_dir
from leaguehouse.sources.inputs import Inputs
from leaguehouse.sources.tables import new_version, publish, published_version


def distinct_versions(log: DataFrame) -> DataFrame:
    """The rows of the raw match log that say something new about their match.

    A row is dropped if the match's row before it has the same competition, season and
    payload; keys may stand in another order, but a null is not a missing key. Returns
    response_id, position, match_id, first_seen, last_seen and copies (how many rows in a
    row said the same). Rows without an integer id all stay, with a null match_id.

    Only a digest of each payload is shuffled, not its text.
    """
    value = F.to_json(F.try_parse_json("payload"))  # a variant keeps its keys sorted
    id_text = F.from_json("payload", MATCH_PAYLOAD_SCHEMA)["id"]
    rows = log.select(
        "response_id", "position", "ingested_at", F.when(id_text.rlike(r"\A-?[0-9]+\z"), id_text.try_cast("bigint")).alias("match_id"),
        F.sha2(F.to_json(F.struct("competition", "season", F.coalesce(value, F.col("payload")).alias("value"))), 256).alias("said"),
    )
    in_order = Window.partitionBy("match_id").orderBy("ingested_at", "response_id", "position")
    news = rows.where("match_id is not null").withColumn("is_new", ~F.col("said").eqNullSafe(F.lag("said").over(in_order)))
    runs = news.withColumn("version", F.count_if("is_new").over(in_order)).groupBy("match_id", "version").agg(
        F.min(F.struct("ingested_at", "response_id", "position")).alias("kept"), F.max("ingested_at").alias("last_seen"), F.count("*").alias("copies")
    )
    kept = runs.select("kept.response_id", "kept.position", "match_id", F.col("kept.ingested_at").alias("first_seen"), "last_seen", "copies")
    return kept.unionByName(rows.where("match_id is null").select(
        "response_id", "position", "match_id", F.col("ingested_at").alias("first_seen"), F.col("ingested_at").alias("last_seen"), F.lit(1).cast("long").alias("copies")
    ))


def compact_log(root: str, log: DataFrame) -> DataFrame:
    """Write ``log`` without repeats as the next version of ``match_log`` under ``root``.

    Readers get it only if the conformed matches built from both logs are equal; otherwise
    they keep the old one and this raises. Returns the kept rows as ``distinct_versions`` does.
    """
    kept = store(distinct_versions(log), "distinct-versions")
    version = new_version(root, "match_log")
    log.join(kept.select("response_id", "position", "last_seen", "copies"), ["response_id", "position"]).write.parquet(version)
    compacted = log.sparkSession.read.parquet(version)
    before, after = (silver.conform_matches(raw, None) for raw in (log, compacted))
    columns = before.columns
    differing = before.withColumn("side", F.lit(1)).unionByName(after.withColumn("side", F.lit(-1))).groupBy(*columns).agg(F.sum("side").alias("n")).where("n <> 0")
    if not differing.isEmpty():
        discard(kept)
        raise RuntimeError("the compacted match log would change conformed matches; the log stays as it is")
    publish(log.sparkSession, root, "match_log", version)
    return kept


def compacted_log(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest compacted log under ``root``, with whole payloads and their lineage."""
    version = published_version(spark, root, "match_log")
    return None if version is None else spark.read.parquet(version)


def compact_match_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the match log without repeats, and return what was kept and how often it was repeated."""
    configure(spark)
    return compact_log(work_dir(spark, "compacted"), bronze.raw_match_log(Inputs(spark, source_dir).match_responses))
