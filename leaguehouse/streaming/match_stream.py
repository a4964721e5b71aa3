"""Streaming match landing, newest-version upserts and a live league table.

Responses are read as a file stream with a declared schema. Progress lives
in each query's checkpoint folder, so a restart resumes after the last
committed micro-batch: nothing is lost or applied twice.

* The match log is a stateless explode into an exactly-once file sink.
* Latest scores are a streaming aggregate per match id (state kept in the
  state store, partial aggregation before the shuffle); every micro-batch's
  updated keys are upserted into a versioned table.
* The live league table recomputes, per micro-batch, only the competition
  seasons whose matches changed, from the stored newest versions, so a
  corrected score withdraws its earlier contribution.

Stored tables are split into ``BUCKETS`` buckets by key. A micro-batch writes the
buckets it touches, whole, into its ``v=<batch id>`` folder; a replayed batch
overwrites its own folder, so a retry is idempotent, and readers take the highest
version of each bucket. What a batch costs thus follows from what it changes.

A payload whose id, date or score cannot be read takes no part in the scores; it
stays in the match log and does not stop the stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leaguehouse.functions import flatten_match_payload
from leaguehouse.functions.payload import readable_payload
from leaguehouse.functions.names import normalize_name
from leaguehouse.operators.merge import upsert
from leaguehouse.plans import gold
from leaguehouse.session import configure, work_dir
from leaguehouse.sources.inputs import MATCH_RESPONSES, table_path
from leaguehouse.sources.match_feed import ingest_json_records
from leaguehouse.sources.tables import scan_table

LATEST_COLUMNS = ["match_id", "competition", "season", "utc_date", "home_name", "away_name",
                  "home_goals", "away_goals", "last_fetched_at", "versions"]
BUCKETS = 32

LATEST = ("match_id long, competition string, season string, utc_date timestamp, home_name string, away_name string, "
          "home_goals int, away_goals int, last_fetched_at timestamp, versions long")
STANDINGS = ("competition string, season string, team string, played int, wins int, draws int, losses int, goals_for int, "
             "goals_against int, goal_difference int, points int, position int")


def read_responses(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed responses as a stream. ``path`` is a table folder, where new
    Parquet files are new arrivals, or a single file."""
    reader = spark.readStream.schema(MATCH_RESPONSES)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    # As a pattern (its last letter in brackets) the path may name a file as well as a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _responses_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_responses(spark, table_path(source_dir, "match_responses"), files_per_trigger=8)


def start_match_log(responses: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every payload of each good response to the raw match log."""
    log = ingest_json_records(responses, "matches")
    writer = log.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(sink)


def latest_versions(responses: DataFrame) -> DataFrame:
    """Streaming aggregate: newest version per match id by (fetched_at,
    response_id, position), whatever the arrival order, plus the number of
    versions seen."""
    flat = ingest_json_records(responses, "matches").where(readable_payload("payload")).select(
        "response_id", "position", "competition", "season", "ingested_at", *flatten_match_payload("payload")
    ).where(F.col("match_id").isNotNull())
    newest = F.max(F.struct(
        F.col("ingested_at"), F.col("response_id"), F.col("position"), F.col("competition"), F.col("season"),
        F.col("kickoff"), F.col("home_name"), F.col("away_name"), F.col("home_goals"), F.col("away_goals"),
    ))
    return flat.groupBy("match_id").agg(newest.alias("_v"), F.count(F.lit(1)).alias("versions")).select(
        "match_id",
        F.col("_v.competition").alias("competition"),
        F.col("_v.season").alias("season"),
        F.col("_v.kickoff").alias("utc_date"),
        F.col("_v.home_name").alias("home_name"),
        F.col("_v.away_name").alias("away_name"),
        F.col("_v.home_goals").alias("home_goals"),
        F.col("_v.away_goals").alias("away_goals"),
        F.col("_v.ingested_at").alias("last_fetched_at"),
        "versions",
    )


def _bucket(*keys: str) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(BUCKETS)).cast("int")


def read_buckets(spark: SparkSession, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The stored rows with their bucket, each bucket in its highest version (below ``before``)."""
    stored = scan_table(spark, table, f"{schema}, v long, bucket int")
    if before is not None:
        stored = stored.where(F.col("v") < before)
    newest = stored.groupBy("bucket").agg(F.max("v").alias("v"))
    return stored.join(F.broadcast(newest), ["bucket", "v"]).drop("v")  # one row per bucket


def read_stored(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table as the last finished micro-batch left it."""
    rows = read_buckets(spark, table, schema)
    return rows.where(F.col("competition").isNotNull()).drop("bucket")


def _write_buckets(rows: DataFrame, table: str, batch_id: int) -> None:
    rows.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/v={batch_id}")


def start_latest_scores(responses: DataFrame, table: str, checkpoint: str, league_table: str | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Upsert each micro-batch's updated matches into ``table``; with
    ``league_table`` also refresh the standings of the touched seasons."""
    spark = responses.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*LATEST_COLUMNS).withColumn("bucket", _bucket("match_id")).persist()
        stored = read_buckets(spark, table, LATEST, before=batch_id)
        before = stored.join(batch.select("bucket").distinct(), "bucket", "left_semi")
        _write_buckets(upsert(before, batch, ["match_id", "bucket"], LATEST_COLUMNS[1:]), table, batch_id)
        if league_table is not None:
            # A match may have left another season or competition.
            seasons = batch.select("competition", "season").union(before.join(batch.select("match_id"), "match_id", "left_semi").select("competition", "season"))
            buckets = seasons.select(_bucket("competition", "season").alias("bucket")).distinct()
            now = read_buckets(spark, table, LATEST, before=batch_id + 1).withColumn("bucket", _bucket("competition", "season"))
            fresh = standings_from_latest(now.join(buckets, "bucket", "left_semi")).withColumn("bucket", _bucket("competition", "season"))
            # A row without a competition keeps the bucket in this version even if no season is left in it.
            _write_buckets(fresh.unionByName(buckets, allowMissingColumns=True), league_table, batch_id)
        batch.unpersist()

    agg = latest_versions(responses)
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def standings_from_latest(latest: DataFrame) -> DataFrame:
    """League table of newest match versions; a match with a NULL team name
    or score is skipped."""
    ok = latest.where(
        F.col("home_name").isNotNull() & F.col("away_name").isNotNull()
        & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    )
    h, a = F.col("home_goals"), F.col("away_goals")
    matches = ok.select(
        "match_id", "competition", F.col("season").alias("season_id"),
        normalize_name("home_name").alias("home_team"), normalize_name("away_name").alias("away_team"),
        "home_goals", "away_goals",
        F.when(h > a, "H").when(h < a, "A").otherwise("D").alias("result"),
    )
    return gold.league_table_of(matches).withColumnRenamed("season_id", "season")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_match_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw match log built by a stream over the landed responses."""
    configure(spark)
    base = work_dir(spark, "stream-match-log")
    _run(start_match_log(_responses_of(spark, source_dir),
                         f"{base}/log", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/log").select(
        "response_id", "position", "run_id", "competition", "season", "ingested_at", "payload"
    )


def stream_latest_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest version of every match, maintained by a streaming upsert."""
    configure(spark)
    base = work_dir(spark, "stream-latest")
    _run(start_latest_scores(_responses_of(spark, source_dir),
                             f"{base}/latest", f"{base}/checkpoint"))
    return read_stored(spark, f"{base}/latest", LATEST)


def stream_league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live league table maintained from the match stream."""
    configure(spark)
    base = work_dir(spark, "stream-table")
    _run(start_latest_scores(_responses_of(spark, source_dir),
                             f"{base}/latest", f"{base}/checkpoint", league_table=f"{base}/table"))
    return read_stored(spark, f"{base}/table", STANDINGS)
