"""The warehouse run: land raw logs, gate them, conform silver, gate it,
rebuild gold, gate it, publishing each layer only when its gate passes.

Layout under a warehouse root (any Hadoop-compatible path shared by the
cluster):

    bronze/<log>/run_id=<run>/      append-only raw logs; match payloads that
                                    cannot become a match row lie apart, in
                                    quarantined=true, with the reason
    silver/v-<id>/<table>/          one folder per conform run
    gold/v-<id>/<table>/            one folder per star-schema build
    _published/                     publish log: (layer, version, time)

A new layer version is written whole, read back (which cuts lineage and
lets the gate audit stored rows), gated, and only then appended to the
publish log. A failed gate or a crash before that leaves readers on the
previous version. Landing skips responses and pages already in the logs,
so a rerun after a stop lands no payload twice and completes from the raw
logs.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguehouse.operators.quality import GateFailed, run_gate
from leaguehouse.plans import bronze, gates, gold, silver
from leaguehouse.plans.match_store import conform_runs
from leaguehouse.session import configure, work_dir
from leaguehouse.sources.inputs import Inputs
from leaguehouse.sources.tables import new_version, publish, published_version

SILVER_TABLES = ["silver_seasons", "silver_teams", "silver_name_xref", "silver_market_values",
                 "silver_stadium_history", "silver_matches"]
GOLD_TABLES = ["dim_team", "dim_season", "dim_date", "dim_stadium", "fct_match", "fct_team_season"]

#: Columns of the raw logs, run ids included, which a reader could take for numbers.
RAW_LOGS = {
    "matches": "response_id long, position int, competition string, season string, ingested_at timestamp, payload string, "
               "match_id long, reason string, run_id string, quarantined boolean",
    "values": "competition string, season string, raw_team_name string, market_value_eur long, squad_size int, "
              "avg_age decimal(4,1), ingested_at timestamp, run_id string",
    "stadiums": "page_id long, row_no int, competition string, raw_wiki_club string, raw_stadium_name string, "
                "raw_capacity string, raw_opened string, raw_closed string, ingested_at timestamp, run_id string",
}

REPORT_SCHEMA = T.StructType([
    T.StructField("attempt", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("published_version", T.StringType()),
    T.StructField("detail", T.StringType()),
])


@dataclass
class RunReport:
    attempt: int = 1
    rows: list = field(default_factory=list)

    def add(self, stage: str, status: str, violations: int = 0, version: str | None = None, detail: str = ""):
        self.rows.append((self.attempt, stage, status, int(violations), version, detail))

    @property
    def violations(self) -> int:
        return sum(row[3] for row in self.rows)


class Warehouse:
    """Stored layers under ``root`` and the steps that move data through them."""

    def __init__(self, spark: SparkSession, root: str):
        configure(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ bronze
    def _log_path(self, name: str) -> str:
        return f"{self.root}/bronze/{name}"

    def _read_log(self, name: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(RAW_LOGS[name]).parquet(self._log_path(name))
        except Exception as err:  # a log that was never written
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def raw_logs(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        logs = [self._read_log(n) for n in RAW_LOGS]
        if any(log is None for log in logs):
            raise RuntimeError("raw logs are missing; land the sources first")
        return logs[0], logs[1], logs[2]

    def land(self, inputs: Inputs, run_id: str | None = None, seasons: list[int] | None = None) -> str:
        """Append this run's rows to the three raw logs.

        Match payloads keep their extraction run as ``run_id`` (the log is
        partitioned by it); responses and pages already landed (by id) are
        skipped, so a rerun adds none twice. The valuation export is a
        snapshot: each run appends it under its own run id and ingestion
        time, and silver keeps the latest.
        """
        run_id = run_id or uuid.uuid4().hex
        responses = inputs.match_responses
        seen = self._read_log("matches")
        if seen is not None:
            responses = responses.join(seen.select("response_id").distinct(), "response_id", "left_anti")
        payloads = bronze.judge_payloads(bronze.raw_match_log(responses))
        payloads.withColumn("quarantined", F.col("reason").isNotNull()).write.mode("append").partitionBy(
            "run_id", "quarantined").parquet(self._log_path("matches"))

        values = bronze.raw_values_log(inputs.player_valuations, inputs.players, inputs.club_register,
                                       run_id, F.current_timestamp(), seasons or bronze.DEFAULT_SEASONS)
        values.write.mode("append").partitionBy("run_id").parquet(self._log_path("values"))

        pages = inputs.stadium_pages
        pages_seen = self._read_log("stadiums")
        if pages_seen is not None:
            pages = pages.join(pages_seen.select("page_id").distinct(), "page_id", "left_anti")
        stadiums = bronze.raw_stadium_log(pages, inputs.spelling_fixes).withColumn("run_id", F.lit(run_id))
        stadiums.write.mode("append").partitionBy("run_id").parquet(self._log_path("stadiums"))
        return run_id

    def quarantine(self) -> DataFrame:
        """The landed payloads that cannot become a match row, each with its reason."""
        return self.raw_logs()[0].where(F.col("reason").isNotNull())

    def bronze_violations(self) -> DataFrame:
        m, v, s = self.raw_logs()
        return gates.bronze_rules(m, v, s)

    # ------------------------------------------------------------ layers
    def published(self, layer: str) -> str | None:
        return published_version(self.spark, self.root, layer)

    def read_layer(self, layer: str, version: str | None = None) -> dict[str, DataFrame] | None:
        version = version or self.published(layer)
        if version is None:
            return None
        names = SILVER_TABLES if layer == "silver" else GOLD_TABLES
        return {n: self.spark.read.parquet(f"{version}/{n}") for n in names}

    def conform(self) -> str:
        """Write the next silver version from the raw logs and the published
        silver state (upserts and inserts on top of it). Not yet published.

        Payloads whose id, date or score cannot be read stay in quarantine. Those
        that lack a team or score go on: as the newest version of a match they
        decide whether it stays."""
        m, v, s = self.raw_logs()
        m = m.where(F.col("reason").isNull() | F.col("reason").startswith("missing"))
        prev = self.read_layer("silver") or {}
        names = silver.team_name_sources(m, v, s)
        teams = silver.build_teams(prev.get("silver_teams"), names)
        version = new_version(self.root, "silver")
        teams.write.mode("overwrite").parquet(f"{version}/silver_teams")
        teams = self.spark.read.parquet(f"{version}/silver_teams")
        tables = {
            "silver_seasons": silver.build_seasons(prev.get("silver_seasons"), m, v),
            "silver_name_xref": silver.build_name_xref(prev.get("silver_name_xref"), names),
            "silver_market_values": silver.build_market_values(prev.get("silver_market_values"), v, teams),
            "silver_stadium_history": silver.build_stadium_history(prev.get("silver_stadium_history"), s, teams),
            "silver_matches": silver.build_matches(prev.get("silver_matches"), m, teams),
        }
        for name, df in tables.items():
            df.write.mode("overwrite").parquet(f"{version}/{name}")
        return version

    def silver_violations(self, version: str) -> DataFrame:
        t = self.read_layer("silver", version)
        return gates.silver_rules(t["silver_teams"], t["silver_matches"], t["silver_seasons"],
                                  t["silver_stadium_history"], t["silver_market_values"], t["silver_name_xref"])

    def build_gold(self, silver_version: str | None = None) -> str:
        """Write the next gold version from a silver version (default: the
        published one). Not yet published."""
        t = self.read_layer("silver", silver_version)
        if t is None:
            raise RuntimeError("no published silver layer to build gold from")
        matches = t["silver_matches"].select(*silver.SILVER_MATCH_COLUMNS)
        version = new_version(self.root, "gold")
        dims = {
            "dim_team": gold.dim_team_of(t["silver_teams"]),
            "dim_season": gold.dim_season_of(t["silver_seasons"]),
            "dim_date": gold.dim_date_of(matches),
            "dim_stadium": gold.dim_stadium_of(t["silver_stadium_history"], t["silver_teams"]),
        }
        for name, df in dims.items():
            df.write.mode("overwrite").parquet(f"{version}/{name}")
        stored = {n: self.spark.read.parquet(f"{version}/{n}") for n in dims}
        fct = gold.key_fct_match(gold.fct_match_of(matches, stored["dim_stadium"]), stored["dim_team"],
                                 stored["dim_season"])
        fct.write.mode("overwrite").parquet(f"{version}/fct_match")
        gold.fct_team_season_of(matches, t["silver_market_values"]).write.mode("overwrite").parquet(
            f"{version}/fct_team_season")
        return version

    def gold_violations(self, version: str) -> DataFrame:
        t = self.read_layer("gold", version)
        return gates.gold_rules(t["dim_team"], t["dim_season"], t["dim_date"], t["fct_match"],
                                t["fct_team_season"], t["dim_stadium"])

    # ------------------------------------------------------------ the run
    def _gate(self, report: RunReport, stage: str, violations: DataFrame, policy: str) -> bool:
        try:
            run_gate(violations, stage)
            report.add(f"{stage}_gate", "passed")
            return True
        except GateFailed as failed:
            status = "failed" if policy == "stop" else "accepted"
            report.add(f"{stage}_gate", status, failed.count, None, "; ".join(failed.messages))
            return policy != "stop"

    def advance(self, layer: str, report: RunReport, policy: str) -> bool:
        """Write the next version of ``layer``, gate it and publish it if the gate lets it pass."""
        build, check = {
            "silver": (self.conform, self.silver_violations), "gold": (self.build_gold, self.gold_violations),
        }[layer]
        version = build()
        report.add(f"{layer}_write", "written", 0, version)
        if not self._gate(report, layer, check(version), policy):
            return False
        publish(self.spark, self.root, layer, version)
        report.add(f"{layer}_publish", "published", 0, version)
        return True

    def run(self, inputs: Inputs, policy: str = "stop", report: RunReport | None = None) -> RunReport:
        """One warehouse run. ``policy='stop'`` halts at the first failed gate;
        ``'record'`` records violations and publishes anyway."""
        report = report or RunReport()
        run_id = self.land(inputs)
        report.add("land", "done", 0, None, run_id)
        if self._gate(report, "bronze", self.bronze_violations(), policy) and self.advance("silver", report, policy):
            self.advance("gold", report, policy)
        return report

    def summary(self, layer: str) -> DataFrame:
        """Row counts of the published tables of ``layer``."""
        tables = self.read_layer(layer) or {}
        version = self.published(layer)
        rows = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "row_count",
            F.lit(version).alias("version")) for name, df in tables.items()]
        if not rows:
            return self.spark.createDataFrame([], "layer string, table_name string, row_count bigint, version string")
        out = rows[0]
        for r in rows[1:]:
            out = out.unionByName(r)
        return out


def _report_df(spark: SparkSession, report: RunReport) -> DataFrame:
    return spark.createDataFrame(report.rows, REPORT_SCHEMA)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-to-end run into a fresh warehouse folder, stopping at the first
    failed gate; returns the run report (one row per stage)."""
    wh = Warehouse(spark, work_dir(spark, "warehouse"))
    return _report_df(spark, wh.run(Inputs(spark, source_dir), policy="stop"))


def _publish_layers(spark: SparkSession, source_dir: str, layers: list[str]) -> DataFrame:
    """Row counts of the last of ``layers``, with the violations that the gates recorded on the way."""
    wh, report = Warehouse(spark, work_dir(spark, "warehouse")), RunReport()
    wh.land(Inputs(spark, source_dir))
    for layer in layers:
        wh.advance(layer, report, "record")
    return wh.summary(layers[-1]).withColumn("violations", F.lit(report.violations).cast("long"))


def conform_silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the sources, then conform, gate and publish the silver tables together."""
    return _publish_layers(spark, source_dir, ["silver"])


def build_gold_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and conform the sources, then build, gate and publish the star schema."""
    return _publish_layers(spark, source_dir, ["silver", "gold"])


def resume_after_failed_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run until a gate fails, then again over the same warehouse with violations
    recorded. The report shows what was published after each attempt and that the
    second one landed no payload twice."""
    wh = Warehouse(spark, work_dir(spark, "warehouse"))
    report = RunReport()
    for attempt, policy in enumerate(["stop", "record"], 1):
        report.attempt = attempt
        wh.run(Inputs(spark, source_dir), policy, report)
        report.add("published", "checked", 0, wh.published("silver"), f"gold={wh.published('gold')}")
        report.add("raw_match_rows", "checked", 0, None, str(wh.raw_logs()[0].count()))
    return _report_df(spark, report)


# ------------------------------------------------------------ replaying extraction runs


def replay_match_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches after conforming the extraction runs one by one."""
    return conform_runs(spark, source_dir).matches()


def replay_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches whose replayed row differs from a single rebuild over all runs."""
    from leaguehouse.plans.layers import Layers

    matches = conform_runs(spark, source_dir)
    replay = matches.matches()
    layers = Layers(spark, source_dir)
    layers.raw_matches = matches.log()  # the same rows, without parsing every response again
    rebuild = layers.silver_matches
    cols = [c for c in silver.SILVER_MATCH_COLUMNS if c != "match_id"]
    r = replay.select("match_id", *[F.col(c).alias(f"r_{c}") for c in cols], F.lit(True).alias("_r"))
    b = rebuild.select("match_id", *[F.col(c).alias(f"b_{c}") for c in cols], F.lit(True).alias("_b"))
    j = r.join(b, "match_id", "full_outer")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"r_{c}").eqNullSafe(F.col(f"b_{c}"))
    in_r = F.coalesce(F.col("_r"), F.lit(False))
    in_b = F.coalesce(F.col("_b"), F.lit(False))
    return j.where(~(in_r & in_b & same)).select(
        "match_id", in_r.alias("in_replay"), in_b.alias("in_rebuild"),
        F.col("r_match_date").alias("replay_date"), F.col("b_match_date").alias("rebuild_date"),
        F.col("r_match_slug").alias("replay_slug"), F.col("b_match_slug").alias("rebuild_slug"),
    )
