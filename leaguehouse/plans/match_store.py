"""Conformed matches kept up to date one extraction run at a time.

A run is read once. The store keeps, for each match, its stored row and a mark of the
newest payload version seen, so what an earlier run landed need not be read again.

Layout under the store's folder:

    log/              the raw match log, where ``conform_runs`` landed it
    changes/<id>/     the matches that one run touched, as they are since
    _runs/            one row per conformed run, appended when its changes are complete

A run counts only once its row is in ``_runs``; what a stopped attempt left in ``changes``
is never read. Every ``FULL_EVERY``th run writes all matches instead of the touched ones,
so reading the store never takes more than that many folders.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.operators.keys import latest_per_key
from leaguehouse.plans import bronze, gold, silver
from leaguehouse.session import configure, discard, store, work_dir
from leaguehouse.sources.inputs import Inputs
from leaguehouse.sources.tables import scan_table

FULL_EVERY = 8

#: What a later version of a stored match may change.
UPDATED = ["home_goals", "away_goals", "result", "match_slug"]

_KEPT = [c for c in silver.SILVER_MATCH_COLUMNS if c not in ("match_id", *UPDATED)]
_STATE = (
    "match_id long, seen struct<ingested_at:timestamp, response_id:long, position:int>, is_stored boolean, change string, run_no int, "
    "competition string, season_id string, match_date timestamp, home_team string, away_team string, "
    "home_goals int, away_goals int, result string, match_slug string"
)
_LOG = "response_id long, position int, run_id string, competition string, season string, ingested_at timestamp, payload string"
_RUNS = (
    "run_id string, run_no int, payloads long, matches long, inserted long, updated long, stored long, folder string, is_full boolean"
)


class MatchStore:
    """The conformed matches under ``root`` and the runs that they come from."""

    def __init__(self, spark: SparkSession, root: str):
        configure(spark)
        self.spark = spark
        self.root = root.rstrip("/")

    def log(self) -> DataFrame:
        """The raw match log of all runs that ``conform_runs`` has landed beside the matches."""
        return scan_table(self.spark, f"{self.root}/log", _LOG)

    def runs(self) -> DataFrame:
        """The conformed runs in order, each with what it changed."""
        return scan_table(self.spark, f"{self.root}/_runs", _RUNS)

    def _history(self) -> list:
        return self.runs().orderBy("run_no").collect()

    def _state(self, runs: list) -> DataFrame:
        """Every match seen in ``runs`` as it was after the last of them."""
        start = max((i for i, run in enumerate(runs) if run["is_full"]), default=0)
        folders = [run["folder"] for run in runs[start:]]
        if not folders:
            return self.spark.createDataFrame([], _STATE)
        changes = self.spark.read.schema(_STATE).parquet(*folders)
        return latest_per_key(changes, ["match_id"], [F.col("run_no").desc()]) if len(folders) > 1 else changes

    def matches(self, after_run: int | None = None) -> DataFrame:
        """The stored matches, now or as they were after run number ``after_run``."""
        runs = [run for run in self._history() if after_run is None or run["run_no"] <= after_run]
        return self._state(runs).where("is_stored").select(*silver.SILVER_MATCH_COLUMNS)

    def changes(self, run_no: int) -> DataFrame:
        """The matches that a run inserted or updated, with which of the two in ``change``."""
        folder = next(run["folder"] for run in self._history() if run["run_no"] == run_no)
        return self.spark.read.schema(_STATE).parquet(folder).where((F.col("run_no") == run_no) & F.col("change").isNotNull())

    def conform(self, run_id: str, log: DataFrame) -> None:
        """Bring the matches up to date with ``log``, the raw match log's rows of one run.

        Each match takes part in its newest version, as in a rebuild over all runs: new
        matches are inserted whole, stored ones get ``UPDATED`` only, and a version without
        a score or team changes nothing. A run that was conformed before is left out.
        """
        history = self._history()
        if any(run["run_id"] == run_id for run in history):
            return
        number = len(history) + 1
        newest = store(silver.newest_match_versions(log), "newest-versions")
        seen = newest.select("match_id", F.struct("ingested_at", "response_id", "position").alias("new_seen"))
        fit = silver.conform_versions(newest, None).select("match_id", F.struct(*_KEPT, *UPDATED).alias("new"))
        state = self._state(history)
        found = seen.join(fit, "match_id", "left").join(state, "match_id", "left").where(
            F.col("seen").isNull() | (F.col("new_seen") > F.col("seen"))
        )
        was_stored, fits = F.coalesce("is_stored", F.lit(False)), F.col("new").isNotNull()
        differs = reduce(lambda a, b: a | b, (~F.col(c).eqNullSafe(F.col(f"new.{c}")) for c in UPDATED))
        touched = found.select(
            "match_id", F.col("new_seen").alias("seen"), (was_stored | fits).alias("is_stored"),
            F.when(fits & ~was_stored, "inserted").when(fits & differs, "updated").alias("change"), F.lit(number).alias("run_no"),
            *(F.when(was_stored, F.col(c)).otherwise(F.col(f"new.{c}")).alias(c) for c in _KEPT),
            *(F.when(fits, F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) for c in UPDATED),
        )
        is_full = number % FULL_EVERY == 0
        if is_full:
            touched = store(touched, "touched-matches")
            touched = touched.unionByName(state.join(touched, "match_id", "left_anti"))
        folder = f"{self.root}/changes/{uuid.uuid4().hex}"
        touched.write.parquet(folder)
        own = F.col("run_no") == number
        counts = self.spark.read.schema(_STATE).parquet(folder).agg(*(F.count_if(own & (F.col("change") == c)).alias(c) for c in ("inserted", "updated"))).first()
        stored = (history[-1]["stored"] if history else 0) + counts["inserted"]
        row = (run_id, number, log.count(), newest.count(), counts["inserted"], counts["updated"], stored, folder, is_full)
        self.spark.createDataFrame([row], _RUNS).coalesce(1).write.mode("append").parquet(f"{self.root}/_runs")
        discard(newest)


def conform_runs(spark: SparkSession, source_dir: str) -> MatchStore:
    """A new store with every extraction run of the landed responses, in order of first fetch.

    The raw match log is written once, partitioned by run, and each step reads its own part.
    """
    configure(spark)
    responses = Inputs(spark, source_dir).match_responses
    root = work_dir(spark, "match-store")
    bronze.raw_match_log(responses).write.partitionBy("run_id").parquet(f"{root}/log")
    matches = MatchStore(spark, root)
    landed = matches.log()
    order = responses.groupBy("run_id").agg(F.min("fetched_at").alias("first")).orderBy("first", "run_id")
    for run in order.collect():
        matches.conform(run["run_id"], landed.where(F.col("run_id") == run["run_id"]))
    return matches


def conform_new_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each extraction run added to and changed in the stored matches."""
    return conform_runs(spark, source_dir).runs().drop("folder", "is_full")


def restatements(matches: MatchStore) -> DataFrame:
    """League table rows that a run changed by correcting matches counted before it.

    Only seasons with a corrected match are drawn up again, with the goals and results from
    before and after the run; matches that the run brought first count in neither table.
    """
    measures = ["points", "goal_difference", "position"]
    keys = ["competition", "season_id", "team"]
    parts = []
    for run in matches.runs().where("updated > 0").orderBy("run_no").collect():
        corrected = matches.changes(run["run_no"]).where("change = 'updated'").select("match_id", F.struct(*UPDATED).alias("new"), "competition", "season_id")
        seasons = corrected.select("competition", "season_id").distinct()
        before = matches.matches(run["run_no"] - 1).join(seasons, ["competition", "season_id"], "left_semi")
        after = before.join(corrected.select("match_id", "new"), "match_id", "left").withColumns(
            {c: F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)) for c in UPDATED}
        )
        tables = [gold.league_table_of(m).select(*keys, *(F.col(c).alias(f"{c}_{when}") for c in measures)) for m, when in ((before, "before"), (after, "after"))]
        differs = reduce(lambda a, b: a | b, (F.col(f"{c}_before") != F.col(f"{c}_after") for c in measures))
        parts.append(tables[0].join(tables[1], keys).where(differs).select(
            F.lit(run["run_id"]).alias("run_id"), *keys, *(f"{c}_{when}" for c in measures for when in ("before", "after"))
        ))
    if not parts:
        columns = ", ".join(f"{c}_{when} int" for c in measures for when in ("before", "after"))
        return matches.spark.createDataFrame([], f"run_id string, competition string, season_id string, team string, {columns}")
    return reduce(DataFrame.unionByName, parts)


def restated_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams whose published points, goal difference or position a later run changed."""
    return restatements(conform_runs(spark, source_dir))
