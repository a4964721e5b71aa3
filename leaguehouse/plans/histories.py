"""Team and stadium dimensions with history: which names and figures were on record at any past moment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.functions import digits_to_int, leading_year
from leaguehouse.functions.names import normalize_name
from leaguehouse.operators.history import extend_history, unchanged_periods
from leaguehouse.operators.joins import close_superseded
from leaguehouse.operators.keys import latest_per_key
from leaguehouse.plans import bronze
from leaguehouse.session import configure, work_dir
from leaguehouse.sources.inputs import Inputs

_SIDE = "struct<id:string, name:string, shortName:string, tla:string>"
_TEAM = {"name": "name", "short_name": "shortName", "tla": "tla"}
_STADIUM = ["competition", "canonical_name", "stadium_name"]
_FIGURES = ["capacity", "opened_date", "closed_date"]


def observed_teams(raw_matches: DataFrame) -> DataFrame:
    """What the feed called each team id at each instant: every value with its rank, which
    is its place in the log; of one match, the away side counts as later."""
    sides = F.from_json("payload", f"struct<homeTeam:{_SIDE}, awayTeam:{_SIDE}>")
    named = raw_matches.select("ingested_at", "response_id", "position", F.explode(F.array(
        F.struct(F.lit(0).alias("away"), sides["homeTeam"].alias("team")), F.struct(F.lit(1).alias("away"), sides["awayTeam"].alias("team"))
    )).alias("side")).withColumn("feed_team_id", F.col("side.team.id").try_cast("bigint")).where("feed_team_id is not null")
    return _newest_names(named.select("feed_team_id", "ingested_at", *(
        F.when(F.col(f"side.team.{field}").isNotNull(), F.struct(
            "response_id", "position", F.col("side.away").alias("away"), F.col(f"side.team.{field}").alias("value")
        )).alias(column) for column, field in _TEAM.items()
    )))


def _newest_names(observed: DataFrame) -> DataFrame:
    return observed.groupBy("feed_team_id", "ingested_at").agg(*(F.max(c).alias(c) for c in _TEAM))


def _team_periods(observed: DataFrame) -> DataFrame:
    values = observed.select("feed_team_id", "ingested_at", *(F.col(f"{c}.value").alias(c) for c in _TEAM))
    periods = unchanged_periods(values, ["feed_team_id"], "ingested_at", list(_TEAM), carry=True)
    return periods.select("feed_team_id", "valid_from", "valid_to", *_TEAM, normalize_name("name").alias("canonical_name"))


def extend_team_history(root: str, raw_matches: DataFrame) -> DataFrame:
    """Add raw match log rows to the team history under ``root``; returns all its periods.

    A team is its id in the feed, so a renamed club stays one team. A null in the feed
    never replaces a known value.
    """
    return extend_history(root, "team_history", observed_teams(raw_matches), _newest_names, _team_periods)


def dim_team_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names and code of each team over time."""
    configure(spark)
    return extend_team_history(work_dir(spark, "histories"), bronze.raw_match_log(Inputs(spark, source_dir).match_responses))


def observed_stadiums(raw_stadiums: DataFrame) -> DataFrame:
    """What each fetch said of each ground."""
    return _newest_figures(raw_stadiums.where(F.col("raw_wiki_club").isNotNull()).select(
        "competition", normalize_name("raw_wiki_club").alias("canonical_name"), F.col("raw_stadium_name").alias("stadium_name"),
        "ingested_at", "page_id", "row_no", digits_to_int("raw_capacity").alias("capacity"),
        leading_year("raw_opened").alias("opened_date"), leading_year("raw_closed").alias("closed_date"),
    ))


def _newest_figures(observed: DataFrame) -> DataFrame:
    return latest_per_key(observed, [*_STADIUM, "ingested_at"], [F.col("page_id").desc(), F.col("row_no").desc()])


def _stadium_periods(observed: DataFrame) -> DataFrame:
    """Periods of the record, which also closes a team's ground when it gets a newer one.

    The record of a team can only change when a page lists one of its grounds. All its
    grounds are looked up at each such instant, closed where superseded, and instants
    without a change are joined to periods.
    """
    team = ["competition", "canonical_name"]
    listed = unchanged_periods(observed, _STADIUM, "ingested_at", _FIGURES)
    instants = observed.select(*team, F.col("ingested_at").alias("instant")).distinct()
    known = listed.join(instants, team).where("valid_from <= instant and (valid_to is null or instant < valid_to)")
    record = close_superseded(known.select(*_STADIUM, "instant", *_FIGURES), [*team, "instant"], "opened_date", "closed_date")
    periods = unchanged_periods(record, _STADIUM, "instant", _FIGURES)
    return periods.select(*_STADIUM, "valid_from", "valid_to", *_FIGURES, F.col("closed_date").isNull().alias("is_current"))


def extend_stadium_history(root: str, raw_stadiums: DataFrame) -> DataFrame:
    """Add raw stadium log rows to the stadium history under ``root``; returns all its periods.

    The rows valid at an instant are the conformed stadium history built from the pages
    fetched until then. A ground that a later page leaves out stays on record.
    """
    return extend_history(root, "stadium_history", observed_stadiums(raw_stadiums), _newest_figures, _stadium_periods)


def dim_stadium_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Capacity and years on record for each ground over time."""
    configure(spark)
    inputs = Inputs(spark, source_dir)
    return extend_stadium_history(work_dir(spark, "histories"), bronze.raw_stadium_log(inputs.stadium_pages, inputs.spelling_fixes))
