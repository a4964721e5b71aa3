"""Conformed layer: seasons, teams, spellings, market values, stadium
history and matches.

Every builder computes the next state of its table from the previous stored
state (``prev``, None for an empty table) and the raw logs, so a run can be
replayed on top of stored history. Keys are natural (competition plus name
or id); team_id and xref_id are surrogate integers kept stable across runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguehouse.functions import (
    digits_to_int,
    leading_year,
    match_outcome,
    match_slug,
)
from leaguehouse.functions.names import normalize_name
from leaguehouse.functions.payload import match_fields, parse_payloads, strict_int
from leaguehouse.operators.joins import close_superseded
from leaguehouse.operators.keys import assign_surrogate_keys, latest_per_key, survive_by_priority
from leaguehouse.operators.merge import insert_if_absent, new_rows, upsert

# Source priority for a team's display name, and the source system tags.
SOURCES = [("api", 1), ("kaggle", 2), ("wiki", 3)]

SILVER_MATCH_COLUMNS = [
    "competition", "match_id", "season_id", "match_date", "home_team", "away_team",
    "home_goals", "away_goals", "result", "match_slug",
]


def _max_key(prev: DataFrame | None, key: str) -> int:
    """Largest stored surrogate key (0 for an empty table); one scalar to the driver."""
    if prev is None:
        return 0
    found = prev.agg(F.max(key)).collect()[0][0]
    return int(found or 0)


def team_name_sources(raw_matches: DataFrame, raw_values: DataFrame,
                      raw_stadiums: DataFrame) -> DataFrame:
    """Every team spelling once with its competition, source system and priority:
    home and away names of each payload, valuation club names, stadium clubs.
    NULL names are dropped."""
    api = parse_payloads(raw_matches, "struct<homeTeam:struct<name:string>, awayTeam:struct<name:string>>").select(
        "competition",
        F.explode(F.array("match.homeTeam.name", "match.awayTeam.name")).alias("name"),
        F.lit("api").alias("source_system"),
        F.lit(1).alias("priority"),
    )
    kaggle = raw_values.select(
        "competition", F.col("raw_team_name").alias("name"),
        F.lit("kaggle").alias("source_system"), F.lit(2).alias("priority"),
    )
    wiki = raw_stadiums.select(
        "competition", F.col("raw_wiki_club").alias("name"),
        F.lit("wiki").alias("source_system"), F.lit(3).alias("priority"),
    )
    names = api.unionByName(kaggle).unionByName(wiki).where(F.col("name").isNotNull()).distinct()
    return names.withColumn("canonical_name", normalize_name("name"))


def build_seasons(prev: DataFrame | None, raw_matches: DataFrame, raw_values: DataFrame) -> DataFrame:
    """Seasons seen so far per competition; stored rows never change."""
    seen = (
        raw_matches.select("competition", "season")
        .unionByName(raw_values.select("competition", "season"))
        .where(F.col("season").isNotNull())
        .distinct()
    )
    batch = seen.select(
        "competition",
        F.col("season").alias("season_id"),
        F.col("season").cast("int").alias("start_year"),
        (F.col("season").cast("int") + 1).alias("end_year"),
    )
    return insert_if_absent(prev, batch, ["competition", "season_id"])


def build_teams(prev: DataFrame | None, names: DataFrame) -> DataFrame:
    """One team per (competition, canonical name). A new team's display name is
    its spelling from the highest-priority source, ties to the smallest name;
    stored teams keep their id and display name."""
    candidates = survive_by_priority(names, ["competition", "canonical_name"], "priority", "name", "display_name")
    fresh = new_rows(prev, candidates, ["competition", "canonical_name"])
    keyed = assign_surrogate_keys(fresh, ["competition", "canonical_name"], "team_id", _max_key(prev, "team_id"))
    keyed = keyed.select("team_id", "competition", "canonical_name", "display_name")
    return keyed if prev is None else prev.select(*keyed.columns).unionByName(keyed)


def build_name_xref(prev: DataFrame | None, names: DataFrame) -> DataFrame:
    """One row per (competition, spelling, source system) with its canonical
    name; only unseen pairs are added."""
    spellings = names.select(
        "competition", F.col("name").alias("source_name"), "source_system", "canonical_name"
    ).distinct()
    keys = ["competition", "source_name", "source_system"]
    fresh = new_rows(prev, spellings, keys)
    keyed = assign_surrogate_keys(fresh, keys, "xref_id", _max_key(prev, "xref_id"))
    keyed = keyed.select("xref_id", "competition", "source_name", "source_system", "canonical_name")
    return keyed if prev is None else prev.select(*keyed.columns).unionByName(keyed)


def _resolve(df: DataFrame, teams: DataFrame | None, name_col: str, out: str = "canonical_name") -> DataFrame:
    """Resolve ``name_col`` to its team: inner join on (competition, canonical
    name), so rows whose name is NULL or unknown drop out.

    ``teams=None`` means the teams were built from the same raw logs in the
    same run. Every non-NULL spelling then has its team by construction, so
    the join could only drop NULL names; a filter does that without a shuffle.
    """
    resolved = df.withColumn(out, normalize_name(name_col))
    if teams is None:
        return resolved.where(F.col(out).isNotNull())
    t = teams.select("competition", F.col("canonical_name").alias(out))
    return resolved.join(t, ["competition", out])


def build_market_values(prev: DataFrame | None, raw_values: DataFrame, teams: DataFrame | None) -> DataFrame:
    """Latest squad value per team and season. The team is resolved first, then
    one row is kept per team-season (latest ingestion, larger value, smaller
    raw name); if that row has no value the team-season is skipped. Upserted:
    value, size and age overwrite stored ones, NULLs included."""
    resolved = _resolve(raw_values, teams, "raw_team_name")
    latest = latest_per_key(
        resolved,
        ["competition", "canonical_name", "season"],
        [F.col("ingested_at").desc(), F.col("market_value_eur").desc_nulls_last(), F.col("raw_team_name").asc()],
    ).where(F.col("market_value_eur").isNotNull())
    batch = latest.select(
        "competition",
        "canonical_name",
        F.col("season").alias("season_id"),
        "market_value_eur",
        "squad_size",
        F.col("avg_age").alias("avg_player_age"),
    )
    return upsert(prev, batch, ["competition", "canonical_name", "season_id"],
                  ["market_value_eur", "squad_size", "avg_player_age"])


def build_stadium_history(prev: DataFrame | None, raw_stadiums: DataFrame, teams: DataFrame | None) -> DataFrame:
    """Typed tenures per team and stadium from the newest raw row, upserted
    (capacity and years overwritten), then superseded open tenures closed."""
    resolved = _resolve(raw_stadiums, teams, "raw_wiki_club")
    latest = latest_per_key(
        resolved,
        ["competition", "canonical_name", "raw_stadium_name"],
        [F.col("ingested_at").desc(), F.col("page_id").desc(), F.col("row_no").desc()],
    )
    batch = latest.select(
        "competition",
        "canonical_name",
        F.col("raw_stadium_name").alias("stadium_name"),
        digits_to_int("raw_capacity").alias("capacity"),
        leading_year("raw_opened").alias("opened_date"),
        leading_year("raw_closed").alias("closed_date"),
    )
    merged = upsert(prev, batch, ["competition", "canonical_name", "stadium_name"],
                    ["capacity", "opened_date", "closed_date"])
    return close_superseded(merged, ["competition", "canonical_name"], "opened_date", "closed_date")


def newest_match_versions(raw_matches: DataFrame, *more: Column) -> DataFrame:
    """Newest payload version per match id (latest ingestion, then response,
    then position), typed. Only the newest version's dates and goals are cast,
    so a bad payload does no harm once a later one corrects it. ``more`` are further
    columns computed from that version's ``payload``."""
    about = ["response_id", "position", "competition", "season", "ingested_at"]
    versions = parse_payloads(raw_matches, "struct<id:string>").where("match.id is not null").select(
        *about, "payload", strict_int("match.id", "bigint", "match id").alias("match_id")
    )
    newest = latest_per_key(
        versions,
        ["match_id"],
        [F.col("ingested_at").desc(), F.col("response_id").desc(), F.col("position").desc()],
    )
    return parse_payloads(newest).select(*about, *match_fields("match"), *more)


def conform_matches(raw_matches: DataFrame, teams: DataFrame | None, **more: Column) -> DataFrame:
    """One conformed row per match from its newest version: dropped when that
    version has no home score or a team that does not resolve. ``more`` names
    further columns computed from the kept version's ``payload``."""
    return conform_versions(newest_match_versions(raw_matches, *(c.alias(name) for name, c in more.items())), teams, *more)


def conform_versions(newest: DataFrame, teams: DataFrame | None, *more: str) -> DataFrame:
    """Conformed rows of ``newest_match_versions``, with the columns ``more`` kept."""
    resolved = _resolve(newest.where(F.col("home_goals").isNotNull()), teams, "home_name", "home_team")
    resolved = _resolve(resolved, teams, "away_name", "away_team")
    return resolved.select(
        "competition",
        "match_id",
        F.col("season").alias("season_id"),
        F.col("kickoff").alias("match_date"),
        "home_team",
        "away_team",
        "home_goals",
        "away_goals",
        match_outcome("home_goals", "away_goals").alias("result"),
        match_slug("kickoff", "home_tla", "away_tla").alias("match_slug"),
        "matchday",
        *more,
    )


def build_matches(prev: DataFrame | None, raw_matches: DataFrame, teams: DataFrame | None) -> DataFrame:
    """Upsert conformed matches: new ones whole; stored ones get goals, result
    and slug only, so a reschedule keeps its first date but gets a new slug."""
    batch = conform_matches(raw_matches, teams)
    return upsert(prev, batch, ["match_id"], ["home_goals", "away_goals", "result", "match_slug"])
