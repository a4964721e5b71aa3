"""Raw layer: the match log, the squad values log and the stadium log.

Each builder turns landed inputs into the rows of one append-only log. The
``*_query`` style functions taking ``(spark, source_dir)`` rebuild a log from
every landed input of a folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.functions import (
    age_in_season,
    contains_ci,
    leading_year,
    digits_to_int,
    round_mean,
    season_of,
    strip_annotations,
    valid_birth_date,
)
from leaguehouse.functions.names import normalize_name, remap_values
from leaguehouse.functions.payload import MATCH_PAYLOAD_SCHEMA, match_fields, parse_payloads
from leaguehouse.operators.keys import latest_per_key
from leaguehouse.session import configure, store
from leaguehouse.sources.html_tables import extract_html_table
from leaguehouse.sources.inputs import Inputs
from leaguehouse.sources.match_feed import ingest_json_records, response_items

# Seasons the valuation export is cut into, by season start year.
DEFAULT_SEASONS = list(range(2019, 2026))

# The stadium list table and the minimum cells of a data row.
STADIUM_TABLE_CLASS = "wikitable"
STADIUM_MIN_CELLS = 7

# ---------------------------------------------------------------- matches


def raw_match_log(responses: DataFrame) -> DataFrame:
    """Rows of the raw match log: (response_id, position, run_id, competition,
    season, ingested_at, payload), one per match element of each good response."""
    return ingest_json_records(responses, "matches")


def flatten_payloads(raw_matches: DataFrame) -> DataFrame:
    """Typed view of every payload version (repeats kept)."""
    return parse_payloads(raw_matches).select(
        "response_id", "position", "competition", "season", "ingested_at", "run_id",
        *match_fields("match"),
    )


def judge_payloads(raw_matches: DataFrame) -> DataFrame:
    """The raw log with match_id (null if unreadable) and the reason why a payload
    cannot become a match row, its first failing check: bad_id, bad_date,
    missing_team, missing_score, bad_score; null for clean ones. Never raises."""
    parsed = raw_matches.withColumn("p", F.from_json("payload", MATCH_PAYLOAD_SCHEMA))
    id_text = F.col("p.id")
    id_ok = id_text.rlike(r"\A-?[0-9]+\z") & id_text.try_cast("bigint").isNotNull()
    date_text = F.col("p.utcDate")
    date_ok = date_text.rlike(r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z\z") & F.try_to_timestamp(
        date_text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")
    ).isNotNull()
    home, away = F.col("p.homeTeam.name"), F.col("p.awayTeam.name")
    team_ok = home.isNotNull() & home.rlike(r"\S") & away.isNotNull() & away.rlike(r"\S")
    gh, ga = F.col("p.score.fullTime.home"), F.col("p.score.fullTime.away")
    score_present = gh.isNotNull() & ga.isNotNull()

    def goal_ok(g: Column) -> Column:
        return g.rlike(r"\A[0-9]+\z") & g.try_cast("int").isNotNull()

    reason = (
        F.when(~F.coalesce(id_ok, F.lit(False)), "bad_id")
        .when(~F.coalesce(date_ok, F.lit(False)), "bad_date")
        .when(~team_ok, "missing_team")
        .when(~score_present, "missing_score")
        .when(~(goal_ok(gh) & goal_ok(ga)), "bad_score")
    )
    return parsed.select(
        *raw_matches.columns,
        F.when(id_ok, id_text.try_cast("bigint")).alias("match_id"),
        reason.alias("reason"),
    )


def response_status(responses: DataFrame) -> DataFrame:
    """Per run and competition: responses, ok / empty_ok / failed counts,
    payloads landed, seasons landed, first and last fetch."""
    r = response_items(responses, "matches")
    ok = (F.col("status_code") == 200) & F.col("has_items")
    return r.groupBy("run_id", "competition").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("ok"),
        F.count_if((F.col("status_code") == 200) & ~F.col("has_items")).alias("empty_ok"),
        F.count_if(F.col("status_code") != 200).alias("failed"),
        F.sum("n_items").cast("long").alias("payloads"),
        F.count_distinct(F.when(ok, F.col("season"))).alias("seasons_landed"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )


def match_corrections_of(raw_matches: DataFrame) -> DataFrame:
    """Matches whose (kickoff, home goals, away goals) state differs between
    landed versions: first and last state by fetch time, response, position.

    One aggregate per match (combined map-side), no window."""
    v = flatten_payloads(raw_matches).where(F.col("match_id").isNotNull())
    order = F.struct("ingested_at", "response_id", "position")
    state = F.struct("kickoff", "home_goals", "away_goals")
    agg = v.groupBy("match_id").agg(
        F.count_distinct(state).alias("states"),
        F.min_by(state, order).alias("first"),
        F.max_by(state, order).alias("last"),
        F.max_by(F.col("competition"), order).alias("competition"),
    )
    return agg.where(F.col("states") >= 2).select(
        "match_id",
        "competition",
        F.col("states").cast("int").alias("states"),
        F.col("first.kickoff").alias("first_kickoff"),
        F.col("last.kickoff").alias("last_kickoff"),
        F.col("first.home_goals").alias("first_home_goals"),
        F.col("first.away_goals").alias("first_away_goals"),
        F.col("last.home_goals").alias("last_home_goals"),
        F.col("last.away_goals").alias("last_away_goals"),
        (~F.col("first.kickoff").eqNullSafe(F.col("last.kickoff"))).alias("kickoff_changed"),
        (
            ~(
                F.col("first.home_goals").eqNullSafe(F.col("last.home_goals"))
                & F.col("first.away_goals").eqNullSafe(F.col("last.away_goals"))
            )
        ).alias("score_changed"),
    )


# ---------------------------------------------------------------- valuations


def league_clubs(clubs: DataFrame) -> DataFrame:
    """Clubs that belong to a league: (club_id, competition, club_name)."""
    return clubs.where(F.col("domestic_competition_id").isNotNull()).select(
        "club_id",
        F.col("domestic_competition_id").alias("competition"),
        F.col("name").alias("club_name"),
    )


def seasoned_league_valuations(valuations: DataFrame, clubs: DataFrame,
                               seasons: list[int] = DEFAULT_SEASONS) -> DataFrame:
    """Valuations at league clubs dated inside a season window, with the
    season, competition and club name attached."""
    v = valuations.select(
        "player_id",
        "date",
        "market_value_in_eur",
        F.col("current_club_id").alias("club_id"),
        season_of("date", seasons).alias("season"),
    ).where(F.col("season").isNotNull() & F.col("club_id").isNotNull())
    return v.join(league_clubs(clubs), "club_id")


def latest_valuations(valuations: DataFrame, clubs: DataFrame,
                      seasons: list[int] = DEFAULT_SEASONS) -> DataFrame:
    """The valuation that counts per player and season: the latest one at a
    league club; date ties to the larger value (NULL lowest), then the larger
    club id. The club filter comes first."""
    v = seasoned_league_valuations(valuations, clubs, seasons)
    return latest_per_key(
        v,
        ["player_id", "season"],
        [F.col("date").desc(), F.col("market_value_in_eur").desc_nulls_last(), F.col("club_id").desc()],
    )


def player_ages(latest: DataFrame, players: DataFrame) -> DataFrame:
    """Birth date (lenient) and age in the season for each counted valuation."""
    births = players.select("player_id", valid_birth_date("date_of_birth").alias("birth_date"))
    return latest.join(births, "player_id", "left").withColumn(
        "age", age_in_season("birth_date", "season")
    )


def squad_values(valuations: DataFrame, players: DataFrame, clubs: DataFrame,
                 seasons: list[int] = DEFAULT_SEASONS) -> DataFrame:
    """Squad value, size and mean age per league club (by stored name) and season.

    market_value_eur sums non-NULL values (NULL if none); squad_size counts
    the counted valuations; avg_age is the exact half-up mean of known ages.
    Aggregates combine map-side before the shuffle.
    """
    aged = player_ages(latest_valuations(valuations, clubs, seasons), players)
    grouped = aged.groupBy("competition", "season", F.col("club_name").alias("raw_team_name")).agg(
        F.sum("market_value_in_eur").alias("market_value_eur"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("age").alias("_age_sum"),
        F.count("age").alias("_age_n"),
    )
    return grouped.select(
        "competition",
        "season",
        "raw_team_name",
        F.col("market_value_eur").cast("long").alias("market_value_eur"),
        F.col("_n").cast("int").alias("squad_size"),
        round_mean("_age_sum", "_age_n").alias("avg_age"),
    )


def raw_values_log(valuations: DataFrame, players: DataFrame, clubs: DataFrame, run_id: str,
                   ingested_at: Column | None = None, seasons: list[int] = DEFAULT_SEASONS) -> DataFrame:
    """Rows of the raw values log: squad values stamped with run and ingestion time."""
    return squad_values(valuations, players, clubs, seasons).select(
        "*",
        F.lit(run_id).alias("run_id"),
        (ingested_at if ingested_at is not None else F.current_timestamp()).alias("ingested_at"),
    )


# ---------------------------------------------------------------- stadiums


def stadium_cells(pages: DataFrame) -> DataFrame:
    """Cell texts of every row of the first stadium table of each good page."""
    good = pages.where(F.col("status_code") == 200)
    return extract_html_table(good, STADIUM_TABLE_CLASS, keep=["competition", "fetched_at"])


def stadium_candidate_rows(pages: DataFrame) -> DataFrame:
    """Data rows of the stadium tables before spelling fixes: header skipped,
    short rows skipped, empty stadium or club and neutral or noted clubs dropped."""
    cells = stadium_cells(pages).where((F.col("row_no") > 0) & (F.size("cells") >= STADIUM_MIN_CELLS))
    rows = cells.select(
        "page_id",
        "row_no",
        "competition",
        F.col("cells")[0].alias("raw_stadium_name"),
        F.col("cells")[2].alias("raw_wiki_club"),
        F.col("cells")[4].alias("raw_opened"),
        F.col("cells")[5].alias("raw_closed"),
        strip_annotations(F.col("cells")[6]).alias("raw_capacity"),
        F.col("fetched_at").alias("ingested_at"),
    )
    club = F.col("raw_wiki_club")
    return rows.where(
        (F.col("raw_stadium_name") != "")
        & (club != "")
        & ~contains_ci(club, "n/a")
        & ~contains_ci(club, "[nb")
    )


def raw_stadium_log(pages: DataFrame, fixes: DataFrame) -> DataFrame:
    """Rows of the raw stadium log, known spelling fixes applied to the club."""
    rows = remap_values(stadium_candidate_rows(pages), "raw_wiki_club", fixes, "raw_name", "fixed_name")
    return rows.select(
        "page_id", "row_no", "competition", "raw_wiki_club", "raw_stadium_name",
        "raw_capacity", "raw_opened", "raw_closed", "ingested_at",
    )


def stadium_fields(raw_stadiums: DataFrame) -> DataFrame:
    """Typed capacity and opening and closing years of raw stadium rows."""
    return raw_stadiums.select(
        "page_id",
        "row_no",
        digits_to_int("raw_capacity").alias("capacity"),
        leading_year("raw_opened").alias("opened"),
        leading_year("raw_closed").alias("closed"),
    )


# ---------------------------------------------------------------- queries over one source folder


def ingest_match_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw match log rebuilt from every landed response."""
    configure(spark)
    return raw_match_log(Inputs(spark, source_dir).match_responses)


def load_squad_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Squad value, size and mean age per league club and season."""
    configure(spark)
    i = Inputs(spark, source_dir)
    return squad_values(i.player_valuations, i.players, i.club_register)


def scrape_stadium_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw stadium log rebuilt from every fetched page."""
    configure(spark)
    i = Inputs(spark, source_dir)
    return raw_stadium_log(i.stadium_pages, i.spelling_fixes)


def stadium_cells_from_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw cell texts of every row of each page's first stadium table."""
    configure(spark)
    cells = stadium_cells(Inputs(spark, source_dir).stadium_pages)
    return cells.select("page_id", "row_no", "cells", F.size("cells").cast("int").alias("n_cells"))


def parse_stadium_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed capacity and years of every raw stadium row."""
    configure(spark)
    i = Inputs(spark, source_dir)
    return stadium_fields(raw_stadium_log(i.stadium_pages, i.spelling_fixes))


def apply_spelling_fixes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Club cell text before and after the known spelling fixes."""
    configure(spark)
    i = Inputs(spark, source_dir)
    rows = stadium_candidate_rows(i.stadium_pages).select(
        "page_id", "row_no", F.col("raw_wiki_club").alias("raw_club"), F.col("raw_wiki_club").alias("club")
    )
    return remap_values(rows, "club", i.spelling_fixes, "raw_name", "fixed_name")


def normalize_team_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical form of every distinct club spelling of the three sources."""
    configure(spark)
    i = Inputs(spark, source_dir)
    p = F.from_json("payload", "struct<homeTeam:struct<name:string>, awayTeam:struct<name:string>>")
    api = raw_match_log(i.match_responses).select(
        F.explode(F.array(p["homeTeam"]["name"], p["awayTeam"]["name"])).alias("spelling")
    )
    register = i.club_register.select(F.col("name").alias("spelling"))
    wiki = stadium_candidate_rows(i.stadium_pages).select(F.col("raw_wiki_club").alias("spelling"))
    names = api.unionByName(register).unionByName(wiki).where(F.col("spelling").isNotNull()).distinct()
    return names.select("spelling", normalize_name("spelling").alias("canonical_name"))


def flatten_match_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed view of every landed payload version."""
    configure(spark)
    flat = flatten_payloads(raw_match_log(Inputs(spark, source_dir).match_responses))
    return flat.select(
        "response_id", "position", "match_id", "kickoff", "home_name", "away_name",
        "home_tla", "away_tla", "home_goals", "away_goals",
    )


def quarantine_match_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the payloads that cannot become a match row, with the reason, and return them."""
    configure(spark)
    judged = judge_payloads(raw_match_log(Inputs(spark, source_dir).match_responses))
    return store(judged.where("reason is not null").select("response_id", "position", "match_id", "reason"), "quarantine")


def response_status_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Outcome of the API responses per run and competition."""
    configure(spark)
    return response_status(Inputs(spark, source_dir).match_responses)


def match_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches whose score or kickoff changed between landed versions."""
    configure(spark)
    return match_corrections_of(raw_match_log(Inputs(spark, source_dir).match_responses))
