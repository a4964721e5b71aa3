"""Team strength over time, and what was known about both teams before a match."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.plans.layers import Layers
from leaguehouse.plans.reports import rolling_form
from leaguehouse.plans.squads import squads_on_match_day
from leaguehouse.session import store

#: Rating of a team before its first match, and the most that one match can move it.
START, STEP = 1500.0, 20.0

_SCORES = {"H": 1.0, "D": 0.5, "A": 0.0}


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rate matches that come league by league in order of their date.

    Only the current ratings of one league are kept, whatever the number of matches.
    """
    ratings: dict[str, float] = {}
    changes: dict[str, float] = {}  # of matches at the current instant
    now = league = None
    for batch in batches:
        rows = zip(*(batch.column(c).to_pylist() for c in ("competition", "match_date", "home_team", "away_team", "result")), strict=True)
        found = []
        for competition, date, home, away, result in rows:
            if (competition, date) != (league, now):
                for team, change in changes.items():
                    ratings[team] = ratings.get(team, START) + change
                if competition != league:
                    ratings = {}
                changes, league, now = {}, competition, date
            home_before, away_before = ratings.get(home, START), ratings.get(away, START)
            change = STEP * (_SCORES[result] - 1 / (1 + 10 ** ((away_before - home_before) / 400)))
            changes[home] = changes.get(home, 0.0) + change
            changes[away] = changes.get(away, 0.0) - change
            found.append((home_before, away_before, change))
        columns = [pa.array(c, pa.float64()) for c in (zip(*found, strict=True) if found else ([], [], []))]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], names=[*batch.schema.names[:-1], "home_before", "away_before", "home_change"])


def rate_matches(matches: DataFrame) -> DataFrame:
    """Elo ratings of both teams before each dated match, and the home team's change.

    Matches at the same instant all use the ratings from before it. Each match needs the
    ones before it, so one task goes through a league's matches in order, streaming them;
    leagues are independent.
    """
    played = matches.where(F.col("match_date").isNotNull()).select(
        "match_id", "competition", "season_id", "match_date", "home_team", "away_team", "result"
    )
    ordered = played.repartition("competition").sortWithinPartitions("competition", "match_date", "match_id")
    return ordered.mapInArrow(
        _rated, "match_id long, competition string, season_id string, match_date timestamp, home_team string, away_team string, "
                "home_before double, away_before double, home_change double"
    )


def team_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strength ratings before and after every match, carried across seasons."""
    return rate_matches(Layers(spark, source_dir).silver_matches)


def preview_matches(matches: DataFrame, valuations: DataFrame, clubs: DataFrame) -> DataFrame:
    """Form, rest, rating and squad value of both teams as known before each dated match.

    A team's previous match is the last one of its season before this instant, so matches
    that are played at the same time never see each other.
    """
    form = rolling_form(matches)
    before = Window.partitionBy("competition", "season_id", "team").orderBy(F.unix_micros("match_date")).rangeBetween(Window.unboundedPreceding, -1)
    # The order of the form itself; a team that met itself has its away side last.
    previous = F.max(F.struct("match_date", "match_id", F.col("side") == "away", "form_points")).over(before)
    sides = form.withColumn("previous", previous).select(
        "match_id", "side", F.col("previous.form_points").alias("form_points"),
        F.date_diff(F.to_date("match_date"), F.to_date("previous.match_date")).alias("rest_days"),
    )
    sides = sides.join(squads_on_match_day(matches, valuations, clubs).select("match_id", "side", "squad_value"), ["match_id", "side"], "left")
    known = sides.groupBy("match_id").agg(*(
        F.max(F.when(F.col("side") == side, F.col(what))).alias(f"{side}_{what}")
        for what in ("form_points", "rest_days", "squad_value") for side in ("home", "away")
    ))
    return rate_matches(matches).join(known, "match_id").select(
        "match_id", "competition", "season_id", "match_date", "home_team", "away_team", "home_form_points", "away_form_points",
        "home_rest_days", "away_rest_days", F.col("home_before").alias("home_rating"), F.col("away_before").alias("away_rating"),
        "home_squad_value", "away_squad_value",
    )


def match_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """What was known about both teams before each kickoff."""
    layers = Layers(spark, source_dir)
    matches = store(layers.silver_matches, "previewed-matches")  # read for the form, the squads and the ratings
    return preview_matches(matches, layers.inputs.player_valuations, layers.inputs.club_register)
