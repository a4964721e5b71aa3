"""The conformed tables and the star schema as jobs over one source folder.

Each function takes ``(spark, source_dir)``, rebuilds what it needs from
every landed input in ``source_dir`` and returns the table's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguehouse.plans import gold
from leaguehouse.plans.layers import Layers


def silver_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasons seen per competition in the match and values logs."""
    return Layers(spark, source_dir).silver_seasons


def silver_teams(spark: SparkSession, source_dir: str) -> DataFrame:
    """One team per competition and canonical name."""
    return Layers(spark, source_dir).silver_teams


def silver_name_xref(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every spelling per source system with its canonical name."""
    return Layers(spark, source_dir).silver_name_xref


def silver_market_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest squad value, size and mean age per team and season."""
    return Layers(spark, source_dir).silver_market_values


def silver_stadium_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed stadium tenures per team, superseded ones closed."""
    return Layers(spark, source_dir).silver_stadium_history


def silver_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """One conformed row per match from its newest version."""
    return Layers(spark, source_dir).silver_matches


def dim_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Team dimension; its home and away roles become views of the session."""
    teams = Layers(spark, source_dir).dim_team
    for name, view in gold.role_views(teams).items():
        view.createOrReplaceTempView(name)
    return teams


def dim_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Season dimension with labels."""
    return Layers(spark, source_dir).dim_season


def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar from the first to the last match day."""
    return Layers(spark, source_dir).dim_date


def dim_stadium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stadium tenures with the team's display name and a current flag."""
    return Layers(spark, source_dir).dim_stadium


def fct_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match fact on natural keys: date, teams, stadium, goals, result and points."""
    return Layers(spark, source_dir).fct_match


def fct_team_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """League table fact with squad values."""
    return Layers(spark, source_dir).fct_team_season


def league_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standings per competition and season from the conformed matches."""
    return gold.league_table_of(Layers(spark, source_dir).silver_matches)


def team_match_sides(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two rows per conformed match, one per side."""
    sides = gold.team_sides(Layers(spark, source_dir).silver_matches)
    return sides.select(
        "match_id", "side", "competition", "season_id", "team", "opponent",
        "goals_for", "goals_against", "win", "draw", "loss", "points",
    )
