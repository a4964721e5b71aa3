"""Star schema: four dimensions and two facts, rebuilt from the conformed layer.

Surrogate keys are dense integers numbered without a global sort (see
``assign_surrogate_keys``). Dimension lookups are equi-joins on natural keys
that AQE turns into broadcast joins when the dimension measures small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguehouse.functions import calendar_attributes, date_spine, match_points, season_attributes
from leaguehouse.operators.joins import join_valid_interval
from leaguehouse.operators.keys import assign_surrogate_keys
from leaguehouse.operators.reshape import unpivot_struct

FCT_MATCH_COLUMNS = [
    "match_id", "competition", "season_id", "date_key", "home_team", "away_team", "stadium_name",
    "home_goals", "away_goals", "total_goals", "result", "match_slug", "home_points", "away_points",
]

STANDING_COLUMNS = ["played", "wins", "draws", "losses", "goals_for", "goals_against",
                    "goal_difference", "points"]


def dim_team_of(teams: DataFrame) -> DataFrame:
    keyed = assign_surrogate_keys(teams, ["competition", "canonical_name"], "team_key")
    return keyed.select("team_key", "team_id", "competition", "canonical_name", "display_name")


def role_views(dim_team: DataFrame) -> dict[str, DataFrame]:
    """The team dimension in its home and away roles."""
    return {
        "dim_home_team": dim_team.withColumnRenamed("team_key", "home_team_key"),
        "dim_away_team": dim_team.withColumnRenamed("team_key", "away_team_key"),
    }


def dim_season_of(seasons: DataFrame) -> DataFrame:
    keyed = assign_surrogate_keys(seasons, ["competition", "season_id"], "season_key")
    start, end, label = season_attributes("season_id")
    return keyed.select(
        "season_key", "competition", "season_id", start.alias("start_year"), end.alias("end_year"), label.alias("season_label")
    )


def dim_date_of(matches: DataFrame) -> DataFrame:
    return date_spine(matches, "match_date").select(*calendar_attributes("date_key"))


def dim_stadium_of(history: DataFrame, teams: DataFrame) -> DataFrame:
    named = history.join(
        teams.select("competition", "canonical_name", F.col("display_name").alias("team_name")),
        ["competition", "canonical_name"],
    )
    keyed = assign_surrogate_keys(named, ["competition", "canonical_name", "stadium_name"], "stadium_key")
    return keyed.select(
        "stadium_key", "competition", "team_name", "canonical_name", "stadium_name",
        "capacity", "opened_date", "closed_date",
        F.col("closed_date").isNull().alias("is_current"),
    )


def fct_match_of(matches: DataFrame, stadiums: DataFrame) -> DataFrame:
    """Each match with its home team's tenure(s) valid for the season start
    year (NULL stadium when none; overlaps repeat the match), points and goals."""
    m = matches.withColumn("_start_year", F.col("season_id").cast("int"))
    s = stadiums.select(
        F.col("competition").alias("_s_comp"), F.col("canonical_name").alias("_s_team"),
        "stadium_name", "opened_date", "closed_date",
        *([F.col("stadium_key")] if "stadium_key" in stadiums.columns else []),
    )
    joined = join_valid_interval(
        m, s, [("competition", "_s_comp"), ("home_team", "_s_team")], F.col("_start_year"),
        "opened_date", "closed_date",
    )
    home_points, away_points = match_points("result")
    return joined.select(
        "match_id", "competition", "season_id",
        F.to_date("match_date").alias("date_key"),
        "home_team", "away_team", "stadium_name",
        *([F.col("stadium_key")] if "stadium_key" in stadiums.columns else []),
        "home_goals", "away_goals",
        (F.col("home_goals") + F.col("away_goals")).alias("total_goals"),
        "result", "match_slug",
        home_points.alias("home_points"), away_points.alias("away_points"),
        "match_date",
    )


def key_fct_match(fct: DataFrame, dim_team: DataFrame, dim_season: DataFrame,
                  with_match_key: bool = True) -> DataFrame:
    """Attach the dimensions' surrogate keys to the match fact (star join) and,
    optionally, the fact's own key in kickoff order."""
    home = dim_team.select(F.col("competition").alias("_hc"), F.col("canonical_name").alias("_hn"),
                           F.col("team_key").alias("home_team_key"))
    away = dim_team.select(F.col("competition").alias("_ac"), F.col("canonical_name").alias("_an"),
                           F.col("team_key").alias("away_team_key"))
    seasons = dim_season.select("competition", "season_id", "season_key")
    keyed = (
        fct.join(seasons, ["competition", "season_id"])
        .join(home, (F.col("competition") == F.col("_hc")) & (F.col("home_team") == F.col("_hn")))
        .join(away, (F.col("competition") == F.col("_ac")) & (F.col("away_team") == F.col("_an")))
        .drop("_hc", "_hn", "_ac", "_an")
    )
    if not with_match_key:
        return keyed
    return assign_surrogate_keys(keyed, ["match_date", "match_id", "stadium_name"], "match_key", ordered=True)


def team_sides(matches: DataFrame) -> DataFrame:
    """Two rows per match, one per side, in one scan: goals for and against,
    outcome flags and points from that side's view."""
    r = F.col("result")
    home = {
        "side": F.lit("home"), "team": F.col("home_team"), "opponent": F.col("away_team"),
        "goals_for": F.col("home_goals"), "goals_against": F.col("away_goals"),
        "win": (r == "H").cast("int"), "draw": (r == "D").cast("int"), "loss": (r == "A").cast("int"),
    }
    away = {
        "side": F.lit("away"), "team": F.col("away_team"), "opponent": F.col("home_team"),
        "goals_for": F.col("away_goals"), "goals_against": F.col("home_goals"),
        "win": (r == "A").cast("int"), "draw": (r == "D").cast("int"), "loss": (r == "H").cast("int"),
    }
    keep = [c for c in ("match_id", "competition", "season_id", "matchday", "match_date") if c in matches.columns]
    sides = unpivot_struct(matches, keep, [home, away])
    return sides.withColumn("points", (F.col("win") * 3 + F.col("draw")).cast("int"))


def standings(sides: DataFrame, keys: list[str]) -> DataFrame:
    """Totals per ``keys`` (ending with the team): played, wins, draws, losses,
    goals for and against (NULLs skipped), difference and points."""
    agg = sides.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("played"),
        F.sum("win").alias("wins"),
        F.sum("draw").alias("draws"),
        F.sum("loss").alias("losses"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).alias("goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).alias("goals_against"),
    )
    agg = agg.select(
        *keys,
        *[F.col(c).cast("int").alias(c) for c in ["played", "wins", "draws", "losses", "goals_for", "goals_against"]],
    )
    return agg.withColumn("goal_difference", (F.col("goals_for") - F.col("goals_against")).cast("int")).withColumn(
        "points", (F.col("wins") * 3 + F.col("draws")).cast("int")
    )


def rank_standings(totals: DataFrame, group: list[str], name: str = "position") -> DataFrame:
    """Dense position per ``group`` by points, then goal difference, both
    descending; goals scored never break ties. Each window partition is one
    league table, so its size is the number of teams in a league."""
    w = Window.partitionBy(*group).orderBy(F.col("points").desc(), F.col("goal_difference").desc())
    return totals.withColumn(name, F.dense_rank().over(w).cast("int"))


def league_table_of(matches: DataFrame) -> DataFrame:
    keys = ["competition", "season_id", "team"]
    ranked = rank_standings(standings(team_sides(matches), keys), ["competition", "season_id"])
    return ranked.select(*keys, *STANDING_COLUMNS, "position")


def fct_team_season_of(matches: DataFrame, market_values: DataFrame) -> DataFrame:
    table = league_table_of(matches)
    values = market_values.select(
        "competition", F.col("canonical_name").alias("team"), "season_id",
        "market_value_eur", "squad_size", "avg_player_age",
    )
    joined = table.join(values, ["competition", "season_id", "team"], "left")
    return joined.select(
        "competition", "season_id", "team",
        F.col("played").alias("matches_played"),
        "wins", "draws", "losses", "goals_for", "goals_against", "goal_difference",
        F.col("points").alias("total_points"),
        F.col("position").alias("league_position"),
        "market_value_eur", "squad_size", "avg_player_age",
    )
