"""Reports over the warehouse: valuations, spellings, standings, grounds and
season overviews. Each public function takes ``(spark, source_dir)``.

All of them are grouped aggregates, equi-joins and per-group windows whose
partitions are one league table or one team; none gathers a whole table or
an unbounded group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.functions import valid_birth_date
from leaguehouse.functions.names import normalize_name
from leaguehouse.operators.joins import close_superseded, join_valid_interval
from leaguehouse.operators.keys import assign_surrogate_keys, latest_per_key
from leaguehouse.plans import bronze, gold
from leaguehouse.plans.layers import Layers
from leaguehouse.session import configure
from leaguehouse.sources.inputs import Inputs

# ---------------------------------------------------------------- valuations


def valuation_seasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valuations, players and missing values per season window; July and
    out-of-range dates in one row with a NULL season."""
    configure(spark)
    v = Inputs(spark, source_dir).player_valuations
    return v.groupBy(bronze.season_of("date", bronze.DEFAULT_SEASONS).alias("season")).agg(
        F.count(F.lit(1)).alias("valuations"),
        F.count_distinct("player_id").alias("players"),
        F.count_if(F.col("market_value_in_eur").isNull()).alias("null_values"),
    )


def league_club_valuations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valuations per league club, any date: counts, players, value sum, date span."""
    configure(spark)
    i = Inputs(spark, source_dir)
    v = i.player_valuations.withColumnRenamed("current_club_id", "club_id").join(
        bronze.league_clubs(i.club_register), "club_id"
    )
    return v.groupBy("competition", "club_id", "club_name").agg(
        F.count(F.lit(1)).alias("valuations"),
        F.count_distinct("player_id").alias("players"),
        F.sum("market_value_in_eur").cast("long").alias("total_value"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    ).select("competition", "club_id", "club_name", "valuations", "players", "total_value",
             "first_date", "last_date")


def latest_player_valuation(spark: SparkSession, source_dir: str) -> DataFrame:
    """The valuation that counts for each player in each season."""
    configure(spark)
    i = Inputs(spark, source_dir)
    latest = bronze.latest_valuations(i.player_valuations, i.club_register)
    return latest.select("player_id", "season", "date", "club_id", "competition", "market_value_in_eur")


def player_ages_in_season(spark: SparkSession, source_dir: str) -> DataFrame:
    """Birth date and age of each player in each season with a counted valuation."""
    configure(spark)
    i = Inputs(spark, source_dir)
    aged = bronze.player_ages(bronze.latest_valuations(i.player_valuations, i.club_register), i.players)
    return aged.select("player_id", "season", "birth_date", "age")


def invalid_birth_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players whose birth date text is present but unusable."""
    configure(spark)
    p = Inputs(spark, source_dir).players
    dob = F.col("date_of_birth")
    bad = p.where(dob.isNotNull() & valid_birth_date(dob).isNull())
    return bad.select(
        "player_id",
        "date_of_birth",
        F.when(dob.rlike(r"^\s*$"), "empty").otherwise("invalid").alias("reason"),
    )


def unknown_valuation_refs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valuation rows whose player or club is missing, or whose club or value
    is NULL, counted per kind (a row may count under several kinds)."""
    configure(spark)
    i = Inputs(spark, source_dir)
    players = i.players.select("player_id", F.lit(True).alias("_known_player")).distinct()
    clubs = i.club_register.select(F.col("club_id").alias("current_club_id"),
                                   F.lit(True).alias("_known_club")).distinct()
    v = i.player_valuations.join(players, "player_id", "left").join(clubs, "current_club_id", "left")
    club = F.col("current_club_id")
    kinds = F.array_compact(F.array(
        F.when(F.col("_known_player").isNull(), F.lit("player")),
        F.when(club.isNotNull() & F.col("_known_club").isNull(), F.lit("club")),
        F.when(club.isNull(), F.lit("club_null")),
        F.when(F.col("market_value_in_eur").isNull(), F.lit("value_null")),
    ))
    return v.select("player_id", F.explode(kinds).alias("kind")).groupBy("kind").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("player_id").alias("distinct_ids")
    )


def mid_season_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Players valued at two or more league clubs in one season: the club of
    the first and of the counted (latest) valuation."""
    configure(spark)
    i = Inputs(spark, source_dir)
    v = bronze.seasoned_league_valuations(i.player_valuations, i.club_register)
    value = F.col("market_value_in_eur")
    # earliest: date asc, then larger value (NULL lowest), then larger club
    first_key = F.struct(F.col("date"), value.isNull(), -value, -F.col("club_id"), F.col("club_id").alias("club"))
    # latest: date desc, then larger value (NULL lowest), then larger club
    last_key = F.struct(F.col("date"), value, F.col("club_id"))
    agg = v.groupBy("player_id", "season").agg(
        F.count_distinct("club_id").alias("clubs"),
        F.min(first_key).alias("_first"),
        F.max(last_key).alias("_last"),
    )
    return agg.where(F.col("clubs") >= 2).select(
        "player_id", "season", F.col("clubs").cast("int").alias("clubs"),
        F.col("_first.club").alias("first_club"), F.col("_last.club_id").alias("counted_club"),
    )


def squad_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of counted valuations per
    competition season; each is an input value within 1/10000 of n in rank."""
    configure(spark)
    i = Inputs(spark, source_dir)
    v = bronze.latest_valuations(i.player_valuations, i.club_register).where(
        F.col("market_value_in_eur").isNotNull()
    )
    q = F.percentile_approx("market_value_in_eur", [0.1, 0.5, 0.9], 10000)
    return v.groupBy("competition", "season").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "competition", "season", "n",
        F.col("_q")[0].cast("long").alias("p10"),
        F.col("_q")[1].cast("long").alias("p50"),
        F.col("_q")[2].cast("long").alias("p90"),
    )


def position_trend(latest: DataFrame, players: DataFrame) -> DataFrame:
    """Exact median of counted valuations per position and season, and its
    change from the season one year earlier."""
    positions = players.where("player_id is not null and position is not null").select("player_id", "position").distinct()
    medians = latest.where("market_value_in_eur is not null").join(positions, "player_id").groupBy("position", "season").agg(
        F.count(F.lit(1)).alias("players"), F.median("market_value_in_eur").alias("median_value")
    )
    seasons = Window.partitionBy("position").orderBy("season")
    follows = F.lag("season").over(seasons).cast("int") == F.col("season").cast("int") - 1
    return medians.withColumn("change", F.when(follows, F.col("median_value") - F.lag("median_value").over(seasons)))


def valuation_trend_per_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the median player value of each position moves from season to season."""
    configure(spark)
    i = Inputs(spark, source_dir)
    return position_trend(bronze.latest_valuations(i.player_valuations, i.club_register), i.players)


def approx_distinct_valued_players(spark: SparkSession, source_dir: str) -> DataFrame:
    """Valuation rows and an estimate (HyperLogLog++, ~1% error) of distinct
    valued players per competition and season window."""
    configure(spark)
    i = Inputs(spark, source_dir)
    v = bronze.seasoned_league_valuations(i.player_valuations, i.club_register)
    return v.groupBy("competition", "season").agg(
        F.count(F.lit(1)).alias("valuations"),
        F.approx_count_distinct("player_id", 0.01).alias("players_estimate"),
    )


# ---------------------------------------------------------------- spellings and teams


def season_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted season ids per competition (a season list is bounded by the calendar)."""
    seasons = Layers(spark, source_dir).silver_seasons
    return seasons.groupBy("competition").agg(
        F.sort_array(F.collect_set("season_id")).alias("seasons")
    ).select("competition", "seasons", F.size("seasons").cast("int").alias("n_seasons"))


def spelling_variants_per_team(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct spellings per source system for each team."""
    x = Layers(spark, source_dir).silver_name_xref
    per = {
        s: F.count_distinct(F.when(F.col("source_system") == s, F.col("source_name"))).alias(f"{s}_spellings")
        for s in ("api", "kaggle", "wiki")
    }
    return x.groupBy("competition", "canonical_name").agg(
        *per.values(), F.count_distinct("source_name", "source_system").alias("total_spellings")
    )


def resolve_team_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each spelling of each source with its team and the team's source count."""
    layers = Layers(spark, source_dir)
    x, teams = layers.silver_name_xref, layers.silver_teams
    n_sources = x.groupBy("competition", "canonical_name").agg(
        F.count_distinct("source_system").cast("int").alias("n_sources")
    )
    return (
        x.join(teams.select("competition", "canonical_name", "team_id", "display_name"),
               ["competition", "canonical_name"])
        .join(n_sources, ["competition", "canonical_name"])
        .select("competition", "source_system", "source_name", "canonical_name", "team_id",
                "display_name", "n_sources")
    )


def unmatched_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Teams known to only one source system, with their spellings."""
    layers = Layers(spark, source_dir)
    x, teams = layers.silver_name_xref, layers.silver_teams
    per_team = x.groupBy("competition", "canonical_name").agg(
        F.count_distinct("source_system").alias("_systems"),
        F.min("source_system").alias("source_system"),
        F.sort_array(F.collect_set("source_name")).alias("spellings"),
    ).where(F.col("_systems") == 1)
    return per_team.join(teams.select("competition", "canonical_name", "display_name"),
                         ["competition", "canonical_name"]).select(
        "competition", "canonical_name", "source_system", "display_name", "spellings"
    )


# ---------------------------------------------------------------- stadiums


def close_superseded_tenures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stadium tenures from the newest page row per team and stadium, with
    superseded open tenures closed."""
    configure(spark)
    i = Inputs(spark, source_dir)
    raw = bronze.raw_stadium_log(i.stadium_pages, i.spelling_fixes)
    typed = raw.join(bronze.stadium_fields(raw), ["page_id", "row_no"]).withColumn(
        "team", normalize_name("raw_wiki_club")
    )
    latest = latest_per_key(
        typed, ["competition", "team", "raw_stadium_name"],
        [F.col("ingested_at").desc(), F.col("page_id").desc(), F.col("row_no").desc()],
    ).select("competition", "team", F.col("raw_stadium_name").alias("stadium_name"), "opened", "closed")
    return close_superseded(latest, ["competition", "team"], "opened", "closed", flag="was_closed")


def match_stadium_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of home grounds valid for each match's season, and the ground
    when exactly one is valid."""
    layers = Layers(spark, source_dir)
    m = layers.silver_matches.withColumn("_start_year", F.col("season_id").cast("int"))
    h = layers.silver_stadium_history.select(
        F.col("competition").alias("_h_comp"), F.col("canonical_name").alias("_h_team"),
        "stadium_name", "opened_date", "closed_date",
    )
    joined = join_valid_interval(m, h, [("competition", "_h_comp"), ("home_team", "_h_team")],
                                 F.col("_start_year"), "opened_date", "closed_date")
    agg = joined.groupBy("match_id", "competition", "season_id", "home_team").agg(
        F.count("stadium_name").cast("int").alias("grounds"), F.max("stadium_name").alias("_one")
    )
    return agg.select("match_id", "competition", "season_id", "home_team", "grounds",
                      F.when(F.col("grounds") == 1, F.col("_one")).alias("stadium_name"))


def stadium_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home matches, seasons and goals per stadium tenure that hosted matches."""
    layers = Layers(spark, source_dir)
    fct = layers.fct_match.where(F.col("stadium_name").isNotNull())
    dim = layers.dim_stadium.select(
        "competition", F.col("canonical_name").alias("home_team"), "stadium_name", "capacity", "is_current"
    )
    joined = fct.join(dim, ["competition", "home_team", "stadium_name"])
    return joined.groupBy("competition", F.col("home_team").alias("team"), "stadium_name", "capacity",
                          "is_current").agg(
        F.count(F.lit(1)).alias("home_matches"),
        F.count_distinct("season_id").alias("seasons"),
        F.sum("total_goals").cast("long").alias("goals"),
    ).select("competition", "team", "stadium_name", "capacity", "is_current", "home_matches",
             "seasons", "goals")


# ---------------------------------------------------------------- matches and standings


def _latest_start_years(seasons: DataFrame) -> DataFrame:
    """Greatest season start year per competition (an aggregate, joined back
    instead of a window over a whole competition)."""
    return seasons.groupBy("competition").agg(F.max("start_year").alias("_latest_start"))


def season_completeness(spark: SparkSession, source_dir: str, matches_per_season: int = 380) -> DataFrame:
    """Matches per season against the expected count; the latest season of a
    competition passes with 1 to the expected count."""
    layers = Layers(spark, source_dir)
    seasons, matches = layers.silver_seasons, layers.silver_matches
    teams = gold.team_sides(matches).groupBy("competition", "season_id").agg(
        F.count_distinct("team").alias("teams")
    )
    counts = matches.groupBy("competition", "season_id").agg(F.count(F.lit(1)).alias("matches"))
    s = (
        seasons.join(_latest_start_years(seasons), "competition")
        .join(counts, ["competition", "season_id"], "left")
        .join(teams, ["competition", "season_id"], "left")
    )
    n = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    latest = F.col("start_year") == F.col("_latest_start")
    complete = F.when(latest, (n >= 1) & (n <= matches_per_season)).otherwise(n == matches_per_season)
    return s.select("competition", "season_id", n.alias("matches"),
                    F.coalesce(F.col("teams"), F.lit(0)).cast("long").alias("teams"),
                    latest.alias("is_latest"), complete.alias("complete"))


def orphan_references(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed rows whose team or season reference has no target."""
    layers = Layers(spark, source_dir)
    teams = layers.silver_teams.select("competition", "canonical_name")
    seasons = layers.silver_seasons.select("competition", "season_id")
    matches, values, xref = layers.silver_matches, layers.silver_market_values, layers.silver_name_xref
    known = teams.select(F.col("competition").alias("_c"), F.col("canonical_name").alias("_t"), F.lit(True).alias("_k"))
    home = known.select(F.col("_c").alias("_hc"), F.col("_t").alias("_ht"), F.col("_k").alias("_hk"))
    away = known.select(F.col("_c").alias("_ac"), F.col("_t").alias("_at"), F.col("_k").alias("_ak"))
    m = (
        matches.join(home, (F.col("competition") == F.col("_hc")) & (F.col("home_team") == F.col("_ht")), "left")
        .join(away, (F.col("competition") == F.col("_ac")) & (F.col("away_team") == F.col("_at")), "left")
    )

    def rows(df: DataFrame, check: str, subject: Column) -> DataFrame:
        return df.select(F.lit(check).alias("check_name"), "competition", subject.cast("string").alias("subject"))

    parts = [
        rows(m.where(F.col("_hk").isNull() | F.col("_ak").isNull()), "match_team", F.col("match_id")),
        rows(matches.join(seasons, ["competition", "season_id"], "left_anti"), "match_season", F.col("match_id")),
        rows(values.join(teams, ["competition", "canonical_name"], "left_anti"), "value_team",
             F.col("canonical_name")),
        rows(values.join(seasons, ["competition", "season_id"], "left_anti"), "value_season", F.col("season_id")),
        rows(xref.join(teams, ["competition", "canonical_name"], "left_anti"), "xref_team", F.col("canonical_name")),
        rows(seasons.join(values.select("competition", "season_id").distinct(), ["competition", "season_id"],
                          "left_anti"), "season_values", F.col("season_id")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def number_matches_by_kickoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense, repeatable match numbers in kickoff order (then match id), with
    no single-partition sort: range partitions are numbered independently and
    offset by the row counts of the partitions before them."""
    m = Layers(spark, source_dir).silver_matches.select("match_id", "match_date")
    return assign_surrogate_keys(m, ["match_date", "match_id"], "match_key", ordered=True)


def standings_by_matchday(spark: SparkSession, source_dir: str) -> DataFrame:
    """League table after every matchday of every competition season.

    Per team, results are summed per matchday and accumulated with a running
    window over that team's matchdays; a team gets a row for every matchday
    of its season from its first match on, then each (season, matchday) table is
    ranked.
    """
    matches = Layers(spark, source_dir).silver_matches_full.where(F.col("matchday").isNotNull())
    sides = gold.team_sides(matches)
    keys = ["competition", "season_id", "team"]
    per_day = gold.standings(sides, [*keys, "matchday"])
    days = matches.groupBy("competition", "season_id").agg(F.collect_set("matchday").alias("_days"))
    first = per_day.groupBy(*keys).agg(F.min("matchday").alias("_first"))
    grid = first.join(days, ["competition", "season_id"]).select(
        *keys, F.explode(F.filter("_days", lambda day: day >= F.col("_first"))).alias("matchday")
    )
    filled = grid.join(per_day, [*keys, "matchday"], "left")
    running = Window.partitionBy(*keys).orderBy("matchday").rowsBetween(Window.unboundedPreceding, 0)
    counts = ["played", "wins", "draws", "losses", "goals_for", "goals_against"]
    acc = filled.select(
        *keys, "matchday",
        *[F.sum(F.coalesce(F.col(c), F.lit(0))).over(running).cast("int").alias(c) for c in counts],
    )
    acc = acc.withColumn("goal_difference", (F.col("goals_for") - F.col("goals_against")).cast("int")).withColumn(
        "points", (F.col("wins") * 3 + F.col("draws")).cast("int")
    )
    ranked = gold.rank_standings(acc, ["competition", "season_id", "matchday"])
    return ranked.select("competition", "season_id", "matchday", "team", "played", "wins", "draws", "losses",
                         "goals_for", "goals_against", "points", "position")


def rolling_form(matches: DataFrame, last: int = 5) -> DataFrame:
    """Points of each side in its last ``last`` matches of a season, this one
    included, in the order they were played."""
    sides = gold.team_sides(matches.where(F.col("match_date").isNotNull()))
    recent = Window.partitionBy("competition", "season_id", "team").orderBy("match_date", "match_id", F.desc("side")).rowsBetween(1 - last, 0)
    return sides.select(
        "match_id", "side", "competition", "season_id", "team", "match_date", "points",
        F.sum("points").over(recent).cast("int").alias("form_points"), F.count(F.lit(1)).over(recent).cast("int").alias("form_matches"),
    )


def team_form(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rolling points of every team over its last five matches of the season."""
    return rolling_form(Layers(spark, source_dir).silver_matches)


def home_advantage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Home and away result shares, points and goals per match per season."""
    m = Layers(spark, source_dir).silver_matches
    hp, ap = gold.match_points("result")
    agg = m.groupBy("competition", "season_id").agg(
        F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("result") == "H").alias("home_wins"),
        F.count_if(F.col("result") == "D").alias("draws"),
        F.count_if(F.col("result") == "A").alias("away_wins"),
        F.avg(hp).alias("home_points_per_match"),
        F.avg(ap).alias("away_points_per_match"),
        F.avg("home_goals").alias("home_goals_per_match"),
        F.avg("away_goals").alias("away_goals_per_match"),
    )
    n = F.col("matches").cast("double")
    return agg.select(
        "competition", "season_id", "matches", "home_wins", "draws", "away_wins",
        (F.col("home_wins") / n).alias("home_win_share"),
        (F.col("draws") / n).alias("draw_share"),
        (F.col("away_wins") / n).alias("away_win_share"),
        "home_points_per_match", "away_points_per_match", "home_goals_per_match", "away_goals_per_match",
    )


def head_to_head(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-time record of every pair of teams that met, per competition."""
    m = Layers(spark, source_dir).silver_matches.where("home_team <> away_team")
    a_home = F.col("home_team") < F.col("away_team")
    r = F.col("result")
    a_win = F.when(a_home, r == "H").otherwise(r == "A")
    b_win = F.when(a_home, r == "A").otherwise(r == "H")
    pairs = m.select(
        "competition",
        F.least("home_team", "away_team").alias("team_a"),
        F.greatest("home_team", "away_team").alias("team_b"),
        a_win.alias("a_win"), (r == "D").alias("draw"), b_win.alias("b_win"),
        F.when(a_home, F.col("home_goals")).otherwise(F.col("away_goals")).alias("a_goals"),
        F.when(a_home, F.col("away_goals")).otherwise(F.col("home_goals")).alias("b_goals"),
        "match_date",
    )
    return pairs.groupBy("competition", "team_a", "team_b").agg(
        F.count(F.lit(1)).alias("meetings"),
        F.count_if("a_win").alias("team_a_wins"),
        F.count_if("draw").alias("draws"),
        F.count_if("b_win").alias("team_b_wins"),
        F.sum("a_goals").cast("long").alias("team_a_goals"),
        F.sum("b_goals").cast("long").alias("team_b_goals"),
        F.min("match_date").alias("first_met"),
        F.max("match_date").alias("last_met"),
    )


def biggest_margins(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` matches with the largest winning margin per season (a top-k
    report: the limit is the feature). Ranked with a per-task partial top-k
    before the shuffle."""
    m = Layers(spark, source_dir).silver_matches.where(
        F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    ).withColumn("margin", F.abs(F.col("home_goals") - F.col("away_goals")).cast("int"))
    w = Window.partitionBy("competition", "season_id").orderBy(
        F.col("margin").desc(), (F.col("home_goals") + F.col("away_goals")).desc(), F.col("match_id").asc()
    )
    ranked = m.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    return ranked.select("competition", "season_id", "rank", "match_id", "home_team", "away_team",
                         "home_goals", "away_goals", "margin")


def scoreline_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each full-time scoreline occurs per season, and its share."""
    m = Layers(spark, source_dir).silver_matches.where(
        F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    )
    counts = m.groupBy("competition", "season_id", "home_goals", "away_goals").agg(
        F.count(F.lit(1)).alias("matches")
    )
    season = Window.partitionBy("competition", "season_id")
    return counts.withColumn("share", F.col("matches") / F.sum("matches").over(season))


def competition_season_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One overview row per season: matches, teams, goals, draws, kickoff span
    and squad values."""
    layers = Layers(spark, source_dir)
    m, seasons, values = layers.silver_matches, layers.silver_seasons, layers.silver_market_values
    both = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    magg = m.groupBy("competition", "season_id").agg(
        F.count(F.lit(1)).alias("matches"),
        (F.coalesce(F.sum("home_goals"), F.lit(0)) + F.coalesce(F.sum("away_goals"), F.lit(0))).cast("long").alias("goals"),
        F.count_if(both).alias("_both"),
        F.count_if(F.col("result") == "D").alias("_draws"),
        F.min("match_date").alias("first_kickoff"),
        F.max("match_date").alias("last_kickoff"),
    )
    teams = gold.team_sides(m).groupBy("competition", "season_id").agg(F.count_distinct("team").alias("teams"))
    vagg = values.groupBy("competition", "season_id").agg(
        F.count("market_value_eur").alias("valued_teams"), F.sum("market_value_eur").cast("long").alias("total_value")
    )
    s = (
        seasons.select("competition", "season_id")
        .join(magg, ["competition", "season_id"], "left")
        .join(teams, ["competition", "season_id"], "left")
        .join(vagg, ["competition", "season_id"], "left")
    )
    n = F.coalesce(F.col("matches"), F.lit(0)).cast("long")
    return s.select(
        "competition", "season_id", n.alias("matches"),
        F.coalesce(F.col("teams"), F.lit(0)).cast("long").alias("teams"),
        "goals",
        F.when(F.col("_both") > 0, F.col("goals") / F.col("_both")).alias("goals_per_match"),
        F.when(n > 0, F.col("_draws") / n).alias("draw_share"),
        "first_kickoff", "last_kickoff",
        F.coalesce(F.col("valued_teams"), F.lit(0)).cast("long").alias("valued_teams"),
        "total_value",
    )


def matches_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches, goals and home wins per weekday, through the calendar dimension."""
    layers = Layers(spark, source_dir)
    fct = layers.fct_match.select("match_id", "competition", "date_key", "total_goals", "result").distinct()
    cal = layers.dim_date.select("date_key", "day_of_week", "day_name", "is_weekend")
    return fct.join(cal, "date_key").groupBy("competition", "day_of_week", "day_name", "is_weekend").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("total_goals").cast("long").alias("goals"),
        F.count_if(F.col("result") == "H").alias("home_wins"),
    ).select("competition", "day_of_week", "day_name", "is_weekend", "matches", "goals", "home_wins")


# ---------------------------------------------------------------- values and standings


def value_vs_position(spark: SparkSession, source_dir: str) -> DataFrame:
    """League position against the rank of squad value in the same season."""
    t = Layers(spark, source_dir).fct_team_season.where(F.col("market_value_eur").isNotNull())
    w = Window.partitionBy("competition", "season_id").orderBy(F.col("market_value_eur").desc())
    ranked = t.withColumn("value_rank", F.dense_rank().over(w).cast("int"))
    return ranked.select(
        "competition", "season_id", "team", "market_value_eur", "league_position", "value_rank",
        (F.col("value_rank") - F.col("league_position")).cast("int").alias("gap"),
    )


def squad_value_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Change of each team's squad value against the season one year earlier."""
    v = Layers(spark, source_dir).silver_market_values.withColumn("_year", F.col("season_id").cast("int"))
    prev = v.select("competition", "canonical_name", (F.col("_year") + 1).alias("_year"),
                    F.col("market_value_eur").alias("previous_value"))
    j = v.join(prev, ["competition", "canonical_name", "_year"])
    change = F.col("market_value_eur") - F.col("previous_value")
    return j.select(
        "competition", "canonical_name", "season_id", "previous_value", "market_value_eur",
        change.alias("change"),
        F.when(F.col("previous_value") != 0, F.lit(100.0) * change / F.col("previous_value")).alias("change_pct"),
    )


def points_per_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Points per million euro of squad value, ranked within each season."""
    t = Layers(spark, source_dir).fct_team_season.where(F.col("market_value_eur") > 0)
    ppm = F.col("total_points") / (F.col("market_value_eur") / F.lit(1_000_000.0))
    w = Window.partitionBy("competition", "season_id").orderBy(F.col("points_per_million").desc())
    return t.select("competition", "season_id", "team", "total_points", "market_value_eur",
                    ppm.alias("points_per_million")).withColumn(
        "efficiency_rank", F.rank().over(w).cast("int")
    )


def similar_names(names: DataFrame) -> DataFrame:
    """For each team name (competition, canonical_name, source_system) that the match
    feed lacks, the feed's most similar name by shared runs of three characters."""
    teams = names.groupBy("competition", "canonical_name").agg(F.bool_or(F.col("source_system") == "api").alias("known"))
    padded = F.concat(F.lit(" "), "canonical_name", F.lit(" "))
    runs = F.when(F.length(padded) > 2, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded) - 2, F.lit(1))), lambda i: F.substring(padded, i, F.lit(3))
    ))).otherwise(F.array().cast("array<string>"))
    teams = teams.withColumn("runs", runs)
    exploded = teams.select("competition", "canonical_name", "known", F.size("runs").alias("n"), F.explode("runs").alias("run"))
    asked = exploded.where("not known").drop("known")
    feed = exploded.where("known").select("competition", "run", F.col("canonical_name").alias("name"), F.col("n").alias("m"))
    shared = asked.join(feed, ["competition", "run"]).groupBy("competition", "canonical_name", "name", "n", "m").agg(F.count("*").alias("both"))
    likeness = F.col("both") / (F.col("n") + F.col("m") - F.col("both"))
    best = shared.groupBy("competition", "canonical_name").agg(F.min(F.struct((-likeness).alias("unlike"), "name")).alias("best"))
    return teams.where("not known").join(best, ["competition", "canonical_name"], "left").select(
        "competition", "canonical_name", F.col("best.name").alias("suggested_name"), F.coalesce(-F.col("best.unlike"), F.lit(0.0)).alias("similarity")
    )


def suggest_team_aliases(spark: SparkSession, source_dir: str) -> DataFrame:
    """The match feed's likely name for each team name that only other sources use."""
    return similar_names(Layers(spark, source_dir).silver_name_xref)
