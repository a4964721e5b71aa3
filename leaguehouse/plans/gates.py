"""Quality gates after each layer: the bronze, silver and gold rule sets and
the table-contract audit. Each set is one lazy DataFrame of violations; the
warehouse run evaluates it with ``run_gate`` and stops on any row.

League shape constants are parameters: a league of n teams plays n(n-1)
matches a season, 2(n-1) per team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.functions import contains_ci
from leaguehouse.operators import quality as q
from leaguehouse.plans.layers import Layers

TEAMS_PER_SEASON = 20
MAX_MARKET_VALUE = 5_000_000_000


def _null():
    return F.lit(None).cast("string")


def bronze_rules(raw_matches: DataFrame, raw_values: DataFrame, raw_stadiums: DataFrame) -> DataFrame:
    """QB1-QB3 empty logs; QB4 NULL payloads; QB5 NULL team names; QB6 neutral
    ('n/a') stadium clubs. Count rules of one log share one scan."""
    return q.union_violations([
        q.check_not_empty(raw_matches, "QB1", "raw match log"),
        q.check_not_empty(raw_values, "QB2", "raw values log"),
        q.check_not_empty(raw_stadiums, "QB3", "raw stadium log"),
        q.check_count(raw_matches, {"QB4": (F.col("payload").isNull(), "NULL payloads")}),
        q.check_count(raw_values, {"QB5": (F.col("raw_team_name").isNull(), "NULL team names")}),
        q.check_count(raw_stadiums, {"QB6": (contains_ci("raw_wiki_club", "n/a"), "neutral-venue clubs")}),
    ])


def _season_match_counts(seasons: DataFrame, matches: DataFrame) -> DataFrame:
    latest = seasons.groupBy("competition").agg(F.max("start_year").alias("_latest_start"))
    counts = matches.groupBy("competition", "season_id").agg(F.count(F.lit(1)).alias("_matches"))
    return (
        seasons.join(latest, "competition")
        .join(counts, ["competition", "season_id"], "left")
        .withColumn("_matches", F.coalesce(F.col("_matches"), F.lit(0)))
    )


def silver_rules(teams: DataFrame, matches: DataFrame, seasons: DataFrame, history: DataFrame,
                 values: DataFrame, xref: DataFrame, teams_per_season: int = TEAMS_PER_SEASON) -> DataFrame:
    """The eleven conformed-layer rules QS1-QS11."""
    per_season = teams_per_season * (teams_per_season - 1)
    team_keys = teams.select(F.col("competition").alias("_c"), F.col("canonical_name").alias("_t"))
    home = team_keys.select(F.col("_c").alias("_hc"), F.col("_t").alias("_ht"), F.lit(True).alias("_hk"))
    away = team_keys.select(F.col("_c").alias("_ac"), F.col("_t").alias("_at"), F.lit(True).alias("_ak"))
    resolved = matches.join(
        home, (F.col("competition") == F.col("_hc")) & (F.col("home_team") == F.col("_ht")), "left"
    ).join(away, (F.col("competition") == F.col("_ac")) & (F.col("away_team") == F.col("_at")), "left")
    counts = _season_match_counts(seasons, matches)
    n = F.col("_matches")
    latest = F.col("start_year") == F.col("_latest_start")
    incomplete = F.when(latest, (n == 0) | (n > per_season)).otherwise(n != per_season)
    h, a = F.col("home_goals"), F.col("away_goals")
    return q.union_violations([
        q._violations(
            teams.limit(1).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") == 0),
            "QS1", _null(), _null(), F.col("n"), F.lit("no team was conformed"),
        ),
        q._violations(
            matches.groupBy("match_id").agg(F.count(F.lit(1)).alias("_n"), F.min("competition").alias("_comp"))
            .where(F.col("_n") > 1),
            "QS2", F.col("_comp"), F.col("match_id"), F.col("_n"),
            F.concat(F.lit("more than one row is stored for match "), F.col("match_id").cast("string")),
        ),
        q.check_rows(resolved, "QS3", F.col("_hk").isNull() | F.col("_ak").isNull(), F.col("competition"),
                     F.col("match_id"), "a side of the match resolves to no team"),
        q.check_rows(matches, "QS4", F.col("home_team") == F.col("away_team"), F.col("competition"),
                     F.col("match_id"), "both sides are one team in match"),
        q._violations(
            counts.where(incomplete), "QS5", F.col("competition"), F.col("season_id"), n,
            F.concat(F.lit("a full season was expected, matches found in "), F.col("season_id"), F.lit(": "), n.cast("string")),
        ),
        q.check_unique(history, "QS6", ["competition", "canonical_name"], F.col("competition"),
                       F.col("canonical_name"), "more than one stadium is open at once", where=F.col("closed_date").isNull()),
        q.check_count(values, {"QS7": (
            (F.col("market_value_eur") <= 0) | (F.col("market_value_eur") > MAX_MARKET_VALUE),
            "squad value is not positive or above the limit")}),
        q.check_references(seasons, values, "QS8", [("competition", "competition"), ("season_id", "season_id")],
                           F.col("competition"), F.col("season_id"), "season has no squad values"),
        q.check_references(xref, teams, "QS9", [("competition", "competition"), ("canonical_name", "canonical_name")],
                           F.col("competition"), F.col("canonical_name"), "spelling points to a team that is not conformed"),
        q.check_count(matches, {
            "QS10": ((h < 0) | (a < 0), "a score is below zero"),
            "QS11": (
                ((h > a) & (F.col("result") != "H")) | ((h < a) & (F.col("result") != "A"))
                | ((h == a) & (F.col("result") != "D")),
                "result code contradicts the score",
            ),
        }),
    ])


def gold_rules(dim_team: DataFrame, dim_season: DataFrame, dim_date: DataFrame, fct_match: DataFrame,
               fct_team_season: DataFrame, dim_stadium: DataFrame,
               teams_per_season: int = TEAMS_PER_SEASON) -> DataFrame:
    """The fourteen star-schema rules QG1-QG14 (fact references on natural keys)."""
    per_team = 2 * (teams_per_season - 1)
    latest = dim_season.groupBy("competition").agg(F.max("start_year").alias("_latest_start"))
    ts = fct_team_season.join(dim_season.select("competition", "season_id", "start_year"),
                              ["competition", "season_id"], "left").join(latest, "competition", "left")
    team_dim = dim_team.select("competition", F.col("canonical_name").alias("_team"))
    home_dim = team_dim.withColumnRenamed("_team", "home_team")
    away_dim = team_dim.withColumnRenamed("_team", "away_team")
    match_ref = fct_match.select("match_id", "competition", "season_id", "home_team", "away_team",
                                 "date_key").distinct()
    return q.union_violations([
        q.check_not_empty(dim_team, "QG1", "dim_team"),
        q.check_not_empty(dim_season, "QG2", "dim_season"),
        q.check_not_empty(dim_date, "QG3", "dim_date"),
        q.check_unique(dim_team, "QG4", ["team_id"], None, F.col("team_id"), "several dimension rows share team id"),
        q.check_unique(dim_season, "QG5", ["competition", "season_id"], F.col("competition"),
                       F.col("season_id"), "several dimension rows describe season"),
        q._violations(
            fct_match.groupBy("match_id").agg(F.count(F.lit(1)).alias("_n"), F.min("competition").alias("_comp"))
            .where(F.col("_n") > 1),
            "QG6", F.col("_comp"), F.col("match_id"), F.col("_n"),
            F.concat(F.lit("the fact has more than one row for match "), F.col("match_id").cast("string")),
        ),
        q.check_group(fct_team_season, "QG7", ["competition", "season_id"], [F.count(F.lit(1)).alias("_n")],
                      F.col("_n") != teams_per_season, F.col("competition"), F.col("season_id"), F.col("_n"),
                      "the table is too long or too short in season"),
        q._violations(
            ts.where((F.col("start_year") < F.col("_latest_start")) & (F.col("matches_played") != per_team)),
            "QG8", F.col("competition"), F.concat(F.col("team"), F.lit(" ("), F.col("season_id"), F.lit(")")),
            F.col("matches_played"),
            F.concat(F.lit("a finished season leaves matches open or counts some twice: "), F.col("team"), F.lit(", "), F.col("season_id"),
                     F.lit(": "), F.col("matches_played").cast("string")),
        ),
        q.check_group(fct_team_season, "QG9", ["competition", "season_id"],
                      [F.min("league_position").alias("_lo"), F.max("league_position").alias("_hi")],
                      (F.col("_lo") != 1) | (F.col("_hi") > teams_per_season), F.col("competition"),
                      F.col("season_id"), F.lit(1), "places do not run from first to last in season"),
        q.check_references(match_ref, home_dim, "QG10", [("competition", "competition"), ("home_team", "home_team")],
                           F.col("competition"), F.col("match_id"), "the team dimension lacks the home side of match"),
        q.check_references(match_ref, away_dim, "QG11", [("competition", "competition"), ("away_team", "away_team")],
                           F.col("competition"), F.col("match_id"), "the team dimension lacks the away side of match"),
        q.check_references(match_ref, dim_season, "QG12", [("competition", "competition"), ("season_id", "season_id")],
                           F.col("competition"), F.col("match_id"), "the season dimension lacks the season of match"),
        q.check_references(match_ref, dim_date, "QG13", [("date_key", "date_key")],
                           F.col("competition"), F.col("match_id"), "the calendar lacks the day of match"),
        q.check_unique(dim_stadium, "QG14", ["competition", "canonical_name"], F.col("competition"),
                       F.col("canonical_name"), "more than one ground is current for team", where=F.col("is_current")),
    ])


def silver_rules_of(layers) -> DataFrame:
    return silver_rules(layers.silver_teams, layers.silver_matches, layers.silver_seasons,
                        layers.silver_stadium_history, layers.silver_market_values, layers.silver_name_xref)


def gold_rules_of(layers) -> DataFrame:
    return gold_rules(layers.dim_team, layers.dim_season, layers.dim_date, layers.fct_match,
                      layers.fct_team_season, layers.dim_stadium)


def check_bronze_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failing raw-layer rules with their bad-row counts."""
    layers = Layers(spark, source_dir, materialize=True)
    v = bronze_rules(layers.raw_matches, layers.raw_values, layers.raw_stadiums)
    return v.select("rule", "bad_rows")


def check_silver_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the conformed-layer rules."""
    return silver_rules_of(Layers(spark, source_dir, materialize=True)).select("rule", "competition", "subject", "bad_rows")


def check_gold_layer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the star-schema rules."""
    return gold_rules_of(Layers(spark, source_dir, materialize=True)).select("rule", "competition", "subject", "bad_rows")


# ---------------------------------------------------------------- table contracts

# Declared constraints per table: NOT NULL columns, string length limits,
# primary/unique keys, references (child columns -> parent table and columns)
# and value checks.
CONTRACTS: dict[str, dict] = {
    "raw_matches": {"not_null": ["response_id", "position", "run_id", "season", "payload"],
                    "length": {"season": 10}, "unique": [["response_id", "position"]]},
    "raw_values": {"not_null": ["competition", "season", "raw_team_name"],
                   "length": {"season": 10, "raw_team_name": 255},
                   "unique": [["competition", "season", "raw_team_name"]]},
    "raw_stadiums": {"not_null": ["page_id", "row_no", "raw_wiki_club"],
                     "length": {"raw_wiki_club": 255, "raw_stadium_name": 255, "raw_capacity": 100,
                                "raw_opened": 50, "raw_closed": 50},
                     "unique": [["page_id", "row_no"]]},
    "silver_teams": {"not_null": ["team_id", "competition", "canonical_name", "display_name"],
                     "length": {"canonical_name": 100, "display_name": 100},
                     "unique": [["team_id"], ["competition", "canonical_name"]]},
    "silver_name_xref": {"not_null": ["xref_id", "source_name", "source_system", "canonical_name"],
                         "length": {"source_name": 255, "source_system": 50, "canonical_name": 100},
                         "unique": [["xref_id"], ["competition", "source_name", "source_system"]],
                         "references": [(["competition", "canonical_name"], "silver_teams",
                                         ["competition", "canonical_name"])]},
    "silver_stadium_history": {"not_null": ["competition", "canonical_name", "stadium_name"],
                               "length": {"stadium_name": 150},
                               "unique": [["competition", "canonical_name", "stadium_name"]],
                               "references": [(["competition", "canonical_name"], "silver_teams",
                                               ["competition", "canonical_name"])],
                               "checks": {"capacity_positive": "capacity > 0"}},
    "silver_seasons": {"not_null": ["competition", "season_id", "start_year", "end_year"],
                       "length": {"season_id": 10}, "unique": [["competition", "season_id"]]},
    "silver_matches": {"not_null": ["match_id", "season_id", "match_date", "home_team", "away_team",
                                    "home_goals", "away_goals", "result"],
                       "length": {"season_id": 10, "result": 1, "match_slug": 20},
                       "unique": [["match_id"]],
                       "references": [(["competition", "home_team"], "silver_teams", ["competition", "canonical_name"]),
                                      (["competition", "away_team"], "silver_teams", ["competition", "canonical_name"]),
                                      (["competition", "season_id"], "silver_seasons", ["competition", "season_id"])],
                       "checks": {"goals_not_negative": "home_goals >= 0 AND away_goals >= 0",
                                  "result_code": "result IN ('H', 'D', 'A')",
                                  "distinct_teams": "home_team <> away_team"}},
    "silver_market_values": {"not_null": ["competition", "canonical_name", "season_id", "market_value_eur"],
                             "length": {"season_id": 10},
                             "unique": [["competition", "canonical_name", "season_id"]],
                             "references": [(["competition", "canonical_name"], "silver_teams",
                                             ["competition", "canonical_name"]),
                                            (["competition", "season_id"], "silver_seasons",
                                             ["competition", "season_id"])],
                             "checks": {"value_positive": "market_value_eur > 0",
                                        "squad_positive": "squad_size > 0"}},
    "dim_team": {"not_null": ["team_key", "team_id", "display_name", "canonical_name"],
                 "length": {"display_name": 100, "canonical_name": 100},
                 "unique": [["team_key"], ["team_id"]]},
    "dim_season": {"not_null": ["season_key", "season_id", "start_year", "end_year", "season_label"],
                   "length": {"season_id": 10, "season_label": 10},
                   "unique": [["season_key"], ["competition", "season_id"]]},
    "dim_date": {"not_null": ["date_key", "year", "month", "day", "month_name", "day_name", "day_of_week",
                              "is_weekend", "week_number", "quarter"],
                 "length": {"month_name": 20, "day_name": 20}, "unique": [["date_key"]]},
    "dim_stadium": {"not_null": ["stadium_key", "team_name", "stadium_name", "is_current"],
                    "length": {"team_name": 100, "stadium_name": 150}, "unique": [["stadium_key"]]},
    "fct_match": {"not_null": ["match_id", "season_id", "date_key", "home_team", "away_team", "home_goals",
                               "away_goals", "total_goals", "result", "home_points", "away_points"],
                  "length": {"result": 1, "match_slug": 20},
                  "unique": [["match_id"]],
                  "references": [(["date_key"], "dim_date", ["date_key"]),
                                 (["competition", "season_id"], "dim_season", ["competition", "season_id"]),
                                 (["competition", "home_team"], "dim_team", ["competition", "canonical_name"]),
                                 (["competition", "away_team"], "dim_team", ["competition", "canonical_name"]),
                                 (["competition", "home_team", "stadium_name"], "dim_stadium",
                                  ["competition", "canonical_name", "stadium_name"])],
                  "checks": {"result_code": "result IN ('H', 'D', 'A')",
                             "distinct_teams": "home_team <> away_team"}},
    "fct_team_season": {"not_null": ["competition", "season_id", "team", "matches_played", "wins", "draws",
                                     "losses", "goals_for", "goals_against", "goal_difference",
                                     "total_points", "league_position"],
                        "unique": [["competition", "season_id", "team"]],
                        "references": [(["competition", "season_id"], "dim_season", ["competition", "season_id"]),
                                       (["competition", "team"], "dim_team", ["competition", "canonical_name"])]},
}


def contract_breaches(tables: dict[str, DataFrame], contracts: dict[str, dict] = CONTRACTS) -> DataFrame:
    """One row per breached constraint: (table_name, constraint_kind,
    constraint_name, bad_rows). NULL passes value checks and references.
    NOT NULL, length and value checks of a table share one aggregate scan."""
    parts = []
    for name, c in contracts.items():
        if name not in tables:
            continue
        df = tables[name]
        counts = []
        for col in c.get("not_null", []):
            counts.append(("not_null", col, F.col(col).isNull()))
        for col, n in c.get("length", {}).items():
            counts.append(("length", f"{col} <= {n}", F.length(col) > n))
        for label, expr in c.get("checks", {}).items():
            counts.append(("check", label, ~F.expr(expr)))
        if counts:
            agg = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}") for i, (_, _, cond) in enumerate(counts)])
            stacked = agg.select(F.inline(F.array(*[
                F.struct(F.lit(kind).alias("constraint_kind"), F.lit(label).alias("constraint_name"),
                         F.col(f"_c{i}").cast("long").alias("bad_rows"))
                for i, (kind, label, _) in enumerate(counts)
            ])))
            parts.append(stacked.select(F.lit(name).alias("table_name"), "*"))
        for keys in c.get("unique", []):
            dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            parts.append(dup.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("bad_rows")).select(
                F.lit(name).alias("table_name"), F.lit("unique").alias("constraint_kind"),
                F.lit(", ".join(keys)).alias("constraint_name"), "bad_rows"))
        for child_cols, parent, parent_cols in c.get("references", []):
            if parent not in tables:
                continue
            p = tables[parent].select(*[F.col(pc).alias(f"_p{i}") for i, pc in enumerate(parent_cols)]).distinct()
            cond = [F.col(cc) == F.col(f"_p{i}") for i, cc in enumerate(child_cols)]
            present = F.lit(True)
            for cc in child_cols:
                present = present & F.col(cc).isNotNull()
            orphans = df.where(present).join(p, cond, "left_anti")
            parts.append(orphans.agg(F.count(F.lit(1)).cast("long").alias("bad_rows")).select(
                F.lit(name).alias("table_name"), F.lit("reference").alias("constraint_kind"),
                F.lit(f"({', '.join(child_cols)}) -> {parent}").alias("constraint_name"), "bad_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("bad_rows") > 0)


def layer_tables(layers: Layers) -> dict[str, DataFrame]:
    return {
        "raw_matches": layers.raw_matches, "raw_values": layers.raw_values, "raw_stadiums": layers.raw_stadiums,
        "silver_teams": layers.silver_teams, "silver_name_xref": layers.silver_name_xref,
        "silver_stadium_history": layers.silver_stadium_history, "silver_seasons": layers.silver_seasons,
        "silver_matches": layers.silver_matches, "silver_market_values": layers.silver_market_values,
        "dim_team": layers.dim_team, "dim_season": layers.dim_season, "dim_date": layers.dim_date,
        "dim_stadium": layers.dim_stadium, "fct_match": layers.fct_match, "fct_team_season": layers.fct_team_season,
    }


def check_table_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breaches of every built table's declared constraints."""
    return contract_breaches(layer_tables(Layers(spark, source_dir, materialize=True)))


def layer_load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of every built table, with date bounds for the match tables
    and the calendar."""
    layers = Layers(spark, source_dir, materialize=True)
    tables = {
        "ingest_match_feed": (layers.raw_matches, None),
        "load_squad_values": (layers.raw_values, None),
        "scrape_stadium_tables": (layers.raw_stadiums, None),
        "silver_seasons": (layers.silver_seasons, None),
        "silver_teams": (layers.silver_teams, None),
        "silver_name_xref": (layers.silver_name_xref, None),
        "silver_market_values": (layers.silver_market_values, None),
        "silver_stadium_history": (layers.silver_stadium_history, None),
        "silver_matches": (layers.silver_matches, F.to_date("match_date")),
        "dim_team": (layers.dim_team, None),
        "dim_season": (layers.dim_season, None),
        "dim_date": (layers.dim_date, F.col("date_key")),
        "dim_stadium": (layers.dim_stadium, None),
        "fct_match": (layers.fct_match, F.col("date_key")),
        "fct_team_season": (layers.fct_team_season, None),
    }
    parts = []
    for name, (df, day) in tables.items():
        d = day if day is not None else F.lit(None).cast("date")
        parts.append(df.agg(
            F.count(F.lit(1)).cast("long").alias("row_count"), F.min(d).alias("min_date"), F.max(d).alias("max_date")
        ).select(F.lit(name).alias("table_name"), "row_count", "min_date", "max_date"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
