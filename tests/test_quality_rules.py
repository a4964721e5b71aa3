"""Every quality rule fires on its own planted fault and on no other.

Each competition is a faultless league of two teams with one fault, and is named after the
rule that has to find it. All leagues are made up for the test.
"""

import datetime as dt

import pytest

from leaguehouse.plans import gates, gold

SILVER = {
    "teams": "competition string, canonical_name string",
    "matches": "competition string, season_id string, match_id int, home_team string, away_team string, home_goals int, away_goals int, result string",
    "seasons": "competition string, season_id string, start_year int",
    "history": "competition string, canonical_name string, stadium_name string, closed_date int",
    "values": "competition string, canonical_name string, season_id string, market_value_eur long",
    "xref": "competition string, source_name string, canonical_name string",
}
GOLD = {
    "dim_team": "competition string, team_id int, canonical_name string",
    "dim_season": "competition string, season_id string, start_year int",
    "dim_date": "date_key date",
    "fct_match": "competition string, season_id string, match_id int, home_team string, away_team string, date_key date",
    "fct_team_season": "competition string, season_id string, team string, matches_played int, league_position int",
    "dim_stadium": "competition string, canonical_name string, is_current boolean",
}
DAY = dt.date(2023, 9, 1)


def silver_league(name, number):
    c, first = name, 10 * number
    t = {
        "teams": [[c, "ash"], [c, "elm"]],
        "matches": [[c, s, first + i, *sides, 2, 1, "H"] for i, (s, sides) in enumerate((s, p) for s in ("2023", "2024") for p in (("ash", "elm"), ("elm", "ash")))],
        "seasons": [[c, "2023", 2023], [c, "2024", 2024]],
        "history": [[c, "ash", "Ash Park", None], [c, "elm", "Old Elm", 1990], [c, "elm", "Elm Park", None]],
        "values": [[c, team, s, 5] for team in ("ash", "elm") for s in ("2023", "2024")],
        "xref": [[c, "Ash FC", "ash"], [c, "Elm", "elm"]],
    }
    match = t["matches"][3]
    faults = {
        "QS2": lambda: t["matches"].__setitem__(2, list(match)), "QS3": lambda: match.__setitem__(3, "oak"), "QS4": lambda: match.__setitem__(3, "ash"),
        "QS5": lambda: t["matches"].pop(0), "QS6": lambda: t["history"].append([c, "ash", "New Ash", None]), "QS7": lambda: t["values"][0].__setitem__(3, 0),
        "QS8": lambda: t["values"].__setitem__(slice(None), [v for v in t["values"] if v[2] != "2023"]), "QS9": lambda: t["xref"].append([c, "Oak", "oak"]),
        "QS10": lambda: match.__setitem__(slice(5, 8), [-1, 0, "A"]), "QS11": lambda: match.__setitem__(7, "D"),
    }
    faults.get(name, lambda: None)()
    return t


def gold_league(name, number):
    c, first = name, 10 * number
    t = {
        "dim_team": [[c, first, "ash"], [c, first + 1, "elm"]], "dim_season": [[c, "2023", 2023], [c, "2024", 2024]], "dim_date": [],
        "fct_match": [[c, s, first + i, *sides, DAY] for i, (s, sides) in enumerate((s, p) for s in ("2023", "2024") for p in (("ash", "elm"), ("elm", "ash")))],
        "fct_team_season": [[c, s, team, 2, place] for s in ("2023", "2024") for place, team in enumerate(("ash", "elm"), 1)],
        "dim_stadium": [[c, "ash", True], [c, "elm", True], [c, "elm", False]],
    }
    match, table = t["fct_match"][3], t["fct_team_season"]
    faults = {
        "QG4": lambda: t["dim_team"][1].__setitem__(1, first), "QG5": lambda: t["dim_season"].append([c, "2023", 2023]), "QG6": lambda: t["fct_match"].append(list(match)),
        "QG7": lambda: table.append([c, "2023", "oak", 2, 2]), "QG8": lambda: table[0].__setitem__(3, 1), "QG9": lambda: table[0].__setitem__(4, 2),
        "QG10": lambda: match.__setitem__(3, "oak"), "QG11": lambda: match.__setitem__(4, "oak"), "QG12": lambda: match.__setitem__(1, "1999"),
        "QG13": lambda: match.__setitem__(5, dt.date(1999, 1, 1)), "QG14": lambda: t["dim_stadium"].append([c, "ash", True]),
    }
    faults.get(name, lambda: None)()
    return t


def tables(spark, schemas, league, names):
    leagues = [league(name, i) for i, name in enumerate(names)]
    rows = {t: [tuple(r) for one in leagues for r in one[t]] for t in schemas}
    if "dim_date" in rows:
        rows["dim_date"] = [(DAY,)]
    return {t: spark.createDataFrame(rows[t], schema) for t, schema in schemas.items()}


def found(violations):
    return sorted((r.rule, r.competition, r.subject, r.bad_rows) for r in violations.collect())


def test_silver_rules(spark):
    t = tables(spark, SILVER, silver_league, [f"QS{i}" for i in range(1, 12)])
    assert found(gates.silver_rules(**t, teams_per_season=2)) == sorted([
        ("QS2", "QS2", "13", 2), ("QS3", "QS3", "23", 1), ("QS4", "QS4", "33", 1), ("QS5", "QS5", "2023", 1), ("QS6", "QS6", "ash", 2),
        ("QS7", None, None, 1), ("QS8", "QS8", "2023", 1), ("QS9", "QS9", "oak", 1), ("QS10", None, None, 1), ("QS11", None, None, 1),
    ])
    nobody = {name: df.limit(0) for name, df in t.items()}
    assert found(gates.silver_rules(**nobody, teams_per_season=2)) == [("QS1", None, None, 0)]


def test_gold_rules(spark):
    t = tables(spark, GOLD, gold_league, [f"QG{i}" for i in range(1, 15)])
    assert found(gates.gold_rules(**t, teams_per_season=2)) == sorted([
        ("QG4", None, "30", 2), ("QG5", "QG5", "2023", 2), ("QG6", "QG6", "53", 2), ("QG7", "QG7", "2023", 3), ("QG8", "QG8", "ash (2023)", 1),
        ("QG9", "QG9", "2023", 1), ("QG10", "QG10", "93", 1), ("QG11", "QG11", "103", 1), ("QG12", "QG12", "113", 1), ("QG13", "QG13", "123", 1), ("QG14", "QG14", "ash", 2),
    ])
    nothing = {name: df.limit(0) for name, df in t.items()}
    assert found(gates.gold_rules(**nothing, teams_per_season=2)) == [(f"QG{i}", None, name, 0) for i, name in enumerate(("dim_team", "dim_season", "dim_date"), 1)]


@pytest.mark.parametrize(("kind", "name", "row"), [
    ("not_null", "home", (2, None, "H", "L")), ("length", "result <= 1", (2, "ash", "HH", "L")), ("unique", "id", (1, "ash", "D", "L")),
    ("reference", "(league, home) -> teams", (2, "oak", "H", "L")), ("check", "known_result", (2, "ash", "X", "L")), (None, None, (2, "ash", None, None)),
])
def test_table_contracts(spark, kind, name, row):
    contract = {"matches": {"not_null": ["id", "home"], "length": {"result": 1}, "unique": [["id"]], "references": [(["league", "home"], "teams", ["league", "name"])],
                            "checks": {"known_result": "substr(result, 1, 1) IN ('H', 'D', 'A')"}}}
    matches = spark.createDataFrame([(1, "ash", "H", "L"), row], "id int, home string, result string, league string")
    teams = spark.createDataFrame([("ash", "L"), ("ash", "L")], "name string, league string")
    breaches = [tuple(r) for r in gates.contract_breaches({"matches": matches, "teams": teams}, contract).collect()]
    assert breaches == ([("matches", kind, name, 1)] if kind else [])


def test_dimensions(spark):
    teams = spark.createDataFrame([(7, "L", "ash", "Ash FC"), (9, "L", "elm", "Elm")], "team_id long, competition string, canonical_name string, display_name string")
    dim = gold.dim_team_of(teams)
    assert sorted(tuple(r)[1:] for r in dim.collect()) == [(7, "L", "ash", "Ash FC"), (9, "L", "elm", "Elm")]
    roles = gold.role_views(dim)
    assert {name: view.columns[0] for name, view in roles.items()} == {"dim_home_team": "home_team_key", "dim_away_team": "away_team_key"}
    seasons = spark.createDataFrame([("L", "1999", 1999, 2000), ("L", "2023", 2023, 2024)], "competition string, season_id string, start_year int, end_year int")
    assert sorted(tuple(r)[2:] for r in gold.dim_season_of(seasons).collect()) == [("1999", 1999, 2000, "1999/00"), ("2023", 2023, 2024, "2023/24")]
    history = spark.createDataFrame([("L", "ash", "Old", 5, 1900, 1950), ("L", "ash", "New", 6, 1950, None)], "competition string, canonical_name string, stadium_name string, capacity int, opened_date int, closed_date int")
    assert sorted((r.stadium_key, r.team_name, r.is_current) for r in gold.dim_stadium_of(history, teams).collect()) in (
        [(1, "Ash FC", a), (2, "Ash FC", not a)] for a in (True, False)
    )
