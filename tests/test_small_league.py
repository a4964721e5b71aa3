"""Reports over a league of three teams, small enough to work out by hand.

All clubs, players and results are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from leaguehouse.plans import bronze, reports, star, warehouse
from leaguehouse.sources.inputs import SCHEMAS


def match(number, day, matchday, home, away, goals):
    def team(name):
        return {"name": f"{name} FC", "tla": name.upper()}

    score = {"fullTime": {"home": goals[0], "away": goals[1]}}
    return {"id": number, "utcDate": f"{day}T15:00:00Z", "matchday": matchday, "homeTeam": team(home), "awayTeam": team(away), "score": score}


def response(number, run, season, fetched, *matches):
    at = dt.datetime.fromisoformat(fetched).replace(tzinfo=dt.timezone.utc)
    return (number, run, "L", season, 200, at, json.dumps({"matches": matches}))


def stadium_row(name, club, opened):
    return f"<tr><th>{name}</th><td></td><td>{club}</td><td>Town</td><td>{opened}</td><td></td><td>9,000</td></tr>"


@pytest.fixture(scope="module")
def league(spark, tmp_path_factory):
    header = "<tr>" + "<th>h</th>" * 7 + "</tr>"
    page = f'<table class="wikitable sortable">{header}{stadium_row("Ash Park", "Ash", 1900)}{stadium_row("New Ash", "Ash", 2024)}</table>'
    fetched = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)
    tables = {
        "match_responses": [
            response(1, "r1", "2023", "2024-08-20", match(1, "2023-08-12", 1, "Ash", "Elm", (2, 0)), match(2, "2023-08-13", 1, "Oak", "Ash", (1, 1)), match(3, "2023-08-19", 2, "Elm", "Oak", (0, 3))),
            response(2, "r1", "2024", "2024-08-20", match(4, "2024-08-17", 1, "Ash", "Oak", (1, 0)), match(5, "2024-08-18", 1, "Elm", "Ash", (2, 2))),
            response(3, "r2", "2024", "2024-09-20", match(4, "2024-08-18", 1, "Ash", "Oak", (1, 1))),
        ],
        "player_valuations": [
            (10, dt.date(2023, 9, 1), 5_000_000, 1, "L"), (11, dt.date(2023, 9, 1), 2_000_000, 3, "L"), (10, dt.date(2024, 9, 1), 8_000_000, 1, "L"),
        ],
        "players": [(10, "Ann", "2000-01-01", "Attack", "X", 1), (11, "Bo", None, "Defender", "X", 3)],
        "club_register": [(i, name.lower(), f"{name} FC", "L", None, None, 2024) for i, name in enumerate(["Ash", "Elm", "Oak"], 1)],
        "stadium_pages": [(1, "http://stadiums.invalid/L", "L", fetched, 200, page)],
        "spelling_fixes": [],
    }
    folder = str(tmp_path_factory.mktemp("league"))
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


EXPECTED = {
    star.fct_match: ("match_id date_key home_team stadium_name total_goals result match_slug home_points away_points", [
        (1, dt.date(2023, 8, 12), "ash", "Ash Park", 2, "H", "2023-08-12_ASH_ELM", 3, 0),
        (2, dt.date(2023, 8, 13), "oak", None, 2, "D", "2023-08-13_OAK_ASH", 1, 1),
        (3, dt.date(2023, 8, 19), "elm", None, 3, "A", "2023-08-19_ELM_OAK", 0, 3),
        (4, dt.date(2024, 8, 18), "ash", "New Ash", 2, "D", "2024-08-18_ASH_OAK", 1, 1),
        (5, dt.date(2024, 8, 18), "elm", None, 4, "D", "2024-08-18_ELM_ASH", 1, 1),
    ]),
    star.fct_team_season: ("season_id team matches_played wins draws losses goals_for goals_against total_points league_position market_value_eur squad_size", [
        ("2023", "ash", 2, 1, 1, 0, 3, 1, 4, 2, 5_000_000, 1), ("2023", "elm", 2, 0, 0, 2, 0, 5, 0, 3, None, None), ("2023", "oak", 2, 1, 1, 0, 4, 1, 4, 1, 2_000_000, 1),
        ("2024", "ash", 2, 0, 2, 0, 3, 3, 2, 1, 8_000_000, 1), ("2024", "elm", 1, 0, 1, 0, 2, 2, 1, 2, None, None), ("2024", "oak", 1, 0, 1, 0, 1, 1, 1, 2, None, None),
    ]),
    reports.standings_by_matchday: ("season_id matchday team played goals_for goals_against points position", [
        ("2023", 1, "ash", 2, 3, 1, 4, 1), ("2023", 1, "elm", 1, 0, 2, 0, 3), ("2023", 1, "oak", 1, 1, 1, 1, 2),
        ("2023", 2, "ash", 2, 3, 1, 4, 2), ("2023", 2, "elm", 2, 0, 5, 0, 3), ("2023", 2, "oak", 2, 4, 1, 4, 1),
        ("2024", 1, "ash", 2, 3, 3, 2, 1), ("2024", 1, "elm", 1, 2, 2, 1, 2), ("2024", 1, "oak", 1, 1, 1, 1, 2),
    ]),
    warehouse.replay_drift: ("match_id in_replay in_rebuild replay_date rebuild_date replay_slug rebuild_slug", [
        (4, True, True, "2024-08-17 15:00:00", "2024-08-18 15:00:00", "2024-08-18_ASH_OAK", "2024-08-18_ASH_OAK"),
    ]),
    bronze.match_corrections: ("match_id states first_kickoff last_kickoff first_home_goals first_away_goals last_home_goals last_away_goals kickoff_changed score_changed", [
        (4, 2, "2024-08-17 15:00:00", "2024-08-18 15:00:00", 1, 0, 1, 1, True, True),
    ]),
    reports.home_advantage: ("season_id matches home_wins draws away_wins home_win_share home_points_per_match away_points_per_match home_goals_per_match away_goals_per_match", [
        ("2023", 3, 1, 1, 1, 0.3333, 1.3333, 1.3333, 1.0, 1.3333), ("2024", 2, 0, 2, 0, 0.0, 1.0, 1.0, 1.5, 1.5),
    ]),
    reports.head_to_head: ("team_a team_b meetings team_a_wins draws team_b_wins team_a_goals team_b_goals first_met last_met", [
        ("ash", "elm", 2, 1, 1, 0, 4, 2, "2023-08-12 15:00:00", "2024-08-18 15:00:00"),
        ("ash", "oak", 2, 0, 2, 0, 2, 2, "2023-08-13 15:00:00", "2024-08-18 15:00:00"),
        ("elm", "oak", 1, 0, 0, 1, 0, 3, "2023-08-19 15:00:00", "2023-08-19 15:00:00"),
    ]),
    reports.biggest_margins: ("season_id rank match_id margin", [("2023", 1, 3, 3), ("2023", 2, 1, 2), ("2023", 3, 2, 0), ("2024", 1, 5, 0), ("2024", 2, 4, 0)]),
    reports.scoreline_distribution: ("season_id home_goals away_goals matches share", [
        ("2023", 0, 3, 1, 0.3333), ("2023", 1, 1, 1, 0.3333), ("2023", 2, 0, 1, 0.3333), ("2024", 1, 1, 1, 0.5), ("2024", 2, 2, 1, 0.5),
    ]),
    reports.matches_by_weekday: ("day_of_week day_name is_weekend matches goals home_wins", [(0, "Sunday", True, 3, 8, 0), (6, "Saturday", True, 2, 5, 1)]),
    reports.season_completeness: ("season_id matches teams is_latest complete", [("2023", 3, 3, False, False), ("2024", 2, 3, True, True)]),
    reports.competition_season_summary: ("season_id matches teams goals goals_per_match draw_share first_kickoff valued_teams total_value", [
        ("2023", 3, 3, 7, 2.3333, 0.3333, "2023-08-12 15:00:00", 2, 7_000_000), ("2024", 2, 3, 6, 3.0, 1.0, "2024-08-18 15:00:00", 1, 8_000_000),
    ]),
    reports.spelling_variants_per_team: ("canonical_name api_spellings kaggle_spellings wiki_spellings total_spellings", [("ash", 1, 1, 1, 3), ("elm", 1, 0, 0, 1), ("oak", 1, 1, 0, 2)]),
    reports.value_vs_position: ("season_id team league_position value_rank gap", [("2023", "ash", 2, 1, -1), ("2023", "oak", 1, 2, 1), ("2024", "ash", 1, 1, 0)]),
    reports.squad_value_change: ("canonical_name season_id previous_value market_value_eur change change_pct", [("ash", "2024", 5_000_000, 8_000_000, 3_000_000, 60.0)]),
    reports.points_per_value: ("season_id team points_per_million efficiency_rank", [("2023", "ash", 0.8, 2), ("2023", "oak", 2.0, 1), ("2024", "ash", 0.25, 1)]),
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_hand_worked_rows(spark, league, job):
    columns, rows = EXPECTED[job]
    table = job(spark, league)
    shown = {"timestamp": lambda c: F.col(c).cast("string"), "double": lambda c: F.round(c, 4)}
    kinds = dict(table.dtypes)
    got = table.select(*(shown.get(kinds[c], F.col)(c) for c in columns.split())).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(rows, key=str)
