import datetime as dt

from pyspark.sql import functions as F

from leaguehouse.plans import match_details, reports, squads


def day(text):
    return dt.date.fromisoformat(text)


def test_slug_problems(spark):
    rows = [(1, "A", "2024-08-01_ABC_DEF"), (2, "A", "2024-08-01_ABC_DEF"), (3, "B", "2024-08-01_ABC_DEF"), (4, "A", None), (5, "A", None), (6, "A", "x"), (7, "A", "x"), (8, "A", "2024-08-01_ABC_DEF\n")]
    got = match_details.slug_problems(spark.createDataFrame(rows, "match_id long, competition string, match_slug string")).collect()
    assert sorted((r.match_id, r.problem) for r in got) == [
        (1, "duplicate"), (2, "duplicate"), (4, "null"), (5, "null"), (6, "duplicate"), (6, "malformed"), (7, "duplicate"), (7, "malformed"), (8, "malformed")
    ]


def test_comebacks(spark):
    rows = [(1, "24", 1, 0, 1, 1), (2, "24", 0, 1, 2, 1), (3, "24", 1, 0, 2, 0), (4, "24", 0, 0, 2, 0), (5, "24", None, 0, 0, 0), (6, "25", 1, 0, 1, None)]
    table = spark.createDataFrame(rows, "match_id long, season_id string, half_home int, half_away int, home_goals int, away_goals int")
    got = match_details.comebacks(table.withColumn("competition", F.lit("A"))).orderBy("season_id").collect()
    assert [tuple(r)[1:] for r in got] == [("24", 4, 3, 1, 1, 2 / 3, [1, 2]), ("25", 0, 0, 0, 0, None, [])]


def test_referee_records_use_the_newest_report(spark):
    # Made-up referees.
    matches = spark.createDataFrame(
        [(1, "H", [("Ann", "REFEREE"), ("Ann", "REFEREE"), ("Bo", "ASSISTANT")]), (2, "D", [("Ann", "REFEREE"), (None, "REFEREE")]), (3, "H", None), (4, "A", [("Cy", "REFEREE")])],
        "match_id long, result string, referees array<struct<name:string,type:string>>",
    )
    card = [(1, 1, "x", "RED")]
    reports_ = spark.createDataFrame(
        [(1, 1, day("2024-01-01"), card), (2, 1, day("2024-01-02"), []), (4, 2, day("2024-01-02"), card), (3, 2, day("2024-01-02"), []), (5, 4, day("2024-01-01"), card), (6, 4, day("2024-01-02"), None)],
        "report_id long, match_id long, fetched_at date, bookings array<struct<minute:int,team_id:long,player:string,card:string>>",
    )
    got = match_details.referee_records(matches, reports_).orderBy("referee").collect()
    assert [tuple(r) for r in got] == [("Ann", 2, 0.5, 2, 0.5), ("Cy", 1, 0.0, 0, None)]


VALUATIONS = "player_id long, date date, market_value_in_eur long, current_club_id long"


def test_club_spells(spark):
    rows = [(1, "2020-01-01", 5, 10), (1, "2020-01-01", 5, 10), (1, "2020-01-01", None, 99), (1, "2021-01-01", None, 10), (1, "2022-01-01", 7, 20), (1, "2022-06-01", 1, None), (1, "2023-01-01", 8, 10)]
    table = spark.createDataFrame([(p, day(d), v, c) for p, d, v, c in rows], VALUATIONS)
    assert [tuple(r) for r in squads.club_spells(table).orderBy("spell_no").collect()] == [
        (1, 1, 10, day("2020-01-01"), day("2022-01-01"), day("2021-01-01"), 5, None),
        (1, 2, 20, day("2022-01-01"), day("2023-01-01"), day("2022-01-01"), 7, 7),
        (1, 3, 10, day("2023-01-01"), None, day("2023-01-01"), 8, 8),
    ]


def test_squads_as_known_before_the_match(spark):
    rows = [(1, "2023-01-01", 5, 10), (1, "2023-03-01", 7, 20), (2, "2023-01-01", None, 10), (3, "2023-02-01", 4, 10), (3, "2023-02-02", 4, 777)]
    valuations = spark.createDataFrame([(p, day(d), v, c) for p, d, v, c in rows] * 2, VALUATIONS)
    clubs = spark.createDataFrame([(10, "Ash FC", "L"), (20, "AFC Elm", "L"), (777, "None", None)], "club_id long, name string, domestic_competition_id string")
    days = ["2023-01-01", "2023-01-02", "2023-03-01", "2023-03-02", "2024-01-01", "2024-01-02", "2024-02-02"]
    matches = spark.createDataFrame([(i, "L", d, "ash", "elm") for i, d in enumerate(days)] + [(99, "L", None, "ash", "elm")], "match_id long, competition string, at string, home_team string, away_team string")
    got = squads.squads_on_match_day(matches.withColumn("match_date", F.to_timestamp("at")), valuations, clubs).collect()
    home, away = ([(r.squad_size, r.squad_value) for r in sorted(got, key=lambda r: r.match_id) if r.side == s] for s in ("home", "away"))
    assert home == [(0, None), (2, 5), (3, 9), (2, 4), (2, 4), (1, 4), (0, None)]
    assert away == [(0, None), (0, None), (0, None), (1, 7), (1, 7), (1, 7), (1, 7)]


def test_similar_names(spark):
    rows = [("L", "alder town", "api"), ("L", "alder", "values"), ("L", "zzz", "values"), ("M", "alder", "api"), ("L", "alder town", "values")]
    got = reports.similar_names(spark.createDataFrame(rows, "competition string, canonical_name string, source_system string")).orderBy("canonical_name").collect()
    assert [tuple(r) for r in got] == [("L", "alder", "alder town", 0.5), ("L", "zzz", None, 0.0)]
