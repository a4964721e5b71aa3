import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from leaguehouse.plans import compaction, silver
from leaguehouse.plans.match_details import discipline_of
from leaguehouse.plans.recovery import complete_squad_values
from leaguehouse.plans.value_forecast import forecast_values

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_cards_of_the_newest_report(spark):
    matches = spark.createDataFrame([(1, "ash", "elm", 5, 6), (2, "elm", "ash", 6, 5), (3, "ash", "oak", 5, None), (4, "ash", "elm", 5, 6)], "match_id long, home_team string, away_team string, home_id long, away_id long")
    matches = matches.withColumns({"competition": F.lit("L"), "season_id": F.lit("2023")})
    cards = [(1, 5, "x", "YELLOW"), (1, 5, "x", "YELLOW"), (None, 6, None, "RED"), (2, None, "y", "RED"), (2, 9, "y", "RED"), (3, 5, "z", "yellow"), (9, 5, "z", "YELLOW_RED")]
    reports = spark.createDataFrame(
        [(1, 1, START, []), (2, 1, START + dt.timedelta(days=1), cards), (9, 2, START, cards), (8, 2, START, []), (3, 2, START + dt.timedelta(days=1), None), (4, 3, START, cards[:1])],
        "report_id long, match_id long, fetched_at timestamp, bookings array<struct<minute:int,team_id:long,player:string,card:string>>",
    )
    got = discipline_of(matches, reports).orderBy("team").collect()
    assert [tuple(r)[2:] for r in got] == [("ash", 2, 3, 1, 0, 2.0), ("elm", 1, 0, 0, 1, 1.0), ("oak", 1, 0, 0, 0, 0.0)]


def test_gaps_take_the_likeliest_spelling(spark):
    fact = spark.createDataFrame([("L", "2023", "ash", 50, None, None, None), ("L", "2024", "ash", 51, 7, 1, 20.0), ("L", "2023", "elm", 40, None, None, None), ("M", "2023", "ash", 30, None, None, None)],
                                 "competition string, season_id string, team string, total_points int, market_value_eur long, squad_size int, avg_player_age double")
    values = spark.createDataFrame([("L", n, s, v, 10, None) for n, s, v in (("ash b", "2023", 5), ("ash a", "2023", 6), ("ash z", "2023", 9), ("ash a", "2024", 8))],
                                   "competition string, canonical_name string, season_id string, market_value_eur long, squad_size int, avg_player_age double")
    aliases = spark.createDataFrame([("L", "ash b", "ash", 0.5), ("L", "ash a", "ash", 0.5), ("L", "ash z", "ash", 0.4), ("L", "other", "elm", 0.9), ("M", "x", None, 0.0)],
                                    "competition string, canonical_name string, suggested_name string, similarity double")
    got = complete_squad_values(fact, values, aliases).orderBy("competition", "season_id", "team").collect()
    assert [tuple(r)[2:] for r in got] == [
        ("ash", 50, 6, 10, None, "ash a", 0.5), ("elm", 40, None, None, None, None, None), ("ash", 51, 7, 1, 20.0, None, None), ("ash", 30, None, None, None, None, None),
    ]


LOG = "response_id long, position int, run_id string, competition string, season string, ingested_at timestamp, payload string"


def test_compacted_log_builds_the_same_matches(spark, tmp_path):
    def text(goals, turned=False, **more):
        items = [("id", 1), ("utcDate", "2023-09-01T12:00:00Z"), ("homeTeam", {"name": "Ash", "tla": "ASH"}), ("awayTeam", {"tla": "ELM", "name": "Elm"}), ("score", {"fullTime": {"home": goals, "away": 0}}), *more.items()]
        return json.dumps(dict(reversed(items) if turned else items), indent=2 if turned else None)

    versions = [text(1), text(1, True), text(2), text(1), text(1, True), text(1, x=None), text(1), text(3), '"no match"', "{}", "{}", text(3)]
    order = list(range(len(versions)))
    random.Random(1).shuffle(order)
    rows = [(i, 0, "r", "L", "2023" if i < 11 else "2022", START + dt.timedelta(days=i), versions[i]) for i in order]
    log = spark.createDataFrame(rows, LOG)
    root = f"file://{tmp_path}"
    kept = sorted((r.response_id, r.match_id, r.copies, (r.last_seen - r.first_seen).days) for r in compaction.compact_log(root, log).collect())
    assert kept == [(0, 1, 2, 1), (2, 1, 1, 0), (3, 1, 2, 1), (5, 1, 1, 0), (6, 1, 1, 0), (7, 1, 1, 0), (8, None, 1, 0), (9, None, 1, 0), (10, None, 1, 0), (11, 1, 1, 0)]
    compacted = compaction.compacted_log(spark, root)
    assert compacted.count() == len(kept) and compacted.where("response_id = 3").first().payload == versions[3]
    assert silver.conform_matches(compacted, None).collect() == silver.conform_matches(log, None).collect() != []


def test_a_log_that_would_change_matches_is_not_replaced(spark, tmp_path, monkeypatch):
    payload = '{"id": %d, "homeTeam": {"name": "Ash"}, "awayTeam": {"name": "Elm"}, "score": {"fullTime": {"home": 1}}}'
    log = spark.createDataFrame([(i, 0, "r", "L", "2023", START, payload % i) for i in range(3)], LOG)
    whole = compaction.distinct_versions
    monkeypatch.setattr(compaction, "distinct_versions", lambda log: whole(log).where("match_id <> 2"))
    with pytest.raises(RuntimeError, match="stays as it is"):
        compaction.compact_log(f"file://{tmp_path}", log)
    assert compaction.compacted_log(spark, f"file://{tmp_path}") is None


def seasons(spark, value_of, years=range(2019, 2024), n=300):
    rows = [(p, str(y), dt.date(y, 9, 1), 1, "L", value_of(p, y)) for p in range(n) for y in years]
    players = [(p, "1995-01-01" if p % 3 else None, ["Attack", None][p % 2]) for p in range(n)]
    latest = spark.createDataFrame(rows, "player_id long, season string, date date, club_id long, competition string, market_value_in_eur long")
    return latest, spark.createDataFrame(players, "player_id long, date_of_birth string, position string")


def test_steady_values_are_forecast_closely(spark, tmp_path):
    latest, players = seasons(spark, lambda p, y: None if p == 7 else 10_000 * (1 + p) ** 2, range(2021, 2024))
    found = {r.player_id: r for r in forecast_values(latest, players, f"file://{tmp_path}/a").collect()}
    assert len(found) == 300 and all(r.season == "2023" and r.predicted_value > 0 for r in found.values())
    assert sum(abs(math.log(r.predicted_value / (10_000 * (1 + p) ** 2))) for p, r in found.items() if p != 7) / 299 < 0.1
    report = spark.read.parquet(f"file://{tmp_path}/a/report").first()
    assert report.players == 299 and report.error < 0.1 < report.median_error
    assert [r.season for r in spark.read.parquet(f"file://{tmp_path}/a/training_seasons").collect()] == ["2022"]


def test_the_forecast_season_is_not_learned_from(spark, tmp_path):
    draws = random.Random(2)
    values = {(p, y): int(math.exp(draws.gauss(14, 1))) for p in range(300) for y in range(2019, 2024)}
    latest, players = seasons(spark, lambda p, y: values[p, y])
    first = {r.player_id: r.predicted_value for r in forecast_values(latest, players, f"file://{tmp_path}/a").collect()}
    report = spark.read.parquet(f"file://{tmp_path}/a/report").first()
    assert report.error <= 1.05 * report.median_error  # values without any pattern
    changed = latest.withColumn("market_value_in_eur", F.when(F.col("season") == "2023", 1).otherwise(F.col("market_value_in_eur")).cast("long"))
    again = {r.player_id: r.predicted_value for r in forecast_values(changed.repartition(5), players, f"file://{tmp_path}/b").collect()}
    assert again == pytest.approx(first, rel=1e-6)


def test_forecast_without_history(spark, tmp_path):
    latest, players = seasons(spark, lambda p, y: None if p == 0 else 1000 * p, [2022, 2023], 4)
    found = sorted((r.player_id, round(r.predicted_value)) for r in forecast_values(latest, players, f"file://{tmp_path}/a").collect())
    assert found == [(0, 2000), (1, 1000), (2, 2000), (3, 3000)]
    assert forecast_values(latest.limit(0), players, f"file://{tmp_path}/b").count() == 0
