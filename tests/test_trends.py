from pyspark.sql import functions as F

from leaguehouse.plans import reports


def test_form_covers_the_last_five_matches_of_a_season(spark):
    results = "HDAHHH"
    rows = [(i, "L1", "2024", f"2024-09-{i:02d} 12:00:00", "Ash", f"Opp{i}", r) for i, r in enumerate(results, 1)]
    rows += [(7, "L1", "2025", "2025-09-01 12:00:00", "Ash", "Opp1", "H"), (8, "L1", "2024", None, "Ash", "Opp9", "H")]
    matches = spark.createDataFrame(rows, "match_id long, competition string, season_id string, at string, home_team string, away_team string, result string")
    matches = matches.withColumns({"match_date": F.to_timestamp("at"), "home_goals": F.lit(1), "away_goals": F.lit(1)})
    got = reports.rolling_form(matches).where("team = 'Ash'").orderBy("match_id").collect()
    assert [(r.form_points, r.form_matches) for r in got] == [(3, 1), (4, 2), (4, 3), (7, 4), (10, 5), (10, 5), (3, 1)]


def test_position_medians_and_their_change(spark):
    latest = spark.createDataFrame(
        [(1, "2022", 10), (2, "2022", 20), (1, "2023", 30), (3, "2023", None), (1, "2025", 5), (4, "2023", 9), (9, "2023", 9)],
        "player_id long, season string, market_value_in_eur long",
    )
    players = spark.createDataFrame([(1, "Attack"), (1, "Attack"), (2, "Attack"), (3, "Attack"), (4, None)], "player_id long, position string")
    got = reports.position_trend(latest, players).orderBy("season").collect()
    assert [tuple(r) for r in got] == [("Attack", "2022", 2, 15.0, None), ("Attack", "2023", 1, 30.0, 15.0), ("Attack", "2025", 1, 5.0, None)]
