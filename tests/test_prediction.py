import pytest
from pyspark.sql import functions as F

from leaguehouse.plans.prediction import fit_and_score

VALUES = "competition string, canonical_name string, season_id string, market_value_eur long, squad_size int, avg_player_age double"


def matches(spark, *leagues):
    """Made-up seasons in which the first-named team always wins."""
    rows = [(100 * n + 10 * s + i, league, str(season), "ash", "elm", "H") for n, (league, seasons) in enumerate(leagues) for s, season in enumerate(seasons) for i in range(4)]
    return spark.createDataFrame(rows, "match_id long, competition string, season_id string, home_team string, away_team string, result string")


def test_a_new_competition_gets_the_shares_of_the_others(spark):
    found = fit_and_score(matches(spark, ("L", [2020, 2021, 2022]), ("N", [2022])), spark.createDataFrame([], VALUES)).collect()
    assert {r.competition for r in found} == {"L", "N"} and all(r.p_home > 0.9 for r in found)
    assert all(r.p_home + r.p_draw + r.p_away == pytest.approx(1) for r in found)


def test_first_seasons_alone_give_equal_shares(spark):
    found = fit_and_score(matches(spark, ("N", [2022])), spark.createDataFrame([], VALUES)).collect()
    assert [(r.p_home, r.p_draw, r.p_away) for r in found] == [(1 / 3, 1 / 3, 1 / 3)] * 4


def test_the_matches_are_computed_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def count(result):
        seen.add(1)
        return result

    found = matches(spark, ("L", [2020, 2021, 2022])).withColumn("result", F.udf(count, "string").asNondeterministic()("result"))
    assert len(fit_and_score(found, spark.createDataFrame([], VALUES)).collect()) == 4
    assert seen.value == 12
