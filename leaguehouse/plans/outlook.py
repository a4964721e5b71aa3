"""How a running season may end, from the fixtures still to be played."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.plans import gold
from leaguehouse.plans.layers import Layers
from leaguehouse.session import store

#: Seasons played out per league: enough that a share is off by 0.02 with a chance of
#: 2 * exp(-2 * SEASONS * 0.02**2), less than one in four million.
SEASONS = 20_000
#: Seasons that one task plays at once.
BLOCK = 2_500
#: Fixtures drawn at once.
_DRAWN = 1_024


def _played_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each team of a league ends first, alone or level, in one block of seasons."""
    for batch in batches:
        for league in batch.to_pylist():
            draws = np.random.default_rng(zlib.crc32(f"{league['competition']}/{league['block']}".encode()))
            points = np.tile(np.array(league["points"], np.int64), (BLOCK, 1))
            number = {team: i for i, team in enumerate(league["teams"])}
            fixtures = sorted((number[f["home"]], number[f["away"]]) for f in league["fixtures"] or [])
            for start in range(0, len(fixtures), _DRAWN):
                home, away = (np.eye(len(number), dtype=np.float32)[list(side)] for side in zip(*fixtures[start : start + _DRAWN], strict=True))
                luck = draws.random((BLOCK, len(home)))
                won, lost = luck < league["home_win"], luck >= league["home_win"] + league["draw"]
                level = ~won & ~lost
                points += ((3 * won + level).astype(np.float32) @ home + (3 * lost + level).astype(np.float32) @ away).astype(np.int64)
            firsts = (points == points.max(axis=1, keepdims=True)).sum(axis=0)
            yield pa.RecordBatch.from_arrays(
                [pa.array([league["competition"]] * len(number), pa.string()), pa.array(league["teams"], pa.string()), pa.array(firsts)],
                names=["competition", "team", "firsts"],
            )


def outlook_of(matches: DataFrame) -> DataFrame:
    """Points so far, open fixtures, expected points and chance of finishing first for
    each team of each competition's latest season.

    Every ordered pair of teams that has not met yet is an open fixture. It ends as home
    win, draw or away win as often as the competition's matches did in all seasons. Expected
    points are exact. The chance of finishing first depends on all fixtures at once and
    comes from ``SEASONS`` seasons played out with fixed seeds.
    """
    newest = Window.partitionBy("competition")
    start = F.col("season_id").cast("int")
    latest = matches.groupBy("competition", "season_id").agg(F.count("*").alias("n")).withColumn("last", F.max(start).over(newest))
    latest = latest.where(start == F.col("last")).select("competition", "season_id")
    results = matches.groupBy("competition").agg(
        (F.count_if(F.col("result") == "H") / F.count("*")).alias("home_win"), (F.count_if(F.col("result") == "D") / F.count("*")).alias("draw"),
        (F.count_if(F.col("result") == "A") / F.count("*")).alias("away_win"),
    )
    current = matches.join(latest, ["competition", "season_id"])
    table = store(gold.standings(gold.team_sides(current), ["competition", "season_id", "team"]).select("competition", "season_id", "team", "points"), "current-points")
    pairs = table.select("competition", F.col("team").alias("home")).join(table.select("competition", F.col("team").alias("away")), "competition").where("home <> away")
    met = current.select("competition", F.col("home_team").alias("home"), F.col("away_team").alias("away"))
    fixtures = store(pairs.join(met, ["competition", "home", "away"], "left_anti"), "open-fixtures")

    # A league's table and fixtures are one small row, repeated for each block of seasons.
    of_league = F.sort_array(F.collect_list(F.struct("team", "points")))
    leagues = table.groupBy("competition").agg(of_league.alias("table")).join(
        fixtures.groupBy("competition").agg(F.collect_list(F.struct("home", "away")).alias("fixtures")), "competition", "left"
    ).join(results, "competition").select(
        "competition", F.col("table.team").alias("teams"), F.col("table.points").alias("points"), "fixtures", "home_win", "draw",
        F.explode(F.sequence(F.lit(1), F.lit(SEASONS // BLOCK))).alias("block"),
    )
    tasks = int(matches.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    firsts = leagues.repartition(tasks, "competition", "block").mapInArrow(_played_out, "competition string, team string, firsts long")
    firsts = firsts.groupBy("competition", "team").agg((F.sum("firsts") / SEASONS).alias("p_first"))

    sides = fixtures.select("competition", F.explode(F.array(
        F.struct(F.col("home").alias("team"), F.lit(1).alias("at_home")), F.struct(F.col("away").alias("team"), F.lit(0).alias("at_home"))
    )).alias("side")).groupBy("competition", "side.team").agg(F.count("*").alias("fixtures"), F.sum("side.at_home").alias("at_home"))
    open_fixtures, at_home = F.coalesce("fixtures", F.lit(0)), F.coalesce("at_home", F.lit(0))
    expected = F.col("points") + at_home * (3 * F.col("home_win") + F.col("draw")) + (open_fixtures - at_home) * (3 * F.col("away_win") + F.col("draw"))
    return table.join(results, "competition").join(sides, ["competition", "team"], "left").join(firsts, ["competition", "team"]).select(
        "competition", "season_id", "team", "points", open_fixtures.cast("int").alias("open_fixtures"), expected.alias("expected_points"), "p_first"
    )


def season_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected final points and chance of finishing first in each competition's latest season."""
    return outlook_of(store(Layers(spark, source_dir).silver_matches, "outlook-matches"))
