"""Clubs ranked by the players they attract from attractive clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.plans.squads import club_spells
from leaguehouse.session import configure, discard, store
from leaguehouse.sources.inputs import Inputs

#: Share of a club's score that comes from the clubs its players left.
FOLLOWED = 0.85
#: Largest relative error of a score before scores are scaled to sum to 1.
TOLERANCE = 2e-5
#: Steps between two looks at the error.
STEPS = 5


def moves_between(valuations: DataFrame, clubs: DataFrame) -> DataFrame:
    """How many players went from one league club to another: origin, target, moves.

    Spells outside the leagues are left out first, so who leaves them and returns to the
    same club has not moved.
    """
    league = clubs.where("domestic_competition_id is not null").select("club_id")
    before = F.lag("club_id").over(Window.partitionBy("player_id").orderBy("spell_no"))
    spells = club_spells(valuations).join(league, "club_id", "left_semi").withColumn("origin", before)
    return spells.where("origin <> club_id").groupBy("origin", F.col("club_id").alias("target")).agg(F.count("*").alias("moves"))


def attraction(moves: DataFrame) -> DataFrame:
    """The score of every club in ``moves`` (origin, target, moves): club_id, score.

    With weights w(d, c), the share of the players leaving d that went to c, the scores are
    proportional to the solution of y(c) = 1 + FOLLOWED * sum of y(d) * w(d, c); clubs that
    nobody left spread their score evenly, which only scales it. If a guess misses these
    equations by at most e for every club, each of its values is off by at most e relative
    to the solution. The guess is improved until that is below ``TOLERANCE``.
    """
    left = Window.partitionBy("origin")
    links = store(moves.select("origin", F.col("target").alias("club_id"), (F.col("moves") / F.sum("moves").over(left)).alias("share")), "transfer-links")
    clubs = links.select("club_id").union(links.select("origin")).distinct()
    scores = store(clubs.select("club_id", F.lit(1 / (1 - FOLLOWED)).alias("y"), F.lit(1.0).alias("missed")), "club-scores")
    while (scores.agg(F.max("missed")).first()[0] or 0.0) > TOLERANCE:
        better = scores
        for _ in range(STEPS):
            brought = links.join(better.select(F.col("club_id").alias("origin"), "y"), "origin").groupBy("club_id").agg(F.sum(F.col("y") * F.col("share")).alias("brought"))
            y = 1 + FOLLOWED * F.coalesce("brought", F.lit(0.0))
            better = better.join(brought, "club_id", "left").select("club_id", y.alias("y"), F.abs(y - F.col("y")).alias("missed"))
        better = store(better, "club-scores")
        discard(scores)
        scores = better
    total = scores.agg(F.sum("y")).first()[0] or 1.0
    return scores.select("club_id", (F.col("y") / total).alias("score"))


def rank_clubs(valuations: DataFrame, clubs: DataFrame) -> DataFrame:
    """Moves to and from every club with a move, and its score; scores sum to 1."""
    moves = store(moves_between(valuations, clubs), "club-moves")
    counted = moves.select(F.explode(F.array(
        F.struct(F.col("target").alias("club_id"), F.col("moves").alias("moves_in"), F.lit(0).cast("long").alias("moves_out")),
        F.struct(F.col("origin").alias("club_id"), F.lit(0).cast("long").alias("moves_in"), F.col("moves").alias("moves_out")),
    )).alias("side")).groupBy("side.club_id").agg(F.sum("side.moves_in").alias("moves_in"), F.sum("side.moves_out").alias("moves_out"))
    about = clubs.select("club_id", F.col("name").alias("club_name"), F.col("domestic_competition_id").alias("competition"))
    return counted.join(attraction(moves), "club_id").join(about, "club_id").select("club_id", "club_name", "competition", "moves_in", "moves_out", "score")


def club_transfer_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clubs by how strongly they attract players from clubs that are themselves attractive."""
    configure(spark)
    inputs = Inputs(spark, source_dir)
    return rank_clubs(inputs.player_valuations, inputs.club_register)
