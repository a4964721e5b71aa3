"""Players' club careers and squad values on any day, from the valuation export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.functions.names import normalize_name
from leaguehouse.plans.layers import Layers
from leaguehouse.session import configure
from leaguehouse.sources.inputs import Inputs

#: Days after which a valuation no longer says where a player is.
STANDING_DAYS = 365


def _deciding(valuations: DataFrame) -> DataFrame:
    """One valuation per player and date: the larger value, then the larger club id."""
    best = F.max(F.struct(F.col("market_value_in_eur").alias("value"), F.col("current_club_id").alias("club_id")))
    return valuations.groupBy("player_id", "date").agg(best.alias("best")).select("player_id", "date", "best.*")


def club_spells(valuations: DataFrame) -> DataFrame:
    """Runs of valuations at one club, numbered per player in date order."""
    by_date = Window.partitionBy("player_id").orderBy("date")
    moved = _deciding(valuations.where("current_club_id is not null")).withColumn(
        "moved", F.coalesce((F.col("club_id") != F.lag("club_id").over(by_date)).cast("int"), F.lit(1))
    )
    spells = moved.withColumn("spell_no", F.sum("moved").over(by_date).cast("int")).groupBy("player_id", "spell_no").agg(
        F.min("club_id").alias("club_id"), F.min(F.struct("date", "value")).alias("first"), F.max(F.struct("date", "value")).alias("last")
    )
    following = F.lead("first.date").over(Window.partitionBy("player_id").orderBy("spell_no"))
    return spells.select(
        "player_id", "spell_no", "club_id", F.col("first.date").alias("from_date"), following.alias("to_date"),
        F.col("last.date").alias("last_seen"), F.col("first.value").alias("first_value"), F.col("last.value").alias("last_value"),
    )


def player_club_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each player's career as spells at clubs."""
    configure(spark)
    return club_spells(Inputs(spark, source_dir).player_valuations)


def squads_on_match_day(matches: DataFrame, valuations: DataFrame, clubs: DataFrame) -> DataFrame:
    """Size and value of both squads as known the day before each match.

    A player stands at a league club from the day after a valuation until the
    next one counts or ``STANDING_DAYS`` have passed. Arrivals and departures are
    summed per team and day, so a running total gives the squad of any day and no
    match is joined with the players.
    """
    league = clubs.where("domestic_competition_id is not null").select(
        F.col("club_id").alias("current_club_id"), F.col("domestic_competition_id").alias("competition"), normalize_name("name").alias("team")
    )
    placed = _deciding(valuations.join(league.select("current_club_id"), "current_club_id", "left_semi"))
    next_date = F.lead("date").over(Window.partitionBy("player_id").orderBy("date"))
    stays = placed.withColumn("until", F.least(next_date, F.date_add("date", STANDING_DAYS))).join(
        league.withColumnRenamed("current_club_id", "club_id"), "club_id"
    )
    priced = F.col("value").isNotNull().cast("long")
    value = F.coalesce("value", F.lit(0))
    changes = stays.select("competition", "team", F.explode(F.array(
        F.struct(F.date_add("date", 1).alias("day"), F.lit(1).alias("players"), priced.alias("priced"), value.alias("value")),
        F.struct(F.date_add("until", 1).alias("day"), F.lit(-1).alias("players"), (-priced).alias("priced"), (-value).alias("value")),
    )).alias("change")).select("competition", "team", "change.*")
    changes = changes.groupBy("competition", "team", "day").agg(*(F.sum(c).alias(c) for c in ("players", "priced", "value")))

    sides = F.explode(F.array(*(F.struct(F.lit(s).alias("side"), F.col(f"{s}_team").alias("team")) for s in ("home", "away"))))
    played = matches.where("match_date is not null").select("match_id", "competition", F.to_date("match_date").alias("day"), sides.alias("s"))
    played = played.select("match_id", "competition", "day", "s.*")
    so_far = Window.partitionBy("competition", "team").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    total = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)) for c in ("players", "priced", "value")}
    return played.unionByName(changes, allowMissingColumns=True).select(
        "match_id", "side", "competition", "team", total["players"].cast("int").alias("squad_size"),
        F.when(total["priced"] > 0, total["value"]).alias("squad_value"),
    ).where("match_id is not null")


def squad_value_on_match_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Market value and size of each team's squad on the day of every match."""
    layers = Layers(spark, source_dir)
    return squads_on_match_day(layers.silver_matches, layers.inputs.player_valuations, layers.inputs.club_register)
