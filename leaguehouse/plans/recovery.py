"""Squad values that a team lacks because the player export spells its name differently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.plans.layers import Layers
from leaguehouse.plans.reports import similar_names
from leaguehouse.session import store

_VALUES = ["market_value_eur", "squad_size", "avg_player_age"]


def complete_squad_values(fact: DataFrame, values: DataFrame, aliases: DataFrame) -> DataFrame:
    """The season fact with gaps in the squad value filled from the likeliest other spelling.

    ``aliases`` has, for names that the match feed lacks, its most similar name
    (suggested_name) and their similarity. A gap takes the values of the most similar name
    that has some for the season, ties going to the smallest; a value is never replaced or
    added up. source_name and similarity mark the rows that were filled.
    """
    found = aliases.where("suggested_name is not null").join(values, ["competition", "canonical_name"]).groupBy(
        "competition", "season_id", F.col("suggested_name").alias("team")
    ).agg(F.min(F.struct((-F.col("similarity")).alias("unlike"), "canonical_name", *_VALUES)).alias("found"))
    gap = F.col("market_value_eur").isNull() & F.col("found").isNotNull()
    return fact.join(found, ["competition", "season_id", "team"], "left").select(
        *(c for c in fact.columns if c not in _VALUES), *(F.when(gap, F.col(f"found.{c}")).otherwise(F.col(c)).alias(c) for c in _VALUES),
        F.when(gap, F.col("found.canonical_name")).alias("source_name"), F.when(gap, -F.col("found.unlike")).alias("similarity"),
    )


def recover_squad_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the completed season fact and return the rows that were filled."""
    layers = Layers(spark, source_dir)
    fact = complete_squad_values(layers.fct_team_season, layers.silver_market_values, similar_names(layers.silver_name_xref))
    return store(fact, "completed-season-fact").where("source_name is not null").select(
        "competition", "season_id", "team", "source_name", "similarity", *_VALUES
    )
