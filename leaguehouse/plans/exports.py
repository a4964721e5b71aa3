"""The valuation export with the names that its registers give players and clubs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguehouse.session import configure, store
from leaguehouse.sources.inputs import Inputs


def _names(register: DataFrame, key: str, name: str) -> DataFrame:
    """One name per key; should a register repeat a key, the smallest name, so no valuation is repeated.

    Stored, because Spark splits the valuations of a very frequent club among tasks only
    if no aggregate lies between the join and the shuffle of its other side.
    """
    return store(register.where(F.col(key).isNotNull()).groupBy(key).agg(F.min("name").alias(name)), "register-names")


def named_valuations(inputs: Inputs) -> DataFrame:
    """Every valuation with the names of its player and club, NULL where the id is NULL or unknown.

    With ``Inputs(..., fmt="csv")`` the three tables come from CSV exports.
    """
    configure(inputs.spark)
    players = _names(inputs.players, "player_id", "player_name")
    clubs = _names(inputs.club_register, "club_id", "club_name").withColumnRenamed("club_id", "current_club_id")
    valuations = inputs.player_valuations.select("player_id", "date", "market_value_in_eur", "current_club_id")
    return valuations.join(players, "player_id", "left").join(clubs, "current_club_id", "left").select(
        *valuations.columns, "player_name", "club_name"
    )
