"""Reports on what a match payload says beyond the final score, and on match slugs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leaguehouse.plans import silver
from leaguehouse.plans.layers import Layers

_SLUG = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}_[A-Z]{3}_[A-Z]{3}\z"
_HALF_TIME = "struct<score:struct<halfTime:struct<home:string, away:string>>>"
_REFEREES = "struct<referees:array<struct<name:string, type:string>>>"


def slug_problems(matches: DataFrame) -> DataFrame:
    """One row per match and problem of its slug: null, malformed, or duplicate
    within its competition."""
    slug = F.col("match_slug")
    same = F.count("match_slug").over(Window.partitionBy("competition", "match_slug"))
    problems = F.array_compact(F.array(
        F.when(slug.isNull(), "null"), F.when(~slug.rlike(_SLUG), "malformed"), F.when(same > 1, "duplicate")
    ))
    return matches.select("match_id", problems.alias("problems"), "competition", "match_slug").select(
        "match_id", F.explode("problems").alias("problem"), "competition", "match_slug"
    )


def check_match_slugs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conformed matches whose slug cannot serve as a readable key."""
    return slug_problems(Layers(spark, source_dir).silver_matches)


def comebacks(matches: DataFrame) -> DataFrame:
    """How often the half-time leader did not win, per competition season.

    ``matches`` also has half_home and half_away, the half-time goals. Matches
    with an unknown score at either time are left out of all counts.
    """
    known = F.col("half_home").isNotNull() & F.col("half_away").isNotNull() & F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    lead = F.when(known, F.signum(F.col("half_home") - F.col("half_away")))
    end = F.signum(F.col("home_goals") - F.col("away_goals"))
    drew, lost = (lead != 0) & (end == 0), (lead != 0) & (end == -lead)
    counted = matches.groupBy("competition", "season_id").agg(
        F.count(lead).alias("matches"), F.count_if(lead != 0).alias("led"), F.count_if(drew).alias("leader_drew"), F.count_if(lost).alias("leader_lost"),
        F.sort_array(F.collect_list(F.when(drew | lost, F.col("match_id")))).alias("match_ids"),
    )
    share = F.try_divide(F.col("leader_drew") + F.col("leader_lost"), F.col("led"))
    return counted.select("competition", "season_id", "matches", "led", "leader_drew", "leader_lost", share.alias("comeback_share"), "match_ids")


def _goals(text: Column) -> Column:
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("int"))


def half_time_comebacks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches whose half-time leader did not win, per competition season."""
    half = F.from_json("payload", _HALF_TIME)["score"]["halfTime"]
    return comebacks(silver.conform_matches(
        Layers(spark, source_dir).raw_matches, None, half_home=_goals(half["home"]), half_away=_goals(half["away"])
    ))


def referee_records(matches: DataFrame, reports: DataFrame) -> DataFrame:
    """Matches, home wins and matches without a card per referee.

    ``matches`` also has referees, the match's officials. Its newest report tells
    the cards; they are unknown without one, or if it did not record them.
    """
    cards = reports.groupBy("match_id").agg(F.max(F.struct(
        "fetched_at", "report_id", F.when(F.col("bookings").isNotNull(), F.size("bookings")).alias("cards")
    )).alias("newest")).select("match_id", "newest.cards")
    names = F.array_distinct(F.transform(F.filter("referees", lambda r: (r["type"] == "REFEREE") & r["name"].isNotNull()), lambda r: r["name"]))
    known = F.count("cards")
    return matches.select("match_id", "result", F.explode(names).alias("referee")).join(cards, "match_id", "left").groupBy("referee").agg(
        F.count("*").alias("matches"), (F.count_if(F.col("result") == "H") / F.count("*")).alias("home_win_share"),
        known.alias("card_known"), F.try_divide(F.count_if(F.col("cards") == 0), known).alias("card_free_share"),
    )


def referee_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Matches, home win share and share of matches without a card per referee."""
    layers = Layers(spark, source_dir)
    matches = silver.conform_matches(layers.raw_matches, None, referees=F.from_json("payload", _REFEREES)["referees"])
    return referee_records(matches, layers.inputs.match_reports)


_TEAM_IDS = "struct<homeTeam:struct<id:string>, awayTeam:struct<id:string>>"
_CARDS = {"yellow": "YELLOW", "second_yellow": "YELLOW_RED", "red": "RED"}


def discipline_of(matches: DataFrame, reports: DataFrame) -> DataFrame:
    """Cards shown to each team per competition season.

    ``matches`` also has home_id and away_id, the teams' ids in the feed, by which bookings
    name them. Only a match's newest report counts; where it recorded no cards, or there is
    none, the match is left out of card_known and the sums.
    """
    newest = reports.groupBy("match_id").agg(F.max_by("bookings", F.struct("fetched_at", "report_id")).alias("bookings"))
    sides = matches.select("match_id", "competition", "season_id", F.explode(F.array(*(
        F.struct(F.col(f"{side}_team").alias("team"), F.col(f"{side}_id").alias("team_id")) for side in ("home", "away")
    ))).alias("side")).select("match_id", "competition", "season_id", "side.*").join(newest, "match_id", "left")

    def shown(card: str) -> Column:
        return F.sum(F.size(F.filter("bookings", lambda b: (b["team_id"] == F.col("team_id")) & (b["card"] == card))))

    counted = sides.groupBy("competition", "season_id", "team").agg(
        F.count_distinct(F.when(F.col("bookings").isNotNull(), F.col("match_id"))).alias("card_known"),
        *(F.coalesce(shown(card), F.lit(0)).alias(name) for name, card in _CARDS.items()),
    )
    total = F.col("yellow") + F.col("second_yellow") + F.col("red")
    return counted.withColumn("cards_per_match", F.try_divide(total, F.col("card_known")))


def team_discipline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards shown to each team per competition season, from the newest match reports."""
    layers = Layers(spark, source_dir)
    ids = F.from_json("payload", _TEAM_IDS)
    matches = silver.conform_matches(layers.raw_matches, None, home_id=ids["homeTeam"]["id"].try_cast("bigint"), away_id=ids["awayTeam"]["id"].try_cast("bigint"))
    return discipline_of(matches, layers.inputs.match_reports)
