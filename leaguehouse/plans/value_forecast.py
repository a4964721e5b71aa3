"""Next season's market value of each player, learned from how values moved before.

A linear model of the logarithm of a player's value in one season on what was known in the
season before it: the value, its change, age and position. It is fitted on all players of
all earlier pairs of seasons, and its errors are centred on their median. Where there is no
earlier pair, a player keeps the last value, or gets the median if it is unknown.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.plans import bronze
from leaguehouse.session import configure, discard, store, work_dir
from leaguehouse.sources.inputs import Inputs

POSITIONS = ["Goalkeeper", "Defender", "Midfield", "Attack"]
FEATURES = ["known", "level", "changed", "change", "aged", "age", "age_squared", *(p.lower() for p in POSITIONS)]


def player_seasons(latest: DataFrame, players: DataFrame) -> DataFrame:
    """One row per player and season with the features known at its end and, as
    ``next_log``, the logarithm of the next season's value (null if there is none)."""
    season = F.col("season").cast("int")
    value = F.when(F.col("market_value_in_eur") > 0, F.log(F.col("market_value_in_eur").cast("double")))
    register = players.groupBy("player_id").agg(F.min("date_of_birth").alias("date_of_birth"), F.min("position").alias("position"))
    rows = bronze.player_ages(latest, register).join(register.select("player_id", "position"), "player_id", "left").select("player_id", season.alias("season"), value.alias("log_value"), "age", "position")
    near = {step: rows.select("player_id", (F.col("season") - step).alias("season"), F.col("log_value").alias(name)) for step, name in ((1, "next_log"), (-1, "last_log"))}
    joined = rows.join(near[1], ["player_id", "season"], "left").join(near[-1], ["player_id", "season"], "left")
    middle = 14.0  # near the logarithm of a usual value, so that an unknown one is not far off
    age = (F.col("age") - 25) / 10.0
    features = {
        "known": F.col("log_value").isNotNull().cast("double"), "level": F.coalesce(F.col("log_value") - middle, F.lit(0.0)),
        "changed": (F.col("log_value") - F.col("last_log")).isNotNull().cast("double"), "change": F.coalesce(F.col("log_value") - F.col("last_log"), F.lit(0.0)),
        "aged": F.col("age").isNotNull().cast("double"), "age": F.coalesce(age, F.lit(0.0)), "age_squared": F.coalesce(age * age, F.lit(0.0)),
        **{p.lower(): F.coalesce((F.col("position") == p).cast("double"), F.lit(0.0)) for p in POSITIONS},
    }
    return joined.select("player_id", "season", "log_value", "next_log", *(c.alias(name) for name, c in features.items()))


def forecast_values(latest: DataFrame, players: DataFrame, model_dir: str) -> DataFrame:
    """Forecasts for the newest season T of ``latest`` for every player with a row in T - 1.

    Nothing dated in T is learned from. ``model_dir`` gets the model, the seasons it learned
    from, and a report: the mean absolute error of the logarithm in T beside that of
    forecasting the median value of T - 1 for everybody.
    """
    spark = latest.sparkSession
    rows = store(player_seasons(latest, players), "player-seasons")
    newest = rows.agg(F.max("season")).first()[0]
    empty = spark.createDataFrame([], "player_id long, season string, predicted_value double")
    if newest is None:
        return empty
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)
    learned = assembled.where((F.col("season") < newest - 1) & F.col("next_log").isNotNull())
    asked = assembled.where(F.col("season") == newest - 1)
    median = asked.agg(F.percentile("log_value", F.lit(0.5))).first()[0]
    median = 0.0 if median is None else median
    if learned.isEmpty():
        forecast = asked.withColumn("log_forecast", F.coalesce("log_value", F.lit(median)))
    else:
        model = LinearRegression(labelCol="next_log", predictionCol="log_forecast", solver="normal", regParam=1e-6).fit(learned)
        centre = model.transform(learned).agg(F.percentile(F.col("next_log") - F.col("log_forecast"), F.lit(0.5))).first()[0]
        model.write().save(f"{model_dir}/model")
        learned.select((F.col("season") + 1).cast("string").alias("season")).distinct().withColumn("centre", F.lit(centre)).write.parquet(f"{model_dir}/training_seasons")
        forecast = model.transform(asked).withColumn("log_forecast", F.col("log_forecast") + centre)
    forecast = store(forecast.select("player_id", "next_log", "log_forecast"), "value-forecast")
    forecast.where("next_log is not null").agg(
        F.count("*").alias("players"), F.avg(F.abs(F.col("log_forecast") - F.col("next_log"))).alias("error"), F.avg(F.abs(F.lit(median) - F.col("next_log"))).alias("median_error")
    ).write.parquet(f"{model_dir}/report")
    discard(rows)
    return forecast.select("player_id", F.lit(str(newest)).alias("season"), F.exp("log_forecast").alias("predicted_value"))


def forecast_player_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast market value of each player for the newest season."""
    configure(spark)
    inputs = Inputs(spark, source_dir)
    latest = bronze.latest_valuations(inputs.player_valuations, inputs.club_register)
    return forecast_values(latest, inputs.players, work_dir(spark, "value-model"))
