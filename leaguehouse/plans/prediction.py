"""Match-result probabilities from squad values and ages (Spark ML).

A multinomial logistic regression is trained, distributed, on every match
of the seasons before each competition's latest, and scores the latest
season. Features: the home-minus-away gaps of log squad value, squad size and
mean age (0 plus a flag when a side is unknown). Predictions are blended
with the competition's training result shares by a weight chosen on the
last training season. The fitted model is stored with the list of seasons
it was trained on and the blend weight.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguehouse.plans.layers import Layers
from leaguehouse.session import discard, store, work_dir

LABELS = ["H", "D", "A"]


def _side(values: DataFrame, prefix: str, team_col: str) -> DataFrame:
    return values.select(
        "competition", F.col("canonical_name").alias(team_col), "season_id",
        F.col("market_value_eur").alias(f"{prefix}_value"),
        F.col("squad_size").alias(f"{prefix}_size"),
        F.col("avg_player_age").cast("double").alias(f"{prefix}_age"),
    )


def match_features(matches: DataFrame, values: DataFrame) -> tuple[DataFrame, list[str]]:
    """Matches with their feature columns, and the feature names: the gap of
    log squad values, of squad sizes and of mean ages between home and away
    (0 when either side is unknown), and a flag per gap for known sides."""
    m = matches.join(_side(values, "home", "home_team"), ["competition", "home_team", "season_id"], "left").join(
        _side(values, "away", "away_team"), ["competition", "away_team", "season_id"], "left"
    )
    gaps = {
        "log_value_gap": F.log1p(F.col("home_value").cast("double")) - F.log1p(F.col("away_value").cast("double")),
        "size_gap": (F.col("home_size") - F.col("away_size")).cast("double"),
        "age_gap": F.col("home_age") - F.col("away_age"),
    }
    out = m
    cols = []
    for name, gap in gaps.items():
        out = out.withColumns({name: F.coalesce(gap, F.lit(0.0)), f"{name}_known": gap.isNotNull().cast("double")})
        cols += [name, f"{name}_known"]
    return out, cols


def _split(matches: DataFrame) -> DataFrame:
    """Flag training matches (seasons before the competition's latest) and,
    among them, the validation season (the last training season)."""
    year = F.col("season_id").cast("int")
    latest = matches.groupBy("competition").agg(F.max(year).alias("_latest"))
    last_train = matches.join(latest, "competition").where(year < F.col("_latest")).groupBy("competition").agg(
        F.max(year).alias("_last_train"))
    return (
        matches.join(latest, "competition").join(last_train, "competition", "left")
        .withColumn("is_training", year < F.col("_latest"))
        .withColumn("is_validation", year == F.col("_last_train"))
    )


def _shares(train: DataFrame) -> DataFrame:
    """Result shares of each competition's training matches."""
    n = F.count(F.lit(1))
    return train.groupBy("competition").agg(*[(F.count_if(F.col("result") == r) / n).alias(f"share_{r}")
                                              for r in LABELS])


def _with_shares(matches: DataFrame, train: DataFrame) -> DataFrame:
    """Attach the result shares of each match's competition; one without training
    matches gets those of all of them."""
    overall = train.agg(*((F.count_if(F.col("result") == r) / F.count("*")).alias(f"share_{r}") for r in LABELS)).first()
    return matches.join(_shares(train), "competition", "left").na.fill(overall.asDict())


def _fit(data: DataFrame, reg_param: float) -> LogisticRegressionModel:
    lr = LogisticRegression(family="multinomial", regParam=reg_param, elasticNetParam=0.0, maxIter=25,
                            tol=1e-6, standardization=True)
    return lr.fit(data)


def _probabilities() -> list[Column]:
    """The model's probability of each result; 0 for one it never saw."""
    p = vector_to_array("probability")
    return [F.coalesce(F.get(p, F.lit(i)), F.lit(0.0)) for i in range(len(LABELS))]


def _blend(scored: DataFrame, weight: float) -> DataFrame:
    """(1 - weight) * model probability + weight * competition base rate."""
    p = _probabilities()
    w = F.lit(float(weight))
    return scored.withColumns({
        "p_home": (1 - w) * p[0] + w * F.col("share_H"),
        "p_draw": (1 - w) * p[1] + w * F.col("share_D"),
        "p_away": (1 - w) * p[2] + w * F.col("share_A"),
    })


def _log_loss(weight: float) -> Column:
    """Mean log loss of the blend with ``weight`` over scored rows."""
    p = _probabilities()
    w = F.lit(float(weight))
    picked = F.when(F.col("result") == "H", (1 - w) * p[0] + w * F.col("share_H")) \
        .when(F.col("result") == "D", (1 - w) * p[1] + w * F.col("share_D")) \
        .otherwise((1 - w) * p[2] + w * F.col("share_A"))
    return F.avg(-F.log(F.greatest(picked, F.lit(1e-15))))


def fit_and_score(matches: DataFrame, values: DataFrame, model_dir: str | None = None,
                  reg_param: float = 1e-2, weights: tuple[float, ...] = (0.0, 0.25, 0.5, 0.75, 1.0),
                  margin: float = 0.01) -> DataFrame:
    """Train on earlier seasons, predict each competition's latest season.

    The model's probabilities are blended with the competition's training
    result shares; the blend weight is the one with the lowest log loss on
    the last training season when the model is fitted without it, and the
    model gets weight only when it beats the base rates there by ``margin``
    (relative), so it is trusted only as far as it helps out of sample.
    """
    matches = store(matches, "matches-to-split")
    label = F.when(F.col("result") == "H", 0.0).when(F.col("result") == "D", 1.0).otherwise(2.0)
    feats, cols = match_features(_split(matches), values)
    # Every fit and every look at its result reads the features again.
    feats = store(feats, "match-features")
    discard(matches)
    assembled = VectorAssembler(inputCols=cols, outputCol="features").transform(feats.withColumn("label", label))
    known = F.col("result").isin(LABELS)
    train = assembled.where(F.col("is_training") & known)

    fit_part = train.where(~F.col("is_validation"))
    weight = 1.0
    if fit_part.limit(1).count():
        early = _fit(fit_part, reg_param)
        valid = _with_shares(early.transform(train.where(F.col("is_validation"))), fit_part)
        losses = valid.agg(*[_log_loss(w).alias(f"w{i}") for i, w in enumerate(weights)]).collect()[0]
        base = losses[f"w{len(weights) - 1}"]
        scored = [(losses[f"w{i}"], -w, w) for i, w in enumerate(weights) if losses[f"w{i}"] is not None]
        # trust the model only when it beats the base rates clearly out of sample
        if scored and base is not None and min(scored)[0] < base * (1 - margin):
            weight = min(scored)[2]

    if not train.limit(1).count():  # every match belongs to its competition's first season
        third = F.lit(1 / 3)
        return feats.select("match_id", "competition", "season_id", third.alias("p_home"), third.alias("p_draw"), third.alias("p_away"))
    model = _fit(train, reg_param)
    if model_dir:
        model.write().overwrite().save(f"{model_dir}/model")
        feats.where("is_training").select("competition", "season_id").distinct().withColumn(
            "blend_weight", F.lit(weight)).write.mode("overwrite").parquet(f"{model_dir}/training_seasons")
    target = _with_shares(model.transform(assembled.where(~F.col("is_training"))), train)
    return _blend(target, weight).select("match_id", "competition", "season_id", "p_home", "p_draw", "p_away")


def predict_match_result(spark: SparkSession, source_dir: str) -> DataFrame:
    """Result probabilities for every match of each competition's latest season."""
    layers = Layers(spark, source_dir)
    return fit_and_score(layers.silver_matches, layers.silver_market_values, work_dir(spark, "match-model"))
