"""Learned models over the analysis table: recovery likelihood and missing-cost imputation.

Both are Spark ML pipelines (distributed fitting, no data collected to the
driver). Categories are hashed into a vector of fixed width, so neither the
features nor what the driver holds grow with the number of makes or models.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.labels import make_clean, season, time_of_day
from spokewise.schema import RECOVERED

RECOVERY_CATEGORIES = ["bike_make_clean", "bike_type", "premises", "division", "season", "time_of_day"]


MISSING_CATEGORY = "(missing)"


def _category(col: str):
    """A category value for encoding: null and '' become one explicit missing level."""
    c = F.col(col)
    return F.when(c.isNull() | (c == ""), F.lit(MISSING_CATEGORY)).otherwise(c)


def recovery_features(t: DataFrame) -> DataFrame:
    """Model inputs per record: brand, type, place, season, time, log value, hour, label."""
    return t.select(
        "event_unique_id",
        make_clean("bike_make").alias("bike_make_clean"),
        _category("bike_type").alias("bike_type"),
        _category("premises").alias("premises"),
        _category("division").alias("division"),
        season("occ_month").alias("season"),
        time_of_day("occ_hour").alias("time_of_day"),
        "bike_cost",
        F.log1p(F.coalesce(F.col("bike_cost").cast("double"), F.lit(0.0))).alias("log_cost"),
        F.col("bike_cost").isNull().cast("double").alias("cost_missing"),
        F.coalesce(F.col("occ_hour"), F.lit(-1)).cast("double").alias("hour"),
        F.coalesce(F.col("status") == RECOVERED, F.lit(False)).cast("double").alias("label"),
    )


def recovery_pipeline() -> Pipeline:
    hasher = FeatureHasher(inputCols=[*RECOVERY_CATEGORIES, "log_cost", "cost_missing", "hour"], outputCol="features", numFeatures=1 << 14)
    model = LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight", regParam=0.01, maxIter=50)
    return Pipeline(stages=[hasher, model])


def _balanced(features: DataFrame) -> DataFrame:
    """Weight classes inversely to their frequency (recoveries are rare).

    The recovery rate is one aggregate number, fetched once and passed to the
    training data as a literal.
    """
    rate = features.agg(F.avg("label")).first()[0] or 0.0
    if rate in (0.0, 1.0):
        return features.withColumn("weight", F.lit(1.0))
    return features.withColumn(
        "weight", F.when(F.col("label") == 1.0, F.lit(0.5 / rate)).otherwise(F.lit(0.5 / (1.0 - rate)))
    )


def recovery_likelihood_model(t: DataFrame, test_fraction: float = 0.2, seed: int = 11) -> DataFrame:
    """Score every record with its probability of recovery.

    A class-weighted logistic regression is fitted on ``1 - test_fraction`` of
    the incidents; every record is then scored. All bikes of an incident, and
    all copies of a record, are on the same side of the split. Columns:
    the record's key fields, whether it was recovered, its score, whether it
    was held out of the fit, and the held-out ROC AUC (the same on every row).
    """
    features = recovery_features(t).withColumn("held_out", F.pmod(F.xxhash64("event_unique_id", F.lit(seed)), F.lit(10_000)) < 10_000 * test_fraction)
    weighted = _balanced(features)
    fitted = recovery_pipeline().fit(weighted.where(~F.col("held_out")))
    scored = fitted.transform(weighted).withColumn("recovery_probability", vector_to_array("probability")[1])
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(
        scored.where(F.col("held_out"))
    )
    return scored.select(
        "event_unique_id",
        "bike_make_clean",
        "bike_type",
        "premises",
        "division",
        "bike_cost",
        F.col("label").cast("int").alias("recovered"),
        "recovery_probability",
        "held_out",
        F.lit(auc).alias("held_out_auc"),
    )


IMPUTE_TEXT = ["bike_make_clean", "bike_model", "bike_type"]


def cost_features(t: DataFrame) -> DataFrame:
    return t.select(
        "event_unique_id",
        "bike_make",
        "bike_model",
        "bike_type",
        "bike_speed",
        "occ_year",
        "bike_cost",
        make_clean("bike_make").alias("bike_make_clean"),
        F.coalesce(F.col("bike_speed").cast("string"), F.lit(MISSING_CATEGORY)).alias("speed_band"),
        F.coalesce(F.col("occ_year").cast("string"), F.lit(MISSING_CATEGORY)).alias("year_text"),
    )


def cost_pipeline() -> Pipeline:
    hasher = FeatureHasher(inputCols=IMPUTE_TEXT + ["speed_band", "year_text"], outputCol="features",
                           numFeatures=1 << 14)
    model = LinearRegression(featuresCol="features", labelCol="log_cost", regParam=0.01, elasticNetParam=0.0,
                             maxIter=50)
    return Pipeline(stages=[hasher, model])


def cost_imputation_model(t: DataFrame) -> DataFrame:
    """Predict the declared value of bikes whose cost is missing or zero.

    A ridge regression on ``log(1 + cost)`` learned from the records with a
    positive cost: one additive effect per standard brand, model text, type,
    number of gears and year, all hashed into a fixed-width sparse vector.
    Fitting is a few distributed passes (L-BFGS). Returns the records with
    missing or zero cost and ``imputed_cost``.
    """
    features = cost_features(t)
    priced = features.where(F.col("bike_cost") > 0).withColumn("log_cost", F.log1p(F.col("bike_cost").cast("double")))
    fitted = cost_pipeline().fit(priced)
    missing = features.where(F.col("bike_cost").isNull() | (F.col("bike_cost") == 0))
    return fitted.transform(missing).select(
        "event_unique_id",
        "bike_make",
        "bike_model",
        "bike_type",
        "bike_speed",
        "occ_year",
        "bike_cost",
        F.round(F.expm1("prediction"), 2).alias("imputed_cost"),
    )
