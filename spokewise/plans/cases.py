"""What the case file teaches: each stolen bike's brand, likely value and chance of recovery.

Makes are written in thousands of ways; their brand is looked up in the groups
that :mod:`spokewise.plans.aliases` finds, so that rare spellings share what is
known of the brand. Nothing is judged by a model that has seen it: chances of
recovery come from models fitted on other incidents, and the range around an
estimated value from cases held out of the fit.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.functions.labels import make_clean, season
from spokewise.plans.aliases import make_alias_discovery
from spokewise.plans.models import MISSING_CATEGORY, cost_pipeline
from spokewise.schema import RECOVERED, STOLEN

FOLDS = 3
#: Columns that describe a case for the recovery model, besides its value.
CIRCUMSTANCES = ["brand", "bike_type", "premises", "division", "season", "hour"]
#: Share of priced cases whose value lies in the estimated range.
RANGE_PERCENT = 80


def with_brand(cases: DataFrame) -> DataFrame:
    """Add ``brand``: the brand whose group of spellings holds the make; ``UNKNOWN`` where the make says nothing."""
    brands = make_alias_discovery(cases).select(F.col("raw_make").alias("_make"), F.col("proposed_brand").alias("_brand"))
    return (
        cases.withColumn("_make", F.upper(F.trim("bike_make"))).join(brands, "_make", "left")
        .withColumn("brand", F.coalesce("_brand", make_clean("bike_make"))).drop("_make", "_brand")
    )


def _fold(folds: int) -> Column:
    """The part of the data an incident belongs to; all its bikes are in the same one."""
    return F.pmod(F.xxhash64("event_unique_id"), F.lit(folds)).cast("int")


def _text(column: str) -> Column:
    value = F.col(column).cast("string")
    return F.when(value.isNull() | (value == ""), F.lit(MISSING_CATEGORY)).otherwise(value)


def value_estimates(cases: DataFrame) -> DataFrame:
    """The likely value of every bike without a positive declared one.

    ``cases`` has a ``brand``. Returns ``case_id``, ``brand``, ``bike_model``,
    ``bike_type``, ``estimated_cost`` and the range ``cost_low`` to
    ``cost_high`` that holds the value of :data:`RANGE_PERCENT` percent of such
    bikes. The range comes from the errors on a fifth of the incidents, which
    the model has not seen. Without priced cases on both sides of that split
    the three are null.
    """
    known = F.coalesce(F.col("bike_cost") > 0, F.lit(False))
    features = cases.select(
        "case_id", "brand", "bike_model", "bike_type", _text("brand").alias("bike_make_clean"), _text("bike_speed").alias("speed_band"),
        _text("occ_year").alias("year_text"), known.alias("known"), F.log1p(F.col("bike_cost").cast("double")).alias("log_cost"), (_fold(5) == 0).alias("held_out"),
    ).fillna(MISSING_CATEGORY, ["bike_model", "bike_type"]).checkpoint()
    wanted, shown = features.where(~F.col("known")), ["case_id", "brand", *(F.nullif(c, F.lit(MISSING_CATEGORY)).alias(c) for c in ("bike_model", "bike_type"))]
    if features.where("known").select("held_out").distinct().count() < 2:
        return wanted.select(*shown, *(F.lit(None).cast("double").alias(c) for c in ("estimated_cost", "cost_low", "cost_high")))
    model = cost_pipeline().fit(features.where("known AND NOT held_out"))
    outside = (100 - RANGE_PERCENT) / 200
    errors = model.transform(features.where("known AND held_out")).select((F.col("log_cost") - F.col("prediction")).alias("error"))
    low, high = errors.agg(F.percentile_approx("error", [outside, 1 - outside], 10_000)).first()[0]

    def dollars(error: float) -> Column:
        return F.round(F.greatest(F.expm1(F.col("prediction") + error), F.lit(0.0)), 2)

    return model.transform(wanted).select(*shown, dollars(0.0).alias("estimated_cost"), dollars(low).alias("cost_low"), dollars(high).alias("cost_high"))


def recovery_scores(cases: DataFrame, circumstances: list[str] = CIRCUMSTANCES) -> DataFrame:
    """The chance of recovery of every case, from a model fitted on other incidents.

    ``cases`` has a ``brand``. Incidents are dealt into :data:`FOLDS` parts; each
    part is scored by a logistic regression on the rest. Only cases known to be
    recovered or still stolen are learned from. Returns ``case_id``,
    ``division``, ``brand``, ``recovered`` (null if the outcome is not known) and
    ``recovery_probability``: the plain share of recoveries where the other parts
    hold one outcome only, null where they hold none.
    """
    outcome = F.when(F.col("status") == RECOVERED, 1.0).when(F.col("status") == STOLEN, 0.0)
    features = cases.select(
        "case_id", F.struct("division", "brand").alias("shown"), _text("brand").alias("brand"), _text("bike_type").alias("bike_type"),
        _text("premises").alias("premises"), _text("division").alias("division"), season("occ_month").alias("season"), _text("occ_hour").alias("hour"),
        F.log1p(F.greatest(F.coalesce(F.col("bike_cost").cast("double"), F.lit(0.0)), F.lit(0.0))).alias("log_cost"),
        (~F.coalesce(F.col("bike_cost") > 0, F.lit(False))).cast("double").alias("cost_missing"), outcome.alias("label"), _fold(FOLDS).alias("fold"),
    ).fillna(MISSING_CATEGORY, ["season"]).checkpoint()
    outcomes = {r["fold"]: (r["known"], r["recovered"] or 0.0) for r in features.groupBy("fold").agg(F.count("label").alias("known"), F.sum("label").alias("recovered")).collect()}
    scored = []
    for fold in range(FOLDS):
        known, recovered = (sum(n) for n in zip((0, 0.0), *(v for k, v in outcomes.items() if k != fold)))
        part = features.where(F.col("fold") == fold)
        if 0 < recovered < known:
            # Unscaled features let the penalty hold back rare brands, which would look surer than they are.
            hasher = FeatureHasher(inputCols=[*circumstances, "log_cost", "cost_missing"], outputCol="features", numFeatures=1 << 14)
            model = Pipeline(stages=[hasher, LogisticRegression(regParam=0.0003, standardization=False, maxIter=50)]).fit(features.where((F.col("fold") != fold) & F.col("label").isNotNull()))
            part = model.transform(part).withColumn("chance", vector_to_array("probability")[1])
        else:
            part = part.withColumn("chance", F.lit(recovered / known if known else None).cast("double"))
        scored.append(part.select("case_id", "shown.*", F.col("label").cast("int").alias("recovered"), F.col("chance").alias("recovery_probability")))
    first, *rest = scored
    for part in rest:
        first = first.union(part)
    return first


def recovery_against_expected(cases: DataFrame) -> DataFrame:
    """Recoveries of each division against what its cases let expect.

    A division with many thefts from busy streets by day recovers more bikes
    than others without doing better. The expected number comes from
    :func:`recovery_scores` without the division, so ``ratio`` above 1 means
    more recoveries than elsewhere in like cases. ``z_score`` tells how far that
    is from chance (beyond 2 or -2 is rarely luck). Only cases of a known
    outcome count; cases without a division are left out.
    """
    chance = F.col("recovery_probability")
    scores = recovery_scores(cases, [c for c in CIRCUMSTANCES if c != "division"])
    totals = scores.where("recovered IS NOT NULL AND division <> ''").groupBy("division").agg(
        F.count("*").alias("thefts"), F.sum("recovered").alias("recovered"), F.sum(chance).alias("expected"), F.sum(chance * (1 - chance)).alias("variance")
    )
    above = F.col("recovered") - F.col("expected")
    return totals.select(
        "division", "thefts", "recovered", F.round("expected", 2).alias("expected"), F.round(F.try_divide("recovered", "expected"), 3).alias("ratio"),
        F.round(F.try_divide(above, F.sqrt("variance")), 2).alias("z_score"),
    ).orderBy(F.desc("ratio"), "division")
