"""Report rules on small hand-built tables: denominators, ties, limits, gaps, rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from spokewise import schema
from spokewise.functions import labels
from spokewise.functions.rounding import mean_cents, percent
from spokewise.plans import insights


def table(spark, rows):
    """Analysis-table rows from dicts (made-up values); unspecified columns are null."""
    names = schema.ANALYSIS_COLUMNS
    data = [tuple(r.get(c) for c in names) for r in rows]
    return spark.createDataFrame(data, schema.ANALYSIS_SCHEMA)


def test_rounding_is_exact(spark):
    df = spark.createDataFrame([(1, 800), (201, 20000), (1, 3), (2, 3), (-1, 3)], "a long, b long")
    assert [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()] == [0.13, 1.01, 33.33, 66.67, -33.33]
    m = spark.createDataFrame([(Decimal("10.05"), 2), (Decimal("-0.03"), 2), (None, 0)], "s decimal(22,2), n long")
    assert [r[0] for r in m.select(mean_cents(F.col("s"), F.col("n"))).collect()] == [5.03, -0.02, None]


def test_labels(spark):
    hours = [5, 6, 11, 12, 16, 17, 20, 21, None]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    assert [r[0] for r in df.select(labels.time_of_day("h")).collect()] == [
        "Night", "Morning", "Morning", "Afternoon", "Afternoon", "Evening", "Evening", "Night", "Night"]
    p = spark.createDataFrame([(17,), (18,), (21,), (22,)], "h int")
    assert [r[0][:4] for r in p.select(labels.time_period("h")).collect()] == ["Afte", "Even", "Even", "Nigh"]
    assert [r[0][:4] for r in p.select(labels.day_night("h")).collect()] == ["Dayt", "Even", "Even", "Even"]
    m = spark.createDataFrame([("JULY",), ("N/A",), (None,), ("december",)], "m string")
    assert [r[0] for r in m.select(labels.season("m")).collect()] == ["Summer", "Unknown", "Unknown", "Winter"]
    assert [r[0] for r in m.select(labels.season_default_fall("m")).collect()] == ["Summer", "Fall", "Fall", "Winter"]
    mk = spark.createDataFrame([(" gi ",), ("?",), (None,), ("acme",), ("",)], "m string")
    assert [r[0] for r in mk.select(labels.make_clean("m")).collect()] == ["GIANT", "UNKNOWN", "UNKNOWN", "ACME", "UNKNOWN"]


def test_division_trend_per_division(spark):
    rows = [{"division": "D1", "occ_year": 2015}] * 2 + [{"division": "D1", "occ_year": 2017}] * 3
    rows += [{"division": "D2", "occ_year": 2016}]
    got = [tuple(r) for r in insights.division_yearly_trend(table(spark, rows)).collect()]
    assert got == [("D1", 2015, 2, None, None), ("D1", 2017, 3, 1, 50.0), ("D2", 2016, 1, None, None)]


def test_top_models_ranks_within_salted_buckets(spark):
    rows = [{"bike_make": "A", "bike_model": f"m{i}"} for i in range(40) for _ in range(i % 7)]
    got = [(r.rank, r.bike_model, r.thefts) for r in insights.top_models_per_make(table(spark, rows)).collect()]
    assert got == [(1, "m13", 6), (2, "m20", 6), (3, "m27", 6)]
