"""Cleaner behaviour on hand-built rows and its laws on the real export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from spokewise.operators import quality
from spokewise.plans import jobs

RAW_COLS = [" _id ", "OCC_DATE", "Occ Hour", "LAT_WGS84", "LONG_WGS84", "BIKE_MAKE", "STATUS", "geometry", "AREA_NAME"]


def raw_frame(spark, rows):
    """Raw export rows; every value in these tests is made up."""
    return spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in RAW_COLS))


def test_null_profile_counts_nulls_not_empty(spark):
    df = spark.createDataFrame([("", None, 1), (None, None, 2)], "a string, b string, c int")
    got = {r.column_name: r.missing for r in quality.null_profile(df).collect()}
    assert got == {"a": 1, "b": 2, "c": 0}


def test_load_analysis_table_refills_text(spark, sf001):
    table = jobs.load_analysis_table(spark, sf001)
    assert table.columns == [
        "event_unique_id", "occ_date", "occ_year", "occ_month", "occ_dow", "occ_hour", "division", "premises",
        "location_type", "bike_make", "bike_model", "bike_type", "bike_speed", "bike_colour", "bike_cost", "status",
        "latitude", "longitude",
    ]
    clean = jobs.clean_theft_reports(spark, sf001)
    assert table.count() == clean.count()
    assert table.where(F.col("bike_colour").isNull() | F.col("division").isNull()).count() == 0


def test_area_thefts_counts_cleaned_rows(spark, sf001):
    clean = jobs.clean_theft_reports(spark, sf001).toPandas()
    got = {r.area_name: (r.theft_count, r.recovered) for r in jobs.area_thefts(spark, sf001).collect()}
    expected = {
        area: (len(group), int((group["status"] == "RECOVERED").sum()))
        for area, group in clean.groupby(clean["area_name"].fillna("<none>"), dropna=False)
    }
    assert {("<none>" if k is None else k): v for k, v in got.items()} == expected
    assert sum(v[0] for v in got.values()) == len(clean)
