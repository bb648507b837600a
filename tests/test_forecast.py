"""The monthly forecast on small made-up histories and on the held-out year of the records."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spokewise.plans.forecast import theft_forecast
from spokewise.plans.jobs import records
from tests.test_report_edges import table


def _thefts(division, year, month, times):
    return [{"division": division, "occ_date": datetime(year, month, 5)}] * times


def test_level_season_and_trend(spark):
    rows = _thefts("D1", 2022, 6, 4) + _thefts("D1", 2023, 7, 2) + _thefts("D2", 2023, 7, 2) + _thefts("D3", 2001, 1, 9)
    later = _thefts("D1", 2024, 1, 50) + _thefts("D9", 2024, 1, 1) + _thefts(None, 2023, 7, 5)
    got = {(r.division, r.month): r.predicted_thefts for r in theft_forecast(table(spark, rows + later)).collect()}
    assert len(got) == 3 * 12 and got == {(r.division, r.month): r.predicted_thefts for r in theft_forecast(table(spark, rows)).collect()}
    # Half of the recent thefts fall in June and half in July; last year had 4 of 8.
    assert got["D1", 6] == got["D1", 7] == pytest.approx(6 * 0.5 * 0.5) and got["D2", 7] == pytest.approx(2 * 0.5 * 0.5)
    assert got["D1", 1] == got["D3", 1] == 0
    assert theft_forecast(table(spark, [])).count() == 0


def test_forecast_beats_last_years_counts(spark, sf001):
    t = records(spark, sf001).where("division IS NOT NULL")
    by = ["division", "month"]

    def counts(year):
        return t.where(F.year("occ_date") == year).groupBy("division", F.month("occ_date").alias("month")).agg(F.count("*").alias(f"n{year}"))

    joined = theft_forecast(t).join(counts(2023), by, "left").join(counts(2024), by, "left").fillna(0)
    ours, last = joined.agg(F.sum(F.abs(F.col("predicted_thefts") - F.col("n2024"))), F.sum(F.abs(F.col("n2023") - F.col("n2024")))).first()
    assert ours < 0.9 * last
