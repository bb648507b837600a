"""Physical plans: no Python in the hot path, filters at the scan, top-k without a full sort."""

from __future__ import annotations

from spokewise.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_plan_natively(spark, sf001):
    for name in ("top_makes", "peak_hours", "high_value_thefts", "recovery_factors"):
        text = plan(getattr(jobs, name)(spark, sf001))
        assert "TakeOrderedAndProject" in text, name
        assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(jobs.type_value_stats(spark, sf001))
    pushed = text.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert {"IsNotNull(bike_type)", "IsNotNull(bike_cost)", "GreaterThan(bike_cost,0.00)"} <= set(pushed.split(", "))
    assert "ReadSchema: struct<bike_type:string,bike_cost:decimal(12,2)>" in text
