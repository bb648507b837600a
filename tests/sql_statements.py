"""Jobs whose result plain SQL states exactly, with that SQL."""

from __future__ import annotations

from spokewise.plans import insights, jobs, lag, pipelines, spatial, trends

SQL_STATEMENTS = {
    "price_band_summary": insights.PRICE_BAND_SUMMARY_SQL,
    "top_models_per_make": insights.TOP_MODELS_PER_MAKE_SQL,
    "division_yearly_trend": insights.DIVISION_YEARLY_TREND_SQL,
    "multi_bike_incidents": insights.MULTI_BIKE_INCIDENTS_SQL,
    "division_hour_heatmap": insights.DIVISION_HOUR_HEATMAP_SQL,
    "hotspot_grid": insights.HOTSPOT_GRID_SQL,
    "load_analysis_table": pipelines.LOAD_ANALYSIS_TABLE_SQL,
    "reporting_lag_by_division": lag.REPORTING_LAG_BY_DIVISION_SQL,
    "area_thefts": insights.AREA_THEFTS_SQL,
    "consume_clean_export": pipelines.CONSUME_CLEAN_EXPORT_SQL,
    "stage_counts": pipelines.STAGE_COUNTS_SQL,
    "theft_surge_alerts": trends.THEFT_SURGE_ALERTS_SQL,
    "hotspot_regions": spatial.HOTSPOT_REGIONS_SQL,
}


def job(name: str):
    return getattr(jobs, name)
