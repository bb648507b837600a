"""SQL definitions of the seven dashboard views, for a catalog that keeps them.

A catalog stores a view as text, not as a DataFrame, so the views of
:mod:`spokewise.plans.views` are stated here once more, over a table named by
``{table}``. Labels come from the same lists as the DataFrame functions use.
Shares and means are decimal quotients with more digits than any tie needs, so
their rounding to two decimals is exact, half away from zero.
"""

from __future__ import annotations

from spokewise import schema
from spokewise.functions.labels import MAKE_ALIASES, SEASON_MONTHS

RECOVERIES = f"count_if(status = '{schema.RECOVERED}')"


def _percent(part: str, whole: str) -> str:
    return f"CAST(round(CAST(100 * {part} AS DECIMAL(19, 0)) / CAST({whole} AS DECIMAL(18, 0)), 2) AS DOUBLE)"


MEAN_VALUE = "CAST(round(CAST(sum(bike_cost) AS DECIMAL(18, 2)) / CAST(nullif(count(bike_cost), 0) AS DECIMAL(17, 0)), 2) AS DOUBLE)"


def _label(value: str, labels: dict[str, list[str]], otherwise: str) -> str:
    """The label whose list holds ``value``."""
    cases = (f"WHEN {value} IN ({', '.join(map(repr, listed))}) THEN '{label}'" for label, listed in labels.items())
    return f"CASE {' '.join(cases)} ELSE {otherwise} END"


def _grouped(key: str, figures: str, order: str, rows: str = "true") -> str:
    return f"SELECT {key}, {figures} FROM {{table}} WHERE {key} IS NOT NULL AND {rows} GROUP BY {key} ORDER BY {order}"


BRAND = f"coalesce({_label('upper(trim(bike_make))', MAKE_ALIASES, 'upper(trim(bike_make))')}, 'UNKNOWN')"
SEASON = _label("upper(occ_month)", SEASON_MONTHS, "'Unknown'")
TIME_OF_DAY = """CASE WHEN occ_hour BETWEEN 6 AND 11 THEN 'Morning' WHEN occ_hour BETWEEN 12 AND 16 THEN 'Afternoon'
    WHEN occ_hour BETWEEN 17 AND 20 THEN 'Evening' ELSE 'Night' END"""

VIEW_SQL = {
    "vw_hourly_thefts": _grouped("occ_hour", "count(*) AS theft_count", "occ_hour"),
    "vw_top_locations": f"""
        WITH places AS (SELECT premises, count(*) AS theft_count, {RECOVERIES} AS recovered FROM {{table}} WHERE premises IS NOT NULL GROUP BY premises)
        SELECT premises, theft_count, {_percent("theft_count", "(SELECT sum(theft_count) FROM places)")} AS percentage, recovered
        FROM places ORDER BY theft_count DESC, premises""",
    "vw_monthly_patterns": _grouped("occ_month", f"count(*) AS theft_count, {MEAN_VALUE} AS avg_bike_value", "theft_count DESC, occ_month"),
    "vw_bike_brands": _grouped(
        "bike_make", f"count(*) AS times_stolen, {MEAN_VALUE} AS avg_value, {RECOVERIES} AS recovered", "times_stolen DESC, bike_make",
        "bike_make NOT IN ('', 'UNKNOWN')",
    ),
    "vw_division_performance": _grouped(
        "division", f"count(*) AS total_thefts, {RECOVERIES} AS recovered, {_percent(RECOVERIES, 'count(*)')} AS recovery_rate", "recovery_rate DESC, division"
    ),
    "vw_master_table": f"SELECT {', '.join(schema.ANALYSIS_COLUMNS)}, {BRAND} AS bike_make_clean, {SEASON} AS season, {TIME_OF_DAY} AS time_of_day FROM {{table}}",
}
