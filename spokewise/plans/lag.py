"""How long thefts take to be reported, from cleaned occurrence and report times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.plans.parsing import CLEAN_THEFT_REPORTS_SQL
from spokewise.plans.quantiles import lower_quantile

MICROS_PER_HOUR = 3_600_000_000


def lag_hours(occurred: str = "occ_date", reported: str = "report_date"):
    """Fractional hours from occurrence to report (negative when only dates were given)."""
    micros = F.timestamp_diff("MICROSECOND", F.col(occurred), F.col(reported))
    return micros.cast("double") / MICROS_PER_HOUR


def reporting_lag_by_division(clean: DataFrame) -> DataFrame:
    """Per division: reports, exact lower-median lag, reported within a day, after 30 days.

    The cleaned rows are read twice (counts and the exact median), so callers
    pass a materialised table.
    """
    lags = clean.where(F.col("division").isNotNull() & F.col("report_date").isNotNull()).select(
        "division", lag_hours().alias("lag_hours")
    )
    counts = lags.groupBy("division").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(F.col("lag_hours") <= 24).alias("within_24h"),
        F.count_if(F.col("lag_hours") > 720).alias("over_30_days"),
    )
    median = lower_quantile(lags, "division", "lag_hours", 0.5, "median_lag_hours")
    return (
        counts.join(median, on="division", how="left")
        .select("division", "reports", "median_lag_hours", "within_24h", "over_30_days")
        .orderBy("division")
    )


REPORTING_LAG_BY_DIVISION_SQL = f"""
WITH clean AS ({CLEAN_THEFT_REPORTS_SQL}),
lags AS (
  SELECT division, CAST(epoch_us(report_date) - epoch_us(occ_date) AS DOUBLE) / CAST({MICROS_PER_HOUR} AS DOUBLE) AS lag_hours
  FROM clean WHERE division IS NOT NULL AND report_date IS NOT NULL
)
SELECT division, count(*) AS reports, quantile_disc(lag_hours, 0.5) AS median_lag_hours,
       count(*) FILTER (WHERE lag_hours <= 24) AS within_24h, count(*) FILTER (WHERE lag_hours > 720) AS over_30_days
FROM lags GROUP BY division ORDER BY division
"""
