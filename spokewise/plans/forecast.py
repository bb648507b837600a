"""Monthly theft forecasts per police division, for patrol and bike-parking planning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def theft_forecast(t: DataFrame, year: int = 2024, window: int = 5) -> DataFrame:
    """Expected thefts of every division in each month of ``year``, learned from the years before it.

    A forecast is the division's yearly mean over the last ``window`` years, times
    the month's share of all thefts in those years, times the trend: how last
    year compared with their mean. Season and trend come from all divisions, as a
    single division has few thefts a month. A division without recent thefts gets 0.
    """
    past = t.where(F.col("division").isNotNull() & (F.year("occ_date") < year)).select(
        "division", F.year("occ_date").alias("year"), F.month("occ_date").alias("month")
    )
    # One pass over the table; what follows works on twelve rows a division.
    counts = past.groupBy("division", "month").agg(
        F.count_if(F.col("year") >= year - window).alias("recent"), F.count_if(F.col("year") == year - 1).alias("last")
    )
    totals = counts.agg(F.struct(F.sum("recent").alias("recent"), F.sum("last").alias("last")).alias("sums")).scalar()
    season = counts.groupBy("month").agg(F.try_divide(F.sum("recent"), totals["recent"]).alias("share"))
    months = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    level = counts.groupBy("division").agg(F.sum("recent").alias("recent")).select("division", "recent", months)
    trend = F.try_divide(totals["last"], totals["recent"])  # the window's length cancels out of mean and trend
    return level.join(season, "month", "left").select(
        "division", "month", F.coalesce(F.col("recent") * F.col("share") * trend, F.lit(0.0)).alias("predicted_thefts")
    )
