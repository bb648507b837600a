"""Further analyses of the analysis table, answering the questions the reports raise.

Brands after alias mapping, price bands, seasons, per-division trends and
heat maps, incidents with several bikes, grid hotspots, and approximate
distinct counts and quantiles for data too large for exact ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.labels import make_clean, price_band, season, time_of_day
from spokewise.functions.rounding import percent
from spokewise.plans.common import (
    avg_cost,
    n,
    rate,
    recovered,
    top_k_per_group,
    total_over_groups,
    with_cost_mean,
)
from spokewise.plans.parsing import CLEAN_THEFT_REPORTS_SQL
from spokewise.plans.reports import FIRST_YEAR, LAST_YEAR
from spokewise.plans.sqltext import REC, pct


def brand_recovery(t: DataFrame) -> DataFrame:
    """Thefts, average value and recovery rate per standard brand (UNKNOWN included)."""
    return (
        t.groupBy(make_clean("bike_make").alias("bike_make_clean"))
        .agg(*with_cost_mean([n().alias("times_stolen"), recovered().alias("recovered")]))
        .select(
            "bike_make_clean",
            "times_stolen",
            avg_cost("avg_value"),
            "recovered",
            rate("recovered", "times_stolen").alias("recovery_rate"),
        )
        .orderBy(F.desc("times_stolen"), "bike_make_clean")
    )


def price_band_summary(t: DataFrame) -> DataFrame:
    """Thefts, share, recoveries and recovery rate per declared-value band."""
    return (
        t.groupBy(price_band("bike_cost").alias("price_band"))
        .agg(n().alias("theft_count"), recovered().alias("recovered"))
        .withColumn("_all", total_over_groups("theft_count"))
        .select(
            "price_band",
            "theft_count",
            rate("theft_count", "_all").alias("percentage"),
            "recovered",
            rate("recovered", "theft_count").alias("recovery_rate"),
        )
        .orderBy(F.desc("theft_count"), "price_band")
    )


PRICE_BAND_SQL = """
CASE WHEN bike_cost IS NULL THEN 'UNKNOWN' WHEN bike_cost >= 2500 THEN '2500+'
     WHEN bike_cost >= 1000 THEN '1000-2499' WHEN bike_cost >= 500 THEN '500-999'
     WHEN bike_cost >= 250 THEN '250-499' ELSE '0-249' END
"""

PRICE_BAND_SUMMARY_SQL = f"""
SELECT {PRICE_BAND_SQL} AS price_band, count(*) AS theft_count,
       {pct("count(*)", "(SELECT count(*) FROM theft_records)")} AS percentage,
       {REC} AS recovered, {pct(REC, "count(*)")} AS recovery_rate
FROM theft_records GROUP BY 1 ORDER BY theft_count DESC, price_band
"""


def top_models_per_make(t: DataFrame, k: int = 3) -> DataFrame:
    """Each recorded make's ``k`` most stolen models, ranked without shared ranks.

    Counting (make, model) pairs is a partial aggregate; ranking is a window per
    make, salted by model so a make with a huge model vocabulary is ranked in
    many tasks before its final top ``k`` is picked.
    """
    make, model = F.col("bike_make"), F.col("bike_model")
    pairs = (
        t.where(make.isNotNull() & (make != "") & model.isNotNull() & (model != ""))
        .groupBy("bike_make", "bike_model")
        .agg(n().alias("thefts"))
    )
    ranked = top_k_per_group(pairs, ["bike_make"], [F.desc("thefts"), F.asc("bike_model")], k, salt_col="bike_model")
    return ranked.select("bike_make", F.col("rank").cast("int"), "bike_model", "thefts").orderBy("bike_make", "rank")


TOP_MODELS_PER_MAKE_SQL = """
SELECT bike_make, CAST(rank AS INTEGER) AS rank, bike_model, thefts FROM (
  SELECT bike_make, bike_model, count(*) AS thefts,
         row_number() OVER (PARTITION BY bike_make ORDER BY count(*) DESC, bike_model) AS rank
  FROM theft_records
  WHERE bike_make IS NOT NULL AND bike_make <> '' AND bike_model IS NOT NULL AND bike_model <> ''
  GROUP BY bike_make, bike_model
) WHERE rank <= 3 ORDER BY bike_make, rank
"""


def season_summary(t: DataFrame) -> DataFrame:
    """Thefts, share and average declared value per season (unmatched months 'Unknown')."""
    return (
        t.groupBy(season("occ_month").alias("season"))
        .agg(*with_cost_mean([n().alias("theft_count")]))
        .withColumn("_all", total_over_groups("theft_count"))
        .select("season", "theft_count", rate("theft_count", "_all").alias("percentage"), avg_cost("avg_bike_value"))
        .orderBy(F.desc("theft_count"), "season")
    )


def season_time_of_day_matrix(t: DataFrame) -> DataFrame:
    """Thefts and recoveries per (season, time of day) cell of the master labels."""
    return (
        t.groupBy(season("occ_month").alias("season"), time_of_day("occ_hour").alias("time_of_day"))
        .agg(n().alias("theft_count"), recovered().alias("recovered"))
        .orderBy("season", "time_of_day")
    )


def division_yearly_trend(t: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR) -> DataFrame:
    """Per division, thefts per year in range and the change from its previous year present."""
    prev = F.lag("thefts").over(Window.partitionBy("division").orderBy("occ_year"))
    return (
        t.where(F.col("division").isNotNull() & F.col("occ_year").between(first_year, last_year))
        .groupBy("division", "occ_year")
        .agg(n().alias("thefts"))
        .withColumn("_prev", prev)
        .select(
            "division",
            "occ_year",
            "thefts",
            (F.col("thefts") - F.col("_prev")).alias("change_from_previous_year"),
            percent(F.col("thefts") - F.col("_prev"), F.col("_prev")).alias("percent_change"),
        )
        .orderBy("division", "occ_year")
    )


DIVISION_YEARLY_TREND_SQL = """
WITH y AS (
  SELECT division, occ_year, count(*) AS thefts FROM theft_records
  WHERE division IS NOT NULL AND occ_year BETWEEN 2014 AND 2024 GROUP BY division, occ_year
), p AS (
  SELECT *, lag(thefts) OVER (PARTITION BY division ORDER BY occ_year) AS prev FROM y
)
SELECT division, occ_year, thefts, thefts - prev AS change_from_previous_year,
       CAST(sign(thefts - prev) * ((abs(thefts - prev) * 20000 + prev) // (2 * prev)) AS DOUBLE) / 100
         AS percent_change
FROM p ORDER BY division, occ_year
"""


def multi_bike_incidents(t: DataFrame, min_bikes: int = 2) -> DataFrame:
    """Incidents listing at least ``min_bikes`` bike rows, with total value and divisions.

    One row per incident, unordered: the result grows with the data, and a
    global sort would add a range shuffle that no reader needs.
    """
    return (
        t.groupBy("event_unique_id")
        .agg(
            n().alias("bikes"),
            F.sum("bike_cost").cast("decimal(22,2)").alias("total_cost"),
            F.count_distinct("division").alias("divisions"),
        )
        .where(F.col("bikes") >= min_bikes)
    )


MULTI_BIKE_INCIDENTS_SQL = """
SELECT event_unique_id, count(*) AS bikes, CAST(sum(bike_cost) AS DECIMAL(22,2)) AS total_cost,
       count(DISTINCT division) AS divisions
FROM theft_records GROUP BY event_unique_id HAVING count(*) >= 2
"""


def division_hour_heatmap(t: DataFrame) -> DataFrame:
    """Thefts per (division, occurrence hour) pair present."""
    return (
        t.where(F.col("division").isNotNull() & F.col("occ_hour").isNotNull())
        .groupBy("division", "occ_hour")
        .agg(n().alias("theft_count"))
        .orderBy("division", "occ_hour")
    )


DIVISION_HOUR_HEATMAP_SQL = """
SELECT division, occ_hour, count(*) AS theft_count FROM theft_records
WHERE division IS NOT NULL AND occ_hour IS NOT NULL GROUP BY division, occ_hour ORDER BY division, occ_hour
"""

# Grid cells are 0.01 degree; the offset keeps six-decimal coordinates off cell edges.
CELL_SCALE = 100
CELL_NUDGE = 0.00005


def grid_cells(t: DataFrame) -> DataFrame:
    """Add ``cell_y`` and ``cell_x``: the 0.01-degree grid cell of each row."""
    return t.withColumns(
        {
            "cell_y": F.floor(F.col("latitude") * CELL_SCALE + CELL_NUDGE).cast("bigint"),
            "cell_x": F.floor(F.col("longitude") * CELL_SCALE + CELL_NUDGE).cast("bigint"),
        }
    )


def hotspot_grid(t: DataFrame) -> DataFrame:
    """Thefts and recoveries per grid cell of about one kilometre."""
    return grid_cells(t).groupBy("cell_y", "cell_x").agg(n().alias("theft_count"), recovered().alias("recovered"))


HOTSPOT_GRID_SQL = f"""
SELECT CAST(floor(latitude * 100 + 0.00005) AS BIGINT) AS cell_y,
       CAST(floor(longitude * 100 + 0.00005) AS BIGINT) AS cell_x,
       count(*) AS theft_count, {REC} AS recovered
FROM theft_records GROUP BY 1, 2
"""


def approx_distinct_incidents_by_division(t: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact thefts and an estimated count of distinct incidents per division.

    HyperLogLog++ sketches merge map-side, so a division of any size costs one
    small sketch per task; ``rsd`` 1% keeps estimates well inside 5%.
    """
    return (
        t.where(F.col("division").isNotNull())
        .groupBy("division")
        .agg(n().alias("thefts"), F.approx_count_distinct("event_unique_id", rsd).cast("double").alias("approx_incidents"))
        .orderBy("division")
    )


def approx_cost_quantiles_by_type(t: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile positive declared value per bike type, from sketches.

    ``percentile_approx`` keeps a mergeable summary per task, with rank error at
    most ``1 / accuracy`` of the group (0.01% by default).
    """
    q = F.percentile_approx("bike_cost", [0.5, 0.9], accuracy)
    return (
        t.where(F.col("bike_type").isNotNull() & (F.col("bike_cost") > 0))
        .groupBy("bike_type")
        .agg(n().alias("priced_thefts"), q.alias("_q"))
        .select(
            "bike_type",
            "priced_thefts",
            F.col("_q")[0].cast("double").alias("median_cost"),
            F.col("_q")[1].cast("double").alias("p90_cost"),
        )
        .orderBy("bike_type")
    )


def area_thefts(clean: DataFrame) -> DataFrame:
    """Thefts, share, recoveries and recovery rate per neighbourhood of the cleaned export.

    The analysis table has no neighbourhood; the export's area name does
    (``Name (number)``), so this answers "which areas have the most thefts"
    from cleaned rows. A missing area name is a group of its own (null). Area
    names are an open vocabulary, so the share's denominator is a scalar
    subquery (a distributed count) rather than a window over all groups.
    """
    total = clean.agg(n()).scalar()
    return (
        clean.groupBy("area_name")
        .agg(n().alias("theft_count"), recovered().alias("recovered"))
        .withColumn("_all", total)
        .select(
            "area_name",
            "theft_count",
            rate("theft_count", "_all").alias("percentage"),
            "recovered",
            rate("recovered", "theft_count").alias("recovery_rate"),
        )
        .orderBy(F.desc("theft_count"), F.asc_nulls_last("area_name"))
    )


AREA_THEFTS_SQL = f"""
WITH clean AS ({CLEAN_THEFT_REPORTS_SQL})
SELECT area_name, count(*) AS theft_count,
       {pct("count(*)", "(SELECT count(*) FROM clean)")} AS percentage,
       {REC} AS recovered, {pct(REC, "count(*)")} AS recovery_rate
FROM clean GROUP BY area_name ORDER BY theft_count DESC, area_name NULLS LAST
"""
