"""Recent developments: months completed for late reports, and weeks with far more thefts than usual."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AS_OF = date(2025, 6, 30)
#: A week is compared with the same season of so many earlier years, three weeks of each.
YEARS_BACK = 5


def _months(day: str | Column) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def complete_recent_months(clean: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Thefts known per month at the end of ``as_of``'s month, and how many there will be once late reports are in.

    How much a month still grows follows from older months at the same age:
    their thefts reported within ``d`` months over those within ``d - 1``. After
    one count per month and delay, all tables are as small as the calendar.
    """
    last = as_of.year * 12 + as_of.month - 1
    delay = F.greatest(F.lit(0), _months("report_date") - _months("occ_date"))
    counts = (
        clean.where(F.col("report_date").isNotNull()).groupBy(_months("occ_date").alias("m"), delay.alias("delay")).agg(F.count("*").alias("n"))
        .where(F.col("m") <= last).withColumn("age", last - F.col("m"))
    )
    seen = counts.where("delay <= age").withColumn("d", F.explode(F.sequence("delay", "age")))
    before = F.sum(F.when(F.col("delay") < F.col("d"), F.col("n")))
    growth = seen.where("d > 0").groupBy("d").agg(F.coalesce(F.sum("n") / before, F.lit(1.0)).alias("growth"))
    months = counts.groupBy("m", "age").agg(
        F.coalesce(F.sum(F.when(F.col("delay") <= F.col("age"), F.col("n"))), F.lit(0)).alias("known_thefts"),
        F.coalesce(F.sum(F.when(F.col("delay") > F.col("age"), F.col("n"))), F.lit(0)).alias("reported_later"),
    )
    oldest = months.agg(F.max("age")).scalar()
    ahead = months.where(F.col("age") < oldest).select("m", F.explode(F.sequence(F.col("age") + 1, oldest)).alias("d"))
    factors = ahead.join(growth, "d").groupBy("m").agg(F.product("growth").alias("factor"))
    return months.join(factors, "m", "left").select(
        F.make_date(F.floor(F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1)).alias("month"), "known_thefts",
        (F.col("known_thefts") * F.coalesce("factor", F.lit(1.0))).alias("expected_thefts"), "reported_later",
    )


def theft_surge_alerts(t: DataFrame) -> DataFrame:
    """Weeks (from Monday) in which a division had far more incidents than in the same season of earlier years.

    Usual are the counts of the weeks 52, 104, ... weeks earlier and of their
    neighbours; a surge is more than two standard deviations above their mean.
    Sums and squares are compared as integers, so the limit is exact. A week is
    judged only if the table reaches back over all of them.
    """
    week = F.trunc(F.col("occ_date").cast("date"), "week")
    counts = t.where(F.col("division").isNotNull()).groupBy("division", week.alias("week_start")).agg(F.count_distinct("event_unique_id").alias("incidents"))
    back = [52 * year + near for year in range(1, YEARS_BACK + 1) for near in (-1, 0, 1)]
    # Each count is part of the history of as many later weeks.
    history = counts.select("division", F.explode(F.array(*(F.date_add("week_start", 7 * w) for w in back))).alias("week_start"), F.col("incidents").alias("then"))
    usual = history.groupBy("division", "week_start").agg(F.sum("then").alias("total"), F.sum(F.col("then") * F.col("then")).alias("squares"))
    first = t.agg(F.min(week)).scalar()
    total, squares = F.coalesce("total", F.lit(0)), F.coalesce("squares", F.lit(0))
    above = len(back) * F.col("incidents") - total
    return (
        counts.where(F.date_sub("week_start", 7 * max(back)) >= first).join(usual, ["division", "week_start"], "left")
        .where((above > 0) & (above * above > 4 * (len(back) * squares - total * total)))
        .select("division", "week_start", "incidents", (total / len(back)).alias("usual_incidents"))
    )


THEFT_SURGE_ALERTS_SQL = """
WITH counts AS (
  SELECT division, CAST(date_trunc('week', occ_date) AS DATE) AS week_start, count(DISTINCT event_unique_id) AS incidents
  FROM theft_records WHERE division IS NOT NULL GROUP BY ALL
), history AS (
  SELECT a.division, a.week_start, a.incidents, coalesce(b.incidents, 0) AS before
  FROM counts a CROSS JOIN generate_series(1, 5) y(years) CROSS JOIN generate_series(-1, 1) s(near)
  LEFT JOIN counts b ON b.division = a.division AND b.week_start = a.week_start - CAST(7 * (52 * years + near) AS INTEGER)
  WHERE a.week_start - 7 * 261 >= (SELECT CAST(date_trunc('week', min(occ_date)) AS DATE) FROM theft_records)
)
SELECT division, week_start, incidents, avg(before) AS usual_incidents
FROM history GROUP BY ALL
HAVING 15 * incidents > sum(before) AND (15 * incidents - sum(before)) ** 2 > 4 * (15 * sum(before * before) - sum(before) ** 2)
"""
