"""Near-repeat thefts: how often one theft is soon followed by another one nearby.

A theft counts as followed as soon as one later theft qualifies, so pairs need
not be listed. Places are cut into cubes of space (positions on the globe in
three dimensions, which has no date line and no poles):

1. Within a small cube any two places are near enough. Sorting its times shows
   for every theft the next one of another incident. In a busy place this
   settles nearly all thefts, however many there are.
2. What is left is joined with thefts of the neighbourhood, by larger cubes and
   spans of time, and checked for exact time and distance. A theft is left only
   if its small cube stays quiet for two weeks, so few meet in one place. The
   join is an inner one, so a crowded cube can be split over several tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.rounding import percent
from spokewise.session import scratch_path
from spokewise.sources.tables import write_side_table

EARTH_RADIUS_M = 6_371_000
MAX_METRES = 200
MAX_DAYS = 14


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres (haversine)."""
    half_lat, half_lon = F.radians(lat2 - lat1) / 2, F.radians(lon2 - lon1) / 2
    a = F.pow(F.sin(half_lat), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(half_lon), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def _position() -> list[Column]:
    """Metres from the centre of the earth along three axes."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [EARTH_RADIUS_M * c for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def _next_in_cube(thefts: DataFrame) -> DataFrame:
    """Per small cube and time: the next time (``then``), its only incident if it has one, and the next time with any other.

    Rows of one time are merged first, so a cube has no more rows than there are
    distinct times. Times run backwards, so that every window only grows.
    """
    times = thefts.groupBy("cube", "occ_date").agg(F.min("event_unique_id").alias("low"), F.max("event_unique_id").alias("high"))
    only = F.when(F.col("low") == F.col("high"), F.col("low"))
    later = Window.partitionBy("cube").orderBy(F.desc("occ_date"))
    return (
        times.select("cube", "occ_date", only.alias("only"))
        .withColumn("then", F.lag("occ_date").over(later)).withColumn("only_then", F.lag("only").over(later))
        .withColumn("other", F.last(F.when(F.col("only").eqNullSafe(F.col("only_then")) & F.col("only").isNotNull(), None).otherwise(F.col("then")), ignorenulls=True).over(later))
        .withColumn("other_then", F.lag("other").over(later))
        .select("cube", "occ_date", "then", "only_then", "other_then")
    )


def near_repeat_thefts(t: DataFrame, metres: float = MAX_METRES, days: int = MAX_DAYS) -> DataFrame:
    """Thefts per division, and how many were followed by a theft of another incident nearby.

    Nearby is within ``metres``, and soon is later by at most ``days`` days. The
    following theft may lie in any division. Rows at latitude and longitude 0
    are placeholders and left out; rows without a time, a place or an incident number
    count as thefts but neither follow nor are followed.
    """
    spark = t.sparkSession
    small = metres * 0.99 / math.sqrt(3)
    large = 4 * metres
    placeholder = F.coalesce((F.col("latitude") == 0) & (F.col("longitude") == 0), F.lit(False))
    keys = ["event_unique_id", "occ_date", "latitude", "longitude"]
    complete = F.lit(True)
    for c in keys:
        complete = complete & F.col(c).isNotNull()
    thefts = write_side_table(
        t.where(~placeholder).groupBy("division", *keys).agg(F.count("*").alias("rows"))
        .select("*", F.monotonically_increasing_id().alias("id"), F.when(complete, F.array(*_position())).alias("at")),
        scratch_path(spark, "placed-thefts"),
    )
    placed = thefts.where("at IS NOT NULL").withColumn("cube", F.transform("at", lambda x: F.floor(x / small)))

    soon = F.col("occ_date") + F.make_dt_interval(F.lit(days))
    then = F.when(F.col("only_then").eqNullSafe(F.col("event_unique_id")), F.col("other_then")).otherwise(F.col("then"))
    judged = write_side_table(
        placed.join(_next_in_cube(placed), ["cube", "occ_date"]).select("id", *keys, "at", F.coalesce(then <= soon, F.lit(False)).alias("followed")),
        scratch_path(spark, "thefts-by-cube"),
    )

    def span(day: Column) -> Column:
        return F.floor(day / (2 * days))

    day = F.unix_date(F.col("occ_date").cast("date"))

    def reach(axis: int) -> Column:
        return F.explode(F.sequence(F.floor((F.col("at")[axis] - metres) / large), F.floor((F.col("at")[axis] + metres) / large)))

    left = judged.where("NOT followed").withColumn("x", reach(0)).withColumn("y", reach(1)).withColumn("z", reach(2))
    left = left.withColumn("span", F.explode(F.sequence(span(day), span(day + days)))).alias("a")
    around = judged.select(*keys, *[F.floor(F.col("at")[k] / large).alias(c) for k, c in enumerate("xyz")], span(day).alias("span")).alias("b")
    near = (
        (F.col("a.event_unique_id") != F.col("b.event_unique_id"))
        & (F.col("b.occ_date") > F.col("a.occ_date")) & (F.col("b.occ_date") <= F.col("a.occ_date") + F.make_dt_interval(F.lit(days)))
        & (distance_m(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude")) <= metres)
    )
    same_cell = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("x", "y", "z", "span")]
    found = left.join(around, [*same_cell, near]).select("a.id")
    followed = found.union(judged.where("followed").select("id")).distinct().withColumn("followed", F.lit(True))
    return (
        thefts.where(F.col("division").isNotNull()).join(followed, "id", "left").groupBy("division")
        .agg(F.sum("rows").alias("thefts"), F.coalesce(F.sum(F.when(F.col("followed"), F.col("rows"))), F.lit(0).cast("long")).alias("followed"))
        .withColumn("followed_percent", percent(F.col("followed"), F.col("thefts")))
    )
