"""Match bikes handed in as found property with earlier reports of stolen ones.

A popular model has many found and many stolen bikes; their pairs are never
formed. What a found bike needs to know depends only on its make, model and
time: how many incidents there were up to then, and which was the last. So all
times of a model are put in order once, with running figures, and each found
bike looks its own time up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise import schema
from spokewise.functions.labels import make_clean

FOUND = "PROPERTY - FOUND"
KEYS = ["make", "bike_model", "occ_date"]


def match_found_bikes(clean: DataFrame) -> DataFrame:
    """For every found bike among cleaned reports: earlier incidents with a stolen bike of its make and model, and the latest one.

    Makes are compared by standard brand; an unknown make or a missing model
    matches nothing. Of incidents at one time the smallest number counts as the
    latest. Every found row is kept, matched or not. ``clean`` is read several
    times, so pass a stored table.
    """
    rows = clean.withColumn("make", make_clean("bike_make"))
    is_found = F.coalesce(F.col("primary_offence") == FOUND, F.lit(False))
    comparable = (F.col("make") != "UNKNOWN") & (F.col("bike_model") != "")
    found = rows.where(is_found)
    stolen = rows.where(~is_found & comparable & (F.col("status") == schema.STOLEN) & F.col("event_unique_id").isNotNull())
    # An incident counts from its first time on.
    begun = stolen.groupBy("make", "bike_model", "event_unique_id").agg(F.min("occ_date").alias("occ_date"))
    none, no_incident = F.lit(0).alias("begun"), F.lit(None).cast("string").alias("incident")
    times = (
        begun.select(*KEYS, F.lit(1).alias("begun"), no_incident)
        .unionAll(stolen.select(*KEYS, none, F.col("event_unique_id").alias("incident")))
        .unionAll(found.where(comparable).select(*KEYS, none, no_incident))
        .groupBy(*KEYS).agg(F.sum("begun").alias("begun"), F.min("incident").alias("incident"))
    )
    upto = Window.partitionBy("make", "bike_model").orderBy("occ_date")
    last = F.last(F.when(F.col("incident").isNotNull(), F.struct("incident", "occ_date")), ignorenulls=True).over(upto)
    known = times.select(*KEYS, F.sum("begun").over(upto).alias("incidents"), last.alias("last"))
    return found.join(known, KEYS, "left").select(
        F.col("_id").alias("found_id"), F.col("event_unique_id").alias("found_event"), F.coalesce("incidents", F.lit(0).cast("long")).alias("matching_incidents"),
        F.col("last.incident").alias("latest_incident"), F.col("last.occ_date").alias("latest_occ_date"),
    )
