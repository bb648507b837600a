"""Gapless numbers within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 1024


def numbered(rows: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add column ``name``: numbers 0, 1, 2, ... within each group of ``keys``, none left out.

    A group is cut into up to ``PARTS`` parts by a hash of the ``order``
    columns; each part is numbered by itself and starts where the parts before
    it end. ``rows`` is read twice, so pass a table that was written before.
    The key columns must not hold nulls.
    """
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)))
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parted.groupBy(*keys, "_part").agg(F.count("*").alias("_rows")).select(
        *keys, "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    inside = Window.partitionBy(*keys, "_part").orderBy(*order)
    return (
        parted.withColumn("_number", F.row_number().over(inside)).join(starts, [*keys, "_part"])
        .withColumn(name, F.col("_start") + F.col("_number") - 1).drop("_part", "_start", "_number")
    )
