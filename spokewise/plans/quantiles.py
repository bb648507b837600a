"""Exact per-group order statistics without sorting a whole group in one task.

An exact median needs the value of one rank of each group. Sorting every
group in a window would send a group holding a third of all rows to a single
task. Instead a mergeable quantile sketch (``percentile_approx``, rank error at
most ``n / accuracy``) brackets the wanted rank; rows below the bracket are only
counted (a partial aggregate), and only the few distinct values inside the
bracket are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lower_quantile(
    df: DataFrame, group: str, value: str, q: float = 0.5, alias: str = "quantile", accuracy: int = 100000
) -> DataFrame:
    """Per group, the smallest ``value`` with at least ``q`` of the group's values at or below it.

    That is the value of rank ``ceil(q * n)`` in ascending order (the lower
    median for ``q = 0.5``). Null values are ignored. Returns ``(group, alias)``.
    """
    vals = df.where(F.col(value).isNotNull()).select(group, value)
    margin = 2.0 / accuracy
    lo_q, hi_q = max(q - margin, 0.0), min(q + margin, 1.0)
    stats = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [lo_q, hi_q], accuracy).alias("_br"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
    )
    stats = stats.select(
        group,
        F.greatest(F.ceil(F.col("_n") * F.lit(q)), F.lit(1)).cast("long").alias("_rank"),
        (F.col("_min") if lo_q == 0.0 else F.col("_br")[0]).alias("_lo"),
        (F.col("_max") if hi_q == 1.0 else F.col("_br")[1]).alias("_hi"),
    )
    tagged = vals.join(stats, on=group)
    below = tagged.where(F.col(value) < F.col("_lo")).groupBy(group).agg(F.count(F.lit(1)).alias("_below"))
    inside = tagged.where(F.col(value).between(F.col("_lo"), F.col("_hi")))
    # Equal values are counted first, so ties at the median are one row however many there are.
    counted = inside.groupBy(group, value, "_rank").agg(F.count(F.lit(1)).alias("_rows"))
    upto = F.sum("_rows").over(Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0))
    wanted = F.col("_rank") - F.coalesce(F.col("_below"), F.lit(0))
    picked = (
        counted.withColumn("_upto", upto).join(below, on=group, how="left")
        .where((F.col("_upto") >= wanted) & (F.col("_upto") - F.col("_rows") < wanted))
        .select(group, F.col(value).alias(alias))
    )
    return picked
