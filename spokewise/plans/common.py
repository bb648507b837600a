"""Shared building blocks of the reports: counts, recoveries, shares and top-k.

Every report is one scan of the analysis table and one partial + final hash
aggregate on low-cardinality keys. Shares need a denominator; rather than a
second scan for a scalar subquery, the grouping keeps the rows a report leaves
out (as their own groups) so the total is the sum over the aggregated groups -
a window over a few hundred rows - and the excluded groups are filtered after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokewise.functions.rounding import avg_cost, cost_sum_and_count, percent
from spokewise.schema import RECOVERED



def n() -> Column:
    return F.count(F.lit(1))


def recovered(status: str = "status") -> Column:
    """Rows whose status is exactly RECOVERED."""
    return F.count_if(F.col(status) == RECOVERED)


def rate(num: str, den: str) -> Column:
    return percent(F.col(num), F.col(den))


def total_over_groups(count_col: str) -> Column:
    """Sum of a count column over every aggregated group (the report's denominator)."""
    return F.sum(count_col).over(Window.partitionBy())


def with_total(groups: DataFrame, count_col: str = "theft_count") -> DataFrame:
    """Add ``_all``, the sum of a count column over all groups, for groups of an open vocabulary.

    The sum is a scalar subquery, a distributed aggregate; no task sees all groups.
    """
    return groups.withColumn("_all", groups.agg(F.sum(count_col)).scalar())


def with_cost_mean(aggs: list[Column]) -> list[Column]:
    return aggs + cost_sum_and_count()


__all__ = [
    "avg_cost",
    "n",
    "percent",
    "rate",
    "recovered",
    "top_k_per_group",
    "total_over_groups",
    "with_total",
    "with_cost_mean",
]


def top_k_per_group(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[Column],
    k: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, ranked 1..k without ties.

    A group with very many rows would put all of them in one window task. With
    ``salt_col`` (a column spreading a group's rows), the top ``k`` is first
    taken within each of ``buckets`` hash buckets of it, then among the at most
    ``k * buckets`` survivors per group - exact, because the overall top ``k``
    of a group are each in the top ``k`` of their own bucket.
    """
    if salt_col is not None:
        salted = df.withColumn("_bucket", F.pmod(F.xxhash64(salt_col), F.lit(buckets)))
        first = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
        df = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_bucket")
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
