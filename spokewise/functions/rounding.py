"""Exact ratios and means rounded half away from zero to two decimals.

Reports state shares, rates and average values to the cent. Floating-point
``round(a * 100.0 / b, 2)`` drifts at ties (201 of 20,000 is 1.005 exactly, but
1.00499... in binary), and decimal division rounds twice. These helpers work in
integers instead: ``floor((|a| * 20000 + b) / (2 * b))`` hundredths, then one
division by 100, which gives the double nearest the exact two-decimal answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _int_div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def percent(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded half away from zero to 2 decimals (double).

    Null when ``whole`` is null or zero. Both arguments are counts (bigint).
    """
    hundredths = F.signum(part).cast("long") * _int_div(F.abs(part) * 20000 + whole, whole * 2)
    return F.when(whole > 0, hundredths.cast("double") / 100.0)


def mean_cents(total: Column, count: Column) -> Column:
    """Exact mean ``total / count`` of a money column rounded to cents, as double.

    ``total`` is the decimal sum of a ``decimal(p, 2)`` column and ``count`` the
    number of non-null values summed. Null when there is nothing to average.
    """
    cents = F.signum(total).cast("long") * _int_div(F.abs(total) * 200 + count, count * 2)
    return F.when(count > 0, cents.cast("double") / 100.0)


def cost_sum_and_count(cost: str = "bike_cost") -> list[Column]:
    """Aggregates feeding :func:`mean_cents`: exact decimal sum and non-null count."""
    return [F.sum(cost).alias("_cost_sum"), F.count(cost).alias("_cost_n")]


def avg_cost(alias: str) -> Column:
    """Rounded mean cost from the columns made by :func:`cost_sum_and_count`."""
    return mean_cents(F.col("_cost_sum"), F.col("_cost_n")).alias(alias)
