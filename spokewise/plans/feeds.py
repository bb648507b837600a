"""Tables a dashboard reads: filtered master rows, map points, trends, breakdowns."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.labels import month_number
from spokewise.plans.common import n, recovered

FILTER_COLUMNS = ("occ_year", "division", "bike_type", "status", "season", "time_of_day")


def dashboard_filter(master: DataFrame, **allowed: Iterable | None) -> DataFrame:
    """Rows of the master table passing every given filter (value in the allowed list).

    Filters are keyword arguments named after ``FILTER_COLUMNS``; a filter not
    given (or ``None``) passes every row, and a null value never passes. The
    predicates are plain ``IN`` lists, so on a stored table they reach the scan.
    """
    unknown = set(allowed) - set(FILTER_COLUMNS)
    if unknown:
        raise ValueError(f"unknown dashboard filters: {sorted(unknown)}")
    out = master
    for col, values in allowed.items():
        if values is not None:
            out = out.where(F.col(col).isin(list(values)))
    return out


def map_points(t: DataFrame) -> DataFrame:
    """One point per distinct exact coordinate pair, with its number of thefts."""
    return t.groupBy("latitude", "longitude").agg(n().alias("theft_count"))


def time_series(t: DataFrame) -> DataFrame:
    """Thefts per year and month with the month's calendar number, in calendar order."""
    return (
        t.where(F.col("occ_year").isNotNull() & F.col("occ_month").isNotNull())
        .groupBy("occ_year", "occ_month")
        .agg(n().alias("theft_count"))
        .select("occ_year", "occ_month", month_number("occ_month").alias("month_number"), "theft_count")
        .orderBy("occ_year", F.asc_nulls_last("month_number"), "occ_month")
    )


BREAKDOWN_DIMENSIONS = ("division", "premises", "bike_type")


def breakdown(t: DataFrame, dim: str) -> DataFrame:
    """Theft counts by one dimension (division, premises or bike type), largest first."""
    if dim not in BREAKDOWN_DIMENSIONS:
        raise ValueError(f"breakdown dimension must be one of {BREAKDOWN_DIMENSIONS}")
    return t.groupBy(dim).agg(n().alias("theft_count")).orderBy(F.desc("theft_count"), F.asc_nulls_first(dim))


def theft_breakdown(t: DataFrame, dims: Iterable[str] = BREAKDOWN_DIMENSIONS) -> DataFrame:
    """Theft counts by each of several dimensions, in one long table.

    One scan: the dimensions are grouping sets of a single aggregate (Spark
    expands each row once per dimension before the partial aggregate), so the
    table is read once however many dimensions are asked for. A null value is
    a group of its own, told apart from the grouping-set filler by ``grouping``.
    """
    dims = list(dims)
    sets = [[d] for d in dims]
    grouped = t.groupingSets(sets, *dims).agg(
        n().alias("theft_count"), *[F.grouping(d).alias(f"_g_{d}") for d in dims]
    )
    dimension = None
    value = None
    for d in dims:
        here = F.col(f"_g_{d}") == 0
        dimension = (F.when if dimension is None else dimension.when)(here, F.lit(d))
        value = (F.when if value is None else value.when)(here, F.col(d).cast("string"))
    return grouped.select(dimension.alias("dimension"), value.alias("value"), "theft_count").orderBy(
        "dimension", F.desc("theft_count"), F.asc_nulls_first("value")
    )


def dashboard_cube(master: DataFrame) -> DataFrame:
    """The dashboard's figures for every setting of its six filters, each set to one value or left open.

    ``filters_set`` names the filters that are set; it tells a null in the data
    from an open filter. Rows are counted once per full setting; only these
    counts are then combined for the settings with open filters.
    """
    full = master.groupBy(*FILTER_COLUMNS).agg(
        F.count("*").alias("thefts"), recovered().alias("recovered"), F.count("bike_cost").alias("priced"), F.sum("bike_cost").alias("total_value")
    )
    named = F.concat_ws(",", *(F.when(F.grouping(c) == 0, c) for c in FILTER_COLUMNS))
    return full.cube(*FILTER_COLUMNS).agg(
        named.alias("filters_set"), *(F.sum(c).alias(c) for c in ("thefts", "recovered", "priced")), F.sum("total_value").cast("decimal(22,2)").alias("total_value")
    ).select("filters_set", *FILTER_COLUMNS, "thefts", "recovered", "priced", "total_value")
