"""Derived labels: standard brand, seasons, time-of-day buckets, price bands.

The brand alias table and the bucket boundaries are the published rules of the
analysis; they are kept as plain data here so they can be read and amended.
Two season rules and three hour rules coexist on purpose: the views and some
reports use different ones, and each report keeps its own.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard brand -> raw make spellings (compared trimmed and upper-cased).
# Null also maps to UNKNOWN.
MAKE_ALIASES = {
    "GIANT": ["GI", "GIANT BICYCLE", "GIANT"],
    "TREK": ["TR", "TREK BICYCLE", "TREK"],
    "NORCO": ["NO", "NORCO"],
    "CCM": ["CC", "CCM"],
    "SUPERCYCLE": ["SU", "SUPERCYCLE"],
    "RALEIGH": ["RA", "RALEIGH"],
    "SPECIALIZED": ["SP", "SPECIALIZED"],
    "CANNONDALE": ["CA", "CANNONDALE"],
    "SCHWINN": ["SC", "SCHWINN"],
    "UNKNOWN": ["OT", "OTHER", "UNKNOWN MAKE", "UK", "?", ""],
}

# English month names in calendar order.
MONTHS = [
    "JANUARY", "FEBRUARY", "MARCH", "APRIL", "MAY", "JUNE",
    "JULY", "AUGUST", "SEPTEMBER", "OCTOBER", "NOVEMBER", "DECEMBER",
]

# Season -> months (upper case).
SEASON_MONTHS = {
    "Winter": ["DECEMBER", "JANUARY", "FEBRUARY"],
    "Spring": ["MARCH", "APRIL", "MAY"],
    "Summer": ["JUNE", "JULY", "AUGUST"],
    "Fall": ["SEPTEMBER", "OCTOBER", "NOVEMBER"],
}

# Declared-value bands: (label, lower bound inclusive); the last is open-ended.
PRICE_BANDS = [("0-249", None), ("250-499", 250), ("500-999", 500), ("1000-2499", 1000), ("2500+", 2500)]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def make_clean(make: str | Column = "bike_make") -> Column:
    """Standard brand of a raw make; unlisted makes pass through trimmed and upper-cased."""
    key = F.upper(F.trim(_col(make)))
    expr = F.when(_col(make).isNull(), F.lit("UNKNOWN"))
    for brand, spellings in MAKE_ALIASES.items():
        expr = expr.when(key.isin(spellings), F.lit(brand))
    return expr.otherwise(key)


def season(month: str | Column = "occ_month") -> Column:
    """Season of a month name (any case); anything else, or null, is ``Unknown``."""
    key = F.upper(_col(month))
    expr = None
    for name, months in SEASON_MONTHS.items():
        expr = (F.when if expr is None else expr.when)(key.isin(months), F.lit(name))
    return expr.otherwise(F.lit("Unknown"))


def season_default_fall(month: str | Column = "occ_month") -> Column:
    """Winter, Spring and Summer as :func:`season`; every other value is ``Fall``."""
    key = F.upper(_col(month))
    return (
        F.when(key.isin(SEASON_MONTHS["Winter"]), F.lit("Winter"))
        .when(key.isin(SEASON_MONTHS["Spring"]), F.lit("Spring"))
        .when(key.isin(SEASON_MONTHS["Summer"]), F.lit("Summer"))
        .otherwise(F.lit("Fall"))
    )


def time_of_day(hour: str | Column = "occ_hour") -> Column:
    """6-11 Morning, 12-16 Afternoon, 17-20 Evening; all else, null included, Night."""
    h = _col(hour)
    return (
        F.when(h.between(6, 11), F.lit("Morning"))
        .when(h.between(12, 16), F.lit("Afternoon"))
        .when(h.between(17, 20), F.lit("Evening"))
        .otherwise(F.lit("Night"))
    )


def time_period(hour: str | Column = "occ_hour") -> Column:
    """Broad period with clock ranges: 6-11, 12-17, 18-21, else night."""
    h = _col(hour)
    return (
        F.when(h.between(6, 11), F.lit("Morning (6am-12pm)"))
        .when(h.between(12, 17), F.lit("Afternoon (12pm-6pm)"))
        .when(h.between(18, 21), F.lit("Evening (6pm-10pm)"))
        .otherwise(F.lit("Night (10pm-6am)"))
    )


def day_night(hour: str | Column = "occ_hour") -> Column:
    """Hours 6-17 are daytime; every other hour is evening or night."""
    return F.when(_col(hour).between(6, 17), F.lit("Daytime (6am-6pm)")).otherwise(
        F.lit("Evening/Night (6pm-6am)")
    )


def month_number(month: str | Column = "occ_month") -> Column:
    """Calendar number 1-12 of an English month name (any case), else null."""
    pos = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.upper(_col(month)))
    return F.when(pos > 0, pos.cast("int"))


def price_band(cost: str | Column = "bike_cost") -> Column:
    """Declared-value band; null cost is ``UNKNOWN``, zero falls in the lowest band."""
    c = _col(cost)
    expr = F.when(c.isNull(), F.lit("UNKNOWN"))
    for label, low in reversed(PRICE_BANDS[1:]):
        expr = expr.when(c >= low, F.lit(label))
    return expr.otherwise(F.lit(PRICE_BANDS[0][0]))
