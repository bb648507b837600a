"""Column expressions: parsing, normalisation, labels and exact rounding."""
from spokewise.functions.labels import (
    day_night,
    make_clean,
    month_number,
    price_band,
    season,
    season_default_fall,
    time_of_day,
    time_period,
)
from spokewise.functions.rounding import mean_cents, percent
from spokewise.functions.text import normalize_name, normalize_name_col, normalize_text, strip

__all__ = [
    "day_night",
    "make_clean",
    "mean_cents",
    "month_number",
    "normalize_name",
    "normalize_name_col",
    "normalize_text",
    "percent",
    "price_band",
    "season",
    "season_default_fall",
    "strip",
    "time_of_day",
    "time_period",
]
