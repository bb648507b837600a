"""Whitespace and case normalisation for export text and header names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(text: str | Column) -> Column:
    """Remove all leading and trailing Unicode white space; inner spacing is kept."""
    return F.btrim(_col(text), F.lit(UNICODE_WHITE_SPACE))


def normalize_text(text: str | Column) -> Column:
    """Strip outer white space and upper-case; ``''`` stays ``''`` and null stays null."""
    return F.upper(strip(text))


def normalize_name(name: str) -> str:
    """Header name as the cleaner uses it: stripped, lower-cased, each space made ``_``."""
    return name.strip().lower().replace(" ", "_")


def normalize_name_col(name: str | Column) -> Column:
    """:func:`normalize_name` as a column expression, for keys found in messages."""
    return F.replace(F.lower(strip(name)), F.lit(" "), F.lit("_"))
