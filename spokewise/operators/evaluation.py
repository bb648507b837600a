"""Compute derived columns once, before filters that test them.

Spark's optimizer moves a filter below the projection that computes the
columns it tests, substituting each column's full expression. For cheap
columns that is a win; for expensive ones (JSON decoding, date parsing) the
expression then runs twice per row - once in the filter, once in the
projection. Passing the row through a one-element ``inline`` generator makes
its columns generator output, which no filter can be moved below, so each
expression is evaluated exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame) -> DataFrame:
    """``df`` unchanged, but later filters test its computed values instead of recomputing them."""
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))


def row_digest(columns: list[str]) -> Column:
    """128 bits that stand for a row's values in ``columns``: equal rows (nulls equal nulls) have equal digests."""
    cols = [F.col(f"`{c}`") for c in columns]
    # Hashes skip nulls, so where they are is hashed as well.
    nulls = F.array(*[c.isNull() for c in cols])
    return F.struct(F.xxhash64(nulls, *cols).alias("a"), F.xxhash64(*reversed(cols), nulls).alias("b"))
