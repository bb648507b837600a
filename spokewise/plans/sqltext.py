"""Fragments of DuckDB SQL for the plain-SQL statements kept beside each report.

The statements restate each report in plain SQL for an independent engine; these fragments spell out the exact rounding the reports use
(half away from zero, from exact integers) so every statement reads alike.
"""

from __future__ import annotations


def pct(num: str, den: str) -> str:
    """``num * 100 / den`` rounded half away from zero to 2 decimals (counts)."""
    return f"CAST((({num}) * 20000 + ({den})) // (2 * ({den})) AS DOUBLE) / 100"


REC = "count(*) FILTER (WHERE status = 'RECOVERED')"
