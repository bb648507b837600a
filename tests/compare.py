"""Compare a Spark result with the same query run by DuckDB over the same Parquet files."""

from __future__ import annotations

import decimal
import math

import duckdb

TABLES = ("theft_records", "theft_reports", "theft_messages")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows(values) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in values]


def assert_same(df, con, sql: str, ordered: bool = True) -> None:
    got = rows(df.collect())
    cur = con.execute(sql)
    names = [c[0] for c in cur.description]
    exp = rows(cur.fetchall())
    assert df.columns == names
    if ordered:
        assert got == exp
    else:
        assert sorted(got, key=repr) == sorted(exp, key=repr)
