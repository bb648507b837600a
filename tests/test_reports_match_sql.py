"""Reports, views, feeds, the cleaner and its parsers, and the message decoders equal their
plain-SQL restatements run by DuckDB.

Run over the regular and the deliberately messy copy of the tables, which
carries nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same, duck
from tests.conftest import data_root
from tests.sql_statements import SQL_STATEMENTS, job

UNORDERED = {
    "map_points", "hotspot_grid", "decode_theft_messages", "multi_bike_incidents", "parse_report_dates",
    "coerce_report_numbers", "normalize_report_text", "clean_theft_reports", "report_null_profile",
    "load_analysis_table", "consume_clean_export", "stage_counts", "theft_surge_alerts",
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.exists(os.path.join(path, "theft_records.parquet")):
        pytest.skip(f"no tables in {path}")
    return path, duck(path)


@pytest.mark.parametrize("name", sorted(SQL_STATEMENTS))
def test_matches_sql(spark, folder, name):
    path, con = folder
    assert_same(job(name)(spark, path), con, SQL_STATEMENTS[name], ordered=name not in UNORDERED)
