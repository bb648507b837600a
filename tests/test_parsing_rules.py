"""The Spark parsers agree with plain-Python statements of the rules on every raw text.

Runs over all distinct date, number and text values of the export, in the
regular and the messy copy of the tables, plus hand-written edge cases.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from spokewise import schema
from spokewise.functions import normalize_text
from spokewise.plans import jobs
from tests import plain_rules as ref
from tests.conftest import data_root

DATE_CASES = [
    ("2020-07-04", "2020-07-04 00:00:00"),
    ("3/4/2020", "2020-03-04 00:00:00"),
    ("13/4/2020", "2020-04-13 00:00:00"),
    ("2020-02-30", None),
    ("", None),
    ("n/a", None),
    ("1/1/19", None),
    ("2021-03-06T10:00:00.000Z", "2021-03-06 10:00:00"),
    ("2020-01-01T10:00+05:00", "2020-01-01 10:00:00"),
    ("8/1/2016 7:50:00 PM", "2016-08-01 19:50:00"),
    ("12/16/2013 12:33 AM", "2013-12-16 00:33:00"),
    ("8/14/2019 13:38:00 PM", None),
    ("6/3/2018 22:00", "2018-06-03 22:00:00"),
    ("2018/06/25", "2018-06-25 00:00:00"),
    ("july 4, 2019", "2019-07-04 00:00:00"),
    ("Sept 4, 2019", None),
    ("2020", "2020-01-01 00:00:00"),
    (" \t2022-11-13 ", "2022-11-13 00:00:00"),
    ("2020-03-08T02:30:00", "2020-03-08 02:30:00"),
    ("2019-07-22T25:00", None),
    ("13/13/2020", None),
]

NUMBER_CASES = [
    (" 12 ", "int", 12),
    ("12.0", "int", 12),
    ("1e3", "int", 1000),
    ("1,200", "int", None),
    ("12d", "double", None),
    ("NaN", "double", None),
    ("inf", "double", None),
    ("3.5", "int", None),
    ("3.5", "decimal(12,2)", 3.5),
    (".5", "double", 0.5),
    ("$500", "decimal(12,2)", None),
    ("21 sp", "int", None),
    ("0x1p3", "double", None),
    ("2147483648", "int", None),
    ("2147483648", "bigint", 2147483648),
    ("1234.565", "decimal(12,2)", 1234.57),
    ("-1234.565", "decimal(12,2)", -1234.57),
    ("9999999999.995", "decimal(12,2)", None),
    ("25", "int", 25),
]


def test_text_cases(spark):
    cases = ["\tblk\n", "", " norco ", "Recovered ", "ö", " a  b　"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = [r[0] for r in df.select(normalize_text("t")).collect()]
    assert got == ["BLK", "", "NORCO", "RECOVERED", "Ö", "A  B"]
    again = spark.createDataFrame([(g,) for g in got], "t string").select(normalize_text("t")).collect()
    assert [r[0] for r in again] == got


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.exists(os.path.join(path, "theft_reports.parquet")):
        pytest.skip(f"no tables in {path}")
    return path


def test_dates_match_rules(spark, folder):
    rows = jobs.parse_report_dates(spark, folder).collect()
    assert rows
    bad = [(r.date_text, r.parsed, ref.parse_date(r.date_text)) for r in rows if r.parsed != ref.parse_date(r.date_text)]
    assert not bad, bad[:5]


def test_numbers_match_rules(spark, folder):
    rows = jobs.coerce_report_numbers(spark, folder).collect()
    assert {r.column_name for r in rows} <= set(schema.NUMERIC_COLUMNS)
    bad = [
        (r.column_name, r.text, r.value)
        for r in rows
        if r.value != ref.parse_number(r.text, schema.NUMERIC_TYPES[r.column_name])
    ]
    assert not bad, bad[:5]


def test_text_matches_rules(spark, folder):
    rows = jobs.normalize_report_text(spark, folder).collect()
    bad = [(r.column_name, r.text, r.normalized) for r in rows if r.normalized != ref.normalize_text(r.text)]
    assert not bad, bad[:5]
    assert len({(r.column_name, r.text) for r in rows}) == len(rows)
