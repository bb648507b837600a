"""Broken messages, empty topics, brand codes and tied medians (all rows made up)."""

from __future__ import annotations

import glob

import pytest

from spokewise import schema
from spokewise.plans import aliases, pipelines
from spokewise.plans.quantiles import lower_quantile

BROKEN = ['{"a":"1"} junk }', '{"a":"1"}{"b":"2"}', "1 2", '"x" y', "null x", "[1][2]", "", "{", '{"a":"1"},"~"] junk']


def test_export_survives_a_topic_without_reports(spark, tmp_dir):
    uri = f"{tmp_dir}/csv"
    fields = '{"OCC_DATE": "2020-01-01", "LAT_WGS84": "43.6", "LONG_WGS84": "-79.4", "BIKE_MAKE": "gi"}'
    schema_text = "msg_offset long, value string"
    run = pipelines.consume_and_export(spark, spark.createDataFrame([(1, fields)], schema_text), f"{tmp_dir}/a", [uri, f"{uri}2"])
    assert set(run.rows.columns) == {*schema.EXPORT_COLUMNS, "source_file"} - {"geometry"}
    assert run.rows.count() == 1 and spark.read.option("header", True).csv(f"{uri}2").first().bike_make == "GI"
    before = sorted(glob.glob(f"{uri}/*"))
    for bad in ([], [(1, "not json")]):
        run = pipelines.consume_and_export(spark, spark.createDataFrame(bad, schema_text), f"{tmp_dir}/b{len(bad)}", [uri])
        assert run.rows.count() == 0 and sorted(glob.glob(f"{uri}/*")) == before


@pytest.mark.parametrize("first", ["SCOTT", "SCHWINN"])
def test_codes_join_no_brands(spark, first):
    makes = ["SC", "SCOTT", "SCHWINN", "NO", "NORCO", "NORDVIK", "CA", "CANYON", "CANNONDALE"]
    rows = [(m,) for m in makes] + [(first,), ("NORDVIK",), ("CANYON",)] * 5
    got = {r.raw_make: r.proposed_brand for r in aliases.make_alias_discovery(spark.createDataFrame(rows, "bike_make string")).collect()}
    for name in makes:
        if len(name) > 2:
            assert got[name] == name


def test_median_of_tied_values(spark):
    values = [("a", v) for v in [1.0, 2.0] + [5.0] * 6 + [9.0, 10.0]] + [("b", v) for v in (3.0, 1.0, 2.0, 4.0)]
    got = lower_quantile(spark.createDataFrame(values, "g string, v double"), "g", "v").collect()
    assert {r.g: r.quantile for r in got} == {"a": 5.0, "b": 2.0}
