"""JSON messages: strict decoding, quarantine reasons, key profiles and round trips."""

from __future__ import annotations

import glob

from spokewise import schema
from spokewise.plans import jobs, pipelines
from spokewise.sources import csv_io

# Made-up message values for the test.
VALUES = [
    (0, '{"_id": "1", "Occ Date": "2020-01-01", "BIKE_MAKE": " gi "}'),
    (1, '{"_id": "2", "OCC_DATE": "2020-01-02", "bike_make": null, "SOURCE_FILE": "f1"}'),
    (2, ' {"_id": "3", "_id": "4"} '),
    (3, "{'_id': '5'}"),
    (4, '{"_id": "6", "OCC_DATE"'),
    (5, ""),
    (6, None),
    (7, "null"),
    (8, '[{"_id": "7"}]'),
    (9, "42"),
    (10, '{"a": {"b": [1, 2]}, "n": 1.5, "t": true}'),
    (11, '{"_id": "8"} trailing'),
    (12, '[1, 2] x'),
    (13, ' \n{"_id": "9"}\t'),
]


def frame(spark):
    return spark.createDataFrame(
        [(o, o % 3, None, v) for o, v in VALUES], "msg_offset bigint, topic_partition int, arrival_ts timestamp, value string"
    )


def test_csv_scan_keeps_text_and_fails_on_missing_path(spark, tmp_dir):
    import pytest

    raw = spark.createDataFrame([("1", ' a "q", b ', "x\ny"), ("2", None, "")], "id string, t string, u string")
    csv_io.csv_sink(raw, f"{tmp_dir}/csv")
    back = sorted(tuple(r) for r in csv_io.csv_scan(spark, f"{tmp_dir}/csv").collect())
    assert back == [("1", ' a "q", b ', "x\ny"), ("2", "", "")]
    with pytest.raises(Exception):
        csv_io.csv_scan(spark, f"{tmp_dir}/missing").collect()
    sent = pipelines.publish_export(spark, f"{tmp_dir}/csv", f"{tmp_dir}/topic").first().messages_sent
    assert sent == 2


def test_few_files_per_year(spark, tmp_dir):
    rows = spark.range(4000).selectExpr("TIMESTAMP_NTZ'2020-01-01 00:00:00' AS occ_date", "int(2014 + id % 10) AS occ_year", "1.0D AS lat_wgs84", "1.0D AS long_wgs84")
    empty = spark.createDataFrame([], schema.clean_schema([c for c in schema.EXPORT_COLUMNS if c != "geometry"]))
    clean = empty.unionByName(rows, allowMissingColumns=True).repartition(20)
    table = pipelines.load_analysis_table(spark, clean, f"{tmp_dir}/csv", "few_files_test", f"{tmp_dir}/table")
    assert table.count() == 4000 and table.select("occ_year").distinct().count() == 10
    assert len(glob.glob(f"{tmp_dir}/table/occ_year=*/*.parquet")) == 10
    spark.sql("DROP TABLE few_files_test")


def test_topic_laws(spark, sf001):
    quarantined = jobs.quarantine_bad_messages(spark, sf001).count()
    stages = {r.stage: (r.rows, r.columns) for r in jobs.stage_counts(spark, sf001).collect()}
    assert stages["consumed"][0] == stages["raw"][0] + quarantined
    cleaned = jobs.consume_clean_export(spark, sf001)
    assert stages["cleaned"] == (cleaned.count(), len(cleaned.columns))
    assert cleaned.columns[-1] == "source_file" and "geometry" not in cleaned.columns
