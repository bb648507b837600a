"""Batch pipelines: clean the export, drain and clean the topic, load the table.

Each pipeline materialises its cleaned rows once (a Parquet table under the
checkpoint folder, which also cuts lineage so a lost executor recomputes from
there), then derives every side output - null profile, stage shapes,
quarantined rows, CSV exports - from that copy instead of re-cleaning.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spokewise import schema
from spokewise.operators import cleaning, quality
from spokewise.plans.parsing import CLEAN_THEFT_REPORTS_SQL, clean_rows_sql, strip_sql
from spokewise.sources import csv_io, messages as msg
from spokewise.sources.tables import write_counted, write_side_table

log = logging.getLogger(__name__)

# Columns the topic's objects carry, by normalised name (the export's plus the producer's file name).
TOPIC_COLUMNS = schema.EXPORT_COLUMNS + ["source_file"]


@dataclass
class CleanRun:
    """Cleaned rows and the side outputs reported with them."""

    rows: DataFrame
    null_profile: DataFrame | None = None
    stages: DataFrame | None = None
    quarantined: DataFrame | None = None


def _log_table(title: str, df: DataFrame) -> None:
    log.info("%s: %s", title, [tuple(r) for r in df.collect()])


def clean_export(raw: DataFrame, out_dir: str, profile: bool = True) -> CleanRun:
    """Clean a raw export, store the rows and (by default) report missing values per column."""
    rows = write_side_table(cleaning.clean_incidents(raw), f"{out_dir}/cleaned")
    if not profile:
        return CleanRun(rows=rows)
    nulls = write_side_table(quality.null_profile(rows), f"{out_dir}/null_profile")
    _log_table("missing values after cleaning", nulls)
    return CleanRun(rows=rows, null_profile=nulls)


def stage_shapes(spark: SparkSession, counts: dict[str, int], columns: int, cleaned: int, cleaned_columns: int) -> DataFrame:
    """Rows and columns consumed, decoded to raw rows, and left after cleaning."""
    shapes = [("consumed", counts["rows"], 1), ("raw", counts["objects"], columns), ("cleaned", cleaned, cleaned_columns)]
    return spark.createDataFrame(shapes, "stage string, rows bigint, columns int")


def _clean_topic(messages_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame, dict[str, int], int]:
    """The topic decoded into a table at ``path``, its cleaned rows, message counts, and the number of columns they name.

    Cleaned rows have the export's columns and the producer's file name, and
    any further column that a message brings.
    """
    decoded, counts = msg.store_decoded(messages_df, path)
    objects = decoded.where(F.col("reason").isNull())
    spellings = msg.discover_spellings(objects)
    raw = msg.to_raw_rows(objects, msg.order_columns({*TOPIC_COLUMNS, *spellings}), spellings)
    return decoded, cleaning.clean_incidents(raw), counts, len(spellings)


def consume_and_export(
    spark: SparkSession,
    messages_df: DataFrame,
    out_dir: str,
    destinations: list[str],
) -> CleanRun:
    """Drain messages, set bad ones aside, clean the rest and overwrite CSV exports.

    The topic is decoded once, into a table from which good and bad messages are
    read. With no usable message the destinations are left untouched. Every
    write raises on failure (nothing is only printed).
    """
    decoded, clean, counts, n_columns = _clean_topic(messages_df, f"{out_dir}/decoded")
    quarantined = write_side_table(decoded.where(F.col("reason").isNotNull()).drop("_fields"), f"{out_dir}/quarantine")
    n_rows = write_counted(clean, lambda c: c.write.mode("overwrite").parquet(f"{out_dir}/cleaned"))["rows"]
    rows = spark.read.schema(clean.schema).parquet(f"{out_dir}/cleaned")
    stages = write_side_table(stage_shapes(spark, counts, n_columns, n_rows, len(clean.columns)), f"{out_dir}/stages")
    _log_table("stage shapes", stages)
    profile = write_side_table(quality.null_profile(rows), f"{out_dir}/null_profile")
    _log_table("missing values after cleaning", profile)
    if counts["objects"]:
        for uri in destinations:
            csv_io.csv_sink(rows, uri)
    else:
        log.info("no usable messages; exports left untouched")
    return CleanRun(rows=rows, null_profile=profile, stages=stages, quarantined=quarantined)


def load_analysis_table(
    spark: SparkSession,
    clean: DataFrame,
    csv_uri: str,
    table_name: str | None = None,
    table_path: str | None = None,
    partition_by: tuple[str, ...] = ("occ_year",),
) -> DataFrame:
    """Bulk-load cleaned rows, via their CSV export, into the typed analysis table.

    The cleaned rows are exported as CSV, read back with the cleaned types,
    renamed and projected to the 18 analysis columns; missing text becomes
    ``''`` (CSV cannot tell empty from missing). With ``table_name`` the result
    is saved to the catalog, replacing the table (at ``table_path`` if given),
    partitioned by ``partition_by`` - by default the occurrence year, so the
    year-range reports read only the partitions they need. Rows are gathered by
    these columns before they are written and large groups are spread over
    several tasks, so the number of files follows the size of the table.
    """
    csv_io.csv_sink(clean, csv_uri)
    loaded = csv_io.csv_read_typed(spark, csv_uri, schema.clean_schema(clean.columns))
    table = cleaning.to_analysis_table(loaded)
    text_cols = [f.name for f in schema.ANALYSIS_SCHEMA.fields if isinstance(f.dataType, T.StringType)]
    table = table.fillna("", subset=text_cols)
    if table_name:
        gathered = table.hint("rebalance", *[F.col(c) for c in partition_by]) if partition_by else table
        writer = gathered.write.mode("overwrite").format("parquet").partitionBy(*partition_by)
        if table_path:
            writer = writer.option("path", table_path)
        writer.saveAsTable(table_name)
        return spark.table(table_name).select(*schema.ANALYSIS_COLUMNS)
    return table


def stage_counts(messages_df: DataFrame, out_dir: str) -> DataFrame:
    """Shapes of a batch clean of the topic, without any export; the topic is decoded once, into a table in ``out_dir``."""
    _, cleaned, counts, n_columns = _clean_topic(messages_df, f"{out_dir}/decoded")
    return stage_shapes(messages_df.sparkSession, counts, n_columns, cleaned.count(), len(cleaned.columns))


def publish_export(
    spark: SparkSession, csv_path: str, topic: str, kafka_servers: str | None = None
) -> DataFrame:
    """Publish a headed CSV export to a topic, one unkeyed JSON message per record.

    Every value is read as text (no inference), missing fields become ``''``,
    and nothing is de-duplicated, validated or reordered. A missing CSV path is
    an error. Returns one row: ``messages_sent``, the number of messages written.
    """
    raw = csv_io.csv_scan(spark, csv_path)
    sent = msg.topic_publish(msg.json_encode(raw), topic, kafka_servers)
    return spark.createDataFrame([(sent,)], "messages_sent bigint")


def _loaded_column_sql(field) -> str:
    source = {v: k for k, v in schema.ANALYSIS_RENAMES.items()}.get(field.name, field.name)
    if isinstance(field.dataType, T.StringType):
        return f"coalesce({source}, '') AS {field.name}"
    if isinstance(field.dataType, T.TimestampNTZType):
        return f"date_trunc('second', {source}) AS {field.name}"
    return f"{source} AS {field.name}" if source != field.name else field.name


LOAD_ANALYSIS_TABLE_SQL = f"""
WITH clean AS ({CLEAN_THEFT_REPORTS_SQL})
SELECT {", ".join(_loaded_column_sql(f) for f in schema.ANALYSIS_SCHEMA.fields)} FROM clean
"""


# -- the topic clean stated in DuckDB SQL (table ``theft_messages``) ----------------------

def _topic_value_sql(column: str) -> str:
    """Text of ``column`` in a message: the first non-null value in sorted spelling order."""
    spelled = (
        f"list_filter(list_sort(json_keys(value)), lambda k: "
        f"replace(lower({strip_sql('k')}), ' ', '_') = '{column}')"
    )
    return (
        f"list_filter(list_transform({spelled}, lambda k: json_extract_string(value, '$.\"' || k || '\"')),"
        f" lambda x: x IS NOT NULL)[1]"
    )


CONSUME_CLEAN_EXPORT_SQL = f"""
WITH objects AS ({msg.JSON_OBJECTS_SQL})
{clean_rows_sql(TOPIC_COLUMNS, _topic_value_sql, "objects")}
"""

STAGE_COUNTS_SQL = f"""
WITH objects AS ({msg.JSON_OBJECTS_SQL}),
names AS (SELECT DISTINCT replace(lower({strip_sql('k')}), ' ', '_') AS c FROM (SELECT unnest(json_keys(value)) AS k FROM objects)),
cleaned AS ({CONSUME_CLEAN_EXPORT_SQL})
SELECT 'consumed' AS stage, (SELECT count(*) FROM theft_messages) AS rows, CAST(1 AS INTEGER) AS columns
UNION ALL SELECT 'raw', (SELECT count(*) FROM objects), CAST((SELECT count(*) FROM names) AS INTEGER)
UNION ALL SELECT 'cleaned', (SELECT count(*) FROM cleaned), CAST({len(TOPIC_COLUMNS) - 1} AS INTEGER)
"""
