"""Streaming jobs over the message topic.

All jobs run with ``trigger(availableNow=True)``: each run drains what is in
the topic now and stops, and the checkpoint makes the next run resume after
the last committed batch. Outputs are exactly-once: the Parquet file sink is
transactional, and ``foreachBatch`` writers overwrite one folder per batch id,
so a batch replayed after a failure replaces its own earlier attempt.

Stateful steps (de-duplication, running counts) keep their state in the
checkpoint with the RocksDB state store, so state may outgrow memory. Replays
can arrive years apart, so de-duplication uses no watermark; the ingest
monitor, keyed by arrival hour, bounds its state with a lateness limit.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise import schema
from spokewise.operators import cleaning
from spokewise.operators.evaluation import row_digest
from spokewise.plans.pipelines import CONSUME_CLEAN_EXPORT_SQL
from spokewise.sources import messages as msg
from spokewise.sources.csv_io import csv_sink

STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Columns of a decoded message before cleaning: the export's plus what producers add.
STREAM_COLUMNS = schema.EXPORT_COLUMNS + ["source_file"]


@contextlib.contextmanager
def rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Start queries inside this block with the RocksDB state store.

    The provider is recorded in each query's checkpoint, so the session setting
    is restored once the queries have started.
    """
    before = spark.conf.get(STATE_STORE_CONF, None)
    spark.conf.set(STATE_STORE_CONF, ROCKSDB)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE_CONF)
        else:
            spark.conf.set(STATE_STORE_CONF, before)


def _drain(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def batch_folder_writer(path: str):
    """``foreachBatch`` function writing each batch to ``path/batch=<id>`` (idempotent)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, path: str, row_schema) -> DataFrame:
    """All rows written by :func:`batch_folder_writer`, with the ``batch`` number."""
    full = row_schema.add("batch", "long") if "batch" not in row_schema.fieldNames() else row_schema
    return spark.read.schema(full).option("basePath", path).parquet(f"{path}/batch=*")


def latest_per_key(spark: SparkSession, path: str, row_schema, keys: list[str]) -> DataFrame:
    """Collapse an update log to the last written row of each key."""
    from pyspark.sql import types as T

    row_schema = T.StructType(list(row_schema.fields))
    log = read_batches(spark, path, row_schema)
    values = [c for c in row_schema.fieldNames() if c not in keys and c != "batch"]
    last = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_v"))
    return last.select(*keys, *[F.col("_v")[c].alias(c) for c in values])


def _empty_if_missing(spark: SparkSession, path: str, row_schema, build) -> DataFrame:
    try:
        return build()
    except Exception as err:  # nothing written yet: no batch ever ran
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], row_schema)
        raise


# -- consumption -------------------------------------------------------------------


def resume_messages(stream: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Append every new message to ``output`` exactly once; returns all delivered so far."""
    _drain(stream.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return stream.sparkSession.read.schema(schema.MESSAGE_SCHEMA).parquet(output)


# -- replay removal -------------------------------------------------------------------

DEDUP_SCHEMA = "object_key string, first_offset bigint, value string, copies bigint"


def object_key(fields: Column) -> Column:
    """Digest of a decoded object that ignores key order and JSON spacing."""
    canonical = F.to_json(F.array_sort(msg.field_entries(fields)))
    return F.sha2(canonical, 256)


def dedup_reports(stream: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """One row per distinct decoded object: first offset, its value text, number of copies.

    A streaming aggregate keyed by the object's digest; each batch's updated
    keys go to an update log, collapsed to the latest row per key on read.
    """
    spark = stream.sparkSession
    objects = msg.classify(stream).where(F.col("reason").isNull())
    grouped = objects.groupBy(object_key(F.col("_fields")).alias("object_key")).agg(
        F.min(F.struct("msg_offset", "value")).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    updates = grouped.select("object_key", F.col("_first.msg_offset").alias("first_offset"),
                             F.col("_first.value").alias("value"), "copies")
    with rocksdb_state(spark):
        _drain(updates.writeStream.outputMode("update").foreachBatch(batch_folder_writer(output)), checkpoint)
    row_schema = spark.createDataFrame([], DEDUP_SCHEMA).schema
    final = _empty_if_missing(spark, output, row_schema,
                              lambda: latest_per_key(spark, output, row_schema, ["object_key"]))
    return final.select("first_offset", "value", "copies")


# -- clean and append ------------------------------------------------------------------


def decoded_rows(stream: DataFrame, columns: list[str] = STREAM_COLUMNS) -> DataFrame:
    """Decode a message stream to raw text rows (fixed columns) plus bad-message fields."""
    settled, values = msg.with_column_values(msg.classify(stream), columns)
    return settled.select(
        "msg_offset", "topic_partition", "arrival_ts", "value", "reason",
        *[values[c].alias(c) for c in columns],
    )


def clean_incident_stream(stream: DataFrame, columns: list[str] = STREAM_COLUMNS) -> DataFrame:
    """Cleaned, de-duplicated incident rows of a message stream (stateful, no watermark)."""
    rows = decoded_rows(stream, columns).where(F.col("reason").isNull()).select(*columns)
    clean = cleaning.clean_rows(rows)
    return clean.withColumn("_digest", row_digest(clean.columns)).dropDuplicates(["_digest"]).drop("_digest")


def clean_incidents_to_table(
    stream: DataFrame,
    checkpoint: str,
    table: str,
    quarantine: str,
    replay_window: str | None = None,
) -> DataFrame:
    """Append cleaned rows, once per distinct row across all runs, and set bad messages aside.

    One query reads the topic once: good messages are cleaned, bad ones keep
    their raw fields; de-duplication keeps a digest of good rows' cleaned values
    and of bad messages' fields, then each batch is split into the table and
    the quarantine.

    By default de-duplication is exact over the whole history (its state grows
    with the number of distinct rows). For an endless feed whose replays are
    known to arrive close together, ``replay_window`` (for example
    ``"7 days"``) de-duplicates only within that span of arrival time and lets
    older state expire.
    """
    spark = stream.sparkSession
    decoded = decoded_rows(stream)
    if replay_window:
        decoded = decoded.withWatermark("arrival_ts", replay_window)
    good = cleaning.clean_rows(decoded.where(F.col("reason").isNull()).select(*STREAM_COLUMNS, "arrival_ts"))
    clean_cols = [c for c in good.columns if c != "arrival_ts"]
    good = good.select(*clean_cols, *[F.lit(None).cast(t).alias(c) for c, t in _BAD_COLUMNS], "arrival_ts")
    bad = decoded.where(F.col("reason").isNotNull()).select(
        *[F.lit(None).cast(schema.clean_type(c)).alias(c) for c in clean_cols],
        *[F.col(c).alias(f"_bad_{c}") for c, _ in _BAD_SOURCE],
        "arrival_ts",
    )
    keys = clean_cols + [c for c, _ in _BAD_COLUMNS]
    both = good.unionByName(bad).withColumn("_digest", row_digest(keys))
    both = both.dropDuplicatesWithinWatermark(["_digest"]) if replay_window else both.dropDuplicates(["_digest"])

    def write(batch: DataFrame, batch_id: int) -> None:
        is_bad = F.col("_bad_reason").isNotNull()
        batch.persist()
        try:
            batch.where(~is_bad).select(*clean_cols).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
            batch.where(is_bad).select(*[F.col(f"_bad_{c}").alias(c) for c, _ in _BAD_SOURCE]).write.mode(
                "overwrite"
            ).parquet(f"{quarantine}/batch={batch_id}")
        finally:
            batch.unpersist()

    with rocksdb_state(spark):
        _drain(both.writeStream.outputMode("append").foreachBatch(write), checkpoint)
    return read_clean_table(spark, table, clean_cols)


_BAD_SOURCE = [
    ("msg_offset", "bigint"),
    ("topic_partition", "int"),
    ("arrival_ts", "timestamp"),
    ("value", "string"),
    ("reason", "string"),
]
_BAD_COLUMNS = [(f"_bad_{c}", t) for c, t in _BAD_SOURCE]


def read_clean_table(spark: SparkSession, table: str, columns: list[str] | None = None) -> DataFrame:
    """The appended cleaned rows (all batches of all runs)."""
    columns = columns or [c for c in STREAM_COLUMNS if c != schema.GEOMETRY_COLUMN]
    row_schema = schema.clean_schema(columns)
    rows = _empty_if_missing(spark, table, row_schema, lambda: read_batches(spark, table, row_schema))
    return rows.select(*columns)


def division_counts(stream: DataFrame, checkpoint: str, output: str) -> DataFrame:
    """Live thefts and recoveries per division over cleaned, de-duplicated rows."""
    spark = stream.sparkSession
    counts = (
        clean_incident_stream(stream)
        .where(F.col("division").isNotNull())
        .groupBy("division")
        .agg(F.count(F.lit(1)).alias("theft_count"), F.count_if(F.col("status") == schema.RECOVERED).alias("recovered"))
    )
    with rocksdb_state(spark):
        _drain(counts.writeStream.outputMode("update").foreachBatch(batch_folder_writer(output)), checkpoint)
    row_schema = spark.createDataFrame([], "division string, theft_count bigint, recovered bigint").schema
    return _empty_if_missing(spark, output, row_schema,
                             lambda: latest_per_key(spark, output, row_schema, ["division"]))


def arrival_windows(stream: DataFrame, checkpoint: str, output: str, lateness: str = "30 minutes") -> DataFrame:
    """Messages and bad messages per arrival hour and topic partition.

    A watermark of ``lateness`` on arrival time lets the state of closed hours
    be dropped; arrivals are out of order by minutes, far inside the limit.
    """
    spark = stream.sparkSession
    bad = msg.object_fields("value").isNull()
    counts = (
        stream.withWatermark("arrival_ts", lateness)
        .groupBy(F.window("arrival_ts", "1 hour").alias("w"), "topic_partition")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(bad).alias("bad_messages"))
        .select(F.col("w.start").alias("window_start"), "topic_partition", "messages", "bad_messages")
    )
    with rocksdb_state(spark):
        _drain(counts.writeStream.outputMode("update").foreachBatch(batch_folder_writer(output)), checkpoint)
    row_schema = spark.createDataFrame(
        [], "window_start timestamp, topic_partition int, messages bigint, bad_messages bigint"
    ).schema
    return _empty_if_missing(
        spark, output, row_schema, lambda: latest_per_key(spark, output, row_schema, ["window_start", "topic_partition"])
    )


def export_clean_table(spark: SparkSession, table: str, uri: str) -> DataFrame:
    """Export the appended cleaned rows as a headed CSV at ``uri`` (replacing it); returns the rows."""
    rows = read_clean_table(spark, table)
    csv_sink(rows, uri)
    return rows


# Final states of the streams stated in DuckDB SQL: they equal the batch clean of the whole topic.
STREAM_CLEAN_INCIDENTS_SQL = CONSUME_CLEAN_EXPORT_SQL

STREAM_DIVISION_COUNTS_SQL = f"""
WITH clean AS ({CONSUME_CLEAN_EXPORT_SQL})
SELECT division, count(*) AS theft_count, count(*) FILTER (WHERE status = 'RECOVERED') AS recovered
FROM clean WHERE division IS NOT NULL GROUP BY division
"""

STREAM_DEDUP_REPORTS_SQL = f"""
WITH objects AS ({msg.JSON_OBJECTS_SQL}),
keyed AS (
  SELECT msg_offset, value,
         list_sort(list_transform(json_keys(value),
                                  lambda k: [k, json_extract_string(value, '$."' || k || '"')])) AS object_key
  FROM objects
)
SELECT min(msg_offset) AS first_offset, arg_min(value, msg_offset) AS value, count(*) AS copies
FROM keyed GROUP BY object_key
"""
