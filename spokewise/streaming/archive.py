"""Archive a message table in batches of limited size, with a ledger.

The topic can be one large file, so a limit on files per batch does not bound a
batch. Offsets are unique, so a range of as many offsets as the limit cannot
hold more messages. Each run first plans ranges over what is new and writes one
small file for each; a stream over these files starts one batch per file, and
the n-th batch takes the n-th range. The stream's checkpoint remembers which
ranges are done, and a batch repeated after a failure replaces its own output.

(A Kafka topic needs no plan: ``maxOffsetsPerTrigger`` limits its batches.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PLAN = "batch long, first_offset long, last_offset long"
LEDGER = "topic_partition int, first_offset long, last_offset long, messages long, batch long"


def _stored(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The table written under ``path`` so far; empty before the first write."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(folder):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(path)


def plan_ranges(messages: DataFrame, limit: int, plan: str) -> int:
    """Add ranges of at most ``limit`` messages for all offsets not planned yet to the table ``plan``; returns how many."""
    spark = messages.sparkSession
    n_planned, done = _stored(spark, plan, PLAN).agg(F.count("*"), F.max("last_offset")).first()
    new = messages.select("msg_offset") if done is None else messages.select("msg_offset").where(F.col("msg_offset") > done)
    start = new.agg(F.min("msg_offset")).first()[0]
    if start is None:
        return 0
    ranges = new.groupBy(F.floor((F.col("msg_offset") - start) / limit).alias("range")).agg(F.min("msg_offset"), F.max("msg_offset")).orderBy("range").collect()
    rows = spark.createDataFrame([(n_planned + i, first, last) for i, (_, first, last) in enumerate(ranges)], PLAN)
    # One file per range, as one file makes one batch.
    rows.withColumn("file", F.col("batch")).repartition(len(ranges)).write.mode("append").partitionBy("file").parquet(plan)
    return len(ranges)


def archive_messages(messages: DataFrame, limit: int, folder: str) -> DataFrame:
    """Append every message that is new since the last run to ``folder/archive``, unchanged and once; returns the ledger.

    No batch takes more than ``limit`` messages. The ledger has one row per
    ``batch`` and ``topic_partition`` that took messages: the smallest and
    largest offset and the number of ``messages``. Later batches have larger
    numbers and larger offsets, also across runs.
    """
    if limit < 1:
        raise ValueError("a batch must take at least one message")
    spark = messages.sparkSession
    plan, ledger = f"{folder}/plan", f"{folder}/ledger"

    def archive(started: DataFrame, batch: int) -> None:
        chosen = spark.read.schema(PLAN).parquet(plan).where(F.col("batch") == batch).first()
        taken = messages.where(F.col("msg_offset").between(chosen.first_offset, chosen.last_offset))
        target = f"{folder}/archive/batch={batch}"
        taken.write.mode("overwrite").parquet(target)
        entries = spark.read.schema(messages.schema).parquet(target).groupBy("topic_partition").agg(
            F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), F.count("*").alias("messages")
        )
        entries.write.mode("overwrite").parquet(f"{ledger}/batch={batch}")

    plan_ranges(messages, limit, plan)
    if not _stored(spark, plan, PLAN).isEmpty():
        stream = spark.readStream.schema(PLAN).option("maxFilesPerTrigger", "1").parquet(plan)
        query = stream.writeStream.foreachBatch(archive).option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
    return _stored(spark, ledger, LEDGER).select("batch", "topic_partition", "first_offset", "last_offset", "messages")
