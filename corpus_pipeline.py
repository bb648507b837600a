"""Prepare a training corpus from raw documents, stage by stage.

Each stage takes the documents that the one before it kept, as a table, and
returns the documents it keeps. Tables between stages are Parquet files under
the session's shared checkpoint folder, so a lost executor never costs more
than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokewise.llm.decontamination import without_benchmark_passages
from spokewise.llm.line_cleaning import cleaned_documents
from spokewise.llm.mixing import mixed
from spokewise.llm.near_duplicates import without_near_duplicates
from spokewise.llm.sharding import sharded
from spokewise.session import scratch_path
from spokewise.sources.tables import read_table, write_side_table


def clean_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove bad lines, and documents that are bad or lose too much."""
    return cleaned_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, texts at least 80 percent alike."""
    return without_near_duplicates(docs, min_percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that repeat a benchmark item."""
    return without_benchmark_passages(docs, read_table(spark, data_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of words."""
    return mixed(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard, balanced by bytes."""
    return sharded(docs)


STAGES = [
    ("clean_lines", clean_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_leaks", drop_benchmark_leaks),
    ("mix_sources", mix_sources),
    ("shard", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` and return the sharded corpus."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = write_side_table(stage(spark, docs, data_dir), scratch_path(spark, name))
    return docs
