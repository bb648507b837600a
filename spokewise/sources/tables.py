"""Parquet tables: the data folder's tables and side tables written by jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from spokewise.session import scratch_path


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def write_side_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet side table at ``path`` (replacing it) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def brief_side_table(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """``df`` as a side table of its own, removed when the block ends."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    try:
        yield write_side_table(df, path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def write_counted(df: DataFrame, write: Callable[[DataFrame], object], **counts: Column) -> dict[str, int]:
    """Call ``write(df)`` and return how many ``rows`` it wrote, counted while they were written.

    More counts can be named, each an aggregate over the written rows. Nothing
    is read or computed again. A task that is repeated counts once.
    """
    seen = Observation()
    named = {"rows": F.count(F.lit(1)), **counts}
    write(df.observe(seen, *[c.alias(name) for name, c in named.items()]))
    return {name: seen.get.get(name) or 0 for name in named}
