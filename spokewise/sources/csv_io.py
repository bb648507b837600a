"""Headed UTF-8 CSV exports: read every value as text, write cleaned rows back.

Reading uses standard quoting (doubled quotes inside quoted fields, quoted
commas and newlines) and no type inference. ``multi_line`` is needed for
quoted newlines; it stops Spark splitting one file across tasks, so a large
export should arrive as many files (or set ``multi_line=False`` when values
never hold newlines).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
}


def stringify_rows(df: DataFrame) -> DataFrame:
    """Every value as text and every null (or missing trailing field) as ``''``."""
    return df.select(*[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in df.columns])


def csv_scan(spark: SparkSession, path: str, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV export with every value as text, exactly as written.

    Empty fields and fields missing from short rows read as ``''``; nothing is
    trimmed or parsed. A missing path is an error.
    """
    raw = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower()).csv(path)
    return stringify_rows(raw)


def csv_sink(df: DataFrame, uri: str) -> None:
    """Overwrite a headed UTF-8 CSV at ``uri`` (a folder of part files; any Hadoop URI).

    Nulls and ``''`` are written as empty fields, outer spaces are kept and
    timestamps are written to the second. A failing write raises.
    """
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(uri)


def csv_read_typed(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a headed CSV written by :func:`csv_sink` with an explicit schema."""
    return (
        spark.read.options(**READ_OPTIONS)
        .option("multiLine", "true")
        .option("timestampNTZFormat", WRITE_OPTIONS["timestampNTZFormat"])
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )
