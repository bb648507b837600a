"""Column lists and types of the incident data in its three forms.

* raw: the export as text, upper-case headers (``theft_reports``, messages);
* clean: the cleaner's output, lower-case names, typed;
* analysis table: the 18-column typed table the reports read (``theft_records``).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Date columns the cleaner parses (cleaned names).
DATE_COLUMNS = ["occ_date", "report_date"]

# Numeric columns the cleaner coerces, with their cleaned Spark types.
NUMERIC_TYPES = {
    "_id": "bigint",
    "occ_year": "int",
    "occ_day": "int",
    "occ_doy": "int",
    "occ_hour": "int",
    "report_year": "int",
    "report_day": "int",
    "report_doy": "int",
    "report_hour": "int",
    "bike_speed": "int",
    "bike_cost": "decimal(12,2)",
    "long_wgs84": "double",
    "lat_wgs84": "double",
}
NUMERIC_COLUMNS = list(NUMERIC_TYPES)

# Text columns the cleaner trims and upper-cases (cleaned names).
TEXT_COLUMNS = [
    "event_unique_id",
    "primary_offence",
    "occ_month",
    "occ_dow",
    "report_month",
    "report_dow",
    "division",
    "location_type",
    "premises_type",
    "bike_make",
    "bike_model",
    "bike_type",
    "bike_colour",
    "status",
]

GEOMETRY_COLUMN = "geometry"

# Column order of the export (cleaned names), geometry last.
EXPORT_COLUMNS = [
    "_id",
    "event_unique_id",
    "primary_offence",
    "occ_date",
    "occ_year",
    "occ_month",
    "occ_dow",
    "occ_day",
    "occ_doy",
    "occ_hour",
    "report_date",
    "report_year",
    "report_month",
    "report_dow",
    "report_day",
    "report_doy",
    "report_hour",
    "division",
    "location_type",
    "premises_type",
    "bike_make",
    "bike_model",
    "bike_type",
    "bike_speed",
    "bike_colour",
    "bike_cost",
    "status",
    "area_name",
    "long_wgs84",
    "lat_wgs84",
    "geometry",
]

# Columns of the message topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

# The typed analysis table, in its published column order.
ANALYSIS_SCHEMA = T.StructType(
    [
        T.StructField("event_unique_id", T.StringType()),
        T.StructField("occ_date", T.TimestampNTZType()),
        T.StructField("occ_year", T.IntegerType()),
        T.StructField("occ_month", T.StringType()),
        T.StructField("occ_dow", T.StringType()),
        T.StructField("occ_hour", T.IntegerType()),
        T.StructField("division", T.StringType()),
        T.StructField("premises", T.StringType()),
        T.StructField("location_type", T.StringType()),
        T.StructField("bike_make", T.StringType()),
        T.StructField("bike_model", T.StringType()),
        T.StructField("bike_type", T.StringType()),
        T.StructField("bike_speed", T.IntegerType()),
        T.StructField("bike_colour", T.StringType()),
        T.StructField("bike_cost", T.DecimalType(12, 2)),
        T.StructField("status", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
ANALYSIS_COLUMNS = [f.name for f in ANALYSIS_SCHEMA.fields]

# Cleaned name -> analysis-table name, for the three columns the load renames.
ANALYSIS_RENAMES = {
    "premises_type": "premises",
    "lat_wgs84": "latitude",
    "long_wgs84": "longitude",
}

# Status values the reports test for.
RECOVERED = "RECOVERED"
STOLEN = "STOLEN"


_SIMPLE_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "decimal(12,2)": T.DecimalType(12, 2),
}


def clean_type(column: str) -> T.DataType:
    """Spark type of a cleaned column; columns the cleaner does not type are text."""
    if column in DATE_COLUMNS:
        return T.TimestampNTZType()
    if column in NUMERIC_TYPES:
        return _SIMPLE_TYPES[NUMERIC_TYPES[column]]
    return T.StringType()


def clean_schema(columns: list[str]) -> T.StructType:
    """Schema of cleaned rows with the given columns, in order."""
    return T.StructType([T.StructField(c, clean_type(c)) for c in columns])
