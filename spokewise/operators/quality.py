"""Data-quality side outputs of the cleaner: null profile, stage shapes, rejects.

Nothing the cleaner drops is lost silently: :func:`rejected_rows` lists every
raw row that contributes no cleaned row of its own, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.functions.text import normalize_name
from spokewise.operators import cleaning
from spokewise.operators.evaluation import evaluate_once, row_digest
from spokewise.session import scratch_path
from spokewise.sources.tables import write_side_table


def _q(name: str):
    return F.col(f"`{name}`")


def null_profile(df: DataFrame) -> DataFrame:
    """Missing (null) values per column, one row per column; ``''`` is a value.

    One pass: a single aggregate computes every column's null count, then the
    one wide row is unpivoted.
    """
    wide = df.agg(*[F.count_if(_q(c).isNull()).alias(c) for c in df.columns])
    return wide.unpivot([], [_q(c) for c in df.columns], "column_name", "missing")


# Raw columns shown for a rejected row (cleaned name -> output name).
REJECT_FIELDS = {
    "_id": "_id",
    "event_unique_id": "EVENT_UNIQUE_ID",
    "occ_date": "OCC_DATE",
    "lat_wgs84": "LAT_WGS84",
    "long_wgs84": "LONG_WGS84",
}


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaner drops, with ``reason``.

    ``bad_occ_date`` when the occurrence date does not parse, else
    ``missing_coordinate`` when a coordinate is not a number, else ``duplicate``
    when an identical cleaned row is kept from another raw row. Exactly one raw
    row of each set of identical cleaned rows is kept, so ``raw rows = cleaned
    rows + rejected rows``.

    Every row is parsed once and written to a side table with a number, its
    reason and a digest of its cleaned values. The smallest number per digest is
    kept, a partial aggregate over three numbers a row, so a row repeated many
    times is collapsed before the shuffle.
    """
    names = [normalize_name(c) for c in raw.columns]
    by_name = dict(zip(names, raw.columns))
    shown = [
        (_q(by_name[k]).cast("string") if k in by_name else F.lit(None).cast("string")).alias(f"_show{i}")
        for i, k in enumerate(REJECT_FIELDS)
    ]
    parsed = (
        raw.select(*shown, *[_q(c).alias(n) for c, n in zip(raw.columns, names)])
        .transform(cleaning.parse_dates)
        .transform(cleaning.coerce_numerics)
        .transform(cleaning.normalize_text)
        .transform(cleaning.drop_geometry)
        .transform(evaluate_once)
    )
    clean_cols = [n for n in names if n != "geometry"]
    lacks_date = F.col("occ_date").isNull() if "occ_date" in clean_cols else F.lit(False)
    lacks_coordinate = F.lit(False)
    for c in ("lat_wgs84", "long_wgs84"):
        if c in clean_cols:
            lacks_coordinate = lacks_coordinate | F.col(c).isNull()
    reason = F.when(lacks_date, "bad_occ_date").when(lacks_coordinate, "missing_coordinate")
    out = [F.col(f"_show{i}").alias(name) for i, name in enumerate(REJECT_FIELDS.values())]
    digest = row_digest(clean_cols)
    judged = write_side_table(
        parsed.select(*out, reason.alias("reason"), F.monotonically_increasing_id().alias("_row"), digest["a"].alias("_a"), digest["b"].alias("_b")),
        scratch_path(raw.sparkSession, "judged-rows"),
    )
    usable = judged.where(F.col("reason").isNull())
    kept = usable.groupBy("_a", "_b").agg(F.min("_row").alias("_row")).select("_row")
    duplicates = usable.join(kept, "_row", "left_anti").withColumn("reason", F.lit("duplicate"))
    columns = [*REJECT_FIELDS.values(), "reason"]
    return judged.where(F.col("reason").isNotNull()).select(*columns).unionByName(duplicates.select(*columns))
