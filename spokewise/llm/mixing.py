"""Mix sources to target sizes by entropy balancing.

Every source gets a target number of words. Documents start with a rate of one
copy each, and the rates that meet a source's target while moving least from
there, measured by entropy, have the form ``min(cap, exp(t * x))``: an
exponential tilt in the document's relative length ``x``. The one unknown per
source, ``t``, solves a convex dual problem. Newton steps find it for all
sources at once; each step is one aggregation over the table of distinct sizes
per source, which grows with the longest document and not with the rows.

Rates are then rounded into whole copies, from the largest size to the
smallest, each size making up for what rounding left over before. A source's
total so ends about half a short document from its target. Within one size, the
documents' order by id decides who gets the extra copy, so reruns agree.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokewise.llm.numbering import numbered
from spokewise.session import checkpoint_root

#: How strongly rates lean on length: 0 gives all documents of a source one rate, 1 the plain balance of word counts.
LENGTH_TILT = 0.25
TOLERANCE = 1e-4
MAX_STEPS = 100


def source_targets(sizes: DataFrame, cycle: tuple[int, ...], share: float, cap: float) -> DataFrame:
    """Add ``target`` to ``(source, source_size)`` rows, one per source.

    Sources in code-point order, null last, weigh ``cycle``, repeating. They
    divide ``share`` times all words by weight; a target stops at ``cap`` times
    its source's size and the excess is shared again among the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    weight = F.element_at(F.array(*map(F.lit, cycle)), (F.pmod(F.row_number().over(order) - 1, F.lit(len(cycle))) + 1).cast("int"))
    weighed = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * F.lit(float(cap))).checkpoint()
    total = weighed.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    level, full = 0.0, -1
    while True:
        above = F.col("most") <= F.col("weight") * level
        held, free, n = weighed.agg(
            F.coalesce(F.sum(F.when(above, F.col("most"))), F.lit(0.0)), F.coalesce(F.sum(F.when(~above, F.col("weight"))), F.lit(0)),
            F.count(F.when(above, 1)),
        ).first()
        if n == full or not free:
            break
        level, full = (share * total - held) / free, n
    return weighed.select("source", "source_size", F.least("most", F.col("weight") * level).alias("target"))


def tilts(bins: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Solve the dual: the tilt ``t`` of every source, for ``bins`` of ``(source_key, size, x, docs)``."""
    smallest = bins.groupBy("source_key").agg(F.min("x").alias("x0"))
    ratio = F.log(F.col("target") / F.col("source_size")) / F.col("x0")
    state = (
        targets.where("target > 0").join(smallest, "source_key")
        .withColumn("low", F.when(F.col("target") < F.col("source_size"), ratio).otherwise(0.0))
        .withColumn("high", F.when(F.col("target") > F.col("source_size"), F.log(F.lit(cap)) / F.col("x0")).otherwise(0.0))
        .withColumn("t", F.greatest("low", F.least("high", F.log(F.col("target") / F.col("source_size")))))
        .select("source_key", "target", "low", "high", "t").checkpoint()
    )
    rate = F.exp(F.col("t") * F.col("x"))
    words = F.col("size") * F.col("docs")
    for _ in range(MAX_STEPS):
        sums = bins.join(state.select("source_key", "t"), "source_key").groupBy("source_key").agg(
            F.sum(words * F.least(rate, F.lit(cap))).alias("got"), F.sum(F.when(rate < cap, words * F.col("x") * rate).otherwise(0.0)).alias("slope")
        )
        gap = F.col("got") - F.col("target")
        step = F.when(F.col("slope") > 0, F.col("t") - gap / F.col("slope"))
        state = (
            state.join(sums, "source_key")
            .withColumn("near", F.abs(gap) <= TOLERANCE * F.col("target"))
            .withColumn("low", F.when(gap < 0, F.col("t")).otherwise(F.col("low")))
            .withColumn("high", F.when(gap > 0, F.col("t")).otherwise(F.col("high")))
            .withColumn("t", F.when(F.col("near"), F.col("t")).when((step > F.col("low")) & (step < F.col("high")), step)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select("source_key", "target", "low", "high", "t", "near").checkpoint()
        )
        if not state.where("NOT near").limit(1).count():
            break
    return state.select("source_key", "t")


def _rounded(cap: float):
    def copies(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("size", ascending=False, ignore_index=True)
        owed, taken = 0.0, []
        for size, docs, rate in zip(frame["size"].tolist(), frame["docs"].tolist(), frame["rate"].tolist()):
            owed += size * docs * rate
            taken.append(max(0, min(int(cap * docs), round(owed / size))))
            owed -= size * taken[-1]
        return frame.assign(copies=taken)[["source_key", "size", "docs", "copies"]]

    return copies


def mix_sources(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
    cycle: tuple[int, ...] = (3, 1, 2), share: float = 1.5, cap: int = 2,
) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per input row: ``id_col``, ``size`` (its words; none in a
    null text), ``source_size`` and ``target`` (words of its source, there and
    wanted) and ``copies`` (0 to ``cap``). Documents without words get no copy.
    A null source is a source of its own.
    """
    checkpoint_root(docs.sparkSession)
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    rows = docs.select(
        F.col(id_col).alias("id"), words.alias("size"), F.col(source_col).alias("source"),
        F.coalesce(F.concat(F.lit("="), F.col(source_col)), F.lit("")).alias("source_key"),
    ).checkpoint()
    counts = rows.groupBy("source_key", "source", "size").agg(F.count("*").alias("docs")).checkpoint()
    sizes = counts.groupBy("source").agg(F.sum(F.col("size") * F.col("docs")).alias("source_size"), F.sum("docs").alias("source_docs"))
    targets = source_targets(sizes.drop("source_docs"), cycle, share, cap).withColumn(
        "source_key", F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    ).drop("source").checkpoint()
    means = counts.where("size > 0").groupBy("source_key").agg((F.sum(F.col("size") * F.col("docs")) / F.sum("docs")).alias("mean"))
    bins = counts.where("size > 0").join(means, "source_key").select(
        "source_key", "size", "docs", F.pow(F.col("size") / F.col("mean"), F.lit(LENGTH_TILT)).alias("x")
    ).checkpoint()
    rated = bins.join(tilts(bins, targets, float(cap)), "source_key").select(
        "source_key", "size", "docs", F.least(F.exp(F.col("t") * F.col("x")), F.lit(float(cap))).alias("rate")
    )
    dealt = rated.groupBy("source_key").applyInPandas(_rounded(cap), "source_key string, size long, docs long, copies long")
    ranked = numbered(rows.drop("source"), ["source_key", "size"], ["id"], "rank")

    def upto(n):
        """Copies that the first ``n`` documents of a size get together."""
        return F.floor(n * F.col("copies") / F.col("docs"))

    return (
        ranked.join(dealt.select("source_key", "size", "docs", F.col("copies")), ["source_key", "size"], "left")
        .join(targets, "source_key")
        .select(
            F.col("id").alias(id_col), "size", "source_size", "target",
            F.coalesce(upto(F.col("rank") + 1) - upto(F.col("rank")), F.lit(0)).cast("int").alias("copies"),
        )
    )


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: each row of ``docs`` as many times as the mix takes it, all columns kept.

    Rows that repeat an id are taken equally often; rows without an id are left out.
    """
    copies = mix_sources(docs, id_col, text_col, source_col).where("copies > 0").groupBy(F.col(id_col).alias("id")).agg(F.max("copies").alias("copies"))
    # Packed, the row's own columns clash with none of ours.
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.col(id_col).alias("id"))
    return packed.join(copies, "id").select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
