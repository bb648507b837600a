"""Near-duplicate groups by circulant MinHash, banding and exact Jaccard verification.

A document is the set of its distinct five-word shingles (a shorter text is one
shingle). Two documents are linked when their sets' Jaccard similarity is at
least ``min_percent`` percent, and a group is everything that links connect.

* **Signatures.** One permutation places the shingles on a circle of 2**32
  places; a second permutation, shifted by one place per coordinate, gives
  every coordinate's minimum. There are as many bands of ``ROWS`` coordinates
  as it takes to miss a pair at the threshold about once in a million: 24 for
  85 percent, 35 for 80.
* **Copies.** Documents with equal sets are one vertex, so a text repeated in a
  third of all rows costs one signature in everything that follows.
* **Stars.** In every bucket each vertex is compared with one leader, the vertex
  with the most bucket mates overall. That is linear in the bucket and joins
  the bulk of a group, since edited copies resemble the least edited one.
* **The rest, exactly.** Buckets that still hold several groups may hide links
  between followers. For their vertices, shingles are ordered from rare to
  common; sets as similar as the threshold must share a shingle among their
  first few. Only vertices of different groups that do, and whose remaining
  shingles could still reach the threshold, are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import mix64, shingle_sets, word_chunks
from spokewise.plans.graph import connected_components
from spokewise.session import checkpoint_root

MIN_PERCENT = 85
ROWS = 5
MISSED = 1e-6


def bands_for(min_percent: int) -> int:
    """How many bands miss a pair of this similarity with a chance of ``MISSED`` at most."""
    return math.ceil(math.log(MISSED) / math.log1p(-((min_percent / 100) ** ROWS))) if min_percent < 100 else 1


def _permute32(x: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """A bijection on 32-bit integers, computed in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        np.right_shift(x, np.uint32(shift), out=spare)
        x ^= spare
        x *= np.uint32(factor)
    np.right_shift(x, np.uint32(16), out=spare)
    x ^= spare
    return x


def circulant_signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """MinHash signatures (one row per set) of non-empty shingle sets, from two permutations."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    circle = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    spare, shifted = np.empty_like(circle), np.empty_like(circle)
    circle = _permute32(circle, spare)
    out = np.empty((len(sets), coordinates), dtype=np.uint32)
    for k in range(coordinates):
        np.add(circle, np.uint32(k), out=shifted)
        out[:, k] = np.minimum.reduceat(_permute32(shifted, spare), starts)
    return out


def _band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit bucket key per signature and band."""
    n, k = signatures.shape
    parts = signatures.reshape(n, k // rows, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, k // rows + 1, dtype=np.uint64), (n, k // rows)).copy()
    for r in range(rows):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, r])
    return keys


def _signer(bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in word_chunks(batch.column(1)):
                sets = shingle_sets(chunk)
                full = [i for i, s in enumerate(sets) if len(s)]
                keys = np.zeros((0, bands), dtype=np.uint64)
                if full:
                    keys = _band_keys(circulant_signatures([sets[i] for i in full], bands * ROWS), ROWS)
                digests = np.array([[s.sum(dtype=np.uint64), mix64(s ^ np.uint64(0xA5A5A5A5)).sum(dtype=np.uint64)] for s in sets])
                lengths = np.zeros(len(sets), dtype=np.int64)
                lengths[full] = bands
                yield pa.record_batch(
                    {
                        "id": batch.column(0).slice(chunk.first, chunk.last - chunk.first),
                        "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                        "digest_a": pa.array(digests[:, 0].view(np.int64)),
                        "digest_b": pa.array(digests[:, 1].view(np.int64)),
                        "buckets": pa.ListArray.from_arrays(
                            pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32()),
                            pa.array(keys.ravel().view(np.int64)),
                        ),
                    }
                )

    return sign


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in word_chunks(batch.column(1)):
            sets = shingle_sets(chunk)
            yield pa.record_batch(
                {
                    "id": batch.column(0).slice(chunk.first, chunk.last - chunk.first),
                    "shingles": pa.ListArray.from_arrays(
                        pa.array(np.cumsum([0, *(len(s) for s in sets)]), pa.int32()),
                        pa.array(np.concatenate(sets).view(np.int64)),
                    ),
                }
            )


def _verified(pairs: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """The pairs ``(src, dst)`` whose full shingle sets reach the threshold."""
    left = sets.select(F.col("id").alias("src"), F.col("shingles").alias("_a"))
    right = sets.select(F.col("id").alias("dst"), F.col("shingles").alias("_b"))
    shared = F.size(F.array_intersect("_a", "_b"))
    sizes = F.size("_a") + F.size("_b")
    return (
        pairs.join(left, "src").join(right, "dst").where(shared * (100 + min_percent) >= sizes * min_percent).select("src", "dst")
    )


def _followers_of_leaders(shared: DataFrame) -> DataFrame:
    """Each vertex with the leader of each of its buckets."""
    scores = shared.groupBy("id").agg(F.sum("mates").alias("score"))
    leaders = (
        shared.join(scores, "id").groupBy("bucket").agg(F.max(F.struct("score", -F.col("id"))).alias("best"))
        .select("bucket", (-F.col("best.col2")).alias("dst"))
    )
    return shared.join(leaders, "bucket").where("id != dst").select(F.col("id").alias("src"), "dst").distinct()


def _pairs_between_groups(shared: DataFrame, groups: DataFrame, sets: DataFrame, min_percent: int) -> DataFrame:
    """Pairs of different groups that may still be linked, among vertices of buckets with several groups."""
    labelled = shared.join(groups, "id")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    open_ids = labelled.join(mixed.select("bucket"), "bucket", "left_semi").select("id", "component").distinct()
    tokens = open_ids.join(sets, "id").select("id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("token"))
    # Shingles of one vertex only come first in the order and pair nothing, so they count but are not kept.
    common = tokens.groupBy("token").agg(F.count("*").alias("df")).where("df > 1")
    ordered = (
        tokens.join(common, "token").groupBy("id", "component", "n")
        .agg(F.sort_array(F.collect_list(F.struct("df", "token"))).alias("common"))
        .withColumn("unique", F.col("n") - F.size("common"))
        .withColumn("first", F.floor(F.col("n") * (100 - min_percent) / 100) + 1 - F.col("unique"))
        .where("first > 0")
    )
    prefixes = ordered.select(
        "id", "component", "n", "unique", F.posexplode(F.slice("common", F.lit(1), F.col("first").cast("int")))
    ).select("id", "component", "n", F.col("col.token").alias("token"), (F.col("n") - F.col("unique") - F.col("pos")).alias("left"))
    prefixes = prefixes.checkpoint()
    largest = (
        prefixes.groupBy("token", "component").agg(F.count("*").alias("rows"))
        .groupBy("token").agg(F.max(F.struct("rows", "component")).alias("top"), F.count("*").alias("groups"))
        .where("groups > 1").select("token", F.col("top.component").alias("largest"))
    )
    # Two different groups under one shingle: at least one of them is not the largest there.
    small = prefixes.join(largest, "token").where("component != largest").drop("largest")
    a, b = small.alias("a"), prefixes.alias("b")
    reach = F.least("a.left", "b.left") * (100 + min_percent) >= (F.col("a.n") + F.col("b.n")) * min_percent
    return (
        a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.component") != F.col("b.component")) & reach)
        .select(F.least("a.id", "b.id").alias("src"), F.greatest("a.id", "b.id").alias("dst"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """Label every row of ``docs`` with its near-duplicate group; texts at least ``min_percent`` percent alike are linked.

    Returns one row per input row: ``id_col``, ``n_shingles`` (size of its
    shingle set), ``component_id`` (smallest id in its group, itself included)
    and ``kept`` (whether it is that id). Texts without words and rows without
    an id are linked with nothing; the latter have a null ``component_id`` and
    are kept. Rows that repeat an id are labelled alike when their texts are.
    """
    checkpoint_root(docs.sparkSession)
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = source.mapInArrow(
        _signer(bands_for(min_percent)), "id long, n_shingles long, digest_a long, digest_b long, buckets array<long>"
    ).checkpoint()
    worded = signed.where("n_shingles > 0 AND id IS NOT NULL")
    copies = worded.groupBy("digest_a", "digest_b", "n_shingles").agg(F.min("id").alias("vertex"))
    first = worded.join(copies, ["digest_a", "digest_b", "n_shingles"]).where("id = vertex")
    bands = first.select("id", F.explode("buckets").alias("bucket")).distinct()
    mates = bands.groupBy("bucket").agg(F.count("*").alias("mates")).where("mates > 1")
    shared = bands.join(mates, "bucket").checkpoint()
    vertices = shared.select("id").distinct()
    sets = source.join(vertices, "id", "left_semi").mapInArrow(_set_batches, "id long, shingles array<long>").checkpoint()
    links = _verified(_followers_of_leaders(shared), sets, min_percent).checkpoint()
    groups = connected_components(vertices, links)
    more = _verified(_pairs_between_groups(shared, groups, sets, min_percent), sets, min_percent).checkpoint()
    # Links between groups join whole groups, so only group labels take part in the second search.
    relabel = more.join(groups.select(F.col("id").alias("src"), F.col("component").alias("a")), "src").join(
        groups.select(F.col("id").alias("dst"), F.col("component").alias("b")), "dst"
    )
    joined = connected_components(
        groups.select(F.col("component").alias("id")).distinct(), relabel.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    )
    final = groups.join(joined.select(F.col("id").alias("component"), F.col("component").alias("group")), "component")
    labels = copies.join(final.select(F.col("id").alias("vertex"), "group"), "vertex", "left").select(
        "digest_a", "digest_b", "n_shingles", F.coalesce("group", "vertex").alias("group")
    )
    component = F.when(F.col("n_shingles") > 0, F.coalesce("group", "id")).otherwise(F.col("id"))
    return (
        signed.drop("buckets").join(labels, ["digest_a", "digest_b", "n_shingles"], "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), component).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_percent: int = MIN_PERCENT) -> DataFrame:
    """The rows of ``docs`` without near-duplicates: of every group the document with the smallest id stays.

    Rows that repeat both id and text count as one document. All columns are kept.
    """
    dropped = near_duplicate_groups(docs, id_col, text_col, min_percent).where("NOT kept").select(id_col).distinct()
    return docs.join(dropped, id_col, "left_anti").dropDuplicates([id_col, text_col])
