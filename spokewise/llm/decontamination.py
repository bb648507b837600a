"""Find benchmark passages in documents by spaced-seed hashing, tolerant of replaced words.

A seed is a window of ``SPAN`` words of which a fixed mask reads only some, so a
replaced word at a position that the mask ignores does not break the match.
The seeds of all benchmark items are joined with those of all documents; a
match aligns an item with a place in a document. Around it, aligned words are
compared: every separate stretch counts that has at least four matching words
in five and ``MIN_MATCHED`` of them (four fifths of a shorter item).

Most documents share no seed with a benchmark. A bitmap of the benchmark's
seeds, of a fixed size however large the benchmark, lets tasks skip them before
anything is shuffled.

Case and ASCII punctuation do not matter. Items of fewer than ``SPAN`` words are
too short to tell a leak and match nothing; so do null and empty texts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import SPACES_AND_PUNCTUATION, mix64, window_hashes, word_chunks
from spokewise.session import checkpoint_root

SPAN = 8
MASKS = ((0, 1, 2, 4, 7), (0, 1, 3, 6, 7), (0, 2, 3, 5, 7), (0, 1, 4, 5, 7))
MIN_MATCHED = 10
BITMAP_BITS = 26


def _seeds(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for number, mask in enumerate(MASKS):
        yield mix64(window_hashes(hashes, mask) + np.uint64(number))


def _seed_finder(bitmap=None):
    """Seeds ``(id, at, seed)`` of texts; with a bitmap, only those whose bit is set."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if bitmap is None else bitmap.value
        for batch in batches:
            for chunk in word_chunks(batch.column(1), SPACES_AND_PUNCTUATION):
                ends = chunk.bounds[1:]
                for seeds in _seeds(chunk.hashes):
                    at = np.arange(len(seeds))
                    if bits is not None:
                        place = seeds >> np.uint64(64 - BITMAP_BITS)
                        at = np.flatnonzero((bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1)
                    text = np.searchsorted(ends, at, side="right")
                    whole = at + SPAN <= ends[text] if len(at) else np.zeros(0, dtype=bool)
                    at, text = at[whole], text[whole]
                    yield pa.record_batch(
                        {
                            "id": batch.column(0).take(pa.array(text + chunk.first)),
                            "at": pa.array(at - chunk.bounds[text], pa.int64()),
                            "seed": pa.array(seeds[at].view(np.int64)),
                        }
                    )

    return find


def _bitmap(seeds: DataFrame) -> np.ndarray:
    """The fixed-size bitmap of seeds, put together by Spark in 64-bit pieces."""
    place = F.shiftrightunsigned("seed", 64 - BITMAP_BITS)
    pieces = seeds.select(F.shiftright(place, 6).alias("piece"), F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - BITMAP_BITS}) & 63 AS int))").alias("bit"))
    found = pieces.groupBy("piece").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(1 << (BITMAP_BITS - 6), dtype="<i8")
    words[found["piece"].to_numpy()] = found["bits"].to_numpy()
    return words.view(np.uint8)


def stretches(same: np.ndarray) -> list[tuple[int, int]]:
    """Starts and ends of all separate stretches of aligned words where matches outweigh replaced words, four to one.

    These are the maximal scoring subsequences of Ruzzo and Tompa, found in one
    pass over the runs of matching words: a run joins an earlier stretch when
    that raises the score of both.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[0], same.astype(np.int8), [0]])))
    sums = np.concatenate([[0], np.cumsum(np.where(same, 1, -4))])
    # Start, end, the sums there, and the last stretch before it that starts at a lower sum.
    found: list[tuple[int, int, int, int, int]] = []
    for start, end in edges.reshape(-1, 2).tolist():
        low, high, before = int(sums[start]), int(sums[end]), len(found) - 1
        while True:
            while before >= 0 and found[before][2] >= low:
                before = found[before][4]
            if before < 0 or found[before][3] >= high:
                break
            joined = before
            start, _, low, _, before = found[joined]
            del found[joined:]
        found.append((start, end, low, high, before))
    return [(start, end) for start, end, *_ in found]


_OVERLAP = "id long, item long, at_word long, n_words long, n_matched long"


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        items = batch.column(2).flatten()
        lengths = np.diff(batch.column(2).offsets.to_numpy())
        firsts = np.concatenate([[0], np.cumsum(lengths)])
        item_words = [
            c.hashes[a:b]
            for c in word_chunks(items.field("text"), SPACES_AND_PUNCTUATION)
            for a, b in zip(c.bounds[:-1], c.bounds[1:])
        ]
        numbers, shifts, ids = items.field("item").to_pylist(), items.field("shift").to_pylist(), batch.column(0).to_pylist()
        for chunk in word_chunks(batch.column(1), SPACES_AND_PUNCTUATION):
            for row in range(chunk.first, chunk.last):
                words = chunk.hashes[chunk.bounds[row - chunk.first] : chunk.bounds[row - chunk.first + 1]]
                for k in range(firsts[row], firsts[row + 1]):
                    item, shift = item_words[k], shifts[k]
                    low, high = max(0, shift), min(len(words), shift + len(item))
                    if low >= high:
                        continue
                    same = words[low:high] == item[low - shift : high - shift]
                    least = min(MIN_MATCHED, math.ceil(0.8 * len(item)))
                    for start, end in stretches(same) if same.sum() >= least else ():
                        matched = int(same[start:end].sum())
                        if matched >= least:
                            found.append((ids[row], numbers[k], low + start, end - start, matched))
        columns = list(zip(*found)) or [()] * 5
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["id", "item", "at_word", "n_words", "n_matched"])


class _Search:
    """Places where a document and a benchmark item share a seed, and their verification."""

    def __init__(self, docs: DataFrame, benchmark: DataFrame, id_col: str, text_col: str, item_col: str, item_text_col: str):
        spark = docs.sparkSession
        checkpoint_root(spark)
        self.texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        self.items = benchmark.where(F.col(item_col).isNotNull()).select(
            F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text")
        ).distinct()
        seeds = self.items.mapInArrow(_seed_finder(), "id long, at long, seed long").checkpoint()
        bitmap = spark.sparkContext.broadcast(_bitmap(seeds))
        self.hits = self.texts.mapInArrow(_seed_finder(bitmap), "id long, at long, seed long")
        self.known = seeds.select("seed", F.col("id").alias("item"), F.col("at").alias("item_at"))

    def overlaps(self, hits: DataFrame, known: DataFrame) -> DataFrame:
        """Verified overlaps at the places where seeds of documents (``hits``) meet those of items (``known``)."""
        places = hits.join(known, "seed").select("id", "item", (F.col("at") - F.col("item_at")).alias("shift")).distinct().checkpoint()
        compared = places.join(self.items, "item").groupBy("id").agg(F.collect_list(F.struct("item", "shift", "text")).alias("items"))
        return self.texts.join(compared, "id").select("id", "text", "items").mapInArrow(_verify, _OVERLAP)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every verified overlap of a document with a benchmark item.

    Returns ``id_col``, ``item_col``, ``at_word`` (where in the document the
    overlap starts, in words from 0), ``n_words`` (its length) and
    ``n_matched`` (words that agree). Clean documents have no row, nor have
    rows or items without an id. An empty benchmark gives an empty result.
    """
    search = _Search(docs, benchmark, id_col, text_col, item_col, item_text_col)
    return search.overlaps(search.hits, search.known).distinct().withColumnsRenamed({"id": id_col, "item": item_col})


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, with all their columns.

    One overlap is enough to remove a document. A passage that many items share
    is therefore compared with one of them first; only documents that this does
    not settle meet the others.
    """
    search = _Search(docs, benchmark, id_col, text_col, "item_id", "text")
    hits = search.hits.checkpoint()
    one = search.known.groupBy("seed").agg(F.min(F.struct("item", "item_at")).alias("first")).select("seed", "first.*")
    settled = search.overlaps(hits, one).select("id").distinct().checkpoint()
    others = search.overlaps(hits.join(settled, "id", "left_anti"), search.known).select("id").distinct()
    leaked = settled.union(others).withColumnRenamed("id", id_col)
    return docs.join(leaked, id_col, "left_anti")
