"""Group spelling variants: link each word to a far more frequent word that is one edit away.

Near words are found with full-text indexes of the vocabulary. In two words that
differ by one inserted, deleted or replaced character, the edit lies in one
half, so the other half is the same. Two searches cover both cases: each matches
one half exactly, from the word's end inwards, and goes on through the other
half with one error. One reads the words forwards, one backwards; an index for
each direction (together a bidirectional FM-index) holds its words end to end
with delimiters, and narrows an interval of sorted suffixes with every character.

The vocabulary grows with the corpus, so it is dealt over many small indexes.
Words that share enough of their end go to the same one, and a search visits
only the index for its own ending; a crowded ending is spread over several.
Searches stream past their index, so a task's memory is that of one index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.session import checkpoint_root, scratch_path
from spokewise.sources.tables import write_side_table

#: Runs of letters, with accents of western European languages.
LETTERS = r"[a-z\x{C0}-\x{FF}]+"
#: Words of one ending in one index, at most; several endings can share an index.
CROWDED = 20_000
INDEX_WORDS = 50_000


def count_words(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of at least ``min_length`` characters that occur ``min_count`` times, with their number ``n``; only A-Z are lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    words = docs.select(F.explode(F.regexp_extract_all(F.translate(text_col, upper, lower), F.lit(LETTERS), F.lit(0))).alias("word"))
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


class SuffixIndex:
    """An FM-index of distinct words, searched from their ends.

    Every word is followed by a delimiter; delimiters sort before letters and
    among each other by word. ``steps`` lists ``character * size + row`` for the
    character before each sorted suffix, in order. The suffixes in rows ``low``
    to ``high`` that follow a character ``c`` then become those from
    ``searchsorted(steps, c * size + low)`` to the same with ``high``.
    """

    def __init__(self, words: list[str]):
        points = np.frombuffer("".join(f"{w}\n" for w in words).encode("utf-32-le"), dtype=np.uint32)
        delimiter = points == 10
        self.letters = np.unique(points[~delimiter])
        codes = np.where(delimiter, 0, np.searchsorted(self.letters, points) + 1)
        self.size, self.n_words = len(codes), len(words)
        word_of = np.cumsum(delimiter) - delimiter
        order = self._sorted_suffixes(np.where(delimiter, word_of, codes + len(words)))
        keys = codes[order - 1] * self.size + np.arange(self.size)
        by_key = np.argsort(keys, kind="stable")
        self.steps = keys[by_key]
        #: Words in the order of ``steps`` whose first suffix has a delimiter before it.
        self.starting = word_of[order][by_key[: len(words)]]

    @staticmethod
    def _sorted_suffixes(rank: np.ndarray) -> np.ndarray:
        """Starts of all suffixes in order, by comparing twice as many characters in each pass."""
        n, reach = len(rank), 1
        while True:
            behind = np.zeros(n, dtype=np.int64)
            behind[:-reach] = rank[reach:] + 1
            key = rank * (int(rank.max()) + 2) + behind
            order = np.argsort(key, kind="stable")
            fresh = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
            rank = np.empty(n, dtype=np.int64)
            rank[order] = fresh
            if fresh[-1] == n - 1 or reach * 2 >= n:
                return order
            reach *= 2

    def encode(self, points: np.ndarray) -> np.ndarray:
        """Codes of characters; one that no word has gets a code that no suffix follows."""
        at = np.searchsorted(self.letters, points)
        known = self.letters[np.minimum(at, len(self.letters) - 1)] == points
        return np.where(known, at + 1, len(self.letters) + 1)

    def _narrow(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.searchsorted(self.steps, code * self.size + low), np.searchsorted(self.steps, code * self.size + high)

    def near(self, codes: np.ndarray, shorter: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (search, word) with one error in the first half, for searches of one length.

        ``codes`` has a row for each search. The error is a missing character if
        ``shorter``, else one replaced by a later letter.
        """
        n, length = codes.shape
        who, low, high = np.arange(n), np.zeros(n, dtype=np.int64), np.full(n, self.n_words)
        found = []
        for at in range(length - 1, -1, -1):
            if at < length - length // 2:
                if shorter:
                    branch = who, low, high
                else:
                    row, letter = np.nonzero(np.arange(1, len(self.letters) + 1) > codes[who, at][:, None])
                    branch = who[row], *self._narrow(low[row], high[row], letter + 1)
                found.append(self._finish(codes, at - 1, *branch))
            low, high = self._narrow(low, high, codes[who, at])
            alive = low < high
            who, low, high = who[alive], low[alive], high[alive]
            if not len(who):
                break
        return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, dtype=np.int64),) * 2

    def _finish(self, codes: np.ndarray, at: int, who: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Match the characters up to ``at`` exactly; the rest is matched."""
        for k in range(at, -1, -1):
            alive = low < high
            who, low, high = who[alive], low[alive], high[alive]
            if not len(who):
                break
            low, high = self._narrow(low, high, codes[who, k])
        # Words are distinct, so one at most starts here.
        low, high = self._narrow(low, high, np.zeros(len(low), dtype=np.int64))
        whole = low < high
        return who[whole], self.starting[low[whole]]


SEARCH_ROWS = 1 << 14


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows ``(shard, shorter, row)`` sorted by shard, null ``shorter`` first: words of an index, then the searches in it."""
    shard, words, numbers, index = None, [], [], None
    for batch in batches:
        shards, kinds = batch.column(0).to_numpy(), batch.column(1).fill_null(-1).to_numpy()
        texts = batch.column(2).field("word").to_numpy(zero_copy_only=False)
        edges = np.flatnonzero(np.diff(shards) | np.diff(kinds)) + 1
        for first, last in zip([0, *edges], [*edges, len(shards)]):
            if first == last:
                continue
            if kinds[first] < 0:
                if shards[first] != shard:
                    shard, words, numbers, index = shards[first], [], [], None
                words.extend(texts[first:last])
                numbers.append(batch.column(2).slice(first, last - first))
                continue
            if shards[first] != shard:
                continue
            if index is None:
                index, rows = SuffixIndex(words), pa.concat_arrays(numbers)
            lengths = np.fromiter(map(len, texts[first:last]), dtype=np.int64, count=last - first)
            for length in np.unique(lengths):
                same = first + np.flatnonzero(lengths == length)
                for at in range(0, len(same), SEARCH_ROWS):
                    part = same[at : at + SEARCH_ROWS]
                    points = np.frombuffer("".join(texts[part]).encode("utf-32-le"), dtype=np.uint32).reshape(len(part), length)
                    who, word = index.near(index.encode(points), bool(kinds[first]))
                    yield pa.record_batch([batch.column(2).take(pa.array(part[who])), rows.take(pa.array(word))], names=["a", "b"])


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words one edit apart, each in both orders: ``word``, ``near`` and the counts ``n`` and ``near_n``.

    ``words`` has distinct values ``word`` and their ``n``; it is read several
    times, so pass a table that was written before. Pairs can repeat.
    """
    shards = max(1, words.count() // INDEX_WORDS)
    both = words.select("word", "n", F.lit(False).alias("backwards")).unionByName(words.select(F.reverse("word").alias("word"), "n", F.lit(True).alias("backwards")))

    def ending(length: Column) -> Column:
        """What a word of ``length`` characters surely shares with its near words that have their error in the first half."""
        shared = F.floor((length - 1) / 2).cast("int")
        return F.xxhash64("backwards", length, F.right(F.col("word"), shared))

    row = F.struct("word", "n", "backwards").alias("row")
    indexed = both.select(ending(F.length("word")).alias("ending"), row)
    # An ending known to no index needs no search.
    parts = indexed.groupBy("ending").agg(F.ceil(F.count("*") / CROWDED).cast("int").alias("parts"))
    searches = both.select(
        F.inline(F.array(*(F.struct(ending(F.length("word") - less).alias("ending"), F.lit(less).cast("int").alias("shorter")) for less in (0, 1)))), row
    )

    def shard(part: Column) -> Column:
        # Words read forwards and backwards never share an index.
        return (2 * F.pmod(F.xxhash64("ending", part), F.lit(shards)) + F.col("row.backwards").cast("int")).cast("int").alias("shard")

    dealt = indexed.join(parts, "ending").select(shard(F.pmod(F.xxhash64("row.word"), F.col("parts")).cast("int")), F.lit(None).cast("int").alias("shorter"), "row")
    asked = searches.join(parts, "ending").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(shard(F.col("part")), "shorter", "row")
    row_type = dealt.schema["row"].dataType.simpleString()
    pairs = (
        dealt.unionByName(asked).repartition("shard").sortWithinPartitions("shard", F.asc_nulls_first("shorter"))
        .mapInArrow(_search, f"a {row_type}, b {row_type}")
    )

    def forwards(side: str) -> Column:
        return F.when(F.col("a.backwards"), F.reverse(F.col(f"{side}.word"))).otherwise(F.col(f"{side}.word"))

    found = pairs.select(forwards("a").alias("word"), "a.n", forwards("b").alias("near"), F.col("b.n").alias("near_n"))
    return found.select(F.inline(F.array(
        F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word that each ``word`` leads to by following ``form``; every pass doubles the way covered."""
    spark = forms.sparkSession
    roots = write_side_table(forms.select("word", F.col("form").alias("root")), scratch_path(spark, "spelling-roots"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = write_side_table(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")),
                                 scratch_path(spark, "spelling-roots"))
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = 5, min_count: int = 3, ratio: int = 2) -> DataFrame:
    """The likely standard form of every word of the texts.

    Returns ``word``, ``form`` (its most frequent near word, if that is ``ratio``
    times as frequent, ties by code points; else null), ``root`` (the end of the
    chain of forms, the word itself without one), ``n``, ``n_near`` and
    ``form_n``. Null and empty texts have no words; without words the result is empty.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    words = write_side_table(count_words(docs, text_col, min_length, min_count), scratch_path(spark, "spelling-words"))
    # One word has a bounded number of near words: those that one edit can make of it.
    near = near_words(words).groupBy("word").agg(F.collect_set(F.struct((-F.col("near_n")).alias("less"), "near")).alias("near"))
    best = F.array_min("near")
    linked = near.select("word", F.size("near").cast("long").alias("n_near"), best["near"].alias("form"), (-best["less"]).alias("form_n"))
    frequent = F.col("form_n") >= ratio * F.col("n")
    known = write_side_table(
        words.join(linked, "word", "left").select(
            "word", F.when(frequent, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(frequent, F.col("form_n")).alias("form_n")
        ),
        scratch_path(spark, "spelling-forms"),
    )
    return known.join(_roots(known.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
