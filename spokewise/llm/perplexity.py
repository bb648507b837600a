"""Judge documents by their perplexity under a Kneser-Ney model of trusted text.

The model predicts each word from the one before it; a mark stands before the
first and behind the last word of a text. Words are runs of anything but ASCII
white space, ``A-Z`` as ``a-z``, and known by 64-bit hashes.

* **Counts** of word pairs stay distributed, and so do the documents' words and pairs that are joined with them.
* **Smoothing** is interpolated modified Kneser-Ney: three discounts per order
  from the counts of counts. A word alone counts by how many different words it
  follows; one that was never seen gets an even share of what discounts left.
* **Weights.** A text's log-probability is a sum over its words and word pairs
  once each has the right weight: a word its own probability and what its
  discounts leave for unseen pairs, a known pair what it adds to that. So one
  join of the documents' words and pairs with the weights, by key, scores them.
* **Frequent keys.** At most ``FREQUENT`` words and as many pairs make up a
  ``FREQUENT``-th of the trusted text each. Tasks look these up themselves, so
  no common word has all its rows in one task. The table of frequent keys stays small enough to be searched fast.
* **Bitmap.** Words and pairs that the model does not hold add nothing to a score. A bitmap of fixed size lets tasks drop
  nearly all of them before the join.
* **Trusted text** all counts in the model that judges the other documents. As that model knows it by heart, a trusted text
  is itself judged by a model of the half of the trusted texts that it isn't in. So all trusted text sets the thresholds as well,
  by the quartiles of each language: no amount of junk moves them. A document is out when it lies ``FENCE`` interquartile
  ranges above the upper quartile. Short texts vary by chance, so they get ``CHANCE_BITS`` over the root of their length more.
* **One count** serves the three models: each pair has its count in all trusted texts and in one half of them.
* **Disk.** Pairs are counted in ``COUNT_ROUNDS`` rounds and looked up in ``SCORE_ROUNDS``, each for its share of the first
  words. Rounds come one after the other and give back their tables and shuffle files.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.llm.words import mix64, word_chunks
from spokewise.session import brief_shuffles, checkpoint_root, scratch_path
from spokewise.sources.tables import brief_side_table, write_side_table

FREQUENT = 1 << 20
BITMAP_BITS = 26
#: Powers of two, the second one at least as large: the pairs looked up in a round were counted in one.
COUNT_ROUNDS = 2
SCORE_ROUNDS = 8
FENCE = 3.0
CHANCE_BITS = 12.0

WEIGHTS = ["weight0", "weight1", "weight2"]


def _pair_keys(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix64(before * np.uint64(0x9E3779B97F4A7C15) + word)


def _pairs(texts: pa.Array, part: int, rounds: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last``, the number of pairs in each, and text (from 0), first and second word of those pairs
    whose first word belongs to the ``part``-th of ``rounds`` parts.

    A text of n words has n + 1 pairs of neighbours; one without words has none.
    """
    for chunk in word_chunks(texts):
        lengths = np.diff(chunk.bounds)
        worded = np.flatnonzero(lengths)
        marked = np.append(np.insert(chunk.hashes, chunk.bounds[worded], 0), np.uint64(0))
        steps = np.where(lengths > 0, lengths + 1, 0)
        own = np.flatnonzero(marked[: steps.sum()] & np.uint64(rounds - 1) == part)
        yield chunk.first, chunk.last, steps, np.repeat(np.arange(len(steps)), steps)[own], marked[own], marked[own + 1]


def _counter(part: int):
    """Counts of the word pairs whose first word belongs to the ``part``-th of ``COUNT_ROUNDS`` parts: ``n`` in all, ``odd`` in texts of half 1."""
    rounds = COUNT_ROUNDS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            half = batch.column(1).to_numpy()
            for start, stop, _, text, before, word in _pairs(batch.column(0), part, rounds):
                _, first, where, n = np.unique(_pair_keys(before, word), return_index=True, return_inverse=True, return_counts=True)
                odd = np.bincount(where, weights=half[start:stop][text], minlength=len(n)).astype(np.int64)
                before, word = before[first].view(np.int64), word[first].view(np.int64)
                yield pa.record_batch([pa.array(c) for c in (before, word, n, odd)], names=["before", "word", "n", "odd"])

    return count


def _by_model(n: str = "n", odd: str = "odd") -> list[Column]:
    """What each model has seen of a count: that of all texts, of half 1 and of half 0."""
    return [F.col(n), F.col(odd), F.col(n) - F.col(odd)]


def _left_off(counts: DataFrame, seen: list[Column]) -> list[Column]:
    """For each of the counts ``seen`` its discount, from how many are 1, 2, 3 and 4."""
    found = [float(x) for x in counts.agg(*(F.count_if(n == k) for n in seen for k in (1, 2, 3, 4))).first()]
    discounts = []
    for m, n in enumerate(seen):
        n1, n2, n3, n4 = found[4 * m : 4 * m + 4]
        off = (0.5, 1.0, 1.5)
        if n1 and n2 and n3 and n4:
            y = n1 / (n1 + 2 * n2)
            off = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
        d1, d2, d3 = (min(max(d, 0.1), k - 0.1) for k, d in enumerate(off, start=1))
        discounts.append(F.when(n == 0, 0.0).when(n == 1, d1).when(n == 2, d2).otherwise(d3))
    return discounts


class _Model:
    """The three models of trusted text: of all texts, of half 1 and of half 0.

    ``texts`` has a text and its ``half``. The tables are there until ``kept`` is
    closed. ``unknown`` has each model's log2-probability of an unknown word. The
    log-probability of a text is that number for every word and the end, plus its weights.
    """

    def __init__(self, texts: DataFrame, kept: ExitStack):
        # Tables rather than checkpoints: Parquet takes half the space for these.
        def table(df: DataFrame, name: str) -> DataFrame:
            return kept.enter_context(brief_side_table(df, name))

        counted = (texts.mapInArrow(_counter(k), "before long, word long, n long, odd long") for k in range(COUNT_ROUNDS))
        sums = [F.sum(c).cast("int").alias(c) for c in ("n", "odd")]
        self.counted = [table(c.groupBy("before", "word").agg(*sums), "word-pairs") for c in counted]
        self.pairs = reduce(DataFrame.unionByName, self.counted)
        seen = _by_model()
        self.off = _left_off(self.pairs, seen)
        contexts = self.pairs.groupBy("before").agg(
            F.sum("n").alias("total"), F.sum("odd").alias("odd_total"), *(F.sum(off).alias(f"spare{m}") for m, off in enumerate(self.off))
        )
        words = table(self.pairs.groupBy("word").agg(*(F.count_if(n > 0).alias(f"n{m}") for m, n in enumerate(seen))), "words")
        follows = [F.col(f"n{m}") for m in range(3)]
        off = _left_off(words, follows)
        sums = words.agg(*(x for n, d in zip(follows, off) for x in (F.count_if(n > 0), F.coalesce(F.sum(n), F.lit(0)), F.coalesce(F.sum(d), F.lit(0.0))))).first()
        # A model of nothing finds every word equally likely.
        even = [(sums[3 * m + 2] or 1.0) / (sums[3 * m + 1] or 1) / (sums[3 * m] + 1) for m in range(3)]
        self.unknown = [float(np.log2(x)) for x in even]
        alone = [(n - d) / float(sums[3 * m + 1] or 1) + even[m] for m, (n, d) in enumerate(zip(follows, off))]
        # Every word is also a context, the last one of a text that of the end mark.
        below = [F.when(total > 0, F.col(f"spare{m}") / total).otherwise(1.0) for m, total in enumerate(_by_model("total", "odd_total"))]
        self.vocabulary = table(
            words.join(contexts, words["word"] == contexts["before"]).select(
                "word", "total",
                *(F.col(f"spare{m}").cast("float").alias(f"spare{m}") for m in range(3)),
                *(alone[m].cast("float").alias(f"alone{m}") for m in range(3)),
                *((F.log2(alone[m]) + F.log2(below[m]) - self.unknown[m]).cast("float").alias(f"weight{m}") for m in range(3)),
            ),
            "vocabulary",
        )
        self.tokens = self.vocabulary.agg(F.coalesce(F.sum("total"), F.lit(0))).first()[0]

    def _is_frequent(self, n: str) -> Column:
        return F.col(n) * F.lit(FREQUENT).cast("long") >= self.tokens

    def _looked_up(self, pairs: DataFrame, words: DataFrame, how: str) -> DataFrame:
        left = words.select(F.col("word").alias("before"), *(f"spare{m}" for m in range(3)))
        return pairs.join(left, "before", how).join(words.select("word", *(f"alone{m}" for m in range(3))), "word", how)

    def _keyed(self, words: DataFrame, pairs: DataFrame) -> DataFrame:
        """``key`` and a weight in bits for each model, of ``words`` alone and of ``pairs`` that were looked up; 0 where a model holds neither."""
        more = [F.when(n > 0, F.log2(1 + (n - off) / (F.col(f"spare{m}") * F.col(f"alone{m}")))).otherwise(0.0) for m, (n, off) in enumerate(zip(_by_model(), self.off))]
        single = words.select(F.col("word").alias("before"), F.lit(None).cast("long").alias("word"), *WEIGHTS)
        double = pairs.select("before", "word", *(w.cast("float").alias(name) for w, name in zip(more, WEIGHTS)))
        return single.unionByName(double).mapInArrow(_with_keys, "key long, " + ", ".join(f"{w} float" for w in WEIGHTS))

    def frequent(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted keys of the frequent words and pairs, 2 * ``FREQUENT`` at most, and a row of weights for each model."""
        words = self.vocabulary.where(self._is_frequent("total"))
        # The words of a frequent pair are frequent.
        pairs = self._looked_up(self.pairs.where(self._is_frequent("n")), F.broadcast(words), "inner")
        table = self._keyed(words, pairs).orderBy("key").toArrow()
        # Without any, one key of no weight keeps the arrays from being empty.
        return (table["key"].to_numpy(), np.stack([table[w].to_numpy() for w in WEIGHTS])) if len(table) else (np.zeros(1, dtype=np.int64), np.zeros((3, 1), dtype=np.float32))

    def rare(self, part: int) -> DataFrame:
        """Keys and weights of the other words and pairs, those whose first word belongs to the ``part``-th of ``SCORE_ROUNDS`` parts."""
        def own(word: str) -> Column:
            return F.col(word).bitwiseAND(F.lit(SCORE_ROUNDS - 1).cast("long")) == part

        pairs = self.counted[part % len(self.counted)].where(own("before") & ~self._is_frequent("n"))
        # Most pairs are of two frequent words, at most ``FREQUENT`` of them: only the other pairs are shuffled to meet their words.
        found = self._looked_up(pairs, F.broadcast(self.vocabulary.where(self._is_frequent("total"))), "left")
        others = found.where("spare0 IS NULL OR alone0 IS NULL").select("before", "word", "n", "odd")
        looked_up = found.where("spare0 IS NOT NULL AND alone0 IS NOT NULL").unionByName(self._looked_up(others, self.vocabulary.hint("merge"), "inner"))
        return self._keyed(self.vocabulary.where(own("word") & ~self._is_frequent("total")), looked_up)


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The key of each pair, or of the first word alone where the second is null."""
    for batch in batches:
        before, word = (batch.column(c).fill_null(0).to_numpy().view(np.uint64) for c in (0, 1))
        single = batch.column(1).is_null().to_numpy(zero_copy_only=False)
        key = np.where(single, before, _pair_keys(before, word)).view(np.int64)
        yield pa.record_batch([pa.array(key), *batch.columns[2:]], names=["key", *WEIGHTS])


def _bitmaps(keys: DataFrame, *held: Column) -> np.ndarray:
    """For each condition in ``held`` a fixed-size bitmap of the 64-bit numbers ``key`` that meet it, put together by Spark in 64-bit pieces."""
    place = F.shiftrightunsigned("key", 64 - BITMAP_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - BITMAP_BITS}) & 63 AS int))")
    bits = [F.bit_or(F.when(h, bit).otherwise(F.lit(0).cast("long"))).alias(f"bits{k}") for k, h in enumerate(held)]
    found = keys.groupBy(F.shiftright(place, 6).alias("piece")).agg(*bits).toArrow()
    words = np.zeros((len(held), 1 << (BITMAP_BITS - 6)), dtype="<i8")
    for k in range(len(held)):
        words[k, found["piece"].to_numpy()] = found[f"bits{k}"].to_numpy()
    return words.view(np.uint8)


def _scorer(frequent, bitmaps, part: int):
    """Of every text the words and pairs of one part of ``SCORE_ROUNDS``: a row with the ``sum`` of its frequent weights and its length ``n``, and a row for each other key that its model may hold."""
    rounds = SCORE_ROUNDS

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, weights = frequent.value
        halves = bitmaps.value
        bits = np.concatenate([halves[0] | halves[1], halves[0], halves[1]])
        for batch in batches:
            ids, models = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for first, last, steps, text, before, word in _pairs(batch.column(2), part, rounds):
                rows, model = ids[first:last], models[first:last]
                text, keys = np.tile(text, 2), np.concatenate([before, _pair_keys(before, word)]).view(np.int64)
                at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
                found = known[at] == keys
                sums = np.bincount(text[found], weights=weights[model[text[found]], at[found]], minlength=last - first)
                left = np.flatnonzero(~found)
                left = left[_held(bits, keys[left], model[text[left]])]
                _, one, n = np.unique(mix64(text[left].astype(np.uint64)) ^ keys[left].view(np.uint64), return_index=True, return_counts=True)
                # Sorted by text, equal row keys lie together and take little room in the shuffle.
                order = np.argsort(text[left[one]], kind="stable")
                at, n = left[one[order]], n[order]
                # A row with a sum needs no weight; the text's own key spreads these rows.
                columns = [np.concatenate(c) for c in ((rows, rows[text[at]]), (rows, keys[at]), (model, model[text[at]]), (steps, n))]
                sums = pa.concat_arrays([pa.array(sums, pa.float64()), pa.nulls(len(at), pa.float64())])
                yield pa.record_batch([*(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int64()))), sums], names=["row", "key", "model", "n", "sum"])

    return score


def _held(bitmaps: np.ndarray, keys: np.ndarray, which: np.ndarray | int = 0) -> np.ndarray:
    """Whether the bit of each key is set in the bitmap ``which`` of those that lie one behind the other."""
    place = keys.view(np.uint64) >> np.uint64(64 - BITMAP_BITS)
    return (bitmaps[(place >> np.uint64(3)).astype(np.int64) + which * (1 << (BITMAP_BITS - 3))] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def text_bits(rows: DataFrame, trusted: DataFrame, text_col: str = "text") -> DataFrame:
    """Bits per word of texts under a model of ``trusted``; ``rows`` has a struct ``row`` with a ``key``, and ``text``.

    Where ``trusted`` has a column ``half`` (0 or 1), a row whose struct has a
    ``half`` too is judged by a model of the other half alone. Returns ``row``,
    ``steps`` (words and the end; 0 without words) and ``bits`` (null without
    words). Rows with equal keys must have equal texts.
    """
    spark = rows.sparkSession
    checkpoint_root(spark)
    half = F.coalesce("half", F.lit(0)) if "half" in trusted.columns else F.lit(0)
    texts = trusted.select(F.col(text_col).cast("string"), half.cast("int").alias("half"))
    model = F.coalesce(F.col("row.half") + 1, F.lit(0)) if "half" in rows.schema["row"].dataType.names else F.lit(0)
    asked = rows.select("row.key", model.cast("int").alias("model"), "text")
    value = F.coalesce("sum", F.col("n") * F.when(F.col("model") == 0, F.col("weight0")).when(F.col("model") == 1, F.col("weight1")).otherwise(F.col("weight2")))
    steps = F.when(F.col("sum").isNotNull(), F.col("n"))
    parts = []
    with brief_shuffles(spark), ExitStack() as kept:
        fitted = _Model(texts, kept)
        frequent = spark.sparkContext.broadcast(fitted.frequent())
        for part in range(SCORE_ROUNDS):
            with brief_side_table(fitted.rare(part), "word-weights") as rare:
                bitmaps = spark.sparkContext.broadcast(_bitmaps(rare, F.col("weight1") != 0, F.col("weight2") != 0))
                found = asked.mapInArrow(_scorer(frequent, bitmaps, part), "row long, key long, model int, n long, sum double").join(rare.hint("merge"), "key", "left")
                # Equal rows are summed up together, steps and all.
                parts.append(found.groupBy("row").agg(F.sum(value).alias("sum"), F.sum(steps).alias("all_steps"), F.max(steps).alias("steps")).checkpoint())
                bitmaps.destroy()
        frequent.destroy()
        sums = reduce(DataFrame.unionByName, parts).groupBy(F.col("row").alias("key")).agg(F.sum("sum").alias("sum"), F.max("all_steps").alias("all_steps"), F.max("steps").alias("steps"))
        unknown = F.get(F.array(*map(F.lit, fitted.unknown)), model)
        return rows.select("row", F.col("row.key").alias("key")).join(sums, "key").select(
            "row", "steps", F.when(F.col("steps") > 0, -F.col("sum") / F.col("all_steps") - unknown).alias("bits")
        ).checkpoint()


def _with_half(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add ``half`` to the struct ``row``: 0 or 1, by the text, where ``ids`` lists its ``id``, else null.

    A bitmap of fixed size tells nearly all rows apart where they are. The ids
    that it mistakes are found by a join without the texts, and few.
    """
    spark = rows.sparkSession
    bitmap = spark.sparkContext.broadcast(_bitmaps(ids.select(F.xxhash64("id").alias("key")), F.lit(True))[0])

    @F.arrow_udf("boolean")
    def listed(keys: pa.Array) -> pa.Array:
        return pa.array(_held(bitmap.value, keys.to_numpy(zero_copy_only=False)))

    may_be = rows.select("row.id").where("id IS NOT NULL").where(listed(F.xxhash64("id")))
    # As a table, its size is known before the join with whole texts is planned.
    mistaken = write_side_table(may_be.distinct().join(ids, "id", "left_anti"), scratch_path(spark, "unlisted")).select("id", F.lit(True).alias("mistaken"))
    half = F.when(F.col("listed") & F.col("mistaken").isNull() & F.col("id").isNotNull(), F.pmod(F.xxhash64("text"), F.lit(2)))
    flagged = rows.select("row", "text", F.col("row.id").alias("id"), listed(F.xxhash64("row.id")).alias("listed")).join(mistaken, "id", "left")
    return flagged.select(F.col("row").withField("half", half).alias("row"), "text")


def score_perplexity(docs: DataFrame, trusted: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Perplexity and verdict of every row of ``docs`` under a model of all its trusted texts, those whose ids ``trusted`` lists.

    Returns ``id_col``, ``lang_col``, ``perplexity`` (per word), ``threshold`` (by
    language and length; null languages share one) and ``kept``. A language
    without trusted texts is measured by the quartiles of all its texts. Null
    texts and texts without words have no perplexity and are not kept. With no trusted text every word is equally likely and nothing
    stands out.
    """
    checkpoint_root(docs.sparkSession)
    # Trusted ids grow with the documents, so they are joined by sorting at every size and never sent whole to each task.
    ids = trusted.select(F.col(id_col).cast("long").alias("id")).where("id IS NOT NULL").distinct().hint("merge")
    text = F.col(text_col).cast("string")
    row = F.struct(F.xxhash64(id_col, text).alias("key"), F.col(id_col).cast("long").alias("id"), F.col(lang_col).cast("string").alias("lang"))
    rows = _with_half(docs.select(row.alias("row"), text.alias("text")), ids)
    judged = text_bits(rows, rows.where("row.half IS NOT NULL").select("text", "row.half"))
    scored = judged.select("row.*", "steps", "bits", F.coalesce("row.lang", F.lit("")).alias("_lang"))

    def quartiles(bits: Column) -> Column:
        return F.percentile_approx(bits, [0.25, 0.75], 10_000)

    q1, q3 = (F.get("q", F.lit(k)) for k in (0, 1))
    # Only a model of nothing gives 0 bits.
    unread = F.when(F.col("half").isNotNull() & (F.col("bits") > 0), F.col("bits"))
    limits = scored.groupBy("_lang").agg(F.coalesce(quartiles(unread), quartiles(F.col("bits"))).alias("q")).select("_lang", (q3 + FENCE * (q3 - q1)).alias("limit"))
    return (
        scored.join(limits, "_lang")
        .withColumn("limit", F.col("limit") + CHANCE_BITS / F.sqrt(F.greatest("steps", F.lit(1))))
        .select(
            F.col("id").alias(id_col), F.col("lang").alias(lang_col), F.pow(F.lit(2.0), "bits").alias("perplexity"),
            F.pow(F.lit(2.0), "limit").alias("threshold"), F.coalesce(F.col("bits") <= F.col("limit"), F.lit(False)).alias("kept"),
        )
    )
