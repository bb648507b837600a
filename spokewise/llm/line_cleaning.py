"""Clean web text line by line, then reject documents that lose too much.

Rules look at one line at a time and remove it when it

* has words but ends no sentence (headings, menu entries),
* is navigation: parts set off by bars, arrows or bullets,
* is boilerplate: a notice about cookies, scripts, log-in, sharing or rights,
* is noise: word after word with repeated marks such as ``!!`` or ``###``,
* has words and repeats an earlier line of the document.

A document is kept when it has enough words, is not mostly repeated phrases and
``MIN_KEPT_PERCENT`` of its characters are in lines that stay. All of this is
built-in Spark expressions over one row; nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokewise.operators.evaluation import evaluate_once

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_KEPT_PERCENT = 50

BETWEEN_WORDS = r"[\x20\x09-\x0D]+"
WORD_CHARACTER = r"[^\x20\x09-\x0D]"
NOT_SYMBOLS = r"[^#*$%&|<>]+"
#: A sentence end, perhaps closed by quotes or brackets. Thai and Lao write none: there, forty letters in a row are a sentence.
SENTENCE_END = r"[.!?:;…。！？؟।։።။។།][\"'”’»)\]]*(?:\s|$)|(?:[\x{0E00}-\x{0EFF}]\s*){40}"
NAVIGATION = r"(?:[|»›•·>]+\s+\S+\s+){2}[|»›•·>]"
#: Notices are short lines; longer ones are prose that may well speak of cookies.
LONGEST_NOTICE = 300
BOILERPLATE = (
    r"(?i)\b(?:cookies?|javascript|privacy policy|terms of (?:use|service)|all rights reserved|log ?in|sign (?:in|up)|subscribe|"
    r"click here|read more|share (?:this|on)|back to top|skip to content|lorem ipsum)\b"
)
NOISE = r"(?:[!?#$%&*]{2,}[^!?#$%&*]{1,40}){4}[!?#$%&*]{2}"


def words_of(text: Column) -> Column:
    """The words of a text (runs of anything but ASCII white space); null has none."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN_WORDS), "")


def _window_hashes(words: Column) -> Column:
    """A hash of every window of three words, by position."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )
    return F.when(F.size(words) >= 3, windows).otherwise(F.array().cast("array<bigint>"))


def _words_covered(windows: Column) -> Column:
    """How many words lie in windows that occur more than once.

    Half of each hash and the window's position are packed into one number:
    sorting numbers is fast and brings equal windows together. The few that have
    a like neighbour are then compared by their whole hashes.
    """
    low = F.lit((1 << 32) - 1)
    packed = F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(i.cast("long"))))

    def with_like_neighbour(rows: Column, key) -> Column:
        return F.filter(rows, lambda r, k: key(F.get(rows, k - 1)).eqNullSafe(key(r)) | key(F.get(rows, k + 1)).eqNullSafe(key(r)))

    def bound(value: Column, use) -> Column:
        """``use`` of a value that is computed once: it is bound to a lambda variable."""
        return F.transform(F.array(value), use)[0]

    likely = bound(packed, lambda rows: with_like_neighbour(rows, lambda r: F.shiftright(r, 32)))
    whole = F.sort_array(
        F.transform(likely, lambda r: F.struct(F.get(windows, r.bitwiseAND(low).cast("int")).alias("h"), r.bitwiseAND(low).cast("int").alias("i")))
    )
    repeated = bound(whole, lambda rows: with_like_neighbour(rows, lambda r: r["h"]))
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    first = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
    return F.aggregate(
        starts, first, lambda a, s: F.struct((a["words"] + F.least(F.lit(3), s - a["last"])).alias("words"), s.alias("last")),
        lambda a: a["words"],
    )


def _stays(line: Column) -> Column:
    """Whether a line passes every rule; lines without words pass."""
    bad = ~line.rlike(SENTENCE_END) | line.rlike(NAVIGATION) | line.rlike(NOISE)
    bad = bad | ((F.length(line) <= LONGEST_NOTICE) & line.rlike(BOILERPLATE))
    return ~line.rlike(WORD_CHARACTER) | ~bad


def clean_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Judge every document and clean its text; returns all rows with these columns added.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words`` describe the text as it came; ``base_failed`` tells
    whether it is too short or mostly repeated phrases; ``clean_text`` holds the
    lines that stay; ``kept`` is the verdict. A null text counts as empty and
    is rejected. Columns of ``docs`` that bear one of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.split(text, "\n")
    worded = F.filter("_lines", lambda x: x.rlike(WORD_CHARACTER))
    return (
        docs.withColumn("_words", words_of(F.col(text_col)))
        .withColumn("_lines", lines)
        .withColumn("_windows", _window_hashes(F.col("_words")))
        .withColumn("_worded", worded)
        .withColumn("_good", F.filter("_lines", _stays))
        .withColumns(
            {
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_symbols": F.length(F.regexp_replace(text, NOT_SYMBOLS, "")).cast("long"),
                "n_dup_lines": (F.size("_worded") - F.size(F.array_distinct("_worded"))).cast("long"),
                "n_repeat_words": F.when(
                    F.size(F.array_distinct("_windows")) < F.size("_windows"), _words_covered(F.col("_windows"))
                ).otherwise(0).cast("long"),
                "clean_text": F.array_join(F.when(F.size(F.array_distinct("_good")) < F.size("_good"), _first_of_each(F.col("_good"))).otherwise(F.col("_good")), "\n"),
            }
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("kept", ~F.col("base_failed") & (100 * F.length("clean_text") >= MIN_KEPT_PERCENT * F.length(text)))
        .drop("_words", "_lines", "_windows", "_worded", "_good")
    )


def _first_of_each(lines: Column) -> Column:
    """The lines without later repeats; lines without words all stay."""
    # No line holds a line feed, so one with its position behind it makes lines without words differ.
    marked = F.transform(lines, lambda x, i: F.when(x.rlike(WORD_CHARACTER), x).otherwise(F.concat(x, F.lit("\n"), i.cast("string"))))
    return F.transform(F.array_distinct(marked), lambda x: F.substring_index(x, "\n", 1))


def cleaned_documents(docs: DataFrame, text_col: str = "text", length_col: str = "n_chars") -> DataFrame:
    """The documents that pass, with their cleaned text and its length; same columns as ``docs``."""
    packed = docs.select(F.struct(*docs.columns).alias("row"), F.col(text_col).alias("text"))
    changed = {text_col: F.col("clean_text"), length_col: F.length("clean_text").cast("long")}
    # Without this, the filter on the verdict would be moved below the arrays that it is made of and compute them again per element.
    passed = evaluate_once(clean_lines(packed).select("row", "clean_text", "kept")).where("kept")
    return passed.select(*(changed[c].alias(c) if c in changed else F.col("row")[c].alias(c) for c in docs.columns))
