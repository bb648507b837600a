"""Find credentials in texts: known formats, and random-looking strings by entropy.

Known formats are matched with regular expressions. Everything else that looks
like a key is a candidate string, a long run of letters and digits. A window of
``WINDOW`` characters slides over it, and the window's Shannon entropy follows
from the one before: only the counts of the character that leaves and the one
that enters change. What counts as random depends on the candidate's class of
characters. Identifiers, examples and number series on an allow-list are left
alone.

All of this is built-in Spark expressions over one row; nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds in the order in which spans with one start are listed. The length that counts is that of the group named last.
ASSIGNED = r"""(?i:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+))"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "entropy")
MIN_ASSIGNED = 12

WINDOW = 20
PIECE = 256
#: Letters and digits, possibly with the signs of base-64 text, at least one window long, with a digit somewhere. An equals sign before a value is no padding.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{20,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
#: Least bits per character for each class of characters.
MIN_BITS = {r"^[0-9]+$": math.inf, r"^[0-9a-fA-F]+$": 3.0, r"^[A-Za-z0-9]+$": 3.6, "": 3.8}
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|example|sample|dummy|placeholder|x{6}|0{8}|abcdefgh|12345678|(.)\1{5}"
    r"|^[a-z]+([-_/][a-z]+)*+[-_/]?[0-9]{0,8}$"
)

_NO_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, pattern: str, kind: str, counts: object = None) -> Column:
    """Places of all matches, leftmost first, as ``(start, kind, end)`` in code points.

    Each match is taken together with the text since the match before it;
    lengths then add up to positions. ``\\G`` ties a match to the end of the
    last one, so the text behind the last match is read only once.
    """
    since = F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)(?:{pattern})"), F.lit(0))
    before = F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)(?:{pattern})"), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(rf"(?s)\G(.*?)(?:{pattern})"), F.lit(2)) if kind == "assign" else since
    none = F.array().cast(_NO_SPANS)
    number = F.lit(KINDS.index(kind))

    def add(done: Column, m: Column) -> Column:
        start, end = done["at"] + F.length(m["before"]), done["at"] + F.length(m["since"])
        keep = F.length(m["value"]) >= MIN_ASSIGNED if kind == "assign" else F.lit(True)
        if kind == "entropy":
            keep = _looks_random(F.substring(m["since"], F.length(m["before"]) + 1, F.length(m["since"])))
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(keep, F.array_append(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    matches = F.arrays_zip(since.alias("since"), before.alias("before"), value.alias("value"))
    found = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda d: d["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _weight(count: Column) -> Column:
    """count * log2(count); a window's entropy is log2(WINDOW) less the sum of these over WINDOW."""
    return F.get(F.array(*(F.lit(n * math.log2(n) if n else 0.0) for n in range(WINDOW + 1))), count)


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _least_weight(piece: Column) -> Column:
    """The smallest sum of weights of any window of the piece, whose counts follow from those of the window before."""

    def with_letters(letters: Column) -> Column:
        return _bound(F.array_distinct(letters), lambda kinds: _bound(F.transform(letters, lambda c: F.array_position(kinds, c).cast("int")), lambda codes: slide(kinds, codes)))

    def slide(kinds: Column, codes: Column) -> Column:
        window = F.slice(codes, 1, WINDOW)
        first = F.transform(kinds, lambda _, k: F.size(F.filter(window, lambda c: c == k + 1)))

        def step(done: Column, i: Column) -> Column:
            counts, leaves, enters = done["counts"], F.get(codes, i - 1), F.get(codes, i + WINDOW - 1)
            out, into = F.get(counts, leaves - 1), F.get(counts, enters - 1)
            total = done["sum"] - _weight(out) + _weight(out - 1) - _weight(into) + _weight(into + 1)
            moved = F.transform(counts, lambda n, k: n - (k + 1 == leaves).cast("int") + (k + 1 == enters).cast("int"))
            new = _bound(total, lambda s: F.struct(moved.alias("counts"), s.alias("sum"), F.least(done["least"], s).alias("least")))
            return F.when(leaves == enters, done).otherwise(new)

        start = F.aggregate(first, F.lit(0.0), lambda s, n: s + _weight(n))
        state = _bound(start, lambda s: F.struct(first.alias("counts"), s.alias("sum"), s.alias("least")))
        steps = F.when(F.size(codes) > WINDOW, F.sequence(F.lit(1), F.size(codes) - WINDOW)).otherwise(F.array().cast("array<int>"))
        return F.aggregate(steps, state, step, lambda d: d["least"])

    return _bound(F.filter(F.split(piece, ""), lambda c: c != ""), with_letters)


def highest_entropy(candidate: Column) -> Column:
    """The largest Shannon entropy, in bits per character, of any window of the candidate.

    Long candidates are cut into pieces that overlap by a window less one
    character, so every window is judged and the work grows with the length.
    """
    pieces = F.regexp_extract_all(candidate, F.lit(rf"(?=(.{{1,{PIECE + WINDOW - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    whole = F.filter(pieces, lambda p: F.length(p) >= WINDOW)
    return F.lit(math.log2(WINDOW)) - F.array_min(F.transform(whole, _least_weight)) / WINDOW


def _looks_random(candidate: Column) -> Column:
    bits = F.lit(None).cast("double")
    for characters, least in reversed(MIN_BITS.items()):
        bits = F.when(candidate.rlike(characters), F.lit(least)).otherwise(bits) if characters else F.lit(least)
    return ~candidate.rlike(ALLOWED) & (highest_entropy(candidate) >= bits)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``secrets`` to ``docs``: an array of ``(start, kind, end)``, sorted.

    ``kind`` is an index into ``KINDS``; positions are code points, the end
    exclusive. High-entropy strings inside or across a span of a known format
    are not listed again. A null text has no secrets.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    known = F.concat(*(_spans(text, p, k) for p, k in ((ASSIGNED, "assign"), (ACCESS_KEY, "access"), (HEX, "hex"))))
    random = F.filter(
        _spans(text, CANDIDATE, "entropy"), lambda s: ~F.exists("_known", lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"]))
    )
    return docs.withColumn("_known", known).withColumn("secrets", F.sort_array(F.concat("_known", random))).drop("_known")


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
