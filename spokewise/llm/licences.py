"""Find licence notices and identifier tags in texts, and judge licence expressions.

One Aho-Corasick automaton looks for all notice phrases and for identifier tags
at once, over the text's words joined by single spaces, so line breaks and
punctuation inside a phrase do not hide it. The expression after a tag, such as
``(MIT OR Apache-2.0) AND GPL-2.0 WITH Classpath-exception-2.0``, is parsed with
the shunting-yard method into labels and a degree of freedom.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notice phrases with the label each stands for.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MORE_PHRASES = {
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "creative commons zero": "cc0",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

#: How freely a text under the licence may be reused, from 0 (not at all) to 1.
FREEDOM = {
    "public-domain": 1.0, "cc0": 1.0, "unlicense": 1.0, "mit": 0.9, "bsd": 0.9, "isc": 0.9, "apache": 0.9, "cc-by": 0.8,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.6, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.2,
    "all-rights-reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.5
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

_WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256)
)
_TAG_TEXT = re.compile(r"spdx-license-identifier\s*:\s*([^\r\n]*)", re.ASCII | re.IGNORECASE)
_TOKENS = re.compile(r"\s*([()]|[a-z0-9][a-z0-9.+-]*)", re.ASCII | re.IGNORECASE)


def licence_label(identifier: str) -> str:
    """The label of a licence identifier: its known family, else the identifier in lower case."""
    name = identifier.lower().rstrip("+")
    families = [f for f in FREEDOM if name == f or name.startswith(f + "-")]
    return max(families, key=len, default=name)


def evaluate_expression(text: str) -> tuple[set[str], float] | None:
    """Labels and freedom of the licence expression that ``text`` begins with.

    ``or`` lets the reader choose, so the freest part counts; ``and`` binds to
    all parts, so the strictest does; ``with`` adds an exception, which loosens
    its licence halfway to full freedom. Words after a complete expression are
    ignored; without a complete expression the result is None.
    """
    values: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        (b, y), (a, x) = values.pop(), values.pop()
        operator = operators.pop()
        if operator == "with":
            values.append((a, (1 + x) / 2))
        else:
            values.append((a | b, max(x, y) if operator == "or" else min(x, y)))

    wants_value, at = True, 0
    while token := _TOKENS.match(text, at):
        word = token[1].lower()
        if wants_value:
            if word == "(":
                operators.append(word)
            elif word == ")" or word in _PRECEDENCE:
                return None
            else:
                label = licence_label(word)
                values.append(({label}, FREEDOM.get(label, UNKNOWN_FREEDOM)))
                wants_value = False
        elif word == ")":
            while operators and operators[-1] != "(":
                apply()
            if not operators:
                break
            operators.pop()
        elif word in _PRECEDENCE:
            while operators and operators[-1] != "(" and _PRECEDENCE[operators[-1]] >= _PRECEDENCE[word]:
                apply()
            operators.append(word)
            wants_value = True
        else:
            break
        at = token.end()
    if wants_value or "(" in operators:
        return None
    while operators:
        apply()
    return values[0]


@lru_cache(maxsize=1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in (*BASE_PHRASES, *MORE_PHRASES, TAG):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def scan_text(text: str) -> tuple[int, list[tuple[str, int]], list[tuple[set[str], float]]]:
    """Number of words, found phrases with the word they start at, and the values of tagged expressions."""
    words = text.encode().translate(_WORD_BYTES).split()
    joined = f" {b' '.join(words).decode()} "
    found, seen, before = [], 0, -1
    for end, phrase in sorted(_automaton().iter(joined), key=lambda hit: hit[0] - len(hit[1])):
        start = end - len(phrase) - 1
        before += joined.count(" ", seen, start + 1)
        seen = start + 1
        found.append((phrase, before))
    expressions = []
    if any(phrase == TAG for phrase, _ in found):
        expressions = [v for m in _TAG_TEXT.finditer(text) if (v := evaluate_expression(m[1]))]
    return len(words), found, expressions


_RESULT = "id long, n_words long, phrases array<struct<phrase:string,at_word:long>>, labels array<string>, score double"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known = BASE_PHRASES | MORE_PHRASES
    hit = pa.struct([("phrase", pa.string()), ("at_word", pa.int64())])
    for batch in batches:
        rows = []
        for text in batch.column(1):
            n_words, found, expressions = scan_text(text.as_py() or "")
            found = [f for f in found if f[0] != TAG]
            labels = {known[p] for p, _ in found}
            freedoms = [FREEDOM[x] for x in labels] + [v for _, v in expressions]
            labels = labels.union(*(names for names, _ in expressions))
            rows.append((n_words, [{"phrase": p, "at_word": w} for p, w in found], sorted(labels), min(freedoms, default=0.0)))
        n, phrases, labels, scores = zip(*rows) if rows else ((), (), (), ())
        yield pa.record_batch(
            [batch.column(0), pa.array(n, pa.int64()), pa.array(phrases, pa.list_(hit)), pa.array(labels, pa.list_(pa.string())),
             pa.array(scores, pa.float64())],
            names=["id", "n_words", "phrases", "labels", "score"],
        )


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan every text; one row per input row.

    ``phrases`` lists each notice phrase with the word it starts at, ``labels``
    the distinct licences of phrases and tagged expressions, sorted, and
    ``score`` how freely the text may be reused by its strictest notice (0
    where none was found). A null text is empty.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_scan, _RESULT).withColumnRenamed("id", id_col)
