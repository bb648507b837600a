"""Count the tokens that a byte-pair vocabulary gives each text, by rank-synchronous array merging.

Texts are cut into pre-tokens as the vocabulary file prescribes. All distinct
pre-tokens of a batch lie end to end in one numpy array of symbols. In every
pass each pre-token finds its pair of neighbours with the lowest merge rank,
and all of these merge at once; pre-tokens without a mergeable pair are done,
and their surviving symbols are their tokens.

White space always parts pre-tokens, so equal words have equal counts and each
distinct word of a batch is worked on once.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokewise.llm.words import word_chunks

CHUNK_BYTES = 4 << 20


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


SLOT_BITS = 18


def _slots(keys: np.ndarray, factor: int) -> np.ndarray:
    return ((keys.view(np.uint64) * np.uint64(factor)) >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def _hash_tables(keys: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Hash tables from distinct keys to their positions; keys whose slot is taken go to the next table."""
    tables, left, factor = [], np.arange(len(keys)), 0x9E3779B97F4A7C15
    while len(left):
        slots, first = np.unique(_slots(keys[left], factor), return_index=True)
        held, positions = np.full(1 << SLOT_BITS, -1, dtype=np.int64), np.zeros(1 << SLOT_BITS, dtype=np.int64)
        held[slots], positions[slots] = keys[left[first]], left[first]
        tables.append((factor, held, positions))
        left = np.delete(left, first)
        factor = factor * 0xD1342543DE82EF95 % (1 << 64)
    return tables


class MergeTable:
    """A word-level byte-pair vocabulary with end-of-word symbols, as arrays."""

    def __init__(self, definition: str):
        content = json.loads(definition)
        model, vocab = content["model"], content["model"]["vocab"]
        self.end = model["end_of_word_suffix"]
        self.normalizer = Tokenizer.from_str(definition).normalizer
        split = content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        # Normalised words hold no white space but plain blanks; a line feed parts one word from the next.
        self.pieces = regex.compile(split.replace(r"\s", r" \n") + r"|\n")
        special = [regex.escape(t["content"]) for t in content["added_tokens"] if t["special"]]
        self.special = regex.compile("|".join(special)) if special else None
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], dtype=np.int64)
        self.last = np.array([vocab[s + self.end] for s in symbols], dtype=np.int64)
        self.size = len(vocab)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        self.tables = _hash_tables(keys)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)

    def count_pieces(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of each non-empty pre-token."""
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        counts = np.zeros(len(pieces), dtype=np.int64)
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        owner = np.repeat(np.arange(len(pieces)), lengths)
        none = len(self.merged)
        while len(symbols):
            pair = symbols[:-1] * self.size + symbols[1:]
            rank = np.full(len(symbols), none, dtype=np.int64)
            for factor, keys, ranks in self.tables:
                slot = _slots(pair, factor)
                found = np.flatnonzero(keys[slot] == pair)
                rank[found] = ranks[slot[found]]
            rank[:-1][owner[:-1] != owner[1:]] = none
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == none
            counts[owner[starts[done]]] = sizes[done]
            joins = (rank == np.repeat(lowest, sizes)) & (rank < none)
            at = np.flatnonzero(joins)
            # In a run such as "aaaa" the pairs overlap: every other one merges, from the left.
            fresh = np.concatenate([[True], np.diff(at) > 1]) if len(at) else np.zeros(0, dtype=bool)
            run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            stays = np.repeat(~done, sizes)
            stays[at + 1] = False
            symbols, owner = symbols[stays], owner[stays]
        return counts

    def count_words(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word (a text without ASCII white space)."""
        extra = np.zeros(len(words), dtype=np.int64)
        parts, owners = [], []
        for i, word in enumerate(words):
            if self.special is not None and "<" in word and (found := self.special.findall(word)):
                extra[i] = len(found)
                split = self.special.split(word)
            else:
                split = (word,)
            for part in split:
                parts.append(part.lower() if part.isascii() else self.normalizer.normalize_str(part))
                owners.append(i)
        pieces = np.array(self.pieces.findall("\n".join(parts)), dtype=object)
        if not len(pieces):
            return extra
        breaks = pieces == "\n"
        part_of = np.cumsum(breaks)[~breaks]
        codes, distinct = pd.factorize(pieces[~breaks])
        if len(distinct):
            counts = self.count_pieces([p.encode() for p in distinct])
            np.add.at(extra, np.array(owners)[part_of], counts[codes])
        return extra


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokens per text; one row per input row with ``id_col``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``vocabulary`` is the path of a tokenizer definition (JSON) that the
    driver can read: lower-casing, word-level, with end-of-word symbols.
    Special strings in a text count as their one token. A null text is empty.
    """
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = MergeTable(definition.value)
        for batch in batches:
            for chunk in word_chunks(batch.column(1), chunk_bytes=CHUNK_BYTES, fold=False):
                distinct, first, codes = np.unique(chunk.hashes, return_index=True, return_inverse=True)
                body = chunk.data.tobytes()
                words = [body[a:b].decode() for a, b in zip(chunk.starts[first].tolist(), chunk.stops[first].tolist())]
                totals = np.concatenate([[0], np.cumsum(table.count_words(words)[codes])]) if len(distinct) else np.zeros(1, dtype=np.int64)
                yield pa.record_batch(
                    [batch.column(0).slice(chunk.first, chunk.last - chunk.first), pa.array(np.diff(totals[chunk.bounds]), pa.int64())],
                    names=["id", "n_tokens"],
                )

    texts = docs.select(F.struct(F.col(id_col).cast("long").alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes")).alias("id"),
                        F.col(text_col).cast("string").alias("text"))
    counted = texts.mapInArrow(count, "id struct<id:long,n_bytes:long>, n_tokens long")
    return counted.select(F.col("id.id").alias(id_col), "id.n_bytes", "n_tokens")
