"""Words, word hashes and shingles of whole texts, computed on Arrow text buffers with numpy.

A word is a run of characters other than the six ASCII white-space characters
(space, tab, line feed, vertical tab, form feed, carriage return); ``A-Z``
count as ``a-z``. Texts are handled a few at a time, so a task's memory follows
its longest text rather than its batch. Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
#: The six white-space characters, and the same with all other ASCII characters that are neither letters nor digits.
SPACES = _IS_SPACE
SPACES_AND_PUNCTUATION = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])

_AS_IS = np.arange(1, 257, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_LOWER += np.uint64(1)


class _Powers:
    """Powers of one odd 64-bit number, grown to the longest chunk seen."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.values) < n:
            steps = np.full(max(n, CHUNK_BYTES + 1), self.base, dtype=np.uint64)
            steps[0] = 1
            self.values = np.cumprod(steps)
        return self.values[:n]


_powers, _inverse_powers = _Powers(_BASE), _Powers(_BASE_INVERSE)


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that scatters every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@dataclass
class WordChunk:
    """The words of the texts in rows ``first`` to ``last`` (exclusive) of a batch.

    ``hashes`` has one 64-bit hash per word; the words of text ``i`` of the
    chunk are ``hashes[bounds[i]:bounds[i + 1]]``. Word ``w`` is the UTF-8 text in
    ``data[starts[w]:stops[w]]``.
    """

    first: int
    last: int
    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    data: np.ndarray


def word_chunks(texts: pa.Array, between: np.ndarray = SPACES, chunk_bytes: int = CHUNK_BYTES, fold: bool = True) -> Iterator[WordChunk]:
    """Hash every word of every text, a few texts at a time.

    ``between`` tells for each byte whether it parts words; without ``fold``, case matters.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    n = len(texts)
    if n == 0:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        body = data[offsets[first] : offsets[last]]
        yield WordChunk(first, last, *_hash_words(body, offsets[first : last + 1] - offsets[first], between, fold), body)
        first = last


def _hash_words(data: np.ndarray, offsets: np.ndarray, between: np.ndarray, fold: bool) -> tuple[np.ndarray, ...]:
    if len(data) == 0:
        none = np.zeros(0, dtype=np.int64)
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64), none, none
    inside = ~between[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts, stops = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_LOWER if fold else _AS_IS)[data] * _powers.upto(len(data)), out=sums[1:])
    hashes = mix64((sums[stops] - sums[starts]) * _inverse_powers.upto(len(data))[starts])
    return hashes, np.searchsorted(starts, offsets), starts, stops


def window_hashes(hashes: np.ndarray, places: tuple[int, ...]) -> np.ndarray:
    """One hash per window start, from the words at ``places`` (offsets from the start, the last one largest)."""
    span = places[-1] + 1
    n = len(hashes) - span + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    total = np.full(n, len(places), dtype=np.uint64)
    factor = 1
    for k in places:
        factor = factor * _BASE_INVERSE % (1 << 64)
        total += hashes[k : k + n] * np.uint64(factor)
    return mix64(total)


def shingle_sets(chunk: WordChunk, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text's words form one shingle."""
    windows = window_hashes(chunk.hashes, tuple(range(size)))
    sets = []
    for a, b in zip(chunk.bounds[:-1].tolist(), chunk.bounds[1:].tolist()):
        if b - a >= size:
            sets.append(np.unique(windows[a : b - size + 1]))
        elif b > a:
            sets.append(window_hashes(chunk.hashes[a:b], tuple(range(b - a))))
        else:
            sets.append(windows[:0])
    return sets
