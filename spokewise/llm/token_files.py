"""Store texts as token ids in packed binary files, and read any part of them back.

Every id takes the fewest bits that hold the largest id of the vocabulary. Ids
are packed ``BLOCK`` at a time; a file ends with the offsets of its blocks, so a
reader fetches only the blocks it needs and unpacks them with numpy::

    packed blocks | offset of every block and of their end (uint64) | FOOTER

Documents lie in the order of their ids: a range shuffle gives each task one
stretch of them, and each task writes one file, whatever its memory. An index
table (Parquet) says where each document is. It lists only files of tasks that
finished, so files left behind by a lost executor are never read.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokewise.sources.tables import write_side_table

BLOCK = 1 << 16
#: Number of ids, ids per block, bits per id, and a mark.
FOOTER = struct.Struct("<QII8s")
MARK = b"TOKENIDS"
CHUNK_BYTES = 4 << 20
CHUNK_IDS = 1 << 21
CACHED_PIECES = 1 << 20

_IS_SPACE, _IS_STOP, _IS_LETTER = (np.isin(np.arange(256), list(c)) for c in (b"\t\n\v\f\r ", b".,;:!?", b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))


def pack(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, lowest bit first."""
    octets = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    return np.packbits(np.unpackbits(octets, axis=1, count=width, bitorder="little"), bitorder="little").tobytes()


def unpack(data: bytes, width: int, n: int) -> np.ndarray:
    """The ``n`` ids in ``data``."""
    bits = np.unpackbits(np.frombuffer(data, dtype=np.uint8), count=n * width, bitorder="little").reshape(n, width)
    octets = np.packbits(bits, axis=1, bitorder="little")
    return np.pad(octets, ((0, 0), (0, 4 - octets.shape[1]))).view("<u4").ravel()


class Encoder:
    """Token ids of whole texts under a byte-level vocabulary, each distinct piece encoded once.

    Such a vocabulary never joins a white-space character that stands before
    something else to what precedes it, nor a letter to a stop behind it. Texts
    are cut there; the pieces, mostly words, repeat a lot and have the same ids
    wherever they stand.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # Bytes that begin neither other white space (one of four bytes does) nor a special string.
        self.is_solid = np.arange(256) > 32
        self.is_solid[[0xC2, 0xE1, 0xE2, 0xE3]] = False
        self.is_solid[[t.content.encode()[0] for t in self.tokenizer.get_added_tokens_decoder().values()]] = False
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        # Ids of known pieces end to end, and where those of each piece start; the last number is their end.
        self.ids, self.starts = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts between ``offsets`` in ``data``, and the number of ids of each text."""
        edge = np.zeros(len(data) + 1, dtype=bool)
        edge[offsets] = True
        cut = edge.copy()
        cut[:-2] |= _IS_SPACE[data[:-1]] & self.is_solid[data[1:]] & ~edge[1:-1]
        cut[1:-1] |= _IS_LETTER[data[:-1]] & _IS_STOP[data[1:]]
        cuts = np.flatnonzero(cut)
        if len(cuts) < 2:
            return np.zeros(0, dtype=np.uint32), np.zeros(len(offsets) - 1, dtype=np.int64)
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)])
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self.known) > CACHED_PIECES:
            self._forget()
        if fresh := [p for p in distinct if p not in self.known]:
            found = [e.ids for e in self.tokenizer.encode_batch_fast(fresh, add_special_tokens=False)]
            self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
            sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(sizes))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(found), dtype=np.uint32, count=int(sizes.sum())))
        numbers = np.fromiter(map(self.known.__getitem__, distinct), dtype=np.int64, count=len(distinct))[coded.indices.to_numpy()]
        sizes = self.starts[numbers + 1] - self.starts[numbers]
        ends = np.cumsum(sizes)
        # Position k of the result lies (k - start of its piece) behind the start of that piece's ids.
        result = self.ids[np.arange(ends[-1]) + np.repeat(self.starts[numbers] - ends + sizes, sizes)]
        upto = np.concatenate([[0], ends])[np.searchsorted(cuts, offsets)]
        return result, np.diff(upto)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> Encoder:
    """The encoder that a worker process keeps, with the pieces that it knows, from task to task."""
    return Encoder(definition)


class TokenFileWriter:
    """Appends ids to a file, a block at a time."""

    def __init__(self, sink, width: int):
        self.sink, self.width = sink, width
        self.waiting, self.n_waiting, self.n_ids, self.offsets = [], 0, 0, [0]

    def append(self, ids: np.ndarray) -> None:
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= BLOCK:
            self._write(self.n_waiting // BLOCK * BLOCK)

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.waiting)
        for at in range(0, n, BLOCK):
            packed = pack(ids[at : min(at + BLOCK, n)], self.width)
            self.sink.write(packed)
            self.offsets.append(self.offsets[-1] + len(packed))
        self.waiting, self.n_waiting, self.n_ids = [ids[n:]], len(ids) - n, self.n_ids + n

    def close(self) -> None:
        if self.n_waiting:
            self._write(self.n_waiting)
        self.sink.write(np.array(self.offsets, dtype="<u8").tobytes() + FOOTER.pack(self.n_ids, BLOCK, self.width, MARK))
        self.sink.close()


class TokenFile:
    """Random access to the ids of one file."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        self.n_ids, self.block, self.width, mark = FOOTER.unpack(source.read_at(FOOTER.size, size - FOOTER.size))
        if mark != MARK:
            raise ValueError("not a file of token ids")
        n = -(-self.n_ids // self.block) + 1
        self.offsets = np.frombuffer(source.read_at(8 * n, size - FOOTER.size - 8 * n), dtype="<u8").astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` (exclusive)."""
        if stop <= start:
            return np.zeros(0, dtype="<u4")
        first, last = start // self.block, -(-stop // self.block)
        data = self.source.read_at(int(self.offsets[last] - self.offsets[first]), int(self.offsets[first]))
        base = first * self.block
        return unpack(data, self.width, min(last * self.block, self.n_ids) - base)[start - base : stop - base]


def _open(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``path`` (a URI or an absolute path), and the path there."""
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _text_chunks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``first`` to ``last`` of a batch, their bytes and the offsets of each text there, a few texts at a time."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1)
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write the ids of every text, each followed by ``end_id``, to new files in ``folder``; return their index table.

    ``vocabulary`` is the path of a byte-level tokenizer definition (JSON) that
    the driver can read. The index has one row per document: ``id_col``,
    ``part`` (the file's place in the order of files), ``file``, ``at`` (the
    document's first id in the file) and ``n_tokens``, its end included. Order is by id, null first,
    then text. A null text is empty and has its end only; an empty table gives an empty index.
    """
    with open(vocabulary, encoding="utf-8") as f:
        content = f.read()
    definition = docs.sparkSession.sparkContext.broadcast(content)
    width = max(1, int(Tokenizer.from_str(content).get_vocab_size() - 1).bit_length())

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name = f"part-{part:08d}-{uuid.uuid4().hex}.ids"
        encoder, writer, at = _encoder(definition.value), None, 0
        for batch in batches:
            for first, last, data, offsets in _text_chunks(batch.column(1)):
                if writer is None:
                    system, path = _open(folder)
                    system.create_dir(path, recursive=True)
                    writer = TokenFileWriter(system.open_output_stream(f"{path}/{name}"), width)
                ids, sizes = encoder.encode(data, offsets)
                writer.append(np.insert(ids, np.cumsum(sizes), end_id))
                sizes = sizes + 1
                starts = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                n = last - first
                yield pa.record_batch(
                    [batch.column(0).slice(first, n), pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(starts), pa.array(sizes)],
                    names=["id", "part", "file", "at", "n_tokens"],
                )
        if writer is not None:
            writer.close()

    text = F.col(text_col).cast("string").alias("text")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text).repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", "text")
    index = rows.mapInArrow(write, "id long, part int, file string, at long, n_tokens long").withColumnRenamed("id", id_col)
    return write_side_table(index, os.path.join(folder, "index"))


def read_token_files(index: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """The ids of every document in ``index``, read from the files in ``folder``.

    Returns ``id_col``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids``, its ids as little-endian unsigned 32-bit integers. Pass the
    whole index, as ``start`` counts its rows.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        name, file = None, None
        for batch in batches:
            names = batch.column(1).to_pylist()
            ats, sizes = batch.column(2).to_numpy(), batch.column(3).to_numpy()
            first = 0
            while first < len(names):
                if names[first] != name:
                    name = names[first]
                    file = TokenFile(system.open_input_file(f"{root}/{name}"))
                # As many documents as follow each other in this file and fill a chunk.
                last = first + 1
                while last < len(names) and names[last] == name and ats[last] == ats[last - 1] + sizes[last - 1] and ats[last] + sizes[last] - ats[first] <= CHUNK_IDS:
                    last += 1
                ids = file.ids(int(ats[first]), int(ats[last - 1] + sizes[last - 1]))
                offsets = 4 * np.concatenate([[0], np.cumsum(sizes[first:last])])
                packed = pa.Array.from_buffers(pa.large_binary(), last - first, [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
                yield pa.record_batch([batch.column(0).slice(first, last - first), packed.cast(pa.binary())], names=["row", "ids"])
                first = last

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One number per file.
    starts = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    placed = index.join(starts, "part").select(
        F.struct(F.col(id_col).alias("id"), (F.col("base") + F.col("at")).alias("start"), "n_tokens").alias("row"), "file", "at", "n_tokens"
    )
    row_type = placed.schema["row"].dataType.simpleString()
    return placed.mapInArrow(read, f"row {row_type}, ids binary").select(F.col("row.id").alias(id_col), "row.start", "row.n_tokens", "ids")
