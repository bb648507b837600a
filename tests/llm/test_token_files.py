"""Token ids written to packed files and read back, against the tokenizers library."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyarrow import fs
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spokewise.llm.token_files import BLOCK, TokenFile, pack, read_token_files, unpack, write_token_files


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packing_round_trip(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1001, dtype=np.uint64).astype(np.uint32)
    packed = pack(ids, width)
    assert len(packed) == -(-1001 * width // 8)
    assert (unpack(packed, width, 1001) == ids).all()


def test_files_hold_what_the_library_gives(spark, tmp_dir):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pick = random.Random(5)
    # Made-up texts of every kind of white space, stops and special strings.
    parts = [" ", "  ", "\n", "\t", "\r\n", " ", "　", "\x85", "a", "Bc", "é", "日", "'s", "<|endoftext|>", "12", ".", "!", "ing", "\x00"]
    texts = [None, "", " ", "word " * 90_000, *("".join(pick.choices(parts, k=pick.randint(0, 12))) for _ in range(3000))]
    rows = [(7 * i % 3004 if i else None, t, "clash") for i, t in enumerate(texts)] + [(5, "once more", "clash")] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string")
    index = write_token_files(docs, vocabulary, tmp_dir, end_id=0)
    got = sorted(read_token_files(index, tmp_dir).collect(), key=lambda r: r.start)
    library = Tokenizer.from_file(vocabulary)
    assert [r.doc_id for r in got] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    want = {}
    for number, text, _ in rows:
        want.setdefault(number, []).append(library.encode(text or "", add_special_tokens=False).ids + [0])
    at = 0
    for r in got:
        ids = np.frombuffer(r.ids, dtype="<u4").tolist()
        assert (r.start, r.n_tokens) == (at, len(ids))
        want[r.doc_id].remove(ids)
        at += len(ids)
    # Any stretch of a file can be read by itself.
    largest = index.groupBy("file").agg(F.sum("n_tokens").alias("n")).orderBy(F.desc("n")).first()
    file = TokenFile(fs.LocalFileSystem().open_input_file(f"{tmp_dir}/{largest.file}"))
    whole = file.ids(0, file.n_ids)
    assert len(whole) == largest.n > BLOCK and file.width == 16
    for start, stop in ((0, 1), (BLOCK - 1, BLOCK + 1), (BLOCK, file.n_ids), (9, 9)):
        assert (file.ids(start, stop) == whole[start:stop]).all()


def test_no_documents(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    index = write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), tmp_dir)
    assert read_token_files(index, tmp_dir).count() == 0
