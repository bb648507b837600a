"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random

import pytest

from spokewise.llm import spelling


def _one_edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


@pytest.mark.parametrize("index_words, crowded", [(50_000, 20_000), (40, 7)])
def test_variants_equal_all_pairs(spark, monkeypatch, index_words, crowded):
    monkeypatch.setattr(spelling, "INDEX_WORDS", index_words)
    monkeypatch.setattr(spelling, "CROWDED", crowded)
    pick = random.Random(3)
    counts = {"".join(pick.choices("abcé", k=pick.randint(5, 7))): min(int(3 * pick.paretovariate(0.8)), 200) for _ in range(300)}
    counts["a" * 3000] = 3
    counts["a" * 2999] = 6
    texts = [None, "", "12 ÿ", *(f"{w.upper().replace('É', 'é')}. " * n for w, n in counts.items()), "twice, twice; four four four"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    form, near = {}, {w: [v for v in counts if _one_edit_apart(w, v)] for w in counts}
    for w in counts:
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    want = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        want.add((w, form[w], root, counts[w], len(near[w]), counts.get(form[w])))
    got = spelling.spelling_variants(docs).collect()
    assert len(got) == len(want) and {(r.word, r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == want


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
