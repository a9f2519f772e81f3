"""Groups of near copies equal those of comparing all pairs; all texts are made up for the test."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from platewise.llm import minhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, mark string, family string, kept string"


def made_up(seed: int) -> list[tuple]:
    """Originals with many edited copies, very short texts, and odd rows."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdeÄ漢", k=4))
    texts = []
    for length in (4, 5, 7, 8, 12, 30, 60, 150):
        original = [word() for _ in range(length)]
        for _ in range(25):
            copy = list(original)
            for _ in range(draw.randint(0, max(1, length // 25))):
                copy[draw.choice([0, -1, draw.randrange(length)])] = word()
            texts.append(" ".join(copy).upper() if draw.random() < 0.2 else "\n".join(copy))
    draw.shuffle(texts)
    texts += texts[:9] + [texts[0]] * 40 + ["", None, "\n \t", "one", "ONE", "word " * 30_000, "x" * 100_000]
    return [(k * 3, text, "m", "f", "k") for k, text in enumerate(texts)]


def brute_force(rows, size: int, percent: int) -> list[tuple]:
    sets = {}
    for doc, text, *_ in rows:
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]
        sets[doc] = {tuple(found[k:k + size]) for k in range(max(len(found) - size, 0) + 1)} if found else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {doc: low if r == high else r for doc, r in root.items()}
    return sorted((doc, len(s), root[doc], root[doc] == doc) for doc, s in sets.items())


@pytest.mark.parametrize("most", [1 << 20, 2000])
def test_equals_comparing_all_pairs(spark, most):
    """Also when families are so large that they are compared in blocks."""
    rows = made_up(most)
    out = minhash.near_copies(spark.createDataFrame(rows, SCHEMA).repartition(5), shingle_words=4, family_shingles=most)
    assert sorted(tuple(r) for r in out.collect()) == brute_force(rows, 4, 80)


def test_empty_table(spark):
    assert minhash.near_copies(spark.createDataFrame([], SCHEMA)).collect() == []


def test_bins_agree_as_often_as_sets_overlap():
    """Empty bins included: small sets leave most of them to be filled from others."""
    draw = np.random.default_rng(1)
    agree = []
    for _ in range(400):
        shared, one = draw.integers(0, 2**64, 8, np.uint64), draw.integers(0, 2**64, 2, np.uint64)
        sets = [np.sort(shared), np.sort(np.concatenate([shared, one]))]
        minima = minhash.bin_minima(np.concatenate(sets), np.array([0, 8, 18]))
        agree.append((minima[0] == minima[1]).mean())
    assert abs(np.mean(agree) - 0.8) < 0.02
