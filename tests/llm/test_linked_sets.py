"""Linked sets meet, and skipping parts of posting lists loses none of them; all sets are made up."""

from __future__ import annotations

import numpy as np
import pytest

from platewise.llm.jaccard_join import linked_sets
from platewise.llm.minhash import band_hashes


@pytest.mark.parametrize("shared,more,others", [(4, 1, 0), (8, 1, 1), (8, 2, 0), (40, 5, 5), (400, 50, 50)])
def test_linked_sets_meet(shared, more, others):
    """Pairs of sets at 80 percent agree in at least one band, also if most of their bins are empty."""
    draw, pairs = np.random.default_rng(5), 30_000 if shared < 100 else 3_000
    common = draw.integers(1, 2**64, (pairs, shared), np.uint64)
    bands = []
    for extra in (more, others):
        sets = np.sort(np.concatenate([common, draw.integers(1, 2**64, (pairs, extra), np.uint64)], 1), 1)
        bands.append(band_hashes(sets.ravel(), np.arange(pairs + 1) * sets.shape[1]))
    assert (bands[0] == bands[1]).any(1).all()


def test_skipping_by_size_changes_no_result():
    """Sets of very different sizes that share most of their shingles, compared with brute force."""
    draw = np.random.default_rng(2)
    pool = np.sort(draw.integers(1, 2**64, 400, np.uint64))
    sets = [np.sort(draw.choice(pool[:n], int(n * draw.uniform(0.8, 1)), replace=False)) for n in draw.choice([20, 60, 150, 400], 250)]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    root, weight = linked_sets(np.concatenate(sets), bounds, 80, np.ones(len(sets), np.int64))
    links = np.array([[100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b)) for a in sets] for b in sets])
    assert (weight == links.sum(1) - 1).all()
    expected = np.arange(len(sets))
    while (now := np.array([expected[row].min() for row in links])).tolist() != expected.tolist():
        expected = now
    assert root.tolist() == expected.tolist()
