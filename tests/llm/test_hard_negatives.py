"""Mined negatives are exactly those of a full comparison."""

import numpy as np
import pytest

from partsmith.llm import hard_negatives
from partsmith.llm.hard_negatives import Vectors, mine_hard_negatives

SCHEMA = "id long, label int, weights array<long>"


def full_comparison(rows, anchors, k=5):
    out = []
    for a, label, x in anchors:
        scored = sorted((-int(np.dot(np.array(x, object), np.array(w, object))), i, other) for i, other, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:k]:
            inside = [(s, i) for s, i, other in scored if other != label and 80 * -p <= 100 * -s <= 100 * -p]
            out += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [30, 5e7])
def test_equals_full_comparison(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 90)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 10)
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(4, 1)) + rng.normal(size=(4, 33)) / 2
    labels = rng.integers(0, 4, 300)
    weights = np.floor(scale * (middles[labels] + rng.normal(size=(300, 33)) / 3)).astype(int)
    weights[100:150] = weights[7]  # many ties
    rows = [(i, int(label), w.tolist()) for i, (label, w) in enumerate(zip(labels, weights))]
    odd = [(900, None, [1] * 33), (901, 1, None), (None, 1, [1] * 33)]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    got = sorted(map(tuple, mine_hard_negatives(vectors, vectors.where("id % 7 = 0")).collect()))
    assert got == full_comparison(rows, rows[::7])
    assert len(got) > 100


def test_bounds_hold_the_scores():
    rng = np.random.default_rng(6)
    weights = rng.integers(-50, 50, (40, 64))
    vectors = Vectors(np.arange(40), np.zeros(40), weights)
    seen = []

    def wanted(lower, upper):
        exact = weights @ weights[3]
        assert (lower <= exact).all() and (exact <= upper).all()
        seen.append((upper - lower).mean())
        return np.ones(40, bool)

    vectors.survivors(vectors, 3, np.arange(40), wanted)
    assert len(seen) == 2 and seen[0] > seen[1]


def test_few_rows(spark):
    rows = [(0, 1, [2, 1]), (0, 1, [2, 1]), (1, 1, [5]), (2, 2, [4, 1]), (3, 2, []), (4, 3, [-9])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    # The anchor is repeated and counts once; the lacking term weighs 0.
    assert list(map(tuple, mine_hard_negatives(vectors, vectors.where("id = 0")).collect())) == [(0, 1, 1, 2, 10, 9)]
    assert mine_hard_negatives(vectors.where("id = 0"), vectors.where("id = 0")).collect() == []
    assert mine_hard_negatives(vectors.limit(0), vectors.limit(0)).collect() == []
