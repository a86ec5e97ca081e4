"""The best inner products are exactly those of a full comparison."""

import math

import numpy as np
import pytest

from partsmith.llm import max_score
from partsmith.llm.max_score import top_inner_products, whole_weights


@pytest.mark.parametrize("scale", [1, 3e5])
def test_equals_full_comparison(spark, monkeypatch, scale):
    monkeypatch.setattr(max_score, "SHARD_VECTORS", 70)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 20)) * scale
    vectors[100:180] = vectors[7]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 20), (903, [float("inf")] * 20)]
    weights = whole_weights(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"))
    got = [tuple(r) for r in top_inner_products(weights, weights.where("id % 7 = 0"), 5).collect()]
    whole = [[math.floor(256 * x) for x in v] for v in vectors.tolist()]
    want = []
    for q in range(0, 300, 7):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], w)), i) for i, w in enumerate(whole) if i != q)
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)]
    assert sorted(got) == want


def test_few_rows(spark):
    weights = spark.createDataFrame([(0, [1, 2]), (1, [3]), (2, [])], "id long, weights array<long>")
    assert sorted(map(tuple, top_inner_products(weights, weights.where("id = 0"), 5).collect())) == [(0, 1, 1, 3), (0, 2, 2, 0)]
    assert top_inner_products(weights.where("id = 0"), weights.where("id = 0"), 5).collect() == []
    assert top_inner_products(weights.limit(0), weights, 5).collect() == []
