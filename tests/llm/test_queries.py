"""The queries over a folder's tables return what plain versions compute from the same rows."""

import hashlib
import math
import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from partsmith.llm import queries

TEXTS = ["The cat sat on the mat.", None, "", "Ünï 日本語 1234", "<|endoftext|> the cat", "The cat sat on the mat."]


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    rows = [(i, [float(x) for x in v], int(i % 4)) for i, v in enumerate(rng.normal(size=(320, 10)).astype(np.float32))]
    return [*rows, (1000, None, 1), (1001, [float("nan")] * 10, 1), (1002, rows[0][1], None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory, vectors):
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>, label int").write.parquet(f"{path}/embeddings.parquet")
    return path


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_word_round_trip(spark, folder):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((i, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids, skip_special_tokens=False))))
    assert sorted(map(tuple, queries.word_round_trip(spark, folder).collect())) == want


def test_hard_negatives(spark, folder, vectors):
    rows = [(i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * x) for x in v]) for i, v, label in vectors if i < 1000]
    want = []
    for a, own, x in rows[::100]:
        scored = sorted((-sum(p * q for p, q in zip(x, w)), i, label) for i, label, w in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            inside = [(s, i) for s, i, label in scored if label != own and 80 * -p <= 100 * -s <= 100 * -p][:5]
            want += [(a, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside, 1)]
    assert sorted(map(tuple, queries.hard_negatives(spark, folder).collect())) == sorted(want)


def test_whitened_vectors(spark, folder, vectors):
    kept = {i: v for i, v, _ in vectors if i not in (1000, 1001)}
    x = np.floor(1024 * np.array(list(kept.values()))).astype(int) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes / np.sqrt(values)
    got = queries.whitened_vectors(spark, folder).collect()
    assert len(got) == 8 * len(kept)
    place = {i: at for at, i in enumerate(kept)}
    for r in got:
        assert r.n == len(x) and r.identity_error < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12
        assert abs(abs(r.whitened) - abs(want[place[r.vec_id], -r.component])) < 1e-9
        assert r.deviation == ((len(x) * x[place[r.vec_id]] - x.sum(axis=0)) ** 2).sum()
