"""Naive Bayes: the worked model, tie and empty cases, and a brute-force check."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partsmith.operators import bayes

TRAIN = [
    ("a1", "adversary", "can send a request ."),
    ("a2", "adversary", "can read traffic ."),
    ("a3", "adversary", "can send input"),
    ("t1", "target", "must expose a port ."),
    ("t2", "target", "accepts input"),
]
DOCS = [
    ("d1", "none .", -3.455265, -3.624341, "adversary"),
    ("d2", "sessions accept a token .", -9.344143, -9.040441, "target"),
    ("d3", "users can send mail .", -9.803675, -11.748492, "adversary"),
    ("d4", "port port port can send", -6.859236, -8.347294, "adversary"),
    ("d5", ";", math.log(3 / 5), math.log(2 / 5), "adversary"),
]
CLASSES = ["adversary", "target"]


def fitted(train):
    """The model of ``train``, with the classes registered in the order of ``CLASSES``."""
    registered = F.array_position(F.array(*map(F.lit, CLASSES)), F.col("class"))
    return bayes.fit(train.withColumn("class_ord", registered), bayes.term_counts(train, "unit_key"))


@pytest.fixture(scope="module")
def model(spark):
    train = spark.createDataFrame(TRAIN, "unit_key string, class string, text string")
    return train, fitted(train)


def test_summary(spark, model):
    train, _ = model
    s = {r["class"]: (r["n_texts"], r["n_words"], r["vocabulary"]) for r in bayes.summary(train, bayes.term_counts(train, "unit_key"), CLASSES).collect()}
    assert s == {"adversary": (3, 9, 6), "target": (2, 5, 5), "_adversary_target": (5, 14, 10)}


def test_scores_and_predictions(spark, model):
    _, m = model
    docs = spark.createDataFrame([(d[0], d[1]) for d in DOCS], "unit_key string, text string")
    scores = {(r["unit_key"], r["class"]): r["score"] for r in bayes.score(m, docs, "unit_key").collect()}
    for key, _, adv, tgt, _ in DOCS:
        assert scores[(key, "adversary")] == pytest.approx(adv, abs=1e-6)
        assert scores[(key, "target")] == pytest.approx(tgt, abs=1e-6)
    pred = {r["unit_key"]: r["predicted"] for r in bayes.predict(m, docs, "unit_key").collect()}
    assert pred == {d[0]: d[4] for d in DOCS}


def test_long_table_is_every_class_by_every_term(model):
    _, m = model
    rows = m.long_table().collect()
    assert len(rows) == 2 * 10
    unseen = {r["class"]: r["log_unseen"] for r in rows}
    assert unseen["adversary"] == pytest.approx(math.log(1 / 19))
    assert unseen["target"] == pytest.approx(math.log(1 / 15))


def test_tie_goes_to_first_registered_class(spark):
    train = spark.createDataFrame([("a", "adversary", "xx yy"), ("t", "target", "yy xx")], "unit_key string, class string, text string")
    m = fitted(train)
    docs = spark.createDataFrame([("d", "xx")], "unit_key string, text string")
    assert bayes.predict(m, docs, "unit_key").first()["predicted"] == "adversary"


def test_no_training_terms_predicts_null(spark):
    train = spark.createDataFrame([("a", "adversary", "."), ("t", "target", "")], "unit_key string, class string, text string")
    m = fitted(train)
    docs = spark.createDataFrame([("d", "xx yy")], "unit_key string, text string")
    assert bayes.score(m, docs, "unit_key").count() == 0
    assert bayes.predict(m, docs, "unit_key").first()["predicted"] is None


def test_thousands_of_classes(spark):
    n = 12_000
    docs = spark.range(n + 2).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), F.pmod("id", F.lit(n)), F.lit(" all")).alias("text"))
    labels = spark.range(n).select(F.col("id").alias("doc_id"), F.col("id").alias("quality"))
    got = {r["doc_id"]: r["predicted"] for r in bayes.classify_labelled_documents(docs, labels).collect()}
    assert got == {n: "quality_0", n + 1: "quality_1"}


def brute_force(train, doc):
    """The model's scores computed directly from the formula."""
    import regex

    def terms(t):
        return regex.findall(r"[\p{L}\p{N}_]{2,}", t.lower())

    texts = {c: [t for _, k, t in train if k == c] for c in CLASSES}
    counts = {c: Counter(w for t in texts[c] for w in terms(t)) for c in CLASSES}
    vocab = set().union(*[set(v) for v in counts.values()])
    total = sum(len(v) for v in texts.values())
    out = {}
    for c in CLASSES:
        if not texts[c]:
            continue
        n_c = sum(counts[c].values())
        out[c] = math.log(len(texts[c]) / total) + sum(
            math.log((counts[c][w] + 1) / (n_c + len(vocab))) for w in set(terms(doc))
        )
    return out


WORDS = st.sampled_from(["alpha", "beta", "gamma", "delta", "x", "é_tude", "数据", "a1"])


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.tuples(st.sampled_from(CLASSES), st.lists(WORDS, min_size=1, max_size=5)), min_size=2, max_size=8),
    st.lists(WORDS, max_size=6),
)
def test_scores_match_formula(spark, train_rows, doc_words):
    train = [(f"u{i}", c, " ".join(ws)) for i, (c, ws) in enumerate(train_rows)]
    want = brute_force(train, " ".join(doc_words))
    tdf = spark.createDataFrame(train, "unit_key string, class string, text string")
    m = fitted(tdf)
    if m.vocab_size == 0:
        return
    docs = spark.createDataFrame([("d", " ".join(doc_words))], "unit_key string, text string")
    got = {r["class"]: r["score"] for r in bayes.score(m, docs, "unit_key").collect()}
    assert got.keys() == want.keys()
    for c in want:
        assert got[c] == pytest.approx(want[c], abs=1e-9)
    best = max(want, key=lambda c: (round(want[c], 9), -CLASSES.index(c)))
    assert bayes.predict(m, docs, "unit_key").first()["predicted"] == best
