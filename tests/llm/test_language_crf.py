"""Languages are found in texts kept out of training, and word by word where they change.  All words are made up."""

import itertools
import random

import numpy as np
import pytest

from partsmith.llm import language_crf
from partsmith.llm.language_crf import LanguageCrf, fit_languages, forward_backward, held_out, label_languages

SYLLABLES = {"aa": ["the", "ing", "er", "th", "wh"], "bb": ["ción", "os", "ña", "rr", "do"], "cc": ["sch", "ung", "ein", "ü", "ver"]}


def sentence(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, lang, 40), lang) for i, lang in zip(range(400), itertools.cycle(SYLLABLES))]
    rows += [(900, None, "aa"), (901, "", None), (902, "12 ½ !", "bb"), (903, sentence(rng, "aa", 20) + " " + sentence(rng, "bb", 30), None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_held_out_accuracy_and_odd_rows(docs):
    model = fit_languages(docs.where(~held_out()))
    rows = {r.doc_id: r for r in label_languages(docs.withColumn("kept", held_out()), model).collect()}
    kept = [r for i, r in rows.items() if i < 900 and r.kept]
    assert len(kept) > 50
    assert sum(r.lang_pred == r.lang for r in kept) >= 0.99 * len(kept)
    assert all((rows[i].lang_pred, rows[i].score) == ("und", 0) for i in (900, 901, 902))
    mixed = rows[903]
    assert mixed.lang_pred == "bb" and 0.4 < mixed.score < 0.8
    assert [(r.lang, r.words) for r in mixed.lang_runs] == [("aa", 20), ("bb", 30)]


def test_nothing_to_learn_from(docs):
    model = fit_languages(docs.where("lang = 'zz'"))
    assert {r.lang_pred for r in label_languages(docs, model).collect()} == {"und"}
    assert label_languages(docs.limit(0), fit_languages(docs.limit(0))).collect() == []


def test_a_text_is_one_chain(monkeypatch):
    rng = np.random.default_rng(4)
    words = [f"w{i}" for i in range(50)]
    model = LanguageCrf(["aa", "bb", "cc"], rng.normal(size=(3, (1 << language_crf.FEATURE_BITS) + 3)) / 3, 3 * rng.normal(size=(3, 3)), {})
    texts = [rng.choice(words, n).tolist() for n in (700, 1, 32, 33, 64, 5, 300)]
    monkeypatch.setattr(language_crf, "CHAIN_WORDS", 700)
    whole = model.label(texts)
    for size in (32, 7, 1):
        monkeypatch.setattr(language_crf, "CHAIN_WORDS", size)
        assert all(np.allclose(a, b) for a, b in zip(whole, model.label(texts)))


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    scores, transitions = rng.normal(size=(3, 5)), rng.normal(size=(3, 3))
    words = np.array([[0, 1], [2, 3], [4, -1]])
    found, pairs = forward_backward(scores, words, transitions)
    expected = np.zeros((3, 3))
    for chain, length in ((0, 3), (1, 2)):
        weights = {}
        for path in itertools.product(range(3), repeat=length):
            total = sum(scores[k, words[t, chain]] for t, k in enumerate(path)) + sum(transitions[a, b] for a, b in zip(path, path[1:]))
            weights[path] = np.exp(total)
        for path, weight in weights.items():
            for a, b in zip(path, path[1:]):
                expected[a, b] += weight / sum(weights.values())
        for t in range(length):
            want = [sum(w for p, w in weights.items() if p[t] == k) / sum(weights.values()) for k in range(3)]
            assert np.allclose(found[t, :, chain], want)
    assert np.allclose(pairs, expected)
