"""Passages of test items are found as a plain search finds them."""

import random
import re

import numpy as np
import pytest

from partsmith.llm import decontaminate
from partsmith.llm.decontaminate import FmIndex, find_test_passages, sort_suffixes

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_search(docs, items):
    words = lambda text: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            phrases.setdefault(tuple(own[i : i + 10]), set()).add(item)
    found = []
    for doc, text in docs:
        own, hit, hit_items = words(text), set(), set()
        for size in {len(p) for p in phrases}:
            for i in range(len(own) - size + 1):
                if match := phrases.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    hit_items |= match
        found.append((doc, len(own), len(hit), sorted(hit_items, key=str)))
    return sorted(found)


@pytest.mark.parametrize("block_bytes", [4_000_000, 300])
@pytest.mark.parametrize("words", [["a"], ["a", "B"], ["a", "é", "x1"]])
def test_equals_plain_search(spark, monkeypatch, block_bytes, words):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    rng = random.Random(len(words))
    text = lambda most, more=(): " ".join(rng.choices([*words, *more], k=rng.randrange(most)))
    items = [(i, text(25)) for i in range(12)] + [(50, None), (51, "!")]
    items = [x for x in items if len((x[1] or "").split()) not in range(1, 7)]
    docs = [(i, text(60, ["Q,", "z-"] if i % 2 else [])) for i in range(150)] + [(900, None), (901, ""), (902, "a " * 5000), (902, "a " * 5000)]
    table = find_test_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = [(r.doc_id, r.n_words, sum(s.end - s.start for s in r.hit_spans), r.hit_items) for r in table.collect()]
    assert sorted(got) == plain_search(docs, items)


@pytest.mark.parametrize("size", [10, 11, 25, 1000])
def test_shards_of_any_size_find_the_same(monkeypatch, size):
    rng = np.random.default_rng(7)
    phrases = decontaminate.Phrases(tuple(" ".join(rng.choice(["a", "b"], n)) for n in (12, 12, 14, 3)))
    ids = rng.choice([0, 1, 1, 1, 2, 2, 2], 2000)
    ids[300:900] = rng.integers(1, 3, 600)
    want = set(zip(*map(np.ndarray.tolist, decontaminate.occurrences(ids, phrases))))
    monkeypatch.setattr(decontaminate, "SHARD_WORDS", size)
    assert set(zip(*map(np.ndarray.tolist, decontaminate.occurrences(ids, phrases)))) == want and len(want) > 20


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert find_test_passages(docs.limit(0), items).collect() == []
    assert [r.hit_items for r in find_test_passages(docs, items.limit(0)).collect()] == [[]]


def test_index_finds_each_place():
    rng = np.random.default_rng(5)
    symbols = np.append(rng.integers(0, 4, 500), 0)
    order = sort_suffixes(symbols)
    until = lambda i: (symbols[i : i + int(np.argmin(symbols[i:]))].tolist(), i)
    assert sorted(range(len(symbols)), key=lambda i: (until(i)[0], i + len(until(i)[0]))) == order.tolist()
    found, at = FmIndex(symbols, 3).search(np.array([[0, 1, 2], [3, 3, 1]]))
    pairs = {(0, i) for i in range(499) if symbols[i : i + 2].tolist() == [1, 2]} | {(1, i) for i in range(498) if symbols[i : i + 3].tolist() == [3, 3, 1]}
    assert set(zip(found.tolist(), at.tolist())) == pairs and len(found) == len(pairs)
