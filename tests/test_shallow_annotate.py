"""The rule-based stand-in annotator against a plain reading of its rules."""

from __future__ import annotations

import os

import regex
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from partsmith.operators import annotations as ann
from partsmith.plans import queries as q

TAGS = {"and": "CC", "or": "CC", "but": "CC", "can": "MD", "is": "VB", "runs": "VBZ", "the": "DT", ",": ",", ";": ":", ".": "."}


def tokens_of(text):
    return regex.findall(r"[\p{L}\p{N}_]+|[^\s\p{L}\p{N}_]", text)


def expected_tree(text, tags):
    words = tokens_of(text)
    tg = [tags.get(w.lower(), "NN") for w in words]
    n = len(words)
    boundary = [i > 0 and tg[i] == "CC" and tg[i - 1] in (",", ":") for i in range(n)]
    special = [boundary[i] or (i + 1 < n and boundary[i + 1]) or (i == n - 1 and tg[i] == ".") for i in range(n)]
    nodes = []

    def add(parent, label, lo, hi):
        nodes.append({"id": len(nodes), "parent": parent, "label": label, "lo": lo, "hi": hi})
        return nodes[-1]["id"]

    def pos(parent, lo, hi):
        for i in range(lo, hi):
            add(parent, tg[i], i, i + 1)

    def clause(parent, lo, hi):
        verb = next((i for i in range(lo, hi) if tg[i] == "MD" or tg[i].startswith("VB")), hi)
        if verb > lo:
            pos(add(parent, "NP", lo, verb), lo, verb)
        if hi > verb:
            pos(add(parent, "VP", verb, hi), verb, hi)

    add(-1, "ROOT", 0, n)
    top = add(0, "S", 0, n)
    i = 0
    while i < n:
        if special[i]:
            add(top, tg[i], i, i + 1)
            i += 1
            continue
        j = i
        while j < n and not special[j]:
            j += 1
        if any(boundary):
            clause(add(top, "S", i, j), i, j)
        else:
            clause(top, i, j)
        i = j
    return {"tokens": [{"word": w, "tag": t} for w, t in zip(words, tg)], "nodes": nodes}


def as_plain(tree):
    return {
        "tokens": [dict(t.asDict()) for t in tree["tokens"]],
        "nodes": [dict(n.asDict()) for n in tree["nodes"]],
    }


def run(spark, texts, tags):
    tdf = spark.createDataFrame([(t,) for t in texts], "text string")
    lex = spark.createDataFrame(list(tags.items()), "word string, tag string")
    return {r["text"]: as_plain(r["tree"]) for r in ann.shallow_annotate(tdf, lex).collect()}


def test_hand_cases(spark):
    texts = [
        "The host runs the tool, and the attacker can read it.",
        "Attackers can read traffic; but the server is old.",
        "Just nouns here",
        ".",
        "Can run",
        "État ok , or x",
    ]
    got = run(spark, texts, TAGS)
    for t in texts:
        assert got[t] == expected_tree(t, TAGS), t


def test_long_text(spark):
    text = "the host runs the tool , and " * 4000 + "x ."
    assert run(spark, [text], TAGS)[text] == expected_tree(text, TAGS)


WORD = st.sampled_from(["the", "host", "runs", "can", "and", "or", ",", ";", ".", "x", "is", "Ünï"])


@settings(max_examples=30, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(WORD, min_size=1, max_size=12).map(" ".join), min_size=1, max_size=6, unique=True))
def test_random_token_runs(spark, texts):
    got = run(spark, texts, TAGS)
    for t in texts:
        assert got[t] == expected_tree(t, TAGS), t


def test_real_misses(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    out = q.shallow_annotate(spark, path).collect()
    tags = {r["word"]: r["tag"] for r in spark.read.parquet(os.path.join(path, "tag_lexicon.parquet")).collect()}
    assert out
    for r in out:
        assert as_plain(r["tree"]) == expected_tree(r["text"], tags), r["text"]
