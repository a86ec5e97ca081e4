"""Tree walks: hand-traced trees, and random trees against plain recursive Python."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from partsmith.functions import trees as tr
from partsmith.operators import rules
from tests.golden import LEMMAS, LEXICON
from tests.treebank import parse_bracketed

TREE_DDL = (
    "struct<tokens:array<struct<word:string,tag:string>>,"
    "nodes:array<struct<id:int,parent:int,label:string,lo:int,hi:int>>>"
)

# tree, subject, words left after subject removal, rule class
CASES = [
    ("(ROOT (S (NP (DT The) (NN attacker)) (VP (VBZ controls) (NP (DT the) (NN server))) (. .)))",
     "The attacker", "controls the server .", "adversary"),
    ("(ROOT (S (NP (NP (NN Access)) (PP (IN to) (NP (DT the) (NN server)))) (VP (VBZ exists)) (. .)))",
     "Access", "to the server exists .", "unclassified"),
    ("(ROOT (S (NP (NP (DT The) (NN attacker) (POS 's)) (NN server)) (VP (VBZ runs)) (. .)))",
     "The attacker 's", "server runs .", "adversary"),
    ("(ROOT (S (NP (NP (DT The) (NN attacker)) (CC and) (NP (DT the) (NN victim))) (VP (VBP meet)) (. .)))",
     "The attacker", "and meet .", "adversary"),
    ("(ROOT (S (NP (NNS Attackers) (CC and) (NNS victims)) (VP (VBP meet)) (. .)))",
     "Attackers and victims", "meet .", "unclassified"),
    ("(ROOT (S (S (VP (TO To) (VP (VB win)))) (, ,) (NP (DT the) (NN attacker)) (VP (VBZ waits)) (. .)))",
     "", "To win , waits .", "unclassified"),
    ("(ROOT (FRAG (NP (DT The) (NN server)) (. .)))", "", "The server .", "unclassified"),
    ("(ROOT (NP (DT A) (JJ vulnerable) (NN host) (. .)))", "A vulnerable host .", "", "target"),
    ("(ROOT (NP (NN Time) (CC and) (NN money) (. .)))", "Time and money .", "", "unclassified"),
    ("(ROOT (S (S (NP (NNS Hosts)) (VP (VBP fail))) (: ;) (CC but) (S (NP (PRP we)) (VP (VBP wait))) (. .)))",
     "Hosts", "fail ; but wait .", "target"),
]


@pytest.fixture(scope="module")
def golden_trees(spark):
    rows = [(i, parse_bracketed(t)) for i, (t, *_rest) in enumerate(CASES)]
    return spark.createDataFrame(rows, f"i int, tree {TREE_DDL}")


def test_subject_and_strip_golden(golden_trees):
    got = golden_trees.select(
        "i", tr.subject_text(F.col("tree")).alias("s"), F.array_join(tr.stripped_words(F.col("tree")), " ").alias("x")
    ).orderBy("i").collect()
    assert [(r["s"], r["x"]) for r in got] == [(c[1], c[2]) for c in CASES]


def test_rule_class_golden(spark, golden_trees):
    units = golden_trees.select(
        F.col("i").cast("string").alias("unit_key"),
        "tree",
        F.lit(False).alias("is_garbage"),
        F.lit(0).alias("prereq_idx"),
    )
    lex = spark.createDataFrame(LEXICON, "lemma string, class string")
    lem = spark.createDataFrame(LEMMAS, "form string, lemma string")
    got = rules.subject_classify(rules.read_trees(units), lex, lem).orderBy(F.col("unit_key").cast("int")).collect()
    assert [r["rule_class"] for r in got] == [c[3] for c in CASES]


def test_content_words_keep_unanchored_tags(spark):
    tree = {"tokens": [{"word": w, "tag": t} for w, t in [("Where", "WRB"), ("(", "-LRB-"), ("can", "MD"), ("the", "DT"), ("hosts", "NNS"), ("run", "VBP"), ("fast", "RB")]],
            "nodes": [{"id": 0, "parent": -1, "label": "ROOT", "lo": 0, "hi": 7}]}
    df = spark.createDataFrame([(tree,)], f"tree {TREE_DDL}")
    got = df.select(F.array_join(tr.content_words(F.col("tree")), " ")).first()[0]
    assert got == "Where ( hosts run fast"


# --- random trees against a recursive reading of the rules -------------------

LABELS = ["ROOT", "S", "NP", "VP", "PP", "SBAR", "FRAG", "CC"]


@st.composite
def random_tree(draw, max_depth=4):
    """A random tree as nested (label, children | word)."""

    def build(depth):
        if depth >= max_depth or draw(st.booleans()) and depth > 0:
            return (draw(st.sampled_from(["NN", "DT", "VB"])), draw(st.sampled_from(["a", "b", "c", "d"])))
        n = draw(st.integers(min_value=1, max_value=3))
        return (draw(st.sampled_from(LABELS)), [build(depth + 1) for _ in range(n)])

    return ("ROOT", [build(1)])


def to_bracketed(t):
    label, body = t
    if isinstance(body, str):
        return f"({label} {body})"
    return f"({label} " + " ".join(to_bracketed(c) for c in body) + ")"


def subject_by_recursion(tree):
    """Step from ROOT into the first ROOT/S/NP child until none; the last NP's words."""
    nodes, words = tree["nodes"], [t["word"] for t in tree["tokens"]]
    cur, last = 0, None
    while True:
        kids = [n for n in nodes if n["parent"] == cur and n["label"] in ("ROOT", "S", "NP")]
        if not kids:
            break
        cur = min(kids, key=lambda n: n["id"])["id"]
        if nodes[cur]["label"] == "NP":
            last = nodes[cur]
    return "" if last is None else " ".join(words[last["lo"]:last["hi"]])


def strip_by_recursion(tree):
    """Remove the words of every reachable NP with no reachable NP below it."""
    nodes, words = tree["nodes"], [t["word"] for t in tree["tokens"]]
    removed = set()

    def visit(n):
        """Returns True when a reachable NP is at or below n."""
        kids = [k for k in nodes if k["parent"] == n["id"] and k["label"] in ("ROOT", "S", "NP")]
        below = [visit(k) for k in kids]
        if n["label"] == "NP" and not any(below):
            removed.update(range(n["lo"], n["hi"]))
        return n["label"] == "NP" or any(below)

    if nodes[0]["label"] in ("ROOT", "S", "NP"):
        visit(nodes[0])
    return " ".join(w for i, w in enumerate(words) if i not in removed)


@settings(max_examples=60, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(random_tree(), min_size=1, max_size=8))
def test_walks_match_recursion(spark, trees):
    parsed = [parse_bracketed(to_bracketed(t)) for t in trees]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(parsed)], f"i int, tree {TREE_DDL}")
    got = df.select(
        "i", tr.subject_text(F.col("tree")).alias("s"), F.array_join(tr.stripped_words(F.col("tree")), " ").alias("x")
    ).orderBy("i").collect()
    assert [(r["s"], r["x"]) for r in got] == [(subject_by_recursion(p), strip_by_recursion(p)) for p in parsed]
