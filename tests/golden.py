"""A five-pattern catalog with hand-written trees, labels and translations.

All rows are made up for the tests.  The expected units, reports and parts
list below were worked out by hand from the rules of each step.
"""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from partsmith.sources.tables import CatalogInputs
from tests.treebank import parse_bracketed

LOADED = datetime.datetime(2026, 1, 1, 0, 0, 0)
PARSED = datetime.datetime(2026, 1, 2, 0, 0, 0)

PATTERNS = [
    ("1", 0, "Probe Service", ["The server must expose a port.", "The attacker can send a request."]),
    ("7", 1, "No Conditions", None),
    ("21", 2, "Replay & Reuse", ["The adversary can read traffic. Sessions accept a token."]),
    ("112", 3, "Inject Input", ["The attacker can send input, and the application accepts input.", "Users can send mail."]),
    ("12345", 4, "Wide Id", ["None."]),
]

TREES = {
    "The server must expose a port.": "(ROOT (S (NP (DT The) (NN server)) (VP (MD must) (VP (VB expose) (NP (DT a) (NN port)))) (. .)))",
    "The attacker can send a request.": "(ROOT (S (NP (DT The) (NN attacker)) (VP (MD can) (VP (VB send) (NP (DT a) (NN request)))) (. .)))",
    "The adversary can read traffic.": "(ROOT (S (NP (DT The) (NN adversary)) (VP (MD can) (VP (VB read) (NP (NN traffic)))) (. .)))",
    "Sessions accept a token.": "(ROOT (S (NP (NNS Sessions)) (VP (VBP accept) (NP (DT a) (NN token))) (. .)))",
    "The attacker can send input, and the application accepts input.": (
        "(ROOT (S (S (NP (DT The) (NN attacker)) (VP (MD can) (VP (VB send) (NP (NN input))))) (, ,) (CC and)"
        " (S (NP (DT the) (NN application)) (VP (VBZ accepts) (NP (NN input)))) (. .)))"
    ),
    "Users can send mail.": "(ROOT (S (NP (NNS Users)) (VP (MD can) (VP (VB send) (NP (NN mail)))) (. .)))",
    "None.": "(ROOT (NP (NN None) (. .)))",
    # The two clauses of the split sentence, each parsed on its own.
    "The attacker can send input": "(ROOT (S (NP (DT The) (NN attacker)) (VP (MD can) (VP (VB send) (NP (NN input))))))",
    "the application accepts input": "(ROOT (S (NP (DT the) (NN application)) (VP (VBZ accepts) (NP (NN input)))))",
}

LEXICON = [
    ("adversary", "adversary"),
    ("attacker", "adversary"),
    ("system", "target"),
    ("application", "target"),
    ("target", "target"),
    ("victim", "target"),
    ("host", "target"),
    ("software", "target"),
    ("server", "target"),
]

KEYWORDS = ["adversary", "attacker", "system", "application", "target", "victim", "host", "software", "server"]
LEMMAS = [(w + "s", w) for w in KEYWORDS] + [("adversaries", "adversary"), ("sessions", "session"), ("users", "user")]

TAGS = [("and", "CC"), ("or", "CC"), ("but", "CC"), ("can", "MD"), ("must", "MD"), ("may", "MD"), ("should", "MD"),
        ("will", "MD"), ("is", "VB"), ("are", "VB"), ("was", "VB"), ("be", "VB"), ("has", "VB"), ("have", "VB"),
        ("a", "DT"), ("an", "DT"), ("the", "DT"), (",", ","), (".", "."), ("!", "."), ("?", "."), (";", ":"), (":", ":")]

GOLD = {
    "0001-00-00": "target",
    "0001-01-00": "adversary",
    "12345-00-00": "-",
    "0021-00-00": "adversary",
    "0021-00-01": "target",
    "0112-00-00-00": "adversary",
    "0112-00-00-03": "target",
    "0112-01-00": "target",
}

# row_id, subset_class, unit_key, parse_from, unit_text, is_garbage, rule_class, bayes_class, gold_label, evaluation
EXPECTED_UNITS = [
    (0, "no_prerequisite", "0007", None, None, False, None, None, None, None),
    (1, "no_splitted", "0001-00-00", "prerequisite", "The server must expose a port.", False, "target", None, "target", "correct"),
    (2, "no_splitted", "0001-01-00", "prerequisite", "The attacker can send a request.", False, "adversary", None, "adversary", "correct"),
    (3, "no_splitted", "12345-00-00", "prerequisite", "None.", False, "unclassified", "adversary", "-", "impossible"),
    (4, "text_splitted", "0021-00-00", "sentence", "The adversary can read traffic.", False, "adversary", None, "adversary", "correct"),
    (5, "text_splitted", "0021-00-01", "sentence", "Sessions accept a token.", False, "unclassified", "target", "target", "correct"),
    (6, "sentence_splitted", "0112-00-00-00", "split", "The attacker can send input", False, "adversary", None, "adversary", "correct"),
    (7, "sentence_splitted", "0112-00-00-01", "split", ",", True, None, None, None, None),
    (8, "sentence_splitted", "0112-00-00-02", "split", "and", True, None, None, None, None),
    (9, "sentence_splitted", "0112-00-00-03", "split", "the application accepts input", False, "target", None, "target", "correct"),
    (10, "sentence_splitted", "0112-00-00-04", "split", ".", True, None, None, None, None),
    (11, "sentence_splitted", "0112-01-00", "sentence", "Users can send mail.", False, "unclassified", "adversary", "target", "uncorrect"),
]


def golden_inputs(spark: SparkSession) -> CatalogInputs:
    """The golden catalog and side tables as DataFrames."""
    loads = spark.createDataFrame(
        [(r, o, n, p, "2026.1", LOADED) for r, o, n, p in PATTERNS],
        "raw_id string, pattern_ord bigint, name string, prerequisites array<string>, release string, loaded_at timestamp",
    )
    tree_ddl = (
        "struct<tokens:array<struct<word:string,tag:string>>,"
        "nodes:array<struct<id:int,parent:int,label:string,lo:int,hi:int>>>"
    )
    parse_log = spark.createDataFrame(
        [(i, text, parse_bracketed(t), "test-parser", PARSED) for i, (text, t) in enumerate(TREES.items())],
        f"parse_id bigint, text string, tree {tree_ddl}, parser string, parsed_at timestamp",
    )
    gold = spark.createDataFrame(
        [(k, v, "ann01", LOADED) for k, v in GOLD.items()],
        "unit_key string, gold_label string, annotator string, labeled_at timestamp",
    )
    texts = [u[4] for u in EXPECTED_UNITS if u[4] is not None and not u[5]]
    translations = spark.createDataFrame(
        [(i, t, "EN", "JA", "ja:" + t, LOADED) for i, t in enumerate(texts)],
        "entry_id bigint, text string, src string, dst string, translated string, created_at timestamp",
    )
    return CatalogInputs(
        attack_patterns=loads,
        parse_log=parse_log,
        gold_labels=gold,
        translations=translations,
        lexicon=spark.createDataFrame(LEXICON, "lemma string, class string"),
        lemmas=spark.createDataFrame(LEMMAS, "form string, lemma string"),
        tag_lexicon=spark.createDataFrame(TAGS, "word string, tag string"),
    )
