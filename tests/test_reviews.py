"""Cross-validation, filled-in sheets, disputed labels and keywords, against hand-worked and plain Python results."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from partsmith.operators import bayes, rules
from partsmith.operators import labels as lab
from partsmith.plans import jobs
from partsmith.plans.pipeline import PartsPipeline
from tests.golden import golden_inputs

DAY = datetime.datetime(2026, 1, 1)
CLASSES = ["adversary", "target"]


def plain_prediction(train, text):
    """The class of ``text`` by a model fitted on ``train`` alone: (class, text) pairs."""
    words = {c: Counter(w for k, t in train if k == c for w in t.split()) for c in CLASSES}
    vocabulary = set().union(*words.values())
    scores = {}
    for c in CLASSES:
        n = sum(k == c for k, _ in train)
        if n and vocabulary:
            total = sum(words[c].values()) + len(vocabulary)
            scores[c] = round(math.log(n / len(train)) + sum(math.log((words[c][w] + 1) / total) for w in set(text.split())), 9)
    return max(scores, key=lambda c: (scores[c], -CLASSES.index(c))) if scores else None


@pytest.mark.parametrize("seed", range(4))
def test_left_out_models_equal_separate_ones(spark, seed):
    rng = random.Random(seed)
    text = lambda: " ".join(rng.choices(["aa", "bb", "cc", "dd", "ee", "ff"], k=rng.randrange(6)))
    size = [3, 12, 40, 40][seed]
    train = [(i, i % 5, CLASSES[0] if seed == 2 and i % 5 else rng.choice(CLASSES), text()) for i in range(size)]
    docs = [(i, fold, t) for i, fold, _, t in train] + [(100 + i, None, text()) for i in range(5)]
    rows = spark.createDataFrame([(*r[:3], CLASSES.index(r[2]), r[3]) for r in train], "unit int, fold int, class string, class_ord int, text string")
    got = {r["unit"]: r["predicted"] for r in bayes.predict_left_out(rows, spark.createDataFrame(docs, "unit int, fold int, text string"), "unit").collect()}
    assert got == {i: plain_prediction([(c, t) for _, f, c, t in train if f != fold], own) for i, fold, own in docs}


def test_sheet_is_checked_and_imported_once(spark, tmp_path):
    # Made up: a typing error, a label in capitals, two lines that contradict each other, and an open one.
    sheet = tmp_path / "sheet.csv"
    sheet.write_text(
        "row_id,unit_key,unit_text,gold_label\n11,0112-01-00,\"Users, \"\"here\"\"\n\",Adversary \n3,12345-00-00,None.,\n"
        "1,0001-00-00,x,targte\n4,0021-00-00,y,target\n4,0021-00-00,y,adversary\n2,0001-01-00,z,adversary\n"
    )
    p, answers = PartsPipeline(golden_inputs(spark)), str(tmp_path / "answers")
    checked = {r["unit_key"]: (r["unit_text"], r["gold_label"], r["accepted"]) for r in jobs.import_sheet(p, str(sheet), "ann02", answers).collect()}
    assert checked == {
        "0112-01-00": ('Users, "here"\n', "adversary", True),
        "0001-00-00": ("x", None, False),
        "0021-00-00": ("y", None, False),
        "0001-01-00": ("z", "adversary", True),
    }
    present = {r["unit_key"]: r["gold_label"] for r in p.merged_labels.collect()}
    assert present["0112-01-00"] == "adversary" and present["0001-00-00"] == "target"
    jobs.import_sheet(p, str(sheet), "ann02", answers)
    assert [r["unit_key"] for r in spark.read.parquet(f"{answers}/gold_labels").collect()] == ["0112-01-00"]
    assert {r["typed"] for r in spark.read.parquet(f"{answers}/rejected_labels").collect()} == {"targte", "adversary | target"}


def test_label_conflicts(spark):
    at = lambda day: DAY + datetime.timedelta(days=day)
    labels = [
        ("a", "target", "x", at(0)), ("a", " Adversary\n", "y", at(1)), ("a", "-", "z", at(2)),
        ("b", "target", "x", at(0)), ("b", "adversary", "x", at(1)), ("b", "adversary", "y", at(0)),
        ("c", "target", "x", at(0)), ("c", "nonsense", "y", at(1)), ("c", None, "z", at(1)),
        ("g", "target", "x", at(0)), ("g", "adversary", "y", at(1)),
    ]
    labels = spark.createDataFrame(labels, "unit_key string, gold_label string, annotator string, labeled_at timestamp")
    units = spark.createDataFrame([(k, k.upper(), k == "g", 0) for k in "abcgh"], "unit_key string, unit_text string, is_garbage boolean, prereq_idx int")
    assert [tuple(r) for r in lab.label_conflicts(labels, units, lab.gold_labels_merge(labels)).collect()] == [("a", "A", 1, 1, 1, "-")]


def test_ranks_equal_a_full_sort(spark):
    rng = random.Random(3)
    values = [0.0, 0.0, 1e-9, 1.0, 10.0, 9.999999999, *(round(10 ** rng.uniform(-6, 3), 9) for _ in range(300))]
    values += values[50:80]
    got = lab.with_rank(spark.createDataFrame([(v,) for v in values], "v double"), "v", "rank").collect()
    assert sorted((r["v"], r["rank"]) for r in got) == sorted((v, 1 + sum(w < v for w in values)) for v in values)


def test_label_priorities(spark):
    sheet = spark.createDataFrame([("a", "x"), ("b", "x"), ("c", "y"), ("d", "z"), ("e", "w")], "unit_key string, unit_text string")
    scores = [("a", -1.0, -2.0), ("b", -1.0, -2.0), ("c", -3.0, -2.5), ("d", -4.0, -4.0)]
    scores = [(k, c, i, s) for k, *both in scores for i, (c, s) in enumerate(zip(CLASSES, both))] + [("e", "target", 1, -1.0)]
    got = lab.label_priorities(sheet, spark.createDataFrame(scores, "unit_key string, class string, class_ord int, score double"))
    assert sorted(map(tuple, got.collect())) == [("x", 2, "adversary", 1.0, 3), ("y", 1, "target", 0.5, 2), ("z", 1, "adversary", 0.0, 1)]


def test_keywords(spark):
    p = PartsPipeline(golden_inputs(spark))
    units = lab.gold_label_join(p.classified, p.merged_labels)
    hits = rules.keyword_hits(p.read_units, p.inputs.lexicon, p.inputs.lemmas)
    counts = {r[0]: tuple(r)[1:] for r in rules.keyword_accuracy(units, hits, p.inputs.lexicon).collect()}
    assert counts["attacker"] == ("adversary", 2, 2, 0, 0, 0) and counts["server"] == ("target", 1, 1, 0, 0, 0)
    assert counts["victim"] == ("target", 0, 0, 0, 0, 0) and len(counts) == 9
    found = rules.keyword_candidates(units, p.read_units, hits, p.inputs.lemmas)
    assert sorted(map(tuple, found.collect())) == [("none", 1, 0, 0), ("session", 1, 0, 1), ("user", 1, 0, 1)]


def test_blocked_keywords(spark):
    units = spark.createDataFrame([("a", ["The", "Attackers", "'", "server", "server"], "unclassified", "target"), ("b", ["Server"], "target", "adversary")], "unit_key string, subject_words array<string>, rule_class string, gold_label string")
    inputs = golden_inputs(spark)
    hits = rules.keyword_hits(units, inputs.lexicon, inputs.lemmas)
    counts = {r[0]: tuple(r)[2:] for r in rules.keyword_accuracy(units, hits, inputs.lexicon).where(F.col("lemma").isin("attacker", "server")).collect()}
    assert counts == {"attacker": (0, 0, 0, 0, 1), "server": (1, 0, 1, 0, 1)}
