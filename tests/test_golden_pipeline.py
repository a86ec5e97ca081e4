"""The whole job on the five-pattern golden catalog."""

from __future__ import annotations

import math

import pytest

from partsmith.operators import rules
from partsmith.plans.pipeline import PartsPipeline
from tests.golden import EXPECTED_UNITS, golden_inputs


@pytest.fixture(scope="module")
def pipe(spark):
    return PartsPipeline(golden_inputs(spark))


def test_units_classes_and_evaluation(pipe):
    rows = pipe.records.select(
        "row_id", "subset_class", "unit_key", "parse_from", "unit_text", "is_garbage", "rule_class", "bayes_class",
        "gold_label", "evaluation",
    ).orderBy("row_id").collect()
    assert [tuple(r) for r in rows] == EXPECTED_UNITS


def test_rule_reports(pipe):
    d = rules.class_distribution(pipe.classified).collect()[0].asDict()
    assert d == {"n_units": 12, "n_adversary": 3, "n_target": 2, "n_unclassified": 3, "n_null": 4}
    c = rules.pattern_coverage(pipe.classified).collect()[0].asDict()
    assert c == {"n_patterns": 5, "n_classified": 2, "n_unclassified": 3}


def test_eval_reports(pipe):
    by = {r["subset_class"]: r.asDict() for r in pipe.eval_by_subset.collect()}
    assert by["no_prerequisite"]["records"] == 1 and by["no_prerequisite"]["accuracy"] == 1.0
    assert (by["no_splitted"]["records"], by["no_splitted"]["impossible"], by["no_splitted"]["subject_correct"]) == (3, 1, 2)
    assert by["no_splitted"]["accuracy"] == 1.0
    assert (by["text_splitted"]["subject_correct"], by["text_splitted"]["bayes_correct"]) == (1, 1)
    s = by["sentence_splitted"]
    assert (s["records"], s["subject_correct"], s["bayes_uncorrect"]) == (3, 2, 1)
    assert math.isclose(s["accuracy"], 2 / 3)
    pats = {r["subset_class"]: (r[1], r[2], r[3]) for r in pipe.eval_patterns.collect()}
    assert pats == {
        "no_prerequisite": (1, 0, 0),
        "no_splitted": (1, 0, 1),
        "text_splitted": (1, 0, 0),
        "sentence_splitted": (0, 1, 0),
    }
    o = pipe.eval_overall.collect()[0].asDict()
    assert (o["records"], o["correct"], o["uncorrect"], o["impossible"]) == (9, 7, 1, 1)
    assert math.isclose(o["accuracy"], 7 / 8)
    assert math.isclose(o["impossible_share"], 1 / 9)
    assert math.isclose(o["pattern_accuracy"], 3 / 5)


def test_annotator_accuracy(pipe):
    from partsmith.operators.evaluate import annotator_accuracy

    rows = [r.asDict() for r in annotator_accuracy(pipe.records).collect()]
    assert rows == [{"annotator": "ann01", "n_units": 8, "impossible": 1, "correct": 6, "uncorrect": 1, "accuracy": 6 / 7}]


def test_parts_list_order_and_items(pipe):
    nested = {r["pattern_id"]: r for r in pipe.nested.collect()}
    order = [r["pattern_id"] for r in sorted(nested.values(), key=lambda r: r["first_row_id"])]
    assert order == ["0007", "0001", "12345", "0021", "0112"]
    assert nested["0007"]["items"] is None
    assert [(i["class"], i["raw"], i["japanese"]) for i in nested["0001"]["items"]] == [
        ("adversary", "The attacker can send a request.", "ja:The attacker can send a request."),
        ("target", "The server must expose a port.", "ja:The server must expose a port."),
    ]
    assert [i["raw"] for i in nested["0112"]["items"]] == [
        "The attacker can send input", "Users can send mail.", "the application accepts input",
    ]
