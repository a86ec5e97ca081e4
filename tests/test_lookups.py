"""Lookup tables: key checks, and words joined to tables of any size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from partsmith.operators import annotations as ann
from partsmith.operators import lookups as lk
from partsmith.operators import rules

LEMMAS = [("servers", "server"), ("attackers", "attacker"), ("has", "ha"), ("servers", "server")]


def test_key_check_and_conflicts(spark):
    lem = spark.createDataFrame(LEMMAS, "form string, lemma string")
    bad = spark.createDataFrame([("x", "a"), ("x", "b")], "lemma string, class string")
    report = lk.lookup_key_check({"lemmas": (lem, "form", "lemma"), "lexicon": (bad, "lemma", "class")})
    rows = {(r["table"], r["key"]): (r["n_rows"], r["n_values"], r["conflict"]) for r in report.collect()}
    assert rows == {("lemmas", "servers"): (2, 1, False), ("lexicon", "x"): (2, 2, True)}
    with pytest.raises(lk.LookupConflictError):
        lk.assert_no_conflicts(report)


def test_words_are_mapped_in_order(spark):
    lem = spark.createDataFrame(LEMMAS, "form string, lemma string")
    df = spark.createDataFrame(
        [("a", ["The", "Servers", "HAS", "x"]), ("b", []), ("c", None)], "k string, words array<string>"
    )
    got = lk.map_words(df, "k", F.col("words"), "out", lem, "form", "lemma")
    assert {r["k"]: r["out"] for r in got.collect()} == {"a": ["the", "server", "ha", "x"], "b": [], "c": None}


@pytest.mark.parametrize("size", [1, 20_000])
def test_a_key_with_two_values_fails_in_tables_of_any_size(spark, size):
    lem = spark.range(size).select(F.concat(F.lit("w"), "id").alias("form"), F.lit("v").alias("lemma"))
    df = spark.createDataFrame([("a", ["w0", "other"])], "k string, words array<string>")
    assert lk.map_words(df, "k", F.col("words"), "out", lem, "form", "lemma").first()["out"] == ["v", "other"]
    twice = lem.union(spark.createDataFrame([("w0", "u")], lem.schema))
    with pytest.raises(Exception, match="several values: w0"):
        lk.map_words(df, "k", F.col("words"), "out", twice, "form", "lemma").collect()


def test_inference_text_and_tagging(spark):
    lem = spark.createDataFrame([("servers", "server")], "form string, lemma string")
    tree = "struct<tokens:array<struct<word:string,tag:string>>,nodes:array<struct<id:int,parent:int,label:string,lo:int,hi:int>>>"
    units = spark.createDataFrame(
        [("u1", {"tokens": [{"word": "Servers", "tag": "NNS"}], "nodes": []}), ("u2", {"tokens": [{"word": "A", "tag": "DT"}, {"word": "b", "tag": "NN"}], "nodes": []})],
        f"unit_key string, tree {tree}",
    )
    got = {r["unit_key"]: r["infer_text"] for r in rules.inference_text(rules.read_trees(units), lem).collect()}
    assert got == {"u1": "server", "u2": "a b"}
    tags = spark.createDataFrame([("the", "DT"), (",", ",")], "word string, tag string")
    texts = spark.createDataFrame([("The cat, sat",), (" ",)], "text string")
    got = {r["text"]: [tuple(t) for t in r["tokens"]] for r in ann.tag_tokens(texts, tags).collect()}
    assert got == {"The cat, sat": [("The", "DT"), ("cat", "NN"), (",", ","), ("sat", "NN")], " ": []}
