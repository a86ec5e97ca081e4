"""Long texts and trees are shuffled and saved no more often than the job needs."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from partsmith.functions.trees import pack_tree, unpack_tree
from partsmith.operators import annotations as ann
from partsmith.operators import bayes, rules
from partsmith.operators.joins import lookup_join
from partsmith.operators.parts import translation_memory_latest
from partsmith.plans import jobs
from partsmith.plans.history import CatalogHistory
from partsmith.plans.pipeline import PartsPipeline
from tests.golden import golden_inputs


@pytest.fixture
def saved(monkeypatch):
    """The columns of each table that pipelines save as a shared one."""
    tables, keep = [], PartsPipeline.keep
    monkeypatch.setattr(PartsPipeline, "keep", lambda self, df, stage=None: (tables.append(df.columns), keep(self, df, stage))[1])
    return tables


@pytest.fixture
def large_tables(spark):
    """Joins as for tables that are too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_classified_units_of_all_releases_are_saved_once(spark, saved):
    history = CatalogHistory(golden_inputs(spark))
    for release in history.releases:
        assert history.after(release).units.count()
    assert sum("rule_class" in columns for columns in saved) == 1


def test_translations_are_shuffled_once_for_their_lookup(spark, large_tables):
    p = PartsPipeline(golden_inputs(spark))
    p.replace("parts", p.keep(p.parts))
    # One shuffle of the parts, one of the translations.
    assert shuffles(p.translated) == 2


def test_a_saved_annotation_store_is_shuffled_once_to_classify_its_texts(spark, large_tables):
    p = PartsPipeline(golden_inputs(spark))
    assert p.parse_store.count()
    read = p.read_store(lambda tree: tree["tokens"]["word"])
    assert shuffles(read.groupBy("text").count()) == 1
    assert "REPARTITION_BY_COL" in read._jdf.queryExecution().executedPlan().toString()


def test_a_refresh_saves_the_annotation_store_once(spark, saved, tmp_path):
    old, new = PartsPipeline(golden_inputs(spark)), PartsPipeline(golden_inputs(spark))
    assert jobs.refresh_parts(old, new, str(tmp_path)).count() == 0
    assert not any({"tree", "parser"} <= set(columns) for columns in saved)


def test_latest_translation_of_one_pair(spark):
    day = lambda n: datetime.datetime(2026, 1, n)
    rows = [
        (1, "a", "EN", "JA", "first", day(1)),
        (2, "a", " en", "ja ", "second", day(2)),
        (3, "a", "EN", "JA", None, day(3)),
        (4, "a", "EN", "DE", "andere", day(4)),
        (5, "b", "EN", "JA", None, day(1)),
        (6, "c", "EN", "JA", "x", day(5)),
        (7, "c", "EN", "JA", "y", day(5)),
    ]
    entries = spark.createDataFrame(rows, "entry_id bigint, text string, src string, dst string, translated string, created_at timestamp")
    one = sorted(map(tuple, translation_memory_latest(entries, ("en ", "JA")).collect()))
    assert one == [("a", "EN", "JA", "second", day(2), 3), ("c", "EN", "JA", "y", day(5), 2)]
    assert sorted(map(tuple, translation_memory_latest(entries).where("dst = 'JA'").collect())) == one


def test_the_model_needs_no_table_of_the_terms_in_each_text(spark, saved):
    p = PartsPipeline(golden_inputs(spark))
    assert p.model.vocab_size > 0
    assert p.summary.count() == 3
    assert not any({"unit_key", "term"} <= set(columns) for columns in saved)


def test_trees_go_to_their_units_without_a_saved_store(spark, saved):
    p = PartsPipeline(golden_inputs(spark))
    want = {r["text"]: r["tree"] for r in PartsPipeline(golden_inputs(spark)).parse_store.collect()}
    saved.clear()
    units = p.unit_trees.select("unit_text", "tree").collect()
    assert any(r["tree"] for r in units)
    assert all(r["tree"] == want.get(r["unit_text"]) for r in units)
    assert not any("tree" in columns for columns in saved)


def test_trees_are_shuffled_once_to_classify_texts_of_which_one_is_frequent(spark):
    i = golden_inputs(spark)
    texts = ann.latest_trees(i.parse_log, rules.packed_words).withColumnRenamed("tree", "read")
    units = i.parse_log.select("parse_id", F.col("text").alias("unit_text"))
    frequent = i.parse_log.where("tree is not null").first()["text"]
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = lookup_join(units, rules.classify_texts(texts, i.lexicon, i.lemmas), "unit_text", "text", hot=[frequent])
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert any("ReusedExchange" in line and "Exchange hashpartitioning(text" in line for line in plan.splitlines())
    assert joined.count() == units.count()


def test_only_words_that_the_lookups_know_are_put_together_again(spark):
    lemmas = spark.createDataFrame([("systems", "system"), ("has", "have"), ("used", "use")], "form string, lemma string")
    lexicon = spark.createDataFrame([("system", "target"), ("attacker", "adversary")], "lemma string, class string")
    known = {tuple(r) for r in rules.known_words(lexicon, lemmas).collect()}
    assert known == {("systems", "system", "target"), ("has", "have", None), ("used", "use", None), ("system", "system", "target"), ("attacker", "attacker", "adversary")}
    rows = [(["It", "Has", "been", "used"], [(3, "use"), (1, "have")]), (["As", "Is"], None), ([], [])]
    words = spark.createDataFrame(rows, "words array<string>, found array<struct<pos int, lemma string>>")
    put = words.select(rules.put_lemmas(F.col("words"), F.col("found")).alias("w")).collect()
    assert [r["w"] for r in put] == [["it", "have", "been", "use"], ["as", "is"], []]


def test_terms_of_docs_are_not_shuffled_to_meet_a_small_model(spark):
    train = spark.createDataFrame([(n, n % 2, "ab"[n % 2], n % 2, f"some words {n}") for n in range(8)], "key int, fold int, class string, class_ord int, text string")
    # Spark takes a table made here for a large one.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        saw = []
        checkpoint = type(train).checkpoint
        keep = lambda df, *args: (saw.append(df._jdf.queryExecution().executedPlan().toString()), checkpoint(df, *args))[1]
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(type(train), "checkpoint", keep)
            assert bayes.predict_left_out(train, train, "key").count() == 8
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    assert "SortMergeJoin" not in saw[-1]


def test_classified_units_have_one_text_each(spark):
    classified = PartsPipeline(golden_inputs(spark)).classified
    assert "sentence" not in classified.columns
    assert not classified.where("infer_text = lower(unit_text)").count()


def test_packed_trees_come_back_and_take_little_space(spark):
    trees = golden_inputs(spark).parse_log.where("tree is not null").select("tree")
    node, schema = (0, -1, "ROOT", 0, 1), trees.schema
    # Made up: values that spaces wouldn't tell apart, missing ones, and empty lists.
    odd = [([("two words", "NN")], [node]), ([("", "NN")], [node]), ([(None, "NN")], [node]), ([("a", "NN")], [None]), ([], []), (None, [node]), None]
    both = trees.unionByName(spark.createDataFrame([(t,) for t in odd], schema)).withColumn("packed", pack_tree(F.col("tree")))
    assert both.where(~F.col("tree").eqNullSafe(unpack_tree(F.col("packed")))).count() == 0
    assert {kind for _, kind in both.select("packed.flat.*").dtypes} == {"string"}
