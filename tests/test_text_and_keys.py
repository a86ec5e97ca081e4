"""Sentence rule, cleaning, keys, garbage flags and the decisions on odd inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from partsmith.functions.text import clean_prerequisite, pad_min, split_sentences
from partsmith.operators import catalog as cat
from partsmith.operators import units as un


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("o")).first()["o"]


def test_sentence_boundaries(spark):
    text = "First one. Second, e.g. Foo stays!  Third?\nÉtat final. lower. after i.e. This"
    assert one(spark, split_sentences, text) == [
        "First one.",
        "Second, e.g. Foo stays!",
        "Third?",
        "État final. lower. after i.e. This",
    ]


def test_sentences_rejoin_to_text(spark):
    text = "A b.  C d!\tE f?\nG."
    parts = one(spark, split_sentences, text)
    assert " ".join(parts) == "A b. C d! E f? G."


def test_clean_prerequisite(spark):
    assert one(spark, clean_prerequisite, " \n Lead <xhtml:p>in</xhtml:p> <xhtml:i>tail</xhtml:i>\t") == "Lead in tail"
    assert one(spark, clean_prerequisite, "<xhtml:p> </xhtml:p>") == ""


def test_pad_never_shortens(spark):
    assert one(spark, lambda c: pad_min(c, 4), "7") == "0007"
    assert one(spark, lambda c: pad_min(c, 4), "12345") == "12345"
    assert one(spark, lambda c: pad_min(c, 2), 100, "v int") == "100"


def test_blank_items_keep_positions_and_placeholders(spark):
    loads = spark.createDataFrame(
        [
            ("1", 0, "a", ["x.", None, "  ", "<xhtml:p>y.</xhtml:p>"]),
            ("2", 1, "b", []),
            ("3", 2, None, None),
            ("4", 3, "d", [" ", None]),
        ],
        "raw_id string, pattern_ord bigint, name string, prerequisites array<string>",
    ).withColumn("release", F.lit("r")).withColumn("loaded_at", F.current_timestamp())
    rows = cat.prereq_explode(cat.catalog_current(loads)).orderBy("pattern_id", "prereq_idx").collect()
    assert [(r["pattern_id"], r["prereq_idx"], r["prerequisite"]) for r in rows] == [
        ("0001", 0, "x."), ("0001", 3, "y."), ("0002", None, None), ("0003", None, None), ("0004", None, None),
    ]


def test_latest_load_wins_and_rerun_is_stable(spark):
    rows = [
        ("5", 0, "old", ["p."], "2025.1", "2025-01-01 00:00:00"),
        ("5", 9, "new", ["q."], "2026.1", "2026-01-01 00:00:00"),
        ("5", 9, "new", ["q."], "2026.1", "2026-01-01 00:00:00"),
    ]
    loads = spark.createDataFrame(rows, "raw_id string, pattern_ord bigint, name string, prerequisites array<string>, release string, loaded_at string").withColumn(
        "loaded_at", F.to_timestamp("loaded_at"))
    cur = cat.catalog_current(loads)
    assert [(r["pattern_id"], r["name"], r["pattern_ord"]) for r in cur.collect()] == [("0005", "new", 9)]
    again = cat.catalog_upsert(cur, loads)
    assert again.collect() == cur.collect()


def test_garbage_flag_and_filter(spark):
    units = spark.createDataFrame(
        [("a", "CC"), ("b", ","), ("c", "."), ("d", ":"), ("e", "RB"), ("f", None)], "unit_key string, split_label string"
    )
    flags = {r["unit_key"]: r["is_garbage"] for r in un.garbage_flag(units).collect()}
    assert flags == {"a": True, "b": True, "c": True, "d": False, "e": False, "f": False}
    text_cells = spark.createDataFrame([("a", "True"), ("b", "TRUE"), ("c", None), ("d", "False"), ("e", "false")], "unit_key string, is_garbage string")
    assert sorted(r["unit_key"] for r in un.garbage_filter(text_cells).collect()) == ["d", "e"]


def test_caller_abbreviations(spark):
    text = "See Dr. Who now. Then etc. Fine"
    default = one(spark, split_sentences, text)
    assert default == ["See Dr.", "Who now.", "Then etc.", "Fine"]
    custom = one(spark, lambda c: split_sentences(c, ["Dr.", "etc."]), text)
    assert custom == ["See Dr. Who now.", "Then etc. Fine"]
