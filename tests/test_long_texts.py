"""A long prerequisite is carried once, not once for each of its sentences and pieces."""

from __future__ import annotations

from pyspark.sql import functions as F

from partsmith.functions import trees as tr
from partsmith.plans.pipeline import PartsPipeline
from tests.golden import golden_inputs


def _characters(df) -> int:
    texts = [name for name, kind in df.dtypes if kind == "string" and name not in ("prereq_id", "sent_id", "split_id", "unit_key")]
    return df.agg(sum(F.sum(F.coalesce(F.length(name), F.lit(0))) for name in texts)).first()[0]


def test_units_carry_a_long_prerequisite_once_until_they_are_numbered(spark):
    side = golden_inputs(spark)
    sentence = "The attacker can send input, and the application accepts input."
    long = " ".join([sentence] * 60)
    side.attack_patterns = side.attack_patterns.where("raw_id = '112'").withColumn("prerequisites", F.array(F.lit(long)))
    p = PartsPipeline(side)
    assert _characters(p.keyed) < 6 * len(long)
    assert "prerequisite" not in p.classified.columns
    units = p.units.select("sent_idx", "split_idx", "prerequisite", "sentence", "split_text").collect()
    assert len(units) == 60 * 5
    assert {(u["prerequisite"], u["sentence"]) for u in units} == {(long, sentence)}


def test_packed_words_come_back(spark):
    rows = [(["a", "b"],), ([],), (None,), (["1 1/2", "b"],), (["a", None],), ([""],), (["", "a", ""],)]
    packed = spark.createDataFrame(rows, "words array<string>").withColumn("packed", tr.pack_words(F.col("words")))
    for row in packed.select("words", tr.unpack_words(F.col("packed")).alias("back")).collect():
        assert row["back"] == row["words"]
