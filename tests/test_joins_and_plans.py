"""Skewed lookups keep every row; plans stay in the JVM and push down filters."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from partsmith.operators.joins import lookup_join
from partsmith.operators.labels import gold_label_orphans
from partsmith.operators.units import pattern_first_row_ids
from partsmith.plans import queries as q
from partsmith.sources.tables import read_table


def test_lookup_join_salts_hot_keys_and_keeps_rows(spark):
    left = spark.range(3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("None.")).when(F.col("id") % 5 == 0, F.lit(None)).otherwise(
            F.concat(F.lit("t"), (F.col("id") % 50).cast("string"))).alias("text"),
    )
    right = spark.createDataFrame([("None.", 1), ("t1", 2), ("t7", 3)], "text string, v int")
    out = lookup_join(left, right, "text", "text", hot_threshold=100, salts=16)
    plain = left.join(right.withColumnRenamed("text", "k"), F.col("text") == F.col("k"), "left").drop("k")
    assert out.count() == 3000
    assert sorted(map(tuple, out.select("id", "text", "v").collect())) == sorted(map(tuple, plain.select("id", "text", "v").collect()))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_job_plans_have_no_python_and_prune_columns(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    for df in [q.subject_classify(spark, path), q.parts_nest(spark, path), q.nb_score(spark, path)]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    labels = read_table(spark, path, "gold_labels")
    scan = _plan(gold_label_orphans(labels, spark.createDataFrame([("0001",)], "unit_key string")))
    assert "unit_key" in scan and "annotator" not in scan


def test_units_are_split_once_and_numbered_from_the_saved_table(spark, data_dir):
    p = q.pipeline(spark, os.path.join(data_dir, "sf0.001"))
    assert _plan(p.keyed).count("posexplode") == 1
    assert "posexplode" not in _plan(p.units_with_facts)


def test_numbering_in_levels_equals_one_running_sum(spark):
    # Positions far apart, some of them shared, and buckets of three.
    rows = [(f"p{i:03d}", i % 4, (i * i) // 3, 1 + i % 5) for i in range(60)]
    patterns = spark.createDataFrame(rows, "pattern_id string, subset_rank int, pattern_ord bigint, n_units bigint")
    got = {r["pattern_id"]: r["first_row_id"] for r in pattern_first_row_ids(patterns, bucket=3).collect()}
    want, n = {}, 0
    for name, _, _, units in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        want[name], n = n, n + units
    assert got == want


def test_rows_without_a_key_are_spread(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        left = spark.range(4000).select("id", F.when(F.col("id") % 10 == 0, F.col("id").cast("string")).alias("text"))
        right = spark.createDataFrame([(str(i), i) for i in range(0, 4000, 20)], "text string, found int")
        out = lookup_join(left, right, "text", "text").withColumn("part", F.spark_partition_id()).cache()
        assert out.count() == 4000 and out.where("found is not null").count() == 200
        most = out.where("text is null").groupBy("part").count().agg(F.max("count")).first()[0]
        assert most < 3600 / 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
