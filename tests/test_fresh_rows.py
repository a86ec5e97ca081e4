"""Queries see rows that arrived since the last call, and leave nothing cached."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from partsmith.operators.catalog import new_rows
from partsmith.plans import queries as q
from partsmith.sources.tables import TABLE_NAMES


def test_new_files_are_seen(spark, data_dir, tmp_path):
    for name in TABLE_NAMES:
        os.makedirs(tmp_path / f"{name}.parquet")
        pq.write_table(pq.read_table(os.path.join(data_dir, "sf0.001", f"{name}.parquet")), tmp_path / f"{name}.parquet" / "a.parquet")
    before = q.sentence_split(spark, str(tmp_path)).count()
    loads = pq.read_table(tmp_path / "attack_patterns.parquet" / "a.parquet")
    renamed = loads.set_column(0, "raw_id", [[f"9{x}" for x in loads["raw_id"].to_pylist()]])
    pq.write_table(renamed, tmp_path / "attack_patterns.parquet" / "b.parquet")
    assert q.sentence_split(spark, str(tmp_path)).count() == 2 * before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_new_rows_counts_each_id_once(spark):
    log = spark.createDataFrame([(1, "a"), (2, "b")], "id long, x string")
    batch = spark.createDataFrame([("c", 3), ("c", 3), ("b", 2)], "x string, id long")
    assert [tuple(r) for r in new_rows(log, batch, "id").collect()] == [(3, "c")]
