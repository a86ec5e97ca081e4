"""Session helpers: scratch locations and recommended settings."""

from __future__ import annotations

import datetime
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit the pipeline: adaptive execution re-plans joins,
# coalesces small shuffle partitions towards the advisory size and splits
# skewed join partitions; timestamps are read and written as UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``.

    Stage runs, stores and lineage cuts are written below it.  The setting is
    read from the session.  When it is unset and Spark runs in local mode (a
    single machine, as in tests), a fresh temporary folder is set as the
    checkpoint folder; on a cluster an unset folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="partsmith-"))
        value = spark.sparkContext.getCheckpointDir()
    return value.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint folder for one run."""
    stamp = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d_%H%M%S")
    return f"{checkpoint_dir(spark)}/partsmith/{name}/{stamp}_{uuid.uuid4().hex[:8]}"
