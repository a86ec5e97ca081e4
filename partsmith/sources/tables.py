"""Input tables of the pipeline, read from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = [
    "attack_patterns",
    "parse_log",
    "gold_labels",
    "translations",
    "lexicon",
    "lemmas",
    "tag_lexicon",
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class CatalogInputs:
    """The pipeline's inputs: catalog loads, parse log and side tables."""

    attack_patterns: DataFrame
    parse_log: DataFrame
    gold_labels: DataFrame
    translations: DataFrame
    lexicon: DataFrame
    lemmas: DataFrame
    tag_lexicon: DataFrame


def read_inputs(spark: SparkSession, folder: str, catalog: DataFrame | None = None) -> CatalogInputs:
    """Lazily open every input table of ``folder``; ``catalog`` stands in for its release loads."""
    given = {"attack_patterns": catalog} if catalog is not None else {}
    return CatalogInputs(**{n: given[n] if n in given else read_table(spark, folder, n) for n in TABLE_NAMES})
