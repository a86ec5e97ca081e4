"""Lookup tables: key checks, and words replaced by what a table says of them.

A lookup table (keyword lexicon, lemma dictionary, tag lexicon) may have any size:
words are always joined to it, and Spark broadcasts it when it is small.  A key with
several values stops the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class LookupConflictError(ValueError):
    """A lookup key maps to more than one value."""


def lookup_key_check(tables: dict[str, tuple[DataFrame, str, str]]) -> DataFrame:
    """Keys that occur on more than one row, per lookup table.

    ``tables`` maps a table name to ``(df, key_column, value_column)``.
    Returns ``table, key, n_rows, n_values, conflict`` for every key with two
    or more rows; ``conflict`` is true when those rows disagree on the value.
    """
    parts = []
    for name, (df, key, value) in tables.items():
        parts.append(
            df.groupBy(F.col(key).alias("key"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct(F.col(value)).alias("n_values"))
            .where(F.col("n_rows") > 1)
            .select(
                F.lit(name).alias("table"),
                "key",
                "n_rows",
                "n_values",
                (F.col("n_values") > 1).alias("conflict"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_no_conflicts(report: DataFrame | list, sample: int = 20) -> None:
    """Raise ``LookupConflictError`` when any checked key conflicts.

    ``report`` is the ``lookup_key_check`` table, or its rows already collected.
    """
    if isinstance(report, DataFrame):
        bad = report.where("conflict").limit(sample).collect()
    else:
        bad = [r for r in report if r["conflict"]][:sample]
    if bad:
        keys = ", ".join(f"{r['table']}:{r['key']!r}" for r in bad)
        raise LookupConflictError(f"lookup keys with conflicting values: {keys}")


def unique_lookup(df: DataFrame, key: str, value: str) -> DataFrame:
    """``df`` with one row per key; reading a key that has several values fails.  Null keys and values don't count."""
    values = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias("_low"), F.max(value).alias("_high"))
    conflict = F.raise_error(F.concat(F.lit("lookup key with several values: "), F.col(key)))
    return values.select(key, F.when(F.col("_low") != F.col("_high"), conflict).otherwise(F.col("_low")).alias(value))


def map_words(df: DataFrame, row_key: str, words: Column, out_col: str, table: DataFrame, key: str, value: str) -> DataFrame:
    """Add ``out_col``: each word lower-cased and replaced by its value in ``table``.

    Words with no entry stay as they are; the array keeps its order and length.
    ``row_key`` must be unique in ``df``.
    """
    entries = unique_lookup(table, key, value).select(F.col(key).alias("_word"), F.col(value).alias("_value"))
    said = df.select(row_key, F.posexplode(F.transform(words, F.lower)).alias("_pos", "_word"))
    mapped = (
        said.join(entries, "_word", "left")
        .groupBy(row_key)
        .agg(F.array_sort(F.collect_list(F.struct("_pos", F.coalesce("_value", "_word").alias("_new")))).alias("_mapped"))
    )
    new = F.coalesce(F.col("_mapped._new"), F.array().cast("array<string>"))
    return df.join(mapped, row_key, "left").withColumn(out_col, F.when(words.isNotNull(), new)).drop("_mapped")
