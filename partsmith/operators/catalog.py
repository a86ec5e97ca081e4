"""Catalog operators: current versions, prerequisites and sentences.

Release loads are merged by key with one aggregation: the latest row per
``raw_id`` is the ``max`` of a struct led by ``loaded_at``.  ``max`` is
combined map-side, so a pattern that appears in many loads (or a hot key)
is reduced before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmith.functions.text import clean_prerequisite, pad_min, split_sentences

CATALOG_COLUMNS = ["raw_id", "pattern_ord", "name", "prerequisites", "release", "loaded_at"]


def pattern_key(raw_id):
    """Display key of a pattern: the raw id padded with '0' to at least 4 digits."""
    return pad_min(raw_id, 4)


def catalog_current(loads: DataFrame) -> DataFrame:
    """One row per ``raw_id``: its row with the greatest ``loaded_at``.

    All output columns come from that one row (ties on ``loaded_at`` are
    broken by the remaining columns, so the choice is deterministic).
    Re-running on its own output plus the same loads gives the same rows.
    """
    latest = loads.groupBy("raw_id").agg(
        F.max(F.struct("loaded_at", "release", "pattern_ord", "name", "prerequisites")).alias("v")
    )
    return latest.select(
        pattern_key(F.col("raw_id")).alias("pattern_id"),
        "raw_id",
        "v.pattern_ord",
        "v.name",
        "v.prerequisites",
        "v.release",
        "v.loaded_at",
    )


def catalog_upsert(current: DataFrame | None, loads: DataFrame) -> DataFrame:
    """Merge new release loads into a stored current catalog.

    A later load replaces the stored version of each pattern it contains;
    patterns it does not contain keep their stored row.
    """
    if current is None:
        return catalog_current(loads)
    return catalog_current(current.select(*CATALOG_COLUMNS).unionByName(loads.select(*CATALOG_COLUMNS)))


def prereq_explode(current: DataFrame) -> DataFrame:
    """One row per kept prerequisite; a pattern with none keeps a placeholder.

    Items are cleaned (markup tags removed, trimmed).  Null or blank items are
    skipped without renumbering: ``prereq_idx`` is the array position.
    """
    items = F.filter(
        F.transform(
            "prerequisites",
            lambda x, i: F.struct(i.alias("prereq_idx"), clean_prerequisite(x).alias("prerequisite")),
        ),
        lambda s: s["prerequisite"].isNotNull() & (s["prerequisite"] != ""),
    )
    return current.select(
        "pattern_id", "pattern_ord", "name", F.explode_outer(items).alias("p")
    ).select("pattern_id", "pattern_ord", "name", "p.prereq_idx", "p.prerequisite")


def sentence_split(prereqs: DataFrame, abbreviations: list[str] | None = None) -> DataFrame:
    """One row per sentence of each prerequisite, numbered from 0.

    Placeholder rows (null prerequisite) pass through with null sentence.
    Other columns of the input are kept.  ``abbreviations`` never end a
    sentence (default 'e.g.' and 'i.e.').
    """
    return prereqs.select(
        "*", F.posexplode_outer(split_sentences(F.col("prerequisite"), abbreviations)).alias("sent_idx", "sentence")
    )


def new_rows(log: DataFrame, batch: DataFrame, id_col: str) -> DataFrame:
    """The rows of ``batch`` whose id ``log`` lacks, each id once."""
    return batch.dropDuplicates([id_col]).join(log.select(id_col), id_col, "left_anti").select(log.columns)
