"""The parts table, translations from a translation memory, and nesting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmith.functions.text import normalize_code
from partsmith.operators.catalog import new_rows
from partsmith.operators.joins import lookup_join
from partsmith.operators.units import garbage_filter

# Classes that become parts, in output order.
PART_CLASSES = ["adversary", "target"]


def class_resolve(units: DataFrame) -> DataFrame:
    """Non-garbage units with their final text and class (placeholders stay)."""
    return garbage_filter(units).select(
        "row_id",
        "unit_key",
        "pattern_id",
        "pattern_ord",
        "name",
        F.col("unit_text").alias("prerequisite"),
        F.col("final_class").alias("class"),
    )


def translation_memory_latest(entries: DataFrame, pair: tuple[str, str] | None = None) -> DataFrame:
    """One usable translation per (text, src, dst); codes trimmed and upper-cased.

    Entries with a null translation are ignored but counted in ``n_entries``; of entries
    made at the same time, the greatest ``entry_id`` counts.  The entries are read once and combined
    map-side.  With ``pair`` (source and target language), only its translations are returned,
    and they lie by text, so a lookup by text needn't shuffle them again.
    """
    codes = {"src": normalize_code(F.col("src")), "dst": normalize_code(F.col("dst"))}
    e = entries.select("entry_id", "text", *[code.alias(name) for name, code in codes.items()], "translated", "created_at")
    keys = ["text", "src", "dst"]
    if pair:
        wanted = dict(zip(codes, (code.strip().upper() for code in pair)))
        e, keys = e.where((F.col("src") == wanted["src"]) & (F.col("dst") == wanted["dst"])), ["text"]
    usable = F.col("translated").isNotNull() & F.col("created_at").isNotNull()
    latest = F.max_by(F.when(usable, F.struct("translated", "created_at")), F.when(usable, F.struct("created_at", "entry_id")))
    memory = e.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_entries"), latest.alias("_latest")).where(F.col("_latest").isNotNull())
    if pair:
        memory = memory.withColumns({name: F.lit(code) for name, code in wanted.items()})
    return memory.select("text", "src", "dst", "_latest.translated", "_latest.created_at", "n_entries")


def translation_memory_upsert(entries: DataFrame, new_entries: DataFrame) -> DataFrame:
    """The translation memory once ``new_entries`` are merged into the entries.

    An entry is one ``entry_id``, so merging a batch again changes nothing.  Failed
    requests stay among the entries and count as soon as their text has a translation.
    """
    return translation_memory_latest(entries.unionByName(new_rows(entries, new_entries, "entry_id")))


def shared_parts(parts: DataFrame) -> DataFrame:
    """Parts, as text and class, that several patterns have: one row for each of these patterns.

    ``n_patterns`` counts the patterns, ``n_items`` how often this one has the part.
    """
    part = ["prerequisite", "class"]
    own = parts.where(F.col("class").isin("adversary", "target")).groupBy(*part, "pattern_id").agg(F.count("*").alias("n_items"))
    common = own.groupBy(*part).agg(F.count("*").alias("n_patterns")).where("n_patterns > 1")
    return own.join(common, part).select(*part, "pattern_id", "n_patterns", "n_items")


def translation_join(
    parts: DataFrame, memory: DataFrame, src: str = "EN", dst: str = "JA", text_col: str = "prerequisite", **join_opts
) -> DataFrame:
    """Add ``text_ja``: the memory's translation of ``text_col`` for the pair.

    ``memory`` is ``translation_memory_latest`` output.  The row count is
    unchanged; a null text or a miss gives null.
    """
    pair = memory.where((F.col("src") == src.strip().upper()) & (F.col("dst") == dst.strip().upper())).select(
        "text", F.col("translated").alias("text_ja")
    )
    return lookup_join(parts, pair, text_col, "text", **join_opts)


def translation_misses(translated: DataFrame, text_col: str = "prerequisite") -> DataFrame:
    """Distinct non-null texts without a usable translation, with their row counts."""
    return (
        translated.where(F.col(text_col).isNotNull() & F.col("text_ja").isNull())
        .groupBy(F.col(text_col).alias("text"))
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def parts_nest(patterns: DataFrame, parts: DataFrame) -> DataFrame:
    """``patterns`` (``pattern_id, name, first_row_id``) with their parts as ``items``: adversary's, then target's.

    ``parts`` are the translated parts.  Items keep source (row id) order within
    each class and keep equal texts; other classes are left out.  ``items`` is null
    when there are none.  A pattern's parts all derive from one catalog row, so each
    group is bounded by one row's prerequisites.
    """
    rank = F.array_position(F.array(*[F.lit(c) for c in PART_CLASSES]), F.col("class"))
    item = F.struct(
        rank.alias("_rank"), "row_id", "class", F.col("prerequisite").alias("raw"), F.col("text_ja").alias("japanese")
    )
    nested = parts.where(F.col("class").isin(*PART_CLASSES)).groupBy("pattern_id").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    items = F.transform("_items", lambda x: F.struct(x["class"].alias("class"), x["raw"].alias("raw"), x["japanese"].alias("japanese")))
    return patterns.join(nested, "pattern_id", "left").select("pattern_id", "name", "first_row_id", items.alias("items"))
