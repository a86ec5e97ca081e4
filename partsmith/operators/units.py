"""From sentences with trees to the numbered unit table.

A *unit* is one row at the finest grain: a clause piece of a split sentence,
an unsplit sentence, or the placeholder row of a pattern with no
prerequisites.  All units of a pattern derive from one catalog row, so the
per-pattern facts (subset class, unit positions) need a single shuffle on
``pattern_id``.  Dense global row numbers are computed from per-pattern unit
counts and sums over buckets of patterns, never from a single-partition
window over units.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from partsmith.functions.text import pad_min
from partsmith.functions.trees import direct_cc_count, top_children_pieces, top_label
from partsmith.schemas import GARBAGE_LABELS, SUBSET_ORDER

# Patterns per bucket when numbering units: pattern_ord is unique per
# pattern, so a bucket holds at most this many patterns.
ROW_ID_BUCKET = 4096


def coordination_detect(sentences: DataFrame) -> DataFrame:
    """Add ``sent_label`` (label of node 1) and ``n_cc`` (CCs directly under it)."""
    return sentences.withColumn("sent_label", top_label(F.col("tree"))).withColumn(
        "n_cc", direct_cc_count(F.col("tree"))
    )


def clause_explode(sentences: DataFrame, pieces: Column | None = None) -> DataFrame:
    """One row per direct child of the top node when ``n_cc >= 1``.

    Conjunction and punctuation children are kept as pieces.  Other
    sentences and placeholders give one row with null split columns.
    ``pieces`` are the children if they were read from the tree before.
    """
    if pieces is None:
        pieces = F.when(F.col("n_cc") >= 1, top_children_pieces(F.col("tree")))
    return sentences.select("*", F.posexplode_outer(pieces).alias("split_idx", "_piece")).select(
        "*", F.col("_piece.split_label").alias("split_label"), F.col("_piece.split_text").alias("split_text")
    ).drop("_piece")


def key_columns() -> list[Column]:
    """Dash-joined keys per level; an absent level nulls it and all deeper keys."""
    prereq_id = F.concat(F.col("pattern_id"), F.lit("-"), pad_min(F.col("prereq_idx"), 2))
    sent_id = F.concat(prereq_id, F.lit("-"), pad_min(F.col("sent_idx"), 2))
    split_id = F.concat(sent_id, F.lit("-"), pad_min(F.col("split_idx"), 2))
    return [
        prereq_id.alias("prereq_id"),
        sent_id.alias("sent_id"),
        split_id.alias("split_id"),
        F.coalesce(split_id, sent_id, F.col("pattern_id")).alias("unit_key"),
    ]


def hierarchical_ids(units: DataFrame) -> DataFrame:
    """Add ``prereq_id``, ``sent_id``, ``split_id`` and ``unit_key``."""
    return units.select("*", *key_columns())


def subset_rank_to_name(rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(s) for s in SUBSET_ORDER]), rank + 1)


def texts_once(units: DataFrame) -> DataFrame:
    """``units`` with each prerequisite and sentence only on its first unit, so that shuffles carry a long text once."""
    first_sentence, first_piece = F.coalesce("sent_idx", F.lit(0)) == 0, F.coalesce("split_idx", F.lit(0)) == 0
    return units.withColumns({"prerequisite": F.when(first_sentence & first_piece, F.col("prerequisite")), "sentence": F.when(first_piece, F.col("sentence"))})


def texts_again(units: DataFrame) -> DataFrame:
    """``texts_once`` undone.  Needs no shuffle if ``units`` are dealt by ``pattern_id``."""
    earlier = Window.partitionBy("pattern_id", "pattern_ord", "prereq_idx").orderBy("sent_idx", "split_idx").rowsBetween(Window.unboundedPreceding, 0)
    return units.withColumns({name: F.last(name, ignorenulls=True).over(earlier) for name in ("prerequisite", "sentence")})


def pattern_facts(units: DataFrame) -> DataFrame:
    """``pattern_id, pattern_ord, subset_rank, n_units``: one row per pattern.

    The first match gives the subset: only a placeholder -> no_prerequisite; any piece ->
    sentence_splitted; any second sentence -> text_splitted; else no_splitted.
    """
    rank = F.when(~F.col("_any"), 0).when(F.col("_split"), 3).when(F.col("_second"), 2).otherwise(1)
    facts = units.groupBy("pattern_id").agg(
        F.min("pattern_ord").alias("pattern_ord"),
        F.count(F.lit(1)).alias("n_units"),
        F.bool_or(F.col("prereq_idx").isNotNull()).alias("_any"),
        F.bool_or(F.col("split_idx").isNotNull()).alias("_split"),
        F.bool_or(F.coalesce(F.col("sent_idx") >= 1, F.lit(False))).alias("_second"),
    )
    return facts.select("pattern_id", "pattern_ord", rank.alias("subset_rank"), "n_units")


def number_units(units: DataFrame) -> DataFrame:
    """Add each unit's subset, its position in the pattern and its ``row_id``, with one shuffle of the units.

    Adds ``subset_rank`` / ``subset_class``, ``unit_pos`` (0-based position in source order), ``n_units`` of
    the pattern, ``first_row_id`` and ``row_id``.
    """
    facts = pattern_facts(units)
    placed = facts.join(pattern_first_row_ids(facts), "pattern_id").drop("pattern_ord")
    in_order = Window.partitionBy("pattern_id").orderBy(*[F.col(c).asc_nulls_first() for c in ("prereq_idx", "sent_idx", "split_idx")])
    numbered = units.join(placed, "pattern_id").withColumn("unit_pos", (F.row_number().over(in_order) - 1).cast("bigint"))
    return numbered.withColumns({"subset_class": subset_rank_to_name(F.col("subset_rank")), "row_id": F.col("first_row_id") + F.col("unit_pos")})


def units_before(totals: DataFrame, bucket: int, levels: int) -> DataFrame:
    """``totals`` (``subset_rank, pos, n``) with ``before``: the sum of ``n`` over all earlier rows.

    Each level sums within buckets of ``bucket`` consecutive positions and takes
    the sum before the bucket from the next level, a table ``bucket`` times smaller.
    Only the last level is summed in one task.
    """
    earlier = (Window.unboundedPreceding, -1)
    if levels == 0:
        before = F.sum("n").over(Window.orderBy("subset_rank", "pos").rowsBetween(*earlier))
        return totals.withColumn("before", F.coalesce(before, F.lit(0)))
    rows = totals.withColumn("bucket", F.floor(F.col("pos") / F.lit(bucket)))
    buckets = rows.groupBy("subset_rank", F.col("bucket").alias("pos")).agg(F.sum("n").alias("n"))
    starts = units_before(buckets, bucket, levels - 1).select("subset_rank", F.col("pos").alias("bucket"), F.col("before").alias("start"))
    inside = F.sum("n").over(Window.partitionBy("subset_rank", "bucket").orderBy("pos").rowsBetween(*earlier))
    summed = rows.withColumn("inside", F.coalesce(inside, F.lit(0))).join(starts, ["subset_rank", "bucket"])
    return summed.select(*totals.columns, (F.col("start") + F.col("inside")).alias("before"))


def pattern_first_row_ids(patterns: DataFrame, bucket: int = ROW_ID_BUCKET) -> DataFrame:
    """First global row id of each pattern.

    ``patterns`` has one row per pattern: ``pattern_id, subset_rank,
    pattern_ord, n_units``.  Patterns are ordered by subset rank, then
    pattern_ord, then pattern_id.
    """
    totals = patterns.groupBy("subset_rank", F.col("pattern_ord").alias("pos")).agg(F.sum("n_units").alias("n"))
    starts = units_before(totals, bucket, levels=2).select("subset_rank", F.col("pos").alias("pattern_ord"), "before")
    same_ord = Window.partitionBy("subset_rank", "pattern_ord").orderBy("pattern_id").rowsBetween(Window.unboundedPreceding, -1)
    inner = patterns.withColumn("inner", F.coalesce(F.sum("n_units").over(same_ord), F.lit(0)))
    return inner.join(starts, ["subset_rank", "pattern_ord"]).select(
        "pattern_id", (F.col("before") + F.col("inner")).cast("bigint").alias("first_row_id")
    )


def global_row_id(units: DataFrame, bucket: int = ROW_ID_BUCKET) -> DataFrame:
    """Add ``row_id``: 0-based position in subset order, then catalog order.

    Needs the per-pattern columns of ``number_units``.  Also adds
    ``first_row_id`` (the pattern's smallest row id).
    """
    patterns = units.where(F.col("unit_pos") == 0).select("pattern_id", "subset_rank", "pattern_ord", "n_units")
    firsts = pattern_first_row_ids(patterns, bucket)
    return units.join(firsts, "pattern_id").withColumn(
        "row_id", (F.col("first_row_id") + F.col("unit_pos")).cast("bigint")
    )


def unit_text_select(units: DataFrame) -> DataFrame:
    """Add ``parse_from`` and ``unit_text``: the unit's finest text."""
    sc = F.col("subset_class")
    piece = F.col("split_idx").isNotNull()
    parse_from = (
        F.when(sc == "no_splitted", "prerequisite")
        .when(sc == "text_splitted", "sentence")
        .when((sc == "sentence_splitted") & piece, "split")
        .when(sc == "sentence_splitted", "sentence")
    )
    unit_text = (
        F.when(sc == "no_splitted", F.col("prerequisite"))
        .when(sc == "text_splitted", F.col("sentence"))
        .when((sc == "sentence_splitted") & piece, F.col("split_text"))
        .when(sc == "sentence_splitted", F.col("sentence"))
    )
    return units.withColumn("parse_from", parse_from).withColumn("unit_text", unit_text)


def garbage_flag(units: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """Add ``is_garbage``: the piece's label is a bare conjunction or punctuation.

    A null label (unsplit sentence, placeholder) gives false, never null.
    """
    labels = GARBAGE_LABELS if labels is None else labels
    return units.withColumn("is_garbage", F.coalesce(F.col("split_label").isin(*labels), F.lit(False)))


def garbage_mask(flag: Column) -> Column:
    """True for rows to drop: flag true, or (for text cells) missing/'True'/'TRUE'."""
    if flag is None:
        return F.lit(False)
    s = F.lower(F.trim(flag.cast("string")))
    return F.coalesce(s == "true", F.lit(True))


def garbage_filter(units: DataFrame) -> DataFrame:
    """Drop flagged garbage units, keeping placeholders and everything else."""
    return units.where(~garbage_mask(F.col("is_garbage")))
