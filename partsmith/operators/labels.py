"""Hand labels: merging sheet imports, attaching them, and listing gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsmith.functions.text import normalize_label
from partsmith.sources.stages import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

#: What people may write: a class, or '-' for a unit that can't be labelled.
LABELS = ["adversary", "target", "-"]


def gold_labels_merge(labels: DataFrame) -> DataFrame:
    """One current label per ``unit_key`` from repeated sheet imports.

    Values are trimmed and lower-cased; blank or null values are ignored.
    The usable row with the greatest ``labeled_at`` wins.  ``n_rows`` counts
    every row of the key, and ``relabelled`` is true when the key has two
    different usable values.  Keys without a usable row are left out.
    """
    v = normalize_label(F.col("gold_label"))
    g = labels.groupBy("unit_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.max(F.when(v.isNotNull(), F.struct(F.col("labeled_at"), v.alias("label"), F.col("annotator")))).alias("best"),
        F.min(v).alias("_lo"),
        F.max(v).alias("_hi"),
    )
    return g.where(F.col("best").isNotNull()).select(
        "unit_key",
        F.col("best.label").alias("gold_label"),
        F.col("best.labeled_at").alias("labeled_at"),
        F.col("best.annotator").alias("labeled_by"),
        "n_rows",
        (F.col("_lo") != F.col("_hi")).alias("relabelled"),
    )


def gold_label_join(units: DataFrame, merged: DataFrame) -> DataFrame:
    """Add ``gold_label`` and ``labeled_by`` to units by exact ``unit_key``.

    ``merged`` is ``gold_labels_merge`` output (one row per key), so label
    rows never add units.
    """
    return units.join(merged.select("unit_key", "gold_label", "labeled_by"), "unit_key", "left")


def labeling_sheet(units: DataFrame) -> DataFrame:
    """Units that need a hand label and have none: not garbage, not placeholders."""
    return units.where(
        ~F.col("is_garbage") & F.col("prereq_idx").isNotNull() & F.col("gold_label").isNull()
    ).select(
        "row_id",
        "unit_key",
        "subset_class",
        "unit_text",
        "final_class",
        F.lit(None).cast("string").alias("gold_label"),
    )


def gold_label_orphans(labels: DataFrame, units: DataFrame) -> DataFrame:
    """Label keys that name no unit of the current catalog."""
    per_key = labels.groupBy("unit_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("labeled_at").alias("last_labeled_at")
    )
    return per_key.join(units.select("unit_key"), "unit_key", "left_anti")


def label_conflicts(labels: DataFrame, units: DataFrame, merged: DataFrame) -> DataFrame:
    """Units on whose label at least two annotators differ, with the votes for each label and the present one.

    An annotator's vote on a unit is their latest label; what isn't a label doesn't count.
    """
    label = normalize_label(F.col("gold_label"))
    votes = labels.where(label.isin(*LABELS)).groupBy("unit_key", "annotator").agg(F.max(F.struct("labeled_at", label.alias("label")))["label"].alias("label"))
    count = lambda value, name: F.count_if(F.col("label") == value).alias(name)
    counts = votes.groupBy("unit_key").agg(count("adversary", "n_adversary"), count("target", "n_target"), count("-", "n_impossible"), F.count_distinct("label").alias("_labels"))
    asked = units.where(~F.col("is_garbage") & F.col("prereq_idx").isNotNull()).select("unit_key", "unit_text")
    return asked.join(counts.where("_labels > 1").drop("_labels"), "unit_key").join(merged.select("unit_key", "gold_label"), "unit_key", "left")


def label_priorities(sheet: DataFrame, scores: DataFrame) -> DataFrame:
    """The texts of a labelling sheet that the model scored, those that it is least sure of first.

    ``scores`` has a row for each unit and class.  ``margin`` is the difference between the two best scores;
    ``priority`` is 1 plus the number of texts with a smaller margin.
    """
    ranked = F.array_sort(F.collect_list(F.struct((-F.round("score", 9)).alias("rank"), "class_ord", "class", "score")))
    best = scores.groupBy("unit_key").agg(ranked.alias("best")).where(F.size("best") > 1)
    margin = F.round(F.abs(F.col("best")[0]["score"] - F.col("best")[1]["score"]), 9)
    scored = best.select("unit_key", F.col("best")[0]["class"].alias("predicted"), margin.alias("margin"))
    texts = sheet.select("unit_key", "unit_text").join(scored, "unit_key").groupBy("unit_text")
    return with_rank(texts.agg(F.count("*").alias("n_units"), F.first("predicted").alias("predicted"), F.first("margin").alias("margin")), "margin", "priority")


def with_rank(df: DataFrame, by: str, name: str, digits: int = 3) -> DataFrame:
    """``df`` with ``name``: 1 plus the number of rows with a smaller ``by``, which must not be negative.

    Rows are counted in bins of equal leading ``digits``, and only ranked within their bin, so no task sorts the table.
    """
    # A bin is named by the power of ten and the leading digits; both grow with the number.
    power = F.when(F.col(by) > 0, F.floor(F.log10(by))).otherwise(-400)
    binned = df.withColumns({"_power": power, "_lead": F.when(F.col(by) > 0, F.floor(F.col(by) / F.pow(F.lit(10.0), power - digits))).otherwise(0)})
    sizes = binned.groupBy("_power", "_lead").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_power", "_lead").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_power", "_lead", F.coalesce(before, F.lit(0)).alias("_before"))
    inside = F.rank().over(Window.partitionBy("_power", "_lead").orderBy(by))
    ranked = binned.withColumn("_inside", inside).join(starts, ["_power", "_lead"])
    return ranked.select(*df.columns, (F.col("_before") + F.col("_inside")).cast("bigint").alias(name))


def checked_sheet(spark: SparkSession, path: str) -> DataFrame:
    """The filled-in lines of a labelling sheet: ``unit_key``, ``unit_text``, ``typed``, ``gold_label`` and ``accepted``.

    A label counts without regard to case and white space around it; anything but 'adversary', 'target' and
    '-' isn't accepted.  Lines without a label are left out.  A unit that has several lines needs the same
    label in each, else none of them is accepted.
    """
    sheet = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    label = normalize_label(F.col("gold_label"))
    filled = sheet.select("unit_key", F.when(F.col("unit_text") != "", F.col("unit_text")).alias("unit_text"), F.col("gold_label").alias("typed"), label.alias("label"))
    lines = filled.where("label is not null").groupBy("unit_key").agg(
        F.min("unit_text").alias("unit_text"), F.array_join(F.array_sort(F.collect_set("typed")), " | ").alias("typed"), F.min("label").alias("label"), F.max("label").alias("_other")
    )
    accepted = F.col("label").isin(*LABELS) & (F.col("label") == F.col("_other"))
    return lines.select("unit_key", "unit_text", "typed", F.when(accepted, F.col("label")).alias("gold_label"), accepted.alias("accepted"))


def new_labels(checked: DataFrame, merged: DataFrame, annotator: str) -> DataFrame:
    """The accepted labels that differ from the units' present ones, as rows of ``gold_labels`` labelled now.

    So importing a sheet again adds nothing.
    """
    present = merged.select("unit_key", F.col("gold_label").alias("_present"))
    changed = checked.where("accepted").join(present, "unit_key", "left").where(~F.col("gold_label").eqNullSafe(F.col("_present")))
    return changed.select("unit_key", "gold_label", F.lit(annotator).alias("annotator"), F.current_timestamp().alias("labeled_at"))


def write_sheet(sheet: DataFrame, path: str) -> DataFrame:
    """Write the labelling sheet as CSV with a header and read it back.

    Text cells keep quotes, commas, newlines and leading spaces; null is an
    empty cell.  The sheet is read back with its own types.
    """
    sheet.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    raw = sheet.sparkSession.read.options(**CSV_READ_OPTIONS).schema(
        ", ".join(f"`{f.name}` string" for f in sheet.schema.fields)
    ).csv(path)
    return raw.select(*[F.when(F.col(f.name) != "", F.col(f.name)).cast(f.dataType).alias(f.name) for f in sheet.schema.fields])
