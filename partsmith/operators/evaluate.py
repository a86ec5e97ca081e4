"""Scoring final classes against hand labels, per unit, subset and pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_SEVERITY = {"correct": 0, "uncorrect": 1, "impossible": 2}


def eval_records(units: DataFrame) -> DataFrame:
    """Add ``evaluation`` and ``method``.

    Garbage units and placeholders get nulls.  A gold '-' is 'impossible';
    otherwise 'correct' when the final class equals the gold label, else
    'uncorrect' (a missing label or class is never correct).  The method is
    'bayes' where the rule said 'unclassified', else 'subject'.
    """
    scored = ~F.col("is_garbage") & F.col("prereq_idx").isNotNull()
    gold = F.col("gold_label")
    ev = (
        F.when(~scored, F.lit(None).cast("string"))
        .when(F.coalesce(gold == "-", F.lit(False)), "impossible")
        .when(F.coalesce(F.col("final_class") == gold, F.lit(False)), "correct")
        .otherwise("uncorrect")
    )
    method = F.when(scored, F.when(F.coalesce(F.col("rule_class") == "unclassified", F.lit(False)), "bayes").otherwise("subject"))
    return units.withColumn("evaluation", ev).withColumn("method", method)


def _record_flags(df: DataFrame) -> DataFrame:
    placeholder = F.col("prereq_idx").isNull()
    return df.where(~F.col("is_garbage")).select(
        "pattern_id",
        "subset_class",
        placeholder.alias("_ph"),
        "evaluation",
        "method",
        F.col("gold_label").isNull().alias("_unlab"),
    )


def eval_by_subset(records: DataFrame) -> DataFrame:
    """Per subset: records, impossible, right/wrong per method, unlabelled, accuracy.

    Placeholders count as records and as correct, under no method.
    """
    ev, m = F.col("evaluation"), F.col("method")
    g = _record_flags(records).groupBy("subset_class").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(ev == "impossible").alias("impossible"),
        F.count_if((ev == "correct") & (m == "subject")).alias("subject_correct"),
        F.count_if((ev == "uncorrect") & (m == "subject")).alias("subject_uncorrect"),
        F.count_if((ev == "correct") & (m == "bayes")).alias("bayes_correct"),
        F.count_if((ev == "uncorrect") & (m == "bayes")).alias("bayes_uncorrect"),
        F.count_if(F.col("_unlab")).alias("unlabelled"),
        F.count_if(F.col("_ph")).alias("_placeholders"),
    )
    correct = F.col("subject_correct") + F.col("bayes_correct") + F.col("_placeholders")
    denom = F.col("records") - F.col("impossible")
    return g.withColumn(
        "accuracy", F.when(denom != 0, correct.cast("double") / denom.cast("double"))
    ).drop("_placeholders")


def pattern_verdicts(records: DataFrame) -> DataFrame:
    """``pattern_id, subset_class, verdict`` over non-garbage units.

    'impossible' if any unit is, else 'uncorrect' if any unit is, else
    'correct' (a pattern with no prerequisites is correct).
    """
    sev = (
        F.when(F.col("evaluation") == "impossible", 2)
        .when(F.col("evaluation") == "uncorrect", 1)
        .otherwise(0)
    )
    g = _record_flags(records).groupBy("pattern_id", "subset_class").agg(F.max(sev).alias("_sev"))
    verdict = F.when(F.col("_sev") == 2, "impossible").when(F.col("_sev") == 1, "uncorrect").otherwise("correct")
    return g.select("pattern_id", "subset_class", verdict.alias("verdict"))


def eval_patterns(records: DataFrame) -> DataFrame:
    """Per subset, patterns wholly correct, with a wrong unit, or with an unlabellable unit."""
    v = F.col("verdict")
    return pattern_verdicts(records).groupBy("subset_class").agg(
        F.count_if(v == "correct").alias("patterns_correct"),
        F.count_if(v == "uncorrect").alias("patterns_uncorrect"),
        F.count_if(v == "impossible").alias("patterns_impossible"),
    )


def eval_overall(by_subset: DataFrame, by_pattern: DataFrame, n_patterns: DataFrame) -> DataFrame:
    """One-row totals.  ``n_patterns`` is a one-row frame with column ``n_patterns``.

    correct = correct units plus placeholders; accuracy = correct / (records
    - impossible); impossible_share = impossible / records; pattern_accuracy
    = wholly correct patterns / all current patterns.  The three inputs are
    small report tables; they are stacked and summed in one aggregation.
    """
    zero = F.lit(0).cast("bigint")
    sub = by_subset.select(
        F.col("records").cast("bigint").alias("records"),
        (F.col("records") - F.col("impossible") - F.col("subject_uncorrect") - F.col("bayes_uncorrect"))
        .cast("bigint").alias("correct"),
        (F.col("subject_uncorrect") + F.col("bayes_uncorrect")).cast("bigint").alias("uncorrect"),
        F.col("impossible").cast("bigint").alias("impossible"),
        F.col("unlabelled").cast("bigint").alias("unlabelled"),
        zero.alias("patterns_correct"),
        zero.alias("n_patterns"),
    )
    pat = by_pattern.select(
        *[zero.alias(c) for c in ["records", "correct", "uncorrect", "impossible", "unlabelled"]],
        F.col("patterns_correct").cast("bigint").alias("patterns_correct"),
        zero.alias("n_patterns"),
    )
    npat = n_patterns.select(
        *[zero.alias(c) for c in ["records", "correct", "uncorrect", "impossible", "unlabelled", "patterns_correct"]],
        F.col("n_patterns").cast("bigint").alias("n_patterns"),
    )
    cols = ["records", "correct", "uncorrect", "impossible", "unlabelled", "patterns_correct", "n_patterns"]
    tot = sub.unionByName(pat).unionByName(npat).agg(
        *[F.coalesce(F.sum(c), zero).cast("bigint").alias(c) for c in cols]
    )

    def ratio(a, b):
        return F.when(b != 0, a.cast("double") / b.cast("double"))

    return tot.select(
        "records",
        "correct",
        "uncorrect",
        "impossible",
        "unlabelled",
        ratio(F.col("correct"), F.col("records") - F.col("impossible")).alias("accuracy"),
        ratio(F.col("impossible"), F.col("records")).alias("impossible_share"),
        ratio(F.col("patterns_correct"), F.col("n_patterns")).alias("pattern_accuracy"),
    )


def annotator_accuracy(records: DataFrame) -> DataFrame:
    """Per annotator of the current hand labels: how often the final class agrees.

    Over non-garbage, non-placeholder units whose current label came from
    that annotator: labelled units, impossible ('-') labels, correct and
    uncorrect units, and accuracy = correct / (correct + uncorrect), null
    when that is 0.  One annotator may hold a large share of the labels; the
    counts are combined map-side before the shuffle on the annotator.
    """
    ev = F.col("evaluation")
    scored = records.where(~F.col("is_garbage") & F.col("prereq_idx").isNotNull() & F.col("labeled_by").isNotNull())
    g = scored.groupBy(F.col("labeled_by").alias("annotator")).agg(
        F.count(F.lit(1)).alias("n_units"),
        F.count_if(ev == "impossible").alias("impossible"),
        F.count_if(ev == "correct").alias("correct"),
        F.count_if(ev == "uncorrect").alias("uncorrect"),
    )
    denom = F.col("correct") + F.col("uncorrect")
    return g.withColumn("accuracy", F.when(denom != 0, F.col("correct").cast("double") / denom.cast("double")))
