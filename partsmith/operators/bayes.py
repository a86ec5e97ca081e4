"""Multinomial naive Bayes built from aggregates and joins.

The model is::

    score(d, c) = ln(T_c / T) + sum over distinct terms w of d of ln((n_cw + 1) / (N_c + V))

with T_c / T the share of training texts in class c (no smoothing), n_cw the
occurrences of w in c's texts, N_c all occurrences in c and V the distinct
training terms; a term never seen in training adds ln(1 / (N_c + V)).
Training counts repeats, scoring counts each distinct term once.  Ties (after
rounding scores to 9 places) go to the class registered first.

MLlib's NaiveBayes smooths priors and ignores unseen terms, so the model is
written out here.  It is kept in long form: a row per class, and a row per class
and term that occur together.  A score is then what the class gives to any text of
so many terms, plus ln(n_cw + 1) for each term known in the class.  So neither
training nor prediction ever forms all pairs of texts and classes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partsmith.functions.text import terms
from partsmith.session import checkpoint_dir, scratch_path

# Decimal places to which scores are rounded before picking the top class.
SCORE_DECIMALS = 9


def term_counts(train: DataFrame, key: str | None = None) -> DataFrame:
    """``key, class, term, n``: occurrences of each term in each training text; without ``key``, in each class.

    The model and the summary need the latter only, which is much smaller.
    """
    keys = [key, "class"] if key else ["class"]
    return train.select(*keys, F.explode(terms(F.col("text"))).alias("term")).groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n"))


def vocabulary(counts: DataFrame) -> DataFrame:
    """``class, term, n_cw`` per class, plus class '_all' summed over classes."""
    per_class = counts.groupBy("class", "term").agg(F.sum("n").alias("n_cw"))
    overall = counts.groupBy("term").agg(F.sum("n").alias("n_cw")).select(F.lit("_all").alias("class"), "term", "n_cw")
    return per_class.unionByName(overall).withColumn("n_cw", F.col("n_cw").cast("bigint"))


def summary(train: DataFrame, counts: DataFrame, classes: list[str]) -> DataFrame:
    """``class, n_texts, n_words, vocabulary`` per class and over all classes.

    The all-class row is named '_' followed by the class names joined by '_'.
    Texts without terms still count as texts.
    """
    all_name = "_" + "_".join(classes)
    texts = train.groupBy("class").agg(F.count(F.lit(1)).alias("n_texts"))
    words = counts.groupBy("class").agg(F.sum("n").alias("n_words"), F.count_distinct("term").alias("vocabulary"))
    per_class = texts.join(words, "class", "left")
    total_texts = train.agg(F.count(F.lit(1)).alias("n_texts"))
    total_words = counts.agg(F.sum("n").alias("n_words"), F.count_distinct("term").alias("vocabulary"))
    overall = total_texts.select(
        F.lit(all_name).alias("class"),
        "n_texts",
        F.lit(None).cast("bigint").alias("n_words"),
        F.lit(None).cast("bigint").alias("vocabulary"),
    ).unionByName(
        total_words.select(
            F.lit(all_name).alias("class"),
            F.lit(None).cast("bigint").alias("n_texts"),
            "n_words",
            "vocabulary",
        )
    ).groupBy("class").agg(F.max("n_texts").alias("n_texts"), F.max("n_words").alias("n_words"), F.max("vocabulary").alias("vocabulary"))
    out = per_class.unionByName(overall)
    return out.select(
        "class",
        F.col("n_texts").cast("bigint"),
        F.coalesce("n_words", F.lit(0)).cast("bigint").alias("n_words"),
        F.coalesce("vocabulary", F.lit(0)).cast("bigint").alias("vocabulary"),
    )


@dataclass
class NaiveBayesModel:
    """A fitted model.

    ``classes``: ``class, class_ord, n_texts, n_words, log_prior, log_unseen``, a row per class.
    ``terms``: ``class, term, n_cw``, a row per class and term that occur together.
    ``vocab_size``: distinct training terms.
    """

    classes: DataFrame
    terms: DataFrame
    vocab_size: int

    def long_table(self) -> DataFrame:
        """``class, class_ord, term, log_prior, log_lik, log_unseen`` for every class x term."""
        every = self.terms.select("term").distinct().crossJoin(self.classes)
        log_lik = F.log(F.coalesce("n_cw", F.lit(0)) + 1) + F.col("log_unseen")
        return every.join(self.terms, ["class", "term"], "left").select(
            "class", "class_ord", "term", "log_prior", log_lik.alias("log_lik"), "log_unseen"
        )


def fit(train: DataFrame, counts: DataFrame) -> NaiveBayesModel:
    """Fit the model from training texts and their term counts.

    ``train`` has ``class`` and ``class_ord``, the order in which classes are
    registered; ``counts`` is ``term_counts(train)``, of texts or classes.  The driver gets two numbers:
    all training texts and V.
    """
    checkpoint_dir(train.sparkSession)
    known = counts.groupBy("class", "term").agg(F.sum("n").alias("n_cw")).checkpoint()
    texts = train.groupBy("class", "class_ord").agg(F.count(F.lit(1)).alias("n_texts")).checkpoint()
    vocab_size = known.select("term").distinct().count()
    n_all = texts.agg(F.sum("n_texts")).first()[0] or 0
    words = known.groupBy("class").agg(F.sum("n_cw").alias("n_words"))
    classes = texts.join(words, "class", "left").withColumn("n_words", F.coalesce("n_words", F.lit(0)))
    classes = classes.withColumns(
        {"log_prior": F.log(F.col("n_texts") / F.lit(n_all)), "log_unseen": -F.log(F.col("n_words") + F.lit(vocab_size))}
    )
    return NaiveBayesModel(classes.checkpoint(), known, vocab_size)


def save_model(model: NaiveBayesModel, path: str) -> NaiveBayesModel:
    """Save the model as two tables (``classes`` and ``terms``) and reopen it."""
    model.classes.write.mode("errorifexists").parquet(f"{path}/classes")
    model.terms.write.mode("errorifexists").parquet(f"{path}/terms")
    return load_model(model.terms.sparkSession, path)


def load_model(spark: SparkSession, path: str) -> NaiveBayesModel:
    """Reopen a model saved by ``save_model``."""
    known = spark.read.parquet(f"{path}/terms")
    return NaiveBayesModel(spark.read.parquet(f"{path}/classes"), known, known.select("term").distinct().count())


def known_terms(model: NaiveBayesModel, docs: DataFrame, key: str) -> DataFrame:
    """``key, n_terms, class, gain``: what a doc's terms that are known in a class add to its score there.

    Every doc has a row: where a term is known in no class, or there is none, ``class`` is
    null.  Saved, since texts are costly to read again.
    """
    checkpoint_dir(docs.sparkSession)
    said = docs.select(key, F.array_distinct(terms(F.coalesce("text", F.lit("")))).alias("_terms"))
    said = said.select(key, F.size("_terms").alias("n_terms"), F.explode_outer("_terms").alias("term"))
    gain = F.sum(F.log(F.col("n_cw") + 1)).alias("gain")
    return said.join(model.terms, "term", "left").groupBy(key, "n_terms", "class").agg(gain).checkpoint()


def score(model: NaiveBayesModel, docs: DataFrame, key: str) -> DataFrame:
    """``key, class, class_ord, score`` for every doc and every model class.

    ``docs`` has a unique ``key`` and ``text``.  No rows when there are no training
    terms.  Each distinct term of a doc counts once.
    """
    known = known_terms(model, docs, key)
    every = known.select(key, "n_terms").distinct().crossJoin(model.classes.where(F.lit(model.vocab_size > 0)))
    total = F.col("log_prior") + F.col("n_terms") * F.col("log_unseen") + F.coalesce("gain", F.lit(0.0))
    return every.join(known.drop("n_terms"), [key, "class"], "left").select(key, "class", "class_ord", total.alias("score"))


def predict(model: NaiveBayesModel, docs: DataFrame, key: str) -> DataFrame:
    """``key, predicted, score``: the top class per doc (ties to the first class).

    Every doc gets a row; ``predicted`` and ``score`` are null when there are no
    training terms.  Among the classes that know none of a doc's terms, the best one
    depends only on the number of terms, so it is found once for each number.
    """
    known = known_terms(model, docs, key)
    if model.vocab_size == 0:
        return known.select(key, F.lit(None).cast("string").alias("predicted"), F.lit(None).cast("double").alias("score")).distinct()
    bare = F.col("log_prior") + F.col("n_terms") * F.col("log_unseen")
    # The smallest of these has the highest score, then the first class.
    ranked = lambda total: F.struct((-F.round(total, SCORE_DECIMALS)).alias("rank"), "class_ord", "class", total.alias("score"))
    unknown = known.select("n_terms").distinct().crossJoin(model.classes).groupBy("n_terms").agg(F.min(ranked(bare)).alias("bare"))
    met = F.when(F.col("class").isNotNull(), ranked(bare + F.col("gain")))
    best = known.join(model.classes, "class", "left").groupBy(key, "n_terms").agg(F.min(met).alias("met"))
    top = best.join(unknown, "n_terms").select(key, F.least("met", "bare").alias("top"))
    return top.select(key, F.col("top.class").alias("predicted"), "top.score")


def predict_left_out(train: DataFrame, docs: DataFrame, key: str) -> DataFrame:
    """``key, predicted``: each doc's class by the model of all training texts outside the doc's fold.

    ``train`` has ``key``, ``fold``, ``class``, ``class_ord`` and ``text``; ``docs`` has ``key``, ``fold`` and ``text``.
    A doc with a null fold is classified by the model of all training texts.

    Texts are counted once, per fold.  A fold's model is the totals less its own counts, so
    there are as many models as folds, and still one pass.  Scores and ties are those of
    ``predict``.  A class without texts outside the fold is never predicted; without
    terms there, ``predicted`` is null.
    """
    checkpoint_dir(train.sparkSession)
    counted = train.select("fold", "class", F.explode(terms(F.col("text"))).alias("term")).groupBy("fold", "class", "term").agg(F.count("*").alias("n"))
    # Saved as a table, whose size Spark knows: a small one is broadcast to the docs' terms, which then aren't shuffled.
    path = scratch_path(train.sparkSession, "fold_terms")
    counted.write.parquet(path)
    counted = train.sparkSession.read.parquet(path)
    everywhere = counted.groupBy("class", "term").agg(F.sum("n").alias("n_all"))

    # One row for each fold and class; -1 stands for no fold, of which nothing is left out.
    folds = train.select("fold").distinct().unionByName(train.sparkSession.range(1).select(F.lit(-1).cast(train.schema["fold"].dataType).alias("fold")))
    texts = train.groupBy("fold", "class", "class_ord").agg(F.count("*").alias("texts"))
    words = counted.groupBy("fold", "class").agg(F.sum("n").alias("words"))
    own = texts.join(words, ["fold", "class"], "left").select("fold", "class", "class_ord", "texts", F.coalesce("words", F.lit(0)).alias("words"))
    total = own.groupBy("class", "class_ord").agg(F.sum("texts").alias("all_texts"), F.sum("words").alias("all_words"))
    by_term = counted.groupBy("fold", "term").agg(F.sum("n").alias("n"))
    only_here = by_term.join(by_term.groupBy("term").agg(F.sum("n").alias("n_all")), "term").where("n = n_all").groupBy("fold").agg(F.count("*").alias("lost"))
    n_terms = by_term.select("term").distinct().count()
    rest = lambda name: F.col(f"all_{name}") - F.coalesce(name, F.lit(0))
    models = (
        folds.crossJoin(total)
        .join(own.drop("class_ord"), ["fold", "class"], "left")
        .join(only_here, "fold", "left")
        .select("fold", "class", "class_ord", rest("texts").alias("n_texts"), rest("words").alias("n_words"), (F.lit(n_terms) - F.coalesce("lost", F.lit(0))).alias("vocabulary"))
        .where("n_texts > 0 and vocabulary > 0")
    )
    prior = F.log(F.col("n_texts") / F.sum("n_texts").over(Window.partitionBy("fold")))
    models = models.withColumns({"log_prior": prior, "log_unseen": -F.log(F.col("n_words") + F.col("vocabulary"))})
    models = models.select("fold", "class", "class_ord", "log_prior", "log_unseen").checkpoint()

    said = docs.select(key, F.coalesce("fold", F.lit(-1)).alias("fold"), F.array_distinct(terms("text")).alias("terms"))
    said = said.select(key, "fold", F.size("terms").alias("n_terms"), F.explode_outer("terms").alias("term"))
    met = said.join(everywhere, "term", "left").join(counted, ["fold", "class", "term"], "left")
    gain = F.sum(F.log(F.col("n_all") - F.coalesce("n", F.lit(0)) + 1)).alias("gain")
    known = met.groupBy(key, "fold", "n_terms", "class").agg(gain).checkpoint()

    bare = F.col("log_prior") + F.col("n_terms") * F.col("log_unseen")
    # The smallest of these has the highest score, then the first class.
    ranked = lambda score: F.struct((-F.round(score, SCORE_DECIMALS)).alias("rank"), "class_ord", "class")
    unknown = known.select("fold", "n_terms").distinct().join(models, "fold").groupBy("fold", "n_terms").agg(F.min(ranked(bare)).alias("bare"))
    best = known.join(models, ["fold", "class"], "left").groupBy(key, "fold", "n_terms").agg(F.min(F.when(F.col("log_prior").isNotNull(), ranked(bare + F.col("gain")))).alias("met"))
    return best.join(unknown, ["fold", "n_terms"], "left").select(key, F.least("met", "bare")["class"].alias("predicted"))


def classify_labelled_documents(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", label_col: str = "quality", prefix: str = "quality_"
) -> DataFrame:
    """Train on labelled documents and classify the documents without a label.

    Training set: documents whose labels row (same ``key``) has a non-null
    ``label_col``; the class is ``prefix`` + label, classes registered in
    ascending label order.  Text is the document text, null read as ''.
    Every document without a labels row or with a null label gets one row
    ``key, predicted, score`` (null when training has no terms).
    """
    label = F.col(label_col)
    lab = labels.where(label.isNotNull()).select(key, F.concat(F.lit(prefix), label.cast("string")).alias("class"), label.alias("class_ord"))
    train = docs.select(key, "text").join(lab, key)
    model = fit(train, term_counts(train))
    return predict(model, docs.select(key, "text").join(lab, key, "left_anti"), key)
