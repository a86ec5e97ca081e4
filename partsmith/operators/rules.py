"""Keyword rule on grammatical subjects, and the reports over its result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsmith.functions import trees as tr
from partsmith.operators.lookups import map_words, unique_lookup

RULE_CLASSES_ORDER = ["adversary", "target"]


def read_trees(units: DataFrame) -> DataFrame:
    """Replace ``tree`` by what the rule and the model read from it, each null without a tree.

    ``subject_words``: the grammatical subject; ``subject_nouns``: the nouns in it; ``other_words``: the words without noun
    phrases in subject position; ``whole_text``: all words, lower-cased.
    """
    tree = F.col("tree")
    return units.withColumns({name: F.when(tree.isNotNull(), value) for name, value in words_read(tree).items()}).drop("tree")


def words_read(tree: Column) -> dict[str, Column]:
    """The columns of ``read_trees``."""
    return {
        "subject_words": tr.subject_words(tree),
        "subject_nouns": tr.subject_nouns(tree),
        "other_words": tr.stripped_words(tree),
        "whole_text": F.lower(F.array_join(tr.words(tree), " ")),
    }


def packed_words(tree: Column) -> Column:
    """What ``classify_texts`` reads from a tree, in little space: its words once, and where the subject and the phrases to leave out are."""
    subject = tr.let(tr.subject_span(tree), lambda span: F.when(span["lo"] >= 0, tr.pack_span(span["lo"], span["hi"])))
    return F.struct(tr.pack_words(tr.words(tree)).alias("words"), subject.alias("subject"), tr.stripped_spans(tree).alias("left_out"))


def known_words(lexicon: DataFrame, lemmas: DataFrame) -> DataFrame:
    """``word, lemma, class``: each word that has a lemma or whose lemma is a keyword, with that keyword's class."""
    forms = unique_lookup(lemmas, "form", "lemma").select(F.col("form").alias("word"), F.coalesce("lemma", "form").alias("lemma"))
    keywords = unique_lookup(lexicon, "lemma", "class")
    plain = keywords.join(forms.select(F.col("word").alias("lemma")), "lemma", "left_anti").select(F.col("lemma").alias("word"), "lemma", "class")
    return forms.join(keywords, "lemma", "left").select("word", "lemma", "class").unionByName(plain)


def put_lemmas(words: Column, lemmas: Column) -> Column:
    """``words``, lower-cased, with those of ``lemmas`` (``pos, lemma``) in their places."""
    place = lambda pos, rank, word: F.struct(pos.alias("pos"), F.lit(rank).alias("rank"), word.alias("word"))
    lower = F.transform(words, lambda w, i: place(i, 1, F.lower(w)))
    # At each place the lemma comes first, if there is one.
    both = F.array_sort(F.concat(F.transform(lemmas, lambda x: place(x["pos"], 0, x["lemma"])), lower))
    replaced = tr.let(both, lambda xs: F.filter(xs, lambda x, i: (i == 0) | (F.get(xs, i - 1)["pos"] != x["pos"])))["word"]
    return F.when(F.size(lemmas) > 0, replaced).otherwise(F.transform(words, F.lower))


def classify_texts(texts: DataFrame, lexicon: DataFrame, lemmas: DataFrame) -> DataFrame:
    """What the rule and the model make of each text, from its ``text`` and ``read``, the ``packed_words`` of its tree.

    ``subject``: the grammatical subject.  ``subject_class``: the class that has keywords in it, null unless it is
    exactly one.  ``train_text``: the words without subjects, lemmatised one by one.  ``infer_text``: all words, looked up
    as one string.  All words are looked up in one pass.  Only those that the lookups know go on, a small part of all, and
    meet their text again; a table grouped by text isn't shuffled for it when the lookups are small.
    """
    # Said of both reads of the table, so that Spark shuffles it once.
    texts = texts.where(F.col("text").isNotNull())
    none = F.array().cast("array<string>")
    words = tr.unpack_words(F.col("read.words"))
    subject = F.col("read.subject")
    of_subject = lambda ws: F.coalesce(tr.span_words(ws, tr.span_lo(subject), tr.span_hi(subject)), none)
    others = lambda ws: F.coalesce(tr.words_outside(ws, F.col("read.left_out")), none)
    place = lambda of_subject: lambda w, i: F.struct(F.lit(of_subject).alias("of_subject"), i.alias("pos"), F.lower(w).alias("word"))
    said = tr.let(words, lambda ws: F.concat(F.transform(of_subject(ws), place(True)), F.transform(others(ws), place(False))))
    found = texts.select("text", F.explode(said).alias("said")).select("text", "said.*").join(known_words(lexicon, lemmas), "word")
    found = found.where(F.when(F.col("of_subject"), F.col("class").isNotNull()).otherwise(F.col("lemma") != F.col("word")))
    found = found.groupBy("text").agg(
        F.collect_set(F.when(F.col("of_subject"), F.col("class"))).alias("_hits"),
        F.collect_list(F.when(~F.col("of_subject"), F.struct("pos", "lemma"))).alias("_lemmas"),
    )
    met = texts.join(found, "text", "left").select(
        "text",
        F.array_join(tr.let(words, of_subject), " ").alias("subject"),
        F.when(F.size("_hits") == 1, F.get("_hits", F.lit(0))).alias("subject_class"),
        F.array_join(tr.let(tr.let(words, others), lambda ws: put_lemmas(ws, F.col("_lemmas"))), " ").alias("train_text"),
        F.lower(F.array_join(words, " ")).alias("whole_text"),
    )
    return inference_text(met, lemmas).drop("whole_text")


def said_lemmas(units: DataFrame, words_col: str, lemmas: DataFrame, key: str = "unit_key") -> DataFrame:
    """``key, lemma``: the words of each unit, lower-cased and lemmatised, each once."""
    forms = unique_lookup(lemmas, "form", "lemma").select("form", F.col("lemma").alias("_lemma"))
    words = units.select(key, F.explode(F.transform(words_col, F.lower)).alias("form")).distinct()
    return words.join(forms, "form", "left").select(key, F.coalesce("_lemma", "form").alias("lemma")).distinct()


def keyword_hits(units: DataFrame, lexicon: DataFrame, lemmas: DataFrame, key: str = "unit_key") -> DataFrame:
    """``key, lemma, class``: the keywords in each unit's subject, each once."""
    return said_lemmas(units, "subject_words", lemmas, key).join(unique_lookup(lexicon, "lemma", "class"), "lemma").select(key, "lemma", "class")


def subject_classify(units: DataFrame, lexicon: DataFrame, lemmas: DataFrame, key: str = "unit_key") -> DataFrame:
    """Add ``subject`` and ``rule_class`` to units as ``read_trees`` gives them.

    The subject's words are lower-cased and lemmatised; a class is hit when a
    word equals one of its keywords.  Exactly one class hit gives that class;
    both, neither, an empty subject or no tree give 'unclassified'.
    Garbage units and placeholders get null.
    """
    hits = keyword_hits(units, lexicon, lemmas, key).groupBy(key).agg(F.collect_set("class").alias("_hits"))
    rule = (
        F.when(F.col("is_garbage") | F.col("prereq_idx").isNull(), F.lit(None).cast("string"))
        .when(F.size("_hits") == 1, F.get("_hits", F.lit(0)))
        .otherwise("unclassified")
    )
    return units.join(hits, key, "left").withColumns({"subject": F.array_join("subject_words", " "), "rule_class": rule}).drop("_hits")


def class_distribution(units: DataFrame) -> DataFrame:
    """One row: all units, and units per rule class (null counted apart)."""
    rc = F.col("rule_class")
    return units.agg(
        F.count(F.lit(1)).alias("n_units"),
        F.count_if(rc == "adversary").alias("n_adversary"),
        F.count_if(rc == "target").alias("n_target"),
        F.count_if(rc == "unclassified").alias("n_unclassified"),
        F.count_if(rc.isNull()).alias("n_null"),
    )


def pattern_coverage(units: DataFrame) -> DataFrame:
    """One row: patterns, those fully classified, and those with an unclassified unit."""
    per = units.groupBy("pattern_id").agg(
        F.bool_or(F.coalesce(F.col("rule_class") == "unclassified", F.lit(False))).alias("_open")
    )
    return per.agg(
        F.count(F.lit(1)).alias("n_patterns"),
        F.count_if(~F.col("_open")).alias("n_classified"),
        F.count_if(F.col("_open")).alias("n_unclassified"),
    )


def seed_split(units: DataFrame) -> DataFrame:
    """Add ``role``: 'train' for rule-labelled units, 'predict' for unclassified.

    Units with a null rule class (garbage, placeholders) are left out.
    """
    rc = F.col("rule_class")
    role = F.when(rc.isin(*RULE_CLASSES_ORDER), "train").when(rc == "unclassified", "predict")
    return units.withColumn("role", role).where(F.col("role").isNotNull())


def lemma_normalize(df: DataFrame, lemmas: DataFrame, key: str = "text") -> DataFrame:
    """Add ``lemma_text``: each token lower-cased and lemmatised, rejoined in order."""
    out = map_words(df, key, tr.words(F.col("tree")), "_lem", lemmas, "form", "lemma")
    return out.withColumn("lemma_text", F.array_join(F.coalesce("_lem", F.array().cast("array<string>")), " ")).drop("_lem")


def inference_text(units: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Add ``infer_text``: the unit's ``whole_text``, looked up as one string.

    So a sentence is in practice unchanged; the subject is not removed.
    """
    whole = unique_lookup(lemmas, "form", "lemma").select(F.col("form").alias("whole_text"), F.col("lemma").alias("_lemma"))
    return units.join(whole, "whole_text", "left").withColumn("infer_text", F.coalesce("_lemma", "whole_text")).drop("_lemma")


def keyword_accuracy(units: DataFrame, hits: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per keyword: the units that it classifies, how their hand labels agree, and the units that another class blocks.

    ``units`` have ``rule_class`` and ``gold_label``; ``hits`` are their ``keyword_hits``.
    """
    used = hits.join(units.select("unit_key", "rule_class", "gold_label"), "unit_key")
    own, label = F.col("rule_class") == F.col("class"), F.col("gold_label")
    counts = used.groupBy("lemma").agg(
        F.count_if(own).alias("n_units"),
        F.count_if(own & (label == F.col("class"))).alias("n_correct"),
        F.count_if(own & label.isin(*RULE_CLASSES_ORDER) & (label != F.col("class"))).alias("n_wrong"),
        F.count_if(own & (label == "-")).alias("n_impossible"),
        F.count_if(F.col("rule_class") == "unclassified").alias("n_blocked"),
    )
    names = counts.columns[1:]
    return unique_lookup(lexicon, "lemma", "class").join(counts, "lemma", "left").select("lemma", "class", *(F.coalesce(n, F.lit(0)).alias(n) for n in names))


def keyword_candidates(units: DataFrame, read: DataFrame, hits: DataFrame, lemmas: DataFrame) -> DataFrame:
    """Nouns in the subjects of unclassified units without a keyword, with the units that have them and their hand labels.

    ``read`` holds the same units as ``read_trees`` gives them.
    """
    open_units = units.where("rule_class = 'unclassified'").select("unit_key", "gold_label").join(hits, "unit_key", "left_anti")
    nouns = said_lemmas(read, "subject_nouns", lemmas).withColumnRenamed("lemma", "word")
    label = F.col("gold_label")
    return nouns.join(open_units, "unit_key").groupBy("word").agg(
        F.count("*").alias("n_units"), F.count_if(label == "adversary").alias("n_adversary"), F.count_if(label == "target").alias("n_target")
    )
