"""Entry points: one function per query, each taking ``(spark, folder)``.

``folder`` holds the input tables as ``<folder>/<name>.parquet``.  Every
function builds the job's pipeline over the whole tables and returns one
DataFrame; functions that save or write something do it below a fresh
folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmith.functions import trees as tr
from partsmith.operators import annotations as ann
from partsmith.operators import bayes
from partsmith.operators import evaluate as ev
from partsmith.operators import labels as lab
from partsmith.operators import parts as pt
from partsmith.operators import rules
from partsmith.operators import units as un
from partsmith.operators.catalog import new_rows
from partsmith.plans import jobs
from partsmith.plans.history import CatalogHistory
from partsmith.plans.pipeline import UNIT_BUILD_COLUMNS, PartsPipeline, PipelineOptions, text_to_predict
from partsmith.schemas import SUBSET_ORDER
from partsmith.session import scratch_path
from partsmith.sources.tables import read_inputs, read_table


def pipeline(spark: SparkSession, folder: str, options: PipelineOptions | None = None) -> PartsPipeline:
    """The job's pipeline over the tables of ``folder``."""
    return PartsPipeline(read_inputs(spark, folder), options)


def _save_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh scratch folder and read it back."""
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


# --- catalog, prerequisites, sentences ------------------------------------


def catalog_current(spark: SparkSession, folder: str) -> DataFrame:
    """The current catalog (latest load of each pattern), written as a table."""
    return _save_table(pipeline(spark, folder).current, "catalog_current")


def prereq_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per kept, cleaned prerequisite; a placeholder for a pattern with none."""
    return pipeline(spark, folder).prereqs.select("pattern_id", "pattern_ord", "name", "prereq_idx", "prerequisite")


def sentence_split(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences of each prerequisite, numbered within it."""
    return pipeline(spark, folder).sentences.select("pattern_id", "prereq_idx", "sent_idx", "prerequisite", "sentence")


# --- annotation store -------------------------------------------------------


def parse_latest(spark: SparkSession, folder: str) -> DataFrame:
    """The annotation store (latest successful tree per text), written as a table."""
    return pipeline(spark, folder).parse_store.select("text", "tree", "parser", "parsed_at", "n_attempts")


def parse_store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The annotation store after later parser runs, written as a table beside the attempts that were new."""
    log = read_table(spark, folder, "parse_log")
    new = _save_table(new_rows(log, read_table(spark, folder, "new_parses"), "parse_id"), "parse_attempts")
    return _save_table(ann.parse_store_upsert(log, new), "parse_store")


def parse_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Every sentence with its stored tree, if any."""
    return pipeline(spark, folder).attached.select("pattern_id", "prereq_idx", "sent_idx", "sentence", "tree", "has_tree")


def parse_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct sentence and unit texts that have no stored tree."""
    return pipeline(spark, folder).parse_misses.select("text", "n_uses", "failed")


def shallow_annotate(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based stand-in trees for the texts without a stored tree."""
    p = pipeline(spark, folder)
    return ann.shallow_annotate(p.parse_misses.select("text"), p.inputs.tag_lexicon).select("text", "tree")


# --- tree walks over the store -----------------------------------------------


def subject_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The grammatical subject of each stored tree."""
    store = pipeline(spark, folder).parse_store
    return store.select("text", tr.subject_text(F.col("tree")).alias("subject"))


def subject_strip(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored tree's words without its subject-position noun phrases."""
    store = pipeline(spark, folder).parse_store
    return store.select("text", F.array_join(tr.stripped_words(F.col("tree")), " ").alias("stripped"))


def content_word_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored tree's content words (nouns, verbs, adjectives, adverbs)."""
    store = pipeline(spark, folder).parse_store
    return store.select("text", F.array_join(tr.content_words(F.col("tree")), " ").alias("content"))


def lemma_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored tree's words, lower-cased and lemmatised one by one."""
    p = pipeline(spark, folder)
    return rules.lemma_normalize(p.parse_store.select("text", "tree"), p.inputs.lemmas).select("text", "lemma_text")


# --- units ----------------------------------------------------------------------


def coordination_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Top-node label and direct conjunction count of each sentence."""
    return pipeline(spark, folder).coordinated.select("pattern_id", "prereq_idx", "sent_idx", "sent_label", "n_cc")


def clause_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per piece of each coordinated sentence, else one row per sentence."""
    return pipeline(spark, folder).pieces.select(
        "pattern_id", "prereq_idx", "sent_idx", "split_idx", "sent_label", "split_label", "split_text"
    )


def hierarchical_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dash-joined display keys of every unit."""
    return pipeline(spark, folder).keyed.select("pattern_id", "prereq_id", "sent_id", "split_id", "unit_key")


def subset_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each current pattern's subset: how far its prerequisites were split."""
    return pipeline(spark, folder).pattern_subsets.select("pattern_id", "pattern_ord", "subset_class")


def global_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Dense row numbers in subset order, then catalog order."""
    return pipeline(spark, folder).units.select("row_id", "unit_key", "subset_class")


def unit_text_select(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit's finest text, the one that is parsed and classified."""
    return pipeline(spark, folder).unit_texts.select("unit_key", "parse_from", "unit_text")


def unit_build(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the keyed, numbered unit table, written partitioned by subset."""
    p = pipeline(spark, folder)
    root = scratch_path(spark, "unit_build")
    return jobs.unit_build_job(p, jobs.StageRuns(f"{root}/stages"), f"{root}/units").rows


def garbage_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag units that are bare conjunction or punctuation pieces."""
    p = pipeline(spark, folder)
    return un.garbage_flag(p.units, p.options.garbage_labels).select("unit_key", "split_label", "is_garbage")


def garbage_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Units without the flagged garbage pieces."""
    p = pipeline(spark, folder)
    return un.garbage_filter(un.garbage_flag(p.units, p.options.garbage_labels)).select("unit_key", "row_id", "subset_class")


def unit_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Job: each unit's own tree and garbage flag, saved as a stage."""
    p = pipeline(spark, folder)
    res = jobs.unit_trees_job(p, jobs.StageRuns(f"{scratch_path(spark, 'unit_trees')}/stages"))
    return res.rows.select("unit_key", "parse_from", "unit_text", "tree", "is_garbage")


# --- rule stage -------------------------------------------------------------------


def subject_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit's class by keywords in its grammatical subject."""
    return pipeline(spark, folder).classified.select("unit_key", "subject", "rule_class")


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """One row: all units and units per rule class."""
    return rules.class_distribution(pipeline(spark, folder).classified)


def pattern_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """One row: patterns fully classified by the rule, and the others."""
    return rules.pattern_coverage(pipeline(spark, folder).classified)


def rule_classify_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the rule stage saved with an empty hand-label column, with its reports."""
    p = pipeline(spark, folder)
    return jobs.rule_classify_job(p, jobs.StageRuns(f"{scratch_path(spark, 'rule_stage')}/stages")).rows


def seed_split(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-labelled training units and unclassified units awaiting the model."""
    return pipeline(spark, folder).seeds.select("unit_key", "rule_class", "role")


# --- model stage --------------------------------------------------------------------


def inference_text(spark: SparkSession, folder: str) -> DataFrame:
    """The text each unit with a tree is classified from by the model."""
    p = pipeline(spark, folder)
    withtree = p.unit_trees.where(F.col("tree").isNotNull())
    return rules.inference_text(rules.read_trees(withtree), p.inputs.lemmas).select("unit_key", "infer_text")


def nb_train_set(spark: SparkSession, folder: str) -> DataFrame:
    """The model's training texts."""
    return pipeline(spark, folder).train_set.select("unit_key", "class", "class_ord", "text")


def nb_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bag of words of each training text."""
    return pipeline(spark, folder).term_counts.select("unit_key", "class", "term", "n")


def nb_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Training terms per class and overall, with total occurrences."""
    return pipeline(spark, folder).vocabulary.select("class", "term", "n_cw")


def nb_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Texts, term occurrences and distinct terms per class and over all classes."""
    return pipeline(spark, folder).summary.select("class", "n_texts", "n_words", "vocabulary")


def nb_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The fitted model as a long table, saved as model tables."""
    model = pipeline(spark, folder).model
    saved = bayes.save_model(model, scratch_path(spark, "nb_model"))
    return saved.long_table()


def nb_score(spark: SparkSession, folder: str) -> DataFrame:
    """Each awaiting text's score against every class."""
    return pipeline(spark, folder).scores.select("unit_key", "class", "score")


def nb_predict(spark: SparkSession, folder: str) -> DataFrame:
    """The model's class for each unit awaiting it."""
    return pipeline(spark, folder).predictions.select("unit_key", "bayes_class")


def nb_fallback_classify(spark: SparkSession, folder: str) -> DataFrame:
    """The rule's class, or the model's where the rule abstained."""
    return pipeline(spark, folder).fallback.select("unit_key", "rule_class", "bayes_class", "final_class")


def nb_text_classify(spark: SparkSession, folder: str) -> DataFrame:
    """The same classifier trained on labelled documents, predicting the rest."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels")
    return bayes.classify_labelled_documents(docs, labels)


# --- hand labels and evaluation ----------------------------------------------------


def gold_labels_merge(spark: SparkSession, folder: str) -> DataFrame:
    """One current hand label per unit key, written as a table."""
    merged = pipeline(spark, folder).merged_labels.select("unit_key", "gold_label", "labeled_at", "n_rows", "relabelled")
    return _save_table(merged, "gold_labels")


def gold_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit's current hand label."""
    return pipeline(spark, folder).labelled.select("unit_key", "gold_label", "labeled_by")


def gold_label_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Hand-label keys that name no current unit."""
    p = pipeline(spark, folder)
    return lab.gold_label_orphans(p.inputs.gold_labels, p.units).select("unit_key", "n_rows", "last_labeled_at")


def labeling_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Units that need a hand label and have none, written as a CSV sheet."""
    sheet = lab.labeling_sheet(pipeline(spark, folder).labelled)
    path = scratch_path(spark, "labeling_sheet")
    return lab.write_sheet(sheet, path)


def eval_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each unit's final class scored against its hand label."""
    return pipeline(spark, folder).records.select("unit_key", "subset_class", "final_class", "gold_label", "evaluation", "method")


def eval_by_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluation counts and accuracy per subset."""
    return pipeline(spark, folder).eval_by_subset.select(
        "subset_class",
        "records",
        "impossible",
        "subject_correct",
        "subject_uncorrect",
        "bayes_correct",
        "bayes_uncorrect",
        "unlabelled",
        "accuracy",
    )


def eval_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Wholly correct, wrong and unlabellable patterns per subset."""
    return pipeline(spark, folder).eval_patterns.select(
        "subset_class", "patterns_correct", "patterns_uncorrect", "patterns_impossible"
    )


def eval_overall(spark: SparkSession, folder: str) -> DataFrame:
    """One-row evaluation totals."""
    return pipeline(spark, folder).eval_overall


def annotator_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per annotator of the current hand labels, agreement with the final classes."""
    return ev.annotator_accuracy(pipeline(spark, folder).records).select(
        "annotator", "n_units", "impossible", "correct", "uncorrect", "accuracy"
    )


def bayes_classify_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job: the model stage with its evaluation, saved, with its reports."""
    p = pipeline(spark, folder)
    return jobs.bayes_classify_job(p, jobs.StageRuns(f"{scratch_path(spark, 'model_stage')}/stages")).rows


# --- export -----------------------------------------------------------------------


def class_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """The clean parts table, saved as a stage."""
    p = pipeline(spark, folder)
    runs = jobs.StageRuns(f"{scratch_path(spark, 'parts')}/stages")
    return runs.save(p.parts, "parts").select("row_id", "unit_key", "pattern_id", "pattern_ord", "name", "prerequisite", "class")


def translation_memory_latest(spark: SparkSession, folder: str) -> DataFrame:
    """One usable translation per text and language pair."""
    return pipeline(spark, folder).translation_memory.select("text", "src", "dst", "translated", "created_at", "n_entries")


def translation_memory_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The translation memory after later translator runs, written as a table beside the entries that were new."""
    entries = read_table(spark, folder, "translations")
    new = _save_table(new_rows(entries, read_table(spark, folder, "new_translations"), "entry_id"), "translation_entries")
    return _save_table(pt.translation_memory_upsert(entries, new), "translation_memory")


def shared_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Prerequisites that several patterns have in common, to link their attack trees."""
    return pt.shared_parts(pipeline(spark, folder).parts)


def translation_join(spark: SparkSession, folder: str) -> DataFrame:
    """Each parts-table text with its Japanese translation."""
    return pipeline(spark, folder).translated.select("unit_key", "prerequisite", "text_ja")


def translation_misses(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct parts-table texts without a usable translation."""
    return pipeline(spark, folder).translation_misses.select("text", "n_rows")


def parts_nest(spark: SparkSession, folder: str) -> DataFrame:
    """The nested parts list: one row per current pattern."""
    return pipeline(spark, folder).nested.select(*jobs.NESTED_COLUMNS)


def parts_export_job(spark: SparkSession, folder: str) -> DataFrame:
    """Job: export stages, from the model stage to the written parts list."""
    p = pipeline(spark, folder)
    root = scratch_path(spark, "parts_export")
    return jobs.parts_export_job(p, jobs.StageRuns(f"{root}/stages"), f"{root}/parts_xml").rows


def catalog_to_parts(spark: SparkSession, folder: str) -> DataFrame:
    """The whole job: raw catalog loads to the classified, translated parts list."""
    p = pipeline(spark, folder)
    return jobs.catalog_to_parts(p, scratch_path(spark, "catalog_to_parts")).rows


# --- releases ------------------------------------------------------------------------


def history(spark: SparkSession, folder: str) -> CatalogHistory:
    """The parts lists after each release of the folder's catalog."""
    return CatalogHistory(read_inputs(spark, folder))


def parts_incremental_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The parts list after each release, to check the stream batch by batch."""
    return history(spark, folder).parts_lists().select("release", *jobs.NESTED_COLUMNS)


def unit_class_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Units whose final class a release load changed, for review."""
    return history(spark, folder).class_changes()


def parts_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Job: merge later parser and translator answers and deliver only the patterns that changed."""
    old, merged = pipeline(spark, folder), read_inputs(spark, folder)
    merged.parse_log = merged.parse_log.unionByName(new_rows(merged.parse_log, read_table(spark, folder, "new_parses"), "parse_id"))
    merged.translations = merged.translations.unionByName(new_rows(merged.translations, read_table(spark, folder, "new_translations"), "entry_id"))
    new = PartsPipeline(merged)
    # Both lists rest on the same catalog.
    new.replace("sentences", old.sentences)
    return jobs.refresh_parts(old, new, scratch_path(spark, "parts_refresh"))


# --- reviews of the rule, the model and the labels ---------------------------------------


def nb_cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    """How often the model finds the rule's class for texts that it wasn't trained on, in five folds."""
    train = pipeline(spark, folder).train_set.withColumn("fold", (F.col("row_id") % 5).cast("int"))
    found = train.select("unit_key", "fold", "class").join(bayes.predict_left_out(train, train, "unit_key"), "unit_key")
    counts = _save_table(found.groupBy("fold", "class", "predicted").agg(F.count("*").alias("n_texts")), "cross_validation")
    right = F.sum(F.when(F.col("class") == F.col("predicted"), F.col("n_texts")).otherwise(0)) / F.sum("n_texts")
    jobs.report(jobs.JobResult(counts), "cross_validation", counts.rollup("fold").agg(right.alias("accuracy")))
    return counts


def hand_label_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Job: train the model on the hand labels and classify all units with it, to compare it with the present classes."""
    p = pipeline(spark, folder, PipelineOptions(all_texts=True))
    units = p.records.where(F.col("unit_has_tree") & ~F.col("is_garbage"))
    ords = F.array_position(F.array(*map(F.lit, p.options.classes)), F.col("gold_label"))
    labelled = F.col("gold_label").isin(*p.options.classes)
    units = units.withColumn("fold", F.when(labelled, F.col("row_id") % 5).cast("int"))
    train = p.keep(units.where("fold is not null").select("unit_key", "fold", F.col("gold_label").alias("class"), ords.alias("class_ord"), F.col("train_text").alias("text")))
    bayes.save_model(bayes.fit(train, bayes.term_counts(train)), scratch_path(spark, "hand_label_model"))
    predicted = bayes.predict_left_out(train, units.select("unit_key", "fold", text_to_predict().alias("text")), "unit_key")
    result = _save_table(units.join(predicted, "unit_key").select("unit_key", "fold", "gold_label", "predicted", "final_class"), "hand_label_classify")
    share = lambda name: F.avg(F.coalesce(F.col(name) == F.col("gold_label"), F.lit(False)).cast("int")).alias(name)
    jobs.report(jobs.JobResult(result), "accuracy_on_hand_labels", result.where("fold is not null").agg(share("predicted"), share("final_class")))
    return result


def keyword_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per subject keyword, how many units it classifies and how often hand labels agree."""
    p = pipeline(spark, folder)
    units = lab.gold_label_join(p.classified, p.merged_labels).where("not is_garbage and prereq_idx is not null")
    hits = rules.keyword_hits(p.read_units, p.inputs.lexicon, p.inputs.lemmas)
    return rules.keyword_accuracy(units, hits, p.inputs.lexicon)


def keyword_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Subject nouns that the keyword lists don't know, with hand-label counts."""
    p = pipeline(spark, folder)
    units = lab.gold_label_join(p.classified, p.merged_labels)
    hits = rules.keyword_hits(p.read_units, p.inputs.lexicon, p.inputs.lemmas)
    return rules.keyword_candidates(units, p.read_units, hits, p.inputs.lemmas)


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Units that annotators label differently, with the votes for each label."""
    p = pipeline(spark, folder)
    return lab.label_conflicts(p.inputs.gold_labels, p.unit_trees, p.merged_labels)


def label_priorities(spark: SparkSession, folder: str) -> DataFrame:
    """The texts to label by hand next: those that the model is least sure of come first."""
    p = pipeline(spark, folder)
    return lab.label_priorities(lab.labeling_sheet(p.labelled), p.scores)


# --- lookups ------------------------------------------------------------------------


def lookup_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lookup keys; fails when a key has conflicting values."""
    p = pipeline(spark, folder)
    p.validate_lookups()
    return p.lookup_report.select("table", "key", "n_rows", "n_values", "conflict")
