"""The whole job as a graph of lazily built DataFrames.

``PartsPipeline`` holds the input tables and exposes every intermediate
table of the job as a property, built once per pipeline object from the
operators of this package.  Nothing runs until a property's DataFrame is
acted on, so a caller that needs only ``units`` never plans the model.

Stages of the job::

    catalog loads -> current catalog -> prerequisites -> sentences
      -> trees attached -> clause pieces -> keyed, numbered units   (unit_build)
      -> unit texts with their own trees, garbage flags              (unit_trees)
      -> subject rule                                                (rule stage)
      -> naive Bayes on the rule's leftovers, hand-label evaluation  (model stage)
      -> parts table, translations, nested parts list                (export)

Shuffles: one on ``raw_id`` (current catalog), lookups keyed by text (trees,
translations; hot keys looked up apart, see ``operators.joins``), one on
``pattern_id`` for the per-pattern facts and row numbers, one on ``term`` for
the model, and one on ``pattern_id`` for nesting.  Trees are read where they lie in
the parse log, so only what a step needs of them is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsmith.functions import trees as tr
from partsmith.functions.text import ABBREVIATIONS
from partsmith.operators import annotations as ann
from partsmith.operators import bayes
from partsmith.operators import catalog as cat
from partsmith.operators import evaluate as ev
from partsmith.operators import labels as lab
from partsmith.operators import lookups as lk
from partsmith.operators import parts as pt
from partsmith.operators import rules
from partsmith.operators import units as un
from partsmith.operators.joins import lookup_join
from partsmith.schemas import GARBAGE_LABELS, RULE_CLASSES
from partsmith.session import scratch_path
from partsmith.sources.tables import CatalogInputs

UNIT_BUILD_COLUMNS = [
    "row_id",
    "subset_class",
    "unit_key",
    "pattern_id",
    "prereq_id",
    "sent_id",
    "split_id",
    "pattern_ord",
    "prereq_idx",
    "sent_idx",
    "split_idx",
    "name",
    "prerequisite",
    "sent_label",
    "sentence",
    "split_label",
    "split_text",
]


# Columns the unit table carries besides those of ``unit_build``.
UNIT_EXTRA_COLUMNS = ["first_row_id", "has_tree", "unit_pos", "n_units", "subset_rank"]


# What the rule stage keeps of a unit: the keys, the text it is classified by, and what numbering it again needs.
CLASSIFIED_UNIT_COLUMNS = [
    "row_id",
    "unit_key",
    "pattern_id",
    "pattern_ord",
    "prereq_idx",
    "name",
    "parse_from",
    "unit_text",
    "is_garbage",
    "unit_pos",
    "n_units",
    "subset_rank",
]


@dataclass
class PipelineOptions:
    """Parameters of the job.

    ``garbage_labels``: split labels that mark a piece as garbage.
    ``classes``: rule classes in registration order (ties go to the first).
    ``src``/``dst``: language pair looked up in the translation memory.
    ``annotate_misses``: give unit texts without a stored tree a rule-based
    stand-in tree (``shallow_annotate``) before the unit trees are attached.
    ``abbreviations``: abbreviations that never end a sentence.
    ``all_texts``: make both of the model's texts for every unit with a tree, not only
    the one that training on the rule's labels needs.
    """

    garbage_labels: list[str] = field(default_factory=lambda: list(GARBAGE_LABELS))
    classes: list[str] = field(default_factory=lambda: list(RULE_CLASSES))
    src: str = "EN"
    dst: str = "JA"
    annotate_misses: bool = False
    abbreviations: list[str] = field(default_factory=lambda: list(ABBREVIATIONS))
    all_texts: bool = False


def text_to_predict() -> Column:
    """The text from which the model classifies a unit with a tree."""
    return F.coalesce("infer_text", F.lower("unit_text"))


class PartsPipeline:
    """Every table of the job, built lazily from ``CatalogInputs``.

    Tables that several actions of one job read (the sentences, the
    annotation store, the numbered units, the classified units, the training
    texts and the evaluated records) are saved in a fresh folder below the
    shared checkpoint folder when first built, so the small driver-side fetches
    (hot-key lists, model totals, reports) do not recompute the job from the
    raw tables.  Nothing stays cached in the session, so a later pipeline over
    the same folder sees rows that arrived in between.
    """

    def __init__(self, inputs: CatalogInputs, options: PipelineOptions | None = None):
        self.inputs = inputs
        self.options = options or PipelineOptions()
        # Where a job keeps its stages, so that they aren't saved a second time as shared tables.
        self.save_stage: Callable[[DataFrame, str], DataFrame] | None = None

    def keep(self, df: DataFrame, stage: str | None = None) -> DataFrame:
        """``df`` saved in a fresh folder, or as a stage of the job that runs, and read back."""
        if stage and self.save_stage:
            return self.save_stage(df, stage)
        path = scratch_path(df.sparkSession, "shared")
        df.write.option("compression", "zstd").parquet(path)
        return df.sparkSession.read.parquet(path)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Use ``df`` (for example a saved stage read back) as the table ``name``."""
        self.__dict__[name] = df
        return df

    def has(self, name: str) -> bool:
        """Whether the table ``name`` was built or given."""
        return name in self.__dict__

    def forget(self, *names: str) -> None:
        """Build the named tables anew when they are next used, as their inputs have changed."""
        for name in names:
            self.__dict__.pop(name, None)

    # --- lookup tables ------------------------------------------------------

    @cached_property
    def lookup_report(self) -> DataFrame:
        """Keys occurring more than once in the lookup tables (``lookup_key_check``)."""
        i = self.inputs
        return lk.lookup_key_check(
            {
                "lexicon": (i.lexicon, "lemma", "class"),
                "lemmas": (i.lemmas, "form", "lemma"),
                "tag_lexicon": (i.tag_lexicon, "word", "tag"),
            }
        )

    def validate_lookups(self) -> None:
        """Fail when a lookup key has conflicting values."""
        lk.assert_no_conflicts(self.lookup_report)

    # --- catalog to units ---------------------------------------------------

    @cached_property
    def current(self) -> DataFrame:
        return cat.catalog_current(self.inputs.attack_patterns)

    @cached_property
    def prereqs(self) -> DataFrame:
        return cat.prereq_explode(self.current)

    @cached_property
    def sentences(self) -> DataFrame:
        """Sentences of the current catalog; kept, as the hot-key fetch and the
        tree lookup both read them."""
        return self.keep(cat.sentence_split(self.prereqs, self.options.abbreviations))

    @cached_property
    def latest_parses(self) -> DataFrame:
        """The annotation store before it is saved."""
        store = ann.parse_latest(self.inputs.parse_log.withColumn("tree", tr.pack_tree(F.col("tree"))))
        return store.withColumn("tree", tr.unpack_tree(F.col("tree")))

    @cached_property
    def parse_store(self) -> DataFrame:
        """The annotation store: latest successful tree per distinct text."""
        return self.keep(self.latest_parses)

    def read_store(self, read: Callable[[Column], Column]) -> DataFrame:
        """``text, tree`` of the annotation store, with ``read`` of the tree in its place.

        Trees are read before their texts are dealt to tasks, so they are never shuffled whole.  Later steps find equal texts
        together and needn't shuffle them again."""
        if self.has("parse_store"):
            part = F.when(F.col("tree").isNotNull(), read(F.col("tree")))
            return self.parse_store.select("text", part.alias("tree")).repartition("text")
        return ann.latest_trees(self.inputs.parse_log, read)

    @cached_property
    def attached(self) -> DataFrame:
        return ann.parse_attach(self.sentences, self.parse_store)

    @cached_property
    def coordinated(self) -> DataFrame:
        return un.coordination_detect(self.attached)

    @cached_property
    def pieces(self) -> DataFrame:
        """Clause pieces of every sentence, with ``has_tree``.  Only the part of a tree that tells them is shuffled,
        and each prerequisite and sentence is on its first piece only."""
        once = un.texts_once(self.sentences.withColumn("split_idx", F.lit(None))).drop("split_idx")
        read = self.read_store(tr.top_part).select("text", F.col("tree").alias("top"))
        split = lookup_join(once, read, "sentence", "text").withColumns({"has_tree": F.col("top").isNotNull(), "sent_label": F.col("top.sent_label")})
        return un.texts_once(un.clause_explode(split, F.col("top.pieces")).drop("top"))

    @cached_property
    def keyed(self) -> DataFrame:
        return un.hierarchical_ids(self.pieces)

    @cached_property
    def split_units(self) -> DataFrame:
        """The clause pieces, saved before they are numbered, as numbering reads them more than once."""
        return self.keep(self.pieces)

    @cached_property
    def units_with_facts(self) -> DataFrame:
        """Units with subset class, position in pattern, global row id and first row id."""
        return un.hierarchical_ids(un.texts_again(un.number_units(self.split_units)))

    @cached_property
    def numbered(self) -> DataFrame:
        """The unit table (``unit_build``) before it is saved, plus ``first_row_id``, ``has_tree``
        (whether the unit's sentence has a stored tree) and the per-pattern
        facts that numbering needs (``unit_pos``, ``n_units``, ``subset_rank``)."""
        return self.units_with_facts.select(*UNIT_BUILD_COLUMNS, *UNIT_EXTRA_COLUMNS)

    @cached_property
    def units(self) -> DataFrame:
        return self.keep(self.numbered)

    @cached_property
    def pattern_subsets(self) -> DataFrame:
        """``pattern_id, pattern_ord, subset_class, first_row_id``: one row per
        current pattern (its first unit)."""
        return self.units.where(F.col("row_id") == F.col("first_row_id")).select(
            "pattern_id", "pattern_ord", "subset_class", "first_row_id"
        )

    # --- unit texts and trees ----------------------------------------------

    @cached_property
    def unit_texts(self) -> DataFrame:
        return un.unit_text_select(self.units)

    @cached_property
    def unit_tree_store(self) -> DataFrame:
        """The store used for unit texts; with ``annotate_misses`` it also
        holds stand-in trees for the unit texts it lacks."""
        if not self.options.annotate_misses:
            return self.parse_store
        misses = self.unit_texts.select(F.col("unit_text").alias("text")).where(F.col("text").isNotNull())
        missing = misses.join(self.parse_store.select("text"), "text", "left_anti").distinct()
        stand_in = ann.shallow_annotate(missing, self.inputs.tag_lexicon)
        return self.parse_store.select("text", "tree").unionByName(stand_in.select("text", "tree"))

    @cached_property
    def flagged_units(self) -> DataFrame:
        """``CLASSIFIED_UNIT_COLUMNS`` of every unit, and what a caller added to the unit table.  Of a unit's texts, only ``unit_text`` goes on."""
        units = un.garbage_flag(self.unit_texts, self.options.garbage_labels)
        added = [name for name in self.units.columns if name not in UNIT_BUILD_COLUMNS + UNIT_EXTRA_COLUMNS]
        return units.select(*CLASSIFIED_UNIT_COLUMNS, *added)

    @cached_property
    def unit_trees(self) -> DataFrame:
        """``flagged_units`` with the tree of each unit's text; the unit table has the longer texts by ``unit_key``."""
        if self.has("parse_store") or self.options.annotate_misses:
            return ann.attach_tree(self.flagged_units, "unit_text", self.unit_tree_store.select("text", "tree"))
        # Without a saved store, each tree is shuffled once, on its way from the log to the units.
        latest = ann.latest_trees(self.inputs.parse_log, tr.pack_tree)
        return lookup_join(self.flagged_units, latest, "unit_text", "text").withColumn("tree", tr.unpack_tree(F.col("tree")))

    @cached_property
    def sentence_and_unit_texts(self) -> DataFrame:
        """One row per use of a text: every non-null sentence and unit text."""
        s = self.sentences.select(F.col("sentence").alias("text"))
        u = self.unit_texts.select(F.col("unit_text").alias("text"))
        return s.unionByName(u).where(F.col("text").isNotNull())

    @cached_property
    def parse_misses(self) -> DataFrame:
        return ann.parse_misses(self.sentence_and_unit_texts, self.parse_store, self.inputs.parse_log)

    # --- rule stage ---------------------------------------------------------

    @cached_property
    def text_classes(self) -> DataFrame:
        """What the rule and the model make of each text with a tree (``rules.classify_texts``)."""
        read = rules.packed_words
        if self.has("unit_trees"):
            used = self.unit_trees.where(F.col("unit_text").isNotNull() & F.col("tree").isNotNull())
            texts = used.select(F.col("unit_text").alias("text"), read(F.col("tree")).alias("tree")).dropDuplicates(["text"])
        elif self.options.annotate_misses:
            texts = self.unit_tree_store.select("text", read(F.col("tree")).alias("tree"))
        else:
            texts = self.read_store(read)
        return rules.classify_texts(texts.withColumnRenamed("tree", "read"), self.inputs.lexicon, self.inputs.lemmas)

    @cached_property
    def classified(self) -> DataFrame:
        """Units with ``subject``, ``rule_class`` and the model's texts beside ``CLASSIFIED_UNIT_COLUMNS``.

        Trees are read once for each text, and units meet only what the rule and the model need
        from them: ``train_text`` (subject removed, words
        lemmatised) for units the rule labelled, and ``infer_text`` (all words,
        looked up whole) for units it left unclassified, null if it is the unit's text in
        lower case (``text_to_predict`` gives it).  ``unit_has_tree`` records whether the unit had a tree.
        """
        units = self.unit_trees.select(*CLASSIFIED_UNIT_COLUMNS) if self.has("unit_trees") else self.flagged_units
        every, tree = F.lit(self.options.all_texts), F.col("unit_has_tree")
        c = lookup_join(units, self.text_classes.withColumn("unit_has_tree", F.lit(True)), "unit_text", "text")
        rule = F.when(~F.col("is_garbage") & F.col("prereq_idx").isNotNull(), F.coalesce("subject_class", F.lit("unclassified")))
        c = c.withColumns({"unit_has_tree": F.coalesce(tree, F.lit(False)), "rule_class": rule})
        trains = tree & (every | F.col("rule_class").isin(*self.options.classes))
        predicts = tree & (every | (F.col("rule_class") == "unclassified"))
        c = c.withColumns({"train_text": F.when(trains, F.col("train_text")), "infer_text": F.when(predicts & (F.col("infer_text") != F.lower("unit_text")), F.col("infer_text"))})
        c = c.withColumns({"subset_class": un.subset_rank_to_name(F.col("subset_rank")), "first_row_id": F.col("row_id") - F.col("unit_pos")})
        return self.keep(c.drop("subject_class"), "classified_by_subject")

    @cached_property
    def read_units(self) -> DataFrame:
        """``unit_key`` of the units with the words and nouns of their subjects, for reviews of the keywords."""
        read = self.read_store(lambda tree: F.struct(tr.subject_words(tree).alias("subject_words"), tr.subject_nouns(tree).alias("subject_nouns")))
        units = self.unit_texts.select("unit_key", "unit_text")
        return self.keep(lookup_join(units, read.select("text", "tree.*"), "unit_text", "text").drop("unit_text"))

    @cached_property
    def seeds(self) -> DataFrame:
        return rules.seed_split(self.classified)

    # --- model stage --------------------------------------------------------

    @cached_property
    def train_set(self) -> DataFrame:
        """``unit_key, row_id, class, class_ord, text``: subject removed, words lemmatised."""
        classes = self.options.classes
        t = self.seeds.where((F.col("role") == "train") & F.col("unit_has_tree"))
        ords = F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("rule_class")) - 1
        return self.keep(
            t.select(
                "unit_key",
                "row_id",
                F.col("rule_class").alias("class"),
                ords.cast("int").alias("class_ord"),
                F.col("train_text").alias("text"),
            )
        )

    @cached_property
    def term_counts(self) -> DataFrame:
        return self.keep(bayes.term_counts(self.train_set, "unit_key"))

    @cached_property
    def class_terms(self) -> DataFrame:
        """``class, term, n``: all that the model and its summary need of the training texts' terms."""
        return self.keep(bayes.term_counts(self.train_set))

    @cached_property
    def vocabulary(self) -> DataFrame:
        return bayes.vocabulary(self.class_terms)

    @cached_property
    def summary(self) -> DataFrame:
        return bayes.summary(self.train_set, self.class_terms, self.options.classes)

    @cached_property
    def model(self) -> bayes.NaiveBayesModel:
        return bayes.fit(self.train_set, self.class_terms)

    @cached_property
    def predict_docs(self) -> DataFrame:
        """``unit_key, text``: inference texts of units awaiting the model."""
        p = self.seeds.where((F.col("role") == "predict") & F.col("unit_has_tree"))
        return p.select("unit_key", text_to_predict().alias("text"))

    @cached_property
    def scores(self) -> DataFrame:
        return bayes.score(self.model, self.predict_docs, "unit_key")

    @cached_property
    def predicted(self) -> DataFrame:
        """``unit_key, bayes_class`` of the units with a text for the model."""
        return bayes.predict(self.model, self.predict_docs, "unit_key").select("unit_key", F.col("predicted").alias("bayes_class"))

    @cached_property
    def predictions(self) -> DataFrame:
        """``unit_key, bayes_class``: one row per unit with role 'predict'."""
        awaiting = self.seeds.where(F.col("role") == "predict").select("unit_key")
        return awaiting.join(self.predicted, "unit_key", "left")

    @cached_property
    def fallback(self) -> DataFrame:
        """Classified units with ``bayes_class`` and ``final_class``."""
        unclassified = F.coalesce(F.col("rule_class") == "unclassified", F.lit(False))
        read = ["first_row_id", "unit_pos", "n_units", "subset_rank", "sentence", "subject", *([] if self.options.all_texts else ["train_text", "infer_text"])]
        joined = self.classified.drop(*read).join(self.predicted, "unit_key", "left")
        return joined.withColumn("bayes_class", F.when(unclassified, F.col("bayes_class"))).withColumn(
            "final_class", F.when(unclassified, F.col("bayes_class")).otherwise(F.col("rule_class"))
        )

    # --- hand labels and evaluation ----------------------------------------

    @cached_property
    def merged_labels(self) -> DataFrame:
        return lab.gold_labels_merge(self.inputs.gold_labels)

    @cached_property
    def labelled(self) -> DataFrame:
        return lab.gold_label_join(self.fallback, self.merged_labels)

    @cached_property
    def records(self) -> DataFrame:
        return self.keep(ev.eval_records(self.labelled), "classified_by_bayes")

    @cached_property
    def eval_by_subset(self) -> DataFrame:
        return ev.eval_by_subset(self.records)

    @cached_property
    def eval_patterns(self) -> DataFrame:
        return ev.eval_patterns(self.records)

    @cached_property
    def n_patterns(self) -> DataFrame:
        """One row: the number of current patterns (each has at least one unit)."""
        return self.pattern_subsets.agg(F.count(F.lit(1)).alias("n_patterns"))

    @cached_property
    def eval_overall(self) -> DataFrame:
        return ev.eval_overall(self.eval_by_subset, self.eval_patterns, self.n_patterns)

    # --- export -------------------------------------------------------------

    @cached_property
    def parts(self) -> DataFrame:
        return pt.class_resolve(self.records)

    @cached_property
    def translation_memory(self) -> DataFrame:
        return pt.translation_memory_latest(self.inputs.translations)

    @cached_property
    def translated(self) -> DataFrame:
        o = self.options
        known = self.has("translation_memory")
        memory = self.translation_memory if known else pt.translation_memory_latest(self.inputs.translations, (o.src, o.dst))
        return pt.translation_join(self.parts, memory, o.src, o.dst)

    @cached_property
    def translation_misses(self) -> DataFrame:
        return pt.translation_misses(self.translated)

    @cached_property
    def nested(self) -> DataFrame:
        """One row per current pattern with its adversary, then target, items."""
        patterns = self.units.where(F.col("row_id") == F.col("first_row_id")).select("pattern_id", "name", "first_row_id")
        return pt.parts_nest(patterns, self.translated)
