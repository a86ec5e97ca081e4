"""Whole jobs: chain the pipeline's stages, save each stage, report.

Each job saves its stage table as a new run (``<root>/<stage>/run_id=<id>``,
Parquet by default) and continues from the saved copy.  Reading the saved
stage back cuts the lineage: later stages, reports and a retried task after
a lost executor start from the stage files instead of recomputing the job
from the raw tables.  Folders live below a root that the caller names; the
query entry points use a fresh folder under the session's
``spark.checkpoint.dir``.

Reports are small aggregate tables.  They are printed as JSON lines and returned
with the job's rows.
"""

from __future__ import annotations

import datetime
import json
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmith.operators import labels as lab
from partsmith.operators import lookups as lk
from partsmith.operators import rules
from partsmith.operators import subsets as sb
from partsmith.plans.pipeline import UNIT_BUILD_COLUMNS, UNIT_EXTRA_COLUMNS, PartsPipeline, PipelineOptions
from partsmith.plans.services import Services
from partsmith.sources import stages as st
from partsmith.sources import subset_files as sf
from partsmith.sources import xml_docs as xd
from partsmith.sources.tables import CatalogInputs

RULE_STAGE_COLUMNS = ["row_id", "unit_key", "subset_class", "unit_text", "is_garbage", "rule_class", "gold_label"]
MODEL_STAGE_COLUMNS = [
    "row_id",
    "unit_key",
    "subset_class",
    "unit_text",
    "is_garbage",
    "rule_class",
    "bayes_class",
    "final_class",
    "gold_label",
    "evaluation",
]
NESTED_COLUMNS = ["pattern_id", "name", "first_row_id", "items"]


def new_run_id() -> str:
    """A run id: the UTC time as ``YYYYmmdd_HHMMSS``."""
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d_%H%M%S")


@dataclass
class StageRuns:
    """Saves stage tables as runs below ``root``.

    All stages of one job share ``run_id``, and a run folder is never overwritten.
    Without a chosen id, the first save takes the next free one.  A stage that one of the
    runs ``resume`` holds complete is read from there instead (the first that has it).
    """

    root: str
    run_id: str | None = None
    fmt: str = "parquet"
    resume: tuple[str, ...] = ()
    saved: dict[str, str] = field(default_factory=dict)

    def find(self, stage: str) -> DataFrame | None:
        """The stage from the first of the runs ``resume`` that holds it complete, if there is one."""
        spark = SparkSession.active()
        for run_id in self.resume:
            path = st.stage_path(self.root, stage, run_id)
            if st.is_complete(spark, path):
                self.saved[stage] = path
                return spark.read.parquet(path)
        return None

    def stage(self, p: PartsPipeline, table: str, stage: str) -> DataFrame:
        """The pipeline's ``table``, which it saves as this stage when it builds it."""
        found = self.find(stage)
        if found is None and p.has(table):
            found = self.save(getattr(p, table), stage)
        if found is not None:
            return p.replace(table, found)
        p.save_stage = self.save
        saved = getattr(p, table)
        p.save_stage = None
        return saved

    def save(self, make: Callable[[], DataFrame] | DataFrame, stage: str) -> DataFrame:
        """The stage read back from its run; a function is only called if the stage isn't there yet."""
        found = self.find(stage)
        if found is not None:
            return found
        df = make() if callable(make) else make
        while True:
            run_id = self.run_id or new_run_id()
            try:
                out = st.save_stage(df, self.root, stage, run_id, self.fmt)
                break
            except AnalysisException as e:
                if self.run_id or e.getCondition() != "PATH_ALREADY_EXISTS":
                    raise
                time.sleep(1.0)
        self.run_id = run_id
        self.saved[stage] = st.stage_path(self.root, stage, run_id)
        return out


@dataclass
class JobResult:
    """A job's returned rows, its collected reports and the paths it wrote."""

    rows: DataFrame
    reports: dict[str, list] = field(default_factory=dict)
    paths: dict[str, str] = field(default_factory=dict)


def report(result: JobResult, name: str, df: DataFrame) -> None:
    """Collect a report whose size doesn't depend on the data into ``result`` and print it as a JSON line."""
    rows = df.collect()
    result.reports[name] = rows
    print(json.dumps({"report": name, "rows": [r.asDict() for r in rows]}, default=str))


def unit_build_job(p: PartsPipeline, runs: StageRuns, units_path: str) -> JobResult:
    """Catalog to unit table.

    Writes the unit table partitioned by ``subset_class`` (``units_path`` is
    the combined table), continues from the written table, reports the
    sentences without a tree and the subset report.
    """
    units = p.units if p.has("units") else p.numbered
    sf.subset_partitioned_sink(units, units_path)
    saved = sf.read_combined(units.sparkSession, units_path).select(*UNIT_BUILD_COLUMNS, *UNIT_EXTRA_COLUMNS)
    p.replace("units", saved)
    res = JobResult(rows=saved.select(*UNIT_BUILD_COLUMNS), paths={"units": units_path})
    no_tree = saved.where(F.col("sentence").isNotNull() & ~F.col("has_tree")).select(
        "pattern_id", "prereq_idx", "sent_idx"
    ).distinct()
    report(res, "sentences_without_tree", no_tree.agg(F.count(F.lit(1)).alias("n_sentences")))
    report(res, "subset_report", sb.subset_report(saved, p.pattern_subsets))
    return res


def unit_trees_job(p: PartsPipeline, runs: StageRuns, services: Services | None = None) -> JobResult:
    """Unit texts with their own trees and garbage flags, saved as a stage.

    Texts without a tree go to the parser, if ``services`` has one.  Those that still
    have none are saved as the stage ``to_annotate`` (text, units using it).
    """

    def parse() -> DataFrame:
        if services and services.parser:
            services.parse_misses(p, p.unit_texts.select(F.col("unit_text").alias("text")))
        return p.unit_trees

    saved = runs.save(parse, "parsed")
    p.replace("unit_trees", saved)
    missing = (
        saved.where(F.col("unit_text").isNotNull() & F.col("tree").isNull())
        .groupBy(F.col("unit_text").alias("text"))
        .agg(F.count(F.lit(1)).alias("n_units"))
    )
    todo = runs.save(missing, "to_annotate")
    res = JobResult(rows=saved, paths={"parsed": runs.saved["parsed"], "to_annotate": runs.saved["to_annotate"]})
    report(res, "unit_texts_without_tree", todo.agg(F.count(F.lit(1)).alias("n_texts")))
    return res


def rule_classify_job(p: PartsPipeline, runs: StageRuns) -> JobResult:
    """Subject rule over all units, saved as a stage; the returned rows have an empty hand-label column."""
    saved = runs.stage(p, "classified", "classified_by_subject").withColumn("gold_label", F.lit(None).cast("string"))
    res = JobResult(rows=saved.select(*RULE_STAGE_COLUMNS), paths={"classified_by_subject": runs.saved["classified_by_subject"]})
    report(res, "class_distribution", rules.class_distribution(saved))
    report(res, "pattern_coverage", rules.pattern_coverage(saved))
    return res


def bayes_classify_job(p: PartsPipeline, runs: StageRuns) -> JobResult:
    """Train on rule labels, classify the leftovers, evaluate, save the stage."""
    saved = runs.stage(p, "records", "classified_by_bayes")
    res = JobResult(rows=saved.select(*MODEL_STAGE_COLUMNS), paths={"classified_by_bayes": runs.saved["classified_by_bayes"]})
    report(res, "nb_summary", p.summary)
    report(res, "eval_by_subset", p.eval_by_subset)
    report(res, "eval_patterns", p.eval_patterns)
    report(res, "eval_overall", p.eval_overall)
    return res


def parts_export_job(p: PartsPipeline, runs: StageRuns, xml_path: str, services: Services | None = None) -> JobResult:
    """Drop garbage, settle text and class, translate, nest and write the parts list.

    Texts without a translation go to the translator, if ``services`` has one.  Those
    that still have none are saved as the stage ``to_translate`` (text, rows using it).
    """
    p.replace("parts", runs.save(lambda: p.parts, "parts"))

    def translate() -> DataFrame:
        if services and services.translator:
            services.translate_misses(p)
        return p.translated

    p.replace("translated", runs.save(translate, "translated"))
    nested = runs.save(lambda: p.nested.select(*NESTED_COLUMNS), "nested")
    xd.parts_xml_sink(nested, xml_path)
    todo = runs.save(lambda: p.translation_misses, "to_translate")
    stages = ("parts", "translated", "nested", "to_translate")
    res = JobResult(rows=nested, paths={"parts_xml": xml_path, **{stage: runs.saved[stage] for stage in stages}})
    report(res, "translation_misses", todo.agg(F.count(F.lit(1)).alias("n_texts")))
    return res


def import_sheet(p: PartsPipeline, sheet: str, annotator: str, answers: str) -> DataFrame:
    """Check a filled-in labelling sheet and add its labels to the pipeline's hand labels.

    Accepted labels that are new are appended to the table ``gold_labels`` in the folder
    ``answers``, and rejected lines to ``rejected_labels``, as typed.  Returns the checked lines.
    """
    spark = p.inputs.gold_labels.sparkSession
    checked = p.keep(lab.checked_sheet(spark, sheet))
    new = p.keep(lab.new_labels(checked, p.merged_labels, annotator))
    new.write.mode("append").parquet(f"{answers.rstrip('/')}/gold_labels")
    rejected = checked.where("not accepted").select("unit_key", "unit_text", "typed", F.lit(annotator).alias("annotator"), F.current_timestamp().alias("imported_at"))
    rejected.write.mode("append").parquet(f"{answers.rstrip('/')}/rejected_labels")
    p.inputs.gold_labels = p.inputs.gold_labels.unionByName(new)
    p.forget("merged_labels", "labelled", "records", "eval_by_subset", "eval_patterns", "eval_overall", "parts", "translated", "translation_misses", "nested")
    report(JobResult(rows=checked), "label_import", checked.groupBy("accepted").agg(F.count("*").alias("n_units")))
    return checked


def finish_run(inputs: CatalogInputs, root: str, run_id: str, options: PipelineOptions | None = None) -> JobResult:
    """The model and export stages over the units that the rule stage of an earlier run saved.

    Neither the catalog nor the parse log is read.  The earlier run stays as it is, and
    each stage is saved as a new run.
    """
    p = PartsPipeline(inputs, options)
    units = SparkSession.active().read.parquet(st.stage_path(root, "classified_by_subject", run_id))
    p.replace("units", units)
    p.replace("classified", units)
    runs = StageRuns(root)
    first = bayes_classify_job(p, runs)
    last = parts_export_job(p, runs, f"{root.rstrip('/')}/parts_xml/run_id={runs.run_id}")
    return JobResult(last.rows, first.reports | last.reports, first.paths | last.paths)


def refresh_parts(old: PartsPipeline, new: PartsPipeline, root: str) -> DataFrame:
    """The patterns whose items differ between two parts lists, with both; the new ones are also written as XML.

    The new pipeline's annotation store and translation memory are saved as stages below ``root``.
    """
    runs = StageRuns(f"{root}/stages")
    new.replace("parse_store", runs.save(new.latest_parses, "parse_store"))
    new.replace("translation_memory", runs.save(new.translation_memory, "translation_memory"))
    before = old.nested.select("pattern_id", F.col("items").alias("old_items"))
    both = new.nested.join(before, "pattern_id").where(~F.col("items").eqNullSafe(F.col("old_items")))
    changed = runs.save(both, "changed_patterns")
    xd.parts_xml_sink(changed.select(*NESTED_COLUMNS), f"{root}/parts_xml")
    return changed.select("pattern_id", "name", "old_items", F.col("items").alias("new_items"))


def catalog_to_parts(
    p: PartsPipeline, root: str, run_id: str | None = None, services: Services | None = None, resume: tuple[str, ...] = ()
) -> JobResult:
    """The whole job: lookups checked, every stage saved, the parts list written.

    ``root`` holds the stage runs, the unit table and the parts-list XML.
    ``services`` answers what the annotation store and the translation memory lack.
    ``resume`` names earlier runs whose complete stages are used as they are.
    Returns the nested parts list with every report of the stages.
    """
    root = root.rstrip("/")
    runs = StageRuns(f"{root}/stages", run_id)
    whole = JobResult(rows=None)
    # Never taken from an earlier run, since the lookup tables may have changed.
    repeated = runs.save(p.lookup_report, "lookup_key_check")
    report(whole, "lookup_key_check", repeated.groupBy("table", "conflict").agg(F.count("*").alias("n_keys")))
    whole.paths["lookup_key_check"] = runs.saved["lookup_key_check"]
    lk.assert_no_conflicts(repeated)

    runs.resume = tuple(resume)
    spark = repeated.sparkSession
    built = [path for path in (f"{root}/units/run_id={earlier}" for earlier in resume) if st.is_complete(spark, path)]
    if built:
        p.replace("units", sf.read_combined(spark, built[0]))
    elif services and services.parser:
        services.parse_misses(p, p.sentences.select(F.col("sentence").alias("text")))
    steps = [
        unit_build_job(p, runs, f"{root}/units/run_id={runs.run_id}"),
        unit_trees_job(p, runs, services),
        rule_classify_job(p, runs),
        bayes_classify_job(p, runs),
        parts_export_job(p, runs, f"{root}/parts_xml/run_id={runs.run_id}", services),
    ]
    for step in steps:
        whole.reports.update(step.reports)
        whole.paths.update(step.paths)
    whole.rows = steps[-1].rows
    return whole
