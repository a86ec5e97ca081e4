"""From raw documents to token ids: keep what has a language, once, without test passages and secrets.

Each stage takes (spark, docs, folder) and works on all documents that the stage
before it kept.  Between stages the documents are written as Parquet and read again.
Documents are taken row by row: null and repeated ids are fine, further columns stay as
they are whatever their names, and an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmith.llm.byte_bpe import encode_texts
from partsmith.llm.decontaminate import remove_test_passages
from partsmith.llm.language_crf import UNDETERMINED, fit_languages, held_out, label_languages
from partsmith.llm.queries import table, tokenizer_path
from partsmith.llm.secret_scan import remove_secrets
from partsmith.llm.simhash import group_near_duplicates
from partsmith.session import scratch_path


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which no word could be given a language; fill in missing languages.

    If no document has a language to learn from, only those without letters are dropped.
    Null and empty texts have no letters.
    """
    model = fit_languages(docs.where(~held_out()))
    if not model.labels:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    # The documents' own columns travel as one, so that none is taken for a result.
    labelled = label_languages(docs.select(F.struct("*").alias("document"), "text"), model).where(F.col("lang_pred") != UNDETERMINED)
    lang = F.coalesce("document.lang", "lang_pred").alias("lang")
    return labelled.select(*(lang if name == "lang" else F.col("document")[name].alias(name) for name in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates; null and empty texts are one group."""
    # Rows of the same files get the same numbers each time.
    numbered = docs.withColumn("__row", F.monotonically_increasing_id())
    groups = group_near_duplicates(numbered, shingle_words=4, distance=4, id_col="__row")
    first = groups.where("__row = component_id").select("__row")
    return numbered.join(first, "__row", "left_semi").select(docs.columns)


def drop_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of test items out of the texts; drop documents of which nothing else is left.

    Documents without words stay.
    """
    cut = remove_test_passages(docs, table(spark, folder, "benchmark"))
    return cut.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def clean_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay."""
    cleaned = remove_secrets(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's token ids (binary: little-endian unsigned 32-bit integers); a null text has none."""
    encoded = encode_texts(docs, tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id", "lang", "source", "n_tokens", "ids")


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_test_passages),
    ("secrets", clean_secrets),
    ("token_ids", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus/{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
