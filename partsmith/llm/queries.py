"""The operators applied to the tables of a corpus folder; each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partsmith.llm.byte_bpe import decode_ids, encode_texts
from partsmith.llm.decontaminate import find_test_passages
from partsmith.llm.hard_negatives import mine_hard_negatives
from partsmith.llm.histogram_sort import shard_by_bytes
from partsmith.llm.language_crf import fit_languages, held_out, label_languages
from partsmith.llm.max_score import top_inner_products, whole_weights
from partsmith.llm.secret_scan import scan_secrets
from partsmith.llm.simhash import group_near_duplicates
from partsmith.llm.token_counts import count_tokens
from partsmith.llm.url_filter import Rule, judge_urls
from partsmith.llm.whitening import fit_whitening, identity_error, whiten, whole_values
from partsmith.llm.word_bpe import decode_ids as decode_words
from partsmith.llm.word_bpe import encode_texts as encode_words

#: Tokens that fit the context of a short training example.
TOKEN_LIMIT = 512
#: Sites to keep and to leave out.
URL_RULES = [
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
]
#: Secrets that every scan reports, whatever else it finds.
BASE_SECRETS = ("assign", "access", "hex")


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is too long for a short example."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, tokenizer_path("byte_bpe_50k.json"), TOKEN_LIMIT).drop("text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, by a model trained on four fifths of the labelled ones."""
    documents = table(spark, folder, "documents")
    model = fit_languages(documents.where(~held_out()))
    labelled = label_languages(documents.select("doc_id", "text"), model)
    return labelled.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def encode_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of each document and the bytes that they decode to, as digests."""
    ranks = tokenizer_path("byte_bpe_multi_50k.tiktoken")
    encoded = encode_texts(table(spark, folder, "documents").select("doc_id", "text"), ranks).drop("text")
    decoded = decode_ids(encoded, ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages to keep, by the rules for their hosts and paths and by their aliases."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of the basic kinds."""
    found = scan_secrets(table(spark, folder, "documents").select("doc_id", "text")).drop("text")
    written = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, BASE_SECRETS), F.sha2(written(base), 256).alias("base_sha256"), written(F.col("secrets")).alias("spans"))


def test_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is copied from test items, and from which."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    found = find_test_passages(documents, table(spark, folder, "benchmark")).drop("text")
    hit = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])
    names = F.concat_ws(",", F.array_sort(F.transform("hit_items", lambda x: x.cast("string"))))
    columns = {"n_hit": hit, "n_items": F.size("hit_items").cast("bigint"), "items_sha256": F.sha2(names, 256)}
    return found.withColumns(columns).select("doc_id", "n_words", *columns, (F.col("n_hit") > 0).alias("contaminated"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    groups = group_near_duplicates(table(spark, folder, "documents"), shingle_words=4, distance=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = whole_weights(table(spark, folder, "embeddings"))
    return top_inner_products(vectors, vectors.where("id % 50 = 0"), k=5).withColumnRenamed("id", "vec_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 24 shards of nearly equal bytes."""
    documents = table(spark, folder, "documents")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    placed = shard_by_bytes(documents.select("doc_id", "text", crc.alias("text_crc32")), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def word_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of each document by a vocabulary of lower-case words, and the text that they decode to, as digests."""
    vocabulary = tokenizer_path("word_bpe_49k.json")
    encoded = encode_words(table(spark, folder, "documents").select("doc_id", "text"), vocabulary).drop("text")
    written = F.array_join(F.col("ids").cast("array<string>"), " ")
    decoded = decode_words(encoded, vocabulary)
    return decoded.select("doc_id", "n_tokens", F.sha2(written, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector and its nearest of the same label, the nearest of other labels that score almost as high.

    Every seventh vector takes part under the next label, as a stand-in for mislabelled rows.
    """
    vectors = table(spark, folder, "embeddings").where("label is not null")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label")).cast("bigint")
    labelled = whole_weights(vectors.select(F.struct("vec_id", label.alias("label")).alias("row"), "embedding"), "row")
    labelled = labelled.select(F.col("id.vec_id").alias("id"), "id.label", "weights")
    return mine_hard_negatives(labelled, labelled.where("id % 100 = 0"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The first eight principal components of each vector, scaled to variance 1, and how well that worked."""
    vectors = whole_values(table(spark, folder, "embeddings").select("vec_id", "embedding"))
    model = fit_whitening(vectors, components=8)
    explained = F.array(*map(F.lit, model.shares.tolist())).cast("array<double>")
    rows = whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.n).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        explained[F.col("at")].alias("explained"),
        F.lit(identity_error(vectors, model)).cast("double").alias("identity_error"),
    )
