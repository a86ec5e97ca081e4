"""Stages of the corpus pipeline on small tables.  All texts, and the key, are made up."""

import itertools
import os
import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, clean_secrets, drop_near_duplicates, drop_test_passages, encode_documents, identify_languages
from partsmith.llm.byte_bpe import decode_ids
from partsmith.llm.secret_scan import REMOVED

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "one two three four five six seven eight nine ten eleven"
ITEMS = [(1, PASSAGE), (2, "yes"), (3, "What is it")]


def documents(spark, texts):
    return spark.createDataFrame([(i, text, None, "web", len(text or "")) for i, text in enumerate(texts)], SCHEMA)


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_documents_stay_if_no_language_is_known(spark):
    kept = identify_languages(spark, documents(spark, ["some words", "слова", "12 + 3", "", None]), "").collect()
    assert sorted((r.doc_id, r.lang) for r in kept) == [(0, None), (1, None)]


def test_languages_are_filled_in(spark):
    rng = random.Random(3)
    text = lambda parts: " ".join("".join(rng.choices(parts, k=3)) for _ in range(30))
    made = {"aa": ["the", "ing", "er"], "bb": ["ção", "os", "nha"]}
    rows = [(i, text(made[lang]), lang if i % 9 else None, 7.0) for i, lang in zip(range(120), itertools.cycle(made))]
    rows += [(None, text(made["aa"]), None, 7.0), (None, "12", "aa", 7.0)]
    kept = identify_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string, score double"), "").collect()
    assert len(kept) == 121 and {r.score for r in kept} == {7.0}
    assert all(r.lang == ("aa" if r.doc_id is None or r.doc_id % 2 == 0 else "bb") for r in kept)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(4)
    own = [" ".join(rng.choices(["ab", "cd", "ef", "gh", "ij", "kl"], k=60)) for _ in range(4)]
    rows = [(None, own[0]), (None, own[0]), (None, own[1]), (5, own[2]), (5, own[2]), (5, own[3]), (6, None), (7, ""), (8, own[0].upper())]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string").coalesce(1)
    kept = [tuple(r) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=repr) == sorted([(None, own[0], "x"), (None, own[1], "x"), (5, own[2], "x"), (5, own[3], "x"), (6, None, "x")], key=repr)


def test_only_test_passages_are_cut(spark, folder):
    texts = ["Well, yes: what is it that you want?", f"Before é. {PASSAGE.upper()}! After, yes.", f"{PASSAGE}.", "What is it?", "clean", ""]
    kept = drop_test_passages(spark, documents(spark, texts), folder).collect()
    want = {0: texts[0], 1: "Before é. ! After, yes.", 4: "clean", 5: ""}
    assert {r.doc_id: r.text for r in kept} == want
    assert all(r.n_chars == len(r.text) for r in kept)


def test_secrets_are_replaced(spark):
    kept = clean_secrets(spark, documents(spark, ["a password: hunter22 b", "clean", None]), "").collect()
    assert sorted((r.doc_id, r.text, r.n_chars) for r in kept) == [(0, f"a {REMOVED} b", len(REMOVED) + 4), (1, "clean", 5), (2, None, None)]


def test_ids_decode_to_the_texts(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode_documents(spark, documents(spark, ["Ünï code", None]), "")
    assert sorted((r.doc_id, bytes(r.decoded).decode()) for r in decode_ids(encoded, ranks).collect()) == [(0, "Ünï code"), (1, "")]


def test_all_stages(spark, folder):
    text = lambda seed: " ".join(random.Random(seed).choices("abcdefgh", k=80))
    texts = [text(1), text(1), f"{text(2)} {PASSAGE}", f"{text(3)} token = abcdefgh", "123", None, PASSAGE]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.run(spark, folder)
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    got = sorted(bytes(r.decoded).decode() for r in decode_ids(kept, ranks).collect())
    assert got == sorted([text(1), f"{text(2)} ", f"{text(3)} {REMOVED}"])
    empty = documents(spark, [None]).limit(0)
    for _, stage in STAGES:
        assert stage(spark, empty, folder).collect() == []
