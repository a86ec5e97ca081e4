"""Ids equal those of the tokenizer's own library, wherever words and texts are cut."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from partsmith.llm.batches import as_python
from partsmith.llm.word_bpe import WordBpe, decode_ids, encode_texts

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PARTS = ["a", "the", "ing", "E", " ", "  ", "\n", "'s", "'re", "'", "é", "中", "日本語", "1", "²", "½", "!", "...", "<|endoftext|>", "</w>", "<|", "\x1c", "\x85", "　", "́", "İ", "Σ", "x" * 20, "\x00"]


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(JSON)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.fixture(scope="module")
def bpe():
    with open(JSON, encoding="utf-8") as file:
        return WordBpe(file.read())


def test_texts_cut_anywhere(library, bpe):
    rng = random.Random(1)
    for _ in range(800):
        text = "".join(rng.choices(PARTS, k=rng.randrange(60)))
        want = library(text)
        assert np.frombuffer(bpe.encode(text), np.int32).tolist() == want
        for most in (1, 3, 7):
            runs = ((kind, bpe.encode_run(kind, part)) for kind, part in bpe.runs(text, most))
            assert np.frombuffer(bpe.join_runs(runs), np.int32).tolist() == want


@pytest.mark.parametrize("word", ["a" * 1001, "日本語中文" * 500, "abcab" * 900])
def test_halves_of_long_words_agree(library, bpe, word):
    for most in (5, 64, 1024):
        assert bpe.encode_piece(word, True, most) == library(word)


def test_lists_of_numbers_are_read_whole():
    for values in ([[1, 2], None, [], [3]], [[1, None]], [], [None], [[2**40], [5]]):
        column = pa.array([[0], *values, [9]], pa.list_(pa.int64()))
        assert as_python(column.slice(1, len(values))) == values


def test_tables(spark, library):
    tokenizer = Tokenizer.from_file(JSON)
    texts = ["The cat's  hat.", "The cat's  hat.", None, "", "   \n ", "中文" * 300, "one two " * 200 + "é" * 500 + "<|endoftext|>!"]
    docs = spark.createDataFrame([(i // 2, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, ids int")
    # Texts of over 100 characters are dealt to several tasks.
    encoded = decode_ids(encode_texts(docs, JSON, run_chars=100), JSON)
    assert encoded.columns == ["doc_id", "text", "n_tokens", "ids", "decoded"]
    got = sorted((r.text or "", r.ids, r.n_tokens, r.decoded) for r in encoded.collect())
    want = [(t or "", library(t or "")) for t in texts]
    assert got == sorted((t, ids, len(ids), tokenizer.decode(ids, skip_special_tokens=False)) for t, ids in want)
    assert encode_texts(docs.limit(0), JSON).collect() == []


def test_long_texts_of_white_space(spark):
    docs = spark.createDataFrame([(1, " " * 300)], "doc_id long, text string")
    assert [(r.n_tokens, r.ids) for r in encode_texts(docs, JSON, run_chars=100).collect()] == [(0, [])]
