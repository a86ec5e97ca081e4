"""Token counts and ids equal those of the tokenizers' own libraries, wherever long texts are cut."""

import hashlib
import os
import random
from array import array

import pytest
import tiktoken
from tokenizers import Tokenizer

from partsmith.llm.byte_bpe import ByteBpe, decode_ids, encode_texts, read_ranks
from partsmith.llm.token_counts import TokenCounter, count_tokens
from partsmith.llm.words import SPLIT_PATTERN

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
PARTS = ["a", "the", "ing", "E", " ", "  ", "\n", "\t", "'s", "'re", "'", "é", "中", "1", "²", "½", "!", "...", "<|endoftext|>", "<|", "\x1c", "\x85", "　", "​", "꟎", "\U0001f600", "x" * 20, "\x00"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    return ["", *("".join(rng.choices(PARTS, k=rng.randrange(1, 40))) for _ in range(800)), "the cat " * 30_000, "x" * 200_000]


def test_counts_equal_the_library(texts):
    tokenizer = Tokenizer.from_file(JSON)
    counter = TokenCounter(open(JSON, encoding="utf-8").read())
    want = [len(x.ids) for x in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert [counter.count(text) for text in texts] == want
    for chunk in (1, 2, 7, 50):
        assert [counter.count(text, chunk) for text in texts[:-2]] == want[:-2]


def test_counter_starts_afresh_when_full(texts, monkeypatch):
    monkeypatch.setattr("partsmith.llm.token_counts.STATES_KEPT", 5)
    monkeypatch.setattr("partsmith.llm.token_counts.WORDS_KEPT", 5)
    tokenizer = Tokenizer.from_file(JSON)
    counter = TokenCounter(open(JSON, encoding="utf-8").read())
    assert [counter.count(x) for x in texts[:200]] == [len(tokenizer.encode(x, add_special_tokens=False).ids) for x in texts[:200]]


def test_ids_equal_the_library_and_decode_to_the_text(texts):
    bpe = ByteBpe(read_ranks(RANKS))
    library = tiktoken.Encoding("library", pat_str=SPLIT_PATTERN, mergeable_ranks={t: r for r, t in bpe.token_bytes.items()}, special_tokens={})
    for text in texts[:-1]:
        want = library.encode_ordinary(text)
        assert list(array("I", bpe.encode(text))) == want
        assert bpe.decode(bpe.encode(text)) == text.encode()
        for cut in ((1, 1), (3, 2), (20, 10)) if len(text) < 5000 else ():
            assert list(array("I", bpe.encode(text, *cut))) == want


def test_tables(spark):
    rows = [(1, "The cat sat.", 7), (1, "The cat sat.", 7), (2, None, None), (3, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    counted = {(r.doc_id, r.n_bytes, r.over_limit) for r in count_tokens(docs, JSON, 3).collect()}
    assert counted == {(1, 12, True), (2, 0, False), (3, 0, False)}
    back = decode_ids(encode_texts(docs, RANKS), RANKS).collect()
    assert sorted(bytes(r.decoded) for r in back) == [b"", b"", b"The cat sat.", b"The cat sat."]
    assert all(r.n_tokens * 4 == len(r.ids) for r in back)
    assert count_tokens(docs.limit(0), JSON, 3).collect() == encode_texts(docs.limit(0), RANKS).collect() == []


def test_digest_is_of_little_endian_ids():
    ids = ByteBpe(read_ranks(RANKS)).encode("The cat")
    assert hashlib.sha256(ids).hexdigest() == hashlib.sha256(b"".join(i.to_bytes(4, "little") for i in array("I", ids))).hexdigest()
