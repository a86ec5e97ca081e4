"""Encode texts with a BPE vocabulary of lower-case words, long unsplit text in parallel, and decode them.

A text is normalised and cut into words, and each word is merged by rank.  Scripts
without spaces give words of any length.  Such a word is halved until its pieces are
short, and each piece is encoded on its own.  Then the pieces are joined again, two
and two.  BPE has the property that a token sequence is what it gives exactly if
every pair of neighbours is, so a join disturbs only the tokens near it: a window
around the join is encoded again and grows until its outermost tokens are those that
the two sides had there.

Texts that are long themselves are dealt to many tasks in the same way: as runs of
words, and as pieces of words that are longer than a run.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmith.llm.batches import add_columns
from partsmith.llm.token_counts import byte_letters
from partsmith.llm.words import CharacterClasses
from partsmith.session import checkpoint_dir

#: Bytes of a word that are encoded at once.
PIECE_BYTES = 1024
#: Characters of a text that one task encodes; longer texts are dealt to several.
RUN_CHARS = 65_536
#: Encoded chunks (text between white space) that a worker keeps, of up to this length.
CHUNKS_KEPT, CHUNK_CHARS = 300_000, 256
#: Python takes these for white space, and the tokenizer doesn't.
NO_SPACE = "\x1c\x1d\x1e\x1f"
CHUNKS = re.compile(rf"(?:\S|[{NO_SPACE}])+")
#: The split pattern over stand-ins: contractions, letters, single digits, other characters.
WORDS = re.compile(r"'(?:[stmd]|re|ve|ll)|[A-Za-z]+|[0-9]|[^\sA-Za-z0-9]+")

Ids = list[int]


def halves(length: int, most: int) -> list[tuple[int, int]]:
    """The borders of the pieces that ``length`` falls into when it is halved until none is over ``most``."""
    cut = lambda a, b: [(a, b)] if b - a <= most else cut(a, (a + b) // 2) + cut((a + b) // 2, b)
    return cut(0, length)


class Remembered(dict):
    """The ids of chunks: made when first looked up, and kept while they are in use."""

    def __init__(self, make: Callable[[str], bytes]):
        self.make, self.older = make, {}

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = self.make(chunk)
        if len(chunk) <= CHUNK_CHARS:
            if len(self) >= CHUNKS_KEPT:
                # What isn't looked up again until the next time is forgotten then.
                self.older = dict(self)
                self.clear()
            self[chunk] = ids
        return ids


def as_bytes(ids: Ids) -> bytes:
    """``ids`` as 32-bit integers."""
    return array("i", ids).tobytes()


class WordBpe:
    """A BPE vocabulary with word ends, in the ``tokenizers`` JSON format."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, models

        whole, spec = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.suffix = model["end_of_word_suffix"]
        # The same merges encode a piece that ends its word, and one that doesn't.
        self.models = {True: whole.model, False: models.BPE(model["vocab"], merges)}
        self.normalize = whole.normalizer.normalize_str
        self.letters = {b: letter for letter, b in byte_letters().items()}
        self.tokens = {i: token for token, i in whole.get_vocab(with_added_tokens=True).items()}
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.any_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        split = whole.pre_tokenizer.pre_tokenize_str
        together = lambda a, b: [place for _, place in split(a + b)] == [(0, 2)]
        apart = lambda a, b: len(split(a + b)) == 2
        # Digits are words of their own, so a digit is what stays apart from both letters and signs.
        self.classes = CharacterClasses(lambda s, c: apart("a", c) and apart("!", c) if s == "1" else together(s, c))
        self.chunks = Remembered(self.encode_chunk)

    def merge(self, piece: str, ends: bool) -> Ids:
        """The ids of a piece, written in byte letters; ``ends`` if its word ends there."""
        return [token.id for token in self.models[ends].tokenize(piece)]

    def written(self, ids: Ids) -> str:
        """The byte letters that ``ids`` stand for, without a word end."""
        return "".join(map(self.tokens.__getitem__, ids))

    def join(self, left: Ids, right: Ids, ends: bool) -> Ids:
        """The ids of two neighbouring pieces together; ``ends`` if the word ends with the second."""
        before = after = 1
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            last = ends and after == len(right)
            letters = self.written(left[-before:] + right[:after])
            window = self.merge(letters.removesuffix(self.suffix) if last else letters, last)
            left_agrees = before == len(left) or window[0] == left[-before]
            right_agrees = after == len(right) or window[-1] == right[after - 1]
            if left_agrees and right_agrees:
                return left[:-before] + window + right[after:]
            before, after = before if left_agrees else 2 * before, after if right_agrees else 2 * after

    def join_all(self, pieces: list[Ids], ends: bool = True) -> Ids:
        """The ids of neighbouring pieces together, joined two and two."""
        while len(pieces) > 1:
            pairs = range(0, len(pieces) - 1, 2)
            joined = [self.join(pieces[i], pieces[i + 1], ends and i + 2 == len(pieces)) for i in pairs]
            pieces = joined + pieces[2 * len(joined) :]
        return pieces[0]

    def encode_piece(self, piece: str, ends: bool, most: int = PIECE_BYTES) -> Ids:
        """The ids of a word, or of a piece of one."""
        plain = piece.isascii() and piece.isprintable()  # each such byte is its own letter
        letters = piece if plain else "".join(map(self.letters.__getitem__, piece.encode()))
        if len(letters) <= most:
            return self.merge(letters, ends)
        cuts = halves(len(letters), most)
        return self.join_all([self.merge(letters[a:b], ends and b == len(letters)) for a, b in cuts], ends)

    def cut(self, text: str) -> list[str]:
        """The words of a text that has no white space, normalised."""
        if text.isascii() and text.isprintable():
            return WORDS.findall(text.lower())
        text = self.normalize(text)
        shadow = text.translate(self.classes)
        return WORDS.findall(text) if shadow == text else [text[m.start() : m.end()] for m in WORDS.finditer(shadow)]

    def encode_plain(self, text: str) -> bytes:
        """The ids of a text without special strings, as 32-bit integers."""
        # Nothing reaches across white space, so what stands between is looked up as a whole.
        chunks = CHUNKS.findall(text) if any(c in text for c in NO_SPACE) else text.split()
        return b"".join(map(self.chunks.__getitem__, chunks))

    def encode_chunk(self, chunk: str) -> bytes:
        """The ids of a text that has no white space and no special strings."""
        return as_bytes([i for word in self.cut(chunk) for i in self.encode_piece(word, True)])

    def parts(self, text: str) -> list[str]:
        """``text`` cut around special strings; these are every second part."""
        return self.any_special.split(text) if self.any_special else [text]

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as 32-bit integers."""
        return b"".join(as_bytes([self.special[part]]) if i % 2 else self.encode_plain(part) for i, part in enumerate(self.parts(text)))

    def runs(self, text: str, most: int) -> Iterator[tuple[str, str]]:
        """``text`` in order as parts of about ``most`` characters, each with its kind.

        Kinds: ``plain`` and ``special`` for text as it is, ``word`` for a normalised word, and
        for one that is longer than a part ``piece`` and, where it ends, ``end``.
        """
        for i, part in enumerate(self.parts(text)):
            if i % 2:
                yield "special", part
                continue
            first = last = 0
            for chunk in CHUNKS.finditer(part):
                if chunk.end() - first > most and last > first:
                    yield "plain", part[first:last]
                    first = chunk.start()
                last = chunk.end()
                if last - chunk.start() > most:
                    for word in self.cut(chunk.group()):
                        for a, b in halves(len(word), most):
                            yield "piece" if b < len(word) else "end" if a else "word", word[a:b]
                    first = last
            if last > first:
                yield "plain", part[first:last]

    def encode_run(self, kind: str, text: str) -> bytes:
        """The ids of one part of ``runs``."""
        if kind == "plain":
            return self.encode_plain(text)
        return as_bytes([self.special[text]] if kind == "special" else self.encode_piece(text, kind != "piece"))

    def join_runs(self, runs: Iterator[tuple[str, bytes]]) -> bytes:
        """The ids of a text from those of all its parts in order."""
        out, pieces = [], []
        for kind, ids in runs:
            if kind in ("piece", "end"):
                pieces.append(np.frombuffer(ids, np.int32).tolist())
                if kind == "end":
                    out.append(as_bytes(self.join_all(pieces)))
                    pieces = []
            else:
                out.append(ids)
        return b"".join(out)

    def decode(self, ids: Ids) -> str:
        """The tokens that ``ids`` stand for, with spaces between them, as the vocabulary has no decoder."""
        return " ".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def vocabulary(tokenizer_json: str) -> WordBpe:
    """The vocabulary, kept by a worker from task to task."""
    return WordBpe(tokenizer_json)


def as_lists(encoded: list[bytes]) -> tuple[pa.Array, pa.Array]:
    """Token counts and id lists as Arrow arrays."""
    counts = np.array([len(x) // 4 for x in encoded], np.int64)
    ends = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
    return pa.array(counts), pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), np.int32)))


def encode_long_texts(df: DataFrame, tokenizer_json: str, text_col: str, run_chars: int) -> DataFrame:
    """``df`` with n_tokens and ids, each text dealt to as many tasks as it has runs."""
    checkpoint_dir(df.sparkSession)
    # Saved, so that a row keeps its number when a task is repeated.
    rows = df.select(F.monotonically_increasing_id().alias("__row"), F.struct(*df.columns).alias("__old"), F.col(text_col).alias("__text")).checkpoint()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = vocabulary(tokenizer_json).runs
        for batch in batches:
            for row, text in zip(*batch.columns):
                for at, (kind, part) in enumerate(runs(text.as_py(), run_chars)):
                    values = [[row.as_py()], [at], [kind], [part]]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, values)), names=["row", "at", "kind", "part"])

    def make():
        encode = vocabulary(tokenizer_json).encode_run
        return lambda kinds, parts: (list(map(encode, kinds, parts)),)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        join_runs = vocabulary(tokenizer_json).join_runs
        runs = ((row.as_py(), kind.as_py(), ids.as_py()) for batch in batches for row, kind, ids in zip(*batch.columns))
        for row, own in groupby(runs, key=lambda run: run[0]):
            counts, ids = as_lists([join_runs((kind, part) for _, kind, part in own)])
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.int64()), counts, ids], names=["__row", "n_tokens", "ids"])

    parts = rows.select("__row", "__text").mapInArrow(cut, "row bigint, at bigint, kind string, part string")
    encoded = add_columns(parts.repartition("row", "at"), ["kind", "part"], "encoded binary", make).drop("part")
    ordered = encoded.repartition("row").sortWithinPartitions("row", "at").select("row", "kind", "encoded")
    whole = ordered.mapInArrow(join, "__row bigint, n_tokens bigint, ids array<int>")
    kept = [F.col("__old")[name].alias(name) for name in df.columns if name not in ("n_tokens", "ids")]
    none = F.array().cast("array<int>")
    return rows.join(whole, "__row", "left").select(*kept, F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"), F.coalesce("ids", none).alias("ids"))


def encode_texts(df: DataFrame, tokenizer_file: str, text_col: str = "text", run_chars: int = RUN_CHARS) -> DataFrame:
    """``df`` with n_tokens and ids (array of int) of each text.

    Ids are those of the tokenizer without begin and end tokens.  Special strings
    inside a text are special tokens, as is the tokenizer's default.  A null or
    empty text has no ids; repeated rows stay; columns named n_tokens or ids are
    replaced; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def make():
        encode = vocabulary(tokenizer_json).encode
        return lambda texts: as_lists([encode(text or "") for text in texts])

    is_long = F.coalesce(F.length(text_col) > run_chars, F.lit(False))
    short = add_columns(df.where(~is_long), [text_col], "n_tokens bigint, ids array<int>", make)
    return short.unionByName(encode_long_texts(df.where(is_long), tokenizer_json, text_col, run_chars))


def decode_ids(df: DataFrame, tokenizer_file: str, ids_col: str = "ids") -> DataFrame:
    """``df`` with ``decoded``, the text that the ids of each row stand for; null ids decode to nothing."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def make() -> Callable[[list], tuple]:
        decode = vocabulary(tokenizer_json).decode
        return lambda lists: ([decode(ids or []) for ids in lists],)

    return add_columns(df, [ids_col], "decoded string", make)
