"""Encode texts to byte-level BPE ids and decode them again.

A long text is cut into chunks that overlap.  Each chunk is cut into words on its
own; a chunk that begins inside a word is out of step at first.  Where a word
begins at the same place in both of two overlapping chunks, they agree from there
on, because the split pattern looks only ahead.  The word lists are stitched there.
Then each word is encoded by the merge ranks.  Decoding concatenates the raw bytes
of the ids, so a character that spans two tokens comes back whole.
"""

from __future__ import annotations

import base64
import functools
from array import array

from pyspark.sql import DataFrame

from partsmith.llm.batches import add_columns
from partsmith.llm.words import SPLIT_PATTERN, WORDS, CharacterClasses

#: Characters in a chunk, and characters that it shares with the next.
CHUNK_CHARS, OVERLAP_CHARS = 65_536, 256
#: What characters of each class match, by their stand-ins.
CLASSES = {"a": r"\p{L}", "1": r"\p{N}", "!": r"[^\s\p{L}\p{N}]"}
#: Encoded words that a worker keeps; beyond that it starts afresh.
WORDS_KEPT = 200_000


class ByteBpe:
    """A byte-level BPE vocabulary in the ``tiktoken`` rank format."""

    def __init__(self, ranks: bytes):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line.strip())
        by_bytes = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encode_word = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=by_bytes, special_tokens={})._core_bpe.encode_single_piece
        # An encoding drops what its pattern doesn't match, so these tell what has a class.
        one_byte = {bytes([b]): b for b in range(256)}
        has = {s: tiktoken.Encoding(s, pat_str=p, mergeable_ranks=one_byte, special_tokens={}) for s, p in CLASSES.items()}
        self.classes = CharacterClasses(lambda stand_in, char: bool(has[stand_in].encode_ordinary(char)))
        self.token_bytes = {rank: token for token, rank in by_bytes.items()}
        self.words: dict[str, bytes] = {}

    @staticmethod
    def word_starts(shadow: str, begin: int, end: int) -> list[int]:
        """Where words begin in one chunk, and where the last one ends."""
        return [*(m.start() for m in WORDS.finditer(shadow, begin, end)), end]

    def cut(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> list[str]:
        """The words of ``text``."""
        if len(text) <= chunk + overlap:
            return self.classes.cut(text)
        shadow, starts = text.translate(self.classes), [0]
        for begin in range(0, len(text), chunk):
            end = min(begin + chunk + overlap, len(text))
            own = self.word_starts(shadow, begin, end)
            # A word that reaches a chunk's end may be cut there, so the last two places don't count.
            sure = set(starts[-overlap - 2 :])
            at = next((i for i, start in enumerate(own) if start in sure), None)
            if at is None:  # still out of step: go on from the last place that is sure
                own, at = self.word_starts(shadow, starts[-1], end), 0
            while starts and starts[-1] >= own[at]:
                starts.pop()
            starts += own[at:] if end == len(text) else own[at:-2] or own[at : at + 1]
            if end == len(text):
                break
        return [text[a:b] for a, b in zip(starts, starts[1:])]

    def encode(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        words, known = self.cut(text, chunk, overlap), self.words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) > WORDS_KEPT:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = b"".join(i.to_bytes(4, "little") for i in self.encode_word(word.encode()))
            return b"".join(map(known.__getitem__, words))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.token_bytes.__getitem__, array("I", ids)))


@functools.lru_cache(maxsize=2)
def vocabulary(ranks: bytes) -> ByteBpe:
    """The vocabulary, kept by a worker from task to task."""
    return ByteBpe(ranks)


def read_ranks(ranks_file: str) -> bytes:
    """The contents of a rank file, to be sent to the tasks."""
    with open(ranks_file, "rb") as file:
        return file.read()


def encode_texts(df: DataFrame, ranks_file: str, text_col: str = "text") -> DataFrame:
    """``df`` with n_tokens and ids (binary: little-endian unsigned 32-bit integers) of each text.

    Special strings are ordinary text.  A null or empty text has no ids; repeated
    rows stay; columns named n_tokens or ids are replaced; an empty table gives an
    empty result.
    """
    ranks = read_ranks(ranks_file)

    def make():
        encode = vocabulary(ranks).encode

        def work(texts):
            ids = [encode(text or "") for text in texts]
            return [len(x) // 4 for x in ids], ids

        return work

    return add_columns(df, [text_col], "n_tokens bigint, ids binary", make)


def decode_ids(df: DataFrame, ranks_file: str, ids_col: str = "ids") -> DataFrame:
    """``df`` with ``decoded`` (binary: the text's bytes) for the ids of each row; null ids decode to nothing."""
    ranks = read_ranks(ranks_file)

    def make():
        decode = vocabulary(ranks).decode
        return lambda ids: ([decode(x or b"") for x in ids],)

    return add_columns(df, [ids_col], "decoded binary", make)
