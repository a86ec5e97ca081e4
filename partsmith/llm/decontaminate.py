"""Find passages of test sets in training texts with an FM-index for each shard of texts.

A phrase is ten consecutive words of a test item, or a whole shorter item.  A shard's
texts become one sequence of word numbers.  Words that no test item has can't be part
of a match, so they only end the stretches between them.  The sorted suffixes of that
sequence give its Burrows-Wheeler transform, and a wavelet matrix over it counts any
word before any place.  With these counts all phrases are searched backwards at once,
word by word, as narrowing ranges of suffixes.  Of the suffix positions only a sample
is kept; from any other suffix one steps back through the text until one is known.
The words of all occurrences are merged to spans.
"""

from __future__ import annotations

import functools
import re
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsmith.llm.batches import add_columns

#: Words in a phrase.
PHRASE_WORDS = 10
#: Texts and words in a shard, and bytes of test items that are searched at a time.
SHARD_ROWS, SHARD_WORDS, BLOCK_BYTES = 2048, 1 << 19, 4_000_000
#: Every so many positions of the indexed sequence, one is kept.
SAMPLE_EVERY = 8
#: A text of which hits shorter than a phrase cover at least this share is taken for a test item itself.
SHORT_HITS_SHARE = 0.8
#: Lower-cases A to Z; all but letters, digits and bytes of other characters become spaces.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
#: A word in a text's bytes.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of ``text``."""
    return (text or "").encode().translate(WORD_BYTES).split()


class Phrases:
    """The distinct phrases of some test items, as numbers of words (from 1), right-aligned."""

    def __init__(self, texts: tuple[str | None, ...]):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[int]] = {}
        for item, text in enumerate(texts):
            ids = [self.numbers.setdefault(word, len(self.numbers) + 1) for word in words_of(text)]
            for start in range(max(1, len(ids) - PHRASE_WORDS + 1) if ids else 0):
                owners.setdefault(tuple(ids[start : start + PHRASE_WORDS]), set()).add(item)
        self.lengths = np.array([len(p) for p in owners], np.int64)
        self.words = np.array([(0,) * (PHRASE_WORDS - len(p)) + p for p in owners], np.int64).reshape(-1, PHRASE_WORDS)
        self.items = [sorted(x) for x in owners.values()]
        self.shortest = min(self.lengths, default=0)


def sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """The order of all suffixes of ``symbols``, where each 0 ends the suffixes before it and the zeros sort as they come.

    Suffixes are sorted by their first symbol and then, where they still tie, by twice as many symbols each time.
    """
    n = len(symbols)
    first = np.where(symbols == 0, np.cumsum(symbols == 0), symbols + n)
    order = np.argsort(first, kind="stable")
    rank, places, keys, size = np.empty(n, np.int64), np.arange(n), first[order], 1
    suffixes = order
    while len(places):
        new = np.concatenate(([True], keys[1:] != keys[:-1]))
        rank[suffixes] = np.maximum.accumulate(np.where(new, places, 0))
        tied = ~(new & np.concatenate((new[1:], [True])))
        places, suffixes = places[tied], suffixes[tied]
        if not len(places):
            break
        keys = rank[suffixes] * n + rank[suffixes + size]
        by = np.argsort(keys, kind="stable")
        keys, suffixes = keys[by], suffixes[by]
        order[places] = suffixes
        size *= 2
    return order


class WaveletMatrix:
    """Counts of any symbol before any place, from one bit of all symbols at each level."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            zeros_before = np.concatenate(([0], np.cumsum(~ones, dtype=np.int32)))
            self.levels.append((bit, zeros_before))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place."""
        start = np.zeros_like(places)
        for bit, zeros in self.levels:
            one = (symbols >> bit & 1).astype(bool)
            places = np.where(one, zeros[-1] + places - zeros[places], zeros[places])
            start = np.where(one, zeros[-1] + start - zeros[start], zeros[start])
        return places - start


class FmIndex:
    """Finds phrases in a sequence of word numbers, in which 0 ends each stretch."""

    def __init__(self, symbols: np.ndarray, largest: int):
        order = sort_suffixes(symbols)
        self.last = symbols[order - 1]  # the word before each suffix
        self.smaller = np.concatenate(([0], np.cumsum(np.bincount(symbols, minlength=largest + 1))))
        self.matrix = WaveletMatrix(self.last, largest)
        self.sampled = (order % SAMPLE_EVERY == 0) | (self.last == 0)
        self.sampled_before = np.cumsum(self.sampled) - 1
        self.positions = order[self.sampled]

    def back(self, words: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``places`` go when ``words`` are put before them."""
        return self.smaller[words] + self.matrix.rank(words, places)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The phrase and the position of each occurrence."""
        live = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for column in reversed(range(phrases.shape[1])):
            live = live[(phrases[live, column] > 0) & (low[live] < high[live])]
            if not len(live):
                break
            words = phrases[live, column]
            low[live], high[live] = self.back(words, low[live]), self.back(words, high[live])
        counts = np.maximum(high - low, 0)
        found = np.repeat(np.arange(len(phrases)), counts)
        rows = np.repeat(low, counts) + np.arange(len(found)) - np.repeat(np.cumsum(counts) - counts, counts)
        steps = np.zeros(len(rows), np.int64)
        away = np.flatnonzero(~self.sampled[rows])
        while len(away):
            rows[away] = self.back(self.last[rows[away]], rows[away])
            steps[away] += 1
            away = away[~self.sampled[rows[away]]]
        return found, self.positions[self.sampled_before[rows]] + steps


def occurrences(ids: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and start of each occurrence in a shard's word numbers, where 0 stands for other words and ends of texts."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], ids != 0, [0])).astype(np.int8)))
    starts, sizes = edges[::2], edges[1::2] - edges[::2]
    long = sizes >= phrases.shortest
    starts, sizes = starts[long], sizes[long]
    if not len(starts) or not len(phrases.words):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    # Stretches that are too long for a shard are cut into pieces that have a phrase less a word in common.
    step = SHARD_WORDS - PHRASE_WORDS + 1
    pieces = np.maximum(1, -(-(sizes - PHRASE_WORDS + 1) // step))
    skipped = step * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    starts, sizes = np.repeat(starts, pieces) + skipped, np.minimum(np.repeat(sizes, pieces) - skipped, SHARD_WORDS)
    shards = np.flatnonzero(np.diff(np.cumsum(sizes) // SHARD_WORDS)) + 1
    found = [search_pieces(ids, *shard, phrases) for shard in zip(np.split(starts, shards), np.split(sizes, shards))]
    return tuple(map(np.concatenate, zip(*found)))


def search_pieces(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrase and start of each occurrence in some pieces of the word numbers, by one index."""
    ends = np.cumsum(sizes + 1)  # each piece with a 0 after it
    origin = np.repeat(starts - (ends - sizes - 1), sizes + 1) + np.arange(ends[-1])
    symbols = ids.take(origin, mode="clip")
    symbols[ends - 1] = 0
    found, at = FmIndex(symbols, len(phrases.numbers)).search(phrases.words)
    return found, origin[at]


@functools.lru_cache(maxsize=2)
def phrases_of(texts: tuple[str | None, ...]) -> Phrases:
    """The phrases, kept by a worker from task to task."""
    return Phrases(texts)


def search_block(df: DataFrame, items: list, item_type: str, text_col: str) -> DataFrame:
    """Add to ``hit_spans`` and ``hit_items`` what the phrases of some items, (id, text), hit."""
    names, texts = [x[0] for x in items], tuple(x[1] for x in items)

    def make():
        phrases = phrases_of(texts)

        def work(rows, old_spans, old_items):
            numbers = [np.fromiter(map(phrases.numbers.get, words_of(text), repeat(0)), np.int64) for text in rows]
            counts = np.array([len(x) for x in numbers], np.int64)
            begins = np.cumsum(counts + 1) - counts - 1  # a 0 follows each text
            row_of = lambda at: (np.searchsorted(begins, at, side="right") - 1).tolist()
            ids = np.zeros(int((counts + 1).sum()), np.int64)
            for own, begin in zip(numbers, begins.tolist()):
                ids[begin : begin + len(own)] = own
            found, at = occurrences(ids, phrases)
            cover = np.bincount(at, minlength=len(ids) + 1) - np.bincount(at + phrases.lengths[found], minlength=len(ids) + 1)
            for begin, before in zip(begins.tolist(), old_spans):
                for span in before:
                    cover[begin + span["start"]] += 1
                    cover[begin + span["end"]] -= 1
            edges = np.flatnonzero(np.diff(np.concatenate(([0], np.cumsum(cover) > 0)).astype(np.int8)))
            spans: list[list] = [[] for _ in rows]
            for row, start, end in zip(row_of(edges[::2]), edges[::2].tolist(), edges[1::2].tolist()):
                spans[row].append({"start": start - int(begins[row]), "end": end - int(begins[row])})
            hits = [set(x) for x in old_items]
            for row, phrase in set(zip(row_of(at), found.tolist())):
                hits[row].update(names[i] for i in phrases.items[phrase])
            return counts.tolist(), spans, [sorted(x, key=str) for x in hits]

        return work

    adds = f"n_words bigint, hit_spans array<struct<start bigint, end bigint>>, hit_items array<{item_type}>"
    return add_columns(df, [text_col, "hit_spans", "hit_items"], adds, make, SHARD_ROWS)


def find_test_passages(df: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``df`` with n_words, hit_spans and hit_items: which of its words are in passages of ``items``, and of which items.

    ``hit_spans`` holds start and end (exclusive) of merged stretches of words, and
    ``hit_items`` the ids of the items in the order of their strings.  Words are runs of
    letters and digits, A to Z lower-cased; characters beyond ASCII all belong to words.  Null and
    empty texts have no words, and items without words no phrases; repeated rows stay;
    columns with one of the three names are replaced; empty tables are fine.

    The test items are sent to the tasks in blocks of bounded size, and each block adds
    its hits to those of the blocks before.
    """
    items = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"))
    kind = items.schema["id"].dataType.simpleString()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    none = {"hit_spans": "array<struct<start bigint, end bigint>>", "hit_items": f"array<{kind}>"}
    df = df.withColumns({name: F.array().cast(column) for name, column in none.items()})
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block)
        df = search_block(df, sorted(map(tuple, own.collect()), key=str), kind, text_col)
    return df


def without_passages(text: str | None, spans: list[dict]) -> str | None:
    """``text`` without those of ``spans`` that are as long as a phrase; None if the rest is nothing but short ones."""
    if not spans:
        return text
    data = text.encode()
    words = [found.span() for found in WORD.finditer(data)]
    parts, at, left, short = [], 0, len(words), 0
    for span in spans:
        size = span["end"] - span["start"]
        if size < PHRASE_WORDS:
            short += size
            continue
        parts.append(data[at : words[span["start"]][0]])
        at = words[span["end"] - 1][1]
        left -= size
    return None if short >= SHORT_HITS_SHARE * left else b"".join([*parts, data[at:]]).decode()


def remove_test_passages(df: DataFrame, items: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with test passages cut out of its texts, without the rows of which nothing else is left.

    A passage is a merged stretch of hits of at least ``PHRASE_WORDS`` words.  Shorter
    items, such as ``yes``, are in many texts that have nothing to do with the test, so
    they stay, unless they cover ``SHORT_HITS_SHARE`` of the words that are left.  All
    other texts stay as they are, null and empty ones too.
    """
    found = find_test_passages(df, items, text_col)
    cut = add_columns(found, [text_col, "hit_spans"], f"`{text_col}` string", lambda: lambda texts, spans: (list(map(without_passages, texts, spans)),))
    return cut.where(F.col(text_col).isNotNull() | (F.size("hit_spans") == 0)).select(df.columns)
