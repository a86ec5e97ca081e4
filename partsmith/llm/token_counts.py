"""Count tokens with a tokenizer that is compiled to finite-state transducers.

A byte-level BPE tokenizer first cuts a text into words (a regular pattern over
character classes) and then merges the bytes of each word by rank.  Both steps
are finite-state:

* ``words.CharacterClasses`` maps every character to a stand-in of its class, as the
  tokenizer itself classifies it.  The cut of a text depends on nothing else.
* ``CountingTransducer`` reads a word byte by byte.  Each transition carries the
  change in the number of tokens, so the sum along the way is the token count.
  It relies on a property of BPE: a token sequence is what BPE gives exactly if
  each pair of neighbours is, so the last token of a prefix can be found from the
  last tokens of shorter prefixes, and only as many of those matter as the
  longest open token has bytes.  States are compiled when first reached.

Long texts are cut into chunks at any place.  A chunk's ``StateMap`` says what the
chunk does to whatever state the text before it ends in: where white space follows
other text, the transducer is in its start state whatever came before, so all
states meet there.  Only the part before the first such place waits for the state
that enters.  State maps compose associatively, by a parallel prefix scan.
"""

from __future__ import annotations

import functools
import json
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from partsmith.llm.batches import add_columns
from partsmith.llm.words import CharacterClasses

#: Characters in a chunk of a long text.
CHUNK_CHARS = 65_536
#: Compiled states, and counted words, that a worker keeps; beyond that it starts afresh.
STATES_KEPT, WORDS_KEPT = 250_000, 500_000
#: A count is the lowest bits of a number that also holds a state or token; it is offset, as it may be negative.
BITS = 12
MASK, OFFSET = (1 << BITS) - 1, 1 << BITS - 1

#: Where white space follows another character, a new word begins whatever came before.
RESET = re.compile(r"(?<=\S)(?=\s)")


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: itself if printable, else one from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class CountingTransducer:
    """The number of BPE tokens of a word, by one transition for each byte."""

    def __init__(self, merges: list[tuple[bytes, bytes]]):
        self.ids = {bytes([b]): b for b in range(256)}
        self.parts = [(b, b) for b in range(256)]
        self.merged = {}
        for left, right in merges:
            pair = self.ids[left], self.ids[right]
            self.merged[pair] = self.ids[left + right] = len(self.parts)
            self.parts.append(pair)
        self.open = {token[:n] for token in self.ids for n in range(1, len(token))}
        self.forget()

    def forget(self) -> None:
        """Start afresh with the start state alone."""
        start = b"", (OFFSET,)
        self.numbers, self.states, self.steps = {start: 0}, [start], {}

    def neighbours(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side: no merge across their border comes first."""
        if left < 0:
            return True
        limit = len(self.parts)
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            # Undo the later of the merges that made the two; a byte has none.
            if left > right and left >= 256 or right < 256:
                if left < 256:
                    return True
                limit, left = left, self.parts[left][1]
            else:
                limit, right = right + 1, self.parts[right][0]

    def compile_step(self, state: int, byte: int) -> int:
        """The transition from ``state`` on ``byte``: the next state and the change of the token count, in one number.

        A state holds the bytes that a token may still continue.  For each position
        from which one may do so, it holds the last token up to there (from 1; 0 at the
        start of the word) and the count of tokens relative to the count now, in one number.
        """
        tail, history = self.states[state]
        tail += bytes([byte])
        for start, before in enumerate(history):
            if before >= 0 and (token := self.ids.get(tail[start:])) is not None and self.neighbours((before >> BITS) - 1, token):
                break
        more = (before & MASK) - OFFSET + 1
        keep = next((start for start in range(len(tail)) if tail[start:] in self.open), len(tail))
        kept = [old - more if old >= 0 and tail[start:] in self.open else -1 for start, old in enumerate(history[keep:], keep)]
        key = tail[keep:], (*kept, (token + 1 << BITS) + OFFSET)
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        step = self.steps[state << 8 | byte] = (self.numbers[key] << BITS) + more + OFFSET
        return step

    def count(self, word: bytes) -> int:
        """The number of tokens of ``word``."""
        if len(self.states) > STATES_KEPT:
            self.forget()
        state, total, known = 0, -OFFSET * len(word), self.steps.get
        for byte in word:
            step = known(state << 8 | byte)
            if step is None:
                step = self.compile_step(state, byte)
            state = step >> BITS
            total += step & MASK
        return total


class StateMap(NamedTuple):
    """What a chunk does: ``head`` runs from the state that enters, ``total`` tokens follow, ``tail`` is still open.

    ``tail`` is None if the chunk never resets; it is then all ``head``.
    """

    head: str
    total: int
    tail: str | None


class TokenCounter:
    """Counts the tokens of texts by a byte-level BPE tokenizer in the ``tokenizers`` JSON format."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        self.transducer = CountingTransducer([(as_bytes(a), as_bytes(b)) for a, b in pairs])
        split = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.cut = CharacterClasses(lambda stand_in, char: len(split(stand_in + char)) == 1).cut
        special = [re.escape(x["content"]) for x in spec["added_tokens"]]
        self.special = re.compile("|".join(special)) if special else None
        self.words: dict[str, int] = {}

    def run(self, text: str) -> int:
        """The number of tokens of a text that begins and ends where the transducer resets."""
        if self.special and (found := self.special.findall(text)):
            return len(found) + sum(map(self.run, self.special.split(text)))
        words, known = self.cut(text), self.words
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            if len(known) > WORDS_KEPT:
                known.clear()
            for word in words:
                if word not in known:
                    known[word] = self.transducer.count(word.encode())
            return sum(map(known.__getitem__, words))

    def state_map(self, chunk: str) -> StateMap:
        """What ``chunk`` does to any state."""
        first = RESET.search(chunk)
        if not first:
            return StateMap(chunk, 0, None)
        last = len(chunk) - next(n for n in range(1, len(chunk)) if chunk[-n].isspace() and not chunk[-n - 1].isspace())
        return StateMap(chunk[: first.start()], self.run(chunk[first.start() : last]), chunk[last:])

    def compose(self, a: StateMap, b: StateMap) -> StateMap:
        """What ``a`` and then ``b`` do."""
        if a.tail is None:
            return StateMap(a.head + b.head, b.total, b.tail)
        if b.tail is None:
            return StateMap(a.head, a.total, a.tail + b.head)
        return StateMap(a.head, a.total + self.run(a.tail + b.head) + b.total, b.tail)

    def count(self, text: str, chunk_chars: int = CHUNK_CHARS) -> int:
        """The number of tokens of ``text``."""
        if len(text) <= chunk_chars:
            return self.run(text)
        maps = [self.state_map(text[i : i + chunk_chars]) for i in range(0, len(text), chunk_chars)]
        whole = prefix_scan(maps, self.compose)[-1]
        return self.run(whole.head) + whole.total + self.run(whole.tail or "")


def prefix_scan(items: list, compose: Callable) -> list:
    """All prefix compositions of ``items``: neighbours are composed first, so half of the steps never wait for the rest."""
    if len(items) < 2:
        return items
    pairs = prefix_scan([compose(a, b) for a, b in zip(items[::2], items[1::2])], compose)
    return [items[0], *(pairs[i // 2] if i % 2 else compose(pairs[i // 2 - 1], items[i]) for i in range(1, len(items)))]


@functools.lru_cache(maxsize=2)
def counter(tokenizer_json: str) -> TokenCounter:
    """The compiled tokenizer, kept by a worker from task to task."""
    return TokenCounter(tokenizer_json)


def count_tokens(df: DataFrame, tokenizer_file: str, limit: int, text_col: str = "text") -> DataFrame:
    """``df`` with n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of each text.

    ``tokenizer_file`` is read here and sent to the tasks.  Special strings inside
    a text count as one token, as the tokenizer's default has it.  A null or empty
    text has no bytes and no tokens; repeated rows stay; columns that already have
    one of the three names are replaced; an empty table gives an empty result.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def make():
        count = counter(tokenizer_json).count

        def work(texts):
            totals = [count(text or "") for text in texts]
            return [len((text or "").encode()) for text in texts], totals, [n > limit for n in totals]

        return work

    return add_columns(df, [text_col], "n_bytes bigint, n_tokens bigint, over_limit boolean", make)
