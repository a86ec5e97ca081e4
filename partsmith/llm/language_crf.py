"""Label the language of each word of a text with a linear-chain conditional random field.

A word's features are its affixes, its character pairs and triples, and the
languages whose lexicon has it.  The lexicons hold the words that training texts of
one language have far more often than those of others.  Weights of features and of
transitions between languages are learned together.  Training texts have one
language each, so training chains are joined from short runs of several texts; that
way the transitions are learned as in code-switched text.  Forward-backward gives
each word's probability of each language, given the whole chain.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsmith.llm.batches import add_columns

#: Training texts of each language at most (in expectation), and characters taken from each.
SAMPLE_TEXTS, SAMPLE_CHARS = 150, 3000
#: Words in a training chain, and in a piece of a text's chain that is computed side by side with others.
CHAIN_WORDS = 32
#: Bits that features are hashed to, passes over the training chains, chains in a step, and step size.
FEATURE_BITS, PASSES, STEP_CHAINS, RATE = 16, 6, 256, 0.3
#: Words whose scores a worker keeps; beyond that it starts afresh.
WORDS_KEPT = 200_000
#: The label of a text without letters.
UNDETERMINED = "und"

LETTERS = regex.compile(r"\p{L}+")


def words_of(text: str | None) -> list[str]:
    """The lower-cased runs of letters in ``text``."""
    return LETTERS.findall(text.lower()) if text else []


@dataclass
class LanguageCrf:
    """A trained model: labels, weights (label, feature), transitions (from, to) and the lexicon's languages by word."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    lexicon: dict[str, int]
    known: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"known": {}, "scores": None}

    def features(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words' features in a row, and the word that each belongs to.

        They are hashes of a word's character pairs and triples with marks around the
        word, of its first and last three characters, and of its lexicon's language.
        """
        chars = np.frombuffer("".join(f"^{word}$" for word in words).encode("utf-32-le"), np.uint32).astype(np.uint64)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        ends = np.cumsum(sizes)
        owner, at = np.repeat(np.arange(len(words)), sizes), np.arange(len(chars))
        left = np.repeat(ends, sizes) - at
        mixed, found, owners = chars, [], []
        for n in (2, 3, 4):
            mixed = mixed[:-1] * np.uint64(0x9E3779B97F4A7C15) + chars[n - 1 :]
            # Of four characters only those count that begin or end a word.
            own = left >= n if n < 4 else (left == n) | (left >= n) & (at == np.repeat(ends - sizes, sizes))
            own = np.flatnonzero(own)
            found.append(mixed[own] * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - FEATURE_BITS))
            owners.append(owner[own])
        listed = [(i, self.lexicon[word]) for i, word in enumerate(words) if word in self.lexicon]
        owners.append(np.array([i for i, _ in listed], np.int64))
        found.append(np.array([(1 << FEATURE_BITS) + lang for _, lang in listed], np.uint64))
        return np.concatenate(found).astype(np.int64), np.concatenate(owners)

    def score(self, features: np.ndarray, owners: np.ndarray, words: int) -> np.ndarray:
        """The score of each label (rows) for each word (columns)."""
        return np.array([np.bincount(owners, weights[features], words) for weights in self.weights]).reshape(-1, words)

    def columns(self, words: list[str]) -> np.ndarray:
        """The column of ``scores`` of each word; scores of new words are computed."""
        if self.scores is None or len(self.known) > WORDS_KEPT:
            self.known, self.scores = {}, np.zeros((len(self.labels), 0))
        known = self.known
        try:
            return np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        except KeyError:
            new = [word for word in set(words) if word not in known]
            known.update(zip(new, range(len(known), len(known) + len(new))))
            self.scores = np.concatenate((self.scores, self.score(*self.features(new), len(new))), axis=1)
            return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def label(self, texts: list[list[str]]) -> list[np.ndarray]:
        """For each text, given as words, the probability of each language (rows) for each word (columns).

        A text is one chain.  Its pieces are computed side by side; what they pass on to each other is found first.
        """
        counts = np.array([len(words) for words in texts])
        columns = self.columns([word for words in texts for word in words])
        chains = -(-counts // CHAIN_WORDS)
        firsts = np.cumsum(chains) - chains
        places = np.repeat(firsts * CHAIN_WORDS - (np.cumsum(counts) - counts), counts) + np.arange(len(columns))
        words = np.full(int(chains.sum()) * CHAIN_WORDS, -1)
        words[places] = columns
        words = words.reshape(-1, CHAIN_WORDS).T
        borders = piece_borders(self.scores, words, self.transitions, firsts, chains)
        found, _ = forward_backward(self.scores, words, self.transitions, *borders)
        flat = found.transpose(1, 2, 0).reshape(len(self.labels), -1)[:, places]
        return np.split(flat, np.cumsum(counts)[:-1], axis=1)


def piece_borders(scores: np.ndarray, words: np.ndarray, transitions: np.ndarray, firsts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What reaches each piece of a chain from the words before it, and from those behind it (label, piece).

    ``words`` is as in ``forward_backward``; a chain has ``counts`` pieces from ``firsts`` on.  For each piece
    the product of its potentials and transitions says what it makes of any state; then states go from piece to piece.
    """
    potential, step = np.exp(scores - scores.max(axis=0)), np.exp(transitions)
    maps = np.eye(len(step))[:, :, None] * potential[:, words[0]]
    for own in words[1:]:
        following = np.einsum("ikc,kl->ilc", maps, step) * potential[:, own]
        maps = np.where(own >= 0, following / following.max(axis=(0, 1)), maps)
    before, behind = np.ones((2, len(step), words.shape[1]))
    for n in range(1, counts.max(initial=0)):
        longer = counts > n
        at = firsts[longer] + n
        reached = step.T @ np.einsum("ikc,ic->kc", maps[:, :, at - 1], before[:, at - 1])
        before[:, at] = reached / reached.sum(axis=0)
        at = firsts[longer] + counts[longer] - 1 - n
        reached = step @ np.einsum("ikc,kc->ic", maps[:, :, at + 1], behind[:, at + 1])
        behind[:, at] = reached / reached.sum(axis=0)
    return before, behind


def forward_backward(
    scores: np.ndarray, words: np.ndarray, transitions: np.ndarray, before: np.ndarray | float = 1.0, behind: np.ndarray | float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities (place, label, chain), and the expected number of each transition (from, to).

    ``words`` (place, chain) holds columns of ``scores`` (label, word), and -1 behind the end of a chain.
    ``before`` and ``behind`` are what reaches a chain that is a piece of a longer one.
    """
    potential, step = np.exp(scores - scores.max(axis=0)), np.exp(transitions)
    forward = potential[:, words].transpose(1, 0, 2).copy()
    ahead = forward.copy()
    forward[0] *= before
    forward[0] /= forward[0].sum(axis=0)
    for t in range(1, len(words)):
        forward[t] *= step.T @ forward[t - 1]
        forward[t] /= forward[t].sum(axis=0)
    pairs, backward = np.zeros_like(step), behind * np.ones(forward.shape[1:])
    for t in range(len(words) - 1, 0, -1):
        real = words[t] >= 0
        later = ahead[t] * backward
        both = step @ later
        scale = np.where(real, (forward[t - 1] * both).sum(axis=0), np.inf)
        pairs += step * ((forward[t - 1] / scale) @ later.T)
        forward[t] *= backward
        forward[t] /= forward[t].sum(axis=0)
        backward = np.where(real, both / both.sum(axis=0), 1)
    forward[0] *= backward
    forward[0] /= forward[0].sum(axis=0)
    return forward, pairs


def train(samples: list[tuple[str, str]], seed: int = 1) -> LanguageCrf:
    """Fit a model to texts with one language each, given as (text, language)."""
    texts = [(words_of(text), lang) for text, lang in samples]
    labels = sorted({lang for words, lang in texts if words})
    model = LanguageCrf(labels, np.zeros((len(labels), (1 << FEATURE_BITS) + len(labels))), np.zeros((len(labels), len(labels))), {})
    if len(labels) < 2:
        return model
    counts: dict[str, np.ndarray] = {}
    for words, lang in texts:
        for word in words:
            counts.setdefault(word, np.zeros(len(labels)))[labels.index(lang)] += 1
    totals = sum(counts.values())
    for word, count in counts.items():
        share = count / np.maximum(totals, 1)
        if count.sum() >= 3 and share.max() >= 0.8 * share.sum():
            model.lexicon[word] = int(share.argmax())

    rng = np.random.default_rng(seed)
    runs = []
    for words, lang in texts:
        at = 0
        while at < len(words):
            size = int(rng.integers(4, CHAIN_WORDS))
            runs.append((words[at : at + size], labels.index(lang)))
            at += size
    rng.shuffle(runs := np.array(runs, dtype=object))
    words = [word for run, _ in runs for word in run]
    truth = np.repeat([label for _, label in runs], [len(run) for run, _ in runs]).astype(np.int64)
    whole = len(words) // CHAIN_WORDS * CHAIN_WORDS or len(words)
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    features, owners = model.features(list(numbers))
    ids = np.array([numbers[word] for word in words[:whole]]).reshape(-1, min(CHAIN_WORDS, whole))
    truth = truth[:whole].reshape(ids.shape)
    squares, step_squares = np.full(model.weights.shape, 1e-3), np.full(model.transitions.shape, 1e-3)
    for _ in range(PASSES):
        for chains in np.array_split(rng.permutation(len(ids)), -(-len(ids) // STEP_CHAINS)):
            own, right = ids[chains].T, truth[chains].T
            error, pairs = forward_backward(model.score(features, owners, len(numbers)), own, model.transitions)
            np.subtract.at(pairs, (right[:-1].ravel(), right[1:].ravel()), 1)
            slope = np.empty_like(model.weights)
            for k in range(len(labels)):
                by_word = np.bincount(own.ravel(), (error[:, k] - (right == k)).ravel(), len(numbers))
                slope[k] = np.bincount(features, by_word[owners], slope.shape[1])
            for value, change, total in ((model.weights, slope / own.size, squares), (model.transitions, pairs / own.size, step_squares)):
                total += change**2
                value -= RATE * change / np.sqrt(total)
    return model


def fit_languages(df: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> LanguageCrf:
    """Train on a sample of the rows that have a language and a text.

    The sample has about ``SAMPLE_TEXTS`` rows of each language, chosen by a hash of
    their id, and of each a stretch of up to ``SAMPLE_CHARS`` characters; so its size
    depends only on the number of languages.
    """
    labelled = df.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    sizes = dict(map(tuple, labelled.groupBy(lang_col).count().collect()))
    if not sizes:
        return train([])
    chance = F.element_at(F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, SAMPLE_TEXTS / n))), F.col(lang_col))
    pick = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) / 1_000_000
    begin = F.pmod(F.xxhash64(F.lit("begin"), id_col), F.greatest(F.lit(1), F.length(text_col) - SAMPLE_CHARS)) + 1
    sample = labelled.where(pick < chance).select(F.col(text_col).substr(begin.cast("int"), F.lit(SAMPLE_CHARS)), lang_col)
    return train(sorted(map(tuple, sample.collect())))


def label_languages(df: DataFrame, model: LanguageCrf, text_col: str = "text") -> DataFrame:
    """``df`` with lang_pred, score and lang_runs.

    ``lang_runs`` lists the text's words in order as runs of one language (lang, words).
    ``lang_pred`` is the language with the highest mean probability over all words, and
    ``score`` that mean; ties go to the first in alphabetical order.  A text that is
    null or has no letter gets ``und`` and 0, as does any text if nothing could be
    learned.  Repeated rows stay; columns with one of the names are replaced; an empty table is fine.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    def make():
        crf = shared.value

        def work(texts):
            lists = [words_of(text) if crf.labels else [] for text in texts]
            langs, means, runs = [UNDETERMINED] * len(texts), [0.0] * len(texts), [[] for _ in texts]
            full = [i for i, words in enumerate(lists) if words]
            for i, found in zip(full, crf.label([lists[i] for i in full]) if full else []):
                mean = found.mean(axis=1)
                langs[i], means[i] = crf.labels[int(mean.argmax())], min(1.0, float(mean.max()))
                best = found.argmax(axis=0)
                edges = [0, *(np.flatnonzero(np.diff(best)) + 1).tolist(), len(best)]
                runs[i] = [{"lang": crf.labels[best[a]], "words": b - a} for a, b in zip(edges, edges[1:])]
            return langs, means, runs

        return work

    return add_columns(df, [text_col], "lang_pred string, score double, lang_runs array<struct<lang string, words bigint>>", make)


def held_out(id_col: str = "doc_id", part: int = 5) -> Column:
    """Whether a row is kept out of training: one in ``part``, by the CRC-32 of its id as text."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % part == 0
