"""Language of documents, by a linear-chain conditional random field over words.

Every word gets a label from its affixes, character n-grams and the lexicon
of frequent words, and from its neighbours through learned transitions, so
the words of a text that switches languages are labelled one by one.  The
forward-backward algorithm gives each word's label probabilities; a
document's language is the one with the largest share of its words.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweather.llm.sampling import labelled_sample

#: Scripts without spaces between words; their texts are labelled in pieces of a few letters.
UNSPACED = r"\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}"
LETTERS = regex.compile(rf"[\p{{L}}&&[{UNSPACED}]]{{1,4}}|\p{{L}}{{1,40}}", regex.V1)
UNDETERMINED = "und"
#: Words labelled in one run of forward-backward; longer texts are cut into such runs.
RUN = 256
WORDS_AT_ONCE = 500_000
REMEMBERED = 1_000_000


def word_features(word: str) -> list[str]:
    """Prefixes, suffixes, inner n-grams and the word itself as a lexicon entry."""
    marked = f"<{word}>"
    grams = [marked[i : i + n] for n in (2, 3) for i in range(len(marked) - n + 1)]
    return [*grams, marked[:4], marked[-4:], "=" + word]


def forward_backward(emission: np.ndarray, transition: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Label probabilities of each word, expected transitions, and the log-likelihood normaliser.

    ``emission`` (runs, words, labels) and ``transition`` are log-scores;
    words beyond a run's length are padding.
    """
    runs, steps, labels = emission.shape
    top = emission.max(axis=2, keepdims=True)
    score, move = np.exp(emission - top), np.exp(transition)
    alive = np.arange(steps)[None, :] < lengths[:, None]
    forward, backward = np.empty_like(score), np.ones_like(score)
    scale = np.ones((runs, steps), score.dtype)
    state = score[:, 0]
    for t in range(steps):
        if t:
            state = np.where(alive[:, t, None], (forward[:, t - 1] @ move) * score[:, t], forward[:, t - 1])
        scale[:, t] = state.sum(axis=1)
        forward[:, t] = state / scale[:, t, None]
    expected = np.zeros((labels, labels))
    for t in range(steps - 1, 0, -1):
        ahead = score[:, t] * backward[:, t] / scale[:, t, None] * alive[:, t, None]
        expected += move * (forward[:, t - 1].T @ ahead)
        backward[:, t - 1] = np.where(alive[:, t, None], ahead @ move.T, 1)
    normaliser = float((np.log(scale) * alive).sum() + (top[:, :, 0] * alive).sum())
    return forward * backward * alive[:, :, None], expected, normaliser


@dataclass
class WordLabeller:
    """A trained field: feature weights, transitions and the languages they stand for."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transition: np.ndarray
    index: dict[str, int] = field(default_factory=dict)
    scores: list[np.ndarray] = field(default_factory=list)

    def emissions(self, words: list[str]) -> np.ndarray:
        """Log-scores of the words; those of words met before are remembered."""
        if len(self.index) > REMEMBERED:
            self.index, self.scores = {}, []
        new = [w for w in set(words) if w not in self.index]
        if new:
            known = [[i for f in word_features(w) if (i := self.features.get(f)) is not None] or [len(self.features)] for w in new]
            starts = np.cumsum([0, *map(len, known[:-1])])
            rows = np.add.reduceat(self.weights[np.concatenate(known)], starts, axis=0)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new)), strict=True))
            self.scores = [np.concatenate([*self.scores, rows])]
        return self.scores[0][np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))]

    def label(self, texts: list[list[str]]) -> np.ndarray:
        """For each text, given as words, the summed probabilities of each language."""
        total = np.zeros((len(texts), len(self.languages)))
        owner = np.concatenate([np.full(-(-len(t) // RUN), i, np.int64) for i, t in enumerate(texts)] or [np.zeros(0, np.int64)])
        if not len(owner):
            return total
        lengths = np.concatenate([np.minimum(RUN, len(t) - np.arange(0, len(t), RUN)) for t in texts if t])
        flat = self.emissions([w for t in texts for w in t])
        starts = np.cumsum(lengths) - lengths
        order = np.argsort(lengths, kind="stable")
        for some in np.array_split(order, -(-len(order) // 256)):
            steps = np.arange(lengths[some].max())
            places = np.minimum(starts[some, None] + steps, len(flat) - 1)
            marginals, _, _ = forward_backward(flat[places], self.transition, lengths[some])
            np.add.at(total, owner[some], marginals.sum(axis=1))
        return total


def train(samples: list[tuple[str, str]], rounds: int = 80, seed: int = 7) -> WordLabeller:
    """Fit the field on (text, language) pairs.

    Labelled documents hardly ever switch language, so training sequences are
    spliced from runs of words of different documents; that is what the
    transitions are learned from.
    """
    rng = np.random.default_rng(seed)
    languages = sorted({lang for _, lang in samples})
    runs: list[tuple[list[str], int]] = []
    for text, lang in samples:
        words = LETTERS.findall(text.lower())
        for start in rng.integers(0, max(1, len(words) - 8), size=min(6, len(words) // 4 + 1)):
            if run := words[start : start + int(rng.integers(4, 24))]:
                runs.append((run, languages.index(lang)))
    steps = 48
    sequences: list[list[tuple[str, int]]] = [[]]
    for i in rng.permutation(len(runs)):
        if len(sequences[-1]) >= steps:
            sequences.append([])
        sequences[-1] += [(w, runs[i][1]) for w in runs[i][0]]
    sequences = [s[:steps] for s in sequences if s]
    lengths = np.array([len(s) for s in sequences])

    vocabulary = {w: i for i, w in enumerate(dict.fromkeys(w for s in sequences for w, _ in s))}
    listed = [word_features(w) for w in vocabulary]
    common = Counter(f for fs in listed for f in set(fs))
    uses = Counter(w for s in sequences for w, _ in s)
    features = {f: i for i, f in enumerate(f for f, n in common.items() if n > 1 or uses[f[1:]] > 2 and f[0] == "=")}
    rows = [[features[f] for f in fs if f in features] or [len(features)] for fs in listed]
    flat, starts = np.concatenate(rows), np.cumsum([0, *map(len, rows[:-1])])
    of_word = np.repeat(np.arange(len(rows)), [len(r) for r in rows])

    k = len(languages)
    words = np.zeros((len(sequences), steps), np.int64)
    gold = np.zeros((len(sequences), steps, k))
    moves = np.zeros((k, k))
    for i, s in enumerate(sequences):
        words[i, : len(s)] = [vocabulary[w] for w, _ in s]
        gold[i, np.arange(len(s)), [y for _, y in s]] = 1
        np.add.at(moves, ([y for _, y in s[:-1]], [y for _, y in s[1:]]), 1)

    weights, transition = np.zeros((len(features) + 1, k)), np.zeros((k, k))
    means = [np.zeros_like(weights), np.zeros_like(transition)]
    squares = [np.zeros_like(weights), np.zeros_like(transition)]
    for step in range(1, rounds + 1):
        emission = np.add.reduceat(weights[flat], starts, axis=0)[words]
        marginals, expected, _ = forward_backward(emission, transition, lengths)
        error = (marginals - gold).reshape(-1, k)
        by_word = np.column_stack([np.bincount(words.ravel(), error[:, c], len(vocabulary)) for c in range(k)])
        by_feature = np.column_stack([np.bincount(flat, by_word[of_word, c], len(weights)) for c in range(k)])
        for n, (value, slope) in enumerate(((weights, by_feature), (transition, expected - moves))):
            slope = slope + 0.5 * value
            means[n] = 0.9 * means[n] + 0.1 * slope
            squares[n] = 0.99 * squares[n] + 0.01 * slope**2
            value -= 0.1 * (means[n] / (1 - 0.9**step)) / (np.sqrt(squares[n] / (1 - 0.99**step)) + 1e-8)
    weights[-1] = 0
    return WordLabeller(languages, features, weights.astype(np.float32), transition.astype(np.float32))


def train_labeller(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 500,
    max_chars: int = 100_000,
) -> WordLabeller | None:
    """Fit on a bounded sample: ``docs_per_language`` texts of up to ``max_chars`` characters.

    Returns None when no row has a label and a letter.
    """
    usable = labelled.where(F.col(text_col).rlike(r"\p{L}") & (F.char_length(text_col) <= max_chars))
    sample = labelled_sample(usable, lang_col, id_col, docs_per_language).select(text_col, lang_col, id_col)
    rows = sorted(sample.collect(), key=lambda r: (str(r[2]), r[0]))
    return train([(r[0], r[1]) for r in rows]) if rows else None


def detect_language(docs: DataFrame, labeller: WordLabeller | None, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's share of the words.

    Every word of the text is labelled, those of over 40 letters and those of
    scripts without spaces in pieces.  A null text and one without a letter
    get ``und`` and 0, as does every text when nothing could be learned.  The
    input's columns come back as the struct ``row``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(labeller)

    @F.pandas_udf("lang_pred string, score double")
    def detect(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(_languages(shared.value, texts)), columns=["lang_pred", "score"])

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("row"), detect(F.col(f"`{text_col}`")).alias("found")).select("row", "found.*")


def _languages(labeller: WordLabeller | None, texts: pd.Series) -> Iterator[tuple[str, float]]:
    held: list[list[str]] = []
    size = 0
    for i, text in enumerate(texts, 1):
        held.append(LETTERS.findall(text.lower()) if text and labeller else [])
        size += len(held[-1])
        if size >= WORDS_AT_ONCE or i == len(texts):
            for words, shares in zip(held, labeller.label(held) if labeller else held, strict=True):
                if words:
                    best = int(np.argmax(shares))
                    yield labeller.languages[best], float(min(1.0, shares[best] / len(words)))
                else:
                    yield UNDETERMINED, 0.0
            held, size = [], 0
