"""Toxicity of documents by multiple-instance learning.

Labels mark whole documents, while a sentence or two make a document toxic.
Each sentence gets a probability from its words, and a document is toxic if
any of its sentences is (noisy-or).  Fitting that on document labels teaches
the sentence scores, which then locate the offending sentences.
"""

from __future__ import annotations

import math
from array import array
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SENTENCES = regex.compile(r"[^.!?\n]+")
WORDS = regex.compile(r"[\p{L}\p{M}']+")
REMEMBERED = 1_000_000


def word_features(word: str) -> list[str]:
    """The word and its stems of four to six letters, which catch inflected forms."""
    return [word, *(word[:n] + "-" for n in (4, 5, 6) if len(word) >= n)]


class WordScores(dict):
    """Summed feature weights of each word, worked out when first met."""

    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = score = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return score


@dataclass
class SentenceModel:
    weights: dict[str, float]
    bias: float

    def scores(self, text: str | None, words: WordScores) -> Iterator[tuple[str, float]]:
        """Each sentence with the logit of its probability."""
        for sentence in SENTENCES.findall(text or ""):
            yield sentence, self.bias + sum(map(words.__getitem__, WORDS.findall(sentence.lower())))


def noisy_or(logits: list[float]) -> float:
    """Probability that at least one sentence is toxic."""
    none = sum(-math.log1p(math.exp(min(z, 500.0))) for z in logits)
    return -math.expm1(none)


def train(samples: list[tuple[str, int]], rounds: int = 150, min_toxic_docs: int = 3, sparsity: float = 1.0) -> SentenceModel:
    """Fit sentence scores to (text, 0 or 1) pairs by the noisy-or likelihood.

    Only features of ``min_toxic_docs`` toxic texts or more get a weight, and
    ``sparsity`` holds weights at zero that explain less than about that many
    texts; otherwise rare harmless words would explain the toxic ones.
    """
    once: dict[str, str] = {}  # holds each word once, however often it occurs
    docs = [[[once.setdefault(w, w) for w in WORDS.findall(s.lower())] for s in SENTENCES.findall(text)] or [[]] for text, _ in samples]
    seen = Counter(
        f for doc, (_, y) in zip(docs, samples, strict=True) if y for f in {f for s in doc for w in s for f in word_features(w)}
    )
    features = {f: i for i, f in enumerate(f for f, n in seen.items() if n >= min_toxic_docs)}
    known: dict[str, list[int]] = {}
    flat, sentence_of = array("q"), array("q")
    doc_of: list[int] = []
    for d, doc in enumerate(docs):
        for sentence in doc:
            for w in sentence:
                if w not in known:
                    known[w] = [features[f] for f in word_features(w) if f in features]
                flat.extend(known[w])
                sentence_of.extend([len(doc_of)] * len(known[w]))
            doc_of.append(d)
    del docs, known, once
    of, sentence, feature = np.array(doc_of), np.array(sentence_of, np.int64), np.array(flat, np.int64)
    toxic = np.array([y for _, y in samples], float)
    weights, bias = np.zeros(len(features)), -6.0
    mean, square = np.zeros(len(features) + 1), np.zeros(len(features) + 1)
    for step in range(1, rounds + 1):
        logit = np.clip(bias + np.bincount(sentence, weights[feature], len(of)), -30, 30)
        none = np.bincount(of, -np.log1p(np.exp(logit)), len(toxic))
        any_toxic = np.clip(-np.expm1(none), 1e-9, 1)
        pull = np.where(toxic == 1, np.exp(none) / any_toxic, -1.0)
        slope = pull[of] / (1 + np.exp(-logit))
        pull_back = sparsity * np.tanh(weights / 0.02) + 0.02 * weights
        ascent = np.append(np.bincount(feature, slope[sentence], len(features)) - pull_back, slope.sum())
        mean, square = 0.9 * mean + 0.1 * ascent, 0.99 * square + 0.01 * ascent**2
        move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights + move[:-1], bias + move[-1]
    return SentenceModel({f: float(weights[i]) for f, i in features.items() if abs(weights[i]) > 0.05}, float(bias))


def train_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_docs: int = 6000,
    max_chars: int = 100_000,
) -> SentenceModel | None:
    """Fit on at most about ``max_docs`` labelled texts of up to ``max_chars`` characters.

    The sample is picked by a hash of the id.  Rows without a label of 0 or 1
    are left out; None when nothing is labelled.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).groupBy(id_col).agg(F.max(label_col).cast("int").alias("is_toxic"))
    count = known.count()
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(id_col)), F.lit(1_000_000))
    chosen = known.where(place < int(1_000_000 * min(1.0, max_docs / max(1, count))))
    texts = docs.where(F.char_length(text_col) <= max_chars).select(id_col, text_col)
    rows = sorted(texts.join(F.broadcast(chosen), id_col).collect(), key=lambda r: (str(r[0]), r[1]))
    return train([(r[1], r["is_toxic"]) for r in rows]) if rows else None


def score_toxicity(docs: DataFrame, model: SentenceModel | None, text_col: str = "text", max_listed: int | None = None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``sentences``, those that alone reach 0.5.

    Null and empty texts have no sentences and score 0; so does every text
    without a model.  ``max_listed`` limits how many sentences are listed,
    not how many are scored.  The input's columns come back as ``row``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("score double, sentences array<string>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        words = WordScores(model.weights) if model else WordScores({})
        for texts in batches:
            rows = []
            for text in texts:
                scored = list(model.scores(text, words)) if model else []
                offending = [s.strip() for s, z in scored if z >= 0]
                rows.append((noisy_or([z for _, z in scored]), offending[:max_listed]))
            yield pd.DataFrame(rows, columns=["score", "sentences"])

    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(row.alias("row"), score(F.col(f"`{text_col}`")).alias("found")).select("row", "found.*")
