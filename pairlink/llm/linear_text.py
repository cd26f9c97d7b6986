"""Hashed text features and a linear classifier on them, trained from soft labels.

A text's features are the distinct words in it, the openings and endings of its words, how
its words are written, and word repetition, each hashed to one of 2 ** 20 numbers. They
say nothing about order, so that a text of any length is scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from pairlink.llm.words import Words, blocks, mix

BITS = 20
OPENINGS = (4, 5, 6)
ENDINGS = (1, 2, 3)


def feature_table(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row of feature numbers for each word, and where each text's rows start.

    The first column stands for the whole word, the last for how it is written.
    """
    words, lower = Words.of(texts, lower=False), Words.of(texts)
    capitals = np.concatenate([[0], np.cumsum((words.data >= 65) & (words.data <= 90))])
    shouted = capitals[words.ends] - capitals[words.starts] >= np.maximum(2, (words.ends - words.starts) // 2)
    whole = lower.hashes()
    again = np.zeros(len(whole), bool)
    again[1:] = (whole[1:] == whole[:-1]) & (words.text_of[1:] == words.text_of[:-1])
    kinds = [whole, *(lower.hashes(head=k) for k in OPENINGS), *(lower.hashes(tail=k) for k in ENDINGS)]
    return np.stack([feature(k, h) for k, h in enumerate(kinds)] + [writing(shouted, again)], axis=1), words.first


def feature(kind: int, code: np.ndarray) -> np.ndarray:
    """Feature numbers of 64-bit codes of one kind."""
    return (mix(code + np.uint64(kind)) >> np.uint64(64 - BITS)).astype(np.int32)


def writing(shouted: np.ndarray, again: np.ndarray) -> np.ndarray:
    """Feature numbers for words in capitals and words that repeat the one before."""
    return feature(99, np.asarray(shouted, np.uint64) * np.uint64(2) + np.asarray(again, np.uint64))


def word_features(texts: pa.Array) -> list[np.ndarray]:
    """The distinct feature numbers of each text, sorted. A text without words has none."""
    table, first = feature_table(texts)
    return [np.unique(table[a:b]) for a, b in zip(first[:-1], first[1:])]


def feature_counts(texts: list[np.ndarray], labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many texts have each feature, and the sum of their labels; some texts are counted at a time."""
    seen, hits = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS)
    for a in range(0, len(texts), 1000):
        part = texts[a : a + 1000]
        flat = np.concatenate(part)
        seen += np.bincount(flat, minlength=1 << BITS)
        hits += np.bincount(flat, np.repeat(labels[a : a + 1000], [*map(len, part)]), minlength=1 << BITS)
    return seen, hits


@dataclass
class LinearModel:
    """A logistic score from feature numbers: weights of some features, 0 for all others."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """The score, 0 to 1, of each text's features."""
        table = np.zeros(1 << BITS)
        table[self.features] = self.weights
        return 1 / (1 + np.exp(-np.array([table[t].sum() + self.bias for t in texts])))


def fit(texts: list[np.ndarray], labels: np.ndarray, most: int = 4096, penalty: float = 0.3, steps: int = 300) -> LinearModel:
    """Logistic regression on soft labels (0 to 1) with the most telling features.

    The rarer kind counts more, by the root of how much rarer it is.
    Of the features in three texts or more, the ``most`` with the largest likelihood gain
    from knowing them are used. Without texts of both kinds the score is the mean label.
    """
    labels = np.clip(np.asarray(labels, float), 0, 1)
    n, positive = len(labels), labels.sum()
    prior = (positive + 0.5) / (n + 1)
    bias = float(np.log(prior / (1 - prior)))
    seen, hits = feature_counts(texts, labels)
    share = (hits + 4 * prior) / (seen + 4)
    gain = seen * (share * np.log(share / prior) + (1 - share) * np.log((1 - share) / (1 - prior)))
    gain[seen < 3] = 0
    chosen = np.sort(np.argsort(-gain, kind="stable")[:most])
    chosen = chosen[gain[chosen] > 3]
    if not len(chosen) or positive < 0.5 or n - positive < 0.5:
        return LinearModel(np.zeros(0, np.int32), np.zeros(0), bias)
    place = np.full(1 << BITS, -1, np.int32)
    place[chosen] = np.arange(len(chosen), dtype=np.int32)
    used = [c[c >= 0] for c in (place[t] for t in texts)]
    rows, columns = np.repeat(np.arange(n, dtype=np.int32), [*map(len, used)]), np.concatenate(used)
    rare = np.sqrt((n - positive) / positive)
    share = np.where(labels > 0.5, max(rare, 1), max(1 / rare, 1))
    weights, speed, scale = np.zeros(len(chosen)), np.zeros(len(chosen)), np.zeros(len(chosen))
    for step in range(1, steps + 1):
        margin = np.bincount(rows, weights[columns], minlength=n) + bias
        error = share * (1 / (1 + np.exp(-np.clip(margin, -40, 40))) - labels)
        slope = np.bincount(columns, error[rows], minlength=len(chosen)) + penalty * weights
        speed = 0.9 * speed + 0.1 * slope
        scale = 0.99 * scale + 0.01 * slope**2
        weights -= 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(scale / (1 - 0.99**step)) + 1e-6)
        bias -= 2 * float(error.mean())
    return LinearModel(chosen, weights, bias)


def text_score(text: Column, model: LinearModel) -> Column:
    """The score of a text column. Only the text goes to Python, and only the score comes back."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.score(word_features(b.column("text"))) for b in blocks([pa.RecordBatch.from_arrays([texts], ["text"])])]
            yield pa.array(np.concatenate(found or [np.zeros(0)]), pa.float64())

    return score(text)
