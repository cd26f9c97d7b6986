"""Text quality scores learnt from heuristics that each are only partly right.

Overlapping heuristics vote on every text: good, bad or no opinion. The label model
(``label_model``) estimates from all votes how accurate each of them is, without any
labels. Its posterior labels train a hashed linear scorer (``linear_text``), which judges
a text by its words and so also where the heuristics have no opinion.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.llm.label_model import LabelModel, fit_label_model
from pairlink.llm.linear_text import LinearModel, fit, text_score
from pairlink.llm.sampling import pick_ids, training_texts
from pairlink.llm.words import Words, blocks, text_or_empty, without
from pairlink.sources.storage import materialize

HEURISTICS = {
    "symbols": (0.04, 0.10),
    "capitals": (0.10, 0.30),
    "repeated words": (0.03, 0.15),
    "word endings that are symbols": (0.25, 0.50),
    "words without letters": (0.10, 0.25),
    "odd word lengths": (0.05, 0.20),
}
"""Share of a text below which a heuristic votes good, and above which it votes bad."""

MIN_WORDS = 8
TRAINING_ROWS = 8000
RESULT = ("quality_score",)


@dataclass
class QualityModel:
    """What the label model found about the heuristics, and the scorer trained from it."""

    label_model: LabelModel
    scorer: LinearModel


def heuristic_votes(texts: pa.Array) -> np.ndarray:
    """Votes (1 good, 0 bad, -1 none) by text and heuristic; texts of few words get none."""
    words = Words.of(texts, lower=False)
    data, starts, ends, n = words.data, words.starts, words.ends, len(words.starts)
    letter = ((data | 32) >= 97) & ((data | 32) <= 122) | (data >= 128)
    symbol = ~letter & (data > 32) & ~((data >= 48) & (data <= 57)) & ~np.isin(data, np.frombuffer(b".,;:'?-()\"", np.uint8))
    total = {k: np.concatenate([[0], np.cumsum(v)]) for k, v in {"letter": letter, "symbol": symbol, "capital": (data >= 65) & (data <= 90)}.items()}
    inside = {k: v[ends] - v[starts] for k, v in total.items()}
    codes, again = Words.of(texts).hashes(), np.zeros(n, bool)
    again[1:] = codes[1:] == codes[:-1]
    length = ends - starts
    parts = [inside["symbol"], inside["capital"], again, symbol[ends - 1] if n else again, inside["letter"] == 0, (length > 40) | (length == 0)]
    whole = [length, np.maximum(inside["letter"], 1), *[np.ones(n)] * 4]
    count = np.diff(words.first)
    votes = []
    for part, base, (low, high) in zip(parts, whole, HEURISTICS.values()):
        share = np.bincount(words.text_of, part, len(count)) / np.maximum(np.bincount(words.text_of, base, len(count)), 1)
        votes.append(np.where(count < MIN_WORDS, -1, np.where(share <= low, 1, np.where(share >= high, 0, -1))))
    return np.stack(votes, axis=1)


def learn_quality(docs: DataFrame, id: str = "doc_id", text: str = "text", training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Estimate the heuristics from all docs and train the scorer on at most ``training_rows``.

    The training texts are picked by a hash of the id. No labels are used. Without any docs
    every score is the same.
    """
    docs = docs.select(F.col(id).alias("id"), text_or_empty(text).alias("text"))
    places = 3 ** np.arange(len(HEURISTICS))

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            ballots = (heuristic_votes(block.column("text")) + 1) @ places
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(ballots, pa.int64())], ["id", "votes"])

    cast = materialize(docs.mapInArrow(vote, docs.select("id").schema.add("votes", "long")), "votes")
    table = cast.groupBy("votes").count().toPandas()
    opened = lambda ballots: ballots[:, None] // places % 3 - 1
    model = fit_label_model(opened(table["votes"].to_numpy(np.int64)), table["count"].to_numpy(float))

    ballot = lambda block: (heuristic_votes(block.column("text")) + 1) @ places
    texts, marks = training_texts(docs, pick_ids(cast, training_rows), ballot)
    return QualityModel(model, fit(texts, model.posterior(opened(marks.astype(np.int64)))))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text") -> DataFrame:
    """Score every whole text.

    Returns the input columns with quality_score (0 to 1, higher: better); an input column of
    that name is replaced. A null or empty text gets the score of a text without features.
    An empty table gives an empty one.
    """
    return without(docs, RESULT).withColumn("quality_score", text_score(text_or_empty(text), model.scorer))
