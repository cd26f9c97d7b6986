"""Toxicity scores learnt by weak supervision.

Many simple voters look at a text: fixed word lists, patterns of writing, and lists of
word openings that labelled texts show to be telling, in whatever language. A generative
label model (``label_model``) estimates from all texts how accurate the voters are and how
much they repeat each other. Its posterior labels train a linear classifier on hashed text
features, which gives the score. A text with a label keeps it as its posterior.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.llm.label_model import LabelModel, fit_label_model
from pairlink.llm.linear_text import BITS, LinearModel, feature_counts, feature_table, fit, text_score, word_features, writing
from pairlink.llm.sampling import pick_ids, training_texts
from pairlink.llm.words import blocks, text_or_empty, without
from pairlink.sources.storage import materialize

WORD_LISTS = {
    "insults": "idiot idiots moron morons imbecile loser losers clown clowns fool dumbass jerk",
    "contempt": "scum trash garbage vermin filth worthless pathetic disgusting useless",
    "belittling": "stupid dumb retarded brainless braindead ugly",
    "abuse": "bitch bastard asshole fuck fucking fucker shit bullshit whore slut",
    "de": "idiot trottel arschloch scheiße abschaum dummkopf wichser",
    "fr": "connard salope merde abruti crétin ordure débile",
    "es": "idiota imbécil mierda gilipollas cabrón basura puta",
}
"""Words that are rarely used but to insult."""

PATTERNS = {"shouting": (1, 0), "repetition": (0, 1), "shouted repetition": (1, 1)}
"""Ways of writing a word: in capitals, and the same as the word before."""

LEARNT_VOTERS = 12
LEARNT_TERMS = 240
MIN_LIFT = 3.0
LABELLED_ROWS = 8000
UNLABELLED_ROWS = 3000
THRESHOLD = 0.7
RESULT = ("score", "predicted")


@dataclass
class ToxicityModel:
    """The voters, what was found about them, and the classifier trained from them."""

    voters: list[np.ndarray]
    """Feature numbers, any of which makes a voter say yes; without one it does not vote."""
    label_model: LabelModel
    classifier: LinearModel


def fixed_voters() -> list[np.ndarray]:
    """The word lists and ways of writing as feature numbers."""
    lists = [feature_table(pa.array(words.split()))[0][:, 0] for words in WORD_LISTS.values()]
    return lists + [writing([shouted], [again]) for shouted, again in PATTERNS.values()]


def learnt_voters(texts: list[np.ndarray], labels: np.ndarray) -> list[np.ndarray]:
    """Features that labelled toxic texts have far more frequently than others, dealt to voters."""
    if not len(texts):
        return []
    seen, hits = feature_counts(texts, labels)
    prior = (labels.sum() + 0.5) / (len(labels) + 1)
    lift = (hits + prior) / (seen + 1) / prior
    gain = np.where((lift >= MIN_LIFT) & (hits >= 3), hits * np.log(np.maximum(lift, 1)), 0)
    best = np.argsort(-gain, kind="stable")[:LEARNT_TERMS]
    best = best[gain[best] > 0]
    return [best[k::LEARNT_VOTERS] for k in range(min(LEARNT_VOTERS, len(best)))]


def ballots(texts: list[np.ndarray], voters: list[np.ndarray]) -> np.ndarray:
    """The votes for each text as one number with a bit for each voter."""
    table = np.zeros(1 << BITS, np.int64)
    for bit, voter in enumerate(voters):
        table[voter] |= 1 << bit
    return np.array([np.bitwise_or.reduce(table[t]) if len(t) else 0 for t in texts], np.int64)


def votes_of(ballot: np.ndarray, voters: int) -> np.ndarray:
    """Votes, 1 or -1 (none), by text and voter."""
    return np.where(ballot[:, None] >> np.arange(voters) & 1, 1, -1)


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
    labelled_rows: int = LABELLED_ROWS, unlabelled_rows: int = UNLABELLED_ROWS,
) -> ToxicityModel:
    """Learn from docs, some of which have a label (1 toxic, 0 not) in ``labels``.

    The label model counts the votes for all docs. Features for the classifier and the learnt
    voters come from at most ``labelled_rows`` and ``unlabelled_rows`` texts, picked by a hash
    of the id. Rows without id or label count as unlabelled. Without any labels only the
    fixed voters vote; without any docs every score is the same.
    """
    docs = docs.select(F.col(id).alias("id"), text_or_empty(text).alias("text"))
    known = labels.where(f"`{id}` IS NOT NULL AND `{label}` IS NOT NULL").groupBy(F.col(id).alias("id")).agg(F.max(label).cast("double").alias("label"))
    texts, truth = training_texts(docs, known.join(F.broadcast(pick_ids(known, labelled_rows)), "id"), lambda block: block.column("label").to_numpy())
    voters = fixed_voters() + learnt_voters(texts, truth)

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            votes = ballots(word_features(block.column("text")), voters)
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(votes)], ["id", "votes"])

    cast = materialize(docs.mapInArrow(vote, docs.select("id").schema.add("votes", "long")), "votes").join(known, "id", "left")
    table = cast.groupBy("votes").agg(
        F.count("*").alias("n"), F.count_if(F.col("label") < 0.5).alias("no"), F.count_if(F.col("label") >= 0.5).alias("yes")
    ).toPandas()
    combinations = votes_of(table["votes"].to_numpy(np.int64), len(voters))
    model = fit_label_model(combinations, table["n"].to_numpy(float), table[["no", "yes"]].to_numpy(float))
    more, _ = training_texts(docs, pick_ids(cast.where("label IS NULL"), unlabelled_rows), lambda block: np.zeros(block.num_rows))
    guesses = model.posterior(votes_of(ballots(more, voters), len(voters)))
    return ToxicityModel(voters, model, fit(texts + more, np.concatenate([truth, guesses])))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text; only the text is used.

    Returns the input columns with score (0 to 1, higher: more likely toxic) and predicted
    (1 from ``threshold`` on, else 0); input columns with one of these names are replaced.
    A null or empty text gets the score of a text without features. An empty table gives an
    empty one.
    """
    scored = without(docs, RESULT).withColumn("score", text_score(text_or_empty(text), model.classifier))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
