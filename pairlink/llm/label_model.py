"""A generative model of labellers that vote without knowing the truth.

Every text has a hidden class, and each labeller votes yes, no or not at all, with a
frequency that depends on the class. Expectation-maximisation finds these frequencies
from how often each combination of votes occurs, and with them the accuracy of each
labeller. Labellers that agree more than the classes explain repeat one another; their
votes are discounted by the correlations that remain within the classes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class LabelModel:
    """What expectation-maximisation found; votes are 1 (yes), 0 (no) or -1 (none)."""

    prior: float
    chances: np.ndarray
    """[class, labeller, vote + 1]: how often a labeller votes so."""
    trust: np.ndarray
    """Weight of each labeller, below 1 where it repeats others."""

    @property
    def accuracies(self) -> np.ndarray:
        """How often each labeller is right when it votes."""
        weight = np.array([1 - self.prior, self.prior])[:, None]
        right = (weight * np.stack([self.chances[0, :, 1], self.chances[1, :, 2]])).sum(0)
        return right / np.maximum((weight * self.chances[:, :, 1:].sum(2)).sum(0), 1e-12)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability of yes for each row of votes."""
        gain = np.log(self.chances[1]) - np.log(self.chances[0])
        odds = np.log(self.prior / (1 - self.prior)) + (gain[np.arange(votes.shape[1]), votes + 1] * self.trust).sum(1)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def fit_label_model(votes: np.ndarray, counts: np.ndarray, known: np.ndarray | None = None, rounds: int = 60) -> LabelModel:
    """Fit the model to distinct vote combinations and how many texts have each.

    ``known`` has, for each combination, how many of its texts are labelled no and yes; these
    texts keep their label, which also settles which class is which. The classes start from
    whether a text has a larger share of yes votes than the average text.
    """
    n, m = votes.shape
    known = np.zeros((n, 2)) if known is None else np.asarray(known, float)
    free = np.maximum(np.asarray(counts, float) - known.sum(1), 0)
    cast = votes >= 0
    yes = np.where(cast.any(1), ((votes == 1).sum(1) + 0.25) / (cast.sum(1) + 0.75), 0.2)
    yes = np.where(yes >= (yes @ counts) / max(np.sum(counts), 1), 0.9, 0.1)
    model = LabelModel(0.5, np.full((2, m, 3), 1 / 3), np.ones(m))
    for _ in range(rounds):
        mass = np.stack([free * (1 - yes) + known[:, 0], free * yes + known[:, 1]])
        total = mass.sum(1)
        chances = np.stack([[(mass[c][:, None] * (votes == v)).sum(0) for v in (-1, 0, 1)] for c in (0, 1)]).transpose(0, 2, 1)
        chances = (chances + 0.1) / (total[:, None, None] + 0.3)
        model = LabelModel(float((total[1] + 0.5) / (total.sum() + 1)), chances, np.ones(m))
        yes = model.posterior(votes)
    model.trust = 1 / (1 + repetition(votes, mass).sum(1))
    return model


def repetition(votes: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """How strongly labellers correlate within the classes; weak correlations count as none."""
    most = np.zeros((votes.shape[1],) * 2)
    for weight in mass:
        total = max(weight.sum(), 1e-9)
        off = votes - weight @ votes / total
        shared = (weight[:, None] * off).T @ off / total
        scale = np.sqrt(np.maximum(np.diag(shared), 1e-9))
        most = np.maximum(most, np.abs(shared) / scale / scale[:, None])
    np.fill_diagonal(most, 0)
    return np.where(most > 0.1, most, 0)
