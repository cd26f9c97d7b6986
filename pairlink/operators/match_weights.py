"""Telling links from non-links without verdicts, from how often levels of similarity occur together."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.functions.columns import SIMILARITIES, count_where, is_usable_value

LEVELS = 5
STARTS = 40
GAIN_LEFT = 1e-9
"""Likelihood per row that may be left to gain when the search ends."""

RESULT = (
    "dataset string, similarity string, level int, match_share double, m double, u double, "
    "weight double, verified_m double, verified_u double"
)


def fit_classes(levels: np.ndarray, rows: np.ndarray, seed: int = 12345) -> tuple[float, np.ndarray, np.ndarray]:
    """The two classes that explain best how often each pattern of levels occurs.

    Expectation-maximisation from many starts at once; those that end best go on until hardly
    anything is left to gain. Returns the share of the first class and, for both, the
    probability of each level of each similarity. The first class has the higher levels in
    the first similarity.
    """
    width = levels.shape[1]
    has = (levels[:, :, None] == np.arange(LEVELS)).reshape(len(levels), -1).astype(float)
    weight = rows / rows.sum()
    rng = np.random.default_rng(seed)
    chance = rng.dirichlet(np.ones(LEVELS), (STARTS, 2, width)).reshape(STARTS, 2, -1)
    rising = np.arange(1.0, LEVELS + 1)
    chance[0] = np.tile(np.stack([rising, rising[::-1]])[:, None, :] / rising.sum(), (1, width, 1)).reshape(2, -1)
    share = np.tile([0.3, 0.7], (STARTS, 1))

    def step(share: np.ndarray, chance: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        joint = np.exp(np.log(np.maximum(chance, 1e-300)) @ has.T) * share[:, :, None]
        total = np.maximum(joint.sum(axis=1, keepdims=True), 1e-300)
        mine = joint / total * weight
        size = mine.sum(axis=2)
        return size, mine @ has / np.maximum(size, 1e-300)[:, :, None], np.log(total[:, 0]) @ weight

    for steps, kept in ((500, 5), (200_000, 1)):
        earlier = last = None
        for turn in range(steps):
            share, chance, found = step(share, chance)
            if turn % 100 == 99:
                if earlier is not None:
                    gain, before = found - last, last - earlier
                    # Gains shrink by a steady factor, so the rest is a geometric series.
                    if np.all(gain * gain <= GAIN_LEFT * np.maximum(before - gain, 1e-15)) or np.all(gain < 1e-15):
                        break
                earlier, last = last, found
        best = np.argsort(-found)[:kept]
        share, chance = share[best], chance[best]
    share, chance = share[0], chance[0].reshape(2, width, LEVELS)
    chance = np.where(chance < 1e-12, 0, chance)
    order = np.argsort(-(chance[:, 0] @ np.arange(LEVELS)), kind="stable")
    return float(share[order[0]]), chance[order[0]], chance[order[1]]


def match_weights(pairs: DataFrame, similarities: Sequence[str] = SIMILARITIES) -> DataFrame:
    """How strongly each level of each similarity speaks for a link, per dataset, learnt without verdicts.

    Similarities are cut into five levels. Spark counts the rows of each combination of levels,
    at most 125 per dataset; the model is fitted to these counts. Returns, per dataset,
    similarity and level that occurs: match_share, m and u (how often links and non-links have
    the level), weight (log2 of m/u, null if one is 0) and, to compare with, the level's share
    among verified links and non-links.
    """
    usable = F.lit(True)
    for s in similarities:
        usable = usable & is_usable_value(s)
    level = [F.greatest(F.lit(0), F.least(F.lit(LEVELS - 1), F.floor(LEVELS * F.col(s)))).cast("int").alias(s) for s in similarities]
    counted = pairs.filter(usable).select("dataset", "verified", *level).groupBy("dataset", *similarities).agg(
        F.count("*").alias("rows"), count_where(F.col("verified")).alias("links"), count_where(~F.col("verified")).alias("non_links")
    )

    def weigh(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values([*similarities])
        share, m, u = fit_classes(group[[*similarities]].to_numpy(), group["rows"].to_numpy(float))
        out = []
        for k, s in enumerate(similarities):
            seen = group.groupby(s)[["links", "non_links"]].sum()
            among = seen / seen.sum().where(seen.sum() > 0)
            for at, (links, non_links) in zip(seen.index, among.to_numpy()):
                a, b = m[k][at], u[k][at]
                weight = float(np.log2(a / b)) if a > 0 and b > 0 else None
                known = [None if np.isnan(x) else float(x) for x in (links, non_links)]
                out.append((group["dataset"].iloc[0], s, int(at), share, float(a), float(b), weight, *known))
        return pd.DataFrame(out, columns=[c.split()[0] for c in RESULT.split(", ")], dtype=object)

    return counted.groupBy("dataset").applyInPandas(weigh, RESULT)
