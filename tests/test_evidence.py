"""Intervals, match weights and calibrated scores, on data made up for these tests and on stored tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from pairlink import jobs
from pairlink.functions.columns import SIMILARITIES
from pairlink.operators import calibration, intervals, match_weights
from pairlink.sources.tables import read_matcher_scores


def link_metrics(tp, fp, fn):
    with np.errstate(invalid="ignore", divide="ignore"):
        precision, recall = tp / (tp + fp), tp / (tp + fn)
        return {"precision": precision, "recall": recall, "f1": 2 * precision * recall / (precision + recall)}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_limits_agree_with_drawing_whole_records(spark, data_root, folder):
    scores = read_matcher_scores(spark, f"{data_root}/{folder}")
    found = {(r.matcher, r.metric): r for r in intervals.metric_intervals(scores).collect()}
    assert found == {(r.matcher, r.metric): r for r in intervals.metric_intervals(scores.union(scores).repartition(5)).collect()}
    rows = scores.filter("verified IS NOT NULL AND decision IS NOT NULL").toPandas().drop_duplicates("score_id")
    rng = np.random.default_rng(1)
    for matcher, own in rows.groupby("matcher"):
        link, said = own.verified.astype(bool), own.decision.astype(bool)
        cells = pd.DataFrame({"id": own.left_id, "tp": link & said, "fp": ~link & said, "fn": link & ~said}).groupby("id").sum().to_numpy(float)
        times = rng.multinomial(len(cells), np.full(len(cells), 1 / len(cells)), 20000)
        value, drawn = link_metrics(*cells.sum(axis=0)), link_metrics(*(times @ cells).T)
        for metric in value:
            r = found[matcher, metric]
            low = np.nanquantile(drawn[metric], [0.005, 0.05])
            high = np.nanquantile(drawn[metric], [0.95, 0.995])
            assert r.value == pytest.approx(value[metric])
            assert low[0] <= r.lower <= low[1] and high[0] <= r.upper <= high[1]


def test_intervals_cover_the_true_precision(spark):
    # 300 matchers with a true precision of 0.7; the pairs of a record are right or wrong together.
    rng, rows = np.random.default_rng(3), []
    for matcher in range(300):
        for record in range(80):
            right = bool(rng.random() < 0.7)
            rows += [(f"m{matcher}", record, right, True)] * int(rng.integers(1, 6))
    scores = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "score_id long, matcher string, left_id long, verified boolean, decision boolean")
    found = intervals.metric_intervals(scores, 1000).filter("metric = 'precision'").collect()
    assert len(found) == 300
    assert 0.9 <= np.mean([r.lower <= 0.7 <= r.upper for r in found]) <= 0.985


def test_undefined_metrics_have_no_limits(spark):
    scores = spark.createDataFrame([(1, "m", 1, False, False), (2, "m", 2, None, True)], "score_id long, matcher string, left_id long, verified boolean, decision boolean")
    assert {tuple(r) for r in intervals.metric_intervals(scores).collect()} == {("m", m, None, None, None) for m in ("precision", "recall", "f1")}


def made_up_levels(rng, share, m, u, n):
    """Similarities whose levels follow a known model."""
    link = rng.random(n) < share
    levels = np.stack([np.where(link, rng.choice(5, n, p=a), rng.choice(5, n, p=b)) for a, b in zip(m, u)], axis=1)
    return link, levels


def test_known_weights_are_recovered_without_verdicts(spark):
    m = [[0.01, 0.04, 0.05, 0.2, 0.7], [0.05, 0.05, 0.1, 0.3, 0.5], [0.1, 0.1, 0.1, 0.2, 0.5]]
    u = [[0.5, 0.3, 0.1, 0.06, 0.04], [0.6, 0.2, 0.1, 0.05, 0.05], [0.4, 0.2, 0.2, 0.1, 0.1]]
    link, levels = made_up_levels(np.random.default_rng(5), 0.25, m, u, 200_000)
    data = pd.DataFrame((levels + 0.5) / 5, columns=[*SIMILARITIES]).assign(dataset="1_2", verified=link)
    found = match_weights.match_weights(spark.createDataFrame(data).repartition(4)).collect()
    assert len(found) == 15
    for r in found:
        k = SIMILARITIES.index(r.similarity)
        assert r.match_share == pytest.approx(0.25, abs=0.02)
        assert (r.m, r.u) == (pytest.approx(m[k][r.level], abs=0.02), pytest.approx(u[k][r.level], abs=0.02))
        assert r.verified_m == pytest.approx(m[k][r.level], abs=0.01)
        assert r.weight == pytest.approx(np.log2(r.m / r.u))


def log_likelihood(share, m, u, levels, weight):
    both = share * np.prod([m[k][levels[:, k]] for k in range(3)], axis=0) + (1 - share) * np.prod([u[k][levels[:, k]] for k in range(3)], axis=0)
    return float(np.log(both) @ weight)


def test_no_other_start_finds_a_likelier_model(spark, small_tables):
    from pairlink.sources.tables import read_pairs_table

    rows = read_pairs_table(spark, small_tables).filter("dataset = '1_4'").toPandas()[[*SIMILARITIES]].dropna()
    levels = np.clip(np.floor(5 * rows.to_numpy()), 0, 4).astype(int)
    patterns, counts = np.unique(levels, axis=0, return_counts=True)
    found = [log_likelihood(*match_weights.fit_classes(patterns, counts.astype(float), seed), patterns, counts / counts.sum()) for seed in range(6)]
    assert found[0] > max(found) - 1e-6
    stored = [r for r in jobs.match_weights(spark, small_tables).collect() if r.dataset == "1_4"]
    for s in SIMILARITIES:
        assert sum(r.m for r in stored if r.similarity == s) == pytest.approx(1) == sum(r.u for r in stored if r.similarity == s)


def rising_fit(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct x and the rising function of them that is closest to y."""
    at, place = np.unique(x, return_inverse=True)
    blocks = []
    for total, n in zip(np.bincount(place, y), np.bincount(place)):
        blocks.append([total, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return at, np.concatenate([[total / n] * k for total, n, k in blocks])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_calibration_is_the_closest_rising_function(spark, data_root, folder):
    scores = read_matcher_scores(spark, f"{data_root}/{folder}")
    found = calibration.calibrated_scores(scores).toPandas()
    rows = scores.toPandas().drop_duplicates("score_id").dropna(subset=["score"])
    assert len(found) == len(rows) == found.score_id.nunique()
    for matcher, own in found.groupby("matcher"):
        judged = rows[(rows.matcher == matcher) & rows.verified.notna()]
        at, values = rising_fit(judged.score.to_numpy(), judged.verified.astype(float).to_numpy())
        assert np.allclose(own.calibrated, np.interp(own.score, at, values), atol=1e-9)


def test_scores_read_as_probabilities_also_without_a_verdict(spark):
    # The chance of a link is the square of the score; half of the verdicts are kept back.
    rng = np.random.default_rng(8)
    score = np.round(rng.random(40_000), 3)
    link = rng.random(len(score)) < score**2
    rows = pd.DataFrame({"score_id": np.arange(len(score)), "matcher": "m", "score": score, "verified": link.astype(object)})
    rows.loc[::2, "verified"] = None
    rows.loc[0, "matcher"] = "without verdicts"
    found = calibration.calibrated_scores(spark.createDataFrame(rows, "score_id long, matcher string, score double, verified boolean")).toPandas()
    found = found.set_index("score_id").sort_index()
    assert np.isnan(found.calibrated[0])
    kept_back = found.iloc[2::2]
    assert np.abs(kept_back.calibrated - kept_back.score**2).mean() < 0.03 < np.abs(kept_back.score - kept_back.score**2).mean()
