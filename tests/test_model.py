"""Model fits against a NumPy Newton solver; save, reload and score round trips."""

from __future__ import annotations

import numpy as np
import pytest

from pairlink import jobs
from pairlink.functions.columns import SIMILARITIES
from pairlink.operators import model, split
from pairlink.sources.tables import read_link_models, read_pairs_table


def newton_logistic(x, y, reg=0.0, iters=100):
    """Minimise mean log loss + reg/2 * sum((w_j * s_j)^2) (intercept unpenalised)."""
    n, d = x.shape
    s = x.std(axis=0, ddof=1)
    xb = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros(d + 1)
    pen = np.concatenate([[0.0], reg * s**2])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(xb @ theta)))
        grad = xb.T @ (p - y) / n + pen * theta
        hess = (xb.T * (p * (1 - p))) @ xb / n + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.max(np.abs(step)) < 1e-13:
            break
    return theta


def pairwise_auc(margin, y):
    pos, neg = margin[y == 1], margin[y == 0]
    diff = pos[:, None] - neg[None, :]
    return ((diff > 0).sum() + 0.5 * (diff == 0).sum()) / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def first_n_sample(spark, small_tables):
    pairs = read_pairs_table(spark, small_tables)
    rows = split.split_first_n(pairs, "1_2", 1000).filter("split = 'train'").orderBy("label", "row_order").collect()
    x = np.array([[r[f] for f in SIMILARITIES] for r in rows])
    y = np.array([r.label for r in rows])
    return rows, x, y


def test_converged_fit_matches_newton(spark, small_tables, first_n_sample):
    _, x, y = first_n_sample
    expected = newton_logistic(x, y)
    got = {r.term: r.value for r in jobs.fit_logistic_converged(spark, small_tables).collect()}
    for term, value in zip(["intercept", *SIMILARITIES], expected, strict=True):
        assert got[term] == pytest.approx(value, rel=1e-4)


def test_ten_iteration_fit_is_near_the_optimum(spark, small_tables, first_n_sample):
    _, x, y = first_n_sample
    expected = newton_logistic(x, y)
    got = {r.term: r.value for r in jobs.fit_scoring_model(spark, small_tables).collect()}
    assert got["maxIter"] == 10.0 and got["regParam"] == 0.0
    for term, value in zip(["intercept", *SIMILARITIES], expected, strict=True):
        assert got[term] == pytest.approx(value, rel=0.2)


def test_penalty_search_on_fixed_folds_matches_newton(spark, small_tables, first_n_sample):
    rows, x, y = first_n_sample
    # Fold = 0-based rank within class by row_order, modulo 3 (rows are sorted that way).
    fold = np.zeros(len(rows), dtype=int)
    for label in (0.0, 1.0):
        idx = [i for i, r in enumerate(rows) if r.label == label]
        fold[idx] = np.arange(len(idx)) % 3
    expected = {}
    for reg in (0.3, 0.1, 0.01):
        aucs = []
        for f in range(3):
            theta = newton_logistic(x[fold != f], y[fold != f], reg)
            margin = theta[0] + x[fold == f] @ theta[1:]
            aucs.append(pairwise_auc(margin, y[fold == f]))
        expected[reg] = float(np.mean(aucs))
    got = {r.reg_param: r for r in jobs.cross_validate_converged(spark, small_tables).collect()}
    for reg, auc in expected.items():
        assert got[reg].mean_auc == pytest.approx(auc, abs=1e-6)
    best = max(expected, key=lambda r: (expected[r], -[0.3, 0.1, 0.01].index(r)))
    assert [r for r, row in got.items() if row.is_best] == [best]


def test_reload_scores_exactly_as_before(spark, tiny_tables):
    out = jobs.load_model_and_score(spark, tiny_tables)
    assert out.count() == split.usable_rows(read_pairs_table(spark, tiny_tables)).count()
    assert out.filter("NOT same_as_saved").count() == 0


def test_describe_and_score_with_stored_models(spark, tiny_tables):
    models = read_link_models(spark, tiny_tables)
    described = model.describe_stored_models(models)
    assert described.count() == 6 * models.count()
    weights = {k: 0.0 for k in ("w_title", "w_artist", "w_album")} | {"intercept": 0.0, "threshold": 0.5}
    scored = model.score_pairs(read_pairs_table(spark, tiny_tables), weights)
    # A score of exactly 0.5 equals the threshold and is not a link.
    assert scored.filter("prediction = 1.0").count() == 0


def test_saved_experiment_models_round_trip(spark, tiny_tables):
    saved = jobs.save_model(spark, tiny_tables).collect()
    assert len(saved) == 9
    assert all(np.isfinite([r.intercept, r.w_title, r.w_artist, r.w_album]).all() for r in saved)


def test_fitted_pipeline_scores_like_its_weights(spark, tiny_tables):
    pairs = read_pairs_table(spark, tiny_tables)
    sample = split.split_first_n(pairs, "1_2", 100).filter("split = 'train'")
    fitted = model.fit_pipeline(sample)
    by_model = model.score_with_model(split.usable_rows(pairs).select("dataset", "row_order", "left_id", "right_id", "label", *SIMILARITIES), fitted)
    by_weights = model.score_pairs(pairs, model.model_weights(fitted))
    a = {(r.dataset, r.row_order, r.left_id): (r.margin, r.prediction) for r in by_model.collect()}
    b = {(r.dataset, r.row_order, r.left_id): (r.margin, r.prediction) for r in by_weights.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k][0] - b[k][0]) < 1e-9 and a[k][1] == b[k][1] for k in a)
