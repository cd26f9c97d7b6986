"""Confusion counts, metrics and curves on small hand-checkable inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.linalg import Vectors

from pairlink.operators import curves, metrics

# Ten scored rows: a tied score (0.8), a score exactly at the 0.5 threshold,
# four links against six non-links, and FP != FN.
LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1]


@pytest.fixture(scope="module")
def ten(spark):
    rows = [(float(y), s, 1.0 if s > 0.5 else 0.0) for y, s in zip(LABELS, SCORES)]
    return spark.createDataFrame(rows, "label double, score double, prediction double")


def test_confusion_counts_and_matrix(ten):
    c = metrics.confusion_counts(ten).collect()[0]
    assert (c.n, c.tp, c.tn, c.fp, c.fn) == (10, 3, 4, 2, 1)
    cells = {(r.label, r.prediction): r.n for r in metrics.confusion_matrix(metrics.confusion_counts(ten)).collect()}
    assert cells == {(0.0, 0.0): 4, (0.0, 1.0): 2, (1.0, 0.0): 1, (1.0, 1.0): 3}


def test_binary_micro_weighted(ten):
    counts = metrics.confusion_counts(ten)
    b = metrics.with_binary_metrics(counts).collect()[0]
    assert b.precision == pytest.approx(0.6)
    assert b.recall == pytest.approx(0.75)
    assert b.accuracy == pytest.approx(0.7)
    assert b.f1 == pytest.approx(2 / 3)
    m = metrics.with_micro_metrics(counts).collect()[0]
    assert m.micro_precision == m.micro_recall == m.micro_f1 == pytest.approx(0.7)
    w = metrics.with_weighted_metrics(counts).collect()[0]
    assert w.weighted_precision == pytest.approx(0.72)
    assert w.weighted_recall == pytest.approx(0.7)
    assert w.weighted_tpr == pytest.approx(0.7)
    assert w.weighted_f1 == pytest.approx(0.703030, abs=1e-6)
    assert w.weighted_fpr == pytest.approx(0.283333, abs=1e-6)


def test_weighted_metrics_agree_with_mllib(ten):
    w = metrics.with_weighted_metrics(metrics.confusion_counts(ten)).collect()[0]
    for ours, name in [
        ("weighted_precision", "weightedPrecision"),
        ("weighted_recall", "weightedRecall"),
        ("weighted_f1", "weightedFMeasure"),
        ("weighted_tpr", "weightedTruePositiveRate"),
        ("weighted_fpr", "weightedFalsePositiveRate"),
    ]:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName=name)
        assert w[ours] == pytest.approx(ev.evaluate(ten), abs=1e-12)


def _points(df, cols):
    return [tuple(round(r[c], 9) for c in cols) for r in df.orderBy("point").collect()]


def test_roc_on_decision_and_score(ten):
    on_pred = _points(curves.roc_curve(ten, score="prediction"), ["fpr", "tpr"])
    assert on_pred == [(0, 0), (round(1 / 3, 9), 0.75), (1, 1), (1, 1)]
    on_score = _points(curves.roc_curve(ten), ["fpr", "tpr"])
    expected = [(0, 0), (0, 1 / 4), (1 / 6, 1 / 2), (1 / 6, 3 / 4), (1 / 3, 3 / 4), (1 / 3, 1),
                (1 / 2, 1), (2 / 3, 1), (5 / 6, 1), (1, 1), (1, 1)]
    assert on_score == [tuple(round(x, 9) for x in p) for p in expected]


def test_pr_curve_on_score_and_decision(ten):
    got = _points(curves.pr_curve(ten), ["recall", "precision"])
    expected = [(0, 1), (1 / 4, 1), (1 / 2, 2 / 3), (3 / 4, 3 / 4), (3 / 4, 3 / 5), (1, 2 / 3),
                (1, 4 / 7), (1, 1 / 2), (1, 4 / 9), (1, 2 / 5)]
    assert got == [tuple(round(x, 9) for x in p) for p in expected]
    newer = _points(curves.pr_curve(ten, score="prediction", first_precision_one=False), ["recall", "precision"])
    assert newer == [(0, 0.6), (0.75, 0.6), (1, 0.4)]


def test_roc_auc_exact_and_against_mllib(spark, ten):
    on_score = curves.roc_auc(ten).collect()[0]
    on_pred = curves.roc_auc(ten, score="prediction").collect()[0]
    assert (on_score.links, on_score.non_links) == (4, 6)
    assert on_score.roc_auc == pytest.approx(0.854167, abs=1e-6)
    assert on_pred.roc_auc == pytest.approx(0.708333, abs=1e-6)
    as_vectors = spark.createDataFrame(
        [(float(y), Vectors.dense([-s, s])) for y, s in zip(LABELS, SCORES)], ["label", "rawPrediction"]
    )
    mllib = BinaryClassificationEvaluator(numBins=0).evaluate(as_vectors)
    assert on_score.roc_auc == pytest.approx(mllib, abs=1e-12)


def test_threshold_summary_and_best_f1(ten):
    summary = curves.threshold_summary(ten)
    rows = {r.threshold: r for r in summary.collect()}
    assert len(rows) == 9
    assert rows[0.7].precision == pytest.approx(0.75) and rows[0.7].recall == pytest.approx(0.75)
    best = curves.best_f1_threshold(summary).collect()[0]
    # F1 is 0.75 at 0.7 and at 0.5 (precision 2/3, recall 1 gives 0.8 at 0.5): 0.5 wins.
    assert best.threshold == 0.5 and best.f1 == pytest.approx(0.8)


def test_no_predicted_links_and_one_class(spark):
    # Made-up rows: nothing predicted a link; then a test set with links only.
    none_pred = spark.createDataFrame([(1.0, 0.0), (0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    b = metrics.with_binary_metrics(metrics.confusion_counts(none_pred)).collect()[0]
    assert b.precision is None and b.f1 is None and b.recall == 0.0
    w = metrics.with_weighted_metrics(metrics.confusion_counts(none_pred)).collect()[0]
    assert w.weighted_precision == pytest.approx(2 / 3 * 2 / 3)
    one_class = spark.createDataFrame([(1.0, 0.9, 1.0), (1.0, 0.2, 0.0)], "label double, score double, prediction double")
    cells = metrics.confusion_matrix(metrics.confusion_counts(one_class)).collect()
    assert len(cells) == 4 and sum(r.n for r in cells) == 2
    assert curves.roc_auc(one_class).collect()[0].roc_auc is None
    assert curves.approx_roc_auc(one_class).collect()[0].approx_auc is None


def _brute_force(rows):
    """Per group and distinct score: links and non-links at or above it (plain Python)."""
    out = {}
    for g in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == g]
        for s in {r[1] for r in mine}:
            out[(g, s)] = (
                sum(1 for r in mine if r[1] >= s and r[2] == 1.0),
                sum(1 for r in mine if r[1] >= s and r[2] == 0.0),
                len({r[1] for r in mine if r[1] >= s}),
            )
    return out


def test_bucketed_running_sums_match_brute_force(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        g = rnd.choice(["a", "b", "c"])
        # Heavy ties on a few values plus a spread of distinct scores; group c is narrow.
        s = rnd.choice([0.0, 0.5, 1.0]) if rnd.random() < 0.3 else round(rnd.random(), 3)
        if g == "c":
            s = 0.4 + s / 100
        rows.append((g, s, 1.0 if rnd.random() < 0.3 + 0.4 * s else 0.0))
    rows.append(("d", float("nan"), 1.0))  # NaN scores are left out
    df = spark.createDataFrame(rows, "g string, score double, label double").repartition(5)
    points, totals = curves.cumulative_counts(df, ["g"], buckets=64)
    got = {(r.g, r.threshold): (r.cum_pos, r.cum_neg, r.point) for r in points.collect()}
    clean = [r for r in rows if r[1] == r[1]]
    assert got == _brute_force(clean)
    k = {r.g: r.K for r in totals.collect()}
    assert k == {g: len({r[1] for r in clean if r[0] == g}) for g in "abc"}


def test_approx_auc_close_to_exact(spark):
    rnd = random.Random(11)
    rows = [("m", round(rnd.random() ** 2, 4), 1.0 if rnd.random() < 0.2 else 0.0) for _ in range(20000)]
    rows += [("m", 0.0, 0.0)] * 3000  # a heavy tie
    df = spark.createDataFrame(rows, "g string, score double, label double")
    exact = curves.roc_auc(df, ["g"]).collect()[0].roc_auc
    approx = curves.approx_roc_auc(df, ["g"]).collect()[0].approx_auc
    assert abs(exact - approx) <= 0.005


def test_matcher_counts_count_replays_once(spark):
    # Made-up scorings; id 2 is replayed twice with identical values.
    rows = [
        (1, "m", "1_2", True, True), (2, "m", "1_2", False, True), (2, "m", "1_2", False, True),
        (2, "m", "1_2", False, True), (3, "m", "1_2", True, False), (4, "m", "1_2", None, True),
    ]
    df = spark.createDataFrame(rows, "score_id long, matcher string, dataset string, verified boolean, decision boolean")
    c = metrics.matcher_confusion_counts(df).collect()[0]
    assert (c.n, c.tp, c.fp, c.fn, c.tn) == (3, 1, 1, 1, 0)


def test_curves_are_exact_with_bounds_from_few_rows(spark, monkeypatch):
    scores = spark.range(3000).selectExpr("id % 701 / 701D AS score", "CAST(id % 3 = 0 AS DOUBLE) AS label")
    exact = sorted(map(tuple, curves.cumulative_counts(scores)[0].collect()))
    monkeypatch.setattr(curves, "ROWS_PER_BUCKET", 0.5)
    assert sorted(map(tuple, curves.cumulative_counts(scores, buckets=64)[0].collect())) == exact
