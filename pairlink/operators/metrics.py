"""Confusion counts and the metrics derived from them.

One grouped aggregate gives TP, TN, FP and FN for any number of groups (matchers,
datasets, experiment runs) in a single pass with map-side partial aggregation; every
metric is then column arithmetic on that small result. Rows are the actual class,
columns the predicted class: a predicted link that is not verified is a false positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.functions.columns import (
    count_where,
    f_measure,
    f_measure_or_zero,
    ratio,
    ratio_or_zero,
)

CELLS = ("tp", "tn", "fp", "fn")


def one_row_per_score(scores: DataFrame, columns: Sequence[str], key: str = "score_id") -> DataFrame:
    """Collapse replayed copies of a scoring (identical rows sharing ``key``) to one.

    Only the needed columns travel through the shuffle; copies inside one task are
    merged before it, so even a heavily replayed id sends one row per task.
    """
    cols = [key, *[c for c in columns if c != key]]
    return scores.select(*cols).dropDuplicates([key])


def confusion_counts(
    df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """n, tp, tn, fp, fn per group; rows with a null label or prediction do not count."""
    y = F.col(label) == 1.0
    yhat = F.col(prediction) == 1.0
    judged = df.filter(F.col(label).isNotNull() & F.col(prediction).isNotNull())
    agg = judged.groupBy(*by).agg(
        F.count("*").alias("n"),
        count_where(y & yhat).alias("tp"),
        count_where(~y & ~yhat).alias("tn"),
        count_where(~y & yhat).alias("fp"),
        count_where(y & ~yhat).alias("fn"),
    )
    return agg


def confusion_matrix(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Four (label, prediction, n) cells per group from confusion counts; empty cells are 0."""
    stack = (
        "stack(4, 0.0D, 0.0D, tn, 0.0D, 1.0D, fp, 1.0D, 0.0D, fn, 1.0D, 1.0D, tp)"
        " as (label, prediction, n)"
    )
    return counts.selectExpr(*by, stack)


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Link-class precision, recall, F1 and accuracy; null when a denominator is 0."""
    tp, tn, fp, fn = (F.col(c) for c in CELLS)
    out = counts.withColumn("precision", ratio(tp, tp + fp))
    out = out.withColumn("recall", ratio(tp, tp + fn))
    out = out.withColumn("f1", f_measure("precision", "recall"))
    return out.withColumn("accuracy", ratio(tp + tn, tp + tn + fp + fn))


def with_micro_metrics(counts: DataFrame) -> DataFrame:
    """Micro averages pool both classes, so precision = recall = F = accuracy."""
    tp, tn, fp, fn = (F.col(c) for c in CELLS)
    acc = ratio(tp + tn, tp + tn + fp + fn)
    out = counts.withColumn("accuracy", acc)
    for name in ("micro_precision", "micro_recall", "micro_f1"):
        out = out.withColumn(name, F.col("accuracy"))
    return out


def with_weighted_metrics(counts: DataFrame) -> DataFrame:
    """Class-size-weighted precision, recall, F, TPR and FPR; undefined ratios count as 0."""
    tp, tn, fp, fn = (F.col(c) for c in CELLS)
    pos, neg = tp + fn, tn + fp
    n = pos + neg
    link_p, link_r = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, pos)
    non_p, non_r = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, neg)
    link_f, non_f = f_measure_or_zero(link_p, link_r), f_measure_or_zero(non_p, non_r)
    link_fpr, non_fpr = ratio_or_zero(fp, neg), ratio_or_zero(fn, pos)

    def weighted(link, non):
        return ratio(pos * link + neg * non, n)

    out = counts.withColumn("weighted_precision", weighted(link_p, non_p))
    out = out.withColumn("weighted_recall", weighted(link_r, non_r))
    out = out.withColumn("weighted_f1", weighted(link_f, non_f))
    out = out.withColumn("weighted_tpr", weighted(link_r, non_r))
    return out.withColumn("weighted_fpr", weighted(link_fpr, non_fpr))


def decision_labels(scores: DataFrame) -> DataFrame:
    """Numeric label and prediction from boolean verdict and decision columns."""
    return scores.withColumn("label", F.col("verified").cast("double")).withColumn(
        "prediction", F.col("decision").cast("double")
    )


def matcher_confusion_counts(scores: DataFrame, by: Sequence[str] = ("matcher", "dataset")) -> DataFrame:
    """Confusion counts of matchers' own decisions, one scoring per score_id."""
    once = one_row_per_score(scores, [*by, "verified", "decision"])
    return confusion_counts(decision_labels(once), by)
