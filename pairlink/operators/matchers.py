"""Reports over the scores and decisions of several matchers.

A matcher's scoring can be replayed (same ``score_id``, identical values); every
report first keeps one row per ``score_id`` with only the columns it needs, then
aggregates. Times are reduced to UTC days, weeks and hours from epoch microseconds,
so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlink.functions.columns import count_where, is_usable_value, ratio
from pairlink.operators.curves import roc_auc
from pairlink.operators.metrics import (
    confusion_counts,
    decision_labels,
    one_row_per_score,
    with_binary_metrics,
)

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: str) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_week_start(ts: str) -> F.Column:
    """Monday (UTC) of the week containing the timestamp. Day 0 (1970-01-01) is a Thursday."""
    day = F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day - F.pmod(day + F.lit(3), F.lit(7)))


def utc_hour_start(ts: str) -> F.Column:
    micros = F.unix_micros(F.col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def score_bin(score: str = "score", bins: int = 10) -> F.Column:
    """floor(bins * score), bounded to 0..bins-1 (a score of 1.0 lands in the top bin)."""
    raw = F.floor(F.col(score) * F.lit(float(bins)))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")


def matcher_leaderboard(scores: DataFrame) -> DataFrame:
    """Matchers ranked by F1 of their decisions over all datasets, with score ROC area."""
    once = one_row_per_score(scores, ["matcher", "verified", "decision", "score"])
    decisions = with_binary_metrics(confusion_counts(decision_labels(once), ["matcher"]))
    labelled = once.withColumn("label", F.col("verified").cast("double"))
    raw = scores.select("matcher", "score", F.col("verified").cast("double").alias("label"))
    area = roc_auc(labelled, ["matcher"], "score", "label", bounds_from=raw).select("matcher", "roc_auc")
    names = once.select("matcher").distinct()
    board = (
        names.join(decisions.select("matcher", "n", "precision", "recall", "f1", "accuracy"), "matcher", "left")
        .join(area, "matcher", "left")
        .withColumn("n", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    )
    # One row per matcher: the ranking window sees only that small table.
    w = Window.orderBy(F.col("f1").desc_nulls_last(), F.col("matcher").asc())
    return board.select(
        F.row_number().over(w).cast("int").alias("rank_no"),
        "matcher", "n", "precision", "recall", "f1", "accuracy", "roc_auc",
    )


def calibration_bins(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Per matcher and score bin: rows, mean score and observed link rate."""
    once = one_row_per_score(scores, ["matcher", "verified", "score"])
    usable = once.filter(F.col("verified").isNotNull() & is_usable_value("score"))
    return usable.groupBy("matcher", score_bin("score", bins).alias("bin")).agg(
        F.count("*").alias("n"),
        F.avg("score").alias("mean_score"),
        F.avg(F.col("verified").cast("double")).alias("link_rate"),
    )


def late_arrival_summary(scores: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per matcher and UTC scoring day: rows, rows later than the limit, longest delay."""
    once = one_row_per_score(scores, ["matcher", "scored_at", "received_at"])
    delay = (F.unix_micros("received_at") - F.unix_micros("scored_at")) / F.lit(1e6)
    rows = once.select("matcher", utc_day("scored_at").alias("score_day"), delay.alias("delay"))
    agg = rows.groupBy("matcher", "score_day").agg(
        F.count("*").alias("n_rows"),
        count_where(F.col("delay") > F.lit(late_after_seconds)).alias("late_rows"),
        F.max("delay").alias("max_delay_seconds"),
    )
    return agg.withColumn("p_late", ratio("late_rows", "n_rows"))


def weekly_score_drift(scores: DataFrame) -> DataFrame:
    """Per matcher and UTC week: mean score, predicted-link rate and verified-link rate."""
    once = one_row_per_score(scores, ["matcher", "scored_at", "score", "decision", "verified"])
    s = F.col("score")
    return once.groupBy("matcher", utc_week_start("scored_at").alias("week_start")).agg(
        F.count("*").alias("n_rows"),
        F.avg(F.when(is_usable_value(s), s)).alias("mean_score"),
        F.avg(F.col("decision").cast("double")).alias("predicted_rate"),
        F.avg(F.col("verified").cast("double")).alias("link_rate"),
    )


def hardest_errors(scores: DataFrame, k: int = 20) -> DataFrame:
    """Per matcher, the k most confident false positives and false negatives.

    False positives by highest score, false negatives by lowest, ties by score_id.
    ``row_number() <= k`` lets Spark keep k rows per task and group before shuffling.
    """
    once = one_row_per_score(
        scores, ["matcher", "dataset", "left_id", "right_id", "verified", "decision", "score"]
    )
    usable = once.filter(
        F.col("verified").isNotNull() & F.col("decision").isNotNull() & is_usable_value("score")
    )
    kind = (
        F.when(F.col("decision") & ~F.col("verified"), F.lit("false_positive"))
        .when(~F.col("decision") & F.col("verified"), F.lit("false_negative"))
    )
    errors = usable.withColumn("kind", kind).filter(F.col("kind").isNotNull())
    rank_key = F.when(F.col("kind") == "false_positive", -F.col("score")).otherwise(F.col("score"))
    w = Window.partitionBy("matcher", "kind").orderBy(rank_key.asc(), F.col("score_id").asc())
    ranked = errors.withColumn("rank_no", F.row_number().over(w)).filter(F.col("rank_no") <= k)
    return ranked.select(
        "matcher", "kind", F.col("rank_no").cast("int"), "score_id", "dataset", "left_id", "right_id", "score"
    )


def hourly_match_quality(scores: DataFrame) -> DataFrame:
    """Per matcher and UTC hour of scoring: rows scored, rows judged, tp, fp, fn, precision."""
    once = one_row_per_score(scores, ["matcher", "scored_at", "verified", "decision"])
    return hourly_quality_counts(once.withColumn("window_start", utc_hour_start("scored_at")))


def hourly_quality_counts(rows: DataFrame, window_col: str = "window_start") -> DataFrame:
    v, d = F.col("verified"), F.col("decision")
    judged = v.isNotNull() & d.isNotNull()
    agg = rows.groupBy("matcher", window_col).agg(
        F.count("*").alias("scored"),
        count_where(judged).alias("judged"),
        count_where(judged & v & d).alias("tp"),
        count_where(judged & ~v & d).alias("fp"),
        count_where(judged & v & ~d).alias("fn"),
    )
    return agg.withColumn("precision", ratio("tp", F.col("tp") + F.col("fp")))
