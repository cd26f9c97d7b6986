"""Scores that read as probabilities."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.functions.columns import is_usable_value
from pairlink.operators.metrics import one_row_per_score
from pairlink.sources.storage import materialize


def calibrated_scores(scores: DataFrame) -> DataFrame:
    """Add to each scoring the share of links that its score stands for.

    Per matcher, the rising function closest to the verdicts is fitted (isotonic regression), so
    that scores keep their order. It is fitted on one row per distinct score, however many pairs
    have it; the steps of the function are all that reaches the driver. Scorings without a
    verdict are calibrated too; those of a matcher without any verdict get null.
    """
    once = one_row_per_score(scores.filter(is_usable_value("score")), ["matcher", "score", "verified"])
    once = materialize(once, "scorings")
    judged = once.filter("verified IS NOT NULL").groupBy("matcher", "score").agg(
        F.avg(F.col("verified").cast("double")).alias("share"), F.count("*").cast("double").alias("pairs")
    )
    judged = materialize(judged, "link-shares")
    names = [r[0] for r in judged.select("matcher").distinct().orderBy("matcher").collect()]
    out = once.filter(~F.col("matcher").isin(names)).withColumn("calibrated", F.lit(None).cast("double"))
    for name in names:
        own = F.col("matcher") == name
        fit = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="pairs", predictionCol="calibrated").fit(judged.filter(own))
        out = out.unionByName(fit.transform(once.filter(own)))
    return out.select("score_id", "matcher", "score", "calibrated")
