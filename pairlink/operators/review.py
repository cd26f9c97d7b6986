"""Choosing pairs for people to verify."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlink.functions.columns import SIMILARITIES, WEIGHT_COLUMNS, is_usable_value, linear_margin, sigmoid


def pairs_to_verify(pairs: DataFrame, weights: dict[str, float], per_dataset: int = 100) -> DataFrame:
    """The pairs without any verdict whose score lies closest to a saved classifier's threshold.

    Their verdicts would teach the next training most. A pair that is listed again is judged by
    its last complete row. Each task keeps its own closest pairs before they are ranked.
    """
    complete = F.lit(True)
    for similarity in SIMILARITIES:
        complete = complete & is_usable_value(similarity)
    last = F.max(F.when(complete, F.struct("row_order", *SIMILARITIES))).alias("last")
    once = pairs.groupBy("dataset", "left_id", "right_id").agg(F.count("verified").alias("verdicts"), last)
    margin = linear_margin(F.lit(weights["intercept"]), [F.lit(weights[w]) for w in WEIGHT_COLUMNS])
    open_pairs = once.filter("verdicts = 0 AND last IS NOT NULL").select("dataset", "left_id", "right_id", "last.*")
    scored = open_pairs.withColumn("score", sigmoid(margin)).withColumn("distance", F.abs(F.col("score") - F.lit(weights["threshold"])))
    rank = F.row_number().over(Window.partitionBy("dataset").orderBy("distance", "row_order", "left_id", "right_id"))
    return scored.withColumn("rank_no", rank).filter(F.col("rank_no") <= per_dataset).select(
        "dataset", "rank_no", "row_order", "left_id", "right_id", "score", "distance"
    )
