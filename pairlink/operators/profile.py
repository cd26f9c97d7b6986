"""Data-quality and distribution profiles of the candidate pair table.

These are grouped aggregates with map-side partial aggregation: a source-1 record
that owns a large share of all pairs collapses to one partial row per task before
any shuffle. Approximate profiles use mergeable sketches (HyperLogLog++, quantile
summaries), so only sketches travel, never rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlink.functions.columns import SIMILARITIES, is_complete, is_usable_value, sum_where
from pairlink.operators.prepare import PAIR, PAIR_COLUMNS, drop_incomplete
from pairlink.sources.storage import together


def _feature_stack(features: Sequence[str], value_of) -> str:
    parts = ", ".join(f"'{f}', {value_of(f)}" for f in features)
    return f"stack({len(features)}, {parts})"


def pair_quality_report(pairs: DataFrame, features: Sequence[str] = SIMILARITIES) -> DataFrame:
    """Per dataset: repeats, re-listed pairs, missing and invalid values, usable rows."""
    distinct_rows = together(pairs.select(*PAIR_COLUMNS), *PAIR).groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("copies"))
    any_nan = F.lit(False)
    out_of_range = F.lit(False)
    for f in features:
        c = F.col(f)
        any_nan = any_nan | F.coalesce(F.isnan(c), F.lit(False))
        out_of_range = out_of_range | F.coalesce(~F.isnan(c) & ((c < 0) | (c > 1)), F.lit(False))
    complete = is_complete(features)
    counted = {
        "null_verified": F.col("verified").isNull(),
        "null_title": F.col("title_sim").isNull(),
        "null_artist": F.col("artist_sim").isNull(),
        "null_album": F.col("album_sim").isNull(),
        "nan_rows": any_nan,
        "out_of_range_rows": out_of_range,
        "complete_rows": complete,
        "links": complete & F.col("verified"),
        "non_links": complete & ~F.col("verified"),
    }
    per_pair = distinct_rows.groupBy(*PAIR).agg(
        F.sum("copies").alias("n_rows"),
        (F.sum("copies") - F.count("*")).alias("repeated_rows"),
        F.coalesce(F.min("row_order") < F.max("row_order"), F.lit(False)).cast("int").alias("relisted_pairs"),
        *[sum_where(cond, "copies").alias(name) for name, cond in counted.items()],
    )
    names = ("n_rows", "repeated_rows", "relisted_pairs", *counted)
    return per_pair.groupBy("dataset").agg(*[F.sum(c).cast("bigint").alias(c) for c in names])


def feature_stats(pairs: DataFrame, features: Sequence[str] = SIMILARITIES) -> DataFrame:
    """n, mean, sample standard deviation, min and max of each feature per dataset and class.

    One aggregate computes all features at once; the small result is then unpivoted.
    """
    rows = drop_incomplete(pairs, features)
    aggs = [F.count("*").alias("n")]
    for f in features:
        aggs += [
            F.avg(f).alias(f"{f}__mean"),
            F.stddev_samp(f).alias(f"{f}__sd"),
            F.min(f).alias(f"{f}__min"),
            F.max(f).alias(f"{f}__max"),
        ]
    wide = rows.groupBy("dataset", "label").agg(*aggs)
    parts = ", ".join(
        f"'{f}', `{f}__mean`, `{f}__sd`, `{f}__min`, `{f}__max`" for f in features
    )
    stack = f"stack({len(features)}, {parts}) as (feature, mean, stddev, min, max)"
    return wide.selectExpr("dataset", "label", stack, "n").select(
        "dataset", "label", "feature", "n", "mean", "stddev", "min", "max"
    )


def similarity_histogram(pairs: DataFrame, features: Sequence[str] = SIMILARITIES, bins: int = 10) -> DataFrame:
    """Rows per dataset, class, feature and bin floor(bins * x) bounded to 0..bins-1."""
    rows = drop_incomplete(pairs, features)
    long = rows.selectExpr("dataset", "label", _feature_stack(features, lambda f: f"`{f}`") + " as (feature, x)")
    raw = F.floor(F.col("x") * F.lit(float(bins)))
    binned = long.withColumn("bin", F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int"))
    return binned.groupBy("dataset", "label", "feature", "bin").agg(F.count("*").alias("n"))


def approx_similarity_quantiles(
    pairs: DataFrame,
    features: Sequence[str] = SIMILARITIES,
    probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles of each feature per dataset (rank error about 1/accuracy)."""
    qs = [float(q) for q in probabilities]
    aggs = [
        F.percentile_approx(F.when(is_usable_value(f), F.col(f)), qs, accuracy).alias(f)
        for f in features
    ]
    wide = pairs.groupBy("dataset").agg(*aggs)
    q_array = F.array(*[F.lit(q) for q in qs])
    long = wide.selectExpr("dataset", _feature_stack(features, lambda f: f"`{f}`") + " as (feature, values)")
    zipped = long.select("dataset", "feature", F.explode(F.arrays_zip(q_array.alias("q"), F.col("values").alias("value"))).alias("z"))
    return zipped.select("dataset", "feature", F.col("z.q").alias("q"), F.col("z.value").alias("value")).filter(
        F.col("value").isNotNull()
    )


def approx_distinct_records(pairs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct left records, right records and pairs per dataset (HyperLogLog++)."""
    pair_key = F.xxhash64("left_id", "right_id")
    return pairs.groupBy("dataset").agg(
        F.approx_count_distinct("left_id", rsd).cast("bigint").alias("left_records"),
        F.approx_count_distinct("right_id", rsd).cast("bigint").alias("right_records"),
        F.approx_count_distinct(pair_key, rsd).cast("bigint").alias("pairs"),
    )


def hot_left_records(pairs: DataFrame, k: int = 10) -> DataFrame:
    """The k source-1 records with most candidate rows, with their share of all rows."""
    per_set = pairs.groupBy("left_id", "dataset").agg(
        F.count("*").alias("n"), F.count_if(F.col("verified")).alias("links")
    )
    per_left = per_set.groupBy("left_id").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.count("*").cast("int").alias("datasets"),
        F.sum("links").cast("bigint").alias("link_rows"),
    )
    total = pairs.agg(F.count("*")).scalar()
    top = per_left.orderBy(F.desc("n_rows"), F.asc("left_id")).limit(k)
    w = Window.orderBy(F.desc("n_rows"), F.asc("left_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank_no"),
        "left_id", "n_rows", "datasets", "link_rows",
        (F.col("n_rows") / total).alias("share"),
    )


def block_size_distribution(pairs: DataFrame) -> DataFrame:
    """Source-1 records per dataset grouped by candidate count in power-of-two buckets."""
    distinct_pairs = pairs.select("dataset", "left_id", "right_id").distinct()
    per_left = distinct_pairs.groupBy("dataset", "left_id").agg(F.count("*").alias("c"))
    # floor(log2(c)) exactly: the position of the highest set bit.
    bucket = (F.length(F.bin(F.col("c"))) - 1).cast("int")
    out = per_left.groupBy("dataset", bucket.alias("bucket")).agg(
        F.count("*").cast("bigint").alias("records"), F.sum("c").cast("bigint").alias("pairs")
    )
    return out.select(
        "dataset", "bucket", F.expr("shiftleft(cast(1 as bigint), bucket)").alias("min_candidates"),
        "records", "pairs",
    )
