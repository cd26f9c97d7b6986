"""Threshold curves: ROC, precision-recall, per-threshold summaries and ROC area.

Every curve needs, per group and distinct score t, the number of links and
non-links scored at or above t: a running sum in descending score order. A plain
window over a whole group would put every distinct score of the group in one task.
Instead:

1. count links and non-links per (group, distinct score) — a partially
   pre-aggregated shuffle, so a score shared by a third of all rows is one row;
2. cut the score axis into B buckets at approximate quantiles of all scores (one
   sketch-only pass; B is 64 per task slot of the cluster, at most 100k) and assign
   buckets with ``Bucketizer`` (a JVM binary search). A bucket holds about 1/B of
   all rows, whatever their groups, so a (group, bucket) window partition is a small
   share of the table and shrinks as the cluster grows;
3. finish the running sum inside each (group, bucket) window;
4. total each (group, bucket), turn those totals into per-bucket offsets with a
   window over the small bucket table, and add each bucket's offset to its rows.

The result is exact; only the bucket boundaries are approximate, and they merely
balance the work.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlink.functions.columns import f_measure_or_zero, ratio, ratio_or_zero, sum_where
from pairlink.sources.storage import materialize

MIN_BUCKETS = 64
MAX_BUCKETS = 100_000
ROWS_PER_BUCKET = 100
# Largest bucket-offset table (rows) that is broadcast rather than shuffled.
MAX_BROADCAST_OFFSETS = 2_000_000


# Column names the curve computations use for themselves; grouping columns must differ.
RESERVED = {"s", "y", "b", "pos", "neg", "in_pos", "in_neg", "in_k", "bpos", "bneg", "bk",
            "off_pos", "off_neg", "off_k", "times", "p", "n", "k", "threshold", "point", "cum_pos", "cum_neg"}


def _scored(df: DataFrame, by: Sequence[str], score: str, label: str, copies: str | None = None) -> DataFrame:
    clash = sorted(c for c in by if c.lower() in RESERVED)
    if clash:
        raise ValueError(f"grouping columns {clash} clash with curve column names; rename them first")
    s, y = F.col(score), F.col(label)
    usable = s.isNotNull() & ~F.isnan(s) & y.isNotNull()
    times = [] if copies is None else [F.col(copies).alias("times")]
    return df.filter(usable).select(*by, s.cast("double").alias("s"), y.cast("double").alias("y"), *times)


def _bucket_count(scored: DataFrame, buckets: int | None) -> int:
    """64 buckets per task slot of the cluster (within MIN/MAX_BUCKETS) unless given.

    Read from the session, not from the data's partitions: asking a plan that
    contains a shuffle for its partition count would run that shuffle.
    """
    if buckets is None:
        buckets = scored.sparkSession.sparkContext.defaultParallelism * 64
    return max(MIN_BUCKETS, min(MAX_BUCKETS, int(buckets)))


def bucket_plan(scored: DataFrame, by: Sequence[str], buckets: int | None = None) -> tuple[list[float], int]:
    """Split points for ``Bucketizer`` at approximate quantiles of the scores, and an
    estimate of the number of groups.

    The quantiles come from about ROWS_PER_BUCKET rows for each bucket, however large the
    table: they only balance the work, and what meets in the last task stays bounded.
    """
    b = _bucket_count(scored, buckets)
    probs = [i / b for i in range(1, b)]
    groups = F.approx_count_distinct(F.struct(*by)) if by else F.lit(1)
    size = scored.agg(F.count("*").alias("n"), groups.alias("g")).collect()[0]
    share = ROWS_PER_BUCKET * b / max(1, size["n"])
    some = scored if share >= 1 else scored.sample(share, seed=17)
    row = some.agg(F.percentile_approx("s", probs, 4 * b).alias("q")).collect()[0]
    qs = row["q"] or []
    inner = sorted({q for q in qs if q == q and q not in (float("inf"), float("-inf"))})
    return [float("-inf"), *inner, float("inf")], int(size["g"] or 0)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], broadcast_right: bool | None = None) -> DataFrame:
    lk = left.alias("l")
    rk = right.alias("r")
    if broadcast_right is True:
        rk = F.broadcast(rk)
    elif broadcast_right is False:
        rk = rk.hint("merge")
    cond = None
    for k in keys:
        c = F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}"))
        cond = c if cond is None else cond & c
    joined = lk.join(rk, cond, "inner")
    right_cols = [F.col(f"r.{c}") for c in right.columns if c not in keys]
    return joined.select(*[F.col(f"l.{c}") for c in left.columns], *right_cols)


def cumulative_counts(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    buckets: int | None = None,
    bounds_from: DataFrame | None = None,
    copies: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Per group and distinct score: counts at the score and at or above it.

    Returns (points, totals). ``points``: *by, threshold, pos, neg, cum_pos, cum_neg,
    point (1 for the highest score), and the group's P, N and K (distinct scores) on
    every row. ``totals``: *by, P, N, K, one row per group, taken from ``points``.
    Rows with a null label or a null or NaN score are left out.

    ``bounds_from`` (same columns as ``df``) may supply the rows the bucket bounds are
    sketched from, e.g. the raw scan before a de-duplicating shuffle: the bounds only
    balance the work, so a superset with repeated rows serves as well and saves
    running that shuffle twice. ``copies`` names a column that says how many equal rows
    each row of ``df`` stands for.
    """
    by = list(by)
    scored = _scored(df, by, score, label, copies)
    sketched = scored if bounds_from is None else _scored(bounds_from, by, score, label)
    splits, groups = bucket_plan(sketched, by, buckets)
    times = F.lit(1) if copies is None else F.col("times")
    per_score = scored.groupBy(*by, "s").agg(
        sum_where(F.col("y") == 1.0, times).alias("pos"), sum_where(F.col("y") != 1.0, times).alias("neg")
    )
    binned = Bucketizer(splits=splits, inputCol="s", outputCol="_b").transform(per_score)
    binned = binned.withColumn("b", F.col("_b").cast("int")).drop("_b")
    # Running sums inside each (group, bucket): bounded window partitions.
    in_bucket = Window.partitionBy(*by, "b").orderBy(F.desc("s"))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = binned.select(
        *by, "b", "s", "pos", "neg",
        F.sum("pos").over(running).alias("in_pos"),
        F.sum("neg").over(running).alias("in_neg"),
        F.row_number().over(in_bucket).alias("in_k"),
    )
    # Bucket totals: a plain sum over the per-score counts (no sort), giving a table of
    # at most groups x buckets rows.
    per_bucket = binned.groupBy(*by, "b").agg(
        F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"), F.count("*").alias("bk")
    )
    # Totals of the buckets above each bucket: a window over (groups x buckets) rows.
    above = Window.partitionBy(*by).orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = per_bucket.select(
        *by,
        "b",
        F.coalesce(F.sum("bpos").over(above), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("bneg").over(above), F.lit(0)).alias("off_neg"),
        F.coalesce(F.sum("bk").over(above), F.lit(0)).alias("off_k"),
        F.sum("bpos").over(whole).alias("P"),
        F.sum("bneg").over(whole).alias("N"),
        F.sum("bk").over(whole).alias("K"),
    )
    # The offset table has at most (groups x buckets) rows: ship it to every task when
    # that bound is small, else join it by a shuffle on (group, bucket).
    small = max(groups, 1) * 2 * len(splits) <= MAX_BROADCAST_OFFSETS
    joined = _null_safe_join(inside, offsets, [*by, "b"], broadcast_right=small)
    points = joined.select(
        *by,
        F.col("s").alias("threshold"),
        "pos",
        "neg",
        (F.col("off_pos") + F.col("in_pos")).cast("bigint").alias("cum_pos"),
        (F.col("off_neg") + F.col("in_neg")).cast("bigint").alias("cum_neg"),
        (F.col("off_k") + F.col("in_k")).cast("int").alias("point"),
        F.col("P").cast("bigint").alias("P"),
        F.col("N").cast("bigint").alias("N"),
        F.col("K").cast("int").alias("K"),
    )
    totals = points.filter(F.col("point") == 1).select(*by, "P", "N", F.col("K").cast("bigint").alias("K"))
    return points, totals


def lowest_threshold(
    df: DataFrame, by: Sequence[str], target: float, score: str = "score", label: str = "label", bounds_from: DataFrame | None = None
) -> DataFrame:
    """Per group, the smallest occurring score above which the precision is at least ``target``.

    Returns *by, threshold, precision, recall; the last three are null where no score reaches it.
    Links and non-links are first counted per bucket of scores, which shuffles no rows. The
    counts tell which buckets can hold the threshold, and only their scores are sorted.
    ``bounds_from`` is the same as in ``cumulative_counts``.
    """
    by = list(by)
    scored = _scored(df, by, score, label)
    splits, _ = bucket_plan(scored if bounds_from is None else _scored(bounds_from, by, score, label), by)
    binned = Bucketizer(splits=splits, inputCol="s", outputCol="_b").transform(scored).withColumn("b", F.col("_b").cast("int")).drop("_b")
    counts = [sum_where(F.col("y") == 1.0, F.lit(1)).alias("pos"), sum_where(F.col("y") != 1.0, F.lit(1)).alias("neg")]
    per_bucket = materialize(binned.groupBy(*by, "b").agg(*counts), "buckets")

    above = Window.partitionBy(*by).orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = per_bucket.select(
        *by, "b", "pos", F.sum("pos").over(whole).alias("P"),
        F.coalesce(F.sum("pos").over(above), F.lit(0)).alias("off_pos"), F.coalesce(F.sum("neg").over(above), F.lit(0)).alias("off_neg"),
    )
    # A bucket's highest score surely reaches the target if all above the bucket do. No score of it
    # does if even all its links, without its non-links, are too few.
    surely = ratio("off_pos", F.col("off_pos") + F.col("off_neg")) >= F.lit(float(target))
    perhaps = ratio(F.col("off_pos") + F.col("pos"), F.col("off_pos") + F.col("pos") + F.col("off_neg")) >= F.lit(float(target))
    offsets = offsets.withColumn("k", F.min(F.when(surely, F.col("b"))).over(whole))
    offsets = offsets.filter(perhaps & (F.col("b") <= F.coalesce("k", "b"))).select(*by, "b", "P", "off_pos", "off_neg")

    near = _null_safe_join(binned, offsets, [*by, "b"], broadcast_right=True)
    near = near.groupBy(*by, "b", "P", "off_pos", "off_neg", "s").agg(*counts)
    higher = Window.partitionBy(*by, "b").orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, -1)
    links = F.col("off_pos") + F.coalesce(F.sum("pos").over(higher), F.lit(0))
    others = F.col("off_neg") + F.coalesce(F.sum("neg").over(higher), F.lit(0))
    points = near.select(*by, F.col("s").alias("threshold"), ratio(links, links + others).alias("precision"), ratio_or_zero(links, "P").alias("recall"))
    reached = points.filter(F.col("precision") >= F.lit(float(target)))
    nothing = [F.lit(None).cast("double").alias(c) for c in ("threshold", "precision", "recall")]
    best = reached.union(per_bucket.select(*by, *nothing)).groupBy(*by).agg(F.min_by(F.struct("threshold", "precision", "recall"), "threshold").alias("best"))
    return best.select(*by, "best.threshold", "best.precision", "best.recall")


def _expand(points: DataFrame, by: Sequence[str], parts: list) -> DataFrame:
    """Each points row becomes its own curve point(s) plus any end points it anchors.

    ``parts`` are struct columns (null when not emitted); one pass, no union of
    separately computed branches.
    """
    rows = points.select(*by, F.explode(F.array(*parts)).alias("_r"))
    return rows.filter(F.col("_r").isNotNull()).select(*by, "_r.*")


def _pt(point, threshold, x_name, x, y_name, y, curve=None):
    fields = [] if curve is None else [F.lit(curve).alias("curve")]
    fields += [
        F.col(point).cast("int").alias("point") if isinstance(point, str) else point.cast("int").alias("point"),
        (F.col(threshold) if isinstance(threshold, str) else threshold).cast("double").alias("threshold"),
        x.cast("double").alias(x_name),
        y.cast("double").alias(y_name),
    ]
    return F.struct(*fields)


def _null():
    return F.lit(None).cast("double")


def _roc_parts(curve=None, x="fpr", y="tpr"):
    fpr, tpr = ratio_or_zero("cum_neg", "N"), ratio_or_zero("cum_pos", "P")
    return [
        _pt("point", "threshold", x, fpr, y, tpr, curve),
        F.when(F.col("point") == 1, _pt(F.lit(0), _null(), x, F.lit(0.0), y, F.lit(0.0), curve)),
        F.when(F.col("point") == F.col("K"), _pt(F.col("K") + 1, _null(), x, F.lit(1.0), y, F.lit(1.0), curve)),
    ]


def _pr_parts(curve=None, first_precision_one=True, x="recall", y="precision"):
    recall = ratio_or_zero("cum_pos", "P")
    precision = ratio_or_zero("cum_pos", F.col("cum_pos") + F.col("cum_neg"))
    first = F.lit(1.0) if first_precision_one else precision
    return [
        _pt("point", "threshold", x, recall, y, precision, curve),
        F.when(F.col("point") == 1, _pt(F.lit(0), _null(), x, F.lit(0.0), y, first, curve)),
    ]


def roc_curve(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    buckets=None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """(fpr, tpr) per distinct score, highest first, between (0, 0) and a final (1, 1).

    A row is a predicted link at threshold t when its score is >= t; a ratio with a
    zero denominator is 0. Points are numbered 0..K+1.
    """
    points, _ = cumulative_counts(df, by, score, label, buckets, bounds_from)
    return _expand(points, by, _roc_parts())


def pr_curve(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    buckets=None,
    first_precision_one: bool = True,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """(recall, precision) per distinct score, after a first point at recall 0.

    The first point has precision 1, or with ``first_precision_one=False`` the
    precision of the first threshold (the newer convention).
    """
    points, _ = cumulative_counts(df, by, score, label, buckets, bounds_from)
    return _expand(points, by, _pr_parts(first_precision_one=first_precision_one))


def threshold_summary(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    buckets=None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Precision, recall and F1 of the link class at every distinct score threshold."""
    points, _ = cumulative_counts(df, by, score, label, buckets, bounds_from)
    out = points.select(
        *by,
        "threshold",
        ratio_or_zero("cum_pos", F.col("cum_pos") + F.col("cum_neg")).alias("precision"),
        ratio_or_zero("cum_pos", "P").alias("recall"),
    )
    return out.withColumn("f1", f_measure_or_zero("precision", "recall"))


def best_f1_threshold(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per group, the threshold with the largest F1; ties go to the larger threshold."""
    best = summary.groupBy(*by).agg(
        F.max(F.struct("f1", "threshold", "precision", "recall")).alias("best")
    )
    return best.select(*by, "best.threshold", "best.precision", "best.recall", "best.f1")


def roc_auc(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    buckets=None,
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """Exact trapezoid area under the ROC curve per group, ties counting one half.

    links, non_links and roc_auc; the area is null when a class is empty.
    """
    points, _ = cumulative_counts(df, by, score, label, buckets, bounds_from)
    area = points.groupBy(*by).agg(
        F.first("P").alias("links"),
        F.first("N").alias("non_links"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_area"),
    )
    return area.select(
        *by, "links", "non_links", ratio("_area", F.col("links") * F.col("non_links")).alias("roc_auc")
    )


def approx_roc_auc(
    df: DataFrame,
    by: Sequence[str] = (),
    score: str = "score",
    label: str = "label",
    points: int = 1000,
    accuracy: int = 10_000,
) -> DataFrame:
    """ROC area from a curve reduced to about ``points`` quantiles per class.

    One aggregate builds a mergeable quantile sketch of each class's scores per group
    (no shuffle of rows, only of sketches); the area between the two quantile
    summaries is then computed exactly on at most 2 x ``points`` rows per group.
    The error is about 1/points plus the sketch's rank error 1/accuracy.
    """
    by = list(by)
    scored = _scored(df, by, score, label)
    probs = [(i + 0.5) / points for i in range(points)]
    is_link = F.col("y") == 1.0
    sketch = scored.groupBy(*by).agg(
        F.count_if(is_link).cast("bigint").alias("links"),
        F.count_if(~is_link).cast("bigint").alias("non_links"),
        F.percentile_approx(F.when(is_link, F.col("s")), probs, accuracy).alias("pq"),
        F.percentile_approx(F.when(~is_link, F.col("s")), probs, accuracy).alias("nq"),
    )
    pos = sketch.select(*by, F.explode("pq").alias("s"), F.lit(1).alias("pos"), F.lit(0).alias("neg"))
    neg = sketch.select(*by, F.explode("nq").alias("s"), F.lit(0).alias("pos"), F.lit(1).alias("neg"))
    per_s = pos.unionByName(neg).groupBy(*by, "s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    w = Window.partitionBy(*by).orderBy(F.desc("s")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = per_s.withColumn("cum_pos", F.sum("pos").over(w))
    area = cum.groupBy(*by).agg(
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_area"),
        F.sum("pos").alias("_np"),
        F.sum("neg").alias("_nn"),
    )
    joined = _null_safe_join(sketch.select(*by, "links", "non_links"), area, by)
    has_both = (F.col("links") > 0) & (F.col("non_links") > 0)
    return joined.select(
        *by,
        "links",
        "non_links",
        F.when(has_both, ratio("_area", F.col("_np") * F.col("_nn"))).alias("approx_auc"),
    )


def decision_curves(
    df: DataFrame,
    by: Sequence[str] = (),
    decision: str = "prediction",
    label: str = "label",
    bounds_from: DataFrame | None = None,
) -> DataFrame:
    """ROC ('roc') and precision-recall ('pr') points of a 0/1 decision used as the score.

    Columns: *by, curve, point, threshold, x, y. Both curves come from one pass.
    """
    points, _ = cumulative_counts(df, by, decision, label, MIN_BUCKETS, bounds_from)
    return _expand(points, by, _roc_parts("roc", "x", "y") + _pr_parts("pr", True, "x", "y"))
