"""Column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from Spark's built-in
functions, so it stays inside whole-stage code generation and runs on the
executors. Nothing here triggers a Spark job.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three similarity features, in the order the classifier expects them.
SIMILARITIES: tuple[str, ...] = ("title_sim", "artist_sim", "album_sim")

# Names of the weight columns of a stored link model, aligned with SIMILARITIES.
WEIGHT_COLUMNS: tuple[str, ...] = ("w_title", "w_artist", "w_album")

# Key columns of a candidate pair row.
PAIR_KEYS: tuple[str, ...] = ("dataset", "row_order", "left_id", "right_id")

_TWO_POW_53 = float(2**53)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_from_verdict(verified: str | Column = "verified") -> Column:
    """1.0 for a verified link, 0.0 for a non-link, null for an unknown verdict."""
    return col(verified).cast("double")


def is_usable_value(c: str | Column) -> Column:
    """True when a numeric value is present and not NaN (infinity is kept)."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def is_complete(
    features: Sequence[str] = SIMILARITIES, verdict: str | Column = "verified"
) -> Column:
    """A row can be used for training and evaluation: verdict and every feature present, no NaN."""
    cond = col(verdict).isNotNull()
    for f in features:
        cond = cond & is_usable_value(f)
    return cond


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or either side is null."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def ratio_or_zero(num: str | Column, den: str | Column) -> Column:
    """num / den, with an undefined ratio counted as 0."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def f_measure(precision: str | Column, recall: str | Column) -> Column:
    """Harmonic mean 2PR/(P+R); null when either input is null or P + R is 0."""
    p, r = col(precision), col(recall)
    return F.try_divide(F.lit(2.0) * p * r, p + r)


def f_measure_or_zero(precision: str | Column, recall: str | Column) -> Column:
    return F.coalesce(f_measure(precision, recall), F.lit(0.0))


def linear_margin(
    intercept: str | Column,
    weights: Sequence[str | Column],
    features: Sequence[str | Column] = SIMILARITIES,
) -> Column:
    """b + w . x, summed left to right in feature order."""
    m = col(intercept)
    for w, x in zip(weights, features, strict=True):
        m = m + col(w) * col(x)
    return m


def sigmoid(margin: str | Column) -> Column:
    """Logistic function 1 / (1 + exp(-m))."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-col(margin)))


def link_decision(score: str | Column, threshold: str | Column | float = 0.5) -> Column:
    """1.0 when the link probability is strictly above the threshold; a tie is a non-link."""
    t = threshold if isinstance(threshold, Column) else (
        F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
    )
    return F.when(col(score) > t, F.lit(1.0)).otherwise(F.lit(0.0))


def unit_hash(seed: int | str | Column, keys: Iterable[str | Column]) -> Column:
    """A repeatable pseudo-random number in [0, 1) derived from a seed and row keys.

    It depends only on the values, never on partitioning or row order, so a split
    drawn with it is the same on any cluster layout and after any retry.
    """
    seed_col = seed if isinstance(seed, Column) else (
        F.col(seed) if isinstance(seed, str) else F.lit(int(seed))
    )
    h = F.xxhash64(seed_col.cast("bigint"), *[col(k) for k in keys])
    return h.bitwiseAND(F.lit(2**53 - 1)).cast("double") / F.lit(_TWO_POW_53)


def count_where(cond: Column) -> Column:
    """Number of rows for which cond is true (null counts as false), as bigint."""
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def sum_where(cond: Column, weight: str | Column) -> Column:
    """Sum of weight over rows where cond is true, as bigint; 0 when none."""
    return F.coalesce(
        F.sum(F.when(F.coalesce(cond, F.lit(False)), col(weight)).otherwise(F.lit(0))),
        F.lit(0),
    ).cast("bigint")
