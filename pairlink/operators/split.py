"""Training/test splits and class counts.

Two ways to draw a class-balanced training sample:

* first-N: per class, the rows that come first in file order (smallest ``row_order``);
* random: per class, each row trains with probability min(1, k / class size), decided
  by a hash of seed and row keys, so the same rows train on any partitioning.

Neither ever sorts or windows a whole class in one task. First-N counts rows per block
of positions to find where each class's k-th row lies, and reads and ranks only the rows
up to there. The full table is then tagged with plain comparisons against the cut-off.
Only per-class aggregates (a few numbers) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairlink.functions.columns import SIMILARITIES, unit_hash
from pairlink.operators.prepare import drop_incomplete

# Positions in file order that are counted together when looking for the k-th row.
POSITIONS = 1_000_000

SPLIT_OUTPUT = ("dataset", "row_order", "left_id", "right_id", "label", *SIMILARITIES)


def usable_rows(pairs: DataFrame, dataset: str | None = None) -> DataFrame:
    """Complete, labelled rows, optionally of one dataset (the filter reaches the scan)."""
    src = pairs if dataset is None else pairs.filter(F.col("dataset") == F.lit(dataset))
    return drop_incomplete(src)


def first_rows_per_class(
    rows: DataFrame,
    k: int,
    by: Sequence[str] = (),
    order: Sequence[str] = ("row_order",),
) -> DataFrame:
    """The k first rows of each class (and group in ``by``), with their rank ``rn``.

    Rows are first counted per group and block of positions (``order[0]``). Only rows up
    to the block that holds a group's k-th row are then read and ranked, so that what is
    shuffled depends on k and the block length, not on the size of the table.
    """
    groups, position = [*by, "label"], F.col(order[0])
    counted = rows.groupBy(*groups, F.floor(position / POSITIONS).alias("block")).agg(F.count("*").alias("n"))
    before = Window.partitionBy(*groups).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    needed = counted.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).filter(F.col("before") < F.lit(int(k)))
    last_blocks = needed.groupBy(*groups).agg(F.max("block").alias("block")).collect()
    # Rows without a position come first.
    near, end = F.lit(False), 0
    for r in last_blocks:
        group_end = 0 if r["block"] is None else (r["block"] + 1) * POSITIONS
        here = position.isNull() if r["block"] is None else position.isNull() | (position < F.lit(group_end))
        for c in groups:
            here = here & F.col(c).eqNullSafe(F.lit(r[c]))
        near, end = near | here, max(end, group_end)
    w = Window.partitionBy(*groups).orderBy(*[F.col(c).asc() for c in order])
    # The first filter says nothing new, but reaches the scan.
    read = rows.filter(position.isNull() | (position < F.lit(end))).filter(near)
    return read.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= F.lit(int(k)))


def first_n_cutoffs(rows: DataFrame, k: int) -> dict[float, tuple[int, int]]:
    """Per class: the row_order of its k-th row and how many copies at it train.

    Returns {label: (cut_order, copies_at_cut_in_sample)}; a class smaller than k
    trains whole. This is at most two rows of aggregates.
    """
    top = first_rows_per_class(rows, k)
    per_order = top.groupBy("label", "row_order").agg(F.count("*").alias("c"))
    cuts = per_order.groupBy("label").agg(
        F.max("row_order").alias("cut"), F.max_by("c", "row_order").alias("need")
    )
    return {r["label"]: (r["cut"], r["need"]) for r in cuts.collect()}


def _tag_first_n(rows: DataFrame, cuts: dict[float, tuple[int, int]]) -> DataFrame:
    """Tag every row train/test against literal cut-offs; copies at a cut are numbered."""
    if not cuts:
        return rows.withColumn("split", F.lit("test")).limit(0)
    below = F.lit(False)
    at_cut = F.lit(False)
    for label, (cut, _) in cuts.items():
        is_class = F.col("label") == F.lit(label)
        below = below | (is_class & (F.col("row_order") < F.lit(cut)))
        at_cut = at_cut | (is_class & (F.col("row_order") == F.lit(cut)))
    plain = rows.filter(~at_cut).withColumn(
        "split", F.when(below, F.lit("train")).otherwise(F.lit("test"))
    )
    need = F.lit(0)
    for label, (_, n) in cuts.items():
        need = F.when(F.col("label") == F.lit(label), F.lit(int(n))).otherwise(need)
    # Only the copies sitting exactly at a cut are shuffled here (a handful of rows).
    w = Window.partitionBy("label", "row_order").orderBy("left_id", "right_id")
    boundary = (
        rows.filter(at_cut)
        .withColumn("_copy", F.row_number().over(w))
        .withColumn("split", F.when(F.col("_copy") <= need, F.lit("train")).otherwise(F.lit("test")))
        .drop("_copy")
    )
    return plain.unionByName(boundary)


def split_first_n(pairs: DataFrame, dataset: str = "1_2", size: int = 1000) -> DataFrame:
    """Tag each complete row of a dataset: the first size/2 rows of each class train."""
    rows = usable_rows(pairs, dataset).select(*SPLIT_OUTPUT)
    cuts = first_n_cutoffs(rows, size // 2)
    return _tag_first_n(rows, cuts).select(*SPLIT_OUTPUT, "split")


def class_sizes(rows: DataFrame, by: Sequence[str] = ()) -> dict[tuple, int]:
    """{(*by values, label): rows} — a tiny aggregate collected to the driver."""
    out = rows.groupBy(*by, "label").count().collect()
    return {tuple(r[c] for c in (*by, "label")): r["count"] for r in out}


def train_probability(per_class: int, class_size: int) -> float:
    """Chance that a row of a class trains so that about per_class rows train."""
    return 1.0 if class_size <= 0 else min(1.0, per_class / class_size)


def random_train_flag(
    probabilities: dict[float, float],
    seed: int | Column,
    keys: Sequence[str] = ("dataset", "row_order"),
) -> Column:
    """True for rows that train: hash(seed, keys) in [0, 1) below the class probability."""
    p = F.lit(0.0)
    for label, prob in probabilities.items():
        p = F.when(F.col("label") == F.lit(label), F.lit(float(prob))).otherwise(p)
    return unit_hash(seed, keys) < p


def split_random(
    pairs: DataFrame,
    dataset: str | None = "1_2",
    per_class: int = 500,
    seed: int = 12345,
    keys: Sequence[str] = ("dataset", "row_order"),
) -> DataFrame:
    """Seeded stratified split; ``dataset=None`` splits all datasets pooled.

    Class sizes come from one aggregate; the split itself is a per-row expression,
    so it is independent of partitioning, row order and retries.
    """
    rows = usable_rows(pairs, dataset).select(*SPLIT_OUTPUT)
    sizes = class_sizes(rows)
    probs = {k[-1]: train_probability(per_class, n) for k, n in sizes.items()}
    flag = random_train_flag(probs, seed, keys)
    return rows.withColumn("split", F.when(flag, F.lit("train")).otherwise(F.lit("test")))


def class_counts(pairs: DataFrame, pool: str = "all") -> DataFrame:
    """Complete rows, links and non-links per dataset, plus the pooled total as ``pool``."""
    rows = usable_rows(pairs)
    agg = rows.rollup("dataset").agg(
        F.count("*").alias("pairs"),
        F.count_if(F.col("label") == 1.0).cast("bigint").alias("links"),
        F.count_if(F.col("label") == 0.0).cast("bigint").alias("non_links"),
        F.grouping("dataset").alias("_total"),
    )
    return agg.select(
        F.when(F.col("_total") == 1, F.lit(pool)).otherwise(F.col("dataset")).alias("dataset"),
        "pairs",
        "links",
        "non_links",
    )


def split_counts(split: DataFrame) -> DataFrame:
    """Rows per (split, label), per split and in total, from a tagged split."""
    agg = split.rollup("split", "label").agg(F.count("*").alias("n"))
    return agg.select("split", "label", "n")
