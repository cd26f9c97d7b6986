"""Training/test splits: exact first-N cut-offs and partitioning-independent random splits."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pairlink.operators import split
from pairlink.sources.tables import PAIRS_SCHEMA


def _pairs(spark, rows, parts=3):
    return spark.createDataFrame(rows, PAIRS_SCHEMA).repartition(parts)


@pytest.fixture(scope="module")
def made_up(spark):
    # Made-up pairs of one dataset: links at even row_orders, non-links at odd ones,
    # a chunk loaded twice (row_order 4 and 5 twice), and incomplete rows.
    rows = []
    for i in range(1, 41):
        rows.append(("1_2", i, 100 + i, 200 + i, i % 2 == 0, 0.1 * (i % 10), 0.5, 0.25))
    rows += [("1_2", 4, 104, 204, True, 0.4, 0.5, 0.25), ("1_2", 5, 105, 205, False, 0.5, 0.5, 0.25)]
    rows += [("1_2", 50, 150, 250, None, 0.5, 0.5, 0.5), ("1_2", 51, 151, 251, True, float("nan"), 0.5, 0.5)]
    rows += [("1_2", 52, 152, 252, False, 0.5, None, 0.5), ("1_3", 1, 1, 1, True, 0.9, 0.9, 0.9)]
    return _pairs(spark, rows)


def test_first_n_exact_with_copies_at_the_cut(made_up):
    # k = 2 per class: links at 2 and 4 (4 has two copies, so only one copy of 4 trains).
    out = split.split_first_n(made_up, "1_2", 4).collect()
    train = sorted((r.label, r.row_order) for r in out if r.split == "train")
    assert train == [(0.0, 1), (0.0, 3), (1.0, 2), (1.0, 4)]
    assert len(out) == 42  # 40 + 2 copies; incomplete rows and other datasets left out
    per_class = {lab: sum(1 for r in out if r.label == lab) for lab in (0.0, 1.0)}
    assert per_class == {0.0: 21, 1.0: 21}


def test_first_n_size_five_and_small_class(spark, made_up):
    out = split.split_first_n(made_up, "1_2", 5).filter("split = 'train'").collect()
    assert sorted(r.row_order for r in out if r.label == 1.0) == [2, 4]
    big = split.split_first_n(made_up, "1_2", 1000).collect()
    assert all(r.split == "train" for r in big)  # a class smaller than size/2 trains whole


def test_smaller_first_n_sample_inside_larger(made_up):
    small = {(r.row_order, r.label) for r in split.split_first_n(made_up, "1_2", 6).collect() if r.split == "train"}
    large = {(r.row_order, r.label) for r in split.split_first_n(made_up, "1_2", 12).collect() if r.split == "train"}
    assert small < large


def test_first_n_plan_trims_before_the_shuffle(made_up):
    rows = split.usable_rows(made_up, "1_2")
    plan = split.first_rows_per_class(rows, 50)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_random_split_independent_of_partitioning(spark, tiny_tables):
    pairs = spark.read.parquet(f"{tiny_tables}/link_pairs.parquet")
    picks = []
    for parts in (1, 4, 7):
        out = split.split_random(pairs.repartition(parts), "1_2", 50, 12345)
        picks.append(sorted(tuple(r) for r in out.filter("split = 'train'").collect()))
    assert picks[0] == picks[1] == picks[2]


def test_random_split_sizes_within_bounds(spark, small_tables):
    pairs = spark.read.parquet(f"{small_tables}/link_pairs.parquet")
    out = split.split_random(pairs, "1_2", 500, 12345)
    stats = out.groupBy("label").agg(F.count("*").alias("n"), F.count_if(F.col("split") == "train").alias("t")).collect()
    for r in stats:
        p = min(1.0, 500 / r.n)
        bound = 4 * math.sqrt(r.n * p * (1 - p)) + 1
        assert abs(r.t - r.n * p) <= bound
    assert out.count() == split.usable_rows(pairs, "1_2").count()


def test_class_and_split_counts(spark, tiny_tables):
    pairs = spark.read.parquet(f"{tiny_tables}/link_pairs.parquet")
    counts = {r.dataset: r for r in split.class_counts(pairs).collect()}
    assert counts["all"].pairs == sum(r.pairs for d, r in counts.items() if d != "all")
    assert all(r.links + r.non_links == r.pairs for r in counts.values())
    sc = {(r.split, r.label): r.n for r in split.split_counts(split.split_first_n(pairs, "1_2", 100)).collect()}
    assert sc[("train", 1.0)] == 50 and sc[("train", 0.0)] == 50
    assert sc[(None, None)] == sc[("train", None)] + sc[("test", None)]


def test_large_k_equals_window(spark, small_tables):
    """Above the window group limit, where Spark does not trim, the first rows are the same."""
    pairs = spark.read.parquet(f"{small_tables}/link_pairs.parquet")
    rows = split.usable_rows(pairs, "1_2").select(*split.SPLIT_OUTPUT)
    expected = sorted((r.label, r.row_order) for r in split.first_rows_per_class(rows, 300).collect())
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "10")
    try:
        got_rows = split.first_rows_per_class(rows, 300)
        plan = got_rows._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.label, r.row_order) for r in got_rows.collect())
        tagged = split.split_first_n(pairs, "1_2", 600).filter("split = 'train'").count()
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert got == expected
    assert tagged == 600
    assert "WindowGroupLimit" not in plan


@pytest.mark.parametrize("k", [1, 6, 2500])
def test_first_rows_equal_a_sort_whatever_the_block_length(made_up, monkeypatch, k):
    rows = split.usable_rows(made_up, "1_2")
    every = sorted((r.label, r.row_order) for r in rows.collect())
    expected = [x for label in (0.0, 1.0) for x in [y for y in every if y[0] == label][:k]]
    for positions in (1, 7, 1_000_000):
        monkeypatch.setattr(split, "POSITIONS", positions)
        got = split.first_rows_per_class(rows, k).collect()
        assert sorted((r.label, r.row_order) for r in got) == expected


def test_first_rows_of_an_empty_dataset(made_up):
    assert split.first_rows_per_class(split.usable_rows(made_up, "none"), 2500).count() == 0
    assert split.split_first_n(made_up, "none", 5000).count() == 0


def test_first_rows_read_only_up_to_the_kth(spark, tiny_tables, monkeypatch):
    monkeypatch.setattr(split, "POSITIONS", 10)
    pairs = spark.read.parquet(f"{tiny_tables}/link_pairs.parquet")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    try:
        plan = split.first_rows_per_class(split.usable_rows(pairs, "1_2"), 5)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "LessThan(row_order" in plan[plan.index("PushedFilters") :]
