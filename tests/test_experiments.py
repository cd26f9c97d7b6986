"""The one-pass experiment evaluation equals explicit tagging of every row."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pairlink.functions.columns import SIMILARITIES, link_decision, linear_margin, sigmoid
from pairlink.operators import split
from pairlink.plans import experiments as ex
from pairlink.sources.tables import read_pairs_table


def _explicit_counts(tagged, w):
    """Confusion cells of tagged test rows, scored row by row with the given weights."""
    margin = linear_margin(F.lit(w["intercept"]), [F.lit(w[c]) for c in ("w_title", "w_artist", "w_album")], SIMILARITIES)
    pred = link_decision(sigmoid(margin), w["threshold"])
    r = tagged.select((F.col("label") == 1.0).alias("y"), (pred == 1.0).alias("p")).agg(
        F.count_if(F.col("y") & F.col("p")).alias("tp"),
        F.count_if(~F.col("y") & ~F.col("p")).alias("tn"),
        F.count_if(~F.col("y") & F.col("p")).alias("fp"),
        F.count_if(F.col("y") & ~F.col("p")).alias("fn"),
    ).collect()[0]
    return (r.tp, r.tn, r.fp, r.fn)


@pytest.fixture(scope="module")
def pairs(spark, data_root):
    return read_pairs_table(spark, f"{data_root}/odd")


def test_holdout_and_transfer_match_explicit_tagging(pairs):
    rows = split.usable_rows(pairs)
    fit = ex.FitSpec(ex.SampleSpec("first_n", "1_2", 200), 10, 0.0)
    runs = [ex.RunSpec(1, fit, "1_2"), ex.RunSpec(2, fit, "1_3"), ex.RunSpec(3, fit, "all"),
            ex.RunSpec(4, fit, "all", exclude_train=True)]
    res = ex.run_experiments(rows, runs)
    assert len(res.models) == 1  # four runs, one shared model
    got = {r.run_id: (r.tp, r.tn, r.fp, r.fn) for r in res.results.collect()}
    w = res.weights[fit.key]
    tagged = split.split_first_n(pairs, "1_2", 200)
    assert got[1] == _explicit_counts(tagged.filter("split = 'test'"), w)
    assert got[2] == _explicit_counts(rows.filter("dataset = '1_3'"), w)
    assert got[3] == _explicit_counts(rows, w)
    everything_but_training = tagged.filter("split = 'test'").drop("split").unionByName(
        rows.filter("dataset != '1_2'").select(*tagged.drop("split").columns)
    )
    assert got[4] == _explicit_counts(everything_but_training, w)
    counts = {r.run_id: (r.train_links, r.train_non_links) for r in res.results.collect()}
    assert counts[1] == (100, 100)


def test_pooled_random_counts_add_up(pairs):
    rows = split.usable_rows(pairs)
    fit = ex.FitSpec(ex.SampleSpec("random", "all", 300, 12345), 10, 0.0)
    r = ex.run_experiments(rows, [ex.RunSpec(1, fit, "all")]).results.collect()[0]
    links = rows.filter("label = 1.0").count()
    non_links = rows.filter("label = 0.0").count()
    assert r.train_links + r.test_links == links
    assert r.train_non_links + r.test_non_links == non_links
    assert r.tp + r.fn == r.test_links and r.tn + r.fp == r.test_non_links


def test_one_class_sample_is_refused(spark):
    # Made-up pairs with links only.
    rows = [("1_2", i, i, i, True, 0.5, 0.5, 0.5) for i in range(10)]
    pairs = spark.createDataFrame(rows, read_pairs_table.__globals__["PAIRS_SCHEMA"])
    fit = ex.FitSpec(ex.SampleSpec("first_n", "1_2", 4), 10, 0.0)
    with pytest.raises(ValueError, match="both classes"):
        ex.run_experiments(split.usable_rows(pairs), [ex.RunSpec(1, fit, "1_2")])


def test_evaluation_reads_the_pairs_once_without_python(pairs):
    rows = split.usable_rows(pairs)
    fit = ex.FitSpec(ex.SampleSpec("first_n", "1_2", 100), 10, 0.0)
    runs = [ex.RunSpec(i + 1, fit, t) for i, t in enumerate(["1_2", "1_3", "1_4", "1_5", "all"])]
    res = ex.run_experiments(rows, runs)
    evaluated = ex.evaluate_runs(rows, res.samples, runs, res.weights)
    plan = evaluated._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("link_pairs.parquet") == 1


def test_large_samples_take_the_banded_path_with_equal_results(spark, pairs):
    rows = split.usable_rows(pairs)
    fit = ex.FitSpec(ex.SampleSpec("first_n", "1_2", 400), 10, 0.0)
    runs = [ex.RunSpec(1, fit, "1_2"), ex.RunSpec(2, fit, "all")]
    expected = sorted(tuple(r) for r in ex.run_experiments(rows, runs).results.select("run_id", "train_links", "test_links", "test_non_links").collect())
    spark.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "50")
    try:
        got = sorted(tuple(r) for r in ex.run_experiments(rows, runs).results.select("run_id", "train_links", "test_links", "test_non_links").collect())
    finally:
        spark.conf.unset("spark.sql.optimizer.windowGroupLimitThreshold")
    assert got == expected


def test_penalty_grid_shares_one_sample_and_counts_add_up(spark, tiny_tables):
    from pairlink import jobs

    out = {r.reg_param: r for r in jobs.penalty_grid_holdout(spark, tiny_tables).collect()}
    assert sorted(out) == [0.0, 0.01, 0.1, 0.3]
    sizes = {(r.test_links, r.test_non_links) for r in out.values()}
    assert len(sizes) == 1  # the same held-out rows for every penalty
    assert all(r.tp + r.fn == r.test_links and r.tn + r.fp == r.test_non_links for r in out.values())


def test_only_the_datasets_that_runs_name_are_read(spark, tiny_tables):
    pairs = spark.read.parquet(f"{tiny_tables}/link_pairs.parquet")
    plan = lambda sets: ex.rows_of_sets(pairs, sets)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(dataset,1_2)" in plan(["1_2"])
    assert "In(dataset, [1_2,1_4])" in plan(["1_4", "1_2", "1_2"])
    assert "PushedFilters: []" in plan(["1_2", ex.POOL])
