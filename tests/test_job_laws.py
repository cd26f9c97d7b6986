"""Laws of the experiment jobs whose metric values are left open."""

from __future__ import annotations

import pytest

from pairlink import jobs
from pairlink.operators import split
from pairlink.sources.tables import read_pairs_table


@pytest.fixture(scope="module")
def class_sizes(spark, tiny_tables):
    rows = split.usable_rows(read_pairs_table(spark, tiny_tables))
    return {(r.dataset, r.label): r["count"] for r in rows.groupBy("dataset", "label").count().collect()}


def test_evaluate_sweep_laws(spark, tiny_tables, class_sizes):
    out = jobs.evaluate_sweep(spark, tiny_tables).collect()
    assert len(out) == 33
    for r in out:
        assert r.tp + r.fn == r.test_links and r.tn + r.fp == r.test_non_links
        if r.split_method == "first_n":
            half = r.sample_size // 2
            assert r.train_links == min(half, class_sizes[(r.train_set, 1.0)])
            assert r.train_non_links == min(half, class_sizes[(r.train_set, 0.0)])
        if r.test_set == r.train_set == "1_2":
            assert r.train_links + r.test_links == class_sizes[("1_2", 1.0)]


def test_random_split_sweep_laws(spark, tiny_tables):
    out = jobs.random_split_sweep(spark, tiny_tables).collect()
    assert len(out) == 18
    assert {r.sample for r in out} == {50.0, 250.0, 500.0}
    for r in out:
        for v in (r.precision, r.recall, r.accuracy, r.fmeasure):
            assert v is None or 0.0 <= v <= 1.0
        if r.precision is not None and r.recall is not None and r.precision + r.recall > 0:
            assert r.fmeasure == pytest.approx(2 * r.precision * r.recall / (r.precision + r.recall))


def test_run_all_uses_one_model_per_size(spark, tiny_tables):
    from pairlink.plans import reports
    from pairlink.sources import storage

    out = reports.run_all_first_n(read_pairs_table(spark, tiny_tables), storage.fresh_dir(spark, "laws"))
    rows = out.collect()
    assert len(rows) == 12
    assert {(r.sample_size, r.test_set) for r in rows} == {(s, t) for s in (100, 500, 1000) for t in ("1_2", "1_3", "1_4", "1_5")}
    assert all(r.tp + r.fn == r.test_links and r.tn + r.fp == r.test_non_links for r in rows)


def test_seed_spread_laws(spark, tiny_tables):
    out = {r.sample_size: r for r in jobs.seed_spread_sweep(spark, tiny_tables).collect()}
    assert sorted(out) == [100, 500, 1000]
    for r in out.values():
        assert r.runs == 5
        assert r.sd_f1 is None or r.sd_f1 >= 0.0
        # Recall is undefined (null) when a sample takes every link of the dataset.
        assert r.mean_recall is None or 0.0 <= r.mean_recall <= 1.0
