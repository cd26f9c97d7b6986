"""The first-N jobs against samples, fits and counts made one by one."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler

from pairlink import jobs
from pairlink.functions.columns import SIMILARITIES
from pairlink.operators.split import usable_rows
from pairlink.sources import pair_files
from pairlink.sources.tables import read_pair_lines, read_pairs_table

CELLS = ("test_links", "test_non_links", "tp", "tn", "fp", "fn")


class Expected:
    """First-N experiments on rows held in memory."""

    def __init__(self, spark, rows):
        self.spark, self.rows, self.models = spark, rows, {}

    def sample(self, train_set: str, size: int):
        own = self.rows[self.rows.dataset == train_set].sort_values(["place"], kind="stable")
        return own.groupby("label").head(size // 2)

    def cells(self, train_set: str, size: int, test_set: str) -> tuple:
        """Class counts and confusion cells of a test set under the model of a sample."""
        train = self.sample(train_set, size)
        if (train_set, size) not in self.models:
            given = VectorAssembler(inputCols=[*SIMILARITIES], outputCol="features").transform(self.spark.createDataFrame(train[["label", *SIMILARITIES]]))
            self.models[train_set, size] = LogisticRegression(maxIter=10).fit(given)
        model = self.models[train_set, size]
        test = self.rows[self.rows.dataset == test_set].drop(train.index, errors="ignore")
        says = test[[*SIMILARITIES]].to_numpy() @ model.coefficients.toArray() + model.intercept > 0
        link = test.label.to_numpy() == 1
        return tuple(int(np.sum(x)) for x in (link, ~link, link & says, ~link & ~says, ~link & says, link & ~says))


def close(got, expected) -> bool:
    """Class counts are equal; a decision at the edge may differ with the order of additions."""
    return got[:2] == expected[:2] and all(abs(a - b) <= 1 for a, b in zip(got, expected))


@pytest.fixture(scope="module")
def pairs(spark, small_tables):
    rows = usable_rows(read_pairs_table(spark, small_tables)).toPandas()
    return Expected(spark, rows.assign(place=rows.row_order).reset_index(drop=True))


@pytest.mark.parametrize("name, train_sets, sizes, test_sets", [
    ("evaluate_holdout", ["1_2"], [1000], ["1_2"]),
    ("evaluate_transfer", ["1_2"], [1000], ["1_3", "1_4", "1_5"]),
    ("first_n_evaluation", ["1_2"], [100], ["1_2", "1_3", "1_4", "1_5"]),
    ("holdout_first_n_report", ["1_2"], [100, 500, 1000], ["1_2"]),
    ("transfer_first_n_report", ["1_2"], [100, 500, 1000], ["1_3", "1_4", "1_5"]),
    ("transfer_learning_curve", ["1_2"], [100, 500, 1000, 2000, 5000], ["1_3", "1_4", "1_5"]),
    ("dataset_transfer_grid", ["1_2", "1_3", "1_4", "1_5"], [1000], ["1_2", "1_3", "1_4", "1_5"]),
])
def test_counts_are_those_of_each_sample_and_test_set(spark, small_tables, pairs, name, train_sets, sizes, test_sets):
    found = {}
    for r in getattr(jobs, name)(spark, small_tables).collect():
        row = r.asDict()
        found[row.get("train_set", train_sets[0]), row.get("sample_size", sizes[0]), row.get("test_set", test_sets[0])] = tuple(row[c] for c in CELLS)
    assert set(found) == {(a, n, b) for a in train_sets for n in sizes for b in test_sets}
    for key, cells in found.items():
        assert close(cells, pairs.cells(*key)), (key, cells, pairs.cells(*key))


def test_learning_curve_gains(spark, tiny_tables):
    rows = {(r.test_set, r.sample_size): r for r in jobs.transfer_learning_curve(spark, tiny_tables).collect()}
    assert len(rows) == 15
    for (test_set, size), r in rows.items():
        before = rows.get((test_set, {500: 100, 1000: 500, 2000: 1000, 5000: 2000}.get(size)))
        assert r.f1_gain is None if before is None else r.f1_gain == pytest.approx(r.f1 - before.f1)


def test_pooled_sample_leaves_the_rest_to_test(spark, small_tables, pairs):
    (r,) = jobs.evaluate_pooled(spark, small_tables).collect()
    links = int((pairs.rows.label == 1).sum())
    assert r.train_links + r.test_links == links
    assert r.train_non_links + r.test_non_links == len(pairs.rows) - links
    # Each row of a class trains with a chance that makes 500 the expected number.
    assert 400 < r.train_links < 600 and 400 < r.train_non_links < 600


def test_fit_logistic_trains_on_500_of_each_class(spark, small_tables, pairs):
    pairs.cells("1_2", 1000, "1_2")
    model = pairs.models["1_2", 1000]
    found = {r.term: r.value for r in jobs.fit_logistic(spark, small_tables).collect()}
    assert found["intercept"] == pytest.approx(model.intercept, rel=1e-3)
    assert [found[s] for s in SIMILARITIES] == pytest.approx(model.coefficients.toArray().tolist(), rel=1e-3)


def test_cross_validation_names_one_best_penalty(spark, tiny_tables):
    rows = jobs.cross_validate(spark, tiny_tables).collect()
    assert [r.reg_param for r in rows] == [0.3, 0.1, 0.01]
    best = [r for r in rows if r.is_best]
    assert len(best) == 1 and best[0].mean_auc == max(r.mean_auc for r in rows) and best[0].intercept is not None


def test_pair_files_are_evaluated_in_file_order(spark, small_tables, tmp_path):
    rows = pair_files.loadable_pairs(read_pair_lines(spark, small_tables))
    rows = usable_rows(rows).toPandas().sort_values(["file_name", "row_order"], kind="stable").reset_index(drop=True)
    expected = Expected(spark, rows.assign(place=rows.index))
    for _ in range(2):
        found = jobs.evaluate_pair_files(spark, small_tables, str(tmp_path)).collect()
        assert len(found) == 3 * rows.dataset.nunique()
        for r in found:
            assert close(tuple(r[c] for c in CELLS), expected.cells("1_2", r.sample_size, r.test_set))
    # Results are appended, the reports replaced.
    assert sum(len(p.read_text().splitlines()) for p in (tmp_path / "results").glob("part-*")) >= 2 * len(found)
    assert spark.read.parquet(f"{tmp_path}/reports").where("section = 'confusion' AND name = 'tp'").count() == len(found)


def test_classifiers_are_tested_on_all_but_their_training_rows(spark, small_tables, pairs):
    rows = jobs.classifier_comparison(spark, small_tables).collect()
    assert len(rows) == len({(r.classifier, r.test_set) for r in rows}) == 16
    for r in rows:
        expected = pairs.cells("1_2", 1000, r.test_set)
        assert (r.tp + r.fn, r.tn + r.fp) == (r.test_links, r.test_non_links) == expected[:2]
        if r.classifier == "logistic":
            assert close(tuple(r[c] for c in CELLS), expected)
        assert r.accuracy > 0.7
