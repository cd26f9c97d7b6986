"""Results folders append; reports replace only what a run writes."""

from __future__ import annotations

from pairlink.sources import sinks

SCHEMA = "sample double, trainingdata string, testdata string, model_id bigint, precision double, recall double, accuracy double, fmeasure double"


def test_results_append_without_header_rows(spark, tmp_path):
    path = str(tmp_path / "results")
    rows = spark.createDataFrame([(100.0, "1_2", "1_3", 7, 0.5, None, 0.75, None)], SCHEMA)
    sinks.append_results(rows, path)
    sinks.append_results(rows, path)
    back = sinks.read_results(spark, path, sinks.RESULTS_SCHEMA).collect()
    assert len(back) == 2
    assert all(r.trainingdata == "1_2" and r.recall is None for r in back)
    text = spark.read.text(path).collect()
    assert sum(1 for r in text if r.value.startswith("sample;")) == 2  # one header per part file


def test_report_rerun_replaces_only_its_partitions(spark, tmp_path):
    path = str(tmp_path / "reports")
    schema = "model_id bigint, section string, name string, value double"
    first = spark.createDataFrame([(1, "metric", "f1", 0.1), (2, "metric", "f1", 0.2)], schema)
    sinks.write_long_report(first, path, ["model_id"])
    rerun = spark.createDataFrame([(1, "metric", "f1", 0.9), (1, "metric", "recall", 0.8)], schema)
    sinks.write_long_report(rerun, path, ["model_id"])
    back = sorted(tuple(r) for r in sinks.read_long_report(spark, path, "section string, name string, value double, model_id bigint").collect())
    assert back == [("metric", "f1", 0.2, 2), ("metric", "f1", 0.9, 1), ("metric", "recall", 0.8, 1)]


def test_decision_curve_points_from_counts(spark):
    counts = spark.createDataFrame([(1, 3, 4, 2, 1)], "k int, tp long, tn long, fp long, fn long")
    pts = {(r.section, r.name): r.value for r in sinks.decision_curve_points(counts, ["k"]).collect()}
    assert pts[("roc", "p1_fpr")] == 2 / 6 and pts[("roc", "p1_tpr")] == 0.75
    assert pts[("pr", "p1_precision")] == 0.6 and pts[("pr", "p2_precision")] == 0.4
