"""Scoring delivered files once, and replacing a saved classifier only by a better one."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from pairlink import jobs
from pairlink.functions.columns import SIMILARITIES, WEIGHT_COLUMNS
from pairlink.operators.model import fit_pipeline, model_weights
from pairlink.operators.split import usable_rows
from pairlink.plans import delivered
from pairlink.sources import pair_files
from pairlink.sources.tables import read_pair_lines, read_pairs_table

MODEL = {"intercept": -6.0, "w_title": 5.0, "w_artist": 3.0, "w_album": 2.0, "threshold": 0.5}


def rows_of(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def test_files_are_scored_once_whatever_stops_or_repeats(spark, small_tables, tmp_path, monkeypatch):
    lines = read_pair_lines(spark, small_tables)
    names = [r[0] for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    whole = rows_of(delivered.score_pair_files(lines, MODEL, str(tmp_path / "whole")))
    root = str(tmp_path / "parts")
    some = lines.filter(F.col("file_name") <= names[len(names) // 2])
    assert 0 < len(rows_of(delivered.score_pair_files(some, MODEL, root))) < len(whole)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(InterruptedError):
        stopped.setattr(pair_files, "commit_batch", stop)
        delivered.score_pair_files(lines, MODEL, root)
    again = lines.union(lines.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 50 DAYS")))
    for given in (lines, again, lines):
        assert rows_of(delivered.score_pair_files(given, MODEL, root)) == whole
    given = pair_files.loadable_pairs(lines).collect()
    usable = [r for r in given if all(r[s] is not None and not math.isnan(r[s]) for s in SIMILARITIES)]
    assert len(whole) == len(usable) and any(r.verified is None for r in usable)
    margin = {(r.file_name, r.row_order): MODEL["intercept"] + sum(MODEL[w] * r[s] for w, s in zip(WEIGHT_COLUMNS, SIMILARITIES)) for r in usable}
    for r in delivered.score_pair_files(lines, MODEL, root).collect():
        assert r.score == pytest.approx(1 / (1 + math.exp(-margin[r.file_name, r.row_order]))) and r.is_link == (r.score > 0.5)


def test_only_a_better_classifier_is_saved(spark, tiny_tables, tmp_path):
    pairs, lines = read_pairs_table(spark, tiny_tables), read_pair_lines(spark, tiny_tables)
    best = model_weights(fit_pipeline(usable_rows(pairs), max_iter=500, tol=1e-12))
    for name, saved, better in (("poor", MODEL | {"intercept": 50.0}, True), ("equal", model_weights(fit_pipeline(usable_rows(pairs))), False)):
        rows = delivered.retrain_and_promote(pairs, lines, saved, str(tmp_path / name)).collect()
        assert {r.promoted for r in rows} == {better} and os.path.isdir(tmp_path / name / "model") == better
    # After ten iterations, decisions hardly differ from those at the optimum.
    for r, o in zip(sorted(rows), sorted(delivered.retrain_and_promote(pairs, lines, best, str(tmp_path / "optimum")).collect())):
        most = 0.01 * (r.links + r.non_links) + 2
        assert abs(r.new_tp - o.saved_tp) <= most and abs(r.new_fp - o.saved_fp) <= most


def test_nothing_is_trained_on_one_class(spark, tiny_tables, tmp_path):
    links = read_pairs_table(spark, tiny_tables).filter("verified")
    assert delivered.retrain_and_promote(links, read_pair_lines(spark, tiny_tables), MODEL, str(tmp_path)).isEmpty()
    lines = read_pair_lines(spark, tiny_tables).filter("NOT file_name LIKE 'pairs_1_2%'")
    assert delivered.evaluate_pair_files(lines, str(tmp_path)).isEmpty()
    assert jobs.evaluate_pair_files(spark, tiny_tables, str(tmp_path / "all")).columns[0] == "sample_size"
