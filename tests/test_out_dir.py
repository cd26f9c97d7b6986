"""Jobs called twice on one folder go on from what the first call left there."""

from __future__ import annotations

from pairlink import jobs


def rows(df):
    return sorted(map(str, df.collect()))


def test_results_are_appended(spark, tiny_tables, tmp_path):
    first = rows(jobs.write_results(spark, tiny_tables, str(tmp_path)))
    assert rows(jobs.write_results(spark, tiny_tables, str(tmp_path))) == sorted(first * 2)


def test_reports_are_replaced_and_each_evaluation_has_its_model(spark, tiny_tables, tmp_path):
    count = lambda: spark.read.parquet(f"{tmp_path}/reports").count()
    first, written = rows(jobs.run_all_first_n(spark, tiny_tables, str(tmp_path))), count()
    assert rows(jobs.run_all_first_n(spark, tiny_tables, str(tmp_path))) == first and len(first) == 12
    assert count() == written
    assert len(list(tmp_path.glob("models/*/*"))) == 12


def test_loaded_files_are_skipped(spark, tiny_tables, tmp_path):
    first = rows(jobs.ingest_pair_files(spark, tiny_tables, str(tmp_path)))
    assert first and rows(jobs.ingest_pair_files(spark, tiny_tables, str(tmp_path))) == first


def test_a_stream_is_resumed(spark, tiny_tables, tmp_path):
    first = rows(jobs.streaming_dedupe_scores(spark, tiny_tables, str(tmp_path)))
    assert first and rows(jobs.streaming_dedupe_scores(spark, tiny_tables, str(tmp_path))) == first
