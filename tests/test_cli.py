"""The command-line entry runs a job and writes its whole result."""

from __future__ import annotations

import pytest

from pairlink import __main__ as cli
from pairlink import jobs


def test_cli_writes_the_job_result(spark, tiny_tables, tmp_path):
    out = str(tmp_path / "class_counts")
    cli.main(["class_counts", tiny_tables, out])
    written = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert written == sorted(tuple(r) for r in jobs.class_counts(spark, tiny_tables).collect())


def test_cli_lists_every_job():
    names = cli.job_names()
    assert "evaluate_sweep" in names and "streaming_score_pairs" in names
    with pytest.raises(SystemExit):
        cli.main(["no_such_job", "/nowhere"])


def test_cli_passes_the_folder_for_written_files(spark, tiny_tables, tmp_path):
    cli.main(["ingest_pair_files", tiny_tables, "--out-dir", str(tmp_path / "loaded")])
    assert any((tmp_path / "loaded").iterdir())
    with pytest.raises(SystemExit):
        cli.main(["class_counts", tiny_tables, "--out-dir", str(tmp_path / "unused")])
