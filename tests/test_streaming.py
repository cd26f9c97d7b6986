"""Streaming jobs give the batch result whatever the batch cuts, and resume after a stop."""

from __future__ import annotations

import datetime as dt

import pytest

from pairlink.operators import matchers, metrics, model
from pairlink.sources.tables import MATCHER_SCORES_SCHEMA, PAIRS_SCHEMA
from pairlink.streaming import jobs as streams

START = dt.datetime(2026, 1, 1, 0, 0, 0)


def _scorings():
    """Made-up scorings in arrival order, three deliveries; the last replays earlier ids."""
    out = []
    for i in range(90):
        scored = START + dt.timedelta(hours=i * 7)
        late = dt.timedelta(days=5) if i % 10 == 3 else dt.timedelta(minutes=2)
        verified = None if i % 17 == 0 else i % 3 == 0
        decision = None if i % 19 == 0 else i % 4 == 0
        out.append((1000 + i, ["m1", "m2"][i % 2], ["1_2", "1_3"][i % 3 % 2], i, i + 500,
                    verified, (i % 10) / 10, decision, scored, scored + late))
    out.sort(key=lambda r: r[-1])
    batches = [out[:30], out[30:60], out[60:]]
    batches[2] = batches[2] + out[:3] + out[40:42]  # replays: very late ones and recent ones
    return batches


def _write_batches(spark, folder, batches, schema):
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture
def score_files(spark, tmp_path):
    folder = str(tmp_path / "scores")
    batches = _scorings()
    _write_batches(spark, folder, batches, MATCHER_SCORES_SCHEMA)
    return folder, batches


def test_dedupe_stream_passes_each_scoring_once(spark, score_files, tmp_path):
    folder, batches = score_files
    source = streams.stream_table(spark, folder, MATCHER_SCORES_SCHEMA, files_per_batch=1)
    out = streams.dedupe_stream_to(source, str(tmp_path / "out"))
    everything = spark.read.schema(MATCHER_SCORES_SCHEMA).parquet(folder)
    assert out.count() == everything.select("score_id").distinct().count() == 90
    assert _sorted(out) == _sorted(everything.dropDuplicates(["score_id"]))


def test_confusion_stream_equals_batch_and_resumes(spark, tmp_path):
    batches = _scorings()
    folder = str(tmp_path / "scores")
    out_dir = str(tmp_path / "out")
    _write_batches(spark, folder, batches[:2], MATCHER_SCORES_SCHEMA)
    source = streams.stream_table(spark, folder, MATCHER_SCORES_SCHEMA, files_per_batch=1)
    streams.confusion_stream_to(source, out_dir)
    # New files arrive after the stop; the restarted job continues from its checkpoint.
    _write_batches(spark, folder, batches[2:], MATCHER_SCORES_SCHEMA)
    source = streams.stream_table(spark, folder, MATCHER_SCORES_SCHEMA, files_per_batch=1)
    got = streams.confusion_stream_to(source, out_dir)
    everything = spark.read.schema(MATCHER_SCORES_SCHEMA).parquet(folder)
    expected = metrics.matcher_confusion_counts(everything).select("matcher", "dataset", "n", "tp", "tn", "fp", "fn")
    assert _sorted(got) == _sorted(expected)


def test_hourly_stream_counts_late_rows(spark, score_files, tmp_path):
    folder, _ = score_files
    source = streams.stream_table(spark, folder, MATCHER_SCORES_SCHEMA, files_per_batch=1)
    got = streams.hourly_stream_to(source, str(tmp_path / "out"))
    everything = spark.read.schema(MATCHER_SCORES_SCHEMA).parquet(folder)
    assert _sorted(got) == _sorted(matchers.hourly_match_quality(everything))
    assert got.agg({"scored": "sum"}).collect()[0][0] == 90


def test_score_stream_equals_batch_scoring(spark, tiny_tables, tmp_path):
    pairs = spark.read.schema(PAIRS_SCHEMA).parquet(f"{tiny_tables}/link_pairs.parquet")
    folder = str(tmp_path / "pairs")
    pairs.repartition(4).write.parquet(folder)
    weights = {"intercept": -15.0, "w_title": 9.0, "w_artist": 9.5, "w_album": 5.0, "threshold": 0.5}
    source = streams.stream_table(spark, folder, PAIRS_SCHEMA, files_per_batch=1)
    got = streams.score_stream_to(streams.scored_pairs_stream(source, weights), str(tmp_path / "out"))
    assert _sorted(got) == _sorted(model.score_pairs(pairs, weights))


def test_score_stream_resumes_without_loss_or_repeats(spark, tiny_tables, tmp_path):
    pairs = spark.read.schema(PAIRS_SCHEMA).parquet(f"{tiny_tables}/link_pairs.parquet")
    first, second = pairs.randomSplit([0.5, 0.5], seed=3)
    folder = str(tmp_path / "pairs")
    out_dir = str(tmp_path / "out")
    weights = {"intercept": -15.0, "w_title": 9.0, "w_artist": 9.5, "w_album": 5.0, "threshold": 0.5}
    first.write.parquet(folder)
    streams.score_stream_to(streams.scored_pairs_stream(streams.stream_table(spark, folder, PAIRS_SCHEMA), weights), out_dir)
    second.write.mode("append").parquet(folder)
    got = streams.score_stream_to(streams.scored_pairs_stream(streams.stream_table(spark, folder, PAIRS_SCHEMA), weights), out_dir)
    everything = spark.read.schema(PAIRS_SCHEMA).parquet(folder)
    assert _sorted(got) == _sorted(model.score_pairs(everything, weights))


def test_dedupe_stream_resumes_without_repeats(spark, tmp_path):
    batches = _scorings()
    folder = str(tmp_path / "scores")
    out_dir = str(tmp_path / "out")
    _write_batches(spark, folder, batches[:1], MATCHER_SCORES_SCHEMA)
    streams.dedupe_stream_to(streams.stream_table(spark, folder, MATCHER_SCORES_SCHEMA), out_dir)
    _write_batches(spark, folder, batches[1:], MATCHER_SCORES_SCHEMA)
    got = streams.dedupe_stream_to(streams.stream_table(spark, folder, MATCHER_SCORES_SCHEMA, files_per_batch=1), out_dir)
    assert got.count() == got.select("score_id").distinct().count() == 90


def test_streams_lose_nothing_when_files_arrive_newest_first(spark, tmp_path):
    """Made-up scorings over months, newest file first, one file per batch, with a restart."""
    folder = str(tmp_path / "scores")
    batches = _scorings()[::-1]
    jobs = {"unique": streams.dedupe_stream_to, "counts": streams.confusion_stream_to, "hours": streams.hourly_stream_to}
    for part in (batches[:1], batches[1:]):
        _write_batches(spark, folder, part, MATCHER_SCORES_SCHEMA)
        got = {}
        for name, run in jobs.items():
            source = streams.stream_table(spark, folder, MATCHER_SCORES_SCHEMA, files_per_batch=1)
            got[name] = _sorted(run(source, str(tmp_path / name)))
    everything = spark.read.schema(MATCHER_SCORES_SCHEMA).parquet(folder)
    assert got["unique"] == _sorted(everything.dropDuplicates(["score_id"]))
    expected = metrics.matcher_confusion_counts(everything).select("matcher", "dataset", "n", "tp", "tn", "fp", "fn")
    assert got["counts"] == _sorted(expected)
    assert got["hours"] == _sorted(matchers.hourly_match_quality(everything))
