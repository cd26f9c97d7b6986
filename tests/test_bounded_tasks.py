"""Steps that group a whole table keep the share of each task bounded as the table grows."""

import pytest
from pyspark.sql import functions as F

from pairlink.operators import curves, prepare, profile, recordings
from pairlink.plans import delivered, reports
from pairlink.sources import storage
from pairlink.sources.tables import LINK_MODELS_SCHEMA, PAIRS_SCHEMA


@pytest.fixture
def pairs(spark):
    rows = [("1_2", n, n % 300, n % 300, n % 2 == 0, n / 1000, 0.5, 0.5) for n in range(900)]
    return spark.createDataFrame(rows, PAIRS_SCHEMA)


@pytest.fixture
def dealt(monkeypatch):
    """Partitions and rows of the largest one, of every table that is dealt out by key."""
    found = []

    def spy(df, *keys):
        out = storage.together(df, *keys)
        sizes = out.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0]
        found.append((out.rdd.getNumPartitions(), sizes))
        return out

    monkeypatch.setattr(storage, "ROWS_PER_TASK", 30)
    for module in (prepare, profile, recordings, reports):
        monkeypatch.setattr(module, "together", spy, raising=False)
    return found


def test_rows_of_a_key_stay_together(spark, monkeypatch):
    monkeypatch.setattr(storage, "ROWS_PER_TASK", 10)
    df = storage.together(spark.range(200).withColumn("k", F.col("id") % 50), "k")
    assert df.rdd.getNumPartitions() == 20
    assert df.select("k", F.spark_partition_id().alias("p")).distinct().count() == 50


def test_conflicting_verdicts(pairs, dealt):
    found = prepare.conflicting_verdicts(pairs.withColumn("verified", F.col("row_order") < 300))
    assert found.count() == 300
    assert dealt[0][0] == 30 and dealt[0][1] < 120


def test_pair_quality_report(pairs, dealt):
    row = profile.pair_quality_report(pairs.union(pairs.limit(7))).first()
    assert (row.n_rows, row.repeated_rows, row.relisted_pairs, row.complete_rows) == (907, 7, 300, 907)
    assert dealt[0][0] == 31 and dealt[0][1] < 120


def test_resolve_recordings(spark, dealt):
    rows = [("1_2", 1, 1, 7, True, None, None, None), ("1_2", 2, 1, 7, False, None, None, None), ("1_2", 3, 2, 8, False, None, None, None), ("1_2", 4, 2, 8, True, None, None, None)]
    found = recordings.resolve_recordings(spark.createDataFrame(rows, PAIRS_SCHEMA))
    assert sorted(map(tuple, found.collect())) == [("1", 2, 2, 2), ("1_2", 8, 2, 2)]
    assert len(dealt) == 1


def test_delivered_lines_are_parsed_once(spark, monkeypatch, tmp_path):
    text = ["left_id;right_id;verified;title-title;artist-artist;album-album", "1;2;true;0.9;0.9;0.9", "1;3;false;0.1;0.2;0.1"]
    rows = [("pairs_1_2_a.csv", n, line) for n, line in enumerate(text, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string").withColumn("received_at", F.timestamp_seconds(F.lit(0)))

    def job(rows, *_, **__):
        plan = rows._jdf.queryExecution().optimizedPlan().toString()
        raise StopIteration("split(" in plan)

    monkeypatch.setattr(delivered, "first_n_job", job)
    with pytest.raises(StopIteration) as found:
        delivered.evaluate_pair_files(lines, str(tmp_path))
    assert found.value.value is False


def test_stored_models_score_equal_rows_once(spark, pairs, dealt):
    models = spark.createDataFrame([(1, "m", "1_2", 10, "first_n", -1.0, 2.0, 0.0, 0.0, 0.5, None)], LINK_MODELS_SCHEMA)
    twice = pairs.union(pairs)
    row = reports.saved_model_evaluation(twice, models).first()
    assert (row.n, row.tp, row.fp, row.fn, row.tn) == (1800, 398, 400, 502, 500)
    assert dealt[0][0] == 60
    assert reports.threshold_for_precision(twice, models, 0.4).count() == 1


def test_counted_rows_weigh_as_many(spark):
    one = spark.createDataFrame([(0.9, 1.0, 3), (0.5, 0.0, 2), (0.5, 1.0, 1)], "score double, label double, times_seen long")
    points, _ = curves.cumulative_counts(one, copies="times_seen")
    assert [tuple(r) for r in points.select("threshold", "cum_pos", "cum_neg").orderBy(F.desc("threshold")).collect()] == [(0.9, 3, 0), (0.5, 4, 2)]


def test_the_lowest_precise_threshold_needs_few_scores_sorted(spark, monkeypatch):
    rows = [(g, (n * 7919 % 2000) / 2000, float(n * 7919 % 2000 > cut + n % 900)) for g, cut in (("a", 600), ("b", 1100), (None, 3000)) for n in range(2000)]
    expected = {}
    for group in ("a", "b", None):
        links = others = 0
        best = (None, None, None)
        every = sum(y for g, _, y in rows if g == group)
        for _, s, y in sorted((r for r in rows if r[0] == group), key=lambda r: -r[1]):
            if links + others and links / (links + others) >= 0.9:
                best = (s, links / (links + others), links / every)
            links, others = links + y, others + 1 - y
        expected[group] = best
    sorted_rows, join = [], curves._null_safe_join
    monkeypatch.setattr(curves, "_null_safe_join", lambda *a, **k: sorted_rows.append(join(*a, **k)) or sorted_rows[-1])
    df = spark.createDataFrame(rows, "g string, score double, label double")
    found = {r.g: (r.threshold, r.precision, r.recall) for r in curves.lowest_threshold(df, ["g"], 0.9).collect()}
    assert found == expected and expected["a"][0] and expected["b"][0] and expected[None][0] is None
    assert sorted_rows[0].count() < 600
