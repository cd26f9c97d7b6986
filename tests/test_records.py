"""Links between record texts, recordings and one-to-one links, against plain versions of each."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pairlink import jobs
from pairlink.operators import recordings
from pairlink.sources.tables import read_matcher_scores, read_source_records


def edits(a: str, b: str) -> int:
    """Fewest insertions, deletions and substitutions."""
    row = [*range(len(b) + 1)]
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(text: str | None) -> str | None:
    return " ".join(w for w in (text or "").lower().split(" ") if w) or None


def alike(a: str | None, b: str | None) -> float | None:
    return None if a is None or b is None else 1 - edits(a, b) / max(len(a), len(b))


def groups_of(links) -> dict:
    """The smallest node that each node reaches."""
    near = defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for start in sorted(near):
        todo = [start]
        while todo:
            node = todo.pop()
            if node not in found:
                found[node] = start
                todo += near[node]
    return found


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def records(request, spark, data_root):
    """The first stored records with their texts as they are compared."""
    folder = f"{data_root}/{request.param}"
    stored = read_source_records(spark, folder).orderBy("record_id").limit(350)
    return stored, [(r.record_id, r.source, plain(r.title), plain(r.artist), plain(r.album)) for r in stored.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_catalogue_merges_linked_records(spark, data_root, tmp_path, folder):
    tables = f"{data_root}/{folder}"
    found = {r.recording_id: r for r in jobs.merged_catalogue(spark, tables, str(tmp_path)).collect()}
    links = [(r.left_id, r.right_id) for r in jobs.link_records(spark, tables, str(tmp_path / "again")).filter("is_link").collect()]
    group = groups_of(links)
    members = defaultdict(list)
    for r in read_source_records(spark, tables).collect():
        members[group.get(r.record_id, r.record_id)].append(r)
    assert found.keys() == members.keys() and len(links) > 10
    for key, rows in members.items():
        assert (found[key].n_records, found[key].n_sources) == (len(rows), len({r.source for r in rows}))
        for field in ("title", "artist", "album"):
            texts = Counter(t for r in rows if (t := plain(r[field])))
            assert found[key][field] == min(texts, key=lambda t: (-texts[t], t), default=None)
    stored = {r.record_id: r.recording_id for r in spark.read.parquet(f"{tmp_path}/members").collect()}
    assert stored == {r.record_id: key for key, rows in members.items() for r in rows}


def pairs_table(spark, rows):
    return spark.createDataFrame(rows, "dataset string, row_order long, left_id long, right_id long, verified boolean")


def test_long_chains_and_crowded_records_are_one_recording(spark):
    chain = [("1_2", 2 * k + s, k + s, k, True) for k in range(1500) for s in (0, 1)]
    crowd = [("1_3", 9000 + k, 5000, k, True) for k in range(3000)]
    found = recordings.resolve_recordings(pairs_table(spark, chain + crowd)).groupBy("recording_id", "n_records").count().collect()
    assert {tuple(r) for r in found} == {(0, 3001, 3001), (5000, 3001, 3001)}


def test_the_last_verdict_counts(spark):
    rows = [("1_2", 1, 1, 1, True), ("1_2", 2, 1, 1, False), ("1_2", 3, 1, 1, None), ("1_2", 4, 2, 1, False), ("1_2", 5, 2, 1, True), ("1_3", 1, 1, 2, True)]
    found = {tuple(r) for r in recordings.resolve_recordings(pairs_table(spark, rows)).collect()}
    assert found == {("1", 2, 2, 2), ("1_2", 1, 2, 2), ("1", 1, 1, 2), ("1_3", 2, 1, 2)}


def greedy(rows) -> set:
    """Final links by going through all of them in order."""
    used, final = set(), set()
    for r in sorted(rows, key=lambda r: (-r.score, r.score_id)):
        keys = {(r.matcher, r.dataset, 0, r.left_id), (r.matcher, r.dataset, 1, r.right_id)}
        if not keys & used:
            used |= keys
            final.add(r.score_id)
    return final


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_to_one_links_equal_a_sequential_pass(spark, data_root, folder):
    scores = read_matcher_scores(spark, f"{data_root}/{folder}")
    rows = {r.score_id: r for r in scores.filter("decision AND score IS NOT NULL AND NOT isnan(score)").collect()}
    found = recordings.one_to_one_links(scores).collect()
    assert {r.score_id for r in found} == greedy(rows.values()) and len(found) == len({r.score_id for r in found})


def test_a_long_chain_of_falling_scores_is_settled(spark):
    # Each link shares a record with the one before, so that every second one is final.
    rows = spark.range(6000).select(
        F.col("id").alias("score_id"), F.lit("m").alias("matcher"), F.lit("1_2").alias("dataset"),
        F.floor((F.col("id") + 1) / 2).alias("left_id"), F.floor(F.col("id") / 2).alias("right_id"),
        (1 - F.col("id") / 10000).alias("score"), F.lit(True).alias("decision"),
    )
    found = recordings.one_to_one_links(rows)
    assert {r.score_id for r in found.collect()} == {*range(0, 6000, 2)}
