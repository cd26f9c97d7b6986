"""Parsing delivered pair files, quarantining bad lines and loading each file exactly once."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pairlink.sources import pair_files
from pairlink.sources.tables import PAIR_LINES_SCHEMA

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
T1 = dt.datetime(2026, 3, 9, 12, 0, 0)


def _rows(df):
    """Sorted result rows with NaN spelled out, so equal results compare equal."""
    return sorted(tuple("NaN" if isinstance(x, float) and x != x else x for x in r) for r in df.collect())


def _lines(spark, deliveries):
    rows = []
    for name, received, lines in deliveries:
        rows += [(name, i + 1, text, received) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, PAIR_LINES_SCHEMA).repartition(3)


# Made-up delivered files. File a: byte-order mark, carriage returns, a note column,
# odd verdict spellings, a decimal comma, NaN, spaces, an empty line, a junk line and
# lines with a field too few / too many. File b: album before artist, delivered twice.
FILE_A = [
    "﻿left_id;right_id;verified;title-title;artist-artist;album-album;note\r",
    "1;101;true;1.0;0.9;0.8;live\r",
    "2;102;FALSE;0,4; 0.3 ;0.2;\r",
    "3;103;1;NaN;1;1e-1;x\r",
    "\r",
    "   ",
    "# junk line\r",
    "4;104;maybe;0.5;0.5\r",
    "5;105;0;0.5;0.5;0.5;a;b\r",
    "x6;106;true;0.5;0.5;0.5;n\r",
    "7;107;True;;0.25;0.75;n\r",
    "7;107;True;;0.25;0.75;n\r",
]
FILE_B = [
    "left_id;right_id;verified;title-title;album-album;artist-artist",
    "8;108;true;0.9;0.1;0.2",
    "9; 109 ;false;1;0;0.5",
]


@pytest.fixture(scope="module")
def lines(spark):
    return _lines(
        spark,
        [
            ("pairs_1_3_p000_0001_2026-02-20.csv", T0, FILE_A),
            ("pairs_1_2_p000_0002_2026-03-01.csv", T0, FILE_B),
            ("pairs_1_2_p000_0002_2026-03-01.csv", T1, FILE_B),
        ],
    )


def test_read_pairs_by_header_name(lines):
    rows = pair_files.read_pairs(lines).collect()
    by_key = {(r.file_name[:9], r.received_at, r.row_order): r for r in rows}

    def a(n):
        return by_key[("pairs_1_3", T0, n)]

    assert a(2).left_id == 1 and a(2).verified is True and a(2).album_sim == 0.8 and a(2).dataset == "1_3"
    assert a(3).verified is False and a(3).title_sim is None and a(3).artist_sim == 0.3
    assert a(4).verified is True and a(4).title_sim != a(4).title_sim and a(4).album_sim == 0.1
    assert (a(8).verified, a(8).album_sim) == (None, None)  # missing trailing field
    assert a(7).left_id is None  # a junk line is still a row
    assert a(10).left_id is None and a(10).right_id == 106
    assert a(11).title_sim is None and a(11).album_sim == 0.75
    b = by_key[("pairs_1_2", T0, 2)]
    assert (b.title_sim, b.artist_sim, b.album_sim) == (0.9, 0.2, 0.1)  # matched by name
    assert by_key[("pairs_1_2", T0, 3)].right_id == 109
    # Blank lines are skipped; repeated lines and the second delivery stay.
    assert len(rows) == 9 + 2 + 2


def test_quarantine_reasons(lines):
    got = {(r.line_no, r.reason) for r in pair_files.quarantined_lines(lines).collect()}
    assert got == {(7, "field_count"), (8, "field_count"), (9, "field_count"), (10, "bad_id")}


def test_ingest_once_and_restart(spark, lines, tmp_path):
    root = str(tmp_path / "pairs")
    assert pair_files.ingest_pair_files(lines, root) is not None
    first = _rows(pair_files.read_ingested(spark, root))
    # Loaded plus quarantined lines are the non-empty data lines of first deliveries.
    quarantined = pair_files.read_ingested(spark, root, "quarantine").count()
    assert len(first) + quarantined == 9 + 2
    assert sum(1 for r in first if r[3] == 7) == 2  # a line written twice loads twice
    # A rerun finds nothing new.
    assert pair_files.ingest_pair_files(lines, root) is None
    assert _rows(pair_files.read_ingested(spark, root)) == first


def test_stop_before_commit_leaves_no_trace(spark, lines, tmp_path):
    root = str(tmp_path / "pairs")
    paths = pair_files.IngestPaths(root)
    pending, batch = pair_files.pending_batch(lines, paths)
    pair_files.write_batch(pending, batch, paths)  # the run stops here, before its commit
    assert pair_files.read_ingested(spark, root).count() == 0
    pair_files.ingest_pair_files(lines, root)
    clean_root = str(tmp_path / "clean")
    pair_files.ingest_pair_files(lines, clean_root)
    assert _rows(pair_files.read_ingested(spark, root)) == _rows(pair_files.read_ingested(spark, clean_root))


def test_new_file_after_a_stop_loads_once(spark, lines, tmp_path):
    root = str(tmp_path / "pairs")
    paths = pair_files.IngestPaths(root)
    pending, batch = pair_files.pending_batch(lines, paths)
    pair_files.write_batch(pending, batch, paths)  # stopped before commit
    later = lines.unionByName(
        _lines(spark, [("pairs_1_4_p000_0003_2026-03-05.csv", T1, ["left_id;right_id;verified;title-title;artist-artist;album-album", "10;110;true;1;1;1"])])
    )
    pair_files.ingest_pair_files(later, root)
    loaded = pair_files.read_ingested(spark, root)
    assert loaded.count() == 7 + 1
    assert loaded.filter(F.col("dataset") == "1_4").count() == 1


def test_delivery_report(lines):
    rep = {r.file_name[:9]: r for r in pair_files.delivery_report(lines).collect()}
    b = rep["pairs_1_2"]
    assert (b.deliveries, b.data_lines, b.loaded_lines, b.rejected_lines) == (2, 2, 2, 0)
    assert b.batch_day == dt.date(2026, 3, 1) and b.late is False
    a = rep["pairs_1_3"]
    assert (a.data_lines, a.loaded_lines, a.rejected_lines) == (9, 5, 4)
    assert a.late is True  # arrived 2026-03-01, batch day 2026-02-20


def test_csv_files_on_disk_read_by_header_name(spark, tmp_path):
    # Made-up delivered files written to disk: columns in two orders, a byte-order
    # mark, Windows line ends, a decimal comma, NaN and a missing verdict.
    folder = tmp_path / "delivered"
    folder.mkdir()
    (folder / "pairs_1_2_a_2026-01-05.csv").write_bytes(
        "﻿left_id;right_id;verified;title-title;artist-artist;album-album\r\n"
        "1;101;true;1.0;0.9;0.8\r\n2;102;false;0.2;0.1;0.0\r\n3;103;TRUE;0.7;1;0.6\r\n"
        "4;104;true;0.9;0.8;\r\n5;105;;0.5;0.5;0.5\r\n6;106;false;NaN;0.3;0.2\r\n"
        "7;107;false;0,4;0.3;0.2\r\n8;108;false;0.6;0.2;0.1\r\n8;108;false;0.6;0.2;0.1\r\n".encode()
    )
    (folder / "pairs_1_3_b_2026-01-06.csv").write_text(
        "left_id;right_id;verified;title-title;album-album;artist-artist\n9;109;true;0.9;0.1;0.2\n"
    )
    rows = pair_files.read_pair_csv(spark, str(folder)).collect()
    assert len(rows) == 10
    by_line = {(r.dataset, r.row_order): r for r in rows}
    assert by_line[("1_2", 2)].left_id == 1 and by_line[("1_2", 10)].left_id == 8
    assert by_line[("1_3", 2)].artist_sim == 0.2 and by_line[("1_3", 2)].album_sim == 0.1
    from pairlink.operators.prepare import drop_incomplete

    kept = sorted(r.left_id for r in drop_incomplete(pair_files.read_pair_csv(spark, str(folder))).collect())
    assert kept == [1, 2, 3, 8, 8, 9]


def test_line_numbers_survive_many_splits(spark, tmp_path):
    # Made-up file large enough to be read in several splits.
    path = tmp_path / "pairs_1_4_big_2026-02-01.csv"
    body = "".join(f"{i};{i + 1000};{'true' if i % 3 == 0 else 'false'};0.5;0.5;0.5\n" for i in range(1, 20001))
    path.write_text("left_id;right_id;verified;title-title;artist-artist;album-album\n" + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        lines = pair_files.read_delivered_files(spark, str(path))
        parts = spark.read.text(str(path)).rdd.getNumPartitions()
        got = [(r.line_no, r.line) for r in lines.orderBy("line_no").collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert parts > 1
    assert [n for n, _ in got] == list(range(1, 20002))
    assert all(line.startswith(f"{n - 1};") for n, line in got[1:])


def test_lines_without_a_header_are_quarantined(spark):
    """Made-up delivery whose first line is missing: nothing is loaded and nothing lost."""
    import datetime as dt

    from pairlink.sources import pair_files

    at = dt.datetime(2026, 3, 1)
    lines = spark.createDataFrame(
        [("pairs_1_2_a.csv", 2, "1;2;true;0.5;0.5;0.5", at), ("pairs_1_2_a.csv", 3, "3;4;true;0.5;0.5;0.5", at)],
        "file_name string, line_no long, line string, received_at timestamp",
    )
    reasons = [r.reason for r in pair_files.classify_lines(lines).collect()]
    assert reasons == ["field_count", "field_count"]
    rows = pair_files.read_pairs(lines).collect()
    assert sorted((r.row_order, r.dataset, r.left_id, r.title_sim) for r in rows) == [(2, "1_2", None, None), (3, "1_2", None, None)]
