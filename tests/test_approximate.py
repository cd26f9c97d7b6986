"""Approximate jobs stay within their error bounds of the exact answers."""

from __future__ import annotations

import os

import duckdb
import pytest

from pairlink import jobs


def _con(tables_dir):
    con = duckdb.connect()
    for t in ("link_pairs", "matcher_scores"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_approx_roc_auc_within_bound(spark, tables):
    exact = {(r.matcher, r.dataset): r for r in jobs.roc_auc(spark, tables).collect()}
    approx = {(r.matcher, r.dataset): r for r in jobs.approx_roc_auc(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.links, a.non_links) == (e.links, e.non_links)
        if e.roc_auc is None:
            assert a.approx_auc is None
        else:
            assert abs(a.approx_auc - e.roc_auc) <= 0.005


def test_approx_quantiles_within_rank_bound(spark, tables):
    con = _con(tables)
    for r in jobs.approx_similarity_quantiles(spark, tables).collect():
        col = r.feature
        below, at_or_below, n = con.execute(
            f"SELECT count(*) FILTER (WHERE {col} < ?), count(*) FILTER (WHERE {col} <= ?), count(*) "
            f"FROM link_pairs WHERE dataset = ? AND {col} IS NOT NULL AND NOT isnan({col})",
            [r.value, r.value, r.dataset],
        ).fetchall()[0]
        assert below <= (r.q + 0.01) * n
        assert at_or_below >= (r.q - 0.01) * n


def test_approx_distinct_within_five_percent(spark, tables):
    con = _con(tables)
    exact = {
        row[0]: row[1:]
        for row in con.execute(
            "SELECT dataset, count(DISTINCT left_id), count(DISTINCT right_id), "
            "count(DISTINCT (left_id, right_id)) FROM link_pairs GROUP BY dataset"
        ).fetchall()
    }
    for r in jobs.approx_distinct_records(spark, tables).collect():
        for got, want in zip((r.left_records, r.right_records, r.pairs), exact[r.dataset], strict=True):
            assert abs(got - want) <= 0.05 * want
