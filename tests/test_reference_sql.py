"""Every job that has reference SQL returns what the SQL states, on two table sets.

``sf0.001`` is a clean small set; ``odd`` carries nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pytest

from pairlink import jobs
from pairlink.reference_sql import reference_sql
from tests.conftest import rows_match

TABLES = ("link_pairs", "pair_lines", "matcher_scores", "link_models", "experiment_runs", "source_records")
SQL = reference_sql()


def _duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    return cols, res.fetchall()


def _plain(v):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return float("nan")
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    tables_dir = os.path.join(data_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    result = getattr(jobs, name)(spark, tables_dir)
    got = [tuple(_plain(x) for x in r) for r in result.collect()]
    cols, expected = _duck(tables_dir, SQL[name])
    assert result.columns == cols
    ok, why = rows_match(got, [tuple(_plain(x) for x in r) for r in expected], rel=1e-9)
    assert ok, why
