"""Day, week and hour reports do not depend on the session time zone."""

from __future__ import annotations

import pytest

from pairlink import jobs


@pytest.mark.parametrize("name", ["late_arrival_summary", "weekly_score_drift", "delivery_report", "hourly_match_quality"])
def test_same_result_in_any_session_zone(spark, tiny_tables, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(tuple(r) for r in getattr(jobs, name)(spark, tiny_tables).collect())
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        other = sorted(tuple(r) for r in getattr(jobs, name)(spark, tiny_tables).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == other
