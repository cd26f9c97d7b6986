"""Properties that must hold for any input, checked on small generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pairlink.operators import curves, metrics, prepare
from pairlink.sources.tables import PAIRS_SCHEMA

ROW = st.tuples(
    st.sampled_from(["a", "b"]),
    st.one_of(st.sampled_from([0.0, 0.5, 1.0]), st.floats(0, 1, allow_nan=False)),
    st.sampled_from([0.0, 1.0]),
    st.sampled_from([0.0, 1.0]),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(ROW, min_size=1, max_size=60))
def test_curve_and_count_laws(spark, rows):
    df = spark.createDataFrame(rows, "g string, score double, label double, prediction double")
    points, totals = curves.cumulative_counts(df, ["g"], buckets=64)
    got = {(r.g, r.threshold): (r.cum_pos, r.cum_neg) for r in points.collect()}
    for (g, t), (cp, cn) in got.items():
        mine = [r for r in rows if r[0] == g and r[1] >= t]
        assert (cp, cn) == (sum(r[2] == 1.0 for r in mine), sum(r[2] == 0.0 for r in mine))
    assert len(got) == len({(r[0], r[1]) for r in rows})
    roc = sorted((r.g, r.point, r.fpr, r.tpr) for r in curves.roc_curve(df, ["g"], buckets=64).collect())
    for g in {r[0] for r in rows}:
        mine = [r for r in roc if r[0] == g]
        assert all(a[2] <= b[2] and a[3] <= b[3] for a, b in zip(mine, mine[1:]))
        assert mine[0][2:] == (0.0, 0.0) and mine[-1][2:] == (1.0, 1.0)
    counts = metrics.confusion_counts(df, ["g"]).collect()
    assert all(c.tp + c.tn + c.fp + c.fn == c.n for c in counts)
    assert sum(c.n for c in counts) == len(rows)


def test_null_id_with_complete_row_is_kept(spark):
    # Made-up pair with a missing record id but a verdict and all similarities.
    rows = [("1_2", 1, None, 5, True, 0.5, 0.5, 0.5), ("1_2", 2, 3, 4, None, 0.5, 0.5, 0.5)]
    kept = prepare.drop_incomplete(spark.createDataFrame(rows, PAIRS_SCHEMA)).collect()
    assert [(r.row_order, r.left_id) for r in kept] == [(1, None)]
