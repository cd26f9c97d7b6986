"""Targets and copies of a mix of sources."""

from __future__ import annotations

import re
from collections import Counter

from pairlink.llm.mixing import mix_sources, plan_copies


def targets(sizes):
    """Share out 150 % of all words, moving what is over a limit until nothing is."""
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, (s or "").encode())))}
    found, left, free = {}, 1.5 * sum(sizes.values()), set(sizes)
    while over := [s for s in free if weight[s] * left / sum(weight[f] for f in free) > 2 * sizes[s]]:
        found |= {s: 2 * sizes[s] for s in over}
        left, free = left - sum(found[s] for s in over), free - set(over)
    return found | {s: weight[s] * left / sum(weight[f] for f in free) for s in free}


def test_mix(spark, docs, stored):
    for table in (stored.select("doc_id", "text", "source"), docs([(1, "a b", None), (None, None, "x"), (3, "", "y"), (4, "c d e", "x"), (4, "c d e", "x")])):
        rows = plan_copies(table).collect()
        sizes = Counter()
        for r in rows:
            assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
            sizes[r.source] += r["size"]
        want = targets(sizes)
        assert all(r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * (1 + r.target) for r in rows)
        assert all(r.copies <= 2 for r in rows)
        mixed = mix_sources(table)
        assert mixed.columns == table.columns and mixed.count() == sum(r.copies for r in rows)


def test_taken_words_come_near_targets(spark):
    table = spark.range(60000).selectExpr("id AS doc_id", "repeat('w ', int(1 + id % 9)) AS text", "if(id % 3 = 0, 'hot', concat('s', id % 7)) AS source")
    found = plan_copies(table).groupBy("source").agg({"target": "max", "*": "count"}).collect()
    taken = dict(plan_copies(table.repartition(9)).groupBy("source").agg({"copies": "sum"}).collect())
    words = dict(plan_copies(table).selectExpr("source", "copies * size AS w").groupBy("source").sum("w").collect())
    for r in found:
        assert abs(words[r.source] - r["max(target)"]) < 0.04 * r["max(target)"] and taken[r.source] > 0
    assert plan_copies(table.limit(0)).count() == 0


def test_clashing_columns_and_plan(spark, docs):
    table = docs([(1, "a b", "x"), (2, "c", "y")]).selectExpr("*", "7 AS target_rate", "8 AS draw", "9 AS name", "1 AS size")
    planned = plan_copies(table)
    assert sorted((r.doc_id, r.target_rate, r.draw, r.name, r["size"]) for r in planned.collect()) == [(1, 7, 8, 9, 2), (2, 7, 8, 9, 1)]
    # The documents themselves are not shuffled.
    assert "Exchange hashpartitioning" not in planned._jdf.queryExecution().executedPlan().toString()
