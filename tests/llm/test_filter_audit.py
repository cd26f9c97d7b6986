"""The audit of filters against applying them one after another."""

from __future__ import annotations

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from pairlink.llm.filter_audit import audit_filters, check_documents
from pairlink.llm.jobs import filter_interactions


def failures(rows):
    """(part, failed filters) of each (id, text, source)."""
    first = {}
    for i, text, _ in rows:
        place = (i is None, i or 0)
        first[text or ""] = min(first.get(text or "", place), place)
    out = []
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len({*words}) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": (i is None, i or 0) > first[text],
        }
        out.append((source or "", {k for k, v in fails.items() if v}))
    return out


def one_by_one(rows, lost):
    """Every figure, by applying the filters in turn to each part's documents."""
    out, by_filter = {}, {}
    for part in {r[0] for r in rows}:
        mine = [(fails, good) for (p, fails), good in zip(rows, lost) if p == part]
        for order in permutations("ABCDE"):
            left = mine
            for step, name in enumerate(order, 1):
                gone = [r for r in left if name in r[0]]
                left = [r for r in left if name not in r[0]]
                fail = sum(name in r[0] for r in mine)
                out[part, "".join(order), step] = [len(left), len(gone), fail - len(gone), sum(r[0] == {name} for r in mine), sum(r[1] for r in gone)]
                by_filter[part, name] = by_filter.get((part, name), 0) + len(gone)
    return {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_all_orders(docs, stored):
    odd = [(1, None, None), (2, "", "x"), (3, "", None), (None, "", ""), (3, "Ab $ " * 60, "x"), (3, "Ab $ " * 60, "x"), (None, "only here", "x"),
           (9, " ".join(f"w{k}é" for k in range(70)), "x"), (10, " ".join(f"W{k}" for k in range(70)), "x"), (11, "w " * 30000, "é")]
    for table in (docs(odd), stored.select("doc_id", "text", "source")):
        rows = [tuple(r) for r in table.collect()]
        good = [bool(r[0] and r[0] % 3 == 0) for r in rows]
        checked = check_documents(table)
        found = audit_filters(checked, [*"ABCDE"], weights={"good_lost": F.col("id") % 3 == 0}).collect()
        assert {tuple(r[:3]): tuple(r[3:]) for r in found} == one_by_one(failures(rows), good)
        assert len(found) == 600 * len({r[2] or "" for r in rows})


def test_labels_of_stored_documents(spark, small_tables):
    found = filter_interactions(spark, small_tables)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    labels = {r.doc_id: r for r in spark.read.parquet(f"{small_tables}/labels.parquet").collect()}
    rows = [tuple(r) for r in spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "text", "source").collect()]
    failed = failures(rows)
    for column, at in (("good_lost", "quality"), ("toxic_lost", "toxic")):
        want = one_by_one(failed, [r[0] in labels and labels[r[0]][at] == 1 for r in rows])
        assert {(r.part, r.filter_order, r.step): r[column] for r in found.collect()} == {k: v[4] for k, v in want.items()}


def test_limits(spark, docs):
    assert audit_filters(check_documents(docs([])), [*"ABCDE"]).count() == 0
    with pytest.raises(ValueError):
        audit_filters(docs([]), [])
