"""Exact and near copies against plain comparisons of all texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pytest

from pairlink.operators.components import connected_components
from pairlink.llm import shingle_join
from pairlink.llm.exact_copies import drop_copies, mark_copies
from pairlink.llm.shingle_join import keep_first_of_similar, link_similar

ODD = [(5, "a  b\tc", "x"), (2, " a b c", "x"), (9, "a b c", None), (3, "a b\n\rc", "x"), (None, "a b c", "x"), (7, None, "x"),
       (8, "", "x"), (8, "", "x"), (1, "é b c", "x"), (4, "a b c", "x"), (6, "long " * 20000, None), (None, "alone", None)]


def test_equal_texts(spark, docs, stored):
    for table in (docs(ODD), stored.select("doc_id", "text", "source")):
        rows = table.collect()
        groups = defaultdict(list)
        for r in rows:
            groups[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
        want = sorted((repr(i), repr(min((x for x in ids if x is not None), default=None)), len(ids), hashlib.sha256(t.encode()).hexdigest())
                      for t, ids in groups.items() for i in ids)
        marked = mark_copies(table).collect()
        assert sorted((repr(r.doc_id), repr(r.keep_id), r.group_size, r.text_sha256) for r in marked) == want
        assert sum(r.kept for r in marked) == len(groups)
        assert all(r.keep_id == r.doc_id for r in marked if r.kept)


def test_copies_over_many_partitions(spark):
    table = spark.range(4000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'same text', concat('text ', id)) AS text")
    marked = mark_copies(table.repartition(7)).where("group_size > 1").collect()
    assert {(r.keep_id, r.group_size) for r in marked} == {(0, 1334)}
    assert [r.doc_id for r in marked if r.kept] == [0]


def test_columns_and_empty_tables(spark, docs):
    table = docs(ODD).selectExpr("*", "1 AS run", "2 AS kept", "3 AS digest", "4 AS n_shingles", "5 AS key")
    assert drop_copies(table).columns == table.columns == keep_first_of_similar(table).columns
    assert drop_copies(table).select("run", "kept").distinct().collect() == [(1, 2)]
    empty = table.limit(0)
    assert drop_copies(empty).count() == 0 == keep_first_of_similar(empty).count()


def similar_by_pairs(rows):
    """Component and set size of each text, comparing all pairs."""
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    ids = sorted(i for i in sets if sets[i])
    for a in ids:
        for b in ids:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def test_similar_texts(docs):
    base = [f"w{k}" for k in range(300)]
    rows = [(1000, None), (1001, " \t"), (1002, "Short one"), (1003, "short  ONE"), (1004, "ÉTÉ x"), (1005, "été x")]
    for n in (5, 8, 9, 12, 30, 100, 300):
        for k in range(12):
            text = base[:n]
            for at in range(k % 5):
                text = text[: (at + 1) * n // 6] + [f"new{k}"] + text[(at + 1) * n // 6 + 1 :]
            rows.append((n * 20 + k, " ".join(text + base[n : n + k // 5])))
    found = link_similar(docs([(i, t, None) for i, t in rows])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == similar_by_pairs(rows)


def test_many_short_texts_around_one(docs):
    rows = []
    for n in (8, 9, 12, 13, 15, 17):
        base = [f"n{n}w{k}" for k in range(n)]
        rows += [(n * 1000 + k, " ".join([*base, f"new{k}"])) for k in range(100)]
        rows.append((n * 1000 + 999, " ".join(base)))
    found = link_similar(docs([(i, t, None) for i, t in rows])).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == similar_by_pairs(rows)
    assert {r.component_id for r in found} == {n * 1000 for n in (8, 9, 12, 13, 15, 17)}


def test_threshold_is_checked(docs):
    with pytest.raises(ValueError):
        link_similar(docs([]), percent=50)


def test_components_of_chains(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, 90), (95, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(found) == [(k, 1) for k in range(1, 41)] + [(90, 90), (95, 90), (100, 90)]


def test_texts_that_share_long_passages_are_not_paired(spark):
    # Made-up shingle sets just too large to be sketched whole: 40 with 65 % in common, and one similar pair.
    draw = np.random.default_rng(3)
    fresh = lambda n: draw.integers(-(2**63), 2**63 - 1, n)
    passage, near = fresh(355), fresh(450)
    sets = [np.concatenate([passage, fresh(95)]) for _ in range(40)] + [near, np.concatenate([near[:405], fresh(45)])]
    common = spark.createDataFrame([(k, k, s.tolist()) for k, s in enumerate(sets)], "id long, group long, shingles array<long>")
    found = shingle_join.common_key_pairs(common, 80).distinct().collect()
    assert (40, 41) in {tuple(r) for r in found} and len(found) < 40
