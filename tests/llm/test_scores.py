"""Fingerprints, learnt scores and scans of licenses and secrets."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from pairlink.llm.fingerprints import add_fingerprints, compare_fingerprints, edit_distance
from pairlink.llm.label_model import fit_label_model
from pairlink.llm.licenses import TEMPLATES, scan_licenses
from pairlink.llm.quality import learn_quality, score_quality
from pairlink.llm.sampling import pick_ids, training_texts
from pairlink.llm.secret_scan import find_candidates, learn_secrets, scan_secrets
from pairlink.llm.toxicity import learn_toxicity, score_toxicity


def area(scores, labels):
    """Area under the ROC curve."""
    good, bad = [s for s, y in zip(scores, labels) if y], [s for s, y in zip(scores, labels) if not y]
    return np.mean([[(g > b) + 0.5 * (g == b) for b in bad] for g in good])


def test_edit_distance():
    rng = np.random.default_rng(0)
    for _ in range(100):
        a, b = (rng.integers(0, 4, rng.integers(0, 80)) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        assert edit_distance(a, b) == row[-1]


def test_fingerprints(spark):
    text = " ".join(f"word{k * k % 977}" for k in range(700))
    rows = [(1, text, text[:2000] + "changed" + text[2000:], 0.85, 1.0), (2, text, text, 1.0, 1.0), (3, text, text[::-1], 0.0, 0.1),
            (4, None, "", 1.0, 1.0), (5, "", text, 0.0, 0.0), (6, "short text", "short text", 1.0, 1.0)]
    table = spark.createDataFrame(rows, "id long, a string, b string, low double, high double")
    found = compare_fingerprints(add_fingerprints(table, {"a": "print_a", "b": "print_b"}), {"near": ("print_a", "print_b")})
    assert found.where("near BETWEEN low AND high").count() == len(rows)


def test_label_model_finds_accuracies():
    rng = np.random.default_rng(1)
    truth = rng.random(20000) < 0.3
    right = [0.9, 0.8, 0.7, 0.85]
    votes = np.stack([np.where(rng.random(20000) < 0.2, -1, np.where(rng.random(20000) < r, truth, ~truth)) for r in right], axis=1)
    kinds, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(kinds, counts)
    assert np.allclose(model.accuracies, right, atol=0.04) and abs(model.prior - 0.3) < 0.04


@pytest.fixture
def labels(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")


def test_toxicity_on_held_out_texts(spark, data_root, labels):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = learn_toxicity(docs.where(~held_out), labels.where(~held_out))
    rows = score_toxicity(docs.where(held_out), model).join(labels, "doc_id").collect()
    assert area([r.score for r in rows], [r.toxic for r in rows]) > 0.97
    assert sum(r.predicted for r in rows if not r.toxic) < 0.01 * len(rows)
    odd = spark.createDataFrame([(1, None, 5.0), (None, "", 5.0)], "doc_id long, text string, score double")
    assert {r.predicted for r in score_toxicity(odd, model).collect()} == {0}


def test_quality_without_labels(spark, data_root, labels):
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("doc_id", "text")
    rows = score_quality(docs, learn_quality(docs)).join(labels, "doc_id").collect()
    assert area([r.quality_score for r in rows], [r.quality for r in rows]) > 0.9


def test_learning_from_nothing(spark, docs):
    empty = docs([])
    few = docs([(1, None, "x"), (2, "one text", "x")])
    no_labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert score_toxicity(few, learn_toxicity(empty, no_labels)).count() == 2
    assert score_quality(few, learn_quality(empty)).count() == 2


def test_licenses(docs):
    changed = TEMPLATES["MIT"].replace("free of charge", "gratis").replace("publish,", "")
    rows = docs([(1, f"Été. {TEMPLATES['ISC'].upper()} End", "s"), (2, f"x {changed} y", "s"), (3, None, "s"), (4, "the license of the software", "s"),
                 (5, "Released under the MIT License. Text. released under the mit license", None)])
    found = sorted((r.doc_id, r.license, round(r.coverage, 1), r.span_start) for r in scan_licenses(rows).collect())
    assert found == [(1, "ISC", 1.0, 5), (2, "MIT", 1.0, 2), (5, "MIT notice", 1.0, 0), (5, "MIT notice", 1.0, 38)]


def test_notices_with_one_word_changed_or_left_out(docs):
    rows, want = [], set()
    for name in (n for n in TEMPLATES if n.endswith("notice")):
        words = re.findall(r"\w+", TEMPLATES[name])
        for k in range(len(words)):
            for put in (["other"], []):
                want.add((len(rows), name, round(1 - 1 / len(words), 6)))
                rows.append((len(rows), " ".join(["Text", "before.", *words[:k], *put, *words[k + 1 :], "and", "after"]), "s"))
    found = {(r.doc_id, r.license, round(r.coverage, 6)) for r in scan_licenses(docs(rows)).collect()}
    assert want <= found


def test_secrets(docs, spark):
    # Credentials made up for the test.
    code = lambda k: f"{k * 2654435761 % 2**64:016x}{k * 40503977 % 2**64:016x}"
    forms = [("token = \"{}\"", 1), ("password: {}", 1), ("commit {}", 0), ("sha1 {}", 0), ("see /path/to/{}", 0)]
    known = spark.createDataFrame([(forms[k % 5][0].format(code(k + 1)), forms[k % 5][1]) for k in range(300)], "text string, secret int")
    model = learn_secrets(known)
    rows = docs([(1, f"x token = \"{code(999)}\" y", "s"), (2, f"commit {code(998)}", "s"), (3, None, "s"), (4, "no candidates here", "s")])
    assert [(r.doc_id, r.candidate, r.span_start) for r in scan_secrets(rows, model).collect()] == [(1, code(999), 11)]
    assert find_candidates(rows).count() == 2


def test_short_marked_and_digitless_secrets_are_candidates(docs):
    # Credentials made up for the test.
    cases = [("password: hunter!x", "hunter!x"), ("pwd='ab!cd@ef#gh$ij%kl'", "ab!cd@ef#gh$ij%kl"), ("my password is Tr0ub4dor&3.", "Tr0ub4dor&3"),
             ("key QZKXWJVHTGABCDEF end", "QZKXWJVHTGABCDEF"), ("Authorization: Bearer abcdefghijklmnopqr", "abcdefghijklmnopqr")]
    found = {(r.doc_id, r.candidate) for r in find_candidates(docs([(k, t, "s") for k, (t, _) in enumerate(cases)])).collect()}
    assert found == {(k, value) for k, (_, value) in enumerate(cases)}


def test_training_texts_with_repeated_ids(spark):
    rows = spark.range(3000).selectExpr("if(id < 1000, -1, id) AS id", "concat('word', id % 5, ' x') AS text").unionAll(spark.sql("SELECT CAST(NULL AS LONG), 'no id'"))
    picked = pick_ids(rows, 200)
    ids = {r.id for r in picked.collect()}
    assert len(ids) == 200 and ids == {r.id for r in pick_ids(rows.repartition(5), 200).collect()}
    every = spark.createDataFrame([(-1, 1.0), (1500, 0.0)], "id long, label double")
    texts, marks = training_texts(rows, every, lambda block: block.column("label").to_numpy())
    assert len(texts) == 2 and sorted(marks) == [0, 1]
    assert pick_ids(rows.limit(0), 5).count() == 0
