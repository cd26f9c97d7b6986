"""Removed passages against counting every window of every text."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pairlink.llm import repeated_text
from pairlink.llm.jobs import unrepeated_documents
from pairlink.llm.repeated_text import remove_repeats


def plain_removal(texts, length):
    """Spans and rest of each text, by counting all windows."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        gone = bytearray(len(t) + 1)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans, start = [], None
        for i, g in enumerate(gone):
            if g and start is None:
                start = i
            elif not g and start is not None:
                spans.append((start, i))
                start = None
        out.append((spans, bytes(c for c, g in zip(t, gone) if not g)))
    return out


def made_up_texts():
    draw = random.Random(8)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(draw.randrange(1, 8)))
    prose = lambda n: " ".join(word() for _ in range(n))
    line, passage = prose(9)[:39], prose(30)
    texts = [None, "", "short", "x" * 900, "xyz" * 200, "xyz" * 30, passage, passage[:60], passage * 3]
    texts += [prose(20) + line + prose(20) for _ in range(60)]
    texts += [prose(draw.randrange(30)) + passage[draw.randrange(20) : -draw.randrange(1, 20)] + prose(draw.randrange(30)) for _ in range(30)]
    return texts + texts[5:20]


@pytest.mark.parametrize("common", [repeated_text.COMMON, 3])
def test_every_window(spark, docs, monkeypatch, common):
    monkeypatch.setattr(repeated_text, "COMMON", common)
    texts = made_up_texts()
    ids = [k // 2 if k % 7 else None for k in range(len(texts))]
    table = docs([(i, t, str(k)) for k, (i, t) in enumerate(zip(ids, texts))]).withColumn("key", F.lit(1)).withColumn("kept_text", F.lit(2))
    found = remove_repeats(table, length=40)
    assert found.columns == ["doc_id", "text", "source", "key", "removed_spans", "kept_text"]
    got = {int(r.source): ([tuple(s) for s in r.removed_spans], bytes(r.kept_text)) for r in found.collect()}
    want = plain_removal(texts, 40)
    assert got == dict(enumerate(want))
    assert remove_repeats(table.limit(0)).count() == 0


def test_long_texts_and_small_shards(docs, monkeypatch):
    draw = random.Random(2)
    long = "".join(draw.choice("abcdefgh ") for _ in range(60000))
    texts = [long, long[20000:45000], long[59000:] + long[:700]]
    found = remove_repeats(docs([(k, t, None) for k, t in enumerate(texts)])).orderBy("doc_id").collect()
    assert [([tuple(s) for s in r.removed_spans], bytes(r.kept_text)) for r in found] == plain_removal(texts, 200)


def test_stored_documents(spark, small_tables, stored):
    rows = stored.select("doc_id", "text").collect()
    want = plain_removal([r.text for r in rows], 200)
    found = {r.doc_id: r for r in unrepeated_documents(spark, small_tables).collect()}
    assert {i: (r.n_removed, r.n_spans) for i, r in found.items()} == {
        r.doc_id: (len((r.text or "").encode()) - len(rest), len(spans)) for r, (spans, rest) in zip(rows, want)
    }
    assert any(r.n_spans for r in found.values())
