"""Token counts and piece ids against the tokenizers' own libraries."""

from __future__ import annotations

import itertools
import os

import numpy as np
import pyarrow as pa
import pytest

from pairlink.llm import piece_coding
from pairlink.llm.piece_coding import SPACE, KnownUnits, Pieces, Units, decode_pieces, encode_pieces, gap_table, known_units, piece_encoder, skipped
from pairlink.llm.token_counts import count_tokens

ODD = ["", None, "  ", " a  b\n\n c\t\td ", "é́ ﬁ 😀 漢字", "<|endoftext|> x  <|endoftext|>", "it's  we'll ' s", "\x00 x\r\n;\r", "x" * 5000, "a</s> <0x0A>"]


@pytest.fixture
def texts(docs, stored):
    return docs([(k, t, "s") for k, t in enumerate(ODD)]).union(stored.selectExpr("doc_id + 100", "text", "source").limit(200))


def test_counts_equal_the_library(texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for r in count_tokens(texts, path).collect():
        n = len(library.encode(r.text or "", add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len((r.text or "").encode()), n, n > 1024)
    assert count_tokens(texts.limit(0), path).count() == 0


def test_pieces(texts):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    plain = {r.doc_id: r for r in encode_pieces(texts, path, dropout=0.0).collect()}
    assert all(r.piece_ids == library.encode(r.text or "") for r in plain.values())
    coded = encode_pieces(texts.union(texts.selectExpr("-1L", "'▁ a▁b'", "null")), path, dropout=0.2)
    varied = {r.doc_id: r for r in decode_pieces(coded, path).collect()}
    assert all(r.decoded_equal and r.decoded_text == (r.text or "") for r in varied.values())
    assert sum(varied[k].piece_ids != plain[k].piece_ids for k in plain) > 150
    again = {r.doc_id: r.piece_ids for r in encode_pieces(texts.repartition(5), path, dropout=0.2).collect()}
    assert all(varied[k].piece_ids == again[k] for k in again)
    other = {r.doc_id: r.piece_ids for r in encode_pieces(texts, path, dropout=0.2, seed=3).collect()}
    assert sum(other[k] != again[k] for k in again) > 150


def plain_merges(pieces, word, skips):
    """Merge a word by taking the best pair again and again; a skipped pair is left until a side of it changes."""
    parts, barred, turn = [*word.replace(" ", SPACE)], set(), 0
    while found := [(pieces.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in pieces.ranks and i not in barred]:
        i = min(found)[1]
        if turn in skips:
            barred.add(i)
        else:
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            barred = {b - (b > i) for b in barred if b not in (i - 1, i, i + 1)}
        turn += 1
    return [i for p in parts for i in ([pieces.ids[p]] if p in pieces.ids else [pieces.byte_ids[b] for b in p.encode()])]


def test_skipped_merges(stored):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = Pieces(file.read())
    texts = [r.text for r in stored.where("text IS NOT NULL").limit(30).collect()] + ["a  b   c", "漢字 x", "z" * 100]
    words = Units.of(" " + " ".join(texts))
    n = len(words.starts)
    gaps = gap_table(0.3)
    states = np.random.default_rng(1).integers(0, 1 << 63, n).astype(np.uint64)
    firsts = gaps[states >> np.uint64(48)]
    found = pieces.merge_many(words, firsts.copy(), states.copy(), gaps)
    for k in range(n):
        skips = set(itertools.takewhile(lambda s: s < 400, skipped(int(firsts[k]), int(states[k]), gaps)))
        assert found.ids[found.starts[k] :][: found.counts[k]].tolist() == plain_merges(pieces, words.text(k), skips)


def test_a_word_varies_within_and_between_texts(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        known = KnownUnits(Pieces(file.read()), 0.1)
    found = known.encode([" ".join(["information"] * 2000)] * 2, [1, 2])
    assert found[0].tobytes() != found[1].tobytes()
    rows = encode_pieces(docs([(k, " ".join(["information"] * (50 + k)), "s") for k in range(4)]), path).collect()
    assert all(r.decoded_equal for r in rows)
    assert all(r.n_pieces % (50 + r.doc_id) for r in rows)


def test_a_large_batch_takes_no_more_memory_than_its_blocks(stored, monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    texts = pa.array(["", *(r.text or "" for r in stored.limit(300).collect())])
    batches = [(pa.array(range(len(texts))), texts), (pa.array([], pa.int64()), texts[:0])]
    whole = pa.concat_arrays(piece_encoder(model, 0.1)(iter(batches)))
    monkeypatch.setattr(piece_coding, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(piece_coding, "KNOWN_BYTES", 50_000)
    parts, kept = [], []
    for part in piece_encoder(model, 0.1)(iter(batches)):
        parts.append(part)
        kept.append(known_units(model, 0.1).nbytes)
    longest = max(len(t.as_py().encode()) for t in texts)
    assert max(len(p.field("piece_ids").flatten()) for p in parts) <= max(5000, longest)
    assert max(kept[1:]) < 50_000 + 100 * max(5000, longest)
    assert len(parts) > 10 and pa.concat_arrays(parts).equals(whole)
    assert len(whole) == len(texts) and all(whole.field("decoded_equal").to_pylist())
