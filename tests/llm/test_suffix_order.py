"""Induced suffix sorting against sorting the suffixes themselves."""

from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pairlink.llm.suffix_order import suffixes


def common(a, b):
    return len(os.path.commonprefix([a, b]))


def check(text, depth, **options):
    """Whether the order and the common lengths are right up to ``depth``."""
    parts = [*suffixes(np.frombuffer(text, np.uint8), depth, **options)]
    at, lengths = (np.concatenate(c).tolist() for c in zip(*parts))
    ended = text + b"\xff"
    found = [ended[i : i + depth] for i in at]
    assert sorted(at) == [*range(len(ended))]
    assert found == sorted(found, reverse=True)
    assert lengths == [0] + [common(a, b) for a, b in zip(found, found[1:])]


@settings(max_examples=300, deadline=None)
@given(st.text("ab", max_size=60) | st.text("abcde\0", max_size=300) | st.binary(max_size=80).map(lambda b: b.replace(b"\xff", b"x").decode("latin-1")), st.integers(1, 5))
def test_small_texts(text, times):
    data = (text * times).encode("latin-1").replace(b"\xff", b"x")
    check(data, 200)
    check(data, 20)


@pytest.mark.parametrize("held_bytes", [1 << 26, 500])
def test_memory_and_disk(held_bytes):
    draw = np.random.default_rng(4)
    words = [bytes(draw.integers(97, 105, draw.integers(1, 9)).astype(np.uint8)) for _ in range(50)]
    text = b" ".join(words[k] for k in draw.integers(0, 50, 2000))
    check(text + b"a" * 700 + text[3000:7000] + b"ab" * 300 + text[3100:6000], 200, held_bytes=held_bytes)
