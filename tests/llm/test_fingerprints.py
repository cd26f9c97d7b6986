"""Fingerprints belong to a text alone."""

import pyarrow as pa

from pairlink.llm.fingerprints import fingerprints_of


def test_a_fingerprint_does_not_depend_on_the_texts_beside_it():
    texts = ["", "a", "abc", "one two three " * 30, "", "x" * 500, "one two three " * 30, "é", "last words of all " * 9]
    together = fingerprints_of(pa.array(texts))
    assert together == [fingerprints_of(pa.array([t]))[0] for t in texts]
    assert fingerprints_of(pa.array(texts[::-1])) == together[::-1]
