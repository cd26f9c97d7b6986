"""Words and word hashes of whole text batches, computed on the raw UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. These bytes never occur inside a multi-byte character, so words can be
cut without decoding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2 << 20
"""Text bytes handled at once; the arrays of a block take some 60 times as much memory."""

WORD = r"[^\x20\x09-\x0D]+"
BLANKS = r"[\x20\x09-\x0D]+"


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BASE = 0x9E3779B97F4A7C15
BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 ... base ** (n - 1), modulo 2 ** 64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def blocks(batches: Iterable[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``size`` bytes of text; a longer text stands alone."""
    for batch in batches:
        ends = text_bytes(batch.column(text))[1]
        start = 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.slice(start, min(stop, batch.num_rows) - start)
            start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and where each text starts (with one end mark more)."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    if not len(binary) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    marks = np.frombuffer(offsets, np.int64)[binary.offset : binary.offset + len(binary) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[marks[0] : marks[-1]], marks - marks[0]


@dataclass
class Words:
    """Words of consecutive texts; text i has the words first[i] to first[i + 1] - 1."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, lower: bool = True, marks_part: bool = False) -> Words:
        """Cut texts into words; ``lower`` turns A-Z into a-z and nothing else.

        With ``marks_part``, ASCII punctuation parts words as blanks do.
        """
        data, marks = text_bytes(texts)
        if lower:
            data = np.where((data >= 65) & (data <= 90), data | 32, data)
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        if marks_part:
            inside &= (data >= 128) | ((data >= 48) & (data <= 57)) | (((data | 32) >= 97) & ((data | 32) <= 122))
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[marks[marks < len(data)]] = False
        after[marks[marks > 0] - 1] = False
        starts = np.flatnonzero(inside & ~before)
        return cls(data, starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(starts, marks))

    @cached_property
    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        n = len(self.data)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(BYTE_CODES[self.data] * powers(BASE, n), out=sums[1:])
        return sums, powers(pow(BASE, -1, 1 << 64), n + 1)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, head: int | None = None, tail: int | None = None) -> np.ndarray:
        """64-bit hash of each word, or of its first ``head`` or last ``tail`` bytes."""
        sums, back = self.sums
        starts, ends = self.starts, self.ends
        if head is not None:
            ends = np.minimum(ends, starts + head)
        if tail is not None:
            starts = np.maximum(starts, ends - tail)
        return mix((sums[ends] - sums[starts]) * back[starts])


def text_or_empty(text: str = "text") -> Column:
    """The text column with null as the empty text."""
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def without(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """df less the columns whose names an operator gives to its own results."""
    own = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in own])
