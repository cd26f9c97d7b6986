"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last few bytes decides where a text is cut, so that an edit moves
only the cuts near it. Each chunk becomes one symbol of the signature. Chunks are about as
long as the block size, a power of two that follows from the text's length; a fingerprint
has the signatures for its block size and for the next. Two fingerprints are compared by
the edit distance of their signatures at a block size that both have.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.llm.words import BASE, BYTE_CODES, blocks, mix, powers, text_bytes, text_or_empty

WINDOW = 7
CHUNKS = 48
DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+-", np.uint8)
WIDTH = 3
"""Characters of a signature for each chunk, six bits each."""


def fingerprints_of(texts: pa.Array) -> list[str]:
    """The fingerprint of each text: block size, signature, signature at twice the size.

    Equal texts have equal fingerprints. The empty text has two empty signatures.
    """
    data, marks = text_bytes(texts)
    n = len(data)
    codes = BYTE_CODES[data]
    rolling = codes.copy()
    # The first bytes of a text have no part of the text before them in their window.
    steps = np.arange(WINDOW - 1)
    inside = steps < np.diff(marks)[:, None]
    early, place = (marks[:-1, None] + steps)[inside], np.broadcast_to(steps, inside.shape)[inside]
    for k in range(1, min(WINDOW, n)):
        factor = powers(BASE, k + 1)[k]
        rolling[k:] += codes[:-k] * factor
        foreign = early[(place < k) & (early >= k)]
        rolling[foreign] -= codes[foreign - k] * factor
    rolling = mix(rolling)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(codes * powers(BASE, n), out=sums[1:])
    back = powers(pow(BASE, -1, 1 << 64), n + 1)
    out = []
    for a, b in zip(marks[:-1], marks[1:]):
        level = max(0, int((b - a) // CHUNKS).bit_length() - 1)
        signatures = []
        for shift in (level, level + 1):
            low = np.uint64((1 << shift) - 1)
            ends = a + 1 + np.flatnonzero((rolling[a:b] & low) == 0)
            if b > a and (not len(ends) or ends[-1] != b):
                ends = np.append(ends, b)
            starts = np.concatenate([[a], ends[:-1]])[: len(ends)].astype(np.int64)
            chunk = mix((sums[ends] - sums[starts]) * back[starts])
            digits = [DIGITS[(chunk >> np.uint64(6 * k) & np.uint64(63)).astype(np.int64)] for k in range(WIDTH)]
            signatures.append(np.stack(digits, axis=1).tobytes().decode())
        out.append(":".join([str(1 << level), *signatures]))
    return out


def symbols(signature: str) -> np.ndarray:
    """A signature's chunks as numbers."""
    return np.frombuffer(signature.encode(), np.uint8).reshape(-1, WIDTH).astype(np.int64) @ (256 ** np.arange(WIDTH))


def edit_distance(a: np.ndarray, b: np.ndarray) -> int:
    """Insertions, deletions and replacements that turn one signature into the other.

    A column of the distance table is kept as two bit sets of its steps up and down, so that
    each symbol of b takes a few operations on whole numbers of any length.
    """
    if not len(a) or not len(b):
        return max(len(a), len(b))
    places: dict[int, int] = {}
    for i, symbol in enumerate(a.tolist()):
        places[symbol] = places.get(symbol, 0) | 1 << i
    full, top, distance = (1 << len(a)) - 1, 1 << len(a) - 1, len(a)
    up, down = full, 0
    for symbol in b.tolist():
        equal = places.get(symbol, 0)
        flat = ((equal & up) + up ^ up | equal | down) & full
        more, less = down | ~(flat | up) & full, up & flat
        distance += bool(more & top) - bool(less & top)
        more, less = more << 1 | 1, less << 1
        up, down = (less | ~(flat | more)) & full, more & flat & full
    return distance


def likeness(one: str | None, other: str | None) -> float:
    """How alike two fingerprints are, 0 to 1; 0 where one is missing or no block size is shared."""
    if one is None or other is None:
        return 0.0
    if one == other:
        return 1.0
    (size_a, *a), (size_b, *b) = one.split(":"), other.split(":")
    sizes = {int(size_a): a[0], 2 * int(size_a): a[1]}, {int(size_b): b[0], 2 * int(size_b): b[1]}
    best = 0.0
    for size in sizes[0].keys() & sizes[1].keys():
        x, y = symbols(sizes[0][size]), symbols(sizes[1][size])
        if longest := max(len(x), len(y)):
            best = max(best, 1 - edit_distance(x, y) / longest)
    return best


def add_fingerprints(docs: DataFrame, names: dict[str, str]) -> DataFrame:
    """Add the fingerprint of each text column in ``names`` (text column to new column).

    A null text counts as empty. Input columns with a new column's name are replaced. The
    text columns themselves are left out of the result. An empty table gives an empty one.
    """
    own = {c.lower() for c in (*names, *names.values())}
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in own]
    rows = docs.select(F.struct(*rest, F.lit(0).alias("_")).alias("row"), *[text_or_empty(t).alias(f"text_{k}") for k, t in enumerate(names)])

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text_0"):
            found = [pa.array(fingerprints_of(block.column(f"text_{k}")), pa.string()) for k in range(len(names))]
            yield pa.RecordBatch.from_arrays([block.column("row"), *found], ["row", *names.values()])

    kinds = rows.select("row").schema
    for name in names.values():
        kinds = kinds.add(name, "string")
    return rows.mapInArrow(add, kinds).select("row.*", *names.values()).drop("_")


def compare_fingerprints(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add the likeness of two fingerprint columns for each new column in ``pairs``."""
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), *[F.col(c).alias(f"{n}_{k}") for n, pair in pairs.items() for k, c in enumerate(pair)])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[batch.column(f"{n}_{k}").to_pylist() for k in (0, 1)] for n in pairs]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(map(likeness, *s), pa.float64()) for s in sides)], ["row", *pairs])

    kinds = packed.select("row").schema
    for name in pairs:
        kinds = kinds.add(name, "double")
    return packed.mapInArrow(compare, kinds).select("row.*", *pairs)
