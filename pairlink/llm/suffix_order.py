"""Sorting all suffixes of a text by induction, with their common prefixes, on disk if need be.

A suffix that is smaller than the next one, but whose predecessor isn't, is a seed. Once the
seeds are in order, one upward pass over the first bytes puts all falling suffixes in
order, and one downward pass the rising ones: taking a suffix from the queue puts the
suffix one byte before it in the queue of its own first byte. The queue carries each
suffix's position together with the length that it has in common with the one before, so
that these lengths are induced too. It is served by first byte and kept on disk beyond a
limit. The seeds are ordered on the shorter text in which each stretch between two seeds is
one number, by doubling the stretches compared. All lengths stop at ``depth``, so
suffixes that agree up to there come in any order.
"""

from __future__ import annotations

import tempfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import numpy as np

STRETCH = 7
CHUNK = 1 << 20
"""Suffixes handled at once."""

HELD_BYTES = 64 << 20
"""What a queue holds in memory before it writes to disk."""

END = 255
"""A byte that no UTF-8 text contains."""


class SuffixQueue:
    """Suffixes and their common prefixes by first byte, first in, first out."""

    def __init__(self, held_bytes: int = HELD_BYTES):
        self.parts: list[deque] = [deque() for _ in range(256)]
        self.held, self.most, self.file = 0, held_bytes, None

    def push(self, byte: int, at: np.ndarray, common: np.ndarray) -> None:
        """Append suffixes that start with this byte."""
        self.parts[byte].append((at, common))
        self.held += at.nbytes + common.nbytes
        if self.held > self.most:
            self.spill()

    def spill(self) -> None:
        """Write everything that is held to the queue's file, which vanishes when closed."""
        self.file = self.file or tempfile.TemporaryFile()
        self.file.seek(0, 2)
        for parts in self.parts:
            for k, part in enumerate(parts):
                if len(part) == 2:
                    parts[k] = (self.file.tell(), len(part[0]), part[0].dtype)
                    self.file.write(part[0].tobytes() + part[1].tobytes())
        self.held = 0

    def load(self, part: tuple) -> tuple[np.ndarray, np.ndarray]:
        """A part's arrays, from memory or disk."""
        if len(part) == 2:
            return part
        place, n, kind = part
        self.file.seek(place)
        return np.frombuffer(self.file.read(n * kind.itemsize), kind), np.frombuffer(self.file.read(n), np.uint8)

    def pop(self, byte: int, last_first: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Take out all suffixes with this first byte, also those pushed meanwhile."""
        parts = self.parts[byte]
        while parts:
            taken, n = [], 0
            while parts and n < CHUNK:
                part = parts.pop() if last_first else parts.popleft()
                if len(part) == 2:
                    self.held -= part[0].nbytes + part[1].nbytes
                taken.append(self.load(part))
                n += len(taken[-1][0])
            if last_first:
                taken.reverse()
            yield taken[0] if len(taken) == 1 else tuple(map(np.concatenate, zip(*taken)))

    def close(self) -> None:
        """Give back the disk."""
        if self.file:
            self.file.close()


def range_min(values: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The least of values[low] ... values[high] for each pair of bounds."""
    out = np.empty(len(low), values.dtype)
    level = np.frexp((high - low + 1).astype(float))[1] - 1
    for k in range(int(level.max(initial=-1)) + 1):
        now = np.flatnonzero(level == k)
        out[now] = np.minimum(values[low[now]], values[high[now] - (1 << k) + 1])
        values = np.minimum(values[: -(1 << k)], values[1 << k :])
    return out


def rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last isn't."""
    n = len(text)
    change = np.full(n, n - 1, np.int64)
    change[:-1][text[1:] != text[:-1]] = np.flatnonzero(text[1:] != text[:-1])
    up = np.zeros(n, bool)
    up[:-1] = text[1:] > text[:-1]
    return up[np.minimum.accumulate(change[::-1])[::-1]]


def refine(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the tied places in order by key within their rank; a rank is the number of places before it.

    Returns the new ranks and the places that are still tied.
    """
    order = np.lexsort((keys, ranks[tied])) if len(ranks) >> 31 else np.argsort(ranks[tied] << 32 | keys)
    tied = tied[order]
    old, keys = ranks[tied], keys[order]
    place = np.arange(len(tied))
    starts = np.concatenate([[True], old[1:] != old[:-1]])[: len(tied)]
    heads = starts.copy()
    heads[1:] |= keys[1:] != keys[:-1]
    new = old + place - np.maximum.accumulate(np.where(starts, place, 0))
    new = new[np.maximum.accumulate(np.where(heads, place, 0))]
    ranks = ranks.copy()
    ranks[tied] = new
    single = heads & np.append(heads[1:], True)[: len(tied)]
    return ranks, tied[~single]


def equal_bytes(words: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes the suffixes at a and b have in common, up to ``depth``."""
    common = np.zeros(len(a), np.int64)
    left = np.arange(len(a))
    for done in range(0, depth, 8):
        apart = (words[a[left] + done] ^ words[b[left] + done]).astype(np.uint64)
        common[left] += sum((apart < np.uint64(1 << k)).astype(np.int64) for k in range(0, 64, 8))
        left = left[apart == 0]
        if not len(left):
            break
    return np.minimum(common, depth)


def sorted_seeds(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The seeds in order, each with the length that it has in common with the one before."""
    up = rising(text)
    seeds = np.flatnonzero(up[1:] & ~up[:-1]) + 1
    if not len(seeds):
        return seeds, np.zeros(0, np.uint8)
    cuts = -(-np.diff(seeds, append=len(text)) // STRETCH)
    first = np.cumsum(cuts) - cuts
    at = np.repeat(seeds, cuts) + STRETCH * (np.arange(cuts.sum()) - np.repeat(first, cuts))
    padded = np.concatenate([text, np.zeros(depth + 16, np.uint8)])
    words = np.ndarray((len(text) + depth + 8,), ">u8", padded, strides=(1,))
    # Where stretches agree but end differently, the shorter one meets a rising suffix first and is larger.
    stretch = np.diff(at, append=len(text))
    keys = words[at].astype(np.uint64) >> np.uint64(8) << np.uint64(3) | (STRETCH - stretch).astype(np.uint64)
    order = np.argsort(keys)
    heads = np.diff(keys[order], prepend=~keys[order[:1]]) != 0
    ranks = np.empty(len(at), np.int64)
    ranks[order] = np.maximum.accumulate(np.where(heads, np.arange(len(at)), 0))
    tied = order[~(heads & np.append(heads[1:], True))]
    levels, span = [ranks], 1
    while len(tied := tied[at[np.minimum(tied + span, len(at) - 1)] - at[tied] < depth]):
        ranks, tied = refine(ranks, tied, np.append(ranks, -np.ones(span, np.int64))[tied + span] + 1)
        levels.append(ranks)
        span *= 2
    order = first[np.argsort(ranks[first], kind="stable")]
    a, b = order[:-1].copy(), order[1:].copy()
    for k in reversed(range(len(levels))):
        same = levels[k][a] == levels[k][b]
        a[same] += 1 << k
        b[same] += 1 << k
        a, b = np.minimum(a, len(at) - 1), np.minimum(b, len(at) - 1)
    known = np.minimum(at[a] - at[order[:-1]], at[b] - at[order[1:]])
    more = np.flatnonzero(known < depth)
    known[more] += equal_bytes(words, at[a[more]], at[b[more]], depth)
    return at[order], np.concatenate([[0], np.minimum(known, depth)]).astype(np.uint8)


def induce(
    text: np.ndarray, queue: SuffixQueue, seeds: Callable[[int], Iterable[tuple[np.ndarray, np.ndarray]]], upward: bool, depth: int
) -> Iterator[tuple[int, bool, np.ndarray, np.ndarray]]:
    """Go through all suffixes in order, up or down, and put each one's predecessor in the queue.

    For each first byte, those from the queue come first, then its ``seeds``. Yields first byte,
    whether they are seeds, positions and common lengths.
    """
    since = np.zeros(256, np.uint8)
    last = None
    for byte in range(256) if upward else range(255, -1, -1):
        opened = False
        for seeded, parts in ((False, queue.pop(byte)), (True, seeds(byte))):
            turned = seeded
            for at, common in parts:
                if not opened or turned:
                    common = common.copy()
                    common[0] = shared(text, last, int(at[0]), depth) if opened else 0
                    opened, turned = True, False
                last = int(at[-1])
                yield byte, seeded, at, common
                put_before(text, queue, at, common, byte, seeded, upward, since, depth)


def shared(text: np.ndarray, a: int, b: int, depth: int) -> int:
    """How many bytes two suffixes have in common, up to ``depth``."""
    n = min(depth, len(text) - max(a, b))
    apart = np.flatnonzero(text[a : a + n] != text[b : b + n])
    return int(apart[0]) if len(apart) else n


def put_before(
    text: np.ndarray, queue: SuffixQueue, at: np.ndarray, common: np.ndarray, byte: int, seeded: bool, upward: bool, since: np.ndarray, depth: int
) -> None:
    """Put the suffixes one byte before these in the queue, if they belong to this pass.

    ``since`` has, for each first byte, the least common length since one was last put there.
    """
    before = text[at - 1]
    fits = (before > byte if upward else before < byte) if seeded else (before >= byte if upward else before <= byte)
    place = np.flatnonzero(fits & (at > 0))
    first = before[place]
    place = place[np.argsort(first, kind="stable")]
    first = before[place]
    heads = np.flatnonzero(np.diff(first.astype(np.int16), prepend=np.int16(-1)))
    low = np.empty_like(place)
    low[1:] = place[:-1] + 1
    low[heads] = 0
    least = range_min(common, low, place)
    bytes_met = first[heads]
    least[heads] = np.minimum(least[heads], since[bytes_met])
    np.minimum(since, common.min(), out=since)
    ends = np.append(heads[1:], len(place)) - 1 if len(heads) else heads
    least = np.minimum(least.astype(np.int64) + 1, depth).astype(np.uint8)
    # From the last one put to the end of this part; 255 where nothing follows.
    tail = np.append(np.minimum.accumulate(common[::-1])[::-1], np.uint8(255))
    since[bytes_met] = tail[place[ends] + 1]
    for head, end, to in zip(heads.tolist(), ends.tolist(), bytes_met.tolist()):
        queue.push(to, at[place[head : end + 1]] - 1, least[head : end + 1])


def suffixes(text: np.ndarray, depth: int = 200, held_bytes: int = HELD_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All suffixes of a text, largest first, in parts: positions and common lengths with the one before.

    ``text`` has bytes below 255 only; ``depth`` is at most 254.
    """
    text = np.append(text, np.uint8(END))
    kind = np.int32 if len(text) < 1 << 31 else np.int64
    seeds, common = sorted_seeds(text, depth)
    ends = np.searchsorted(text[seeds], np.arange(257))
    falling, queue = SuffixQueue(held_bytes), SuffixQueue(held_bytes)
    try:
        queue.push(END, np.array([len(text) - 1], kind), np.zeros(1, np.uint8))
        of_byte = chunks_of(seeds.astype(kind), common, ends)
        for byte, seeded, at, length in induce(text, queue, of_byte, True, depth):
            if not seeded:
                falling.push(byte, at, length)
        queue.close()
        queue = SuffixQueue(held_bytes)
        for _, _, at, length in induce(text, queue, lambda byte: downward(falling.pop(byte, True)), False, depth):
            yield at, length
    finally:
        falling.close()
        queue.close()


def chunks_of(seeds: np.ndarray, common: np.ndarray, ends: np.ndarray) -> Callable[[int], Iterable[tuple[np.ndarray, np.ndarray]]]:
    """The seeds by first byte, in parts."""

    def of(byte: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for a in range(ends[byte], ends[byte + 1], CHUNK):
            b = min(a + CHUNK, ends[byte + 1])
            yield seeds[a:b], common[a:b]

    return of


def downward(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Turn upward parts around; each suffix now has the common length that its successor had."""
    after = np.uint8(0)
    for at, common in parts:
        yield at[::-1], np.concatenate([[after], common[:0:-1]]).astype(np.uint8)
        after = common[0]
