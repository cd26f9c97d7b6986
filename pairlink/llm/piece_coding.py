"""Encoding texts into SentencePiece ids with seeded merge-dropout, and decoding them.

Pieces of such a model never reach over a space into the next word, so words are merged
by themselves, many words side by side, and each Python worker remembers what it has merged. For a word, an agenda holds the
possible merges, best first; each one taken from it is skipped at the dropout rate. Which
ones are skipped is drawn anew wherever a word occurs, from a hash of seed, text and place:
a word gets varied pieces within a text and between texts, always the same at the same place,
and all of them decode to the same text. A rate of 0 gives the model's own encoding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlink.llm.words import BASE, blocks, mix, powers, text_or_empty, without

SPACE = "▁"
KNOWN_BYTES = 32 << 20
"""Memory for the merged words that a Python worker remembers from task to task; it starts afresh beyond that."""

BLOCK_BYTES = 1 << 19
"""Text bytes whose words are merged side by side and whose ids are handed on together."""

CELLS = 1 << 17
"""Characters, fillings included, of the words of like length that are merged in one step."""

RESULT = ("piece_ids", "n_pieces", "decoded_equal")

SHORT_UNIT = 64
NONE = np.iinfo(np.int32).max


def gap_table(dropout: float) -> np.ndarray:
    """How many merges are taken before the next skipped one, for each value of 16 random bits."""
    if dropout <= 0:
        return np.full(1 << 16, 1 << 31)
    if dropout >= 1:
        return np.zeros(1 << 16, np.int64)
    return (np.log((np.arange(1 << 16) + 0.5) / (1 << 16)) / np.log1p(-dropout)).astype(np.int64)


def next_state(state):
    """The random state after this one; works on numbers and arrays of 64 bits."""
    return state * 6364136223846793005 + 1442695040888963407


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... of each range, one range after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(int(sizes.sum()))


@dataclass
class Units:
    """Words as stretches of an array of code points."""

    codes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, text: str, marks: Iterable[int] = ()) -> Units:
        """Cut a text into words; none reaches over one of the marks.

        A word goes with the spaces before it; tabs, line ends and U+2581 stand alone.
        """
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        space, lone = codes == ord(" "), np.isin(codes, [9, 10, 11, 12, ord(SPACE)])
        starts = lone | space
        starts[1:] &= ~(space[1:] & space[:-1])
        starts[1:] |= lone[:-1]
        starts[:1] = True
        starts[[m for m in marks if m < len(codes)]] = True
        found = np.flatnonzero(starts)
        return cls(codes, found, np.diff(found, append=len(codes)))

    def text(self, k: int) -> str:
        """The word itself."""
        return self.codes[self.starts[k] : self.starts[k] + self.sizes[k]].tobytes().decode("utf-32-le")

    def take(self, some: np.ndarray) -> Units:
        """Some of the words."""
        return Units(self.codes, self.starts[some], self.sizes[some])

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        n = len(self.codes)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(self.codes + np.uint64(1)) * powers(BASE, n), out=sums[1:])
        return mix((sums[self.starts + self.sizes] - sums[self.starts]) * powers(pow(BASE, -1, 1 << 64), n + 1)[self.starts])


@dataclass
class MergedUnits:
    """The ids of words, one after the other, and how many merges came up in each."""

    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    tried: np.ndarray

    @property
    def nbytes(self) -> int:
        """The memory that they take."""
        return sum(x.nbytes for x in (self.ids, self.starts, self.counts, self.tried))

    def take(self, some: np.ndarray) -> MergedUnits:
        """Some of the words, without the ids of the others."""
        counts = self.counts[some]
        return MergedUnits(self.ids[ranges(self.starts[some], counts)], np.cumsum(counts) - counts, counts, self.tried[some])

    def followed_by(self, more: MergedUnits) -> MergedUnits:
        """These words and then others."""
        return MergedUnits(*map(np.concatenate, ((self.ids, more.ids), (self.starts, more.starts + len(self.ids)), (self.counts, more.counts), (self.tried, more.tried))))


class Pieces:
    """Pieces of a SentencePiece BPE model with byte fallback, and the merging of words."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        sp = SentencePieceProcessor(model_proto=model)
        every = range(sp.vocab_size())
        plain = [i for i in every if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i) or sp.is_unused(i))]
        self.ids = {sp.id_to_piece(i): i for i in plain}
        self.ranks = {piece: -sp.get_score(i) for piece, i in self.ids.items()}
        bytes_of = {int(sp.id_to_piece(i)[3:5], 16): i for i in every if sp.is_byte(i)}
        self.byte_ids = [bytes_of[b] for b in range(256)]
        self.texts = [sp.id_to_piece(i).replace(SPACE, " ").encode() if sp.id_to_piece(i) in self.ids else b"" for i in every]
        for b, i in bytes_of.items():
            self.texts[i] = bytes([b])
        if any(re.search(rf"[^{SPACE}]{SPACE}|[ \t\n\x0B\x0C]", piece) for piece in self.ids if len(piece) > 1):
            raise ValueError("pieces that reach over a space are not supported")

    def merge(self, unit: str, skips: Iterable[int]) -> tuple[list[str], int]:
        """Merge the characters of a word, but skip the merges with these rising numbers.

        Returns the pieces and how many merges came up, skipped ones included.
        """
        turns, tried = chain(skips, repeat(-1)), 0
        skip = next(turns)
        parts: list[str | None] = [*unit]
        ranks = self.ranks
        after, before = [*range(1, len(parts) + 1)], [*range(-1, len(parts) - 1)]
        agenda = [(ranks[p], i, p) for i, p in enumerate(map(str.__add__, unit, unit[1:])) if p in ranks]
        heapify(agenda)
        while agenda:
            _, i, joined = heappop(agenda)
            left = parts[i]
            if left is None or (j := after[i]) >= len(parts) or len(left) + len(parts[j]) != len(joined):
                continue
            tried += 1
            if tried - 1 == skip:
                skip = next(turns)
                continue
            parts[i], parts[j] = joined, None
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (p := joined + parts[k]) in ranks:
                    heappush(agenda, (ranks[p], i, p))
            if (h := before[i]) >= 0 and (p := parts[h] + joined) in ranks:
                heappush(agenda, (ranks[p], h, p))
        return [p for p in parts if p is not None], tried

    def encode_unit(self, unit: str, skips: Iterable[int] = ()) -> tuple[bytes, int]:
        """The ids of a word, as the bytes of 32-bit numbers, and how many merges came up."""
        if unit == SPACE:
            return array("i", [self.byte_ids[b] for b in SPACE.encode()]).tobytes(), 0
        out: list[int] = []
        merged, tried = self.merge(unit.replace(" ", SPACE), skips)
        for piece in merged:
            if piece in self.ids:
                out.append(self.ids[piece])
            else:
                out += [self.byte_ids[b] for b in piece.encode()]
        return array("i", out).tobytes(), tried

    @cached_property
    def tables(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The id of each character (-1: none), ids in merging order, and both halves of every merge with its place there."""
        of_char = np.full(0x110000, -1, np.int32)
        for piece, i in self.ids.items():
            if len(piece) == 1 and piece != SPACE:
                of_char[ord(piece)] = i
        of_char[ord(" ")] = self.ids.get(SPACE, -1)
        order = sorted((p for p in self.ids if len(p) > 1 and p.strip(SPACE)), key=self.ranks.__getitem__)
        if len({self.ranks[p] for p in order}) < len(order):
            raise ValueError("pieces with equal scores are not supported")
        halves = [(self.ids[p[:k]] << 32 | self.ids[p[k:]], n) for n, p in enumerate(order) for k in range(1, len(p)) if p[:k] in self.ids and p[k:] in self.ids]
        pairs, places = np.array(sorted(halves), np.int64).reshape(-1, 2).T
        return of_char, np.array([self.ids[p] for p in order], np.int32), np.append(pairs, -1), np.append(places, NONE).astype(np.int32)

    def places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The place in merging order of each pair of ids, NONE where they don't merge."""
        _, _, pairs, places = self.tables
        wanted = left.astype(np.int64) << 32 | right
        found = np.searchsorted(pairs[:-1], wanted)
        return np.where((pairs[found] == wanted) & (left >= 0) & (right >= 0), places[found], NONE)

    def merge_many(self, words: Units, skip: np.ndarray, state: np.ndarray, gaps: np.ndarray) -> MergedUnits:
        """What ``encode_unit`` gives for each word, all merged side by side.

        The first merge to skip and a random state, which fixes the later ones, go with each word.
        """
        ids, blank = self.tables[0][words.codes], words.codes == ord(" ")
        # Runs of spaces have pieces of equal rank; these words are rare and merged one by one.
        unknown = np.append(0, np.cumsum((ids < 0) | (blank & np.append(blank[1:], False))))
        odd = (unknown[words.starts + words.sizes] > unknown[words.starts]) | (words.sizes > SHORT_UNIT)
        tried, counts, found = np.zeros(len(odd), np.int64), np.zeros(len(odd), np.int64), []
        for k in np.flatnonzero(odd).tolist():
            raw, tried[k] = self.encode_unit(words.text(k), skipped(int(skip[k]), int(state[k]), gaps))
            found.append((np.array([k]), np.frombuffer(raw, np.int32)))
            counts[k] = len(found[-1][1])
        low = 0
        for high in (6, 10, 16, 32, SHORT_UNIT):
            rows = np.flatnonzero(~odd & (words.sizes > low) & (words.sizes <= high))
            low = high
            for part in np.array_split(rows, len(rows) * high // CELLS + 1) if len(rows) else []:
                places = np.arange(high)
                inside = places < words.sizes[part, None]
                chars = np.where(inside, ids[np.where(inside, words.starts[part, None] + places, 0)], -1)
                merged, tried[part] = self.merge_rows(chars, skip[part], state[part], gaps)
                counts[part] = (merged >= 0).sum(1)
                found.append((part, merged[merged >= 0]))
        starts = np.cumsum(counts) - counts
        flat = np.empty(int(counts.sum()), np.int32)
        for part, values in found:
            flat[ranges(starts[part], counts[part])] = values
        return MergedUnits(flat, starts, counts, tried)

    def merge_rows(self, ids: np.ndarray, skip: np.ndarray, state: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the ids in each row (-1 after its end); also returns how many merges came up."""
        done, turns = ids.copy(), np.zeros(len(ids), np.int64)
        rows, turn = np.arange(len(ids)), 0
        agenda = np.full(ids.shape, NONE, np.int32)
        agenda[:, :-1] = self.places(ids[:, :-1], ids[:, 1:])
        columns = np.arange(ids.shape[1])
        while len(rows):
            at = agenda.argmin(axis=1)
            best = agenda[np.arange(len(rows)), at]
            over = best == NONE
            if over.any():
                done[rows[over]], turns[rows[over]] = ids[over], turn
                rows, ids, agenda, skip, state, at, best = (x[~over] for x in (rows, ids, agenda, skip, state, at, best))
            left_out = np.flatnonzero(skip == turn)
            agenda[left_out, at[left_out]] = NONE
            state[left_out] = next_state(state[left_out])
            taken = np.flatnonzero(skip != turn)
            skip[left_out] += 1 + gaps[state[left_out] >> np.uint64(48)]
            turn += 1
            if not len(taken):
                continue
            at, n = at[taken], np.arange(len(taken))
            shift = np.minimum(columns + (columns > at[:, None]), len(columns) - 1)
            now, order = np.take_along_axis(ids[taken], shift, 1), np.take_along_axis(agenda[taken], shift, 1)
            now[:, -1], order[:, -1] = -1, NONE
            now[n, at] = new = self.tables[1][best[taken]]
            order[n, at] = np.where(at + 1 < len(columns), self.places(new, now[n, np.minimum(at + 1, len(columns) - 1)]), NONE)
            before = np.flatnonzero(at > 0)
            order[before, at[before] - 1] = self.places(now[before, at[before] - 1], new[before])
            ids[taken], agenda[taken] = now, order
        return done, turns

    def decode(self, ids: Iterable[int]) -> str:
        """The text of ids, without the space that encoding puts before it."""
        return b"".join(map(self.texts.__getitem__, ids))[1:].decode("utf-8", "replace")


def skipped(first: int, state: int, gaps: np.ndarray) -> Iterator[int]:
    """The numbers of the skipped merges, from the first one and a random state."""
    while True:
        yield first
        state = next_state(state) & 0xFFFFFFFFFFFFFFFF
        first += 1 + int(gaps[state >> 48])


class KnownUnits:
    """Words merged without skips, found by their hash."""

    def __init__(self, pieces: Pieces, dropout: float):
        self.pieces, self.gaps = pieces, gap_table(dropout)
        self.forget()

    def forget(self) -> None:
        """Start afresh."""
        none = np.zeros(0, np.int64)
        self.hashes, self.places = np.zeros(0, np.uint64), none
        self.merged = MergedUnits(none.astype(np.int32), none, none, none)

    @property
    def nbytes(self) -> int:
        """The memory that they take."""
        return self.merged.nbytes + self.hashes.nbytes + self.places.nbytes

    def find(self, words: Units, hashes: np.ndarray) -> MergedUnits:
        """The words, merged; hashes are distinct and rising. New words are merged first."""
        at = np.searchsorted(self.hashes, hashes)
        new = np.flatnonzero(np.append(self.hashes, np.uint64(0))[at] != hashes) if len(self.hashes) else np.arange(len(hashes))
        if len(new):
            never, calm = np.full(len(new), 1 << 40), np.zeros(len(new), np.uint64)
            places = np.arange(len(new)) + len(self.merged.counts)
            self.merged = self.merged.followed_by(self.pieces.merge_many(words.take(new), never, calm, self.gaps))
            self.places = np.insert(self.places, at[new], places)
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
        return self.merged.take(self.places[np.searchsorted(self.hashes, hashes)])

    def encode(self, texts: list[str], keys: list[int]) -> list[np.ndarray]:
        """The ids of each text; its key and the place in the text fix which merges are skipped."""
        sizes = np.array([len(t) + 1 if t else 0 for t in texts], np.int64)
        marks = np.append(0, np.cumsum(sizes))
        words = Units.of("".join([" " + t for t in texts if t]), marks)
        ends = np.searchsorted(words.starts, marks)
        hashes, first, place = np.unique(words.hashes(), return_index=True, return_inverse=True)
        merged = self.find(words.take(first), hashes)
        turn = np.arange(len(place), dtype=np.uint64) - np.repeat(ends[:-1], np.diff(ends)).astype(np.uint64)
        states = mix(turn * np.uint64(BASE) + np.repeat(np.array(keys, np.int64).view(np.uint64), np.diff(ends)))
        skips = self.gaps[states >> np.uint64(48)]
        hit = np.flatnonzero(skips < merged.tried[place])
        every = merged.followed_by(self.pieces.merge_many(words.take(hit), skips[hit], states[hit], self.gaps))
        place[hit] = np.arange(len(hit)) + len(merged.counts)
        counts = every.counts[place]
        ids = every.ids[ranges(every.starts[place], counts)]
        bounds = np.append(0, np.cumsum(counts))[ends].tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


@lru_cache(maxsize=8)
def known_units(model: bytes, dropout: float) -> KnownUnits:
    """The worker's own store of merged words for these settings."""
    return KnownUnits(Pieces(model), dropout)


def piece_encoder(model: bytes, dropout: float):
    """Function that turns batches of (key, text) into piece ids and whether they decode to the text.

    A batch may be large, so the ids of each block are handed on before the next one is encoded.
    """

    def encode(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = known_units(model, dropout)
        for block in blocks((pa.RecordBatch.from_arrays([*columns], ["key", "text"]) for columns in batches), size=BLOCK_BYTES):
            if known.nbytes > KNOWN_BYTES:
                known.forget()
            texts = block.column("text").to_pylist()
            ids = known.encode(texts, block.column("key").to_pylist())
            equal = [known.pieces.decode(i.tolist()) == text for i, text in zip(ids, texts)]
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.StructArray.from_arrays([lists, pa.array(equal, pa.bool_())], ["piece_ids", "decoded_equal"])

    return encode


def encoded(key: Column, text: Column, model: bytes, dropout: float) -> Column:
    """The ids of a text column, and whether they decode to it. Nothing else goes to Python."""
    encode = piece_encoder(model, dropout)

    @F.arrow_udf("struct<piece_ids:array<int>,decoded_equal:boolean>")
    def of_batches(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return encode(batches)

    return of_batches(key, text)


def encode_pieces(docs: DataFrame, model_file: str, seed: int = 17, dropout: float = 0.1, text: str = "text") -> DataFrame:
    """Encode every whole text, and decode it again to check that nothing is lost.

    Each occurrence of a word draws its own skipped merges. The model file is read by the
    driver, so that other machines need no copy.

    Returns the input columns with piece_ids, n_pieces and decoded_equal; input columns with
    one of these names are replaced. A null text is encoded as the empty text: no pieces.
    Characters that the model lacks, and U+2581, which it uses for the space, become bytes.
    Rows with equal texts have equal ids. An empty table gives an empty one.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    docs = without(docs, RESULT)
    key = F.xxhash64(F.lit(seed), text_or_empty(text))
    coded = docs.select("*", encoded(key, text_or_empty(text), model, dropout).alias("coded__"))
    return coded.select(
        *[F.col(f"`{c}`") for c in docs.columns], "coded__.piece_ids", F.size("coded__.piece_ids").alias("n_pieces"), "coded__.decoded_equal"
    )


def decode_pieces(coded: DataFrame, model_file: str, ids: str = "piece_ids") -> DataFrame:
    """Add decoded_text, the text of a column of piece ids; null ids give a null text."""
    with open(model_file, "rb") as file:
        model = file.read()
    coded = without(coded, ["decoded_text"])
    rows = coded.select(F.struct(*[F.col(f"`{c}`") for c in coded.columns]).alias("row"), F.col(ids).alias("ids"))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            texts = [None if i is None else pieces.decode(i) for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(texts, pa.string())], ["row", "decoded_text"])

    return rows.mapInArrow(decode, rows.select("row").schema.add("decoded_text", "string")).select("row.*", "decoded_text")
