"""Passages that occur more than once in a collection of texts, found by sorting suffixes.

Only a window of the text that occurs elsewhere counts, so texts are cut where equal windows
meet again: each window of ``length`` bytes belongs to the smallest hash among the shorter
windows in it, and neighbouring windows with the same one form a piece. Equal windows
always share this key, wherever they are. Pieces whose key occurs once are left out, equal
pieces are sorted once, and the others are dealt to shards by their key. Each shard sorts
the suffixes of its pieces (``suffix_order``), on disk if need be, and equal windows
become neighbours with ``length`` bytes in common.

A key that very many different pieces share, as a line does that is shorter than the windows
and part of many texts, is replaced by keys from longer windows, up to whole ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlink.llm.suffix_order import suffixes
from pairlink.llm.words import BASE, BLOCK_BYTES, BYTE_CODES, blocks, mix, powers, text_bytes, text_or_empty, without
from pairlink.sources.storage import materialize

KEY_SHARES = (0.2, 0.6, 0.9, 1.0)
"""How long the windows are that keys come from, as a share of ``length``; later ones for keys in common to many pieces."""

COMMON = 10_000
"""Different pieces of one key from which on they get keys from longer windows."""

SHARD_BYTES = 4 << 20
"""Text from which on a shard is sorted; whole keys stay together."""

RESULT = ("removed_spans", "kept_text")
PIECE = "key long, digest binary, start long, windows long, twice boolean"


def sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """The best (minimum or maximum) of each ``size`` neighbouring values."""
    rest, span = size, 1
    while 2 * span <= rest:
        values = best(values[:-span], values[span:])
        span *= 2
    return best(values[: len(values) - rest + span], values[rest - span :]) if rest > span else values


def window_keys(data: np.ndarray, length: int, part: int) -> tuple[np.ndarray, np.ndarray]:
    """The key of each window of ``length`` bytes: the smallest hash of the windows of ``part`` bytes in it.

    Also tells which windows hold that part twice, and so may equal a window close by.
    """
    n, size = len(data), length - part + 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * powers(BASE, n), out=sums[1:])
    parts = mix((sums[part:] - sums[:-part]) * powers(pow(BASE, -1, 1 << 64), n - part + 1))
    keys = sliding(parts, size, np.minimum)
    edge = np.zeros(size - 1, np.uint64)
    least = np.flatnonzero(parts == sliding(np.concatenate([edge, keys, edge]), size, np.maximum))
    twice = np.flatnonzero((parts[least[1:]] == parts[least[:-1]]) & (np.diff(least) < size))
    steps = np.zeros(n + 2, np.int32)
    np.add.at(steps, np.maximum(least[twice + 1] - size + 1, 0), 1)
    np.add.at(steps, least[twice] + 1, -1)
    return keys, np.cumsum(steps)[: len(keys)] > 0


def pieces(data: np.ndarray, marks: np.ndarray, length: int, part: int) -> tuple[np.ndarray, ...]:
    """Text number, start, number of windows and key of each piece, and whether it may repeat itself.

    Texts lie between the marks.
    """
    if len(data) < length:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, bool))
    keys, twice = window_keys(data, length, part)
    text = np.repeat(np.arange(len(marks) - 1), np.diff(marks))
    inside = text[: len(keys)] == text[length - 1 :]
    change = np.ones(len(keys) + 1, bool)
    change[1:-1] = (keys[1:] != keys[:-1]) | (text[1 : len(keys)] != text[: len(keys) - 1]) | (inside[1:] != inside[:-1])
    bounds = np.flatnonzero(change)
    starts, windows, twice = bounds[:-1], np.diff(bounds), np.logical_or.reduceat(twice, bounds[:-1])
    kept = inside[starts]
    starts = starts[kept]
    return text[starts], starts - marks[text[starts]], windows[kept], keys[starts], twice[kept]


def cutter(length: int, part: int, with_text: bool):
    """Arrow function that turns (row, text) into the pieces of each text, with their own text if asked for."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, marks = text_bytes(block.column("text"))
            # A long text stands alone in its block and is cut a slice at a time.
            for a in range(0, max(len(data), 1), BLOCK_BYTES) if block.num_rows == 1 else (0,):
                now = data[a : a + BLOCK_BYTES + length - 1] if block.num_rows == 1 else data
                text, start, windows, keys, twice = pieces(now, marks if block.num_rows > 1 else np.array([0, len(now)]), length, part)
                raw, begin = memoryview(now), (start + marks[text]).tolist()
                parts = [raw[s : s + w + length - 1] for s, w in zip(begin, windows.tolist())]
                columns = {
                    "row": block.column("row").take(pa.array(text)), "key": pa.array(keys.view(np.int64)),
                    "digest": pa.array([blake2b(p, digest_size=16).digest() for p in parts], pa.binary()),
                    "start": pa.array(start + a), "windows": pa.array(windows), "twice": pa.array(twice),
                }
                if with_text:
                    columns["piece"] = pa.array([bytes(p) for p in parts], pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return cut


def copier(length: int):
    """Arrow function that takes the text of the wanted pieces from (text, wanted)."""

    def copy(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            wanted = block.column("wanted")
            found, rows = wanted.flatten(), np.repeat(np.arange(block.num_rows), wanted.value_lengths().to_numpy())
            data, marks = text_bytes(block.column("text"))
            raw = memoryview(data)
            begin = found.field("start").to_numpy() + marks[rows]
            ends = begin + found.field("windows").to_numpy() + length - 1
            texts = pa.array([bytes(raw[a:b]) for a, b in zip(begin.tolist(), ends.tolist())], pa.binary())
            yield pa.RecordBatch.from_arrays([*(found.field(c) for c in ("key", "digest", "windows", "many")), texts], ["key", "digest", "windows", "many", "piece"])

    return copy


def repeated_windows(texts: list[bytes], windows: np.ndarray, length: int) -> np.ndarray:
    """Whether each byte of the joined texts starts a window that another of the ``windows`` of the texts equals."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    begin = np.cumsum([0, *map(len, texts)])
    steps = np.zeros(len(data) + 2, np.int8)
    steps[begin[:-1]] += 1
    np.add.at(steps, begin[:-1] + windows, -1)
    counts = np.cumsum(steps[:-1]).astype(bool)
    repeated = np.zeros(len(data) + 1, bool)
    group, last, last_group = 0, 0, -1
    for at, common in suffixes(data, length):
        groups = group + np.cumsum(common < length)
        group = int(groups[-1])
        own = counts[at]
        at, groups = np.append(last, at[own]), np.append(last_group, groups[own])
        same = groups[1:] == groups[:-1]
        repeated[at[1:][same]] = repeated[at[:-1][same]] = True
        last, last_group = int(at[-1]), int(groups[-1])
    return repeated[:-1]


def sorter(length: int):
    """Arrow function that turns pieces sorted by key into the runs of windows that occur elsewhere."""

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        keys, digests, windows, many, texts = zip(*rows)
        windows, many = np.array(windows), np.array(many)
        repeated = repeated_windows(texts, windows, length)
        begin = np.cumsum([0, *map(len, texts)])
        for k in np.flatnonzero(many):
            repeated[begin[k] : begin[k] + windows[k]] = True
        edges = np.flatnonzero(np.diff(repeated.astype(np.int8), prepend=0, append=0))
        piece = np.searchsorted(begin, edges[::2], "right") - 1
        return pa.RecordBatch.from_pydict({
            "key": pa.array([keys[k] for k in piece], pa.int64()), "digest": pa.array([digests[k] for k in piece], pa.binary()),
            "first": pa.array(edges[::2] - begin[piece]), "last": pa.array(edges[1::2] - begin[piece]),
        })

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("key", "digest", "windows", "many", "piece"))):
                if held >= SHARD_BYTES and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[-1])
        if rows:
            yield settle(rows)

    return sort


def find_repeats(found: DataFrame, length: int, level: int = 0) -> DataFrame:
    """The runs of windows (from first to before last) of each piece (key, digest) that occur elsewhere.

    ``found`` has every different piece once: key, digest, windows, whether it occurs many times, and its text.
    """
    runs = "key long, digest binary, first long, last long"
    if level + 1 < len(KEY_SHARES):
        common = materialize(found.groupBy("key").count().where(F.col("count") > COMMON).select("key"), "common-keys")
        if not common.isEmpty():
            few = find_repeats(found.join(common, "key", "left_anti"), length, len(KEY_SHARES))
            rows = found.join(common, "key", "left_semi").select(F.struct("key", "digest", "many").alias("row"), F.col("piece").alias("text"))
            part = round(KEY_SHARES[level + 1] * length)
            cut = materialize(rows.mapInArrow(cutter(length, part, True), f"row struct<key:long,digest:binary,many:boolean>, {PIECE}, piece binary"), "longer-keys")
            again = cut.groupBy("key", "digest").agg(
                F.first("windows").alias("windows"), ((F.count("*") > 1) | F.bool_or("row.many")).alias("many"), F.first("piece").alias("piece")
            )
            more = find_repeats(materialize(again, "pieces"), length, level + 1).join(cut.select("row", "key", "digest", "start"), ["key", "digest"])
            shifted = more.select("row.key", "row.digest", (F.col("first") + F.col("start")).alias("first"), (F.col("last") + F.col("start")).alias("last"))
            return few.unionByName(shifted)
    return found.repartition("key").sortWithinPartitions("key").select("key", "digest", "windows", "many", "piece").mapInArrow(sorter(length), runs)


def remover(length: int):
    """Arrow function that takes the bytes that the runs of windows cover out of (row, text, runs)."""

    def remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            spans, kept = [], []
            data, marks = text_bytes(block.column("text"))
            for a, b, runs in zip(marks[:-1].tolist(), marks[1:].tolist(), block.column("runs")):
                text = data[a:b].tobytes()
                if not runs.is_valid or not len(runs.values):
                    spans.append([])
                    kept.append(text)
                    continue
                first, last = (runs.values.field(c).to_numpy() for c in ("first", "last"))
                order = np.argsort(first)
                first, ends = first[order], np.maximum.accumulate(last[order] + length - 1)
                heads = np.concatenate([[True], first[1:] > ends[:-1]])
                starts, ends = first[heads].tolist(), ends[np.append(heads[1:], True)].tolist()
                spans.append([{"start": s, "end": e} for s, e in zip(starts, ends)])
                kept.append(b"".join(text[e:s] for e, s in zip([0, *ends], [*starts, len(text)])))
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(spans, kind), pa.array(kept, pa.binary())], ["row", *RESULT])

    return remove


def remove_repeats(docs: DataFrame, length: int = 200, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Take out of every text all that lies in a passage of ``length`` bytes which also starts anywhere else.

    Elsewhere is another text or another place in the same one; the two may overlap. All
    places lose the passage, the first one too. Texts count as UTF-8 bytes, so that a span may
    begin or end within a character; passages never reach from one text into the next.

    Returns the input columns with removed_spans (start and end of each longest removed run,
    in bytes) and kept_text (the remaining bytes); input columns with one of these names are
    replaced. A null text counts as empty. Rows that share an id, or have none, are texts of
    their own, and so are repeated rows. Texts shorter than ``length`` are kept. An empty table gives an empty one.
    """
    if not 40 <= length <= 254:
        raise ValueError("length must be from 40 to 254")
    docs = without(docs, RESULT)
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    place = F.struct(F.col(id).alias("id"), F.xxhash64(text_or_empty(text)).alias("code"))
    given = docs.select(place.alias("row"), text_or_empty(text).alias("text")).where(F.octet_length("text") >= length)
    row = given.select("row").schema[0].dataType.simpleString()
    cut = materialize(given.mapInArrow(cutter(length, round(KEY_SHARES[0] * length), False), f"row {row}, {PIECE}"), "pieces")
    keys = cut.groupBy("key").agg((F.count("*") > 1).alias("again"), F.bool_or("twice").alias("twice")).where("again OR twice").select("key")
    shared = materialize(cut.join(keys, "key", "left_semi"), "shared-pieces")
    once = shared.groupBy("key", "digest").agg(
        F.min(F.struct("row", "start")).alias("at"), F.first("windows").alias("windows"), (F.count("*") > 1).alias("many")
    )
    wanted = once.groupBy("at.row").agg(F.collect_list(F.struct("key", "digest", "at.start", "windows", "many")).alias("wanted"))
    texts = given.join(wanted, "row").select("text", "wanted")
    found = materialize(texts.mapInArrow(copier(length), "key long, digest binary, windows long, many boolean, piece binary"), "piece-texts")
    runs = find_repeats(found, length).join(shared.select("row", "key", "digest", "start"), ["key", "digest"])
    runs = runs.groupBy("row").agg(F.collect_list(F.struct((F.col("first") + F.col("start")).alias("first"), (F.col("last") + F.col("start")).alias("last"))).alias("runs"))
    rows = docs.select(kept, place.alias("place"), text_or_empty(text).alias("text")).join(runs.withColumnRenamed("row", "place"), "place", "left")
    span = T.StructType().add("start", "long").add("end", "long")
    kinds = rows.select("row").schema.add("removed_spans", T.ArrayType(span)).add("kept_text", "binary")
    return rows.select("row", "text", "runs").mapInArrow(remover(length), kinds).select("row.*", *RESULT)
