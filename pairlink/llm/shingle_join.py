"""Texts that share most of their word shingles, joined through parity sketches.

Every text becomes the set of its distinct shingles. A set is cut by hash into small
parts, and each part is stored as its parity: the exclusive-or of its shingles' codes.
Two sets of similarity t differ in at most (1 - t) / (1 + t) of their joint size, and each
difference spoils one part only, so by the pigeonhole principle similar sets keep some
parts with equal parity. An equi-join on these parts, one size band at a time, finds the
candidates; a 128-bit parity sketch, whose Hamming distance never exceeds the number of
differing shingles, discards most false ones; an exact comparison of the sets decides.

Sets of up to about 240 shingles are cut as a whole. Of larger ones, a part of all
possible shingles fixed by hash is used, which keeps the number of keys for a text
constant; a pair exactly at the threshold then escapes all its keys with a probability
of about one in a hundred million. Keys that many unlike texts share, as they do when they
contain the same passage, are replaced by more selective ones for these texts. Small sets
have too few parts for that; they meet through what remains of them when a few shingles
are left out, which finds every similar pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.operators.components import connected_components
from pairlink.llm.words import Words, blocks, mix, powers, text_or_empty, without
from pairlink.sources.storage import materialize

KEYS = 48
PART = 5
SKETCHED = 32
COMMON = 16
WIDE = 1024
WIDE_COLUMNS = [f"s{k}" for k in range(WIDE // 64)]
FINE = {"ratio": 1.25, "count": 100, "part": 8}
SMALL = 14
RESULT = ("n_shingles", "component_id")


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A text with fewer words than ``size`` has its whole word sequence as its only shingle;
    one without words has none.
    """
    words = Words.of(texts)
    codes, weights = words.hashes(), mix(powers(0xD6E8FEB86659FD93, size + 1))
    joined = codes * weights[0]
    for k in range(1, size):
        joined[: max(len(codes) - k, 0)] += codes[k:] * weights[k]
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            out.append(np.unique(mix(joined[a : b - size + 1])))
        else:
            whole = (codes[a:b] * weights[: b - a]).sum(dtype=np.uint64, keepdims=True) + weights[size:] * np.uint64(b - a)
            out.append(mix(whole[: b - a]))
    return out


def bands(n: int, ratio: float = 2.0) -> list[int]:
    """The size bands of a set: its own, and the next if a similar larger set may lie there."""
    return sorted({int(np.log(size * (1 + 1e-9)) / np.log(ratio)) for size in (n, 1.25 * n)})


def sampled(shingles: np.ndarray, share: float) -> np.ndarray:
    """The shingles whose hash lies in the lowest ``share`` of all hashes."""
    return shingles if share >= 1 else shingles[shingles < np.uint64(share * 2.0**64)]


def part_keys(shingles: np.ndarray, band: int, ratio: float = 2.0, count: int = KEYS, part: int = PART) -> np.ndarray:
    """Keys of the set's parts in a size band: ``count`` or more, of up to about ``part`` shingles."""
    top = ratio ** (band + 1)
    kept = sampled(shingles, count * part / top)
    parts = min(count, int(np.ceil(top / part)))
    codes, keys = mix(kept ^ np.uint64(0xA5A5A5A5)), []
    for turn in range(-(-count // parts)):
        place = (mix(kept + np.uint64(turn + 1)) >> np.uint64(20)) % np.uint64(parts)
        order = np.argsort(place, kind="stable")
        place = place[order]
        heads = np.flatnonzero(np.diff(place, prepend=np.uint64(parts)))
        if len(heads):
            own = np.uint64(((part * 1000 + band) * 1000 + turn) * 1000) + place[heads]
            keys.append(mix(np.bitwise_xor.reduceat(codes[order], heads) ^ mix(own)))
    return np.concatenate(keys or [np.zeros(0, np.uint64)])


def subset_keys(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the set less up to a fifth of its shingles, at most two, and how many are left out."""
    codes, n = mix(shingles ^ np.uint64(0x5A5A5A5A)), len(shingles)
    whole = np.bitwise_xor.reduce(codes, keepdims=True)
    a, b = np.triu_indices(n, 1)
    keys = [whole, whole ^ codes, whole ^ codes[a] ^ codes[b]][: n // 5 + 1]
    return np.concatenate(keys), np.repeat(np.arange(len(keys)), [*map(len, keys)])


def sketch(shingles: np.ndarray, share: float, size: int = 128) -> np.ndarray:
    """A parity sketch of ``size`` bits, in which each of a share of the shingles turns one bit."""
    few = sampled(shingles, share)
    bits = np.bincount((mix(few) & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


SIGNATURE = "id long, n int, set_a long, set_b long, bands array<struct<band:int,low:long,high:long,keys:array<long>>>"


def signatures(size: int):
    """Arrow function that turns (id, text) into the set's size, its 128-bit digest and its keys."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows = []
            for key, s in zip(block.column("id").to_pylist(), shingle_sets(block.column("text"), size)):
                cut = [(b, part_keys(s, b), sketch(s, SKETCHED / 2.0**b)) for b in (bands(len(s)) if len(s) else [])]
                rows.append({
                    "id": key,
                    "n": len(s),
                    "set_a": int(np.bitwise_xor.reduce(s).view(np.int64)) if len(s) else 0,
                    "set_b": int(mix(s).sum(dtype=np.uint64).view(np.int64)) if len(s) else 0,
                    "bands": [{"band": b, "low": int(p[0]), "high": int(p[1]), "keys": k.view(np.int64)} for b, k, p in cut],
                })
            yield pa.RecordBatch.from_pylist(rows, schema=ARROW_SIGNATURE)

    return sign


ARROW_SIGNATURE = pa.schema([
    ("id", pa.int64()), ("n", pa.int32()), ("set_a", pa.int64()), ("set_b", pa.int64()),
    ("bands", pa.list_(pa.struct([("band", pa.int32()), ("low", pa.int64()), ("high", pa.int64()), ("keys", pa.list_(pa.int64()))]))),
])


def sets_of(size: int):
    """Arrow function that turns (id, text) into (id, shingles)."""

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sets = shingle_sets(block.column("text"), size)
            ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.ListArray.from_arrays(pa.array(ends), values)], ["id", "shingles"])

    return cut


def link_similar(docs: DataFrame, percent: int = 80, size: int = 5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group texts that are linked by similar shingle sets.

    Two texts are linked when the shingles they share are at least ``percent`` per cent of
    all their shingles. ``percent`` must be 80 or more: the keys are laid out for that.

    Returns every input row with n_shingles (size of its set) and component_id (the smallest
    id that it reaches through links, its own included). Other columns are kept; input
    columns with one of these two names are replaced. A null or blank text has no shingles
    and no links. Rows with equal sets are one group from the start, however many there are.
    Rows that share an id count as one text. A row without an id takes no part: its
    component_id is null. An empty table gives an empty one.
    """
    if percent < 80:
        raise ValueError("percent must be at least 80")
    docs = without(docs, RESULT)
    given = docs.select(F.col(id).cast("long").alias("id"), text_or_empty(text).alias("text"))
    signed = materialize(given.mapInArrow(signatures(size), SIGNATURE), "signatures")
    sets = materialize(
        signed.where("n > 0 AND id IS NOT NULL").groupBy("set_a", "set_b").agg(F.min("id").alias("first_id")), "sets"
    )
    alone = signed.join(sets, (signed.id == sets.first_id) & (signed.set_a == sets.set_a) & (signed.set_b == sets.set_b), "left_semi")
    in_bands = alone.select("id", "n", F.explode("bands").alias("b"))
    parts = in_bands.select("id", "b.band", F.explode("b.keys").alias("key"))
    shared = parts.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    met = materialize(parts.join(shared.select("key", "hub"), "key"), "met")

    texts = given.join(met.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"])
    texts = materialize(texts.mapInArrow(sets_of(size), "id long, shingles array<long>"), "shingles")
    hubs = materialize(
        met.where("id <> hub").groupBy(F.col("id").alias("a"), F.col("hub").alias("b")).agg(F.count("*").alias("keys")), "hubs"
    )
    best = hubs.groupBy("a").agg(F.max_by("b", F.struct("keys", -F.col("b"))).alias("b"))
    same_id = signed.where("id IS NOT NULL AND n > 0").join(sets, ["set_a", "set_b"]).where("id <> first_id").select(
        F.col("id").alias("a"), F.col("first_id").alias("b")
    )
    links = materialize(verified(best, texts, percent), "links")
    groups = materialize(connected_components(links), "groups")
    common = common_key_texts(met, texts, groups)
    rare = rare_key_pairs(met, groups, in_bands.select("id", "n", "b.band", "b.low", "b.high"), percent)
    more = materialize(rare.union(common_key_pairs(common, percent)).union(small_set_pairs(common, percent)).distinct(), "pairs")
    links = links.union(materialize(verified(more, texts, percent), "links"))
    groups = connected_components(links.union(same_id))
    found = signed.select("id", "n").dropDuplicates(["id", "n"]).join(groups, F.col("id") == F.col("node"), "left")
    found = found.groupBy(F.col("id").alias("own_id")).agg(F.min(F.coalesce("component", "id")).alias("component_id"))
    return count_shingles(docs, signed, found, id)


def count_shingles(docs: DataFrame, signed: DataFrame, found: DataFrame, id: str) -> DataFrame:
    """Add n_shingles and component_id to the rows by their id."""
    sizes = signed.groupBy(F.col("id").alias("own_id")).agg(F.max("n").alias("n_shingles"))
    both = sizes.join(found, "own_id")
    key = F.col(id).cast("long")
    return docs.join(both, key == F.col("own_id"), "left").drop("own_id")


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough."""
    a = sets.select(F.col("id").alias("a"), F.col("shingles").alias("x"))
    b = sets.select(F.col("id").alias("b"), F.col("shingles").alias("y"))
    both = pairs.select("a", "b").join(a, "a").join(b, "b").select("a", "b", "x", "y", F.size(F.array_intersect("x", "y")).alias("n"))
    return both.where((100 + percent) * F.col("n") >= percent * (F.size("x") + F.size("y"))).select("a", "b")


def with_group(met: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the group that each text belongs to so far."""
    return met.join(groups, F.col("id") == F.col("node"), "left").withColumn("group", F.coalesce("component", "id")).drop("node", "component")


def open_keys(grouped: DataFrame) -> DataFrame:
    """Keys whose texts are not all in one group yet, with their number of texts.

    This settles large groups of near copies: their texts need no further comparison.
    """
    found = grouped.groupBy("key").agg(F.min("group").alias("least"), F.max("group").alias("most"), F.count("*").alias("members"))
    return found.where("least < most").select("key", "members")


def rare_key_pairs(met: DataFrame, groups: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that share a key of few texts and have close sketches.

    ``sketches`` has the size and sketch of each text (id) in each size band.
    """
    grouped = with_group(met, groups)
    rows = materialize(grouped.join(open_keys(grouped).where(F.col("members") <= COMMON), "key").join(sketches, ["id", "band"]), "rare")
    rows = rows.withColumn("share", F.least(F.lit(1.0), SKETCHED / F.pow(F.lit(2.0), "band")))
    return pairs_of(rows, percent, ["low", "high"])


def common_key_texts(met: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """The texts that have a key in common with many from other groups: id, group and shingles."""
    grouped = with_group(met, groups)
    some = grouped.join(open_keys(grouped).where(F.col("members") > COMMON), "key").select("id", "group").distinct()
    return materialize(texts.join(some, "id").select("id", "group", "shingles"), "common")


def small_set_pairs(common: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups that link all similar sets of up to SMALL shingles.

    Two similar sets both become what they share when their few other shingles are left out.
    Of all texts that come to the same rest, the one with the fewest left out is similar to
    each text that is similar to any of them, so pairs with this one are enough, however many
    texts have the rest in common.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, less = [], []
            for shingles in batch.column("shingles"):
                found = subset_keys(shingles.values.to_numpy().view(np.uint64))
                keys.append(found[0].view(np.int64))
                less.append(found[1].astype(np.int32))
            rows = np.repeat(np.arange(len(keys)), [*map(len, keys)])
            kept = [batch.column(c).take(pa.array(rows, pa.int64())) for c in ("id", "group", "n")]
            columns = [np.concatenate(c) if c else np.zeros(0, kind) for c, kind in ((keys, np.int64), (less, np.int32))]
            yield pa.RecordBatch.from_arrays([*kept, *map(pa.array, columns)], ["id", "group", "n", "key", "less"])

    small = common.withColumn("n", F.size("shingles")).where(F.col("n") <= SMALL)
    rows = small.mapInArrow(cut, "id long, group long, n int, key long, less int")
    rests = rows.groupBy("key").agg(
        F.min(F.struct("less", "id", "group")).alias("hub"), F.min("group").alias("least"), F.max("group").alias("most")
    )
    near = percent * (F.col("n") + F.col("hub.less")) <= 100 * (F.col("n") - F.col("less"))
    both = rows.join(rests.where("least < most").select("key", "hub"), "key").where(near & (F.col("group") != F.col("hub.group")))
    return both.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b"))


def common_key_pairs(common: DataFrame, percent: int) -> DataFrame:
    """Pairs from different groups among the texts that have a key in common with many.

    Such keys come from passages that many otherwise different texts contain. These texts get
    new keys, more of them and each from more shingles, in narrower size bands: a passage alone
    hardly ever fills one, while similar texts still share some. A wider sketch goes with them.
    Bands that hold small sets only are left to ``small_set_pairs``.
    """

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id, group, shingles in zip(batch.column("id").to_pylist(), batch.column("group").to_pylist(), batch.column("shingles")):
                s = shingles.values.to_numpy().view(np.uint64)
                for band in bands(len(s), FINE["ratio"]):
                    if FINE["ratio"] ** (band + 1) <= SMALL + 1:
                        continue
                    share = min(1.0, WIDE / 2 / FINE["ratio"] ** (band + 1))
                    words = dict(zip(WIDE_COLUMNS, sketch(s, share, WIDE).tolist()))
                    keys = part_keys(s, band, **FINE).view(np.int64)
                    rows.append({"id": id, "group": group, "band": band, "n": len(s), "share": share, "keys": keys, **words})
            yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    longs = ["id", "group", *WIDE_COLUMNS]
    kinds = pa.schema([*((c, pa.int64()) for c in longs), ("band", pa.int32()), ("n", pa.int32()), ("share", pa.float64()), ("keys", pa.list_(pa.int64()))])
    spark_kinds = ", ".join(f"`{c}` long" for c in longs) + ", band int, n int, share double, keys array<long>"
    fine = materialize(common.mapInArrow(cut, spark_kinds), "fine")
    keys = fine.select("id", "band", "group", F.explode("keys").alias("key"))
    rows = keys.join(open_keys(keys).select("key"), "key").join(fine.drop("keys", "group"), ["id", "band"])
    return pairs_of(materialize(rows, "fine-keys"), percent, WIDE_COLUMNS)


def pairs_of(rows: DataFrame, percent: int, sketched: list[str]) -> DataFrame:
    """Pairs of texts with the same key, from different groups, of fitting size, with close sketches.

    Sketches hold a known share of each set, so that the distance of a similar pair is bounded:
    exactly where that is the whole set, within six deviations otherwise. The larger the share,
    the smaller the deviation of how many differing shingles are in it.
    """
    distance = F.expr(" + ".join(f"bit_count(a.{c} ^ b.{c})" for c in sketched))
    most = (100 - percent) * (F.col("a.n") + F.col("b.n")) / (100 + percent) * F.col("a.share")
    slack = F.when(F.col("a.share") < 1, 6 * F.sqrt(most * (1 - F.col("a.share"))) + 6).otherwise(0)
    fitting = (
        (F.col("a.key") == F.col("b.key")) & (F.col("a.id") < F.col("b.id")) & (F.col("a.group") != F.col("b.group"))
        & (100 * F.least("a.n", "b.n") >= percent * F.greatest("a.n", "b.n")) & (distance <= most + slack)
    )
    return rows.alias("a").join(rows.alias("b"), fitting).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))


def keep_first_of_similar(docs: DataFrame, percent: int = 80, size: int = 5, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of docs less all but the one with the smallest id in each linked group.

    Texts without words and rows without an id are kept. Takes and handles what
    ``link_similar`` does, and returns the columns of docs.
    """
    linked = link_similar(docs.select(id, text), percent, size, id, text)
    dropped = linked.where(F.col("component_id") != F.col(id).cast("long")).select(F.col(id).alias("dropped_id")).distinct()
    return docs.join(dropped, F.col(id) == F.col("dropped_id"), "left_anti")
