"""How document filters overlap: what each removes, whatever order they are applied in.

A document is removed by the first filter that it fails. With filters as columns, the
documents that a mask of failures stands for are removed at the smallest position of any
failed filter: the min-plus product of the masks (0 where a filter fails, infinite where it
doesn't) and the positions of the filters in each order. Spark counts the documents of each
mask, so this small product decides every order at once, however many documents there are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairlink.llm.words import WORD, text_or_empty
from pairlink.sources.storage import materialize

MOST_FILTERS = 7
COUNTS = ("kept", "removed", "redundant", "unique_fails")


def text_filters(text: str = "text") -> dict[str, Column]:
    """When a document fails each filter that looks at its text alone.

    A: under 50 words; B: under 65 % of the words are distinct; C: over 5 % of the characters
    are A-Z; D: a character of tables or code. A null text counts as empty.
    """
    whole = text_or_empty(text)
    words = F.regexp_extract_all(whole, F.lit(WORD), F.lit(0))
    capitals = F.length(whole) - F.length(F.translate(whole, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * capitals > 5 * F.length(whole),
        "D": whole.rlike(r"[#$%&*|]"),
    }


def check_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Whether each document fails the filters A to D (``text_filters``) and E.

    E: the same text has a smaller id elsewhere in docs. A row without an id comes after all
    others. Returns id, part (null: the empty string) and the failures, one row per document.
    Each text is read once; only its digest is shuffled, together with the id, so that a text
    with very many copies spreads over all tasks.
    """
    place = F.struct(F.col(id).isNull().alias("no_id"), F.col(id).alias("id"))
    checked = materialize(docs.select(
        place.alias("place"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text_or_empty(text), 256)).alias("digest"), *[fails.alias(name) for name, fails in text_filters(text).items()],
    ), "checked")
    firsts = checked.groupBy("digest").agg(F.min("place").alias("place")).withColumn("first", F.lit(True))
    found = checked.join(firsts, ["digest", "place"], "left")
    return found.select(F.col("place.id").alias("id"), "part", "A", "B", "C", "D", F.col("first").isNull().alias("E"))


@lru_cache(maxsize=4)
def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All orders of the filters, which masks fail which filter, and the step that removes each mask in each order.

    A mask that fails nothing gets a step after the last.
    """
    orders = np.array([*permutations(range(filters))])
    positions = np.argsort(orders, axis=1) + 1.0
    fails = (np.arange(1 << filters)[:, None] >> np.arange(filters) & 1).astype(bool)
    steps = (np.where(fails, 0.0, np.inf)[:, None, :] + positions[None]).min(axis=2)
    return orders, fails, np.minimum(steps, filters + 1).astype(int)


def interactions(counts: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Figures by order and step from counts by mask and weight; the first weight counts documents.

    Also returns, for each weight, what every step removes.
    """
    filters = int(len(counts)).bit_length() - 1
    orders, fails, steps = removal_steps(filters)
    at = np.arange(1, filters + 1)
    removed = np.einsum("mos,mw->wos", (steps[:, :, None] == at).astype(np.int64), counts)
    n = counts[:, 0]
    failed_before = fails[:, orders] & (steps[:, :, None] < at)
    by_filter = np.bincount(orders.ravel(), removed[0].ravel(), filters).astype(np.int64)
    return {
        "kept": n.sum() - removed[0].cumsum(axis=1),
        "removed": removed[0],
        "redundant": np.einsum("mos,m->os", failed_before.astype(np.int64), n),
        "unique_fails": n[1 << orders],
        "shapley": by_filter[orders],
    }, removed


def audit_filters(checked: DataFrame, filters: list[str], part: str = "part", weights: Mapping[str, Column] | None = None) -> DataFrame:
    """Apply the filters in all orders and count what each step does.

    ``checked`` has a boolean column for each filter, true where a document fails it (null:
    it doesn't), and ``part``. Each of ``weights`` names a condition whose documents are
    counted where they are removed.

    Returns one row per part, filter_order (the filters' names joined) and step (from 1): the
    documents kept after it and removed by it, redundant (they fail its filter but were removed
    before), unique_fails (they fail no other filter), the weights, and shapley (what the
    filter removes, summed over all orders). A null part is a part of its own. An empty table gives an empty one.
    """
    if not 1 <= len(filters) <= MOST_FILTERS:
        raise ValueError(f"1 to {MOST_FILTERS} filters can be audited, as every order of them is")
    weights = dict(weights or {})
    mask = sum(F.coalesce(F.col(f"`{name}`"), F.lit(False)).cast("int") * (1 << k) for k, name in enumerate(filters))
    sums = [F.count("*").alias("n"), *[F.count_if(w).alias(name) for name, w in weights.items()]]
    by_mask = checked.groupBy(F.col(part).alias("part"), mask.alias("mask")).agg(*sums)
    parts = by_mask.groupBy("part").agg(F.collect_list(F.struct("mask", F.array("n", *weights))).alias("masks"))
    lost = [*weights]
    names = ["".join(filters[k] for k in order) for order in removal_steps(len(filters))[0]]

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, masks in enumerate(batch.column("masks").to_pylist()):
                counts = np.zeros((1 << len(filters), 1 + len(lost)), np.int64)
                for found in masks:
                    number, values = found.values()
                    counts[number] = values
                figures, removed = interactions(counts)
                n = removed[0].size
                columns = {
                    "part": batch.column("part").take(pa.array([row] * n)),
                    "filter_order": pa.array(np.repeat(names, len(filters)).tolist()),
                    "step": pa.array(np.tile(np.arange(1, len(filters) + 1, dtype=np.int32), len(names))),
                    **{name: pa.array(figures[name].ravel()) for name in COUNTS},
                    **{name: pa.array(gone.ravel()) for name, gone in zip(lost, removed[1:])},
                    "shapley": pa.array(figures["shapley"].ravel()),
                }
                yield pa.RecordBatch.from_pydict(columns)

    kinds = parts.select("part").schema.add("filter_order", "string").add("step", "integer")
    for name in (*COUNTS, *lost, "shapley"):
        kinds = kinds.add(name, "long")
    return parts.mapInArrow(count, kinds)
