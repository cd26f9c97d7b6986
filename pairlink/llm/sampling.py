"""Repeatable draws: chances fixed by a row's columns, and training texts picked by id."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlink.llm.linear_text import word_features
from pairlink.llm.words import blocks


def chance(seed: int, *names: str) -> Column:
    """A number from 0 to just below 1 that a row's columns and the seed fix."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *names), 11) / F.lit(float(1 << 53))


def pick_ids(rows: DataFrame, most: int, seed: int = 5) -> DataFrame:
    """At most ``most`` distinct ids (column id) of rows, picked by a hash; rows without an id are left out.

    A threshold on the hash leaves about twice as many before they are sorted, so what a
    task or the driver gets grows neither with the table nor with repeated ids.
    """
    ids = rows.where("id IS NOT NULL").select("id")
    known = ids.agg(F.approx_count_distinct("id")).first()[0]
    rank = chance(seed, "id")
    return ids.where(rank * known < 2 * most + 100).distinct().orderBy(rank, "id").limit(most)


def training_texts(docs: DataFrame, rows: DataFrame, mark: Callable[[pa.RecordBatch], np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and marks of the texts of docs (id, text) whose id is among the few of rows.

    ``mark`` gives a number for each row of a block, which also has the other columns of
    rows. Of several texts with one id, the one with the smallest hash is taken.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            found = pa.array(word_features(block.column("text")), pa.list_(pa.int32()))
            columns = [block.column("id"), block.column("turn"), found, pa.array(mark(block), pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "turn", "features", "mark"])

    some = docs.join(F.broadcast(rows), "id").withColumn("turn", F.xxhash64("text"))
    kinds = some.select("id", "turn").schema.add("features", T.ArrayType(T.IntegerType())).add("mark", "double")
    first = some.mapInArrow(read, kinds).groupBy("id").agg(F.min(F.struct("turn", "features", "mark")).alias("first"))
    table = first.select("first.features", "first.mark").toArrow()
    return [f.values.to_numpy(zero_copy_only=False) for f in table.column("features")], table.column("mark").to_numpy()
