"""Exact copies of texts, found by sorting the texts themselves.

Texts are normalised (each run of blanks becomes one space) and dealt to range partitions
by their opening, at splitters that Spark samples; each partition is then sorted by the
whole text, spilling to disk. Equal texts are now neighbours, and a full comparison of each
text with the one before finds the runs. Between texts with one opening, the ranges are cut
by digest and id, so that the splitters stay short and a text with very many copies spreads
over several partitions. Runs cut by a partition's edge are put together again by the
digest of their text, of which there are two for each partition at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlink.llm.words import BLANKS, text_or_empty, without
from pairlink.sources.storage import materialize

RESULT = ("keep_id", "group_size", "kept", "text_sha256")
OPENING = 24


def number_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the sorted text by the number of its run of equal texts and its place there."""
    run, place, last = TaskContext.get().partitionId() << 40, 0, None
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("sorted_text")
        same = [last is not None and texts[0].as_py() == last, *pc.equal(texts[1:], texts[:-1]).to_pylist()]
        runs, places = [], []
        for equal in same:
            run, place = (run, place + 1) if equal else (run + 1, 0)
            runs.append(run)
            places.append(place)
        last = texts[-1].as_py()
        rest = [i for i, name in enumerate(batch.schema.names) if name != "sorted_text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(i) for i in rest), pa.array(runs, pa.int64()), pa.array(places, pa.int64())],
            [*(batch.schema.names[i] for i in rest), "run", "place"],
        )


def mark_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", keep_text: bool = False) -> DataFrame:
    """Tell for every row which row of its group of equal texts stays.

    Two texts are equal when they are identical after each run of blanks has become one
    space; null counts as the empty text. Of equal texts, the row with the smallest id
    stays; a row without an id stays only where no row of the group has one, and of rows
    with the same id and text, one stays.

    Returns the input columns, the text only with ``keep_text``, and keep_id (id of the row that stays), group_size, kept and
    text_sha256 (lower-case hex, of the normalised text in UTF-8). Input columns with one of
    these names are replaced. An empty table gives an empty one.
    """
    docs = without(docs, RESULT)
    kept = [c for c in docs.columns if c != text or keep_text]
    plain = F.regexp_replace(text_or_empty(text), BLANKS, " ")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(id).alias("id"), plain.alias("sorted_text"))
    rows = rows.withColumn("opening", F.substring("sorted_text", 1, OPENING)).withColumn("digest", F.sha2("sorted_text", 256))
    by_id = F.col("id").asc_nulls_last()
    dealt = rows.repartitionByRange("opening", "digest", by_id).sortWithinPartitions("sorted_text", by_id)
    kinds = T.StructType([f for f in rows.schema if f.name != "sorted_text"]).add("run", "long").add("place", "long")
    runs = materialize(dealt.mapInArrow(number_runs, kinds), "runs")

    sizes = runs.groupBy("run").agg(F.min("id").alias("least"), F.count("*").alias("n"), F.first("opening").alias("opening"), F.first("digest").alias("digest"))
    part, place = F.shiftright("run", 40), F.struct("opening", "digest")
    ends = sizes.groupBy(part.alias("part")).agg(F.min_by("run", place).alias("first_run"), F.max_by("run", place).alias("last_run"))
    edges = ends.select(F.explode(F.array_distinct(F.array("first_run", "last_run"))).alias("run"))
    whole = sizes.join(F.broadcast(edges), "run").groupBy("digest").agg(
        F.min("least").alias("all_least"), F.sum("n").alias("all_n"), F.min("run").alias("head_run"), F.count("*").alias("pieces")
    ).where("pieces > 1")
    sizes = sizes.where("n > 1").select("run", "least", "n")
    marked = runs.join(sizes, "run", "left").join(F.broadcast(whole), "digest", "left")
    return marked.select(
        "row.*",
        F.coalesce("all_least", "least", "id").alias("keep_id"),
        F.coalesce("all_n", "n", F.lit(1)).cast("long").alias("group_size"),
        ((F.col("place") == 0) & (F.col("run") == F.coalesce("head_run", "run"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of docs that ``mark_copies`` keeps, with the columns of docs."""
    named = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("all"), F.col(id).alias("id"), F.col(text).alias("text"))
    return mark_copies(named, "id", "text").where("kept").select("all.*")
