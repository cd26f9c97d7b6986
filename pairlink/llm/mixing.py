"""Mixing sources of documents to target weights by repeating or leaving out documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlink.llm.sampling import chance
from pairlink.llm.words import WORD, text_or_empty, without
from pairlink.sources.storage import materialize

RESULT = ("size", "source_size", "target", "copies")
BROADCAST_SOURCES = 200_000
"""Up to so many sources, every task gets the table of targets; beyond, documents meet it by source."""


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has source and source_size. Sources in code point order (null last) have the
    weights in turn, repeated as needed, and split ``share`` times all words by weight. A
    target stops at ``most`` times its source's size; what that leaves over goes to the other
    sources by weight, until no target is above. Sources are taken in the order in which they
    reach their limit, which gives the final split in one pass over the table of sources.
    """
    by_name = Window.orderBy(F.col("source").cast("binary").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    table = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    table = table.withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").cast("binary").asc_nulls_last())
    before, rest = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    left = F.lit(float(share)) * F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    table = table.withColumn("level", level).withColumn("rank", F.row_number().over(fill))
    everywhere = Window.partitionBy()
    open_rank = F.min(F.when(F.col("limit") > F.col("weight") * F.col("level"), F.col("rank"))).over(everywhere)
    table = table.withColumn("open_rank", open_rank)
    final = F.max(F.when(F.col("rank") == F.col("open_rank"), F.col("level"))).over(everywhere)
    full = F.col("open_rank").isNull() | (F.col("rank") < F.col("open_rank"))
    return table.select("source", "source_size", F.when(full, F.col("limit")).otherwise(F.col("weight") * final).alias("target"))


def plan_copies(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 17,
    id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """How many times each document goes into the mix.

    A source's repetition rate is its target (see ``source_targets``) over its size in
    words. Each document is taken floor(rate) times, and once more with a probability equal
    to the fraction: a hash of seed, id and text decides, so that reruns agree. Only the
    table of sources is shuffled, not the documents, up to ``BROADCAST_SOURCES`` sources.

    Returns the input columns with size (words), source_size, target and copies; input
    columns with one of these names are replaced. A null text has size 0. Documents without
    a source form a source of their own. A source without any words has target 0 and is
    left out. Rows equal in id and text are taken equally often. An empty table gives an
    empty one.
    """
    docs = without(docs, RESULT)
    size = F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("long")
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col(source).alias("name"), size.alias("size"), chance(seed, id, text).alias("draw")
    )
    sizes = rows.groupBy(F.col("name").alias("source")).agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weights, share, most), "targets")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    rate = F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0))
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("long")
    return rows.join(targets, F.col("name").eqNullSafe(F.col("source")), "left").select("row.*", "size", "source_size", "target", copies.alias("copies"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document of docs as many times as ``plan_copies`` says."""
    named = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("all"),
        *[F.col(options.pop(name, default)).alias(name) for name, default in (("id", "doc_id"), ("text", "text"), ("source", "source"))],
    )
    planned = plan_copies(named, id="id", text="text", source="source", **options).where("copies > 0")
    return planned.select("all", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy")).select("all.*")
