"""From decisions about pairs to recordings: groups of linked records and one-to-one links."""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pairlink.functions.columns import is_usable_value
from pairlink.operators.components import connected_components
from pairlink.operators.metrics import one_row_per_score
from pairlink.operators.prepare import PAIR
from pairlink.sources.storage import materialize, together

LEFT_SOURCE = "1"
"""Source of all left records. It sorts before every dataset's name, so a left record names each group."""

BEST_FIRST_ROUNDS = 4
GROUP_LINKS = 100_000
"""Links of one group that a task goes through at once."""


def resolve_recordings(pairs: DataFrame) -> DataFrame:
    """Group records into recordings by following verified links.

    A pair's verdict is the one at its highest position that has any. Left records belong to
    one source, right records to the source that their dataset names. Returns source,
    record_id, recording_id (the smallest left record of the group) and n_records for every
    record with a link.
    """
    place = F.coalesce("row_order", F.lit(-(2**63)))
    latest = together(pairs.filter(F.col("verified").isNotNull()).select(*PAIR, "row_order", "verified"), *PAIR).groupBy(*PAIR).agg(
        F.max(F.when(F.col("verified"), place)).alias("link"), F.max(F.when(~F.col("verified"), place)).alias("other")
    )
    linked = latest.filter(F.col("link").isNotNull() & (F.col("other").isNull() | (F.col("link") >= F.col("other"))))
    left = F.struct(F.lit(LEFT_SOURCE).alias("source"), F.col("left_id").alias("record_id"))
    right = F.struct(F.col("dataset").alias("source"), F.col("right_id").alias("record_id"))
    found = connected_components(materialize(linked.select(left.alias("a"), right.alias("b")), "links"))
    found = materialize(found.select("node", F.col("component.record_id").alias("recording_id")), "recordings")
    sizes = found.groupBy("recording_id").agg(F.count("*").alias("n_records"))
    return found.join(sizes, "recording_id").select("node.source", "node.record_id", "recording_id", "n_records")


LINK_COLUMNS = ("matcher", "dataset", "score_id", "left_id", "right_id", "score")
SCOPE = ("matcher", "dataset")


def turn() -> Column:
    """What links are taken by: falling score, then rising score_id."""
    return F.struct(-F.col("score"), F.col("score_id"))


def one_to_one_links(scores: DataFrame) -> DataFrame:
    """Each matcher's links with every record at most once per dataset, best scores first.

    Going through the links by falling score (ties: smaller score_id), one is final unless a
    final link before it has one of its records. A link that comes first for both its
    records is therefore final, whatever else there is: a few rounds take all such links at
    once and drop their rivals. Only links behind long chains of rivals are left then; they fall
    into small groups without common records, and tasks go through one group each.
    """
    decided = one_row_per_score(scores, [*LINK_COLUMNS, "decision"]).filter(F.col("decision") & is_usable_value("score"))
    left = materialize(decided.select(*LINK_COLUMNS), "open-links")
    final = None
    for done in itertools.count():
        if left.isEmpty():
            break
        taken = materialize(first_for_both(left) if done < BEST_FIRST_ROUNDS else first_in_groups(left), "final-links")
        final = taken if final is None else final.unionByName(taken)
        for side in ("left_id", "right_id"):
            left = left.join(taken.select(*SCOPE, side), [*SCOPE, side], "left_anti")
        left = materialize(left.select(*LINK_COLUMNS), "open-links")
    return left if final is None else final.select(*LINK_COLUMNS)


def first_for_both(links: DataFrame) -> DataFrame:
    """The links that come first among all links of either of their records."""
    first = [links.groupBy(*SCOPE, side).agg(F.min_by("score_id", turn()).alias("score_id")).select("score_id") for side in ("left_id", "right_id")]
    return links.join(first[0].join(first[1], "score_id", "left_semi"), "score_id", "left_semi")


def first_in_groups(links: DataFrame) -> DataFrame:
    """Final links among the first ones of each group of links that share records."""
    a = F.struct(*SCOPE, F.lit(0).alias("side"), F.col("left_id").alias("id"))
    b = F.struct(*SCOPE, F.lit(1).alias("side"), F.col("right_id").alias("id"))
    groups = connected_components(links.select(a.alias("a"), b.alias("b")))
    grouped = links.withColumn("node", a).join(groups, "node").withColumn("group", F.col("component")).drop("node", "component")
    rank = F.row_number().over(Window.partitionBy("group").orderBy(turn()))
    some = grouped.withColumn("rank", rank).filter(F.col("rank") <= GROUP_LINKS)
    ordered = some.repartition("group").sortWithinPartitions("group", "rank")
    return ordered.select(*LINK_COLUMNS, "rank").mapInArrow(take_free, links.select(*LINK_COLUMNS).schema)


def take_free(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through groups of links, best first, and keep those whose records are both free."""
    left: set[int] = set()
    right: set[int] = set()
    for batch in batches:
        kept = []
        for row, (a, b, rank) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("left_id", "right_id", "rank")))):
            if rank == 1:
                left, right = set(), set()
            if a not in left and b not in right:
                left.add(a)
                right.add(b)
                kept.append(row)
        yield batch.take(pa.array(kept, pa.int64())).select([*LINK_COLUMNS])
