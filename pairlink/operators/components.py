"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.sources.storage import materialize


def connected_components(links: DataFrame, rounds: int | None = None) -> DataFrame:
    """The smallest node that each node reaches.

    ``links`` has the columns a and b. Returns node and component for every node that has a
    link to another node; an empty table gives an empty table. Each round first ties the
    larger neighbours of every node to its smallest neighbour, then the smaller ones, until
    every node is tied to the smallest of its component. Rounds grow with the logarithm of
    the longest chain, and each is written to the shared folder. With ``rounds``, it stops
    after so many: nodes with the same component are then connected, but others may be too.
    """
    edges = links.select("a", "b").where("a <> b").distinct()
    before = None
    for turn in itertools.count(1):
        large = star(edges, larger=True)
        edges = materialize(star(large, larger=False), "links")
        if turn == rounds:
            edges = edges.groupBy("a").agg(F.min("b").alias("b"))
            break
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    tops = edges.select(F.col("b").alias("a")).distinct().join(edges, "a", "left_anti").select("a", "a")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(tops)


def star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger (or smaller) neighbours to the smallest node around it."""
    high = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    around = high.union(high.select("v", "u")) if larger else high
    least = around.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    tied = around.join(least, "u")
    if larger:
        tied = tied.where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        tied = tied.select(F.col("v").alias("a"), F.col("m").alias("b")).union(least.select("u", "m"))
    return tied.where("a <> b").distinct()
