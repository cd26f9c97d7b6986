"""How sure the metrics of matchers are, given that the pairs of one record belong together."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.functions.columns import count_where, f_measure, ratio
from pairlink.operators.metrics import one_row_per_score

CELLS = ("tp", "fp", "fn")
METRICS = ("precision", "recall", "f1")


def with_link_metrics(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1 of the link class; null where undefined."""
    out = counts.withColumn("precision", ratio("tp", F.col("tp") + F.col("fp"))).withColumn("recall", ratio("tp", F.col("tp") + F.col("fn")))
    return out.withColumn("f1", f_measure("precision", "recall"))


def drawer(resamples: int, seed: int):
    """Arrow function that draws records with the same counts for every resample and adds up their counts."""

    def draw(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for matcher, tp, fp, fn, records in zip(*(batch.column(c).to_pylist() for c in ("matcher", *CELLS, "records"))):
                # The seed names the group, so that the draw doesn't depend on where it is made.
                times = np.random.default_rng([seed, crc32(matcher.encode()), tp, fp, fn]).poisson(records, resamples)
                mine = sums.setdefault(matcher, np.zeros((3, resamples), np.int64))
                mine += np.array([[tp], [fp], [fn]]) * times
        for matcher, cells in sums.items():
            columns = [pa.array([matcher] * resamples), pa.array(np.arange(resamples, dtype=np.int32)), *map(pa.array, cells)]
            yield pa.RecordBatch.from_arrays(columns, ["matcher", "resample", *CELLS])

    return draw


def metric_intervals(scores: DataFrame, resamples: int = 4000, seed: int = 12345) -> DataFrame:
    """Precision, recall and F1 of each matcher's decisions with a 95 % confidence interval.

    A record with very many pairs moves all of them at once, so whole records are drawn, not
    pairs: each of a matcher's left records takes part in a resample as often as a Poisson
    variable of mean 1 says, which stands for drawing as many records as there are. Records
    with equal counts are drawn together, so that the work depends on how many different
    counts there are, not on the number of pairs. Returns matcher, metric, value, lower and
    upper, all null where the metric is undefined.
    """
    judged = scores.filter("verified IS NOT NULL AND decision IS NOT NULL")
    once = one_row_per_score(judged, ["matcher", "left_id", "verified", "decision"])
    link, said = F.col("verified"), F.col("decision")
    records = once.groupBy("matcher", "left_id").agg(
        count_where(link & said).alias("tp"), count_where(~link & said).alias("fp"), count_where(link & ~said).alias("fn")
    )
    alike = records.groupBy("matcher", *CELLS).agg(F.count("*").alias("records"))
    kinds = "matcher string, resample int, tp long, fp long, fn long"
    drawn = alike.mapInArrow(drawer(resamples, seed), kinds).groupBy("matcher", "resample").agg(*[F.sum(c).alias(c) for c in CELLS])
    limits = with_link_metrics(drawn).groupBy("matcher").agg(*[F.percentile(m, [0.025, 0.975]).alias(f"{m}_limits") for m in METRICS])
    whole = with_link_metrics(alike.groupBy("matcher").agg(*[F.sum(F.col(c) * F.col("records")).alias(c) for c in CELLS]))
    rows = F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).alias("value"), F.get(f"{m}_limits", 0).alias("lower"), F.get(f"{m}_limits", 1).alias("upper"))
        for m in METRICS
    ])
    return whole.join(limits, "matcher").select("matcher", F.inline(rows))
