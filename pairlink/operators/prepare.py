"""Cleaning and shaping of the candidate pair table.

All operators are narrow projections or filters except ``dedupe_pairs``,
``conflicting_verdicts`` and ``preview``; none of them moves pair rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlink.functions.columns import (
    PAIR_KEYS,
    SIMILARITIES,
    is_complete,
    label_from_verdict,
)
from pairlink.sources.storage import together

PAIR_COLUMNS = (*PAIR_KEYS, "verified", *SIMILARITIES)
PAIR = ("dataset", "left_id", "right_id")


def encode_label(pairs: DataFrame, verdict: str = "verified", label: str = "label") -> DataFrame:
    """Add the numeric training label: 1.0 for a link, 0.0 for a non-link, null if unknown."""
    return pairs.withColumn(label, label_from_verdict(verdict))


def select_features(
    pairs: DataFrame,
    features: Sequence[str] = SIMILARITIES,
    keys: Sequence[str] = PAIR_KEYS,
    verdict: str = "verified",
) -> DataFrame:
    """Keys, numeric label and the similarity features, bound by column name."""
    return pairs.select(
        *keys, label_from_verdict(verdict).alias("label"), *[F.col(f) for f in features]
    )


def drop_incomplete(
    pairs: DataFrame, features: Sequence[str] = SIMILARITIES, verdict: str = "verified"
) -> DataFrame:
    """Keep the rows with a verdict and every feature present and not NaN, labelled.

    Output: the input columns with ``label`` inserted after the verdict column.
    """
    cols = []
    for c in pairs.columns:
        cols.append(F.col(c))
        if c == verdict:
            cols.append(label_from_verdict(verdict).alias("label"))
    return pairs.filter(is_complete(features, verdict)).select(*cols)


def filter_class(
    pairs: DataFrame,
    value: float = 1.0,
    features: Sequence[str] = SIMILARITIES,
    verdict: str = "verified",
) -> DataFrame:
    """Complete rows of one class (1.0 links, 0.0 non-links); a null verdict is in neither."""
    return drop_incomplete(pairs, features, verdict).filter(F.col("label") == F.lit(float(value)))


def assemble_features(
    pairs: DataFrame,
    features: Sequence[str] = SIMILARITIES,
    keys: Sequence[str] = PAIR_KEYS,
    as_array: bool = True,
) -> DataFrame:
    """Complete rows with the features packed into one vector, in the given order.

    ``as_array`` returns ``array<double>`` (portable); otherwise an ML vector column.
    """
    usable = drop_incomplete(pairs, features)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled = assembler.transform(usable.select(*keys, "label", *features))
    vec = vector_to_array("features") if as_array else F.col("features")
    return assembled.select(*keys, "label", vec.alias("features"))


def union_datasets(tagged: dict[str, DataFrame], tag: str = "origin") -> DataFrame:
    """Bag union of several pair tables aligned by column name, each tagged with its origin."""
    out = None
    for name, df in tagged.items():
        part = df.select(F.lit(name).alias(tag), *[F.col(c) for c in PAIR_COLUMNS])
        out = part if out is None else out.unionByName(part)
    if out is None:
        raise ValueError("union_datasets needs at least one input")
    return out


def preview(pairs: DataFrame, n: int = 20, order: Sequence[str] = ("dataset", "row_order")) -> DataFrame:
    """The first n rows in file order, numbered from 1.

    A distributed top-k: each task keeps its n best rows and one task merges them,
    so only n rows per input partition ever move.
    """
    top = pairs.orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("pos"), *pairs.columns)


def dedupe_pairs(pairs: DataFrame) -> DataFrame:
    """One row per distinct row (all columns compared; null = null, NaN = NaN).

    Copies of a chunk loaded twice disappear; re-listed pairs that differ anywhere stay.
    The hash aggregate removes copies inside each task before the shuffle.
    """
    return pairs.dropDuplicates()


def conflicting_verdicts(pairs: DataFrame) -> DataFrame:
    """Pairs that carry both a link and a non-link verdict in the same dataset.

    Copies (equal dataset and row_order) count once. The first aggregate collapses
    copies, the second folds each pair's rows into one summary; one shuffle serves both.
    """
    keys = PAIR
    rows = (
        together(pairs.filter(F.col("verified").isNotNull()).select(*keys, "row_order", "verified"), *keys)
        .groupBy(*keys, "row_order")
        .agg(F.first("verified").alias("verified"))
    )
    per_pair = rows.groupBy(*keys).agg(
        F.count_if(F.col("verified")).cast("bigint").alias("true_rows"),
        F.count_if(~F.col("verified")).cast("bigint").alias("false_rows"),
        F.min("row_order").alias("first_row_order"),
        F.max("row_order").alias("last_row_order"),
        F.max_by("verified", "row_order").alias("last_verdict"),
    )
    return per_pair.filter((F.col("true_rows") > 0) & (F.col("false_rows") > 0))
