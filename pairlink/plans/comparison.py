"""Comparing classifiers of several kinds on one training sample."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.functions.columns import SIMILARITIES, count_where
from pairlink.operators.metrics import with_binary_metrics
from pairlink.operators.model import logistic
from pairlink.operators.split import split_first_n, usable_rows
from pairlink.sources.storage import materialize

CELLS = ("tp", "tn", "fp", "fn")


def learners(seed: int = 12345) -> dict[str, object]:
    """The classifiers that are compared, by name."""
    return {
        "logistic": logistic(),
        "decision_tree": DecisionTreeClassifier(seed=seed),
        "random_forest": RandomForestClassifier(seed=seed, numTrees=50),
        "boosted_trees": GBTClassifier(seed=seed, maxIter=20),
    }


def compare_classifiers(pairs: DataFrame, train_set: str, test_sets: Sequence[str], size: int = 1000, seed: int = 12345) -> DataFrame:
    """Fit every learner on the first rows of each class of one dataset and test them all in one pass.

    Training rows are never tested. One row per classifier and test set, with zeros where a
    set has no rows.
    """
    tagged = materialize(split_first_n(pairs, train_set, size).filter("split = 'train'"), "training-rows")
    assembler = VectorAssembler(inputCols=[*SIMILARITIES], outputCol="features")
    train = assembler.transform(tagged)
    rest = split_first_n(pairs, train_set, size).filter("split = 'test'").select("dataset", "label", *SIMILARITIES)
    others = usable_rows(pairs).filter(F.col("dataset").isin([t for t in test_sets if t != train_set]))
    tested = assembler.transform(rest.unionByName(others.select(*rest.columns)) if train_set in test_sets else others)
    sums, link = [count_where(F.col("label") == 1.0).alias("test_links"), count_where(F.col("label") == 0.0).alias("test_non_links")], F.col("label") == 1.0
    names = []
    for name, learner in learners(seed).items():
        fitted = learner.fit(train)
        fitted.setRawPredictionCol(f"raw_{name}").setProbabilityCol(f"probability_{name}").setPredictionCol(f"prediction_{name}")
        tested = fitted.transform(tested).withColumn(f"says_{name}", vector_to_array(f"probability_{name}")[1] > 0.5)
        says = F.col(f"says_{name}")
        cells = {"tp": link & says, "tn": ~link & ~says, "fp": ~link & says, "fn": link & ~says}
        sums += [count_where(when).alias(f"{cell}_{name}") for cell, when in cells.items()]
        names.append(name)
    counted = tested.groupBy(F.col("dataset").alias("test_set")).agg(*sums)
    sets = pairs.sparkSession.createDataFrame([(t,) for t in test_sets], "test_set string")
    every = sets.join(counted, "test_set", "left").fillna(0)
    rows = every.select("test_set", "test_links", "test_non_links", F.explode(F.array(*[
        F.struct(F.lit(name).alias("classifier"), *[F.col(f"{c}_{name}").alias(c) for c in CELLS]) for name in names
    ])).alias("x"))
    return with_binary_metrics(rows.select("x.classifier", "test_set", "test_links", "test_non_links", *[f"x.{c}" for c in CELLS])).select(
        "classifier", "test_set", "test_links", "test_non_links", *CELLS, "accuracy", "precision", "recall", "f1"
    )
