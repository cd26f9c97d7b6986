"""Sinks: results folders, long report tables and saved models.

* Results are appended as ';'-separated part files with a header; every run adds
  part files, and reading the folder back with a header drops each file's header.
* Reports are a long (keys, section, name, value) table partitioned by run keys and
  written with dynamic partition overwrite, so a rerun replaces exactly the reports
  it writes and leaves every other report alone.
* Models are Spark ML pipeline directories, overwritten in place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("sample", T.DoubleType()),
        T.StructField("trainingdata", T.StringType()),
        T.StructField("testdata", T.StringType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()),
        T.StructField("fmeasure", T.DoubleType()),
    ]
)


def append_results(results: DataFrame, path: str, sep: str = ";") -> None:
    """Append rows to a ';'-separated results folder; each part file carries a header."""
    results.coalesce(1).write.mode("append").option("sep", sep).option("header", True).csv(path)


def read_results(spark: SparkSession, path: str, schema: T.StructType | str, sep: str = ";") -> DataFrame:
    """Read a results folder back with a declared schema; per-file headers are skipped."""
    return (
        spark.read.schema(schema).option("sep", sep).option("header", True)
        .option("mode", "FAILFAST").csv(path)
    )


def write_long_report(report: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write report rows, replacing only the partitions (runs, models) present in ``report``."""
    (
        report.repartition(*partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path)
    )


def read_long_report(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def save_model(model: PipelineModel, path: str) -> str:
    """Persist a fitted pipeline, overwriting an earlier one at the same path."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def unpivot_metrics(df: DataFrame, keys: Sequence[str], items: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Long rows (keys, section, name, value) from wide metric columns.

    ``items``: (section, name, column) triples; values are cast to double.
    """
    parts = ", ".join(f"'{s}', '{n}', cast(`{c}` as double)" for s, n, c in items)
    stack = f"stack({len(items)}, {parts}) as (section, name, value)"
    return df.selectExpr(*[f"`{k}`" for k in keys], stack)


def decision_curve_points(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """ROC and PR points of a 0/1 decision from confusion counts (tp, tn, fp, fn).

    The 0/1 decision has two thresholds, so the curves are (0,0), (fpr,tpr), (1,1), (1,1)
    and (0,1), (recall, precision), (1, share of links); returned as long report rows.
    """
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    pos, neg = tp + fn, tn + fp

    def r0(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    pts = df.select(
        *keys,
        r0(fp, neg).alias("fpr"),
        r0(tp, pos).alias("tpr"),
        r0(tp, tp + fp).alias("prec"),
        r0(pos, pos + neg).alias("base"),
    )
    items = [
        ("roc", "p0_fpr", "0.0D"), ("roc", "p0_tpr", "0.0D"),
        ("roc", "p1_fpr", "fpr"), ("roc", "p1_tpr", "tpr"),
        ("roc", "p2_fpr", "1.0D"), ("roc", "p2_tpr", "1.0D"),
        ("roc", "p3_fpr", "1.0D"), ("roc", "p3_tpr", "1.0D"),
        ("pr", "p0_recall", "0.0D"), ("pr", "p0_precision", "1.0D"),
        ("pr", "p1_recall", "tpr"), ("pr", "p1_precision", "prec"),
        ("pr", "p2_recall", "1.0D"), ("pr", "p2_precision", "base"),
    ]
    parts = ", ".join(f"'{s}', '{n}', cast({c} as double)" for s, n, c in items)
    return pts.selectExpr(*[f"`{k}`" for k in keys], f"stack({len(items)}, {parts}) as (section, name, value)")
