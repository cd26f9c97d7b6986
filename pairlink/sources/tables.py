"""Declared schemas and readers for the stored tables.

Every reader passes an explicit schema, so no job pays for schema inference and a
drifting file is caught at the scan instead of deep inside a job. Readers are lazy:
filters and projections applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PAIRS_SCHEMA = T.StructType(
    [
        T.StructField("dataset", T.StringType()),
        T.StructField("row_order", T.LongType()),
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("title_sim", T.DoubleType()),
        T.StructField("artist_sim", T.DoubleType()),
        T.StructField("album_sim", T.DoubleType()),
    ]
)

PAIR_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

MATCHER_SCORES_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("matcher", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("left_id", T.LongType()),
        T.StructField("right_id", T.LongType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("decision", T.BooleanType()),
        T.StructField("scored_at", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

LINK_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("train_set", T.StringType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("split_method", T.StringType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("w_title", T.DoubleType()),
        T.StructField("w_artist", T.DoubleType()),
        T.StructField("w_album", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("trained_at", T.TimestampType()),
    ]
)

EXPERIMENT_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("split_method", T.StringType()),
        T.StructField("sample_size", T.IntegerType()),
        T.StructField("train_set", T.StringType()),
        T.StructField("test_set", T.StringType()),
        T.StructField("exclude_train", T.BooleanType()),
        T.StructField("seed", T.LongType()),
        T.StructField("max_iter", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
    ]
)

SOURCE_RECORDS_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("source", T.IntegerType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("album", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "link_pairs": PAIRS_SCHEMA,
    "pair_lines": PAIR_LINES_SCHEMA,
    "matcher_scores": MATCHER_SCORES_SCHEMA,
    "link_models": LINK_MODELS_SCHEMA,
    "experiment_runs": EXPERIMENT_RUNS_SCHEMA,
    "source_records": SOURCE_RECORDS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_pairs_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_pairs")


def read_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pair_lines")


def read_matcher_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matcher_scores")


def read_link_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "link_models")


def read_experiment_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "experiment_runs")


def read_source_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "source_records")
