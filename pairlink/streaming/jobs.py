"""Structured Streaming jobs over arriving pairs and matcher scores.

* Sources are file streams with declared schemas; each job keeps its progress and
  state in a checkpoint folder, so a stopped job resumes where it left off.
* Replayed scorings (the same ``score_id`` with identical values) are dropped by their
  id, without a watermark: a row counts once however late it comes and in whatever order
  files arrive. The state is one small key for each scoring ever seen and grows with them,
  so it is kept in RocksDB, on disk, and not in the executors' memory.
* Running counts use complete output mode: their state is one row per group
  (matcher and dataset, or matcher and hour), so it stays small while every late
  row still counts. Each micro-batch's complete result is written under its epoch;
  a replayed epoch overwrites its own folder, which makes the sink idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pairlink.operators import matchers
from pairlink.operators.model import score_pairs
from pairlink.sources.tables import (
    MATCHER_SCORES_SCHEMA,
    PAIRS_SCHEMA,
    read_link_models,
    table_path,
)

SCORED_SCHEMA = (
    "dataset string, row_order bigint, left_id bigint, right_id bigint, "
    "label double, margin double, score double, prediction double"
)


def stream_table(spark: SparkSession, path: str, schema, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a stored table, a folder of Parquet files or a single file.

    A file stream watches a folder; a table stored as one file is streamed from its
    folder with a file-name filter. New files that appear later are picked up.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.schema(schema).parquet(path).inputFiles()
    target = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(target.split("/")[-1]) and files[0].endswith(target):
        folder, name = target.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run_to_end(query) -> None:
    """Wait for an available-now query; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def scored_pairs_stream(pairs: DataFrame, weights: dict) -> DataFrame:
    """Margin, probability and decision of each complete arriving pair (stateless)."""
    return score_pairs(pairs, weights)


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_disk_state(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a stream whose state is kept in RocksDB; the session's own setting stays as it was."""
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(STATE_STORE, before)


def unique_scorings(scores: DataFrame) -> DataFrame:
    """Each scoring once: replays of a score_id are dropped, however late they come."""
    return scores.dropDuplicates(["score_id"])


def confusion_counts_stream(scores: DataFrame) -> DataFrame:
    once = unique_scorings(scores)
    v, d = F.col("verified"), F.col("decision")
    judged = once.filter(v.isNotNull() & d.isNotNull())
    return judged.groupBy("matcher", "dataset").agg(
        F.count("*").alias("n"),
        F.count_if(v & d).cast("bigint").alias("tp"),
        F.count_if(~v & ~d).cast("bigint").alias("tn"),
        F.count_if(~v & d).cast("bigint").alias("fp"),
        F.count_if(v & ~d).cast("bigint").alias("fn"),
    )


def hourly_quality_stream(scores: DataFrame) -> DataFrame:
    once = unique_scorings(scores)
    windowed = once.withColumn("window_start", F.window("scored_at", "1 hour").start)
    return matchers.hourly_quality_counts(windowed)


def _epoch_writer(out_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path}/epoch={epoch_id}")

    return write


def latest_epoch(spark: SparkSession, out_path: str, schema: str) -> DataFrame:
    """The complete result written by the last micro-batch."""
    data = spark.read.schema(f"{schema}, epoch bigint").parquet(out_path)
    last = data.agg(F.max("epoch")).scalar()
    return data.filter(F.col("epoch") == last).drop("epoch")


def run_score_stream(
    spark: SparkSession, tables_dir: str, out_dir: str, model_name: str = "first_n_1_2_1000",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Score link_pairs as a stream with a stored model; append-only, exactly once."""
    row = (
        read_link_models(spark, tables_dir).filter(F.col("model_name") == model_name)
        .orderBy("model_id").limit(1).collect()
    )
    if not row:
        raise ValueError(f"no stored model named {model_name}")
    weights = row[0].asDict()
    source = stream_table(spark, table_path(tables_dir, "link_pairs"), PAIRS_SCHEMA, files_per_batch)
    return score_stream_to(scored_pairs_stream(source, weights), out_dir)


def score_stream_to(scored: DataFrame, out_dir: str) -> DataFrame:
    spark = scored.sparkSession
    q = (
        scored.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint").option("path", f"{out_dir}/scored")
        .trigger(availableNow=True).start()
    )
    _run_to_end(q)
    return spark.read.schema(SCORED_SCHEMA).parquet(f"{out_dir}/scored")


DEDUPED_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in MATCHER_SCORES_SCHEMA.fields)


def run_dedupe_stream(
    spark: SparkSession, tables_dir: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    source = stream_table(spark, table_path(tables_dir, "matcher_scores"), MATCHER_SCORES_SCHEMA, files_per_batch)
    return dedupe_stream_to(source, out_dir)


def dedupe_stream_to(source: DataFrame, out_dir: str) -> DataFrame:
    spark = source.sparkSession
    writer = (
        unique_scorings(source).writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", f"{out_dir}/checkpoint").option("path", f"{out_dir}/unique")
        .trigger(availableNow=True)
    )
    _run_to_end(start_with_disk_state(writer, spark))
    return spark.read.schema(DEDUPED_SCHEMA).parquet(f"{out_dir}/unique")


COUNTS_SCHEMA = "matcher string, dataset string, n bigint, tp bigint, tn bigint, fp bigint, fn bigint"
HOURLY_SCHEMA = (
    "matcher string, window_start timestamp, scored bigint, judged bigint, "
    "tp bigint, fp bigint, fn bigint, precision double"
)


def _complete_to_epochs(result: DataFrame, out_dir: str) -> None:
    writer = (
        result.writeStream.outputMode("complete").foreachBatch(_epoch_writer(f"{out_dir}/result"))
        .option("checkpointLocation", f"{out_dir}/checkpoint").trigger(availableNow=True)
    )
    _run_to_end(start_with_disk_state(writer, result.sparkSession))


def run_confusion_stream(
    spark: SparkSession, tables_dir: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    source = stream_table(spark, table_path(tables_dir, "matcher_scores"), MATCHER_SCORES_SCHEMA, files_per_batch)
    return confusion_stream_to(source, out_dir)


def confusion_stream_to(source: DataFrame, out_dir: str) -> DataFrame:
    _complete_to_epochs(confusion_counts_stream(source), out_dir)
    return latest_epoch(source.sparkSession, f"{out_dir}/result", COUNTS_SCHEMA)


def run_hourly_quality_stream(
    spark: SparkSession, tables_dir: str, out_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    source = stream_table(spark, table_path(tables_dir, "matcher_scores"), MATCHER_SCORES_SCHEMA, files_per_batch)
    return hourly_stream_to(source, out_dir)


def hourly_stream_to(source: DataFrame, out_dir: str) -> DataFrame:
    _complete_to_epochs(hourly_quality_stream(source), out_dir)
    return latest_epoch(source.sparkSession, f"{out_dir}/result", HOURLY_SCHEMA)
