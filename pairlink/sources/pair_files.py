"""Delivered ';'-separated pair files, stored one row per line.

A delivery is one (file_name, received_at); its line 1 is the header. Fields are
matched to header names, never to positions, so files with reordered or extra
columns parse alike. Parsing is column expressions only (split, array_position,
regular expressions); the header of each delivery reaches its lines through a join
that Spark broadcasts while the header table is small and shuffles beyond that.

``ingest_pair_files`` loads first deliveries into a pair table partitioned by
dataset, exactly once: rows are written under a batch id derived from the set of
pending files, and a batch becomes visible only when its manifest rows are appended.
A run that stops before that leaves an invisible batch; the rerun writes (or
overwrites) its own batch, so nothing is lost or repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

# Header names of the similarity fields in delivered files, and our column names.
FIELD_NAMES = {
    "left_id": "left_id",
    "right_id": "right_id",
    "verified": "verified",
    "title-title": "title_sim",
    "artist-artist": "artist_sim",
    "album-album": "album_sim",
}

NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DIGITS = r"^[0-9]+$"

PARSED_COLUMNS = (
    "file_name", "received_at", "dataset", "row_order", "left_id", "right_id",
    "verified", "title_sim", "artist_sim", "album_sim",
)
LOADED_COLUMNS = tuple(c for c in PARSED_COLUMNS if c != "received_at")


def _clean(line: F.Column) -> F.Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, "\\r\\z", "")


def _headers(lines: DataFrame) -> DataFrame:
    """One row per delivery: its header field names (byte-order mark removed, trimmed)."""
    text = F.regexp_replace(_clean(F.col("line")), "^\ufeff", "")
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", "received_at", F.transform(F.split(text, ";", -1), lambda x: F.trim(x)).alias("header")
    )


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Lines of the earliest delivery of each file name; later deliveries are ignored."""
    firsts = lines.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    return lines.join(firsts, ["file_name", "received_at"], "left_semi")


def _field(name: str) -> F.Column:
    pos = F.array_position(F.col("header"), F.lit(name)).cast("int")
    return F.when(pos > 0, F.trim(F.try_element_at(F.col("fields"), pos)))


def _as_id(text: F.Column) -> F.Column:
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def _as_verdict(text: F.Column) -> F.Column:
    low = F.lower(text)
    return F.when(low.isin("true", "1"), F.lit(True)).when(low.isin("false", "0"), F.lit(False))


def _as_similarity(text: F.Column) -> F.Column:
    return F.when(text.rlike(NUMBER), text.try_cast("double")).when(
        text == F.lit("NaN"), F.lit(float("nan"))
    )


def dataset_of(file_name: F.Column) -> F.Column:
    """The three characters after a leading 'pairs_' (like 1_3), else null."""
    return F.when(file_name.startswith("pairs_"), F.substring(file_name, 7, 3))


def _data_lines(lines: DataFrame, how: str = "inner") -> DataFrame:
    """Non-header, non-blank lines with their delivery's header and split fields.

    ``how="left"`` keeps the lines of a delivery without a header line, with a null header.
    """
    clean = _clean(F.col("line"))
    body = lines.filter((F.col("line_no") > 1) & (F.trim(clean) != F.lit(""))).select(
        "file_name", "received_at", "line_no", "line", F.split(clean, ";", -1).alias("fields")
    )
    return body.join(_headers(lines), ["file_name", "received_at"], how)


def _parsed(data: DataFrame) -> DataFrame:
    f = {col: _field(name) for name, col in FIELD_NAMES.items()}
    return data.select(
        "file_name",
        "received_at",
        dataset_of(F.col("file_name")).alias("dataset"),
        F.col("line_no").alias("row_order"),
        _as_id(f["left_id"]).alias("left_id"),
        _as_id(f["right_id"]).alias("right_id"),
        _as_verdict(f["verified"]).alias("verified"),
        _as_similarity(f["title_sim"]).alias("title_sim"),
        _as_similarity(f["artist_sim"]).alias("artist_sim"),
        _as_similarity(f["album_sim"]).alias("album_sim"),
        F.size("fields").alias("_n_fields"),
        F.size("header").alias("_n_header"),
        "line",
    )


def read_delivered_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Delivered files on disk as lines: (file_name, line_no, line, received_at).

    ``received_at`` is the file's modification time. Line numbers are exact without
    ranking a whole file in one task: lines are numbered inside each file split (a
    split is at most ``spark.sql.files.maxPartitionBytes``, and a line belongs to
    exactly one split), then shifted by the line count of the file's earlier splits.
    """
    raw = spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    in_block = Window.partitionBy("path", "block").orderBy("seq")
    numbered = raw.withColumn("idx", F.row_number().over(in_block))
    blocks = numbered.groupBy("path", "block").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select("path", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    lines = numbered.join(offsets, ["path", "block"])
    return lines.select(
        "file_name", (F.col("offset") + F.col("idx")).cast("bigint").alias("line_no"), "line", "received_at"
    )


def read_pair_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Typed pair rows from ';'-separated files on disk, fields matched by header name."""
    return read_pairs(read_delivered_files(spark, paths))


def read_pairs(lines: DataFrame) -> DataFrame:
    """Typed pair rows from every delivery; repeated lines and deliveries stay repeated.

    Lines of a delivery without a header line give rows with null fields.
    """
    return _parsed(_data_lines(lines, "left")).select(*PARSED_COLUMNS)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parsed lines of first deliveries with a ``reason``: null when loadable.

    'field_count': the line's field count differs from its header's, or there is no header;
    'bad_id': left_id or right_id, trimmed, is not digits only.
    """
    parsed = _parsed(_data_lines(first_deliveries(lines), "left"))
    reason = F.when(F.col("_n_fields") != F.coalesce("_n_header", F.lit(-1)), F.lit("field_count")).when(
        F.col("left_id").isNull() | F.col("right_id").isNull(), F.lit("bad_id")
    )
    return parsed.withColumn("reason", reason)


def loadable_pairs(lines: DataFrame) -> DataFrame:
    """Rows that ingestion loads: first deliveries, bad lines left out (no write)."""
    return classify_lines(lines).filter(F.col("reason").isNull()).select(*LOADED_COLUMNS)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines of first deliveries that cannot be loaded, with the reason."""
    return classify_lines(lines).filter(F.col("reason").isNotNull()).select(
        "file_name", F.col("row_order").alias("line_no"), "line", "reason"
    )


def delivery_report(lines: DataFrame, late_after_days: int = 2) -> DataFrame:
    """Per delivered file: deliveries, first and last arrival, loaded and rejected lines."""
    arrivals = lines.groupBy("file_name").agg(
        F.countDistinct("received_at").cast("int").alias("deliveries"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    counts = classify_lines(lines).groupBy("file_name").agg(
        F.count("*").cast("bigint").alias("data_lines"),
        F.count_if(F.col("reason").isNull()).cast("bigint").alias("loaded_lines"),
        F.count_if(F.col("reason").isNotNull()).cast("bigint").alias("rejected_lines"),
    )
    report = arrivals.join(counts, "file_name", "left").withColumn("batch_day", batch_day_of(F.col("file_name")))
    deadline = (F.unix_date("batch_day").cast("bigint") + F.lit(late_after_days)) * F.lit(86_400_000_000)
    late = F.when(F.col("batch_day").isNotNull(), F.unix_micros("first_received") > deadline)
    return report.select(
        "file_name", "batch_day", "deliveries", "first_received", "last_received",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("data_lines", "loaded_lines", "rejected_lines")],
        late.alias("late"),
    )


def batch_day_of(file_name: F.Column) -> F.Column:
    """The yyyy-mm-dd date just before '.csv' at the end of a delivered file name, else null."""
    text = F.regexp_extract(file_name, r"(\d{4}-\d{2}-\d{2})\.csv$", 1)
    return F.when(text != "", F.try_to_date(text, "yyyy-MM-dd"))


def similarity_drift_by_batch_day(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per dataset and delivery batch day of loaded pair files: rows, verified-link rate
    and approximate median of each similarity, to spot a source that drifts."""
    loaded = loadable_pairs(lines).withColumn("batch_day", batch_day_of(F.col("file_name")))

    def median(c):
        return F.percentile_approx(F.when(F.col(c).isNotNull() & ~F.isnan(c), F.col(c)), 0.5, accuracy)

    return loaded.groupBy("dataset", "batch_day").agg(
        F.count("*").alias("n_rows"),
        F.avg(F.col("verified").cast("double")).alias("link_rate"),
        median("title_sim").alias("median_title"),
        median("artist_sim").alias("median_artist"),
        median("album_sim").alias("median_album"),
    )


@dataclass(frozen=True)
class IngestPaths:
    root: str

    @property
    def pairs(self) -> str:
        return f"{self.root}/pairs"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def manifest(self) -> str:
        return f"{self.root}/manifest"


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def committed_batches(spark: SparkSession, paths: IngestPaths) -> list[str]:
    manifest = _read_or_none(spark, paths.manifest)
    if manifest is None:
        return []
    return sorted(r[0] for r in manifest.select("load_batch").distinct().collect())


def pending_batch(lines: DataFrame, paths: IngestPaths) -> tuple[DataFrame, str | None]:
    """First deliveries of files not yet committed, and a batch id naming exactly that set."""
    spark = lines.sparkSession
    firsts = first_deliveries(lines)
    manifest = _read_or_none(spark, paths.manifest)
    pending = firsts if manifest is None else firsts.join(manifest.select("file_name"), "file_name", "left_anti")
    ident = pending.select("file_name", "received_at").distinct().agg(
        F.count("*").alias("files"),
        F.sum(F.xxhash64("file_name", "received_at").cast("decimal(38,0)")).alias("h"),
    ).collect()[0]
    if not ident["files"]:
        return pending, None
    return pending, f"b{int(ident['h']) & (2**64 - 1):016x}{ident['files']:08d}"


def write_batch(pending: DataFrame, batch: str, paths: IngestPaths) -> None:
    """Write a batch's loaded rows and quarantined lines (invisible until committed).

    Lines are parsed once for both outputs: the parsed lines are cached for the two
    writes and released afterwards (a lost executor recomputes its part).
    """
    from pyspark import StorageLevel

    classified = classify_lines(pending).withColumn("load_batch", F.lit(batch))
    classified = classified.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = classified.filter(F.col("reason").isNull()).select(*LOADED_COLUMNS, "load_batch")
        (
            loaded.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_batch", "dataset").parquet(paths.pairs)
        )
        rejected = classified.filter(F.col("reason").isNotNull()).select(
            "file_name", F.col("row_order").alias("line_no"), "line", "reason", "load_batch"
        )
        (
            rejected.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_batch").parquet(paths.quarantine)
        )
    finally:
        classified.unpersist()


def commit_batch(pending: DataFrame, batch: str, paths: IngestPaths) -> None:
    """Append the batch's files to the manifest: the single commit point of a load."""
    files = pending.select("file_name", "received_at").distinct().withColumn("load_batch", F.lit(batch))
    files.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(paths.manifest)


def ingest_pair_files(lines: DataFrame, root: str) -> str | None:
    """Load every not yet loaded file's first delivery; returns the committed batch id."""
    paths = IngestPaths(root)
    pending, batch = pending_batch(lines, paths)
    if batch is None:
        return None
    write_batch(pending, batch, paths)
    commit_batch(pending, batch, paths)
    return batch


LOADED_SCHEMA = (
    "file_name string, row_order bigint, left_id bigint, right_id bigint, verified boolean, "
    "title_sim double, artist_sim double, album_sim double, load_batch string, dataset string"
)
QUARANTINE_SCHEMA = "file_name string, line_no bigint, line string, reason string, load_batch string"


def read_ingested(spark: SparkSession, root: str, what: str = "pairs") -> DataFrame:
    """Committed rows of the loaded pair table (``what='pairs'``) or of the quarantine."""
    paths = IngestPaths(root)
    batches = committed_batches(spark, paths)
    path, schema = (paths.pairs, LOADED_SCHEMA) if what == "pairs" else (paths.quarantine, QUARANTINE_SCHEMA)
    if not batches:
        df = spark.createDataFrame([], schema)
    else:
        df = spark.read.schema(schema).parquet(path).filter(F.col("load_batch").isin(batches))
    cols = LOADED_COLUMNS if what == "pairs" else ("file_name", "line_no", "line", "reason")
    return df.select(*cols)
