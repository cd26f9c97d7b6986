"""Experiments on delivered pair files, scoring them with a saved classifier and replacing that by a better one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pairlink.functions.columns import SIMILARITIES, WEIGHT_COLUMNS, count_where, is_usable_value, linear_margin, sigmoid
from pairlink.operators.intervals import with_link_metrics
from pairlink.operators.model import fit_pipeline, model_weights
from pairlink.operators.split import class_sizes, usable_rows
from pairlink.plans.reports import SIZES, first_n_job
from pairlink.sources import pair_files, sinks
from pairlink.sources.storage import materialize

EVALUATION_SCHEMA = (
    "sample_size int, test_set string, train_links bigint, train_non_links bigint, test_links bigint, "
    "test_non_links bigint, tp bigint, tn bigint, fp bigint, fn bigint, accuracy double, precision double, recall double, f1 double"
)
SCORED_SCHEMA = (
    "file_name string, row_order bigint, left_id bigint, right_id bigint, verified boolean, "
    "score double, is_link boolean, load_batch string, dataset string"
)
SCORED_COLUMNS = ("file_name", "dataset", "row_order", "left_id", "right_id", "verified", "score", "is_link")
LINES_PER_FILE = 1 << 32


def in_file_order(rows: DataFrame) -> DataFrame:
    """Replace the line number by a position over all files, by file name and then line.

    Only the names of the files are ranked, not their lines.
    """
    files = rows.select("file_name").distinct()
    files = files.withColumn("file_no", F.row_number().over(Window.orderBy("file_name")).cast("bigint"))
    return rows.join(files, "file_name").withColumn("row_order", F.col("file_no") * LINES_PER_FILE + F.col("row_order")).drop("file_no")


def evaluate_pair_files(lines: DataFrame, out_dir: str, sizes=SIZES, train_set: str = "1_2") -> DataFrame:
    """Train on the first rows of one dataset's files at each size, and test on every dataset.

    Rows are those that loading the files gives. Appends one row per size and dataset to
    ``out_dir``/results, replaces the reports of these runs and saves one model per size. Without
    links or non-links to train on there are no rows and nothing is written.
    """
    # Lines are parsed once; every later step reads the typed rows.
    rows = in_file_order(materialize(usable_rows(pair_files.loadable_pairs(lines).filter("dataset IS NOT NULL")).drop("label"), "file-pairs"))
    classes = {label for (label,) in class_sizes(usable_rows(rows, train_set))}
    if not {0.0, 1.0} <= classes:
        return lines.sparkSession.createDataFrame([], EVALUATION_SCHEMA)
    test_sets = [r[0] for r in usable_rows(rows).select("dataset").distinct().orderBy("dataset").collect()]
    table, _, _ = first_n_job(rows, out_dir, sizes, test_sets, model_per_test=False)
    found = table.select(*[c.split()[0] for c in EVALUATION_SCHEMA.split(", ")])
    sinks.append_results(found, f"{out_dir}/results")
    return found


def score_pair_files(lines: DataFrame, weights: dict[str, float], root: str) -> DataFrame:
    """Score the pairs of files that ``root`` has no decisions for yet, and return all decisions there.

    Works like loading the files: the rows of a batch of new files are written first and count
    once its files are listed as done, so that a stop at any point neither loses nor repeats rows.
    Pairs without a verdict are scored too; only those that lack a similarity are left out.
    """
    paths = pair_files.IngestPaths(root)
    pending, batch = pair_files.pending_batch(lines, paths)
    if batch is not None:
        rows = pair_files.loadable_pairs(pending)
        for similarity in SIMILARITIES:
            rows = rows.filter(is_usable_value(similarity))
        margin = linear_margin(F.lit(weights["intercept"]), [F.lit(weights[w]) for w in WEIGHT_COLUMNS])
        scored = rows.withColumn("score", sigmoid(margin)).withColumn("is_link", F.col("score") > F.lit(weights["threshold"]))
        (
            scored.select(*SCORED_COLUMNS, F.lit(batch).alias("load_batch")).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("load_batch", "dataset").parquet(paths.pairs)
        )
        pair_files.commit_batch(pending, batch, paths)
    done = pair_files.committed_batches(lines.sparkSession, paths)
    if not done:
        return lines.sparkSession.createDataFrame([], SCORED_SCHEMA).select(*SCORED_COLUMNS)
    stored = lines.sparkSession.read.schema(SCORED_SCHEMA).parquet(paths.pairs)
    return stored.filter(F.col("load_batch").isin(done)).select(*SCORED_COLUMNS)


PROMOTION_SCHEMA = (
    "dataset string, links bigint, non_links bigint, saved_tp bigint, saved_fp bigint, saved_f1 double, "
    "new_tp bigint, new_fp bigint, new_f1 double, promoted boolean"
)


def link_f1(counts: DataFrame, model: str) -> DataFrame:
    """Add a model's F1 from its tp and fp and the number of links."""
    cells = counts.withColumns({"tp": F.col(f"{model}_tp"), "fp": F.col(f"{model}_fp"), "fn": F.col("links") - F.col(f"{model}_tp")})
    return with_link_metrics(cells).withColumnRenamed("f1", f"{model}_f1").drop("tp", "fp", "fn", "precision", "recall")


def retrain_and_promote(pairs: DataFrame, lines: DataFrame, saved: dict[str, float], out_dir: str) -> DataFrame:
    """Train on all complete pairs, and keep the new classifier if it links delivered pairs better.

    Both classifiers are tested on the delivered files in one pass. The new one is saved to
    ``out_dir``/model, over any earlier one, only if its F1 over all of them is higher. Returns
    one row per dataset; none, and nothing is saved, if there are no links or no non-links to train on.
    """
    rows = usable_rows(pairs)
    if not {0.0, 1.0} <= {label for (label,) in class_sizes(rows)}:
        return pairs.sparkSession.createDataFrame([], PROMOTION_SCHEMA)
    fitted = fit_pipeline(rows.select("label", *SIMILARITIES))
    tested = usable_rows(pair_files.loadable_pairs(lines).filter("dataset IS NOT NULL"))
    link, sums = F.col("label") == 1.0, []
    for name, weights in (("saved", saved), ("new", model_weights(fitted))):
        margin = linear_margin(F.lit(weights["intercept"]), [F.lit(weights[w]) for w in WEIGHT_COLUMNS])
        says = sigmoid(margin) > F.lit(weights["threshold"])
        sums += [count_where(link & says).alias(f"{name}_tp"), count_where(~link & says).alias(f"{name}_fp")]
    counted = materialize(tested.groupBy("dataset").agg(count_where(link).alias("links"), count_where(~link).alias("non_links"), *sums), "promotion")
    pooled = counted.agg(*[F.sum(c).alias(c) for c in counted.columns if c != "dataset"])
    both = link_f1(link_f1(pooled, "saved"), "new").first()
    promoted = (both["new_f1"] or 0.0) > (both["saved_f1"] or 0.0)
    if promoted:
        sinks.save_model(fitted, f"{out_dir}/model")
    found = link_f1(link_f1(counted, "saved"), "new").withColumn("promoted", F.lit(promoted))
    return found.select(*[c.split()[0] for c in PROMOTION_SCHEMA.split(", ")])
