"""Whole jobs: evaluate, report, append results and save models.

Each job reads the pair table once per pass it needs (samples, evaluation), keeps
pair rows on the executors, and writes small result tables:

* results folders: ';'-separated, appended, read back with a declared schema;
* reports: long (keys, section, name, value) tables with dynamic partition
  overwrite, so a rerun replaces exactly its own reports;
* models: Spark ML pipeline directories, overwritten.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlink.functions.columns import SIMILARITIES, WEIGHT_COLUMNS, link_decision, sigmoid
from pairlink.operators import curves, metrics, model
from pairlink.operators.split import usable_rows
from pairlink.plans import experiments as ex
from pairlink.sources import sinks
from pairlink.sources.storage import together

SIZES = (100, 500, 1000)

# Share of rows the curve bucket bounds are sketched from when scoring is expensive.
BOUNDS_SAMPLE = 0.05
DATASETS = ("1_2", "1_3", "1_4", "1_5")

REPORT_SCHEMA = (
    "section string, name string, value double, train_set string, test_set string, sample_size int"
)


def tag_runs(results: DataFrame, runs: Sequence[ex.RunSpec]) -> DataFrame:
    """Attach each run's split method, size and train/test sets (a small broadcast table)."""
    spark = results.sparkSession
    tags = spark.createDataFrame(
        [
            (r.run_id, r.fit.sample.method, r.fit.sample.sample_size, r.fit.sample.train_set, r.test_set)
            for r in runs
        ],
        "run_id bigint, split_method string, sample_size int, train_set string, test_set string",
    )
    return results.join(F.broadcast(tags), "run_id")


def run_report_rows(table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Long report rows of evaluated runs: split counts, weights, threshold, confusion,
    metrics and the ROC and PR points of the 0/1 decision."""
    full = metrics.with_weighted_metrics(metrics.with_micro_metrics(table))
    items = [
        ("split", "train_links", "train_links"), ("split", "train_non_links", "train_non_links"),
        ("split", "test_links", "test_links"), ("split", "test_non_links", "test_non_links"),
        ("weight", "intercept", "intercept"), ("weight", "title_sim", "w_title"),
        ("weight", "artist_sim", "w_artist"), ("weight", "album_sim", "w_album"),
        ("threshold", "threshold", "threshold"),
        ("confusion", "tp", "tp"), ("confusion", "tn", "tn"), ("confusion", "fp", "fp"), ("confusion", "fn", "fn"),
        ("metric", "accuracy", "accuracy"), ("metric", "precision", "precision"),
        ("metric", "recall", "recall"), ("metric", "f1", "f1"),
        ("metric", "micro_precision", "micro_precision"), ("metric", "micro_recall", "micro_recall"),
        ("metric", "micro_f1", "micro_f1"),
        ("metric", "weighted_precision", "weighted_precision"), ("metric", "weighted_recall", "weighted_recall"),
        ("metric", "weighted_f1", "weighted_f1"), ("metric", "weighted_tpr", "weighted_tpr"),
        ("metric", "weighted_fpr", "weighted_fpr"),
    ]
    values = sinks.unpivot_metrics(full, keys, items)
    return values.unionByName(sinks.decision_curve_points(full, keys))


def first_n_job(pairs: DataFrame, out_dir: str, sizes, test_sets, model_per_test: bool = True) -> tuple[DataFrame, ex.ExperimentResult, list]:
    """Train on the first rows of 1_2 at each size, evaluate on each test set, write reports and models."""
    rows = usable_rows(pairs)
    runs, run_id = [], 1
    for size in sizes:
        fit = ex.FitSpec(ex.SampleSpec("first_n", "1_2", size), 10, 0.0)
        for t in test_sets:
            runs.append(ex.RunSpec(run_id, fit, t))
            run_id += 1
    res = ex.run_experiments(rows, runs)
    table = tag_runs(res.results, runs)
    keys = ["train_set", "test_set", "sample_size"]
    sinks.write_long_report(run_report_rows(table, keys), f"{out_dir}/reports", keys)
    save_models({f"{r.test_set}/{r.fit.key}" if model_per_test else r.fit.key: res.models[r.fit.key] for r in runs}, f"{out_dir}/models")
    return table, res, runs


def save_models(models: dict[str, PipelineModel], folder: str) -> dict[str, str]:
    """Save several fitted pipelines side by side (each save is a few small jobs)."""
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(models)))) as pool:
        paths = pool.map(lambda kv: (kv[0], sinks.save_model(kv[1], f"{folder}/{kv[0]}")), models.items())
        return dict(paths)


def holdout_first_n_report(pairs: DataFrame, out_dir: str, sizes=SIZES) -> DataFrame:
    """First-N holdout on 1_2 at each size: train on the first rows per class, test the rest.

    Writes one report per size (replacing that size's earlier report) and saves the
    model per size. Returns one row per size.
    """
    table, _, _ = first_n_job(pairs, out_dir, sizes, ["1_2"])
    return table.select(
        "sample_size", "train_links", "train_non_links", "test_links", "test_non_links",
        "intercept", *WEIGHT_COLUMNS, "tp", "tn", "fp", "fn", "accuracy",
    )


def transfer_first_n_report(pairs: DataFrame, out_dir: str, sizes=SIZES) -> DataFrame:
    """First-N sample of 1_2 at each size; one model per size tests every row of 1_3, 1_4, 1_5."""
    table, _, _ = first_n_job(pairs, out_dir, sizes, ["1_3", "1_4", "1_5"])
    return table.select("sample_size", "test_set", "test_links", "test_non_links", "tp", "tn", "fp", "fn")


def run_all_first_n(pairs: DataFrame, out_dir: str, sizes=SIZES) -> DataFrame:
    """Holdout and the three transfers at every size: twelve evaluations from three fits.

    A model is saved for each test set and size, so that each evaluation has its own.
    """
    table, _, _ = first_n_job(pairs, out_dir, sizes, DATASETS)
    return table.select(
        "sample_size", "train_set", "test_set", "test_links", "test_non_links",
        "tp", "tn", "fp", "fn", "accuracy", "precision", "recall", "f1",
    )


SWEEP_COLUMNS = (
    "run_id", "split_method", "sample_size", "train_set", "test_set",
    "train_links", "train_non_links", "test_links", "test_non_links",
    "tp", "tn", "fp", "fn", "precision", "recall", "f1", "accuracy",
)

SWEEP_SCHEMA = (
    "run_id bigint, split_method string, sample_size int, train_set string, test_set string, "
    "train_links bigint, train_non_links bigint, test_links bigint, test_non_links bigint, "
    "tp bigint, tn bigint, fp bigint, fn bigint, precision double, recall double, f1 double, accuracy double"
)


def evaluate_sweep(pairs: DataFrame, grid: DataFrame, out_dir: str) -> DataFrame:
    """Every run of an experiment grid; runs sharing a sample share one model.

    Appends the result rows to ``out_dir/results`` and returns them as read back.
    """
    runs = ex.runs_from_table(grid)
    res = ex.run_experiments(usable_rows(pairs), runs)
    table = tag_runs(res.results, runs).select(*SWEEP_COLUMNS)
    path = f"{out_dir}/results"
    sinks.append_results(table, path)
    return sinks.read_results(pairs.sparkSession, path, SWEEP_SCHEMA)


RANDOM_SWEEP_SCHEMA = (
    "sample double, trainingdata string, testdata string, "
    "precision double, recall double, accuracy double, fmeasure double"
)


def random_split_sweep(
    pairs: DataFrame, out_dir: str, sizes=SIZES, seed: int = 12345, reg_grid=(0.3, 0.1, 0.01)
) -> DataFrame:
    """Seeded random splits at each size: six scenarios, results appended to a folder.

    Also writes the confusion matrix and decision ROC points of the pooled scenario
    and runs the three-fold penalty search on each pooled training sample.
    """
    rows = usable_rows(pairs)
    runs, run_id = [], 1
    scenarios = [(ex.POOL, ex.POOL), ("1_2", "1_2"), ("1_2", "1_3"), ("1_2", "1_4"), ("1_2", "1_5"), ("1_2", ex.POOL)]
    for size in sizes:
        for train_set, test_set in scenarios:
            fit = ex.FitSpec(ex.SampleSpec("random", train_set, size, seed), 10, 0.0)
            runs.append(ex.RunSpec(run_id, fit, test_set))
            run_id += 1
    res = ex.run_experiments(rows, runs)
    table = tag_runs(res.results, runs)
    results = table.select(
        (F.col("sample_size") / 2.0).alias("sample"),
        F.col("train_set").alias("trainingdata"),
        F.col("test_set").alias("testdata"),
        "precision", "recall", "accuracy", F.col("f1").alias("fmeasure"),
    )
    path = f"{out_dir}/results"
    sinks.append_results(results, path)

    pooled = table.filter((F.col("train_set") == ex.POOL) & (F.col("test_set") == ex.POOL))
    matrix = metrics.confusion_matrix(pooled, ["sample_size"])
    sinks.write_long_report(matrix, f"{out_dir}/pooled_confusion_matrix", ["sample_size"])
    roc = sinks.decision_curve_points(pooled, ["sample_size"]).filter(F.col("section") == "roc")
    sinks.write_long_report(roc, f"{out_dir}/pooled_roc", ["sample_size"])

    def search(size):
        key = ex.SampleSpec("random", ex.POOL, size, seed).key
        sample = res.samples.filter(F.col("sample_id") == key).drop("sample_id")
        grid_table, _ = model.cross_validate(model.fold_by_hash(sample, 3, seed), reg_grid, max_iter=10)
        return grid_table.withColumn("sample_size", F.lit(size))

    # Each search is a chain of small Spark jobs on a checkpointed sample; run them side by side.
    with ThreadPoolExecutor(max_workers=len(sizes)) as pool:
        tuning = list(pool.map(search, sizes))
    out = tuning[0]
    for t in tuning[1:]:
        out = out.unionByName(t)
    sinks.write_long_report(out, f"{out_dir}/pooled_penalty_search", ["sample_size"])
    return sinks.read_results(pairs.sparkSession, path, RANDOM_SWEEP_SCHEMA)


def _tested_under_models(pairs: DataFrame, models: DataFrame) -> DataFrame:
    """Complete rows tagged with each test set they belong to (own dataset, pool), scored by every model."""
    rows = usable_rows(pairs).select("dataset", "label", *SIMILARITIES)
    tagged = rows.withColumn("test_set", F.explode(F.array(F.col("dataset"), F.lit(ex.POOL))))
    return model.with_each_model(tagged, models)


def write_results(pairs: DataFrame, models: DataFrame, out_dir: str) -> DataFrame:
    """Per stored model and test set (each dataset and the pool): precision, recall,
    accuracy, F-measure appended to a ';'-separated results folder; returns it read back."""
    scored = _tested_under_models(pairs, models)
    counts = metrics.with_binary_metrics(metrics.confusion_counts(scored, ["model_id", "test_set"]))
    info = models.select("model_id", "sample_size", "train_set")
    out = counts.join(F.broadcast(info), "model_id").select(
        F.col("sample_size").cast("double").alias("sample"),
        F.col("train_set").alias("trainingdata"),
        F.col("test_set").alias("testdata"),
        "model_id", "precision", "recall", "accuracy", F.col("f1").alias("fmeasure"),
    )
    path = f"{out_dir}/results"
    sinks.append_results(out, path)
    return sinks.read_results(pairs.sparkSession, path, sinks.RESULTS_SCHEMA)


MODEL_REPORT_SCHEMA = "section string, name string, value double, model_id bigint"


def write_model_reports(pairs: DataFrame, models: DataFrame, out_dir: str) -> DataFrame:
    """Each stored model's report on its own training set, as a long table partitioned
    by model; a rerun replaces only the models it writes. Returns the stored rows."""
    scored = _tested_under_models(pairs, models)
    scored = scored.join(F.broadcast(models.select("model_id", "train_set")), "model_id")
    scored = scored.filter(F.col("test_set") == F.col("train_set"))
    counts = metrics.with_weighted_metrics(
        metrics.with_binary_metrics(metrics.confusion_counts(scored, ["model_id"]))
    )
    wide = counts.join(F.broadcast(models.select("model_id", "intercept", *WEIGHT_COLUMNS, "threshold")), "model_id")
    items = [
        ("weight", "intercept", "intercept"), ("weight", "title_sim", "w_title"),
        ("weight", "artist_sim", "w_artist"), ("weight", "album_sim", "w_album"),
        ("threshold", "threshold", "threshold"),
        ("confusion", "tp", "tp"), ("confusion", "tn", "tn"), ("confusion", "fp", "fp"), ("confusion", "fn", "fn"),
        ("metric", "accuracy", "accuracy"), ("metric", "precision", "precision"),
        ("metric", "recall", "recall"), ("metric", "f1", "f1"),
        ("metric", "weighted_precision", "weighted_precision"), ("metric", "weighted_recall", "weighted_recall"),
        ("metric", "weighted_f1", "weighted_f1"), ("metric", "weighted_fpr", "weighted_fpr"),
    ]
    report = sinks.unpivot_metrics(wide, ["model_id"], items)
    path = f"{out_dir}/reports"
    sinks.write_long_report(report, path, ["model_id"])
    stored = sinks.read_long_report(pairs.sparkSession, path, MODEL_REPORT_SCHEMA)
    return stored.select("model_id", "section", "name", "value")


def scored_once(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Each distinct combination of dataset, label and similarities, scored by every model.

    ``copies`` says how many rows have it. The shuffle that counts them also deals the rows
    out evenly, so that a task scores a small part of the table, however large its files are.
    """
    alike = ("dataset", "label", *SIMILARITIES)
    counted = together(rows.select(*alike), *alike).groupBy(*alike).agg(F.count("*").alias("copies"))
    return model.with_each_model(counted, models, spread_first=False)


def saved_model_evaluation(pairs: DataFrame, models: DataFrame) -> DataFrame:
    """Confusion cells, link-class metrics and exact ROC area of every stored model on every dataset.

    The decision is a function of the margin, so the confusion cells come from the
    same per-(model, dataset, margin) counts as the ROC area: one scoring pass.
    """
    rows = usable_rows(pairs).select("dataset", "label", *SIMILARITIES)
    scored = scored_once(rows, models).withColumnRenamed("threshold", "cutoff")
    # Bucket bounds only balance the work: sketch them from a sample, scored alike.
    sketch = model.with_each_model(rows.sample(fraction=BOUNDS_SAMPLE, seed=17), models)
    points, _ = curves.cumulative_counts(
        scored, ["model_id", "dataset", "cutoff"], "margin", "label",
        bounds_from=sketch.withColumnRenamed("threshold", "cutoff"), copies="copies",
    )
    predicted = link_decision(sigmoid("threshold"), F.col("cutoff")) == 1.0

    def cells(cond, col):
        return F.coalesce(F.sum(F.when(cond, F.col(col))), F.lit(0)).cast("bigint")

    per_group = points.groupBy("model_id", "dataset").agg(
        cells(predicted, "pos").alias("tp"),
        cells(~predicted, "neg").alias("tn"),
        cells(predicted, "neg").alias("fp"),
        cells(~predicted, "pos").alias("fn"),
        F.sum(F.col("neg") * (F.col("cum_pos") - F.col("pos") / 2.0)).alias("_area"),
        F.first("P").alias("_links"),
        F.first("N").alias("_non_links"),
    )
    counts = metrics.with_binary_metrics(
        per_group.withColumn("n", F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))
    )
    return counts.select(
        "model_id", "dataset", "n", "tp", "tn", "fp", "fn", "precision", "recall", "f1", "accuracy",
        F.try_divide(F.col("_area"), (F.col("_links") * F.col("_non_links")).cast("double")).alias("roc_auc"),
    )


def _renamed_copy(fitted: PipelineModel, suffix: str) -> PipelineModel:
    """A copy of an assembler + classifier pipeline writing to suffixed output columns."""
    copy = fitted.copy()
    assembler, lr = copy.stages[0], copy.stages[-1]
    assembler.setOutputCol(f"features{suffix}")
    lr.setFeaturesCol(f"features{suffix}")
    lr.setRawPredictionCol(f"raw{suffix}").setProbabilityCol(f"prob{suffix}").setPredictionCol(f"pred{suffix}")
    return copy


def load_model_and_score(pairs: DataFrame, sample: DataFrame, model_dir: str) -> DataFrame:
    """Fit on a sample, save, reload, and score every complete pair with the reloaded model.

    Both the fitted and the reloaded model score each row in the same pass (no join);
    ``same_as_saved`` is true where margin and decision agree exactly.
    """
    from pyspark.ml.functions import vector_to_array

    fitted = model.fit_pipeline(sample)
    path = sinks.save_model(fitted, f"{model_dir}/pipeline")
    reloaded = sinks.load_model(path)
    rows = usable_rows(pairs).select("dataset", "row_order", "left_id", "right_id", "label", *SIMILARITIES)
    both = _renamed_copy(reloaded, "_after").transform(_renamed_copy(fitted, "_before").transform(rows))
    margin_before = vector_to_array("raw_before")[1]
    margin = vector_to_array("raw_after")[1]
    same = (margin == margin_before) & (F.col("pred_after") == F.col("pred_before"))
    return both.select(
        "dataset", "row_order", "left_id", "right_id", "label",
        margin.alias("margin"), vector_to_array("prob_after")[1].alias("score"),
        F.col("pred_after").alias("prediction"), same.alias("same_as_saved"),
    )


SAVED_MODELS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("train_links", T.LongType()),
        T.StructField("train_non_links", T.LongType()),
        *[T.StructField(c, T.DoubleType()) for c in ("intercept", *WEIGHT_COLUMNS, "threshold")],
    ]
)


def save_experiment_models(pairs: DataFrame, grid: DataFrame, out_dir: str) -> DataFrame:
    """Fit each distinct model of an experiment grid once and save it (overwriting).

    Returns one row per saved model with the weights read back from the saved copy.
    """
    runs = ex.runs_from_table(grid)
    rows = usable_rows(pairs)
    specs = list({r.fit.sample.key: r.fit.sample for r in runs}.values())
    samples = ex.draw_samples(rows, specs)
    counts = ex.sample_class_counts(samples)
    fits = list({r.fit.key: r.fit for r in runs}.values())
    fitted = ex.fit_models(samples, fits, counts)
    out = []
    for f in fits:
        name = f"{f.sample.method}_{f.sample.train_set}_{f.sample.sample_size}"
        # The folder is named by all that tells fits apart, so that none replaces another.
        path = sinks.save_model(fitted[f.key], f"{out_dir}/{f.key}")
        w = model.model_weights(sinks.load_model(path))
        links, non_links = counts[f.sample.key]
        out.append((name, path, links, non_links, *[w[c] for c in ("intercept", *WEIGHT_COLUMNS, "threshold")]))
    return pairs.sparkSession.createDataFrame(out, SAVED_MODELS_SCHEMA)


def model_disagreement(pairs: DataFrame, models: DataFrame, model_a: str, model_b: str) -> DataFrame:
    """Per dataset, how often two stored models are right or wrong together (McNemar cells).

    Both models score each complete pair in the same projection: one pass, no join.
    """
    picked = {}
    for name in (model_a, model_b):
        row = models.filter(F.col("model_name") == name).orderBy("model_id").limit(1).collect()
        if not row:
            raise ValueError(f"no stored model named {name}")
        picked[name] = row[0]
    rows = usable_rows(pairs)

    def right(r):
        margin = F.lit(r["intercept"])
        for w, x in zip(WEIGHT_COLUMNS, SIMILARITIES, strict=True):
            margin = margin + F.lit(r[w]) * F.col(x)
        return link_decision(sigmoid(margin), r["threshold"]) == F.col("label")

    a, b = right(picked[model_a]), right(picked[model_b])
    out = rows.groupBy("dataset").agg(
        F.count("*").alias("n"),
        F.count_if(a & b).cast("bigint").alias("both_right"),
        F.count_if(a & ~b).cast("bigint").alias("only_a_right"),
        F.count_if(~a & b).cast("bigint").alias("only_b_right"),
        F.count_if(~a & ~b).cast("bigint").alias("both_wrong"),
    )
    return out.select(
        "dataset", F.lit(model_a).alias("model_a"), F.lit(model_b).alias("model_b"),
        "n", "both_right", "only_a_right", "only_b_right", "both_wrong",
    )


def threshold_for_precision(pairs: DataFrame, models: DataFrame, target: float = 0.9) -> DataFrame:
    """Per stored model and dataset: the smallest threshold whose link precision reaches ``target``.

    A pair is a link when its probability is above the threshold, as in the stored models;
    the candidates are the probabilities that occur. Where none reaches the target, the row
    has nulls.
    """
    rows = usable_rows(pairs).select("dataset", "label", *SIMILARITIES)
    sketch = model.with_each_model(rows.sample(fraction=BOUNDS_SAMPLE, seed=17), models)
    return curves.lowest_threshold(model.with_each_model(rows, models), ["model_id", "dataset"], target, bounds_from=sketch)


def seed_spread_sweep(
    pairs: DataFrame, sizes=SIZES, seeds=(12345, 12346, 12347, 12348, 12349), dataset: str = "1_2"
) -> DataFrame:
    """Random-split holdout on one dataset repeated over seeds: mean and spread of
    precision, recall and F1 per size, to show how noisy a learning curve is."""
    rows = usable_rows(pairs)
    runs, run_id = [], 1
    for size in sizes:
        for seed in seeds:
            fit = ex.FitSpec(ex.SampleSpec("random", dataset, size, seed), 10, 0.0)
            runs.append(ex.RunSpec(run_id, fit, dataset))
            run_id += 1
    res = ex.run_experiments(rows, runs)
    table = tag_runs(res.results, runs)
    return table.groupBy("sample_size").agg(
        F.count("*").cast("int").alias("runs"),
        F.avg("precision").alias("mean_precision"),
        F.stddev_samp("precision").alias("sd_precision"),
        F.avg("recall").alias("mean_recall"),
        F.stddev_samp("recall").alias("sd_recall"),
        F.avg("f1").alias("mean_f1"),
        F.stddev_samp("f1").alias("sd_f1"),
    )


def stored_model_calibration(pairs: DataFrame, models: DataFrame, bins: int = 10) -> DataFrame:
    """Per stored model, dataset and probability bin: pairs, mean probability and
    observed link rate, to judge whether saved models' scores read as probabilities."""
    from pairlink.operators.matchers import score_bin

    rows = usable_rows(pairs).select("dataset", "label", *SIMILARITIES)
    scored = model.with_each_model(rows, models)
    return scored.groupBy("model_id", "dataset", score_bin("score", bins).alias("bin")).agg(
        F.count("*").alias("n"), F.avg("score").alias("mean_score"), F.avg("label").alias("link_rate")
    )


def penalty_grid_holdout(
    pairs: DataFrame, reg_grid=(0.0, 0.3, 0.1, 0.01), size: int = 1000, dataset: str = "1_2"
) -> DataFrame:
    """Holdout quality of the first-N model refitted at each penalty of a tuning grid,
    next to the unpenalised one, to show what tuning would change. One shared sample,
    one fit per penalty, one evaluation pass."""
    rows = usable_rows(pairs)
    sample = ex.SampleSpec("first_n", dataset, size)
    runs = [ex.RunSpec(i + 1, ex.FitSpec(sample, 10, float(r)), dataset) for i, r in enumerate(reg_grid)]
    res = ex.run_experiments(rows, runs)
    grid = pairs.sparkSession.createDataFrame(
        [(r.run_id, r.fit.reg_param) for r in runs], "run_id bigint, reg_param double"
    )
    return res.results.join(F.broadcast(grid), "run_id").select(
        "reg_param", "test_links", "test_non_links", "tp", "tn", "fp", "fn", "precision", "recall", "f1", "accuracy"
    )
