"""Ready-to-run jobs over the stored tables.

Each job takes a SparkSession and the folder holding the stored tables
(``link_pairs``, ``pair_lines``, ``matcher_scores``, ``link_models``,
``experiment_runs``, ``source_records``, one Parquet dataset each) and returns a DataFrame. Jobs that
write (reports, results folders, models, loaded files, stream sinks) put their output in
``out_dir`` and return what they read back; without it, in a fresh folder under the
session's ``spark.checkpoint.dir``. A later call with the same ``out_dir`` goes on from
there: results are appended, reports and models replaced, loaded files skipped and
streams resumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pairlink.functions.columns import SIMILARITIES, WEIGHT_COLUMNS
from pairlink.operators import (
    calibration, curves, intervals, match_weights as weighing, matchers, metrics, model, prepare, profile, record_links, recordings, review, split,
)
from pairlink.plans import comparison, delivered, reports
from pairlink.plans import experiments as ex
from pairlink.sources import pair_files, storage
from pairlink.sources.tables import (
    read_experiment_runs,
    read_link_models,
    read_matcher_scores,
    read_pair_lines,
    read_pairs_table,
    read_source_records,
)

DATASETS = ("1_2", "1_3", "1_4", "1_5")
SIZES = (100, 500, 1000)

EVAL_COLUMNS = (
    "train_set", "test_set", "test_links", "test_non_links",
    "tp", "tn", "fp", "fn", "precision", "recall", "f1", "accuracy",
)


def _pairs(spark, tables_dir):
    return read_pairs_table(spark, tables_dir)


def _usable(spark, tables_dir):
    return split.usable_rows(read_pairs_table(spark, tables_dir))


# ---------------------------------------------------------------- preparation


def encode_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair with its numeric label (1.0 link, 0.0 non-link, null unknown)."""
    return prepare.encode_label(_pairs(spark, tables_dir)).select(
        "dataset", "row_order", "left_id", "right_id", "verified", "label"
    )


def select_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys, numeric label and the three similarities, bound by name."""
    return prepare.select_features(_pairs(spark, tables_dir))


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only pairs with a verdict and all three similarities (no NaN), labelled."""
    return prepare.drop_incomplete(_pairs(spark, tables_dir))


def filter_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete pairs verified as links."""
    return prepare.filter_class(_pairs(spark, tables_dir), 1.0)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete pairs with [title, artist, album] similarity vectors."""
    return prepare.assemble_features(_pairs(spark, tables_dir))


def union_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored pair table pooled with the pairs parsed from delivered files."""
    files = pair_files.loadable_pairs(read_pair_lines(spark, tables_dir))
    return prepare.union_datasets({"table": _pairs(spark, tables_dir), "files": files})


def preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 pairs in file order."""
    return prepare.preview(_pairs(spark, tables_dir), 20)


def dedupe_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pair table without exact repeated rows."""
    return prepare.dedupe_pairs(_pairs(spark, tables_dir))


def conflicting_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs listed both as a link and as a non-link in one dataset."""
    return prepare.conflicting_verdicts(_pairs(spark, tables_dir))


def pair_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset data-quality counts."""
    return profile.pair_quality_report(_pairs(spark, tables_dir))


# ---------------------------------------------------------------- splits and counts


def split_first_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 500 rows of each class of 1_2 train, the rest test."""
    return split.split_first_n(_pairs(spark, tables_dir), "1_2", 1000)


def split_random(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded stratified split of 1_2, about 500 training rows per class."""
    return split.split_random(_pairs(spark, tables_dir), "1_2", 500, 12345)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete pairs, links and non-links per dataset and pooled."""
    return split.class_counts(_pairs(spark, tables_dir))


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the first-N split of 1_2 (500 per class) by split and class."""
    return split.split_counts(split.split_first_n(_pairs(spark, tables_dir), "1_2", 1000))


# ---------------------------------------------------------------- profiles


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.feature_stats(_pairs(spark, tables_dir))


def similarity_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.similarity_histogram(_pairs(spark, tables_dir))


def approx_similarity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_similarity_quantiles(_pairs(spark, tables_dir))


def approx_distinct_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.approx_distinct_records(_pairs(spark, tables_dir))


def hot_left_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.hot_left_records(_pairs(spark, tables_dir), 10)


def block_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.block_size_distribution(_pairs(spark, tables_dir))


# ---------------------------------------------------------------- matcher decisions


def _scores(spark, tables_dir):
    return read_matcher_scores(spark, tables_dir)


def _matcher_counts(spark, tables_dir):
    return metrics.matcher_confusion_counts(_scores(spark, tables_dir))


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TP, TN, FP, FN of each matcher's decisions per dataset."""
    return _matcher_counts(spark, tables_dir).select("matcher", "dataset", "n", "tp", "tn", "fp", "fn")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four (label, prediction) cells per matcher and dataset."""
    return metrics.confusion_matrix(_matcher_counts(spark, tables_dir), ["matcher", "dataset"])


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = metrics.with_binary_metrics(_matcher_counts(spark, tables_dir))
    return out.select("matcher", "dataset", "precision", "recall", "f1", "accuracy")


def micro_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = metrics.with_micro_metrics(_matcher_counts(spark, tables_dir))
    return out.select("matcher", "dataset", "accuracy", "micro_precision", "micro_recall", "micro_f1")


def weighted_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = metrics.with_weighted_metrics(_matcher_counts(spark, tables_dir))
    return out.select(
        "matcher", "dataset", "weighted_precision", "weighted_recall", "weighted_f1", "weighted_tpr", "weighted_fpr"
    )


# ---------------------------------------------------------------- matcher scores and curves

_BY = ["matcher", "dataset"]


def _labelled_scores(spark, tables_dir):
    """One row per score_id, labelled; and the raw labelled scan for sketching bounds."""
    raw = _scores(spark, tables_dir).select(*_BY, "verified", "score").withColumn(
        "label", F.col("verified").cast("double")
    )
    once = metrics.one_row_per_score(_scores(spark, tables_dir), [*_BY, "verified", "score"])
    return once.withColumn("label", F.col("verified").cast("double")), raw


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    once, raw = _labelled_scores(spark, tables_dir)
    return curves.roc_curve(once, _BY, "score", "label", bounds_from=raw)


def pr_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    once, raw = _labelled_scores(spark, tables_dir)
    return curves.pr_curve(once, _BY, "score", "label", bounds_from=raw)


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    once, raw = _labelled_scores(spark, tables_dir)
    return curves.roc_auc(once, _BY, "score", "label", bounds_from=raw)


def approx_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    once, _ = _labelled_scores(spark, tables_dir)
    return curves.approx_roc_auc(once, _BY, "score", "label")


def threshold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    once, raw = _labelled_scores(spark, tables_dir)
    return curves.threshold_summary(once, _BY, "score", "label", bounds_from=raw)


def best_f1_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    once, raw = _labelled_scores(spark, tables_dir)
    summary = curves.threshold_summary(once, _BY, "score", "label", bounds_from=raw)
    return curves.best_f1_threshold(summary, _BY)


def decision_roc_pr_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC and PR points of each matcher's 0/1 decision per dataset."""
    raw = metrics.decision_labels(_scores(spark, tables_dir).select(*_BY, "verified", "decision"))
    once = metrics.one_row_per_score(_scores(spark, tables_dir), [*_BY, "verified", "decision"])
    return curves.decision_curves(metrics.decision_labels(once), _BY, "prediction", "label", bounds_from=raw)


def matcher_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matchers.matcher_leaderboard(_scores(spark, tables_dir))


def calibration_bins(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matchers.calibration_bins(_scores(spark, tables_dir))


def late_arrival_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matchers.late_arrival_summary(_scores(spark, tables_dir))


def weekly_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matchers.weekly_score_drift(_scores(spark, tables_dir))


def hardest_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return matchers.hardest_errors(_scores(spark, tables_dir), 20)


# ---------------------------------------------------------------- delivered files


def read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed pair rows parsed from every delivered pair file."""
    return pair_files.read_pairs(read_pair_lines(spark, tables_dir))


def quarantine_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_files.quarantined_lines(read_pair_lines(spark, tables_dir))


def delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pair_files.delivery_report(read_pair_lines(spark, tables_dir))


def ingest_pair_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load first deliveries into a fresh partitioned pair table and read it back."""
    root = out_dir or storage.fresh_dir(spark, "pair-table")
    pair_files.ingest_pair_files(read_pair_lines(spark, tables_dir), root)
    return pair_files.read_ingested(spark, root, "pairs")


# ---------------------------------------------------------------- models


def _first_n_sample(spark, tables_dir, dataset="1_2", size=1000) -> DataFrame:
    rows = _usable(spark, tables_dir).filter(F.col("dataset") == dataset)
    sample = storage.materialize(split.first_rows_per_class(rows, size // 2).drop("rn").repartition(1), "sample")
    model.check_trainable(sample)
    return sample


def fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression on assembled vectors of the first-N sample of 1_2, 10 iterations."""
    from pyspark.ml.feature import VectorAssembler

    sample = _first_n_sample(spark, tables_dir)
    vectors = VectorAssembler(inputCols=list(SIMILARITIES), outputCol="features").transform(sample)
    lr = model.fit_logistic(vectors.select("label", "features"), max_iter=10, reg_param=0.0)
    extra = spark.createDataFrame(
        [("iterations", float(lr.summary.totalIterations)), ("threshold", float(lr.getThreshold()))],
        model.TERM_SCHEMA,
    )
    return model.coefficient_table(spark, lr).unionByName(extra)


def fit_logistic_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights at the log-loss optimum on the first-N sample of 1_2 (500 per class)."""
    sample = _first_n_sample(spark, tables_dir)
    fitted = model.fit_pipeline(sample, SIMILARITIES, max_iter=1000, reg_param=0.0, tol=1e-12)
    return model.coefficient_table(spark, fitted)


def fit_scoring_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembler + classifier fitted as one pipeline on the first-N sample of 1_2."""
    sample = _first_n_sample(spark, tables_dir)
    fitted = model.fit_pipeline(sample, SIMILARITIES, max_iter=10, reg_param=0.0)
    return model.coefficient_table(spark, fitted).unionByName(model.parameter_table(spark, fitted))


def cross_validate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-fold penalty search on the pooled random sample (500 per class), best refitted."""
    rows = _usable(spark, tables_dir)
    spec = ex.SampleSpec("random", ex.POOL, 1000, 12345)
    sample = ex.draw_samples(rows, [spec]).drop("sample_id")
    table, best = model.cross_validate(model.fold_by_hash(sample, 3, 12345), max_iter=10)
    w = model.model_weights(best)
    for c in ("intercept", *WEIGHT_COLUMNS):
        table = table.withColumn(c, F.when(F.col("is_best"), F.lit(w[c])))
    return table


def cross_validate_converged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean held-out ROC area per penalty over three rank-based folds of the first-N sample."""
    sample = _first_n_sample(spark, tables_dir)
    folded = storage.materialize(model.fold_by_rank(sample, 3))
    table, _ = model.cross_validate(folded, max_iter=1000, tol=1e-12)
    return table


def _stored_model(spark, tables_dir, name="first_n_1_2_1000") -> dict:
    row = (
        read_link_models(spark, tables_dir).filter(F.col("model_name") == name)
        .orderBy("model_id").limit(1).collect()
    )
    if not row:
        raise ValueError(f"no stored model named {name}")
    return {k: row[0][k] for k in ("intercept", *WEIGHT_COLUMNS, "threshold")}


def score_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, probability and decision of every complete pair under the stored 1_2 first-N 1000 model."""
    return model.score_pairs(_pairs(spark, tables_dir), _stored_model(spark, tables_dir))


def describe_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return model.describe_stored_models(read_link_models(spark, tables_dir))


def saved_model_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.saved_model_evaluation(_pairs(spark, tables_dir), read_link_models(spark, tables_dir))


def load_model_and_score(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, save, reload and score every complete pair; flags rows the reload scores differently."""
    return reports.load_model_and_score(
        _pairs(spark, tables_dir), _first_n_sample(spark, tables_dir), out_dir or storage.fresh_dir(spark, "model")
    )


# ---------------------------------------------------------------- records and recordings


def resolve_recordings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recording that each verified record belongs to."""
    return recordings.resolve_recordings(_pairs(spark, tables_dir))


def one_to_one_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each matcher's final links, every record once per dataset."""
    return recordings.one_to_one_links(_scores(spark, tables_dir))


def link_records(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Candidate pairs of records with the same first title word, and the saved classifier's decisions."""
    return record_links.link_records(
        read_source_records(spark, tables_dir), _stored_model(spark, tables_dir), out_dir or storage.fresh_dir(spark, "records")
    )


def similar_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with nearly equal titles, whatever their first words."""
    return record_links.similar_titles(read_source_records(spark, tables_dir))


def merged_catalogue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One entry for each recording that linked record texts describe."""
    out_dir = out_dir or storage.fresh_dir(spark, "catalogue")
    return record_links.merge_records(read_source_records(spark, tables_dir), link_records(spark, tables_dir, out_dir), out_dir)


def pairs_to_verify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dataset, the 100 pairs without a verdict that the saved classifier is least sure about."""
    return review.pairs_to_verify(_pairs(spark, tables_dir), _stored_model(spark, tables_dir))


def score_pair_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Decisions of the saved classifier on delivered files; files scored into ``out_dir`` before are skipped."""
    return delivered.score_pair_files(
        read_pair_lines(spark, tables_dir), _stored_model(spark, tables_dir), out_dir or storage.fresh_dir(spark, "scored-files")
    )


def retrain_and_promote(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Retrain on all pairs; the new classifier is saved only if it links delivered files better than the stored one."""
    return delivered.retrain_and_promote(
        _pairs(spark, tables_dir), read_pair_lines(spark, tables_dir), _stored_model(spark, tables_dir), out_dir or storage.fresh_dir(spark, "promotion")
    )


def match_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each level of each similarity says about a link, learnt without verdicts."""
    return weighing.match_weights(_pairs(spark, tables_dir))


def metric_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of each matcher with confidence intervals."""
    return intervals.metric_intervals(_scores(spark, tables_dir))


def calibrated_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each scoring's link probability, in the order of the scores."""
    return calibration.calibrated_scores(_scores(spark, tables_dir))


# ---------------------------------------------------------------- experiments


def _run_first_n(rows, train_set, sizes, test_sets):
    runs, run_id = [], 1
    for size in sizes:
        fit = ex.FitSpec(ex.SampleSpec("first_n", train_set, size), 10, 0.0)
        for t in test_sets:
            runs.append(ex.RunSpec(run_id, fit, t))
            run_id += 1
    return runs, ex.run_experiments(rows, runs)


def first_n_evaluation(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """Train on the first size/2 links and non-links of 1_2; test on the rest of 1_2 and all of 1_3..1_5."""
    runs, res = _run_first_n(_usable(spark, tables_dir), "1_2", [size], DATASETS)
    return reports.tag_runs(res.results, runs).select(*EVAL_COLUMNS)


def evaluate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-N sample of 1_2 (500 per class) trains; the rest of 1_2 is tested."""
    runs, res = _run_first_n(_usable(spark, tables_dir), "1_2", [1000], ["1_2"])
    return reports.tag_runs(res.results, runs).select(*EVAL_COLUMNS)


def evaluate_transfer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One model from the first-N sample of 1_2 (500 per class) tests every row of 1_3, 1_4, 1_5."""
    runs, res = _run_first_n(_usable(spark, tables_dir), "1_2", [1000], ["1_3", "1_4", "1_5"])
    return reports.tag_runs(res.results, runs).select(*EVAL_COLUMNS)


def evaluate_pooled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded stratified random sample (500 per class) of the pool trains; the rest of the pool tests."""
    fit = ex.FitSpec(ex.SampleSpec("random", ex.POOL, 1000, 12345), 10, 0.0)
    res = ex.run_experiments(_usable(spark, tables_dir), [ex.RunSpec(1, fit, ex.POOL)])
    return res.results.select(
        "train_links", "train_non_links", "test_links", "test_non_links",
        "tp", "tn", "fp", "fn", "precision", "recall", "f1", "accuracy",
    )


def evaluate_pair_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The first-N experiment straight from delivered files: three sizes, every dataset."""
    return delivered.evaluate_pair_files(read_pair_lines(spark, tables_dir), out_dir or storage.fresh_dir(spark, "file-experiment"))


def transfer_learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """F1 on the other datasets of models from growing first-N samples of 1_2, and what each size gains."""
    runs, res = _run_first_n(_usable(spark, tables_dir), "1_2", [100, 500, 1000, 2000, 5000], ["1_3", "1_4", "1_5"])
    smaller = F.lag("f1").over(Window.partitionBy("test_set").orderBy("sample_size"))
    return reports.tag_runs(res.results, runs).select(
        "sample_size", "test_set", "train_links", "train_non_links", "test_links", "test_non_links",
        "tp", "tn", "fp", "fn", "precision", "recall", "f1", (F.col("f1") - smaller).alias("f1_gain"),
    )


def classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression beside three kinds of trees, trained on the first 500 rows per class of 1_2."""
    return comparison.compare_classifiers(_pairs(spark, tables_dir), "1_2", DATASETS)


def dataset_transfer_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on each dataset's first-N sample in turn and test on every dataset (16 runs, 4 fits)."""
    rows = _usable(spark, tables_dir)
    runs: list[ex.RunSpec] = []
    for d in DATASETS:
        fit = ex.FitSpec(ex.SampleSpec("first_n", d, 1000), 10, 0.0)
        runs += [ex.RunSpec(len(runs) + i + 1, fit, t) for i, t in enumerate(DATASETS)]
    res = ex.run_experiments(rows, runs)
    return reports.tag_runs(res.results, runs).select(
        "train_set", "test_set", "test_links", "test_non_links", "tp", "tn", "fp", "fn", "f1", "accuracy"
    )


def evaluate_sweep(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every run of the experiment grid; results are appended to a results folder and read back."""
    return reports.evaluate_sweep(
        _pairs(spark, tables_dir), read_experiment_runs(spark, tables_dir), out_dir or storage.fresh_dir(spark, "sweep")
    )


def holdout_first_n_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return reports.holdout_first_n_report(_pairs(spark, tables_dir), out_dir or storage.fresh_dir(spark, "holdout"))


def transfer_first_n_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return reports.transfer_first_n_report(_pairs(spark, tables_dir), out_dir or storage.fresh_dir(spark, "transfer"))


def run_all_first_n(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return reports.run_all_first_n(_pairs(spark, tables_dir), out_dir or storage.fresh_dir(spark, "run-all"))


def random_split_sweep(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return reports.random_split_sweep(_pairs(spark, tables_dir), out_dir or storage.fresh_dir(spark, "random-sweep"))


def write_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return reports.write_results(
        _pairs(spark, tables_dir), read_link_models(spark, tables_dir), out_dir or storage.fresh_dir(spark, "results")
    )


def write_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return reports.write_model_reports(
        _pairs(spark, tables_dir), read_link_models(spark, tables_dir), out_dir or storage.fresh_dir(spark, "reports")
    )


def save_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return reports.save_experiment_models(
        _pairs(spark, tables_dir), read_experiment_runs(spark, tables_dir), out_dir or storage.fresh_dir(spark, "models")
    )


def model_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the stored first-N and random 1_2 models (1000 pairs) agree and disagree."""
    return reports.model_disagreement(
        _pairs(spark, tables_dir), read_link_models(spark, tables_dir), "first_n_1_2_1000", "random_1_2_1000"
    )


def threshold_for_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored model and dataset, the lowest probability threshold with link precision of at least 0.9."""
    return reports.threshold_for_precision(_pairs(spark, tables_dir), read_link_models(spark, tables_dir), 0.9)


def seed_spread_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout on 1_2 with random splits over five seeds per size: mean and spread of the metrics."""
    return reports.seed_spread_sweep(_pairs(spark, tables_dir))


def stored_model_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed link rate in ten probability bins of every stored model on every dataset."""
    return reports.stored_model_calibration(_pairs(spark, tables_dir), read_link_models(spark, tables_dir))


def similarity_drift_by_batch_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, link rate and median similarities per dataset and delivery batch day of loaded files."""
    return pair_files.similarity_drift_by_batch_day(read_pair_lines(spark, tables_dir))


def penalty_grid_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout quality on 1_2 of the first-N model (500 per class) at penalties 0, 0.3, 0.1 and 0.01."""
    return reports.penalty_grid_holdout(_pairs(spark, tables_dir))


# ---------------------------------------------------------------- streams


def streaming_score_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from pairlink.streaming import jobs as streams

    return streams.run_score_stream(spark, tables_dir, out_dir or storage.fresh_dir(spark, "score-stream"))


def streaming_dedupe_scores(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from pairlink.streaming import jobs as streams

    return streams.run_dedupe_stream(spark, tables_dir, out_dir or storage.fresh_dir(spark, "dedupe-stream"))


def streaming_confusion_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from pairlink.streaming import jobs as streams

    return streams.run_confusion_stream(spark, tables_dir, out_dir or storage.fresh_dir(spark, "confusion-stream"))


def hourly_match_quality(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    from pairlink.streaming import jobs as streams

    return streams.run_hourly_quality_stream(spark, tables_dir, out_dir or storage.fresh_dir(spark, "hourly-stream"))
