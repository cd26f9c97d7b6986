"""Experiments: draw training samples, fit one model per sample, evaluate many runs.

The plan is built for a pair table far larger than any training sample:

1. Class sizes: one aggregate (a few numbers to the driver).
2. Samples: one pass for all first-N samples (a window trimmed to k rows per task
   before its shuffle; very large k take the banded path in ``operators.split``) and
   one pass for all random samples (a per-row hash test). The union of samples is
   small and is written once as a table in the shared folder, so each fit reads that
   table instead of rescanning the pairs.
3. Fits: one Spark ML fit per distinct (sample, iterations, penalty); fits run in a
   small thread pool because each is a chain of tiny Spark jobs.
4. Evaluation: a single pass over the pairs. Each row is scored once per distinct
   model (a literal array of at most MAX_MODELS_PER_PASS models per pass) and folded
   into (model, dataset) confusion cells by a map-side partial aggregate, so the work
   grows with the number of models, not of runs. Per-run counts are assembled from
   those small cells; the pool is the sum of its datasets. When a run's test rows
   exclude its training rows, the cells of its training sample under the same model
   are subtracted: the sample is a sub-multiset of the set it was drawn from and its
   rows score identically, so the held-out counts are exact without tagging the full
   table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlink.functions.columns import (
    SIMILARITIES,
    WEIGHT_COLUMNS,
    link_decision,
    linear_margin,
    sigmoid,
    unit_hash,
)
from pairlink.operators.metrics import with_binary_metrics
from pairlink.operators.model import fit_pipeline, model_weights
from pairlink.operators.split import SPLIT_OUTPUT, first_rows_per_class, train_probability
from pairlink.sources.storage import materialize, spread

POOL = "all"

# Models scored together in one pass over the pairs; more models go in several passes.
MAX_MODELS_PER_PASS = 2_000


@dataclass(frozen=True)
class SampleSpec:
    """How one training sample is drawn from a training set."""

    method: str  # "first_n" or "random"
    train_set: str  # a dataset name, or POOL for all datasets together
    sample_size: int  # both classes together
    seed: int | None = None

    def __post_init__(self):
        if self.method not in ("first_n", "random"):
            raise ValueError(f"unknown split method {self.method!r}")
        if self.method == "random" and self.seed is None:
            raise ValueError("a random split needs a seed")

    @property
    def key(self) -> str:
        seed = "" if self.seed is None else f"_s{self.seed}"
        return f"{self.method}_{self.train_set}_{self.sample_size}{seed}"


@dataclass(frozen=True)
class FitSpec:
    sample: SampleSpec
    max_iter: int = 10
    reg_param: float = 0.0

    @property
    def key(self) -> str:
        return f"{self.sample.key}_i{self.max_iter}_r{self.reg_param!r}"


@dataclass(frozen=True)
class RunSpec:
    run_id: int
    fit: FitSpec
    test_set: str
    exclude_train: bool = False

    @property
    def excludes_training_rows(self) -> bool:
        return self.test_set == self.fit.sample.train_set or self.exclude_train


@dataclass
class ExperimentResult:
    results: DataFrame  # one row per run
    models: dict[str, PipelineModel] = field(default_factory=dict)  # FitSpec.key -> model
    weights: dict[str, dict[str, float]] = field(default_factory=dict)
    sample_counts: dict[str, tuple[int, int]] = field(default_factory=dict)  # links, non-links
    samples: DataFrame | None = None


def _in_set(train_set: str, pool: str) -> F.Column:
    return F.lit(True) if train_set == pool else F.col("dataset") == F.lit(train_set)


def rows_of_sets(rows: DataFrame, sets: Iterable[str], pool: str = POOL) -> DataFrame:
    """The rows of the named datasets; all rows where the pool is among them."""
    names = sorted(set(sets))
    return rows if pool in names else rows.filter(F.col("dataset").isin(names))


def draw_samples(rows: DataFrame, specs: Sequence[SampleSpec], pool: str = POOL) -> DataFrame:
    """All training samples as one small table with a ``sample_id`` column, checkpointed.

    ``rows`` are complete, labelled pairs with the split output columns.
    """
    cols = list(SPLIT_OUTPUT)
    rows = spread(rows_of_sets(rows, [s.train_set for s in specs], pool))
    parts: list[DataFrame] = []
    first_n = [s for s in specs if s.method == "first_n"]
    set_col = F.explode(F.array(F.col("dataset"), F.lit(pool))).alias("train_set")
    order = ["row_order", "dataset"]
    if first_n:
        sets = sorted({s.train_set for s in first_n})
        tagged = rows.select(set_col, *cols).filter(F.col("train_set").isin(sets))
        top = first_rows_per_class(tagged, max(s.sample_size // 2 for s in first_n), by=["train_set"], order=order)
        # One pass over the trimmed rows: each row lists every sample it belongs to
        # (a smaller sample is a prefix of a larger one).
        member_of = [
            F.when(
                (F.col("train_set") == F.lit(s.train_set)) & (F.col("rn") <= F.lit(s.sample_size // 2)),
                F.lit(s.key),
            )
            for s in first_n
        ]
        drawn = top.select(F.explode(F.array(*member_of)).alias("sample_id"), *cols)
        parts.append(drawn.filter(F.col("sample_id").isNotNull()))
    random = [s for s in specs if s.method == "random"]
    if random:
        sizes = {
            (r["dataset"], r["label"]): r["count"]
            for r in rows.groupBy("dataset", "label").count().collect()
        }
        ids = []
        for s in random:
            n1 = sum(n for (d, lab), n in sizes.items() if lab == 1.0 and (s.train_set in (pool, d)))
            n0 = sum(n for (d, lab), n in sizes.items() if lab == 0.0 and (s.train_set in (pool, d)))
            half = s.sample_size / 2
            p = F.when(F.col("label") == 1.0, F.lit(train_probability(half, n1))).otherwise(
                F.lit(train_probability(half, n0))
            )
            member = _in_set(s.train_set, pool) & (unit_hash(int(s.seed), ["dataset", "row_order"]) < p)
            ids.append(F.when(member, F.lit(s.key)))
        drawn = rows.select(F.explode(F.array(*ids)).alias("sample_id"), *cols)
        parts.append(drawn.filter(F.col("sample_id").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    # A shuffle of the small sample (not coalesce, which would also shrink the scan's
    # parallelism): about 100k sample rows per partition.
    expected = sum(s.sample_size for s in specs)
    return materialize(out.repartition(max(1, -(-expected // 100_000))), "training-samples")


def sample_class_counts(samples: DataFrame) -> dict[str, tuple[int, int]]:
    """{sample_id: (links, non_links)} — a tiny aggregate."""
    out: dict[str, list[int]] = {}
    for r in samples.groupBy("sample_id", "label").count().collect():
        slot = out.setdefault(r["sample_id"], [0, 0])
        slot[0 if r["label"] == 1.0 else 1] = r["count"]
    return {k: (v[0], v[1]) for k, v in out.items()}


def fit_models(
    samples: DataFrame,
    fits: Sequence[FitSpec],
    counts: dict[str, tuple[int, int]],
    features: Sequence[str] = SIMILARITIES,
    parallelism: int = 16,
) -> dict[str, PipelineModel]:
    """One Spark ML pipeline fit per distinct FitSpec, several at a time.

    Each fit reads a small sample and runs a chain of small jobs, so fits are
    submitted from a thread pool and share the cluster.
    """
    for f in fits:
        links, non_links = counts.get(f.sample.key, (0, 0))
        if links == 0 or non_links == 0:
            raise ValueError(
                f"sample {f.sample.key} has {links} links and {non_links} non-links; "
                "both classes are needed to fit"
            )

    def fit(f: FitSpec) -> tuple[str, PipelineModel]:
        train = samples.filter(F.col("sample_id") == F.lit(f.sample.key))
        return f.key, fit_pipeline(train, features, f.max_iter, f.reg_param)

    unique = list({f.key: f for f in fits}.values())
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(unique)))) as pool_:
        return dict(pool_.map(fit, unique))


def _predicted(features: Sequence[str]) -> F.Column:
    margin = linear_margin("intercept", list(WEIGHT_COLUMNS), features)
    return link_decision(sigmoid(margin), F.col("threshold"))


def _model_structs(keys: Sequence[str], weights: dict[str, dict[str, float]]) -> list[F.Column]:
    fields = ("intercept", *WEIGHT_COLUMNS, "threshold")
    return [
        F.struct(F.lit(k).alias("fit_key"), *[F.lit(float(weights[k][f])).alias(f) for f in fields])
        for k in keys
    ]


def _cells(df: DataFrame, keys: Sequence[str], features: Sequence[str]) -> DataFrame:
    """Confusion cells and class sizes per key, for rows carrying model weights."""
    y, yhat = F.col("label") == 1.0, _predicted(features) == 1.0
    return df.groupBy(*keys).agg(
        F.count_if(y).cast("bigint").alias("links"),
        F.count_if(~y).cast("bigint").alias("non_links"),
        F.count_if(y & yhat).cast("bigint").alias("tp"),
        F.count_if(~y & ~yhat).cast("bigint").alias("tn"),
        F.count_if(~y & yhat).cast("bigint").alias("fp"),
        F.count_if(y & ~yhat).cast("bigint").alias("fn"),
    )


_COUNTS = ("links", "non_links", "tp", "tn", "fp", "fn")


def evaluate_runs(
    rows: DataFrame,
    samples: DataFrame,
    runs: Sequence[RunSpec],
    weights: dict[str, dict[str, float]],
    pool: str = POOL,
    features: Sequence[str] = SIMILARITIES,
) -> DataFrame:
    """Confusion cells and test class sizes per run.

    Each pair row is scored once per distinct model (not per run) and folded into
    (model, dataset) cells by a map-side partial aggregate; the pool is the sum of
    its datasets. Runs that leave out their training rows subtract the cells of the
    (small) training sample under the same model. All joins below are between tables
    of models x datasets rows.
    """
    spark = rows.sparkSession
    fit_keys = sorted({r.fit.key for r in runs})
    rows = rows_of_sets(rows, [r.test_set for r in runs], pool)
    per_model = None
    for start in range(0, len(fit_keys), MAX_MODELS_PER_PASS):
        chunk = fit_keys[start : start + MAX_MODELS_PER_PASS]
        scored = spread(rows.select("dataset", "label", *features)).withColumn(
            "_m", F.explode(F.array(*_model_structs(chunk, weights)))
        )
        scored = scored.select("dataset", "label", *features, "_m.*")
        part = _cells(scored, ["fit_key", "dataset"], features)
        per_model = part if per_model is None else per_model.unionByName(part)

    run_side = spark.createDataFrame(
        [(int(r.run_id), r.fit.key, r.fit.sample.key, r.test_set, bool(r.excludes_training_rows)) for r in runs],
        "run_id bigint, fit_key string, sample_id string, test_set string, subtract_train boolean",
    )
    as_test_set = F.explode(F.array(F.col("dataset"), F.lit(pool))).alias("test_set")
    full = per_model.select("fit_key", as_test_set, *_COUNTS)
    totals = run_side.join(full, ["fit_key", "test_set"]).groupBy("run_id").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in _COUNTS]
    )

    needed = sorted({(r.fit.sample.key, r.fit.key) for r in runs if r.excludes_training_rows})
    if not needed:
        out = run_side.select("run_id").join(totals, "run_id", "left")
        return out.select("run_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in _COUNTS])
    pairs_side = spark.createDataFrame(needed, "sample_id string, fit_key string")
    structs = F.broadcast(
        pairs_side.join(
            spark.createDataFrame(
                [(k, *[float(weights[k][f]) for f in ("intercept", *WEIGHT_COLUMNS, "threshold")]) for k in fit_keys],
                "fit_key string, intercept double, "
                + ", ".join(f"{w} double" for w in WEIGHT_COLUMNS)
                + ", threshold double",
            ),
            "fit_key",
        )
    )
    train_scored = samples.select("sample_id", "dataset", "label", *features).join(structs, "sample_id")
    train_cells = _cells(train_scored, ["sample_id", "fit_key", "dataset"], features)
    train_full = train_cells.select("sample_id", "fit_key", as_test_set, *_COUNTS)
    minus = (
        run_side.filter(F.col("subtract_train"))
        .join(train_full, ["sample_id", "fit_key", "test_set"])
        .groupBy("run_id")
        .agg(*[F.sum(c).cast("bigint").alias(f"_t_{c}") for c in _COUNTS])
    )
    out = run_side.select("run_id").join(totals, "run_id", "left").join(minus, "run_id", "left")
    return out.select(
        "run_id",
        *[
            (F.coalesce(F.col(c), F.lit(0)) - F.coalesce(F.col(f"_t_{c}"), F.lit(0))).cast("bigint").alias(c)
            for c in _COUNTS
        ],
    )


def run_experiments(
    pairs_rows: DataFrame,
    runs: Sequence[RunSpec],
    pool: str = POOL,
    features: Sequence[str] = SIMILARITIES,
    parallelism: int = 16,
) -> ExperimentResult:
    """Draw samples, fit each distinct model once, evaluate every run.

    ``pairs_rows``: complete labelled rows (see ``pairlink.operators.split.usable_rows``).
    The result table has run_id, the sample's training class counts, test class counts,
    confusion cells, link-class precision, recall, f1 and accuracy, and the weights.
    """
    spark: SparkSession = pairs_rows.sparkSession
    specs = list({r.fit.sample.key: r.fit.sample for r in runs}.values())
    samples = draw_samples(pairs_rows, specs, pool)
    counts = sample_class_counts(samples)
    fits = list({r.fit.key: r.fit for r in runs}.values())
    models = fit_models(samples, fits, counts, features, parallelism)
    weights = {k: model_weights(m) for k, m in models.items()}
    evaluated = evaluate_runs(pairs_rows, samples, runs, weights, pool, features)
    evaluated = evaluated.withColumnRenamed("links", "test_links").withColumnRenamed("non_links", "test_non_links")

    info_schema = T.StructType(
        [
            T.StructField("run_id", T.LongType()),
            T.StructField("train_links", T.LongType()),
            T.StructField("train_non_links", T.LongType()),
            T.StructField("intercept", T.DoubleType()),
            *[T.StructField(w, T.DoubleType()) for w in WEIGHT_COLUMNS],
            T.StructField("threshold", T.DoubleType()),
        ]
    )
    info = []
    for r in runs:
        links, non_links = counts.get(r.fit.sample.key, (0, 0))
        w = weights[r.fit.key]
        info.append(
            (int(r.run_id), links, non_links, w["intercept"], *[w[c] for c in WEIGHT_COLUMNS], w["threshold"])
        )
    info_df = spark.createDataFrame(info, info_schema)
    results = with_binary_metrics(evaluated.join(F.broadcast(info_df), "run_id"))
    # One row per run: compute it once here, so reports, results folders and the
    # returned table do not each repeat the pass over the pairs.
    results = spark.createDataFrame(results.collect(), results.schema)
    return ExperimentResult(results, models, weights, counts, samples)


def runs_from_table(grid: DataFrame, limit: int = 100_000) -> list[RunSpec]:
    """Turn an experiment grid table into run specs (the grid is a small, bounded table)."""
    rows = grid.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"experiment grid has more than {limit} rows; split it into grids of at most {limit}")
    out = []
    for r in rows:
        seed = r["seed"] if r["split_method"] == "random" else None
        sample = SampleSpec(r["split_method"], r["train_set"], int(r["sample_size"]), seed)
        fit = FitSpec(sample, int(r["max_iter"]), float(r["reg_param"]))
        out.append(RunSpec(int(r["run_id"]), fit, r["test_set"], bool(r["exclude_train"])))
    return out
