"""Fitting, describing and applying the logistic link classifier.

Fits use Spark ML (distributed gradient sums, driver-side solver steps). Stored
models are plain rows (intercept, weights, threshold); scoring with them is a column
expression over each pair and a literal array of the models, whose row count is
checked first, so scoring stays a single JVM-side pass over the pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pairlink.functions.columns import (
    PAIR_KEYS,
    SIMILARITIES,
    WEIGHT_COLUMNS,
    link_decision,
    linear_margin,
    sigmoid,
)

# Largest model (or run) table that is shipped whole to every task.
MAX_BROADCAST_MODELS = 10_000

TERM_SCHEMA = T.StructType(
    [T.StructField("term", T.StringType()), T.StructField("value", T.DoubleType())]
)


def logistic(
    max_iter: int = 10,
    reg_param: float = 0.0,
    features_col: str = "features",
    label_col: str = "label",
    tol: float = 1e-6,
) -> LogisticRegression:
    """Binomial logistic regression with intercept and standardisation (Spark defaults)."""
    return LogisticRegression(
        maxIter=max_iter,
        regParam=reg_param,
        elasticNetParam=0.0,
        tol=tol,
        family="binomial",
        featuresCol=features_col,
        labelCol=label_col,
        fitIntercept=True,
        standardization=True,
    )


def check_trainable(train: DataFrame, label_col: str = "label") -> None:
    """Refuse to fit on an empty or one-class sample (the optimum would be infinite)."""
    seen = {r[0] for r in train.groupBy(label_col).count().select(label_col).collect()}
    if not {0.0, 1.0} <= seen:
        raise ValueError(f"training sample needs links and non-links, found labels {sorted(seen)}")


def fit_logistic(
    train: DataFrame,
    max_iter: int = 10,
    reg_param: float = 0.0,
    features_col: str = "features",
    label_col: str = "label",
    tol: float = 1e-6,
) -> LogisticRegressionModel:
    """Fit on a vector column of labelled points."""
    return logistic(max_iter, reg_param, features_col, label_col, tol).fit(train)


def scoring_pipeline(
    features: Sequence[str] = SIMILARITIES,
    max_iter: int = 10,
    reg_param: float = 0.0,
    tol: float = 1e-6,
) -> Pipeline:
    """Feature assembly and classifier as one estimator that accepts raw similarity columns."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")
    return Pipeline(stages=[assembler, logistic(max_iter, reg_param, tol=tol)])


def fit_pipeline(
    train: DataFrame,
    features: Sequence[str] = SIMILARITIES,
    max_iter: int = 10,
    reg_param: float = 0.0,
    tol: float = 1e-6,
) -> PipelineModel:
    return scoring_pipeline(features, max_iter, reg_param, tol).fit(train)


def classifier_of(model: PipelineModel | LogisticRegressionModel) -> LogisticRegressionModel:
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def model_weights(model: PipelineModel | LogisticRegressionModel) -> dict[str, float]:
    """Intercept, weights (in feature order) and threshold of a fitted model."""
    lr = classifier_of(model)
    coef = lr.coefficients.toArray().tolist()
    out = {"intercept": float(lr.intercept)}
    out.update({w: float(v) for w, v in zip(WEIGHT_COLUMNS, coef, strict=True)})
    out["threshold"] = float(lr.getThreshold())
    return out


def coefficient_table(
    spark: SparkSession,
    model: PipelineModel | LogisticRegressionModel,
    features: Sequence[str] = SIMILARITIES,
) -> DataFrame:
    """(term, value) rows: intercept and one weight per feature."""
    lr = classifier_of(model)
    rows = [("intercept", float(lr.intercept))]
    rows += [(f, float(v)) for f, v in zip(features, lr.coefficients.toArray().tolist(), strict=True)]
    return spark.createDataFrame(rows, TERM_SCHEMA)


def parameter_table(spark: SparkSession, model: PipelineModel | LogisticRegressionModel) -> DataFrame:
    """(term, value) rows for the numeric training parameters and the threshold."""
    lr = classifier_of(model)
    rows = []
    for param, value in lr.extractParamMap().items():
        if isinstance(value, bool):
            value = 1.0 if value else 0.0
        if isinstance(value, int | float):
            rows.append((param.name, float(value)))
    return spark.createDataFrame(sorted(rows), TERM_SCHEMA)


def score_with_model(
    pairs: DataFrame, model: PipelineModel | LogisticRegressionModel
) -> DataFrame:
    """Add margin, score (link probability) and prediction with a fitted Spark model."""
    scored = model.transform(pairs) if isinstance(model, PipelineModel) else model.transform(pairs)
    out = scored.withColumn("margin", vector_to_array("rawPrediction")[1]).withColumn(
        "score", vector_to_array("probability")[1]
    )
    return out.drop("features", "rawPrediction", "probability")


def score_pairs(
    pairs: DataFrame,
    weights: dict[str, float],
    features: Sequence[str] = SIMILARITIES,
    keys: Sequence[str] = PAIR_KEYS,
) -> DataFrame:
    """Margin, link probability and 0/1 decision of every complete pair under fixed weights.

    A pure projection: margin = b + w . x, score = 1 / (1 + exp(-margin)),
    prediction = 1.0 when score > threshold.
    """
    from pairlink.operators.prepare import drop_incomplete

    rows = drop_incomplete(pairs, features)
    margin = linear_margin(
        F.lit(weights["intercept"]), [F.lit(weights[w]) for w in WEIGHT_COLUMNS], features
    )
    out = rows.select(*keys, "label", margin.alias("margin"))
    out = out.withColumn("score", sigmoid("margin"))
    return out.withColumn("prediction", link_decision("score", weights.get("threshold", 0.5)))


MODEL_FIELDS = ("intercept", *WEIGHT_COLUMNS, "threshold")


def model_rows(models: DataFrame, keys: Sequence[str] = ("model_id",), limit: int = MAX_BROADCAST_MODELS) -> list:
    """The (bounded) rows of a model table, checked against ``limit`` before collecting."""
    rows = models.select(*keys, *MODEL_FIELDS).limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"model table has more than {limit} rows; score it in chunks of at most {limit}")
    return rows


def with_each_model(
    pairs: DataFrame,
    models: DataFrame,
    keys: Sequence[str] = ("model_id",),
    features: Sequence[str] = SIMILARITIES,
    spread_first: bool = True,
) -> DataFrame:
    """Score every pair under every model of a (size-checked) model table in one pass.

    The models become a literal array of structs that each row explodes, so the
    pair table is read once, never shuffled and never joined. Adds the model keys,
    ``threshold``, ``margin``, ``score`` and ``prediction``. Pairs that come from a shuffle
    lie evenly over the tasks already and need no ``spread_first``.
    """
    rows = model_rows(models, keys)
    if not rows:
        raise ValueError("no models to score with")
    fields = (*keys, *MODEL_FIELDS)
    structs = [F.struct(*[F.lit(r[f]).alias(f) for f in fields]) for r in rows]
    from pairlink.sources.storage import spread

    exploded = (spread(pairs) if spread_first else pairs).withColumn("_m", F.explode(F.array(*structs)))
    exploded = exploded.select("*", *[F.col(f"_m.{f}").alias(f) for f in fields]).drop("_m")
    margin = linear_margin("intercept", list(WEIGHT_COLUMNS), features)
    out = exploded.withColumn("margin", margin).withColumn("score", sigmoid("margin"))
    out = out.withColumn("prediction", link_decision("score", F.col("threshold")))
    return out.drop("intercept", *WEIGHT_COLUMNS)


def describe_stored_models(models: DataFrame) -> DataFrame:
    """Long (model_id, model_name, term, value) table of stored models: 6 terms each."""
    stack = (
        "stack(6, 'intercept', intercept, 'title_sim', w_title, 'artist_sim', w_artist, "
        "'album_sim', w_album, 'threshold', threshold, 'sample_size', cast(sample_size as double))"
        " as (term, value)"
    )
    return models.selectExpr("model_id", "model_name", stack)


def fold_by_rank(rows: DataFrame, folds: int = 3, order: str = "row_order") -> DataFrame:
    """Fold = 0-based rank of a row within its class, by ``order``, modulo ``folds``.

    Meant for a training sample (bounded size); ranks are numbered per class.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("label").orderBy(order, "left_id", "right_id")
    return rows.withColumn("fold", ((F.row_number().over(w) - 1) % folds).cast("int"))


def fold_by_hash(rows: DataFrame, folds: int = 3, seed: int = 12345, keys=("dataset", "row_order")) -> DataFrame:
    """Fold from a seeded hash of row keys: repeatable on any partitioning."""
    h = F.xxhash64(F.lit(int(seed)), F.lit("fold"), *[F.col(k) for k in keys])
    return rows.withColumn("fold", F.pmod(h, F.lit(folds)).cast("int"))


def cross_validate(
    train: DataFrame,
    reg_grid: Sequence[float] = (0.3, 0.1, 0.01),
    folds: int = 3,
    fold_col: str = "fold",
    max_iter: int = 10,
    tol: float = 1e-6,
    features: Sequence[str] = SIMILARITIES,
    parallelism: int = 3,
) -> tuple[DataFrame, PipelineModel]:
    """K-fold search of the penalty by mean held-out ROC area; refits the best on all rows.

    ``train`` must carry ``fold_col``; fixed folds keep the search repeatable. The
    area is exact (no score binning). Ties go to the earlier grid entry.
    Returns (reg_param, mean_auc, is_best) rows and the refitted best model.
    """
    pipe = scoring_pipeline(features, max_iter, 0.0, tol)
    lr = pipe.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, [float(r) for r in reg_grid]).build()
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    cv = CrossValidator(
        estimator=pipe,
        estimatorParamMaps=grid,
        evaluator=evaluator,
        numFolds=folds,
        foldCol=fold_col,
        parallelism=parallelism,
    )
    cv_model = cv.fit(train)
    metrics = list(cv_model.avgMetrics)
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [
        (float(r), float(m), i == best) for i, (r, m) in enumerate(zip(reg_grid, metrics, strict=True))
    ]
    schema = "reg_param double, mean_auc double, is_best boolean"
    table = train.sparkSession.createDataFrame(rows, schema)
    return table, cv_model.bestModel
