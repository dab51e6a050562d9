"""Shared utilities for training, saving, scoring and evaluating models."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cofollow.scaling.scratch import materialize
from cofollow.storage.tables import write_versioned_table
from cofollow.storage.versions import VersionStore

log = logging.getLogger(__name__)

# Weight of the pseudo-example added per class so that every class is represented. A real example has weight 1.
_PRIOR_WEIGHT = 0.001
# Number of decimal places that scores are rounded to when computing AUC.
_SCORE_DIGITS = 5


@dataclass(frozen=True)
class TrainingResult:
    """A model's saved predictions and its evaluation report."""

    predictions: DataFrame
    report: DataFrame


def build_feature_vector(features: Mapping[str, str]) -> Column:
    """Build a ``features`` vector column from named SQL expressions, replacing nulls with 0."""
    return array_to_vector(_build_feature_array(features)).alias("features")


def fit_classifier(
    train_df: DataFrame,
    features: Mapping[str, str],
    label: str,
    folder: str,
    n_classes: int = 2,
) -> None:
    """Fit a logistic regression and save it with its feature expressions as a new model version under ``folder``.

    ``label`` is a SQL expression for the zero-based class index.
    """
    spark = train_df.sparkSession
    # Collapse duplicate examples into one weighted row, so that each solver iteration scans less data.
    example_counts = train_df.groupBy(
        _build_feature_array(features), F.expr(f"double({label})")
    ).count()
    zero_features = _build_feature_array(dict.fromkeys(features, "0"))
    prior_examples = spark.range(n_classes, numPartitions=1).select(
        zero_features, F.col("id").cast("double"), F.lit(_PRIOR_WEIGHT)
    )
    weighted_examples = materialize(
        example_counts.union(prior_examples).toDF("values", "label", "weight")
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, maxIter=40, tol=1e-4
    )
    model = estimator.fit(
        weighted_examples.withColumn("features", array_to_vector("values"))
    )
    with VersionStore(spark, f"{folder}/model").writing() as version:
        model.save(version.path)
        version.notes["features"] = dict(features)


def with_probabilities(df: DataFrame, folder: str) -> DataFrame:
    """Add a ``probabilities`` array with one entry per class, using the latest model saved under ``folder``."""
    version = VersionStore(df.sparkSession, f"{folder}/model").current()
    model = LogisticRegressionModel.load(version.path)
    scored = model.transform(
        df.select("*", build_feature_vector(version.notes["features"]))
    )
    return scored.select(
        *df.columns, vector_to_array("probability").alias("probabilities")
    )


def compute_auc(df: DataFrame, label: str, **score_exprs: str) -> DataFrame:
    """Compute the ROC ``auc`` of each named score in [0, 1], counting ties as half.

    Rows are first aggregated by rounded score, so the window sorts at most 100,001 distinct values.
    """
    stack_args = ", ".join(
        f"'{name}', round(double({expr}), {_SCORE_DIGITS})"
        for name, expr in score_exprs.items()
    )
    score_counts = (
        df.selectExpr(
            f"{label} AS is_true",
            f"stack({len(score_exprs)}, {stack_args}) AS (ranked_by, score)",
        )
        .groupBy("ranked_by", "score")
        .agg(
            F.expr("count_if(is_true) AS n_true"),
            F.expr("count_if(NOT is_true) AS n_false"),
        )
    )
    negatives_below = (
        F.sum("n_false").over(Window.partitionBy("ranked_by").orderBy("score"))
        - F.col("n_false") / 2
    )
    return (
        score_counts.withColumn("outranked", negatives_below)
        .groupBy("ranked_by")
        .agg(
            F.sum("n_true").alias("n_true"),
            F.sum("n_false").alias("n_false"),
            F.expr(
                "try_divide(sum(n_true * outranked), double(sum(n_true)) * sum(n_false)) AS auc"
            ),
        )
    )


def save_report(report: DataFrame, folder: str) -> DataFrame:
    """Save a small evaluation report alongside its model and log it."""
    saved_report = write_versioned_table(report, f"{folder}/report")
    if log.isEnabledFor(logging.INFO):
        log.info(
            "report of %s: %s", folder, [row.asDict() for row in saved_report.collect()]
        )
    return saved_report


def _build_feature_array(features: Mapping[str, str]) -> Column:
    elements_sql = ", ".join(
        f"coalesce(double({expression}), 0)" for expression in features.values()
    )
    return F.expr(f"array({elements_sql})")
