"""Broadcast grade classification and streamer segmentation."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.learning.features import GRADE_INDEX_SQL
from cofollow.learning.fitting import (
    TrainingResult,
    build_feature_vector,
    fit_classifier,
    save_report,
    with_probabilities,
)
from cofollow.operators.parsing import METRIC_FIELDS
from cofollow.operators.ratings import GRADES, normalize_grade
from cofollow.scaling.scratch import materialize, materialize_with_metrics
from cofollow.storage.tables import write_versioned_table
from cofollow.storage.versions import VersionStore

N_SEGMENTS = 8

# Log-transformed features let a linear model capture ratios, such as watch time per viewer.
GRADE_FEATURES = {
    **{name: f"log1p({name})" for name in METRIC_FIELDS},
    **{f"no_{name}": f"log1p({name}) IS NULL" for name in METRIC_FIELDS},
}

_PROFILE_MEAN_COLUMNS = ("length", "watchnumuv", "gold", "follower")


def train_broadcast_grade_model(
    ratings: DataFrame, cutoff_s: int, folder: str
) -> TrainingResult:
    """Train a grade classifier on audience metrics before the cutoff, then score later and ungraded broadcasts.

    Predictions are ``video_id, uid, rated_s, grade, predicted_grade``. The report is a confusion matrix.
    """
    broadcasts = materialize(
        ratings.select(
            "video_id",
            "uid",
            "rated_s",
            "rating",
            normalize_grade(F.col("rating")).alias("grade"),
            *METRIC_FIELDS,
        )
    )
    is_train = F.col("grade").isNotNull() & (F.col("rated_s") < cutoff_s)
    fit_classifier(
        broadcasts.filter(is_train),
        GRADE_FEATURES,
        GRADE_INDEX_SQL,
        folder,
        len(GRADES),
    )

    predicted_grade = F.element_at(
        F.lit(list(GRADES)),
        F.expr("int(array_position(probabilities, array_max(probabilities)))"),
    )
    scored = with_probabilities(broadcasts.filter(~is_train), folder)
    predictions = write_versioned_table(
        scored.select(
            "video_id",
            "uid",
            "rated_s",
            "grade",
            predicted_grade.alias("predicted_grade"),
        ),
        f"{folder}/scores",
    )
    confusion_matrix = predictions.groupBy("grade", "predicted_grade").agg(
        F.count("*").alias("n_broadcasts")
    )
    return TrainingResult(predictions, save_report(confusion_matrix, folder))


def build_streamer_profiles(ratings: DataFrame) -> DataFrame:
    """Compute each streamer's rating count and mean length, viewers, gold and new fans. Nulls and negatives count as 0."""
    mean_exprs = (
        F.expr(f"avg(greatest({name}, 0)) AS {name}") for name in _PROFILE_MEAN_COLUMNS
    )
    return ratings.groupBy("uid").agg(F.count("*").alias("n_ratings"), *mean_exprs)


def train_streamer_segments(
    ratings: DataFrame, folder: str, n_segments: int = N_SEGMENTS
) -> DataFrame:
    """Cluster log-transformed, standardised streamer profiles with k-means and return ``uid, n_ratings, segment``.

    The scaling parameters and centroids are saved under ``folder`` for ``assign_segments``.
    """
    feature_names = ("n_ratings", *_PROFILE_MEAN_COLUMNS)
    profiles, stats = materialize_with_metrics(
        build_streamer_profiles(ratings),
        n_streamers="count(*)",
        **{f"mean_{name}": f"avg(log1p({name}))" for name in feature_names},
        **{f"deviation_{name}": f"stddev_pop(log1p({name}))" for name in feature_names},
    )
    if not stats["n_streamers"]:
        return profiles.selectExpr("uid", "n_ratings", "0 AS segment")
    scaling = {
        name: (stats[f"mean_{name}"], stats[f"deviation_{name}"])
        for name in feature_names
    }
    features = {
        name: f"try_divide(log1p({name}) - {mean}D, {stddev}D)"
        for name, (mean, stddev) in scaling.items()
    }
    k_means = KMeans(
        k=n_segments, maxIter=30, tol=1e-2, seed=1, predictionCol="segment"
    )
    model = k_means.fit(profiles.select(build_feature_vector(features)))
    with VersionStore(ratings.sparkSession, f"{folder}/model").writing() as version:
        model.save(version.path)
        version.notes["features"] = features
    return assign_segments(profiles, folder)


def assign_segments(profiles: DataFrame, folder: str) -> DataFrame:
    """Assign each streamer profile to the nearest saved centroid and return ``uid, n_ratings, segment``."""
    version = VersionStore(profiles.sparkSession, f"{folder}/model").current()
    scaled_profiles = profiles.select(
        "uid", "n_ratings", build_feature_vector(version.notes["features"])
    )
    return KMeansModel.load(version.path).transform(scaled_profiles).drop("features")
