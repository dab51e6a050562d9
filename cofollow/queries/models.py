"""Queries that train models on an archive's earlier data and score the holdout period."""

from pyspark.sql import DataFrame, SparkSession

from cofollow.functions.calendar import start_of_day_s
from cofollow.learning import broadcasts, embeddings, follows, inactivity, tastes
from cofollow.queries.archive import Archive

# Days before the run date held out from training for prediction. The topic has only about a week of history.
HELD_OUT_LOG_DAYS = 7
HELD_OUT_UNFOLLOW_DAYS = 3
HELD_OUT_IMPRESSION_DAYS = 2


def learn_viewer_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Train on the follow graph and recommend 10 new streamers per active viewer, marking those later followed."""
    archive = Archive(spark, folder)
    result = tastes.train_viewer_recommender(
        *archive.graph(), archive.events(), archive.since_ms, archive.scratch("model")
    )
    return result.predictions


def learn_list_reranking(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the follow probability of each recommendation shown to a new fan, for reranking served lists."""
    archive = Archive(spark, folder)
    result = follows.train_reranking_model(
        *archive.graph(),
        archive.events(),
        archive.ratings(),
        archive.table("served_lists"),
        start_of_day_s(archive.days_back(HELD_OUT_IMPRESSION_DAYS)),
        archive.scratch("model"),
    )
    return result.predictions.drop("list_position")


def learn_unfollow_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each stored edge's unfollow probability over the holdout period."""
    archive = Archive(spark, folder)
    result = follows.train_unfollow_model(
        *archive.graph(),
        archive.events(),
        archive.ratings(),
        archive.activity(),
        start_of_day_s(archive.days_back(HELD_OUT_UNFOLLOW_DAYS)),
        archive.scratch("model"),
    )
    return result.predictions


def learn_broadcast_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a grade from audience metrics for each held-out or ungraded broadcast."""
    archive = Archive(spark, folder)
    ratings = archive.ratings(details=True)
    cutoff = archive.days_back(HELD_OUT_LOG_DAYS)
    return broadcasts.train_broadcast_grade_model(
        ratings, start_of_day_s(cutoff), archive.scratch("model")
    ).predictions


def learn_inactivity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each recently active user is inactive the following week."""
    archive = Archive(spark, folder)
    cutoff = archive.days_back(HELD_OUT_LOG_DAYS)
    return inactivity.train_inactivity_model(
        archive.activity(), cutoff, archive.scratch("model")
    ).predictions


def learn_streamer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster streamers into eight segments by broadcast frequency, duration and performance."""
    archive = Archive(spark, folder)
    return broadcasts.train_streamer_segments(
        archive.ratings(details=True), archive.scratch("model")
    )


def learn_streamer_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Train 16-dimensional, unit-length streamer embeddings that capture audience similarity."""
    archive = Archive(spark, folder)
    return embeddings.train_streamer_embeddings(
        *archive.graph(), archive.scratch("embeddings")
    )
