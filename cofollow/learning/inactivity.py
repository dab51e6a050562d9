"""Predict which users will be inactive next week and therefore drop out of the recommendations."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.analytics.activity import add_activity_date
from cofollow.learning.fitting import (
    TrainingResult,
    fit_classifier,
    compute_auc,
    save_report,
    with_probabilities,
)
from cofollow.scaling.scratch import materialize
from cofollow.storage.tables import write_versioned_table

HORIZON_DAYS = 7
RECENT_DAYS = 14
HISTORY_DAYS = 21

FEATURES = {
    "days_since_seen": "ln(days_since_seen)",
    "days_active_last_week": "log1p(n_days_week)",
    "days_active": "ln(n_days)",
    "times_seen": "ln(n_times)",
}


def train_inactivity_model(
    activity: DataFrame, cutoff: date, folder: str, history_days: int = HISTORY_DAYS
) -> TrainingResult:
    """Predict which users active in the 14 days before the cutoff will be inactive for the 7 days starting at it.

    The model is trained on examples as of one week earlier, whose labels are known by the cutoff.
    Predictions are ``uid, went_silent, probability``; only the ``went_silent`` label uses post-cutoff data.
    Training and scoring use the same ``history_days`` lookback window, so their features are comparable.
    """
    train_cutoff = cutoff - timedelta(days=HORIZON_DAYS)
    in_date_range = F.col("day").between(
        train_cutoff - timedelta(days=history_days),
        cutoff + timedelta(days=HORIZON_DAYS - 1),
    )
    by_day = add_activity_date(activity).filter(in_date_range).groupBy("uid", "day")
    daily_activity = materialize(
        by_day.agg(F.count_distinct("epoch_ms").alias("n_times"))
    )

    fit_classifier(
        _build_examples_as_of(daily_activity, train_cutoff, history_days),
        FEATURES,
        "went_silent",
        folder,
    )
    scored = with_probabilities(
        _build_examples_as_of(daily_activity, cutoff, history_days), folder
    )
    predictions = write_versioned_table(
        scored.selectExpr("uid", "went_silent", "probabilities[1] AS probability"),
        f"{folder}/scores",
    )
    return TrainingResult(
        predictions,
        save_report(
            compute_auc(predictions, "went_silent", model="probability"), folder
        ),
    )


def _build_examples_as_of(
    daily_activity: DataFrame, cutoff: date, history_days: int
) -> DataFrame:
    """Build pre-cutoff activity features and the post-cutoff inactivity label for recently active users."""
    in_history = f"days_ago BETWEEN 1 AND {history_days:d}"
    by_user = daily_activity.withColumn(
        "days_ago", F.datediff(F.lit(cutoff), "day")
    ).groupBy("uid")
    return by_user.agg(
        F.expr(f"min(days_ago) FILTER (WHERE {in_history}) AS days_since_seen"),
        F.expr("count_if(days_ago BETWEEN 1 AND 7) AS n_days_week"),
        F.expr(f"count_if({in_history}) AS n_days"),
        F.expr(f"sum(n_times) FILTER (WHERE {in_history}) AS n_times"),
        F.expr(
            f"count_if(days_ago BETWEEN {1 - HORIZON_DAYS} AND 0) = 0 AS went_silent"
        ),
    ).filter(f"days_since_seen <= {RECENT_DAYS}")
