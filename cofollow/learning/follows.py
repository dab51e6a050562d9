"""Edge-level models for unfollow prediction and recommendation reranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.analytics.activity import add_activity_date
from cofollow.analytics.lists import build_impressions
from cofollow.learning.features import STREAMER_FEATURES, build_account_features
from cofollow.learning.fitting import (
    TrainingResult,
    fit_classifier,
    compute_auc,
    save_report,
    with_probabilities,
)
from cofollow.operators.follows import (
    EDGE_KEY,
    get_first_follows,
    filter_timestamped_events,
)
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import join_skewed_to_summary, with_match_flag
from cofollow.storage.tables import write_versioned_table

UNFOLLOW_FEATURES = {
    **STREAMER_FEATURES,
    "accounts_followed": "log1p(n_followed)",
    "days_active": "log1p(n_days_active)",
    "recent_follows": "log1p(n_recent_follows)",
}

RERANKING_FEATURES = {
    **STREAMER_FEATURES,
    "log_position": "ln(list_position)",
    "inverse_position": "1 / list_position",
    "was_a_fan_already": "was_fan",
}


def train_unfollow_model(
    users: DataFrame,
    follows: DataFrame,
    events: DataFrame,
    ratings: DataFrame,
    activity: DataFrame,
    cutoff_s: int,
    folder: str,
) -> TrainingResult:
    """Train a classifier on which stored edges were unfollowed before the cutoff, then score the remaining edges.

    Predictions are ``src, dst, unfollowed, probability``. Only the ``unfollowed`` label uses post-cutoff data.
    """
    before_cutoff = f"event_s < {cutoff_s:d}"
    by_edge = filter_timestamped_events(events).groupBy(EDGE_KEY)
    pre_cutoff_activity = add_activity_date(activity).filter(
        F.col("epoch_ms") < cutoff_s * 1000
    )
    by_fan = pre_cutoff_activity.groupBy(F.col("uid").alias("src"))
    outcomes, account_features, activity_features = run_in_parallel(
        lambda: materialize(
            by_edge.agg(
                F.expr(f"any(is_follow AND {before_cutoff}) AS followed_before"),
                F.expr(f"any(NOT is_follow AND {before_cutoff}) AS unfollowed_before"),
                F.expr(f"any(NOT is_follow AND NOT {before_cutoff}) AS unfollowed"),
            )
        ),
        lambda: materialize(build_account_features(users, follows, ratings, cutoff_s)),
        lambda: materialize(by_fan.agg(F.count_distinct("day").alias("n_days_active"))),
    )
    recent_follows = outcomes.groupBy("src").agg(
        F.count_if("followed_before").alias("n_recent_follows")
    )
    fan_features = (
        account_features.selectExpr("uid AS src", "n_followed")
        .join(activity_features, "src", "left")
        .join(recent_follows, "src", "left")
    )
    streamer_features = account_features.drop("n_followed").withColumnRenamed(
        "uid", "dst"
    )
    labelled_edges = (
        follows.distinct()
        .join(outcomes.drop("followed_before"), EDGE_KEY, "left")
        .fillna(False)
    )
    examples = materialize(
        join_skewed_to_summary(labelled_edges, fan_features, "src").join(
            streamer_features, "dst"
        )
    )

    fit_classifier(examples, UNFOLLOW_FEATURES, "unfollowed_before", folder)
    scored = with_probabilities(examples.filter("NOT unfollowed_before"), folder)
    predictions = write_versioned_table(
        scored.selectExpr(*EDGE_KEY, "unfollowed", "probabilities[1] AS probability"),
        f"{folder}/scores",
    )
    return TrainingResult(
        predictions,
        save_report(
            compute_auc(predictions, "unfollowed", model="probability"), folder
        ),
    )


def train_reranking_model(
    users: DataFrame,
    follows: DataFrame,
    events: DataFrame,
    ratings: DataFrame,
    served_lists: DataFrame,
    cutoff_s: int,
    folder: str,
) -> TrainingResult:
    """Train a conversion model on impressions shown to new fans before the cutoff, then score the later impressions.

    Predictions are ``src, dst, rec_uid, list_position, converted, probability``. The report compares
    the model's AUC with that of the served list order.
    """
    first_follows, account_features = run_in_parallel(
        lambda: materialize(
            with_match_flag(get_first_follows(events), follows, "was_fan")
        ),
        lambda: materialize(build_account_features(users, follows, ratings, cutoff_s)),
    )
    impressions = build_impressions(first_follows, served_lists).join(
        account_features.withColumnRenamed("uid", "rec_uid"), "rec_uid", "left"
    )

    # Avoid label leakage: an impression shown before the cutoff that converts after it is a negative in training.
    label = f"converted AND taken_up_s < {cutoff_s:d}"
    fit_classifier(
        impressions.filter(F.col("followed_s") < cutoff_s),
        RERANKING_FEATURES,
        label,
        folder,
    )
    scored = with_probabilities(
        impressions.filter(F.col("followed_s") >= cutoff_s), folder
    ).selectExpr(
        *EDGE_KEY,
        "rec_uid",
        "list_position",
        "converted",
        "probabilities[1] AS probability",
    )
    predictions = write_versioned_table(scored, f"{folder}/scores")
    report = compute_auc(
        predictions, "converted", model="probability", list_position="1 / list_position"
    )
    return TrainingResult(predictions, save_report(report, folder))
