"""Week-over-week turnover, conversion and offline evaluation of the recommendation lists."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.functions.grids import create_literal_df
from cofollow.functions.times import HOUR_S
from cofollow.operators.follows import (
    EDGE_KEY,
    get_first_follows,
    exclude_self_and_followed,
)
from cofollow.operators.recommend import REC_KEY
from cofollow.operators.roles import (
    select_active_fans,
    select_eligible_candidates,
    filter_follows_by_fans,
)
from cofollow.operators.serving import (
    get_latest_servable_lists,
    explode_list_items,
    extract_list_owners,
)
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import copartition


def compute_list_turnover(
    lists: DataFrame, old_week: date, new_week: date
) -> DataFrame:
    """Classify each owner's list as added, dropped, changed or the same, and report the items that differ."""

    def get_lists_for_week(week: date, items_col: str) -> DataFrame:
        return get_latest_servable_lists(
            lists.filter(F.col("week_start") == week), "line_no"
        ).toDF("uid", items_col)

    joined = get_lists_for_week(old_week, "old").join(
        get_lists_for_week(new_week, "new"), "uid", "full"
    )
    status = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'dropped'
                     WHEN old = new THEN 'same' ELSE 'changed' END"""
    comparison = joined.selectExpr(
        "uid",
        f"{status} AS status",
        "coalesce(old, array()) AS old",
        "coalesce(new, array()) AS new",
    )
    return comparison.selectExpr(
        "uid",
        "status",
        "sort_array(array_except(new, old)) AS entered",
        "sort_array(array_except(old, new)) AS departed",
        "bigint(size(array_intersect(old, new))) AS n_kept",
    )


def build_impressions(first_follows: DataFrame, served: DataFrame) -> DataFrame:
    """Return one row per first follow and distinct item in the followed account's list, including expired lists.

    ``converted`` is true if the fan first followed that item within the next hour.
    """
    lists = extract_list_owners(served).selectExpr(
        "owner AS dst", "rec_uids", "expires_at"
    )
    impressions = first_follows.join(
        explode_list_items(lists, "dst", "expires_at"), "dst"
    )
    item_follows = first_follows.selectExpr(
        "src", "dst AS rec_uid", "followed_s AS taken_up_s"
    )
    converted = F.expr(
        f"coalesce(taken_up_s - followed_s BETWEEN 1 AND {HOUR_S}, false)"
    )
    return impressions.join(item_follows, ["src", "rec_uid"], "left").withColumn(
        "converted", converted
    )


def served_list_conversion(events: DataFrame, served: DataFrame) -> DataFrame:
    """Compute impressions, conversions and conversion ``rate`` by list position, for lists unexpired when shown."""
    impressions = build_impressions(materialize(get_first_follows(events)), served)
    unexpired = impressions.filter(
        "expires_at IS NULL OR unix_micros(expires_at) / 1e6 > followed_s"
    )
    counts = unexpired.groupBy("list_position").agg(
        F.count("*").alias("n_impressions"),
        F.count_if("converted").alias("n_conversions"),
    )
    return counts.withColumn("rate", F.expr("n_conversions / n_impressions"))


def build_evaluation_targets(
    users: DataFrame, follows: DataFrame, events: DataFrame, since_ms: int
) -> DataFrame:
    """Return ground-truth ``uid, rec_uid`` pairs: new follows from active users to eligible candidates."""
    active_follows = filter_follows_by_fans(
        events.filter("is_follow").select(EDGE_KEY), select_active_fans(users, since_ms)
    )
    candidate_follows = active_follows.join(
        select_eligible_candidates(users, since_ms).toDF("dst"), "dst", "left_semi"
    )
    observed_follows, existing_follows = copartition(
        EDGE_KEY, materialize(candidate_follows.distinct()), follows
    )
    return exclude_self_and_followed(
        observed_follows.selectExpr("src AS uid", "dst AS rec_uid"), existing_follows
    )


def evaluate_lists(
    ranked: DataFrame, targets: DataFrame, cutoffs: Sequence[int] = (1, 5, 10, 30)
) -> DataFrame:
    """Compute hits and mean precision, recall and reciprocal rank at each ``k``, over all users who have targets."""
    materialized = run_in_parallel(
        lambda: materialize(targets),
        lambda: materialize(ranked.select(*REC_KEY, "rank")),
    )
    ground_truth, predictions = copartition(REC_KEY, *materialized)
    target_ranks = ground_truth.join(predictions, REC_KEY, "left").withColumn(
        "k", F.explode(F.lit(list(cutoffs)))
    )
    per_user = target_ranks.groupBy("k", "uid").agg(
        F.count("*").alias("n_targets"),
        F.expr("count_if(rank <= k) AS hits"),
        F.min("rank").alias("best"),
    )
    metrics = per_user.groupBy("k").agg(
        F.expr("count(*) AS n_users"),
        F.expr("sum(hits) AS n_hits"),
        F.expr("avg(hits / k) AS mean_precision"),
        F.expr("avg(hits / n_targets) AS mean_recall"),
        F.expr("avg(IF(best <= k, 1 / best, 0)) AS mean_reciprocal_rank"),
    )
    report = create_literal_df(targets.sparkSession, ["k"], [[k] for k in cutoffs])
    return report.join(metrics, "k", "left").fillna(0, ["n_users", "n_hits"])


def detect_flag_changes(
    users: DataFrame, refreshed: DataFrame, served: DataFrame
) -> DataFrame:
    """Return ``uid, change, n_served_lists`` for users who "gained" or "lost" the flag.

    ``n_served_lists`` is the number of served lists that contain the user.
    """
    previous_flags = users.selectExpr("uid", "flag <=> 1 AS was_flagged")
    changed = previous_flags.join(refreshed, "uid").filter(
        "was_flagged != (flag <=> 1)"
    )
    list_counts = (
        explode_list_items(extract_list_owners(served))
        .groupBy(F.col("rec_uid").alias("uid"))
        .count()
    )
    return changed.join(list_counts, "uid", "left").selectExpr(
        "uid",
        "IF(was_flagged, 'lost', 'gained') AS change",
        "coalesce(count, 0) AS n_served_lists",
    )
