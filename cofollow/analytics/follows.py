"""Follow history and account behaviour reports, built from events since the stored graph keeps only current state."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.functions.times import DAY_S, HOUR_S, truncate_epoch, to_utc_date
from cofollow.operators.follows import (
    ARRIVAL_ORDER,
    EVENT_TIME_ORDER,
    EDGE_KEY,
    get_first_follows,
    filter_timestamped_events,
)
from cofollow.scaling.ordering import (
    range_partition_if_skewed,
    with_previous,
    with_running_sums,
)
from cofollow.scaling.scratch import materialize
from cofollow.scaling.skew import join_skewed_to_summary, with_match_flag


def follower_growth_daily(events: DataFrame, follows: DataFrame) -> DataFrame:
    """Compute each account's ``n_gained``, ``n_lost`` and running ``n_fans`` per UTC ``arrival_day``.

    Events are applied to ``follows`` in arrival order, and only those that change an edge's state are counted.
    """
    dated_events = events.select(
        *EDGE_KEY,
        "seq",
        "is_follow",
        to_utc_date(F.unix_millis("arrived_at")).alias("arrival_day"),
    )
    with_prev_state = with_previous(
        range_partition_if_skewed(dated_events, EDGE_KEY, ARRIVAL_ORDER),
        EDGE_KEY,
        ARRIVAL_ORDER,
        "is_follow",
        "was_following",
    )
    first_events = with_match_flag(
        with_prev_state.filter("was_following IS NULL").drop("was_following"),
        follows,
        "was_following",
    )
    state_changes = with_prev_state.unionByName(first_events).filter(
        "is_follow != was_following"
    )
    daily_counts = state_changes.groupBy("dst", "arrival_day").agg(
        F.expr("count_if(is_follow) AS n_gained"),
        F.expr("count_if(NOT is_follow) AS n_lost"),
    )
    return daily_counts.join(follows.groupBy("dst").count(), "dst", "left").selectExpr(
        "dst AS uid",
        "arrival_day",
        "n_gained",
        "n_lost",
        "coalesce(count, 0) + sum(n_gained - n_lost) OVER (PARTITION BY dst ORDER BY arrival_day) AS n_fans",
    )


def follow_spells(events: DataFrame) -> DataFrame:
    """Return ``src, dst, spell_no, start_s, end_s`` for each event-time interval in which a fan followed an account.

    Every pair's initial state is not following. ``end_s`` is null while the interval is open.
    """
    partitioned = range_partition_if_skewed(
        filter_timestamped_events(events).select(
            *EDGE_KEY, *EVENT_TIME_ORDER, "is_follow"
        ),
        EDGE_KEY,
        EVENT_TIME_ORDER,
    )
    with_prev_state = with_previous(
        partitioned, EDGE_KEY, EVENT_TIME_ORDER, "is_follow", "was_following"
    )
    state_changes = with_prev_state.filter(
        "is_follow != coalesce(was_following, false)"
    )
    with_interval_id = with_running_sums(
        state_changes,
        EDGE_KEY,
        EVENT_TIME_ORDER,
        spell_no=F.col("is_follow").cast("int"),
    )
    return with_interval_id.groupBy(*EDGE_KEY, "spell_no").agg(
        F.min("event_s").alias("start_s"),
        F.expr("max(IF(is_follow, NULL, event_s)) AS end_s"),
    )


def follow_churn_accounts(
    events: DataFrame, min_followed: int = 10, within_s: int = DAY_S
) -> DataFrame:
    """Find accounts that follow at least ``min_followed`` others and unfollow half or more within ``within_s`` seconds.

    Returns ``uid, n_followed, n_dropped`` and ``peak_hour``, the maximum number of first follows in any
    3,600-second sliding window.
    """
    distinct_events = materialize(
        filter_timestamped_events(events)
        .select(*EDGE_KEY, "is_follow", "event_s")
        .distinct()
    )
    first_follows = get_first_follows(distinct_events)
    unfollows = join_skewed_to_summary(
        distinct_events.filter("NOT is_follow"), first_follows, EDGE_KEY
    )
    quick_unfollows = unfollows.filter(
        f"event_s - followed_s BETWEEN 0 AND {within_s:d}"
    ).groupBy("src")
    account_stats = (
        first_follows.groupBy("src")
        .agg(F.count("*").alias("n_followed"))
        .join(quick_unfollows.agg(F.count_distinct("dst").alias("n_dropped")), "src")
    )
    churn_accounts = materialize(
        account_stats.filter(
            f"n_followed >= {min_followed:d} AND 2 * n_dropped >= n_followed"
        )
    )
    hourly_peaks = _compute_peak_hourly_follows(
        first_follows.join(churn_accounts, "src", "left_semi")
    )
    return churn_accounts.join(hourly_peaks, "src").withColumnRenamed("src", "uid")


def _compute_peak_hourly_follows(first_follows: DataFrame) -> DataFrame:
    # Any 3,600-second window fits in two adjacent clock hours, so each window partition sorts at most 7,200 rows.
    hour_start_s = truncate_epoch(F.col("followed_s"), HOUR_S)
    counts_per_second = (
        first_follows.groupBy("src", "followed_s")
        .count()
        .withColumn("block", F.explode(F.array(hour_start_s, hour_start_s + HOUR_S)))
    )
    trailing_hour = (
        Window.partitionBy("src", "block")
        .orderBy("followed_s")
        .rangeBetween(1 - HOUR_S, 0)
    )
    rolling_counts = counts_per_second.withColumn(
        "n_follows", F.sum("count").over(trailing_hour)
    )
    return rolling_counts.groupBy("src").agg(F.max("n_follows").alias("peak_hour"))
