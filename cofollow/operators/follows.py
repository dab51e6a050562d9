"""Apply follow and unfollow events to the edges of the graph."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cofollow.operators.arrival import (
    POSITION_COLUMNS,
    arrived_after,
    is_partitioned,
    get_position_columns,
    with_position_columns,
)
from cofollow.scaling.skew import top_k

EDGE_KEY = ["src", "dst"]
EVENT_TIME_ORDER = ("event_s", "seq")
ARRIVAL_ORDER = ("seq",)


def add_follows(follows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Upsert the distinct ``pairs`` into the follow edges. Self-follows are allowed."""
    distinct_pairs = pairs.select(EDGE_KEY).distinct()
    return remove_follows(follows, distinct_pairs).unionByName(distinct_pairs)


def remove_follows(follows: DataFrame, pairs: DataFrame) -> DataFrame:
    """Remove ``pairs`` from the follow edges, in that direction only. Pairs with no matching edge are ignored."""
    return follows.join(pairs.select(EDGE_KEY).distinct(), EDGE_KEY, "left_anti")


def compact_follow_events(
    events: DataFrame, order_by: Sequence[str] = EVENT_TIME_ORDER
) -> DataFrame:
    """Return each pair's latest event by ``order_by``: ``src, dst, is_following, event_s, seq, arrival_differs``.

    Null event times sort first, and exact ties resolve to the unfollow. ``arrival_differs`` flags
    pairs whose latest event in arrival order has the opposite type.
    """
    latest = events.groupBy(EDGE_KEY).agg(
        _last_event_agg(order_by).alias("last"),
        _last_event_agg(ARRIVAL_ORDER).alias("arrived"),
    )
    return latest.selectExpr(
        *EDGE_KEY,
        "NOT last.is_unfollow AS is_following",
        "last.event_s",
        "last.seq",
        "last.is_unfollow != arrived.is_unfollow AS arrival_differs",
    )


def compute_edge_states(events: DataFrame) -> DataFrame:
    """Return each pair's final state ``src, dst, is_following, seq`` after applying the events in arrival order.

    Partitioned events produce one state per pair and ``partition``, with that group's latest ``arrived_at``.
    """
    keys = EDGE_KEY
    aggregates = [
        F.max("seq").alias("seq"),
        F.expr("max(IF(is_follow, NULL, seq)) AS unfollow_seq"),
    ]
    if is_partitioned(events):
        keys = [*keys, "partition"]
        aggregates = [*aggregates, F.max("arrived_at").alias("arrived_at")]
    latest = events.groupBy(keys).agg(*aggregates)
    return latest.selectExpr(
        *EDGE_KEY,
        "NOT seq <=> unfollow_seq AS is_following",
        *get_position_columns(latest),
    )


def compute_edge_changes(states: DataFrame, stored_states: DataFrame) -> DataFrame:
    """Return each pair's latest state, if it is newer than the stored state, with the resulting edge change.

    ``change`` is 1 for an inserted edge, -1 for a deleted edge and 0 otherwise. A pair's ``arrived_at`` never
    decreases, so which partition takes precedence does not depend on batch boundaries.
    """
    previous = with_position_columns(stored_states).select(
        *EDGE_KEY, F.struct("is_following", *POSITION_COLUMNS).alias("stored")
    )
    is_newer = F.col("stored.seq").isNull() | arrived_after(
        F.struct(*POSITION_COLUMNS), F.col("stored")
    )
    updates = (
        with_position_columns(states).join(previous, EDGE_KEY, "left").filter(is_newer)
    )
    if is_partitioned(states):
        clamped_updates = updates.withColumn(
            "arrived_at", F.greatest("arrived_at", "stored.arrived_at")
        )
        updates = top_k(
            clamped_updates, EDGE_KEY, [F.desc("arrived_at"), F.desc("partition")], 1
        )
    change_expr = "int(is_following) - int(stored.is_following <=> true) AS change"
    return updates.selectExpr(*EDGE_KEY, "is_following", *POSITION_COLUMNS, change_expr)


def filter_timestamped_events(events: DataFrame) -> DataFrame:
    """Return the events with a non-null event time."""
    return events.filter("event_s IS NOT NULL")


def get_first_follows(events: DataFrame) -> DataFrame:
    """Return ``src, dst, followed_s`` for each pair's earliest timestamped follow."""
    return (
        filter_timestamped_events(events)
        .filter("is_follow")
        .groupBy(EDGE_KEY)
        .agg(F.min("event_s").alias("followed_s"))
    )


def exclude_self_and_followed(pairs: DataFrame, follows: DataFrame) -> DataFrame:
    """Drop rows where ``uid`` equals or already follows ``rec_uid``."""
    followed = follows.selectExpr("src AS uid", "dst AS rec_uid")
    return pairs.filter("uid != rec_uid").join(
        followed, ["uid", "rec_uid"], "left_anti"
    )


def _last_event_agg(order_by: Sequence[str]) -> Column:
    remaining_columns = [name for name in EVENT_TIME_ORDER if name not in order_by]
    return F.max(
        F.struct(*order_by, F.expr("NOT is_follow AS is_unfollow"), *remaining_columns)
    )
