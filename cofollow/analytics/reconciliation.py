"""Reconcile the stores against their sources to detect lost writes, which would otherwise go unnoticed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.operators.follows import EDGE_KEY, compute_edge_states
from cofollow.operators.serving import is_unexpired, extract_list_owners
from cofollow.scaling.skew import with_match_flag


def reconcile_follows(
    follows: DataFrame, events: DataFrame, as_of: datetime
) -> DataFrame:
    """Return ``src, dst, seq, fault`` for pairs whose stored state contradicts their last event before ``as_of``.

    ``fault`` is "missing" for a follow with no stored edge, and "lingering" for an edge still stored after an unfollow.
    """
    expected_states = compute_edge_states(events.filter(F.col("arrived_at") < as_of))
    mismatches = with_match_flag(expected_states, follows, "is_stored").filter(
        "is_stored != is_following"
    )
    return mismatches.selectExpr(
        *EDGE_KEY, "seq", "IF(is_following, 'missing', 'lingering') AS fault"
    )


def reconcile_served_lists(
    published: DataFrame, served: DataFrame, at: datetime
) -> DataFrame:
    """Return ``uid, status, never_expires`` for each owner of a ``published`` list or a list served at time ``at``.

    A published list is "served" if it matches the store, "doubled" if a write appended instead of overwriting,
    "different" for any other mismatch, or "missing". A served list that is not in ``published`` is "left_over".
    """
    unexpired = extract_list_owners(served.filter(is_unexpired(F.lit(at)))).selectExpr(
        "owner AS uid", "rec_uids AS stored", "expires_at"
    )
    status = """CASE WHEN stored IS NULL THEN 'missing' WHEN rec_uids IS NULL THEN 'left_over'
                     WHEN stored = rec_uids THEN 'served' WHEN stored = rec_uids || rec_uids THEN 'doubled'
                     ELSE 'different' END"""
    return published.join(unexpired, "uid", "full").selectExpr(
        "uid",
        f"{status} AS status",
        "stored IS NOT NULL AND expires_at IS NULL AS never_expires",
    )


def reconcile_activity(
    users: DataFrame, activity: DataFrame, since_ms: int, until_ms: int
) -> DataFrame:
    """Return ``uid, last_active_ms, logged_ms`` for users who are active in the log but inactive in the store.

    Each daily merge overwrites the stored timestamp, so one late-arriving record can move it back before ``since_ms``.
    Logged timestamps at or after ``until_ms`` are invalid and are ignored.
    """
    activity_in_range = activity.filter(
        F.col("active_ms").between(since_ms, until_ms - 1)
    )
    latest_logged = activity_in_range.groupBy("uid").agg(
        F.max("active_ms").alias("logged_ms")
    )
    mismatches = latest_logged.join(users, "uid", "left").filter(
        f"last_active_ms IS NULL OR last_active_ms < {since_ms:d}"
    )
    return mismatches.select("uid", "last_active_ms", "logged_ms")
