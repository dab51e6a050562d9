"""Upserts and updates for the user table. Each returns the full table and leaves other columns unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_activity(
    users: DataFrame, activity: DataFrame, monotonic: bool = False
) -> DataFrame:
    """Set ``last_active_ms`` to each user's latest timestamp in the batch, inserting new users.

    The batch overwrites even a newer stored timestamp, unless ``monotonic`` is set.
    """
    latest_activity = activity.groupBy("uid").agg(F.max("active_ms").alias("active_ms"))
    merge_fn = F.greatest if monotonic else F.coalesce
    merged = users.join(latest_activity, "uid", "full").withColumn(
        "last_active_ms", merge_fn("active_ms", "last_active_ms")
    )
    return merged.select(users.columns)


def filter_changed_levels(levels: DataFrame, since_ms: int) -> DataFrame:
    """Return the rows of a full dump that were updated at or after ``since_ms``."""
    return levels.filter(F.col("updated_ms") >= since_ms)


def get_latest_levels(levels: DataFrame, keys: Sequence[str] = ("uid",)) -> DataFrame:
    """Return the latest ``updated_ms, user_level`` per key, breaking ties by the highest level."""
    latest_levels = levels.groupBy(*keys).agg(
        F.expr("max(struct(updated_ms, user_level)) AS winner")
    )
    return latest_levels.select(*keys, "winner.*")


def upsert_levels(users: DataFrame, levels: DataFrame) -> DataFrame:
    """Set ``user_level`` from the batch, even if it is lower than the stored level, inserting new users."""
    latest_levels = get_latest_levels(levels).selectExpr(
        "uid", "user_level AS new_level"
    )
    merged = users.join(latest_levels, "uid", "full").withColumn(
        "user_level", F.coalesce("new_level", "user_level")
    )
    return merged.select(users.columns)


def extract_follow_user_ids(events: DataFrame) -> DataFrame:
    """Return each distinct ``uid`` that is the source or destination of a follow event, even if later unfollowed."""
    return (
        events.filter("is_follow")
        .selectExpr("explode(array(src, dst)) AS uid")
        .distinct()
    )


def build_new_users(users: DataFrame, ids: DataFrame) -> DataFrame:
    """Build a row with null attributes for each id in ``ids`` that is missing from ``users``."""
    return users.limit(0).unionByName(
        ids.join(users, "uid", "left_anti"), allowMissingColumns=True
    )


def ensure_users(users: DataFrame, events: DataFrame) -> DataFrame:
    """Insert any missing users referenced by follow events. Unfollow events do not create users."""
    return users.unionByName(build_new_users(users, extract_follow_user_ids(events)))


def reset_flags(users: DataFrame) -> DataFrame:
    """Reset flags from 1 to 0. Null flags stay null."""
    return users.withColumn("flag", F.expr("IF(flag = 1, 0, flag)"))


def set_flags(users: DataFrame, qualified: DataFrame) -> DataFrame:
    """Flag users whose level meets their ``min_level`` in ``qualified``, without inserting users or clearing flags."""
    joined = users.join(qualified.select("uid", "min_level"), "uid", "left")
    return joined.withColumn(
        "flag", F.expr("IF(user_level >= min_level, 1, flag)")
    ).select(users.columns)


def count_flagged(users: DataFrame) -> DataFrame:
    """Return one row with ``n_flagged``, the number of users whose ratings make them eligible to be recommended."""
    return users.selectExpr("count_if(flag = 1) AS n_flagged")
