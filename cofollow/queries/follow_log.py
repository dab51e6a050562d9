"""Queries that apply follow events to the edge table and analyze follow history."""

from pyspark.sql import DataFrame, SparkSession

from cofollow.analytics import follows as history
from cofollow.analytics import reconciliation
from cofollow.functions.calendar import start_of_day
from cofollow.operators import follows
from cofollow.plans.loads import compact_follow_log
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive


def add_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the union of the stored edges and all (src, dst) pairs with a follow event."""
    archive = Archive(spark, folder)
    return follows.add_follows(archive.follows(), archive.events().filter("is_follow"))


ADD_FOLLOWS_SQL = f"""
WITH {sql.EVENTS_CTES}
SELECT src, dst FROM graph_follows UNION SELECT src, dst FROM follow_events WHERE is_follow"""


def remove_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored edges, excluding (src, dst) pairs with an unfollow event."""
    archive = Archive(spark, folder)
    return follows.remove_follows(
        archive.follows(), archive.events().filter("NOT is_follow")
    )


REMOVE_FOLLOWS_SQL = f"""
WITH {sql.EVENTS_CTES}
SELECT src, dst FROM graph_follows EXCEPT SELECT src, dst FROM follow_events WHERE NOT is_follow"""


def fold_follow_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the compacted follow log, keeping each pair's latest event by event time.

    Pairs whose final state would differ in arrival order are marked with ``arrival_differs``.
    """
    archive = Archive(spark, folder)
    return compact_follow_log(
        archive.table("follow_messages"), archive.scratch("compacted")
    )


FOLD_FOLLOW_EVENTS_SQL = f"""
WITH {sql.EVENTS_CTES}
SELECT src, dst, is_follow AS is_following, event_s, seq,
       is_follow <> arg_max(is_follow, seq) OVER (PARTITION BY src, dst) AS arrival_differs
FROM follow_events
QUALIFY row_number() OVER (PARTITION BY src, dst ORDER BY event_s DESC NULLS LAST, seq DESC) = 1"""


def reconcile_follows(spark: SparkSession, folder: str) -> DataFrame:
    """Find follow and unfollow events that the week-old edge snapshot should reflect but does not."""
    archive = Archive(spark, folder)
    return reconciliation.reconcile_follows(
        archive.follows(), archive.events(), start_of_day(archive.days_back(7))
    )


RECONCILE_FOLLOWS_SQL = f"""
WITH {sql.EVENTS_CTES}
SELECT src, dst, seq, IF(is_follow, 'missing', 'lingering') AS fault FROM follow_events e
WHERE arrived_at < TIMESTAMPTZ '2024-01-24 00:00:00+00'
QUALIFY seq = max(seq) OVER (PARTITION BY src, dst)
    AND is_follow <> EXISTS (FROM graph_follows f WHERE f.src = e.src AND f.dst = e.dst)"""


def follower_growth_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily follower gains, losses and running totals per account, ignoring no-op events."""
    archive = Archive(spark, folder)
    return history.follower_growth_daily(archive.events(), archive.follows())


FOLLOWER_GROWTH_DAILY_SQL = f"""
WITH {sql.EVENTS_CTES},
effective AS (
    SELECT dst AS uid, epoch_ms(epoch_ms(arrived_at))::DATE AS arrival_day, is_follow
    FROM follow_events LEFT JOIN (SELECT *, true AS is_stored FROM graph_follows) USING (src, dst)
    QUALIFY is_follow <> coalesce(lag(is_follow) OVER (PARTITION BY src, dst ORDER BY seq), is_stored, false)),
daily AS (
    SELECT uid, arrival_day, count(*) FILTER (is_follow) AS n_gained, count(*) FILTER (NOT is_follow) AS n_lost
    FROM effective GROUP BY ALL)
SELECT *, ((SELECT count(*) FROM graph_follows WHERE dst = uid)
           + sum(n_gained - n_lost) OVER (PARTITION BY uid ORDER BY arrival_day))::BIGINT AS n_fans
FROM daily"""


def follow_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start and end time of each follow interval per (src, dst) pair."""
    return history.follow_spells(Archive(spark, folder).events())


FOLLOW_SPELLS_SQL = f"""
WITH {sql.EVENTS_CTES},
switches AS (
    SELECT * FROM timed_events
    QUALIFY is_follow <> lag(is_follow, 1, false) OVER (PARTITION BY src, dst ORDER BY event_s, seq))
SELECT src, dst, (row_number() OVER in_order + 1) // 2 AS spell_no,
       event_s AS start_s, lead(event_s) OVER in_order AS end_s
FROM switches WINDOW in_order AS (PARTITION BY src, dst ORDER BY event_s, seq) QUALIFY is_follow"""


def follow_churn_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts that mass-follow and quickly unfollow, which distorts audience overlap counts."""
    return history.follow_churn_accounts(Archive(spark, folder).events())


FOLLOW_CHURN_ACCOUNTS_SQL = f"""
WITH {sql.EVENTS_CTES},
marked AS (
    SELECT src,
           EXISTS (FROM timed_events e WHERE (e.src, e.dst) = (f.src, f.dst) AND NOT is_follow
                   AND event_s - followed_s BETWEEN 0 AND 86400) AS dropped,
           count(*) OVER (PARTITION BY src ORDER BY followed_s RANGE 3599 PRECEDING) AS in_hour
    FROM first_follows f)
SELECT src AS uid, count(*) AS n_followed, count(*) FILTER (dropped) AS n_dropped, max(in_hour) AS peak_hour
FROM marked GROUP BY src HAVING n_followed >= 10 AND 2 * n_dropped >= n_followed"""
