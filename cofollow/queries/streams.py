"""Queries that run each streaming job until it has consumed the archived topic or logs."""

from pyspark.sql import DataFrame, SparkSession

from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from cofollow.streaming.follow_graph import (
    FollowerCountsJob,
    FollowGraph,
    LiveRecommendationsJob,
)
from cofollow.streaming.follow_signals import (
    FollowBacksJob,
    FollowBurstsJob,
    TrendingStreamersJob,
)
from cofollow.streaming.logs import (
    ActivitySessionsJob,
    RatingEligibilityJob,
    UserPropertiesJob,
    union_activity_and_levels,
)
from cofollow.streaming.messages import FollowSuggestionsJob, TopicHealthJob


def maintain_follow_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the stream of follow and unfollow events to the graph and return the stored edges."""
    archive = Archive(spark, folder)
    job = FollowGraph(archive.restore_graph(), archive.quarantine())
    return job.catch_up(archive.message_stream(), archive.scratch("progress"))


MAINTAIN_FOLLOW_GRAPH_SQL = f"WITH {sql.EVENTS_CTES} SELECT * FROM final_edges"


def stream_follower_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's follower count before and after processing the stream."""
    archive = Archive(spark, folder)
    job = FollowerCountsJob(archive.scratch("state"), archive.follows())
    return job.catch_up(archive.message_stream(), archive.scratch("progress"))


STREAM_FOLLOWER_COUNTS_SQL = f"""
WITH {sql.EVENTS_CTES}
SELECT uid, (SELECT count(*) FROM graph_follows WHERE dst = uid) AS fans_before,
       (SELECT count(*) FROM final_edges WHERE dst = uid) AS fans_now
FROM (SELECT dst AS uid FROM graph_follows UNION SELECT dst FROM follow_events)"""


def stream_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Update the ranked recommendations as follow and unfollow events arrive."""
    archive = Archive(spark, folder)
    job = LiveRecommendationsJob(
        archive.scratch("state"), *archive.graph(), archive.since_ms
    )
    return job.catch_up(archive.message_stream(), archive.scratch("progress"))


STREAM_RECOMMENDATIONS_SQL = f"WITH {sql.EVENTS_CTES}, {sql.build_ranking_ctes(follows='final_edges')} SELECT * FROM ranked"


def stream_trending_streamers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten accounts by new followers per one-hour window, sliding every 15 minutes."""
    archive = Archive(spark, folder)
    job = TrendingStreamersJob(spark, archive.scratch("state"))
    return job.catch_up(archive.message_stream(), archive.scratch("progress"))


STREAM_TRENDING_STREAMERS_SQL = f"""
WITH {sql.EVENTS_CTES},
windowed AS (
    SELECT to_timestamp(floor(event_s / 900) * 900 - unnest([0, 900, 1800, 2700])) AS window_start, src, dst
    FROM timed_events WHERE is_follow AND {sql.utc_date_sql("event_s::HUGEINT * 1000")} IS NOT NULL)
SELECT window_start, dst AS uid, count(DISTINCT src) AS n_fans,
       row_number() OVER (PARTITION BY window_start ORDER BY n_fans DESC, dst) AS rank
FROM windowed GROUP BY window_start, dst QUALIFY rank <= 10"""


def stream_follow_backs(spark: SparkSession, folder: str) -> DataFrame:
    """Return follows that were reciprocated within 24 hours."""
    archive = Archive(spark, folder)
    job = FollowBacksJob(spark, archive.scratch("state"))
    return job.catch_up(archive.message_stream(), archive.scratch("progress"))


STREAM_FOLLOW_BACKS_SQL = f"""
WITH {sql.EVENTS_CTES}
SELECT DISTINCT a.src, a.dst, a.event_s AS followed_s, b.event_s AS returned_s
FROM timed_events a JOIN timed_events b ON a.src = b.dst AND a.dst = b.src
WHERE a.is_follow AND b.is_follow AND a.src <> a.dst AND b.event_s - a.event_s BETWEEN 1 AND 86400"""


def stream_follow_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect accounts that send ten or more follows in an hourly window, an early sign of bot activity."""
    archive = Archive(spark, folder)
    job = FollowBurstsJob(spark, archive.scratch("state"))
    return job.catch_up(archive.message_stream(), archive.scratch("progress"))


STREAM_FOLLOW_BURSTS_SQL = f"""
WITH {sql.EVENTS_CTES}
SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, src AS uid, count(*) AS n_follows
FROM follow_events WHERE is_follow GROUP BY ALL HAVING n_follows >= 10"""


def stream_follow_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the followed streamer's served list for each follow event, excluding accounts already followed."""
    archive = Archive(spark, folder)
    job = FollowSuggestionsJob(
        archive.scratch("state"), archive.table("served_lists"), archive.follows()
    )
    return job.catch_up(archive.message_stream(), archive.scratch("progress"))


STREAM_FOLLOW_SUGGESTIONS_SQL = f"""
WITH {sql.EVENTS_CTES}, {sql.SERVED_LISTS_CTES},
asked AS (SELECT * FROM follow_events WHERE is_follow QUALIFY seq = min(seq) OVER (PARTITION BY payload))
SELECT seq, src, dst, list(rec_uid ORDER BY list_position) AS rec_uids
FROM asked a JOIN served_items ON owner = dst
WHERE (expires_at IS NULL OR expires_at > arrived_at) AND rec_uid NOT IN (src, dst)
  AND NOT EXISTS (FROM graph_follows f WHERE f.src = a.src AND f.dst = rec_uid)
GROUP BY seq, src, dst"""


def stream_topic_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count the topic's malformed, duplicate and late messages per hour."""
    archive = Archive(spark, folder)
    job = TopicHealthJob(spark, archive.scratch("state"))
    return job.catch_up(archive.message_stream(), archive.scratch("progress"))


STREAM_TOPIC_HEALTH_SQL = f"""
WITH {sql.EVENTS_CTES},
timing AS (
    SELECT seq, is_follow AS follows, seq > min(seq) OVER (PARTITION BY payload) AS is_repeat,
           floor(epoch(arrived_at))::BIGINT - event_s AS lag_s
    FROM follow_events)
SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, count(*) AS n_messages,
       count(*) FILTER (doc IS NULL) AS n_broken, count(*) FILTER (follows) AS n_follows,
       count(*) FILTER (NOT follows) AS n_unfollows, count(*) FILTER (is_repeat) AS n_repeats,
       count(*) FILTER (lag_s > 600) AS n_late, max(lag_s) AS max_lag_s
FROM messages LEFT JOIN timing USING (seq) GROUP BY hour_start"""


def stream_user_properties(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the activity log and level dump streams and return the updated user table."""
    archive = Archive(spark, folder)
    lines = union_activity_and_levels(
        archive.line_stream("activity_lines"), archive.line_stream("level_lines")
    )
    job = UserPropertiesJob(
        archive.scratch("state"), archive.restore_users(), archive.quarantine()
    )
    return job.catch_up(lines, archive.scratch("progress"))


STREAM_USER_PROPERTIES_SQL = f"""
WITH {sql.ACTIVITY_CTES}, {sql.LEVELS_CTES}
SELECT uid, greatest(new_ms, last_active_ms) AS last_active_ms, coalesce(new_level, user_level) AS user_level, flag
FROM graph_users
FULL JOIN (SELECT uid, max(active_ms) AS new_ms FROM activity GROUP BY uid) USING (uid)
FULL JOIN (SELECT uid, arg_max(user_level, log_day) AS new_level FROM daily_levels GROUP BY uid) USING (uid)"""


def stream_activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's activity using a 30-minute inactivity gap."""
    archive = Archive(spark, folder)
    job = ActivitySessionsJob(spark, archive.scratch("state"))
    return job.catch_up(
        archive.line_stream("activity_lines"), archive.scratch("progress")
    )


STREAM_ACTIVITY_SESSIONS_SQL = f"""
WITH {sql.ACTIVITY_CTES},
gaps AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY uid ORDER BY time_ms) AS gap_ms
    FROM (SELECT DISTINCT uid, time_ms FROM activity)),
numbered AS (SELECT *, count(*) FILTER (gap_ms > 1800000) OVER (PARTITION BY uid ORDER BY time_ms) AS visit FROM gaps)
SELECT uid, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS n_times FROM numbered GROUP BY uid, visit"""


def stream_rating_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Re-evaluate each rated user's eligibility for the flag whenever one of their ratings arrives."""
    archive = Archive(spark, folder)
    job = RatingEligibilityJob(archive.scratch("state"), archive.users())
    return job.catch_up(
        archive.line_stream("rating_lines"), archive.scratch("progress")
    )


STREAM_RATING_FLAGS_SQL = f"""
WITH {sql.RATINGS_CTES}, {sql.build_rating_rule_ctes("ratings")}
SELECT uid, latest_s, coalesce(user_level >= min_level, false) AS qualifies
FROM verdicts JOIN graph_users USING (uid)"""
