"""Queries for the rating rules and the jobs that update user flags from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.analytics.lists import detect_flag_changes
from cofollow.operators import ratings, users
from cofollow.operators.serving import is_unexpired
from cofollow.plans import flags
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from cofollow.scaling.parallel import run_in_parallel

_VERDICTS = f"WITH {sql.RATINGS_CTES}, {sql.build_rating_rule_ctes()}"


def latest_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each streamer's latest three ratings from the last 30 days."""
    return ratings.latest_ratings(Archive(spark, folder).recent_ratings())


LATEST_RATINGS_SQL = (
    f"{_VERDICTS} SELECT video_id, uid, rating, rated_s, rn FROM newest"
)


def rule_three_b(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamers whose latest three ratings are B or better, with the rule's minimum level."""
    return ratings.apply_three_b_rule(latest_ratings(spark, folder))


RULE_THREE_B_SQL = (
    f"{_VERDICTS} SELECT uid, 15 AS min_level FROM verdicts WHERE three_b"
)


def rule_two_a(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamers whose latest two of three ratings are A or better, with the rule's minimum level."""
    return ratings.apply_two_a_rule(latest_ratings(spark, folder))


RULE_TWO_A_SQL = f"{_VERDICTS} SELECT uid, 4 AS min_level FROM verdicts WHERE two_a"


def qualified_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return streamers who pass either rule, with the minimum level required to be flagged."""
    latest_df = latest_ratings(spark, folder)
    return ratings.get_qualified_users(
        ratings.apply_three_b_rule(latest_df), ratings.apply_two_a_rule(latest_df)
    )


QUALIFIED_USERS_SQL = (
    f"{_VERDICTS} SELECT uid, min_level FROM verdicts WHERE three_b OR two_a"
)


def set_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag users who qualify based on the last 30 days of ratings, preserving existing flags."""
    return users.set_flags(
        Archive(spark, folder).users(),
        ratings.rule_verdicts(latest_ratings(spark, folder)),
    )


_ADDED_FLAGS = """
SELECT uid, last_active_ms, user_level, IF(user_level >= min_level, 1, flag) AS flag
FROM graph_users LEFT JOIN verdicts USING (uid)"""

SET_FLAGS_SQL = f"{_VERDICTS} {_ADDED_FLAGS}"


def count_flagged(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored users with flag = 1."""
    return users.count_flagged(Archive(spark, folder).users())


COUNT_FLAGGED_SQL = "SELECT count(*) AS n_flagged FROM graph_users WHERE flag = 1"


def reset_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Clear all flags, verify that none remain and return the updated users table."""
    graph = Archive(spark, folder).restore_users()
    flags.run_flag_reset(graph)
    return graph.users.read()


RESET_FLAGS_SQL = "SELECT uid, last_active_ms, user_level, IF(flag = 1, 0, flag) AS flag FROM graph_users"


def refresh_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Run the weekly job to recompute all flags from 30 daily rating partitions and return the users table."""
    archive = Archive(spark, folder)
    graph, ratings_root = run_in_parallel(
        archive.restore_users,
        lambda: archive.restore_logs("rating_lines", archive.last_30_days),
    )
    flags.run_flag_refresh(graph, ratings_root, archive.quarantine(), archive.run_date)
    return graph.users.read()


REFRESH_FLAGS_SQL = (
    f"{_VERDICTS}, {sql.build_flag_refresh_ctes('graph_users')} SELECT * FROM reflagged"
)


def flag_from_one_day(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the rules to yesterday's ratings only, preserving existing flags, and return the users table."""
    archive = Archive(spark, folder)
    graph, ratings_root = run_in_parallel(
        archive.restore_users,
        lambda: archive.restore_logs("rating_lines", [archive.yesterday]),
    )
    flags.run_one_day_flags(
        graph, ratings_root, archive.quarantine(), archive.yesterday
    )
    return graph.users.read()


FLAG_FROM_ONE_DAY_SQL = f"""
WITH {sql.RATINGS_CTES},
one_day AS (SELECT DISTINCT * FROM rating_copies WHERE {sql.YESTERDAY_FILTER}), {sql.build_rating_rule_ctes("one_day")}
{_ADDED_FLAGS}"""


def preview_flag_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return users the weekly refresh would flag or unflag, with the number of unexpired lists they appear in."""
    archive = Archive(spark, folder)
    users_df = archive.users()
    unexpired_df = archive.table("served_lists").filter(
        is_unexpired(F.lit(archive.run_start))
    )
    return detect_flag_changes(
        users_df,
        flags.refresh_flags(users_df, archive.recent_rating_lines()),
        unexpired_df,
    )


PREVIEW_FLAG_CHANGES_SQL = f"""{_VERDICTS}, {sql.SERVED_LISTS_CTES}
SELECT uid, IF(flag = 1, 'lost', 'gained') AS change,
       (SELECT count(*) FROM served_items
        WHERE rec_uid = uid AND (expires_at IS NULL OR expires_at > {sql.RUN_START})) AS n_served_lists
FROM graph_users LEFT JOIN verdicts USING (uid)
WHERE coalesce(flag = 1, false) <> coalesce(user_level >= min_level, false)"""
