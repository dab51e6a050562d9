"""User table maintenance queries: activity, levels and new accounts."""

from pyspark.sql import DataFrame, SparkSession

from cofollow.graph.structure import with_degrees
from cofollow.operators import users
from cofollow.plans import daily, rebuild, recovery
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from cofollow.scaling.parallel import run_in_parallel
from cofollow.sources.graph import GraphStore, write_graph
from cofollow.sources.logs import LogFolders


def upsert_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the full activity log in a single batch and return the updated users."""
    archive = Archive(spark, folder)
    return users.upsert_activity(archive.users(), archive.activity())


UPSERT_ACTIVITY_SQL = f"""
WITH {sql.ACTIVITY_CTES}
SELECT uid, coalesce(new_ms, last_active_ms) AS last_active_ms, user_level, flag
FROM graph_users FULL JOIN (SELECT uid, max(active_ms) AS new_ms FROM activity GROUP BY uid) USING (uid)"""


def upsert_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all level dumps in a single batch and return the updated users."""
    archive = Archive(spark, folder)
    return users.upsert_levels(archive.users(), archive.levels())


UPSERT_LEVELS_SQL = f"""
WITH {sql.LEVELS_CTES},
winners AS (
    SELECT uid, first(user_level ORDER BY updated_ms DESC, user_level DESC) AS new_level FROM levels GROUP BY uid)
SELECT uid, last_active_ms, coalesce(new_level, user_level) AS user_level, flag
FROM graph_users FULL JOIN winners USING (uid)"""


def refresh_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily upsert of yesterday's activity partition and return the user table."""
    archive = Archive(spark, folder)
    graph, activity_root = run_in_parallel(
        archive.restore_users,
        lambda: archive.restore_logs("activity_lines", [archive.yesterday]),
    )
    daily.run_activity_refresh(
        graph, activity_root, archive.quarantine(), archive.yesterday
    )
    return graph.users.read()


REFRESH_ACTIVITY_SQL = f"""
WITH {sql.ACTIVITY_CTES},
seen AS (SELECT uid, max(active_ms) AS new_ms FROM activity WHERE {sql.YESTERDAY_FILTER} GROUP BY uid)
SELECT uid, coalesce(new_ms, last_active_ms) AS last_active_ms, user_level, flag
FROM graph_users FULL JOIN seen USING (uid)"""


def refresh_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily upsert of changed rows from yesterday's level dump and return the user table."""
    archive = Archive(spark, folder)
    graph, levels_root = run_in_parallel(
        archive.restore_users,
        lambda: archive.restore_logs("level_lines", [archive.yesterday]),
    )
    daily.run_level_refresh(graph, levels_root, archive.quarantine(), archive.yesterday)
    return graph.users.read()


REFRESH_LEVELS_SQL = f"""
WITH {sql.LEVELS_CTES},
winners AS (SELECT uid, user_level AS new_level FROM daily_levels WHERE changed AND {sql.YESTERDAY_FILTER})
SELECT uid, last_active_ms, coalesce(new_level, user_level) AS user_level, flag
FROM graph_users FULL JOIN winners USING (uid)"""


def backfill_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill 30 days of activity without decreasing any ``last_active_ms`` and return the user table."""
    archive = Archive(spark, folder)
    graph, activity_root = run_in_parallel(
        archive.restore_users,
        lambda: archive.restore_logs(
            "activity_lines", archive.last_30_days, keep_gaps=True
        ),
    )
    daily.run_activity_backfill(
        graph,
        activity_root,
        archive.quarantine(),
        archive.last_30_days[0],
        archive.yesterday,
    )
    return graph.users.read()


BACKFILL_ACTIVITY_SQL = f"""
WITH {sql.ACTIVITY_CTES},
seen AS (SELECT uid, max(active_ms) AS new_ms FROM activity WHERE {sql.LAST_30_DAYS_FILTER} GROUP BY uid)
SELECT uid, greatest(new_ms, last_active_ms) AS last_active_ms, user_level, flag
FROM graph_users FULL JOIN seen USING (uid)"""


def catch_up_daily_jobs(spark: SparkSession, folder: str) -> DataFrame:
    """Run the activity and level upserts for each missed day in order and return the user table."""
    archive = Archive(spark, folder)
    graph, activity_root, levels_root = run_in_parallel(
        archive.restore_users,
        lambda: archive.restore_logs("activity_lines", archive.unmerged_days),
        lambda: archive.restore_logs("level_lines", archive.unmerged_days),
    )
    daily.run_catch_up(
        graph,
        activity_root,
        levels_root,
        archive.quarantine(),
        archive.unmerged_days[0],
        archive.yesterday,
    )
    return graph.users.read()


CATCH_UP_DAILY_JOBS_SQL = f"WITH {sql.ACTIVITY_CTES}, {sql.LEVELS_CTES}, {sql.build_catch_up_ctes('graph_users')} SELECT * FROM caught_up"


def ensure_users(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing users referenced by follow events and return the user table with an ``inserted`` flag."""
    archive = Archive(spark, folder)
    graph = archive.restore_users()
    existing_users = graph.users.read().selectExpr("uid", "false AS inserted")
    rebuild.run_ensure_users(graph, archive.table("follow_messages"))
    return (
        graph.users.read()
        .join(existing_users, "uid", "left")
        .fillna(True, ["inserted"])
    )


ENSURE_USERS_SQL = f"""
WITH {sql.EVENTS_CTES}
SELECT uid, last_active_ms, user_level, flag, u.uid IS NULL AS inserted
FROM graph_users u FULL JOIN follow_ends USING (uid)"""


def rebuild_users_from_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the user table from scratch using the follow topic and the activity, level and rating logs."""
    archive = Archive(spark, folder)
    log_roots = run_in_parallel(
        lambda: archive.restore_logs("activity_lines"),
        lambda: archive.restore_logs("level_lines", [archive.yesterday]),
        lambda: archive.restore_logs("rating_lines", archive.last_30_days),
    )
    graph = GraphStore(spark, archive.scratch("graph"))
    rebuild.run_user_rebuild(
        graph,
        archive.table("follow_messages"),
        LogFolders(*log_roots),
        archive.quarantine(),
        archive.run_date,
    )
    return graph.users.read()


REBUILD_USERS_FROM_LOGS_SQL = f"""
WITH {sql.EVENTS_CTES}, {sql.ACTIVITY_CTES}, {sql.LEVELS_CTES}, {sql.RATINGS_CTES}, {sql.build_rating_rule_ctes()}
SELECT uid, last_active_ms, user_level, IF(user_level >= min_level, 1, NULL) AS flag
FROM follow_ends
FULL JOIN (SELECT uid, max(active_ms) AS last_active_ms FROM activity GROUP BY uid) USING (uid)
FULL JOIN (SELECT uid, user_level FROM daily_levels WHERE {sql.YESTERDAY_FILTER}) USING (uid)
LEFT JOIN verdicts USING (uid)"""


def recover_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Roll an up-to-date graph back to its snapshot, replay the inputs and return the users with their degrees."""
    archive = Archive(spark, folder)
    snapshot_dir = archive.scratch("snapshots")
    quarantine = archive.quarantine()
    days = archive.unmerged_days
    graph, activity_root, levels_root, _ = run_in_parallel(
        archive.restore_graph,
        lambda: archive.restore_logs("activity_lines", days),
        lambda: archive.restore_logs("level_lines", days),
        lambda: write_graph(*archive.graph(), snapshot_dir),
    )
    replay_inputs = recovery.Replay(
        archive.message_stream(),
        archive.scratch("progress"),
        activity_root,
        levels_root,
        days[0],
        days[-1],
    )
    recovery.run_replay(graph, replay_inputs, quarantine)
    recovery.run_recovery(snapshot_dir, graph, replay_inputs, quarantine)
    return with_degrees(*graph.read())


RECOVER_GRAPH_SQL = f"""
WITH {sql.EVENTS_CTES}, {sql.ACTIVITY_CTES}, {sql.LEVELS_CTES},
enlarged AS (SELECT * FROM graph_users FULL JOIN follow_ends USING (uid)), {sql.build_catch_up_ctes("enlarged")}
SELECT *, (SELECT count(DISTINCT src) FROM final_edges WHERE dst = uid) AS n_fans,
       (SELECT count(DISTINCT dst) FROM final_edges WHERE src = uid) AS n_followed
FROM caught_up"""
