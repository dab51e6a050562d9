"""Reports on users: activity, retention, countries and levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.analytics import activity, levels, reconciliation
from cofollow.functions.calendar import start_of_day_ms
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from cofollow.storage.tables import write_versioned_table


def active_users_by_week_and_month(spark: SparkSession, folder: str) -> DataFrame:
    """Count active users per calendar week and month, by country and app version, with subtotals."""
    return activity.count_active_users_by_period(
        Archive(spark, folder).activity(details=True)
    )


ACTIVE_USERS_BY_WEEK_AND_MONTH_SQL = f"""
WITH {sql.ACTIVITY_CTES},
seen AS (
    SELECT uid, period, date_trunc(period, active_day)::DATE AS period_start,
           IF(period = 'week', period_start + 6, last_day(active_day)) AS period_end,
           country AS place, coalesce(nullif(upper(app_version), ''), 'unknown') AS build
    FROM activity, (VALUES ('week'), ('month')) periods (period) WHERE active_day IS NOT NULL)
SELECT period, period_start, period_end, coalesce(place, 'all') AS country, coalesce(build, 'all') AS app_version,
       count(DISTINCT uid) AS n_users
FROM seen GROUP BY period, period_start, period_end, CUBE (place, build)"""


def rolling_active_users(spark: SparkSession, folder: str) -> DataFrame:
    """Count active users over trailing 1-, 7- and 30-day windows for each of the last 30 days."""
    archive = Archive(spark, folder)
    return activity.rolling_active_users(
        archive.activity(), archive.last_30_days[0], archive.yesterday
    )


ROLLING_ACTIVE_USERS_SQL = f"""
WITH {sql.ACTIVITY_CTES},
days AS (SELECT DATE '2024-01-01' + range::INT AS report_day FROM range(30))
SELECT report_day, count(DISTINCT uid) FILTER (active_day = report_day) AS users_1d,
       count(DISTINCT uid) FILTER (active_day > report_day - 7) AS users_7d, count(DISTINCT uid) AS users_30d
FROM days LEFT JOIN activity ON active_day BETWEEN report_day - 29 AND report_day GROUP BY report_day"""


def retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    return activity.compute_cohort_retention(Archive(spark, folder).activity())


RETENTION_COHORTS_SQL = f"""
WITH {sql.ACTIVITY_CTES},
weeks AS (
    SELECT DISTINCT uid, date_trunc('week', active_day)::DATE AS monday FROM activity WHERE active_day IS NOT NULL),
cohorts AS (
    SELECT uid, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM weeks GROUP BY uid)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_later, count(*) AS n_users, cohort_size,
       count(*) / cohort_size AS retention
FROM weeks JOIN cohorts USING (uid) GROUP BY cohort_week, monday, cohort_size"""


def audience_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Count each seed's active fans by their last known country."""
    archive = Archive(spark, folder)
    countries = activity.get_latest_countries(archive.activity(details=True))
    return activity.count_followers_by_country(archive.audience(), countries)


AUDIENCE_BY_COUNTRY_SQL = f"""
WITH {sql.RANKING_CTES}, {sql.ACTIVITY_CTES},
located AS (
    SELECT dst AS uid, coalesce(country, 'unknown') AS country, count(*) AS n_fans
    FROM fan_edges LEFT JOIN countries c ON c.uid = src WHERE dst IN (SELECT uid FROM seeds) GROUP BY 1, 2)
SELECT *, n_fans / sum(n_fans) OVER (PARTITION BY uid) AS share FROM located"""


def level_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each user's level."""
    archive = Archive(spark, folder)
    return write_versioned_table(
        levels.build_level_history(archive.levels()), archive.scratch("level-history")
    )


LEVEL_HISTORY_SQL = f"""
WITH {sql.LEVELS_CTES},
starts AS (
    SELECT *, lag(user_level) OVER (PARTITION BY uid ORDER BY log_day) AS previous_level
    FROM daily_levels QUALIFY user_level IS DISTINCT FROM previous_level)
SELECT uid, log_day AS valid_from, lead(log_day) OVER (PARTITION BY uid ORDER BY log_day) AS valid_to,
       user_level, previous_level
FROM starts"""


def reconcile_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return users whose incrementally merged level differs from the latest full dump."""
    archive = Archive(spark, folder)
    return levels.reconcile_levels(
        archive.users(), archive.levels(), archive.unmerged_days[0], archive.yesterday
    )


RECONCILE_LEVELS_SQL = f"""
WITH {sql.ACTIVITY_CTES}, {sql.LEVELS_CTES}, {sql.build_catch_up_ctes("graph_users")}
SELECT uid, m.user_level AS merged_level, d.user_level AS dump_level
FROM caught_up m FULL JOIN (FROM daily_levels WHERE {sql.YESTERDAY_FILTER}) d USING (uid)
WHERE merged_level IS DISTINCT FROM dump_level"""


def reconcile_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return users stored as inactive even though already merged log partitions show them active this week."""
    archive = Archive(spark, folder)
    merged_activity = archive.activity().filter(
        F.col("log_day") < archive.unmerged_days[0]
    )
    until_ms = start_of_day_ms(archive.unmerged_days[0])
    return reconciliation.reconcile_activity(
        archive.users(), merged_activity, archive.since_ms, until_ms
    )


RECONCILE_ACTIVITY_SQL = f"""
WITH {sql.ACTIVITY_CTES}, {sql.RANKING_CTES}
SELECT uid, last_active_ms, max(active_ms) AS logged_ms FROM activity LEFT JOIN graph_users USING (uid)
WHERE log_day < DATE '2024-01-28' AND active_ms >= 1705881600000 AND active_ms < epoch_ms(TIMESTAMP '2024-01-28')
  AND uid NOT IN (SELECT uid FROM active)
GROUP BY ALL"""
