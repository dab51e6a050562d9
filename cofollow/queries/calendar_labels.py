"""Queries that normalise log timestamps and derive calendar columns."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.analytics import broadcasts
from cofollow.analytics.activity import add_activity_date, normalise_activity_times
from cofollow.functions.times import parse_datetime_prefix_ms
from cofollow.operators import dates
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive

_ACTIVE_DAYS = f"""
WITH {sql.ACTIVITY_CTES},
days AS (SELECT DISTINCT uid, active_day FROM activity WHERE active_day IS NOT NULL)"""
_FORMATTED = (
    "strftime(epoch_ms(IF(time_ms BETWEEN 0 AND 253402300799999, time_ms, NULL)), '{}')"
)


def with_epoch_ms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the update time of each level dump line as a raw string and in epoch milliseconds."""
    lines = Archive(spark, folder).table("level_lines")
    update_times = lines.select(
        "log_day", F.get(F.split("raw_line", "\t"), 5).alias("updated")
    )
    return update_times.withColumn(
        "epoch_ms", parse_datetime_prefix_ms(F.col("updated"))
    )


WITH_EPOCH_MS_SQL = f"""
SELECT log_day, string_split(raw_line, chr(9))[6] AS updated, {sql.epoch_ms_sql("updated")} AS epoch_ms
FROM level_lines"""


def with_formatted_time(spark: SparkSession, folder: str) -> DataFrame:
    """Format each activity timestamp as a string, whether it was logged in epoch seconds or milliseconds."""
    return dates.with_formatted_time(
        Archive(spark, folder).activity().select("uid", "raw_time"), "raw_time"
    )


WITH_FORMATTED_TIME_SQL = f"""
WITH {sql.ACTIVITY_CTES}
SELECT uid, raw_time, {_FORMATTED.format("%Y-%m-%d %H:%M:%S")} AS time_text FROM activity"""


def format_mixed_epochs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's distinct activity timestamps as epoch milliseconds, formatted strings and hourly keys."""
    return normalise_activity_times(Archive(spark, folder).activity())


FORMAT_MIXED_EPOCHS_SQL = f"""
WITH {sql.ACTIVITY_CTES}
SELECT DISTINCT uid, raw_time, time_ms AS epoch_ms, {_FORMATTED.format("%Y-%m-%d %H:%M:%S")} AS time_text,
       {_FORMATTED.format("%Y%m%d%H")} AS hour_key
FROM activity"""


def with_week_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's active days with the week's start (Monday) and end (Sunday) dates."""
    return dates.with_week_bounds(_get_active_days(spark, folder), "active_day")


WITH_WEEK_BOUNDS_SQL = f"""{_ACTIVE_DAYS}
SELECT *, date_trunc('week', active_day)::DATE AS week_start, week_start + 6 AS week_end FROM days"""


def with_month_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's active days with the month's start and end dates."""
    return dates.with_month_bounds(_get_active_days(spark, folder), "active_day")


WITH_MONTH_BOUNDS_SQL = f"""{_ACTIVE_DAYS}
SELECT *, date_trunc('month', active_day)::DATE AS month_start, last_day(active_day) AS month_end FROM days"""


def with_shifted_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's active days with the previous day's partition key."""
    return dates.with_shifted_date(_get_active_days(spark, folder), "active_day", -1)


WITH_SHIFTED_DAY_SQL = f"{_ACTIVE_DAYS} SELECT *, strftime(active_day - 1, '%Y%m%d') AS shifted_key FROM days"


def with_run_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the users with a run timestamp of 06:00 on the run date."""
    archive = Archive(spark, folder)
    return dates.with_run_time(
        archive.users(), as_of=archive.run_start + timedelta(hours=6)
    )


WITH_RUN_TIME_SQL = (
    "SELECT *, '202401310600' AS run_stamp, 1706680800000 AS run_ms FROM graph_users"
)


def with_reporting_week(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's active days with the reporting week for a run on that day."""
    return dates.with_reporting_week(_get_active_days(spark, folder), "active_day")


_REPORTING_WEEK = """{0} - dayofweek({0})::INT - 6 AS report_start, report_start + 6 AS report_end,
       strftime(report_start, '%Y%m%d') AS week_key, epoch_ms(report_start::TIMESTAMP) AS since_ms"""

WITH_REPORTING_WEEK_SQL = (
    f"{_ACTIVE_DAYS} SELECT *, {_REPORTING_WEEK.format('active_day')} FROM days"
)


def label_rating_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return each streamer's broadcast days with the partition keys and reporting week for a run on that day."""
    return broadcasts.label_rating_days(Archive(spark, folder).ratings())


LABEL_RATING_DAYS_SQL = f"""
WITH {sql.RATINGS_CTES},
days AS (
    SELECT uid, {sql.utc_date_sql("rated_s::HUGEINT * 1000")} AS rated_day, count(*) AS n_ratings FROM ratings GROUP BY ALL)
SELECT *, strftime(rated_day - 1, '%Y%m%d') AS previous_key, strftime(rated_day + 1, '%Y%m%d') AS next_key,
       strftime(rated_day - 30, '%Y%m%d') AS lookback_key, {_REPORTING_WEEK.format("rated_day")}
FROM days WHERE rated_day IS NOT NULL"""


def _get_active_days(spark: SparkSession, folder: str) -> DataFrame:
    return (
        add_activity_date(Archive(spark, folder).activity())
        .selectExpr("uid", "day AS active_day")
        .distinct()
    )
