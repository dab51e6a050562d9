"""Queries that read, parse and load the raw sources."""

from pyspark.sql import DataFrame, SparkSession

from cofollow import schemas
from cofollow.analytics import audit
from cofollow.functions.calendar import day_key, start_of_day_ms
from cofollow.operators import parsing, users
from cofollow.plans import loads
from cofollow.queries import shared_sql as sql
from cofollow.queries.archive import Archive
from cofollow.sources import logs


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all raw lines from the level dump text files."""
    root = Archive(spark, folder).restore_logs("level_lines")
    return logs.read_lines(
        spark, [f"{root}/{day_key(day)}" for day in logs.list_days(spark, root)]
    )


READ_LINES_SQL = "SELECT raw_line FROM level_lines"


def read_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Read raw rating lines for the 30 days before the run date, skipping missing partitions."""
    archive = Archive(spark, folder)
    root = archive.restore_logs("rating_lines")
    return logs.read_daily_logs(
        spark, root, archive.yesterday, len(archive.last_30_days), skip_missing=True
    )


READ_DAILY_SQL = (
    f"SELECT log_day, raw_line FROM rating_lines WHERE {sql.LAST_30_DAYS_FILTER}"
)


def read_follow_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available messages from the start of the event topic into a Parquet table and return it."""
    archive = Archive(spark, folder)
    output_path = archive.scratch("messages")
    writer = archive.message_stream().writeStream.option(
        "checkpointLocation", archive.scratch("progress")
    )
    writer.trigger(availableNow=True).start(output_path, "parquet").awaitTermination()
    return spark.read.schema(schemas.MESSAGES).parquet(output_path)


READ_FOLLOW_STREAM_SQL = "SELECT seq, msg_key, arrived_at, payload FROM follow_messages"


def parse_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the user ID and timestamp from each valid activity line."""
    return Archive(spark, folder).activity().select("log_day", "uid", "active_ms")


PARSE_ACTIVITY_SQL = (
    f"WITH {sql.ACTIVITY_CTES} SELECT log_day, uid, active_ms FROM activity"
)


def parse_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid level dump lines into typed rows."""
    return Archive(spark, folder).levels()


PARSE_LEVELS_SQL = f"WITH {sql.LEVELS_CTES} SELECT * EXCLUDE (changed) FROM levels"


def changed_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return level dump rows updated since the start of the day before the run date."""
    archive = Archive(spark, folder)
    return users.filter_changed_levels(
        archive.levels(), start_of_day_ms(archive.yesterday)
    )


CHANGED_LEVELS_SQL = f"WITH {sql.LEVELS_CTES} SELECT * EXCLUDE (changed) FROM levels WHERE updated_ms >= 1706572800000"


def parse_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the video, streamer, rating and timestamp from valid broadcast reports, keeping duplicates."""
    return parsing.parse_ratings(Archive(spark, folder).table("rating_lines"))


PARSE_RATINGS_SQL = f"WITH {sql.RATINGS_CTES} SELECT log_day, video_id, uid, rating, rated_s FROM rating_copies"


def parse_follow_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse all follow and unfollow events from the topic."""
    return Archive(spark, folder).events()


PARSE_FOLLOW_EVENTS_SQL = f"WITH {sql.EVENTS_CTES} SELECT seq, arrived_at, src, dst, is_follow, event_s FROM follow_events"


def distinct_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate rating log lines, returning each line's first-seen date and occurrence count."""
    return parsing.deduplicate_lines(Archive(spark, folder).table("rating_lines"))


DISTINCT_LINES_SQL = "SELECT raw_line, min(log_day) AS first_day, count(*) AS copies FROM rating_lines GROUP BY ALL"


def load_follow_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the topic's follow and unfollow events into a typed table partitioned by arrival date."""
    archive = Archive(spark, folder)
    events = loads.load_follow_events(
        archive.table("follow_messages"),
        archive.scratch("events"),
        archive.quarantine(),
    )
    return events.drop("arrival_day")


LOAD_FOLLOW_EVENTS_SQL = f"""
WITH {sql.EVENTS_CTES}
SELECT seq, src, dst, IF(is_follow, 'user_relation_follow', 'user_relation_unfollow') AS event_type, event_s, arrived_at
FROM follow_events"""


def load_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Load the activity logs into a typed table, splitting each IP address chain into an array."""
    archive = Archive(spark, folder)
    root = archive.restore_logs("activity_lines")
    return loads.load_activity(
        spark, root, archive.scratch("activity"), archive.quarantine()
    )


LOAD_ACTIVITY_SQL = f"""
WITH {sql.ACTIVITY_CTES}
SELECT log_day, uid, active_ms, mcc, country_code, app_version,
       [{sql.trim_sql("item")} FOR item IN string_split(coalesce(ip, ''), ',')
        IF {sql.trim_sql("item")} <> ''] AS addresses
FROM activity"""


def load_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Load the level dumps into a typed table, marking the rows that changed each day."""
    archive = Archive(spark, folder)
    root = archive.restore_logs("level_lines")
    return loads.load_levels(
        spark, root, archive.scratch("levels"), archive.quarantine()
    )


LOAD_LEVELS_SQL = f"WITH {sql.LEVELS_CTES} SELECT * FROM levels"


def load_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Load the broadcast reports into a typed table, deduplicating lines across days."""
    archive = Archive(spark, folder)
    root = archive.restore_logs("rating_lines")
    return loads.load_ratings(
        spark, root, archive.scratch("ratings"), archive.quarantine()
    )


LOAD_RATINGS_SQL = f"""
WITH {sql.RATINGS_CTES}
SELECT first_day, copies, video_id, uid, nickname, area, rating, rated_s, {sql.METRIC_COLUMNS}
FROM ratings JOIN ({DISTINCT_LINES_SQL}) USING (raw_line)"""


def rejected_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all five text sources and return the quarantined rows with their rejection reasons."""
    archive = Archive(spark, folder)
    quarantine = archive.quarantine()
    loads.quarantine_rejected_rows(
        {source: archive.table(source) for source in parsing.SOURCES}, quarantine
    )
    return quarantine.read().drop("run")


REJECTED_ROWS_SQL = f"""
WITH {sql.EVENTS_CTES}, {sql.ACTIVITY_CTES}, {sql.RATINGS_CTES}, {sql.LEVELS_CTES},
checked (source, raw_text, fault) AS (
    SELECT 'follow_messages', payload, CASE WHEN doc IS NULL THEN 'malformed' WHEN is_follow IS NULL THEN NULL
           WHEN coalesce(src, '') = '' OR coalesce(dst, '') = '' THEN 'no_id' END FROM messages
    UNION ALL
    SELECT 'activity_lines', raw_line, CASE WHEN doc IS NULL THEN 'malformed' WHEN coalesce(uid, '') = '' THEN 'no_id'
           WHEN active_ms IS NULL THEN 'bad_time' END FROM activity_fields
    UNION ALL
    SELECT 'rating_lines', raw_line, CASE WHEN doc IS NULL THEN 'malformed' WHEN rating = '0' THEN NULL
           WHEN coalesce(uid, '') = '' THEN 'no_id' WHEN rated_s IS NULL THEN 'bad_time' END FROM rating_fields
    UNION ALL
    SELECT 'level_lines', raw_line, CASE WHEN n_cells <> 8 THEN 'malformed' WHEN uid = '' THEN 'no_id'
           WHEN updated_ms IS NULL THEN 'bad_time' WHEN user_level IS NULL THEN 'bad_level' END FROM level_fields
    UNION ALL
    SELECT 'list_lines', raw_line, CASE WHEN len(string_split(raw_line, chr(9))) <> 2 THEN 'malformed' END
    FROM list_lines)
SELECT source, raw_text, IF(coalesce(raw_text, '') = '', 'empty', fault) AS reason
FROM checked WHERE fault IS NOT NULL"""


def audit_daily_folders(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the last 30 days of activity and ratings for missing partitions and invalid, late or duplicate lines."""
    archive = Archive(spark, folder)
    activity = archive.table("activity_lines")
    ratings = archive.table("rating_lines")
    return audit.audit_daily_partitions(
        activity, ratings, archive.last_30_days[0], archive.yesterday
    )


AUDIT_DAILY_FOLDERS_SQL = f"""
WITH {sql.ACTIVITY_CTES}, {sql.RATINGS_CTES},
logged (source, log_day, raw_line, valid_ms) AS (
    SELECT 'activity_lines', log_day, raw_line, IF(uid <> '', active_ms, NULL) FROM activity_fields
    UNION ALL
    SELECT 'rating_lines', log_day, raw_line, IF(uid <> '', rated_s::HUGEINT * 1000, NULL) FROM rating_fields),
folders AS (
    SELECT unnest(['activity_lines', 'rating_lines']) AS source, DATE '2024-01-01' + range::INT AS log_day
    FROM range(30))
SELECT source, log_day, count(raw_line) = 0 AS missing, count(raw_line) AS n_lines, count(valid_ms) AS n_valid,
       count(*) FILTER (valid_ms < epoch_ms(log_day::TIMESTAMP)) AS n_late,
       count(raw_line) - count(DISTINCT raw_line) AS n_repeats
FROM folders LEFT JOIN logged USING (source, log_day) GROUP BY source, log_day"""
