"""Jobs that load raw sources into typed, date-partitioned tables for analytics."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow.functions.calendar import day_key
from cofollow.functions.text import trimmed
from cofollow.functions.times import to_utc_date, local_time_to_epoch_ms
from cofollow.operators.follows import compact_follow_events
from cofollow.operators.parsing import (
    METRIC_FIELDS,
    FOLLOW_EVENT_TYPE,
    UNFOLLOW_EVENT_TYPE,
    deduplicate_lines,
    parse_activity,
    parse_follow_events,
    parse_levels,
    parse_ratings,
    get_rejected_rows,
)
from cofollow.scaling.parallel import run_in_parallel
from cofollow.sources.logs import list_days, read_log_partitions
from cofollow.storage.quarantine import Quarantine
from cofollow.storage.tables import PartitionedTable, write_versioned_table


def load_follow_events(
    messages: DataFrame, output: str, quarantine: Quarantine
) -> DataFrame:
    """Load follows and unfollows, partitioned by UTC arrival date. ``messages`` must cover complete days."""
    first_seq, last_seq = messages.agg(F.min("seq"), F.max("seq")).first()
    run_quarantine = quarantine.for_run(f"load-{first_seq}-{last_seq}")
    events = parse_follow_events(messages.drop("msg_key"), run_quarantine).select(
        "seq",
        "src",
        "dst",
        F.when(F.col("is_follow"), FOLLOW_EVENT_TYPE)
        .otherwise(UNFOLLOW_EVENT_TYPE)
        .alias("event_type"),
        "event_s",
        "arrived_at",
        to_utc_date(F.unix_millis("arrived_at")).alias("arrival_day"),
    )
    return _write_partitioned_by_day(events, output, "arrival_day")


def load_activity(
    spark: SparkSession,
    activity_path: str,
    output: str,
    quarantine: Quarantine,
    days: Sequence[date] = (),
) -> DataFrame:
    """Load activity logs for ``days`` (default: all), overwriting only those partitions."""
    run_quarantine = _get_load_quarantine(quarantine, days)
    days = days or list_days(spark, activity_path)
    ip_addresses = F.array_remove(
        F.transform(F.split(F.coalesce("ip", F.lit("")), ","), trimmed), ""
    )
    activity = parse_activity(
        read_log_partitions(spark, activity_path, days), run_quarantine, details=True
    ).select(
        "log_day",
        "uid",
        "active_ms",
        "mcc",
        "country_code",
        "app_version",
        ip_addresses.alias("addresses"),
    )
    return _write_partitioned_by_day(activity, output, "log_day", days)


def load_levels(
    spark: SparkSession,
    levels_path: str,
    output: str,
    quarantine: Quarantine,
    days: Sequence[date] = (),
    tz: str = "UTC",
) -> DataFrame:
    """Load level dumps for ``days`` (default: all), marking rows updated on or after the dump date as ``changed``."""
    run_quarantine = _get_load_quarantine(quarantine, days)
    days = days or list_days(spark, levels_path)
    levels = parse_levels(
        read_log_partitions(spark, levels_path, days), tz, run_quarantine
    )
    with_change_flag = levels.withColumn(
        "changed", F.col("updated_ms") >= local_time_to_epoch_ms(F.col("log_day"), tz)
    )
    return _write_partitioned_by_day(with_change_flag, output, "log_day", days)


def load_ratings(
    spark: SparkSession, reports_path: str, output: str, quarantine: Quarantine
) -> DataFrame:
    """Load deduplicated reports, partitioned by first-seen date. Duplicates span days, so all days are read."""
    days = list_days(spark, reports_path)
    ratings = parse_ratings(
        deduplicate_lines(read_log_partitions(spark, reports_path, days)),
        quarantine.for_run("load"),
        details=True,
    )
    typed_ratings = ratings.select(
        "first_day",
        "copies",
        "video_id",
        "uid",
        "nickname",
        "area",
        "rating",
        "rated_s",
        *METRIC_FIELDS,
    )
    return _write_partitioned_by_day(typed_ratings, output, "first_day", days)


def compact_follow_log(messages: DataFrame, output: str) -> DataFrame:
    """Write the latest event for each edge by event time, including unfollows."""
    return write_versioned_table(
        compact_follow_events(parse_follow_events(messages)), output
    )


def quarantine_rejected_rows(
    inputs: Mapping[str, DataFrame], quarantine: Quarantine
) -> None:
    """Quarantine the malformed rows of each source without loading the valid rows."""
    run_in_parallel(
        *(
            partial(quarantine.set_aside, get_rejected_rows(df, source), source)
            for source, df in inputs.items()
        )
    )


def _write_partitioned_by_day(
    df: DataFrame, output: str, partition_column: str, days: Sequence[date] = ()
) -> DataFrame:
    schema = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    table = PartitionedTable(df.sparkSession, output, schema, partition_column)
    table.replace(df.hint("rebalance", partition_column), days)
    return table.read()


def _get_load_quarantine(quarantine: Quarantine, days: Sequence[date]) -> Quarantine:
    return quarantine.for_run(
        f"load-{day_key(min(days))}-{day_key(max(days))}" if days else "load"
    )
