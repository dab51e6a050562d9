"""Daily jobs that update users' last-active timestamps and levels."""

import logging
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame

from cofollow.functions.calendar import day_key, get_date_range, start_of_day_ms
from cofollow.operators.parsing import parse_changed_levels, parse_latest_activity
from cofollow.operators.users import upsert_activity, upsert_levels
from cofollow.scaling.parallel import run_in_parallel
from cofollow.sources.graph import GraphStore
from cofollow.sources.logs import (
    find_missing_days,
    read_daily_logs,
    read_log_partitions,
)
from cofollow.storage.quarantine import Quarantine

log = logging.getLogger(__name__)

_CATCH_UP_LABEL_PREFIX = "caught-up-"


def refresh_activity(
    users: DataFrame,
    lines: DataFrame,
    quarantine: Quarantine | None = None,
    monotonic: bool = False,
) -> DataFrame:
    """Parse raw activity lines and upsert the latest activity into ``users``."""
    return upsert_activity(users, parse_latest_activity(lines, quarantine), monotonic)


def refresh_levels(
    users: DataFrame,
    lines: DataFrame,
    since_ms: int,
    tz: str = "UTC",
    quarantine: Quarantine | None = None,
) -> DataFrame:
    """Parse a raw level dump and upsert the levels changed since ``since_ms`` into ``users``."""
    return upsert_levels(users, parse_changed_levels(lines, since_ms, tz, quarantine))


def run_activity_refresh(
    graph: GraphStore, activity_path: str, quarantine: Quarantine, day: date
) -> None:
    """Merge one daily activity partition into the user table."""
    lines = read_daily_logs(graph.spark, activity_path, day)
    graph.users.rewrite(
        lambda users: refresh_activity(
            users, lines, _get_daily_quarantine(quarantine, day)
        )
    )


def run_level_refresh(
    graph: GraphStore,
    levels_path: str,
    quarantine: Quarantine,
    day: date,
    tz: str = "UTC",
) -> None:
    """Merge the levels changed since the start of ``day`` in ``tz`` into the user table."""
    lines = read_daily_logs(graph.spark, levels_path, day)
    run_quarantine = _get_daily_quarantine(quarantine, day)
    graph.users.rewrite(
        lambda users: refresh_levels(
            users, lines, start_of_day_ms(day, tz), tz, run_quarantine
        )
    )


def run_activity_backfill(
    graph: GraphStore,
    activity_path: str,
    quarantine: Quarantine,
    first_day: date,
    last_day: date,
) -> list[date]:
    """Backfill a date range without decreasing any last-active time. Return the dates with no partition."""
    days = get_date_range(first_day, last_day)
    lines = read_log_partitions(graph.spark, activity_path, days, skip_missing=True)
    run_quarantine = quarantine.for_run(
        f"backfill-{day_key(first_day)}-{day_key(last_day)}"
    )
    graph.users.rewrite(
        lambda users: refresh_activity(users, lines, run_quarantine, monotonic=True)
    )
    return find_missing_days(graph.spark, activity_path, days)


def run_catch_up(
    graph: GraphStore,
    activity_path: str,
    levels_path: str,
    quarantine: Quarantine,
    first_day: date,
    last_day: date,
    tz: str = "UTC",
) -> None:
    """Merge activity and level changes for each day in chronological order.

    Each day's result and progress label are committed atomically, so a restart resumes at the right day.
    Loading or restoring the graph clears the progress labels.
    """

    def merge_day(users: DataFrame, day: date) -> DataFrame:
        run_quarantine = _get_daily_quarantine(quarantine, day)
        activity, levels = run_in_parallel(
            lambda: parse_latest_activity(
                read_daily_logs(graph.spark, activity_path, day), run_quarantine
            ),
            lambda: parse_changed_levels(
                read_daily_logs(graph.spark, levels_path, day),
                start_of_day_ms(day, tz),
                tz,
                run_quarantine,
            ),
        )
        return upsert_levels(upsert_activity(users, activity), levels)

    for day in get_date_range(first_day, last_day):
        graph.users.rewrite(
            partial(merge_day, day=day), label=f"{_CATCH_UP_LABEL_PREFIX}{day_key(day)}"
        )
        log.info("%s is merged", day)


def get_first_unmerged_day(graph: GraphStore) -> date:
    """Return the day after the latest one merged by a catch-up run since the graph was loaded."""
    merged_days = [
        date.fromisoformat(label.removeprefix(_CATCH_UP_LABEL_PREFIX))
        for label in graph.users.labels()
        if label.startswith(_CATCH_UP_LABEL_PREFIX)
    ]
    if not merged_days:
        raise ValueError(
            "no day has been merged since the graph was loaded, so the first day must be given"
        )
    return max(merged_days) + timedelta(days=1)


def _get_daily_quarantine(quarantine: Quarantine, day: date) -> Quarantine:
    return quarantine.for_run(f"daily-{day_key(day)}")
