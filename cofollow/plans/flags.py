"""Jobs that set and clear the flag that makes a streamer eligible for recommendation."""

from datetime import date

from pyspark.sql import DataFrame

from cofollow.functions.calendar import get_previous_day, day_key
from cofollow.operators.parsing import parse_distinct_ratings
from cofollow.operators.ratings import LOOKBACK_DAYS, latest_ratings, rule_verdicts
from cofollow.operators.users import count_flagged, reset_flags, set_flags
from cofollow.sources.graph import GraphStore
from cofollow.sources.logs import read_daily_logs
from cofollow.storage.quarantine import Quarantine


def add_flags(
    users: DataFrame, lines: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Flag the users who qualify based on the raw broadcast reports, preserving existing flags."""
    rule_results = rule_verdicts(
        latest_ratings(parse_distinct_ratings(lines, quarantine))
    )
    return set_flags(users, rule_results.filter("min_level IS NOT NULL"))


def refresh_flags(
    users: DataFrame, lines: DataFrame, quarantine: Quarantine | None = None
) -> DataFrame:
    """Reset all flags, then flag the users who qualify based on the raw broadcast reports."""
    return add_flags(reset_flags(users), lines, quarantine)


def run_flag_refresh(
    graph: GraphStore,
    reports_path: str,
    quarantine: Quarantine,
    run_date: date,
    skip_missing: bool = False,
) -> None:
    """Recompute all flags from the 30 daily partitions before ``run_date``.

    Flags are reset and set in one atomic write, so readers never see the intermediate state. Unless
    ``skip_missing`` is set, a missing partition fails the job before anything is written.
    """
    lines = read_daily_logs(
        graph.spark,
        reports_path,
        get_previous_day(run_date),
        LOOKBACK_DAYS,
        skip_missing,
    )
    run_quarantine = quarantine.for_run(f"flags-{day_key(run_date)}")
    graph.users.rewrite(lambda users: refresh_flags(users, lines, run_quarantine))


def run_one_day_flags(
    graph: GraphStore, reports_path: str, quarantine: Quarantine, day: date
) -> None:
    """Flag the users who qualify based on one day's reports, preserving existing flags."""
    lines = read_daily_logs(graph.spark, reports_path, day)
    graph.users.rewrite(
        lambda users: add_flags(
            users, lines, quarantine.for_run(f"daily-{day_key(day)}")
        )
    )


def run_flag_reset(graph: GraphStore) -> None:
    """Clear all flags and raise if any remain in the written table."""
    graph.users.rewrite(reset_flags)
    n_flagged = count_flagged(graph.users.read()).first().n_flagged
    if n_flagged:
        raise RuntimeError(f"{n_flagged} users are still flagged after the reset")
