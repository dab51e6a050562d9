"""Build the user table from raw sources, for an initial load or after data loss."""

from datetime import date

from pyspark.sql import DataFrame

from cofollow import schemas
from cofollow.functions.calendar import get_previous_day, day_key
from cofollow.operators.parsing import (
    parse_distinct_ratings,
    parse_follow_events,
    parse_latest_activity,
    parse_levels,
)
from cofollow.operators.ratings import LOOKBACK_DAYS, latest_ratings, rule_verdicts
from cofollow.operators.users import (
    ensure_users,
    set_flags,
    upsert_activity,
    upsert_levels,
)
from cofollow.scaling.parallel import run_in_parallel
from cofollow.sources.graph import GraphStore
from cofollow.sources.logs import LogFolders, read_all_logs, read_daily_logs
from cofollow.storage.quarantine import Quarantine
from cofollow.storage.tables import create_empty_df


def run_ensure_users(graph: GraphStore, messages: DataFrame) -> None:
    """Insert any missing users referenced by a follow event into the user table."""
    graph.users.rewrite(
        lambda users: ensure_users(users, parse_follow_events(messages))
    )


def run_user_rebuild(
    graph: GraphStore,
    messages: DataFrame,
    log_paths: LogFolders,
    quarantine: Quarantine,
    run_date: date,
    tz: str = "UTC",
) -> None:
    """Rebuild the user table without reading the existing one.

    Uses all follow events, all activity logs, the previous day's full level dump and 30 days of ratings.
    """
    spark = graph.spark
    yesterday = get_previous_day(run_date)
    run_quarantine = quarantine.for_run(f"rebuild-{day_key(run_date)}")
    events, activity, levels, ratings = run_in_parallel(
        lambda: parse_follow_events(messages.select("payload"), run_quarantine),
        lambda: parse_latest_activity(
            read_all_logs(spark, log_paths.activity), run_quarantine
        ),
        lambda: parse_levels(
            read_daily_logs(spark, log_paths.levels, yesterday).select("raw_line"),
            tz,
            run_quarantine,
        ),
        lambda: parse_distinct_ratings(
            read_daily_logs(spark, log_paths.ratings, yesterday, LOOKBACK_DAYS),
            run_quarantine,
        ),
    )
    users = upsert_levels(
        upsert_activity(
            ensure_users(create_empty_df(spark, schemas.USERS), events), activity
        ),
        levels,
    )
    graph.users.replace(set_flags(users, rule_verdicts(latest_ratings(ratings))))
