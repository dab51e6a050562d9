"""Job entry points. Each function's parameters are its CLI options, and its docstring is the help text."""

from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from cofollow import schemas
from cofollow.functions.calendar import (
    get_previous_day,
    get_reporting_week,
    get_current_date,
)
from cofollow.operators.recommend import MIN_OVERLAP
from cofollow.operators.roles import MIN_LEVEL
from cofollow.plans import cycle, daily, flags, loads, rebuild, recovery, weekly
from cofollow.plans.publish import run_prune, run_publish
from cofollow.queries.catalog import QUERIES
from cofollow.sources.graph import GraphStore, read_graph, write_graph
from cofollow.sources.list_stores import ListStore, TableListStore
from cofollow.sources.logs import LogFolders, stream_daily_logs
from cofollow.sources.shards import NUM_SHARDS, read_list_manifest
from cofollow.sources.topic import read_follow_stream
from cofollow.storage.quarantine import Quarantine
from cofollow.storage.tables import list_superseded_versions
from cofollow.streaming.follow_graph import (
    FollowerCountsJob,
    LiveRecommendationsJob,
    maintain_follow_graph,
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

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI command, replacing underscores in its name with hyphens."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def import_graph(
    spark: SparkSession, users: str, follows: str, graph: GraphStore
) -> None:
    """Load the live graph from Parquet exports of users and edges."""
    edges = spark.read.schema(schemas.FOLLOWS).parquet(follows).dropna()
    graph.load(spark.read.schema(schemas.USERS).parquet(users), edges)


@command
def snapshot_graph(spark: SparkSession, graph: GraphStore, snapshots: str) -> None:
    """Save the live graph as a new snapshot."""
    write_graph(*graph.read(), snapshots)


@command
def restore_graph(spark: SparkSession, snapshots: str, graph: GraphStore) -> None:
    """Overwrite the live graph with the latest complete snapshot."""
    graph.load(*read_graph(spark, snapshots))


@command
def recover_graph(
    spark: SparkSession,
    snapshots: str,
    graph: GraphStore,
    source: Sequence[str],
    checkpoint: str,
    activity: str,
    levels: str,
    quarantine: Quarantine,
    first_day: date,
    last_day: date,
    tz: str = "UTC",
) -> None:
    """Restore the latest complete snapshot, then replay the topic and the logs for the given date range."""
    replay_inputs = recovery.Replay(
        _read_source_stream(spark, source),
        checkpoint,
        activity,
        levels,
        first_day,
        last_day,
        tz,
    )
    recovery.run_recovery(snapshots, graph, replay_inputs, quarantine)


@command
def follow_graph(
    spark: SparkSession,
    source: Sequence[str],
    graph: GraphStore,
    checkpoint: str,
    quarantine: Quarantine,
    interval: str | None = None,
) -> None:
    """Stream follow and unfollow events from the topic into the live graph."""
    maintain_follow_graph(
        _read_source_stream(spark, source), graph, checkpoint, quarantine, interval
    ).awaitTermination()


@command
def refresh_activity(
    spark: SparkSession,
    activity: str,
    graph: GraphStore,
    quarantine: Quarantine,
    day: date | None = None,
    tz: str = "UTC",
) -> None:
    """Merge one day's activity log into the users' last-active timestamps."""
    daily.run_activity_refresh(
        graph, activity, quarantine, day or get_previous_day(get_current_date(tz))
    )


@command
def refresh_levels(
    spark: SparkSession,
    levels: str,
    graph: GraphStore,
    quarantine: Quarantine,
    day: date | None = None,
    tz: str = "UTC",
) -> None:
    """Merge the rows of one day's level dump that changed that day."""
    daily.run_level_refresh(
        graph, levels, quarantine, day or get_previous_day(get_current_date(tz)), tz
    )


@command
def backfill_activity(
    spark: SparkSession,
    activity: str,
    graph: GraphStore,
    quarantine: Quarantine,
    first_day: date,
    last_day: date,
) -> None:
    """Backfill historical activity logs without moving any last-active timestamp backwards."""
    daily.run_activity_backfill(graph, activity, quarantine, first_day, last_day)


@command
def catch_up(
    spark: SparkSession,
    activity: str,
    levels: str,
    graph: GraphStore,
    quarantine: Quarantine,
    first_day: date,
    last_day: date,
    tz: str = "UTC",
) -> None:
    """Run the activity and level merges for each missed day in order, skipping days already processed."""
    daily.run_catch_up(graph, activity, levels, quarantine, first_day, last_day, tz)


@command
def ensure_users(spark: SparkSession, messages: str, graph: GraphStore) -> None:
    """Insert any missing accounts referenced by follow events into the user table."""
    rebuild.run_ensure_users(graph, _read_messages(spark, messages))


@command
def rebuild_users(
    spark: SparkSession,
    messages: str,
    activity: str,
    levels: str,
    ratings: str,
    graph: GraphStore,
    quarantine: Quarantine,
    run_date: date | None = None,
    tz: str = "UTC",
) -> None:
    """Rebuild the user table from scratch using the raw sources."""
    logs = LogFolders(activity, levels, ratings)
    rebuild.run_user_rebuild(
        graph,
        _read_messages(spark, messages),
        logs,
        quarantine,
        run_date or get_current_date(tz),
        tz,
    )


@command
def reset_flags(spark: SparkSession, graph: GraphStore) -> None:
    """Clear all recommendable flags and verify that none remain."""
    flags.run_flag_reset(graph)


@command
def refresh_flags(
    spark: SparkSession,
    ratings: str,
    graph: GraphStore,
    quarantine: Quarantine,
    run_date: date | None = None,
    skip_missing: bool = False,
    tz: str = "UTC",
) -> None:
    """Recompute all recommendable flags from the 30 days of ratings before the run date."""
    flags.run_flag_refresh(
        graph, ratings, quarantine, run_date or get_current_date(tz), skip_missing
    )


@command
def flag_one_day(
    spark: SparkSession,
    ratings: str,
    graph: GraphStore,
    quarantine: Quarantine,
    day: date | None = None,
    tz: str = "UTC",
) -> None:
    """Set recommendable flags from one day's ratings without clearing existing flags."""
    flags.run_one_day_flags(
        graph, ratings, quarantine, day or get_previous_day(get_current_date(tz))
    )


@command
def recommend(
    spark: SparkSession,
    graph: GraphStore,
    output: str,
    run_date: date | None = None,
    min_level: int = MIN_LEVEL,
    min_overlap: int = MIN_OVERLAP,
    files: int | None = None,
    tz: str = "UTC",
) -> None:
    """Write the weekly recommendation lists in a single pass."""
    run = weekly.WeeklyRun(
        run_date or get_current_date(tz), min_level, min_overlap, tz=tz
    )
    weekly.run_recommend(*graph.read(), output, run, files)


@command
def seed_shards(
    spark: SparkSession,
    graph: GraphStore,
    output: str,
    run_date: date | None = None,
    min_level: int = MIN_LEVEL,
    shards: int = NUM_SHARDS,
    tz: str = "UTC",
) -> None:
    """Select this week's seed streamers and shard them into work files."""
    run = weekly.WeeklyRun(run_date or get_current_date(tz), min_level, tz=tz)
    weekly.run_seed_selection(graph.read()[0], output, run, shards)


@command
def shard_lists(
    spark: SparkSession,
    graph: GraphStore,
    work_files: str,
    output: str,
    only_shards: Sequence[int] | None = None,
    run_date: date | None = None,
    min_level: int = MIN_LEVEL,
    min_overlap: int = MIN_OVERLAP,
    tz: str = "UTC",
) -> None:
    """Write recommendation lists for the streamers in the work files, overwriting only those shards."""
    run = weekly.WeeklyRun(
        run_date or get_current_date(tz), min_level, min_overlap, tz=tz
    )
    weekly.run_shard_lists(*graph.read(), work_files, output, run, only_shards)


@command
def recommend_sharded(
    spark: SparkSession,
    graph: GraphStore,
    output: str,
    store: ListStore,
    run_date: date | None = None,
    min_level: int = MIN_LEVEL,
    min_overlap: int = MIN_OVERLAP,
    shards: int = NUM_SHARDS,
    shards_per_pass: int = weekly.SHARDS_PER_PASS,
    at: datetime | None = None,
    tz: str = "UTC",
) -> None:
    """Build the weekly recommendation lists by shard, resuming any interrupted run, and publish them."""
    run = weekly.WeeklyRun(
        run_date or get_current_date(tz), min_level, min_overlap, tz=tz
    )
    weekly.run_sharded_week(
        *graph.read(),
        output,
        store,
        run,
        at or datetime.now(UTC),
        shards,
        shards_per_pass
    )


@command
def list_folders(spark: SparkSession, lists: str) -> None:
    """Print the current output folder for each shard of a recommendation job."""
    for entry in read_list_manifest(spark, lists).collect():
        print(entry.folder)


@command
def publish(
    spark: SparkSession,
    lists: str,
    store: ListStore,
    quarantine: Quarantine,
    at: datetime | None = None,
) -> None:
    """Load a folder of recommendation list files into the serving store."""
    run_publish(spark, lists, store, quarantine, at or datetime.now(UTC))


@command
def prune(
    spark: SparkSession,
    graph: GraphStore,
    store: TableListStore,
    run_date: date | None = None,
    at: datetime | None = None,
    tz: str = "UTC",
) -> None:
    """Remove streamers who are no longer recommendable from the served lists."""
    served_lists = store.read(at or datetime.now(UTC))
    run_prune(
        served_lists,
        graph.read()[0],
        store,
        get_reporting_week(run_date or get_current_date(tz), tz).since_ms,
    )


@command
def weekly_cycle(
    spark: SparkSession,
    source: Sequence[str],
    checkpoint: str,
    activity: str,
    levels: str,
    ratings: str,
    graph: GraphStore,
    quarantine: Quarantine,
    output: str,
    store: ListStore,
    run_date: date | None = None,
    first_day: date | None = None,
    at: datetime | None = None,
    tz: str = "UTC",
) -> None:
    """Run the pipeline end to end, from raw messages and logs to published recommendation lists."""
    logs = LogFolders(activity, levels, ratings)
    deployment = cycle.Deployment(
        _read_source_stream(spark, source),
        checkpoint,
        logs,
        graph,
        quarantine,
        output,
        store,
    )
    cycle.run_weekly_cycle(
        deployment,
        weekly.WeeklyRun(run_date or get_current_date(tz), tz=tz),
        at or datetime.now(UTC),
        first_day,
    )


@command
def load_events(
    spark: SparkSession, messages: str, output: str, quarantine: Quarantine
) -> None:
    """Load full days of messages into a typed table of follow and unfollow events."""
    loads.load_follow_events(_read_messages(spark, messages), output, quarantine)


@command
def load_activity(
    spark: SparkSession,
    activity: str,
    output: str,
    quarantine: Quarantine,
    days: Sequence[date] = (),
) -> None:
    """Load activity logs into a typed table, overwriting only the matching date partitions."""
    loads.load_activity(spark, activity, output, quarantine, days)


@command
def load_levels(
    spark: SparkSession,
    levels: str,
    output: str,
    quarantine: Quarantine,
    days: Sequence[date] = (),
    tz: str = "UTC",
) -> None:
    """Load level dumps into a typed table, overwriting only the matching date partitions."""
    loads.load_levels(spark, levels, output, quarantine, days, tz)


@command
def load_ratings(
    spark: SparkSession, ratings: str, output: str, quarantine: Quarantine
) -> None:
    """Load all broadcast reports into a typed table, deduplicating identical lines."""
    loads.load_ratings(spark, ratings, output, quarantine)


@command
def stream_counts(
    spark: SparkSession,
    source: Sequence[str],
    snapshots: str,
    state: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain per-account follower counts, bootstrapped from the latest snapshot."""
    job = FollowerCountsJob(state, read_graph(spark, snapshots)[1])
    job.start(
        _read_source_stream(spark, source), checkpoint, interval
    ).awaitTermination()


@command
def stream_lists(
    spark: SparkSession,
    source: Sequence[str],
    snapshots: str,
    state: str,
    checkpoint: str,
    run_date: date | None = None,
    interval: str | None = None,
    tz: str = "UTC",
) -> None:
    """Maintain recommendation lists for the latest snapshot's users. Use a new state folder for each snapshot."""
    job = LiveRecommendationsJob(
        state,
        *read_graph(spark, snapshots),
        get_reporting_week(run_date or get_current_date(tz), tz).since_ms
    )
    job.start(
        _read_source_stream(spark, source), checkpoint, interval
    ).awaitTermination()


@command
def stream_trending(
    spark: SparkSession,
    source: Sequence[str],
    state: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Track the top ten accounts by new followers in each hour."""
    TrendingStreamersJob(spark, state).start(
        _read_source_stream(spark, source), checkpoint, interval
    ).awaitTermination()


@command
def stream_follow_backs(
    spark: SparkSession,
    source: Sequence[str],
    state: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Record follows that are reciprocated within a day."""
    FollowBacksJob(spark, state).start(
        _read_source_stream(spark, source), checkpoint, interval
    ).awaitTermination()


@command
def stream_bursts(
    spark: SparkSession,
    source: Sequence[str],
    state: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Record accounts that send ten or more follows in one hour."""
    FollowBurstsJob(spark, state).start(
        _read_source_stream(spark, source), checkpoint, interval
    ).awaitTermination()


@command
def stream_suggestions(
    spark: SparkSession,
    source: Sequence[str],
    served: str,
    snapshots: str,
    state: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Emit suggestions for each follow event from the followed streamer's served list."""
    job = FollowSuggestionsJob(
        state,
        TableListStore(spark, served).table.read(),
        read_graph(spark, snapshots)[1],
    )
    job.start(
        _read_source_stream(spark, source), checkpoint, interval
    ).awaitTermination()


@command
def stream_health(
    spark: SparkSession,
    source: Sequence[str],
    state: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain hourly counts of the topic's malformed, duplicate and late messages."""
    TopicHealthJob(spark, state).start(
        _read_source_stream(spark, source), checkpoint, interval
    ).awaitTermination()


@command
def stream_properties(
    spark: SparkSession,
    activity: str,
    levels: str,
    graph: GraphStore,
    quarantine: Quarantine,
    state: str,
    checkpoint: str,
    interval: str | None = None,
    tz: str = "UTC",
) -> None:
    """Merge activity logs and level dumps into the user table as new files arrive."""
    lines = union_activity_and_levels(
        stream_daily_logs(spark, activity), stream_daily_logs(spark, levels)
    )
    UserPropertiesJob(state, graph, quarantine, tz).start(
        lines, checkpoint, interval
    ).awaitTermination()


@command
def stream_sessions(
    spark: SparkSession,
    activity: str,
    state: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Sessionize each user's activity as new files arrive."""
    ActivitySessionsJob(spark, state).start(
        stream_daily_logs(spark, activity), checkpoint, interval
    ).awaitTermination()


@command
def stream_verdicts(
    spark: SparkSession,
    ratings: str,
    snapshots: str,
    state: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Re-evaluate a streamer's eligibility whenever they receive a new rating."""
    job = RatingEligibilityJob(state, read_graph(spark, snapshots)[0])
    job.start(
        stream_daily_logs(spark, ratings), checkpoint, interval
    ).awaitTermination()


@command
def query(spark: SparkSession, name: str, archive: str, output: str) -> None:
    """Run a named query on an archive and write its result as Parquet to a new folder."""
    QUERIES[name](spark, archive).write.parquet(output)


@command
def superseded(spark: SparkSession, table: str) -> None:
    """Print the folders of superseded table versions that readers no longer need. Nothing is deleted."""
    for folder in list_superseded_versions(spark, table):
        print(folder)


def _read_messages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.MESSAGES).parquet(path)


def _read_source_stream(spark: SparkSession, source: Sequence[str]) -> DataFrame:
    options = dict(setting.split("=", 1) for setting in source)
    return read_follow_stream(spark, options.pop("format", "kafka"), options)
