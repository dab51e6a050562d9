"""Access to an archive: nine Parquet tables holding the service's raw input and stored state for one run date."""

import os
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import schemas
from cofollow.files import Folder
from cofollow.functions.calendar import (
    get_previous_day,
    get_date_range,
    get_trailing_days,
    start_of_day,
)
from cofollow.operators import parsing
from cofollow.operators.ratings import LOOKBACK_DAYS
from cofollow.operators.roles import build_audience_edges
from cofollow.plans.weekly import WeeklyRun
from cofollow.scaling.scratch import new_scratch_path
from cofollow.session import enable_skew_join_optimization
from cofollow.sources.graph import GraphStore
from cofollow.sources.list_stores import TableListStore
from cofollow.sources.logs import write_daily_logs
from cofollow.sources.shards import NUM_SHARDS, write_work_files
from cofollow.sources.topic import MAX_FILES_PER_TRIGGER, read_follow_stream
from cofollow.storage.quarantine import Quarantine

TABLES = {
    "graph_users": schemas.USERS,
    "graph_follows": schemas.FOLLOWS,
    "follow_messages": schemas.MESSAGES,
    "activity_lines": schemas.DAILY_LINES,
    "rating_lines": schemas.DAILY_LINES,
    "level_lines": schemas.DAILY_LINES,
    "shard_lines": schemas.SHARD_LINES,
    "list_lines": schemas.LIST_LINES,
    "served_lists": schemas.SERVED_LISTS,
}

# The run date (yyyy-MM-dd) is read from a file next to the tables, falling back to an environment variable.
RUN_DATE_FILE = "RUN_DATE"
RUN_DATE_VARIABLE = "COFOLLOW_RUN_DATE"


class Archive:
    """Reads and parses the archived tables, and restores them to the files and stores that the jobs use.

    All data is restored row for row to new scratch directories. The archive itself is read-only.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = enable_skew_join_optimization(spark)
        self._folder = Folder(spark, folder)
        self.run_date = self._read_run_date()
        self.run = WeeklyRun(self.run_date)
        self.run_start = start_of_day(self.run_date)
        self.since_ms = self.run.week.since_ms
        self.yesterday = get_previous_day(self.run_date)
        self.last_30_days = get_trailing_days(self.yesterday, LOOKBACK_DAYS)
        # The user table is a snapshot as of the Saturday of the reporting week.
        self.unmerged_days = get_date_range(
            min(self.run.week.end, self.yesterday), self.yesterday
        )

    def days_back(self, days: int) -> date:
        """Return the date ``days`` days before the run date."""
        return self.run_date - timedelta(days=days)

    def weeks_back(self, weeks: int) -> date:
        """Return the start date of the reporting week ``weeks`` weeks before this run's."""
        return self.run.week.start - timedelta(weeks=weeks)

    def table(self, name: str) -> DataFrame:
        """Read one of the ``TABLES`` with its declared schema."""
        return self.spark.read.schema(TABLES[name]).parquet(
            self._folder.child(f"{name}.parquet")
        )

    def users(self) -> DataFrame:
        """Read the user snapshot, which does not yet include the logs for ``unmerged_days``."""
        return self.table("graph_users")

    def follows(self) -> DataFrame:
        """Read the stored follow edges, one row per pair."""
        return self.table("graph_follows")

    def graph(self) -> tuple[DataFrame, DataFrame]:
        """Read the stored users and follow edges."""
        return self.users(), self.follows()

    def audience(self) -> DataFrame:
        """Return the edges from active users to seeds for the reporting week."""
        return build_audience_edges(*self.graph(), self.since_ms)

    def events(self) -> DataFrame:
        """Parse follow and unfollow events from the topic messages."""
        return parsing.parse_follow_events(
            self.table("follow_messages").drop("msg_key")
        )

    def activity(self, details: bool = False) -> DataFrame:
        """Return the valid activity records for all days."""
        return parsing.parse_activity(self.table("activity_lines"), details=details)

    def levels(self) -> DataFrame:
        """Return the valid records from all level dumps."""
        return parsing.parse_levels(self.table("level_lines"))

    def ratings(self, details: bool = False) -> DataFrame:
        """Return the deduplicated ratings for all days."""
        return parsing.parse_distinct_ratings(
            self.table("rating_lines"), details=details
        )

    def recent_rating_lines(self) -> DataFrame:
        """Return the raw broadcast reports for the 30 days before the run date."""
        return self.table("rating_lines").filter(
            F.col("log_day").between(self.last_30_days[0], self.yesterday)
        )

    def recent_ratings(self, details: bool = False) -> DataFrame:
        """Return the deduplicated ratings for the 30 days before the run date."""
        return parsing.parse_distinct_ratings(
            self.recent_rating_lines(), details=details
        )

    def message_stream(self) -> DataFrame:
        """Read the event topic as a streaming DataFrame."""
        return read_follow_stream(
            self.spark, "parquet", {"path": self._pattern("follow_messages")}
        )

    def line_stream(self, name: str) -> DataFrame:
        """Read one of the daily logs as a streaming DataFrame."""
        reader = self.spark.readStream.schema(TABLES[name]).option(
            "maxFilesPerTrigger", MAX_FILES_PER_TRIGGER
        )
        return reader.parquet(self._pattern(name))

    def scratch(self, purpose: str) -> str:
        """Return a new scratch path for a job's output or checkpoint."""
        return new_scratch_path(self.spark, purpose)

    def quarantine(self) -> Quarantine:
        """Create an empty quarantine."""
        return Quarantine(self.spark, self.scratch("quarantine"))

    def restore_logs(
        self, name: str, days: Sequence[date] = (), keep_gaps: bool = False
    ) -> str:
        """Write a log as daily partitions, optionally limited to consecutive ``days``, and return the root path.

        Dates in ``days`` with no lines get an empty partition unless ``keep_gaps`` is set.
        """
        lines, root = self.table(name), self.scratch(name)
        if days:
            lines = lines.filter(F.col("log_day").between(days[0], days[-1]))
        write_daily_logs(lines, root, () if keep_gaps else days)
        return root

    def restore_users(self) -> GraphStore:
        """Restore only the users to a new graph store, for jobs that do not use edges."""
        store = GraphStore(self.spark, self.scratch("graph"))
        store.users.replace(self.users())
        return store

    def restore_graph(self) -> GraphStore:
        """Restore the users and edges to a new graph store."""
        store = GraphStore(self.spark, self.scratch("graph"))
        store.load(*self.graph())
        return store

    def restore_list_store(self) -> TableListStore:
        """Restore the served lists to a new list store."""
        store = TableListStore(self.spark, self.scratch("served"))
        store.table.replace(self.table("served_lists"))
        return store

    def restore_work_files(self) -> str:
        """Write the seed shard files and return their directory."""
        folder = self.scratch("work-files")
        write_work_files(self.table("shard_lines"), folder, range(NUM_SHARDS))
        return folder

    def restore_list_files(self, week_start: date | None = None) -> str:
        """Write all shards' list lines, optionally for one week, to files whose names preserve line order."""
        lines = self.table("list_lines")
        folder = self.scratch("list-files")
        if week_start is not None:
            lines = lines.filter(F.col("week_start") == week_start)
        lines.orderBy("line_no").select("raw_line").write.text(folder)
        return folder

    def _read_run_date(self) -> date:
        if self._folder.exists(RUN_DATE_FILE):
            return date.fromisoformat(self._folder.read_note(RUN_DATE_FILE).strip())
        if RUN_DATE_VARIABLE not in os.environ:
            raise ValueError(
                f"{self._folder.path} has no {RUN_DATE_FILE} file, and {RUN_DATE_VARIABLE} is not set"
            )
        return date.fromisoformat(os.environ[RUN_DATE_VARIABLE])

    def _pattern(self, name: str) -> str:
        # A file stream source requires a directory or a glob pattern, but a table may be a single file.
        return self._folder.child(f"{{{name}.parquet}}")
