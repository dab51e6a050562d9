"""Storage for the follow graph's user and edge tables: the live store that jobs update, and its snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import schemas
from cofollow.operators.arrival import is_partitioned, with_position_columns
from cofollow.operators.follows import (
    EDGE_KEY,
    compute_edge_changes,
    compute_edge_states,
)
from cofollow.operators.users import build_new_users
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize
from cofollow.storage.tables import KeyedTable
from cofollow.storage.versions import VersionStore


class EdgeTable(KeyedTable):
    """The state of every (fan, account) pair, with the position of the message that set it.

    Unfollowed pairs are kept as tombstones so that redelivery of an older follow cannot restore the edge.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, schemas.EDGE_STATES, ["src", "dst"])

    def load(self, follows: DataFrame) -> None:
        """Overwrite the table with deduplicated ``src, dst`` pairs, treated as older than every message."""
        self.replace(
            with_position_columns(
                follows.selectExpr(
                    *EDGE_KEY, "true AS is_following", "bigint(NULL) AS seq"
                ).distinct()
            )
        )

    def follows(self, before: str = "") -> DataFrame:
        """Return ``src, dst`` for the edges active now, or just before the write labelled ``before``."""
        return self.read(before).filter("is_following").select(EDGE_KEY)

    def record(self, events: DataFrame, label: str) -> None:
        """Upsert edge states from the events, at a cost independent of the graph size.

        Only stored rows at least as recent as the events can take precedence. These exist only after duplicate
        or out-of-order delivery, so Parquet statistics normally allow every file to be skipped.
        """
        order_col = "arrived_at" if is_partitioned(events) else "seq"
        earliest = events.agg(F.min(F.col(order_col).cast("bigint"))).first()[0]
        is_recent = F.col(order_col) >= F.lit(earliest).cast(
            events.schema[order_col].dataType
        )
        recent_states = self._overlay(self._layers(), lambda df: df.filter(is_recent))
        self.upsert(
            compute_edge_changes(compute_edge_states(events), recent_states), label
        )

    def apply(self, events: DataFrame, label: str) -> DataFrame:
        """Upsert edge states from the events and return ``src, dst, change``: 1 if added, -1 if removed, else 0.

        A retry with the same label returns the same changes, so callers can resume after a crash.
        """
        states = materialize(compute_edge_states(events))
        changes = materialize(
            compute_edge_changes(
                states, self.lookup(states.select(EDGE_KEY), before=label)
            )
        )
        self.upsert(changes, label)
        return changes.select(*EDGE_KEY, "change")


class NewUserTable(KeyedTable):
    """User IDs seen in follow events. IDs are appended without a lookup; compaction drops those of existing users."""

    def __init__(self, root: str, users: KeyedTable):
        super().__init__(users.spark, root, "uid string", ["uid"])
        self._users = users

    def _worth_keeping(self, df: DataFrame) -> DataFrame:
        return df.join(self._users.read(), "uid", "left_anti")


class GraphStore:
    """The live graph tables under a single root directory.

    Batch jobs write ``users``. The follow stream writes ``edges`` and ``newcomers`` (users seen in a follow event
    before appearing in any log). They write to separate tables, so the stream can keep running during batch jobs.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.users = KeyedTable(spark, f"{root}/users", schemas.USERS, ["uid"])
        self.newcomers = NewUserTable(f"{root}/newcomers", self.users)
        self.edges = EdgeTable(spark, f"{root}/edges")

    def load(self, users: DataFrame, follows: DataFrame) -> None:
        """Overwrite the whole graph. Previously applied days and messages no longer count as processed."""
        run_in_parallel(
            lambda: self.users.replace(users), lambda: self.edges.load(follows)
        )
        if self.newcomers.exists():
            self.newcomers.replace(users.limit(0))

    def all_users(self) -> DataFrame:
        """Return all users, including ``newcomers``. Filtering on any property prunes that table from the plan."""
        users = self.users.read()
        return users.unionByName(build_new_users(users, self.newcomers.read()))

    def add_users(self, ids: DataFrame, label: str) -> None:
        """Add unknown IDs as users with no properties, without reading ``users``. ``ids`` must be distinct."""
        self.newcomers.upsert(ids, label)

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return all current users and follows. Both tables must exist."""
        for table in (self.users, self.edges):
            if not table.exists():
                raise FileNotFoundError(f"no table under {table.versions.root}")
        return self.all_users(), self.edges.follows()


def write_graph(
    users: DataFrame, follows: DataFrame, path: str, label: str = ""
) -> None:
    """Write users and follows together as a new snapshot, retaining earlier snapshots."""
    with VersionStore(users.sparkSession, path).writing(label) as version:
        run_in_parallel(
            lambda: users.write.parquet(f"{version.path}/users"),
            lambda: follows.write.parquet(f"{version.path}/follows"),
        )


def read_graph(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read users and follows from the latest committed snapshot."""
    snapshot = VersionStore(spark, path).current().path
    users = spark.read.schema(schemas.USERS).parquet(f"{snapshot}/users")
    return users, spark.read.schema(schemas.FOLLOWS).parquet(f"{snapshot}/follows")
