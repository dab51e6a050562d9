"""Build the full overlap table and update it incrementally from follow and unfollow events."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cofollow import schemas
from cofollow.operators.arrival import get_position_columns
from cofollow.operators.follows import EDGE_KEY
from cofollow.operators.overlap import CoFollows, count_overlaps
from cofollow.operators.parsing import parse_follow_events
from cofollow.operators.recommend import REC_KEY
from cofollow.operators.roles import (
    MIN_LEVEL,
    build_audience_edges,
    is_active,
    filter_follows_by_fans,
    select_seeds,
    assign_streamer_roles,
)
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize
from cofollow.sources.graph import EdgeTable
from cofollow.storage.tables import KeyedTable, compute_bucket_count

# Approximate on-disk size of one pair.
PAIR_BYTES = 8
# Above this many changed paths, the keys are too large to broadcast and a lookup costs more than a full scan.
MAX_LOOKUP_PATHS = 250_000


def compute_all_overlaps(
    users: DataFrame, follows: DataFrame, since_ms: int, min_level: int = MIN_LEVEL
) -> DataFrame:
    """Return ``uid, rec_uid, overlap`` for every seed-candidate pair that shares an active fan."""
    return CoFollows.of(
        build_audience_edges(users, follows, since_ms, min_level)
    ).overlaps()


def compute_overlap_changes(
    old_edges: DataFrame, changed_edges: DataFrame, table: KeyedTable, before: str
) -> DataFrame:
    """Return ``uid, rec_uid, old_overlap, new_overlap`` for pairs changed by edge inserts (1) and deletes (-1).

    The delta in a fan's paths is (changed seeds x new candidates) + (old seeds x changed candidates), so
    only paths through a changed audience edge are traversed. A prefix on the ``fan`` key separates the two
    terms. One shuffle combines the deltas with the overlaps in ``table`` prior to the write labelled ``before``.
    """
    baseline_edges = old_edges.withColumn("change", F.lit(1))

    def tag_edges(
        edges: DataFrame, prefix: str, is_seed: str, is_candidate: str
    ) -> DataFrame:
        return edges.selectExpr(
            f"'{prefix}' || fan AS fan",
            "uid",
            "change",
            f"{is_seed} AS is_seed",
            f"{is_candidate} AS is_candidate",
        )

    tagged_edges = (
        tag_edges(changed_edges, "s", "is_seed", "is_candidate")
        .unionByName(
            tag_edges(baseline_edges.filter("is_candidate"), "s", "false", "true")
        )
        .unionByName(tag_edges(baseline_edges.filter("is_seed"), "c", "true", "false"))
        .unionByName(
            tag_edges(changed_edges.filter("is_candidate"), "c", "false", "true")
        )
    )
    co_follows = CoFollows.of(tagged_edges)
    paths = co_follows.paths().selectExpr(
        *REC_KEY, "0L AS overlap", "change * rec_change AS change"
    )
    if co_follows.n_paths <= MAX_LOOKUP_PATHS:
        paths = materialize(paths)
        old_overlaps = table.lookup(paths.select(REC_KEY), before)
        n_tasks = co_follows.n_tasks()
    else:
        old_overlaps = table.read(before)
        n_tasks = co_follows.n_tasks(table.n_stored_rows(before))
    grouped_pairs = co_follows.by_seed(
        paths.unionByName(old_overlaps.withColumn("change", F.lit(0))), n_tasks
    ).groupBy("task", *REC_KEY)
    totals = grouped_pairs.agg(
        F.expr("sum(overlap) AS old_overlap"),
        F.expr("sum(overlap + change) AS new_overlap"),
    )
    return totals.filter("old_overlap != new_overlap").drop("task")


class IncrementalAudienceEdges:
    """Edges from active users to seeds, updated incrementally from events for a fixed user snapshot."""

    def __init__(
        self, spark: SparkSession, root: str, since_ms: int, min_level: int = MIN_LEVEL
    ):
        self._users = KeyedTable(spark, f"{root}/users", schemas.USERS, ["uid"])
        self._edges = EdgeTable(spark, f"{root}/edges")
        self._since_ms = since_ms
        self._min_level = min_level

    def load(self, users: DataFrame, edges: DataFrame) -> None:
        """Load the initial users and their ``build_audience_edges`` output from a graph that predates all events."""
        active_users = users.filter(is_active(self._since_ms))
        follows = edges.selectExpr("fan AS src", "uid AS dst")
        run_in_parallel(
            lambda: self._users.replace(active_users), lambda: self._edges.load(follows)
        )
        run_in_parallel(self._users.prepare_lookups, self._edges.prepare_lookups)

    def apply(self, events: DataFrame, label: str) -> DataFrame:
        """Apply events to the edge table and return the added or removed audience edges with their ``change``."""
        events = materialize(
            events.select(*EDGE_KEY, "is_follow", *get_position_columns(events))
        )
        users = materialize(
            self._users.lookup(events.selectExpr("explode(array(src, dst)) AS uid"))
        )
        seeds = select_seeds(users, self._since_ms, self._min_level).toDF("dst")
        changed_edges = self._edges.apply(
            filter_follows_by_fans(events, users).join(seeds, "dst", "left_semi"), label
        ).filter("change != 0")
        return materialize(
            build_audience_edges(users, changed_edges, self._since_ms, self._min_level)
        )

    def edges_of(self, fans: DataFrame, before: str = "") -> DataFrame:
        """Look up audience edges for the active users in ``fan``, optionally prior to the batch labelled ``before``."""
        edge_states = self._edges.lookup(fans.selectExpr("fan AS src"), before)
        follows = edge_states.filter("is_following").selectExpr(
            "src AS fan", "dst AS uid"
        )
        followed_users = self._users.lookup(follows.select("uid"))
        return follows.join(
            assign_streamer_roles(followed_users, self._since_ms, self._min_level),
            "uid",
        )


class OverlapTable(KeyedTable):
    """Keyed table of ``uid, rec_uid, overlap`` for pairs that share a fan."""

    # IDs repeat often, but their cardinality per file exceeds what Parquet's default dictionary page can hold.
    file_options: ClassVar[dict[str, str]] = {
        "compression": "zstd",
        "parquet.dictionary.page.size": str(2**24),
    }

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root, schemas.OVERLAPS, REC_KEY)

    def load(self, co_follows: CoFollows) -> None:
        """Recompute all overlaps, aggregating in the same tasks that write the lookup buckets."""
        n_buckets = compute_bucket_count(co_follows.n_paths * PAIR_BYTES)
        n_tasks = n_buckets * max(1, co_follows.n_tasks() // n_buckets)
        self.replace(
            count_overlaps(co_follows.by_seed(co_follows.paths(), n_tasks), "task"),
            n_buckets,
        )

    def add(
        self, old_edges: DataFrame, changed_edges: DataFrame, label: str
    ) -> DataFrame:
        """Upsert and return the output of ``compute_overlap_changes``: ``uid, rec_uid, old_overlap, new_overlap``.

        Only changed pairs are written. Pairs whose overlap drops to zero are deleted.
        """
        changes = compute_overlap_changes(old_edges, changed_edges, self, before=label)
        sorted_changes = materialize(
            changes.sortWithinPartitions("uid"), **self.file_options
        )
        self.upsert(
            sorted_changes.withColumnRenamed("new_overlap", "overlap"),
            label,
            remove_if="overlap = 0",
        )
        return sorted_changes


class OverlapStore:
    """The overlap table and its underlying audience edges, for a fixed user snapshot."""

    def __init__(
        self, root: str, users: DataFrame, since_ms: int, min_level: int = MIN_LEVEL
    ):
        self.overlaps = OverlapTable(users.sparkSession, f"{root}/overlaps")
        self._audiences = IncrementalAudienceEdges(
            users.sparkSession, root, since_ms, min_level
        )
        self._users = users
        self._since_ms = since_ms
        self._min_level = min_level

    def build(self, follows: DataFrame) -> None:
        """Build the audience edges and the overlap table from scratch."""
        co_follows = CoFollows.of(
            build_audience_edges(self._users, follows, self._since_ms, self._min_level)
        )
        run_in_parallel(
            lambda: self._audiences.load(self._users, co_follows.edges),
            lambda: self.overlaps.load(co_follows),
        )

    def update(self, messages: DataFrame, label: str) -> DataFrame:
        """Apply messages and return ``uid, rec_uid, old_overlap, new_overlap`` for the pairs that changed.

        ``label`` identifies the batch; retry a failed batch with the same label. Updates are idempotent:
        messages that were already applied have no effect.
        """
        changed_edges = self._audiences.apply(parse_follow_events(messages), label)
        return self.overlaps.add(
            self._audiences.edges_of(changed_edges, before=label), changed_edges, label
        )
