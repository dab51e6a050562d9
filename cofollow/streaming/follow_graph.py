"""Streaming jobs driven by edge state: the follow graph, follower counts and recommendations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cofollow.operators.overlap import CoFollows
from cofollow.operators.parsing import parse_follow_events
from cofollow.operators.recommend import (
    LIST_LENGTH,
    MIN_OVERLAP,
    filter_overlap,
    top_candidates,
)
from cofollow.operators.roles import build_audience_edges
from cofollow.operators.users import extract_follow_user_ids
from cofollow.plans.overlaps import IncrementalAudienceEdges, OverlapTable
from cofollow.scaling.parallel import run_in_parallel
from cofollow.scaling.scratch import materialize, materialize_with_metrics
from cofollow.sources.graph import EdgeTable, GraphStore
from cofollow.storage.quarantine import Quarantine
from cofollow.storage.tables import KeyedTable
from cofollow.streaming.job import StreamJob


class FollowGraph(StreamJob):
    """Applies follows and unfollows to the stored graph in arrival order, and adds users referenced by follows."""

    def __init__(self, graph: GraphStore, quarantine: Quarantine):
        self._graph = graph
        self._quarantine = quarantine

    def start(
        self, stream: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint of the graph's current generation. After a restore, the topic is replayed."""
        return super().start(
            stream,
            f"{checkpoint}/generation-{self._graph.edges.generation()}",
            interval,
        )

    def merge(self, batch: DataFrame, label: str) -> None:
        events = parse_follow_events(
            batch.drop("msg_key"), self._quarantine.for_run(label)
        )
        run_in_parallel(
            lambda: self._graph.add_users(extract_follow_user_ids(events), label),
            lambda: self._graph.edges.record(events, label),
        )

    def result(self) -> DataFrame:
        return self._graph.edges.follows()


def maintain_follow_graph(
    messages: DataFrame,
    graph: GraphStore,
    checkpoint: str,
    quarantine: Quarantine,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies ``messages`` to the stored graph."""
    return FollowGraph(graph, quarantine).start(messages, checkpoint, interval)


class FollowerCountsJob(StreamJob):
    """Maintains each account's follower count, ignoring duplicate follows and unfollows of nonexistent edges."""

    def __init__(self, root: str, follows: DataFrame):
        spark = follows.sparkSession
        self._follows = follows
        self._edges = EdgeTable(spark, f"{root}/edges")
        self._counts = KeyedTable(
            spark,
            f"{root}/counts",
            "uid string, fans_before bigint, fans_now bigint",
            ["uid"],
        )

    def prepare(self) -> None:
        if not (self._edges.exists() and self._counts.exists()):
            self._edges.load(self._follows)
            counts = self._edges.follows().groupBy("dst").count()
            self._counts.replace(
                counts.selectExpr(
                    "dst AS uid", "count AS fans_before", "count AS fans_now"
                )
            )
        run_in_parallel(self._edges.prepare_lookups, self._counts.prepare_lookups)

    def merge(self, batch: DataFrame, label: str) -> None:
        edge_changes = self._edges.apply(parse_follow_events(batch), label)
        net_changes = edge_changes.groupBy(F.col("dst").alias("uid")).agg(
            F.sum("change").alias("change")
        )
        with_counts = net_changes.join(
            self._counts.lookup(net_changes.select("uid"), before=label), "uid", "left"
        )
        updated_counts = with_counts.filter(
            "change != 0 OR fans_now IS NULL"
        ).selectExpr(
            "uid",
            "coalesce(fans_before, 0) AS fans_before",
            "coalesce(fans_now, 0) + change AS fans_now",
        )
        self._counts.upsert(updated_counts, label)

    def result(self) -> DataFrame:
        return self._counts.read()


class LiveRecommendationsJob(StreamJob):
    """Incrementally maintains each seed's recommendations against a static snapshot of users.

    Each batch traverses only the paths through its changed edges, updates the stored overlaps, and re-ranks the
    affected seeds. Followers that were supernodes (``giants``) at initial load are excluded from the stored overlaps,
    which would otherwise contain every pair. Their contribution is computed from their edges at ranking time.
    """

    _SCHEMA = "uid string, entries array<struct<rank: bigint, rec_uid: string, overlap: bigint>>"

    def __init__(self, root: str, users: DataFrame, follows: DataFrame, since_ms: int):
        spark = users.sparkSession
        self._graph = (users, follows)
        self._since_ms = since_ms
        self._audiences = IncrementalAudienceEdges(spark, root, since_ms)
        self._overlaps = OverlapTable(spark, f"{root}/overlaps")
        self._giants = KeyedTable(spark, f"{root}/giants", "fan string", ["fan"])
        self._lists = KeyedTable(spark, f"{root}/lists", self._SCHEMA, ["uid"])

    def prepare(self) -> None:
        if not self._lists.exists():
            users, follows = self._graph
            cofollows = CoFollows.of(
                build_audience_edges(users, follows, self._since_ms)
            )
            run_in_parallel(
                lambda: self._audiences.load(users, cofollows.edges),
                lambda: self._count_overlaps(cofollows),
            )
            self._lists.replace(
                self._ranked(self._overlaps.read(), self._giant_edges())
            )

    def merge(self, batch: DataFrame, label: str) -> None:
        edge_changes = self._audiences.apply(parse_follow_events(batch), label)
        regular_changes = edge_changes.join(self._giants.read(), "fan", "left_anti")
        overlap_changes = self._overlaps.add(
            self._audiences.edges_of(regular_changes, before=label),
            regular_changes,
            label,
        )
        supernode_edges = self._giant_edges()
        if supernode_edges is None:
            affected = overlap_changes.filter(
                F.greatest("old_overlap", "new_overlap") > MIN_OVERLAP
            ).select("uid")
        else:
            supernode_changes = edge_changes.join(
                self._giants.read(), "fan", "left_semi"
            )
            cofollowed = supernode_edges.join(
                supernode_changes.filter("is_candidate"), "fan", "left_semi"
            )
            affected = (
                overlap_changes.select("uid")
                .union(supernode_changes.select("uid"))
                .union(cofollowed.select("uid"))
            )
        seeds, metrics = materialize_with_metrics(
            affected.distinct(), n_seeds="count(*)"
        )
        if metrics["n_seeds"]:
            recommendations = seeds.join(
                self._ranked(self._overlaps.lookup(seeds), supernode_edges, seeds),
                "uid",
                "left",
            )
            self._lists.upsert(recommendations, label, remove_if="entries IS NULL")

    def result(self) -> DataFrame:
        return (
            self._lists.read()
            .selectExpr("uid", "inline(entries)")
            .select("uid", "rec_uid", "overlap", "rank")
        )

    def _count_overlaps(self, cofollows: CoFollows) -> None:
        if supernodes := cofollows.find_giants():
            self._giants.replace(supernodes.members)
            cofollows = CoFollows.of(
                cofollows.edges.join(supernodes.members, "fan", "left_anti")
            )
        self._overlaps.load(cofollows)

    def _giant_edges(self) -> DataFrame | None:
        return (
            materialize(self._audiences.edges_of(self._giants.read()))
            if self._giants.exists()
            else None
        )

    def _ranked(
        self,
        pairs: DataFrame,
        supernode_edges: DataFrame | None,
        seeds: DataFrame | None = None,
    ) -> DataFrame:
        if supernode_edges is not None:
            pruned = CoFollows.of(supernode_edges).narrowed(
                MIN_OVERLAP, LIST_LENGTH, always=True
            )
            pairs = pruned.added_to(pairs, MIN_OVERLAP, seeds)
        ranked = top_candidates(filter_overlap(pairs))
        return ranked.groupBy("uid").agg(
            F.expr(
                "sort_array(collect_list(struct(rank, rec_uid, overlap))) AS entries"
            )
        )
