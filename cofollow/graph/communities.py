"""Detect communities of streamers with similar audiences using label propagation.

A few bots that follow everyone can make all small streamers neighbours of each other. To avoid
materializing those pairs, streamers with the same high-degree followers and the same follower count
are collapsed into a node group (the ``crowd`` column), and votes are aggregated between groups.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.graph.routes import STEPS_PER_PLAN, Routes
from cofollow.graph.structure import both_ways
from cofollow.operators.overlap import CoFollows, with_jaccard
from cofollow.operators.recommend import MIN_OVERLAP, filter_overlap
from cofollow.operators.roles import compute_audience_sizes, mark_seeds_as_candidates
from cofollow.scaling.scratch import IterationState, materialize
from cofollow.scaling.skew import join_skewed_to_summary, top_k


@dataclass(frozen=True)
class NodeGroups:
    """Groups of equivalent nodes and the edges between those groups.

    ``members`` has columns ``uid, crowd``. Each row ``a, b`` of ``links`` means that every member of
    group ``a`` votes for every member of group ``b``.
    """

    members: DataFrame
    links: DataFrame

    def remaining_voters(self, vote_edges: DataFrame) -> DataFrame:
        """Return the account-level edges ``a, b`` that are not already covered by a group-level link."""
        edges_with_groups = vote_edges.join(
            self.members.toDF("a", "from_crowd"), "a", "left"
        ).join(self.members.toDF("b", "to_crowd"), "b", "left")
        join_keys = ["from_crowd", "to_crowd"]
        return edges_with_groups.join(
            self.links.toDF(*join_keys), join_keys, "left_anti"
        ).select("a", "b")

    def add_votes(self, votes: DataFrame, labels: DataFrame) -> DataFrame:
        """Add group-level votes, returning ``uid, community, count`` for every label that could win.

        Among labels with no account-level votes, only the top label of the member's group can win.
        """
        label_counts = (
            self.members.join(labels, "uid")
            .groupBy(F.col("crowd").alias("a"), "community")
            .count()
        )
        incoming_votes = label_counts.join(self.links.toDF("a", "crowd"), "a").groupBy(
            "crowd", "community"
        )
        group_votes = incoming_votes.agg(F.sum("count").alias("from_crowds"))
        account_votes = join_skewed_to_summary(
            votes.join(self.members, "uid", "left"),
            group_votes,
            ["crowd", "community"],
            "left",
        )
        top_group_labels = join_skewed_to_summary(
            self.members,
            top_k(group_votes, ["crowd"], [F.desc("from_crowds"), "community"], 1),
            "crowd",
        )
        return account_votes.unionByName(
            top_group_labels, allowMissingColumns=True
        ).selectExpr(
            "uid", "community", "coalesce(count, 0) + coalesce(from_crowds, 0) AS count"
        )


def detect_audience_communities(
    edges: DataFrame, min_overlap: int = MIN_OVERLAP, min_jaccard: float = 0.1
) -> DataFrame:
    """Return ``uid, community, community_size`` for every seed with at least one neighbour.

    Two seeds are neighbours if they share more than ``min_overlap`` followers and the Jaccard
    similarity of their audiences is at least ``min_jaccard``.
    """
    cofollows = CoFollows.of(mark_seeds_as_candidates(edges))
    pruned = cofollows.narrowed(min_overlap, min_jaccard=min_jaccard)

    def find_neighbour_pairs(overlaps: DataFrame) -> DataFrame:
        scored = with_jaccard(
            filter_overlap(overlaps.filter("uid <= rec_uid"), min_overlap),
            cofollows.edges,
        )
        return scored.filter(F.col("score") >= min_jaccard).selectExpr(
            "uid AS a", "rec_uid AS b"
        )

    if not pruned.giants_are_costly():
        return run_label_propagation(find_neighbour_pairs(pruned.overlaps()))

    # Group streamers by high-degree follower mask and follower count. The smallest uid represents each group.
    high_degree_edges = pruned.edges.filter("NOT is_ordinary")
    group_keys = ["mask", "n_fans"]
    signatures = materialize(
        high_degree_edges.select("uid", "mask")
        .distinct()
        .join(compute_audience_sizes(cofollows.edges), "uid")
    )
    groups = materialize(
        signatures.groupBy(group_keys).agg(
            F.min("uid").alias("crowd"), F.count("*").alias("size")
        )
    )
    inter_group_overlaps = pruned.restricted(
        high_degree_edges.join(groups.selectExpr("crowd AS uid"), "uid", "left_semi")
    ).overlaps()
    intra_group_overlaps = groups.filter("size > 1").selectExpr(
        "crowd AS uid", "crowd AS rec_uid", f"{pruned.giants.count('mask')} AS overlap"
    )
    links = materialize(
        both_ways(
            find_neighbour_pairs(inter_group_overlaps.unionByName(intra_group_overlaps))
        ).distinct()
    )
    linked_groups = groups.join(links.selectExpr("a AS crowd").distinct(), "crowd")
    members = materialize(
        signatures.join(linked_groups, group_keys).select("uid", "crowd")
    )
    pairs = find_neighbour_pairs(
        pruned.restricted(pruned.edges.filter("is_ordinary")).overlaps()
    )
    return run_label_propagation(pairs, NodeGroups(members, links))


def run_label_propagation(
    pairs: DataFrame, node_groups: NodeGroups | None = None, iterations: int = 10
) -> DataFrame:
    """Return ``uid, community, community_size`` after exactly ``iterations`` steps over neighbour pairs ``a, b``.

    Updates are synchronous: each account adopts the most frequent label among itself and its
    neighbours, with ties broken by the smallest label.
    """
    vote_edges = pairs.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (a, b)")
    if node_groups:
        vote_edges = vote_edges.unionByName(
            node_groups.members.selectExpr("uid AS a", "uid AS b")
        )
    vote_edges = materialize(vote_edges.distinct())
    labels = vote_edges.filter("a = b").toDF("uid", "community")
    iteration_state = IterationState()
    with Routes(
        (
            materialize(node_groups.remaining_voters(vote_edges))
            if node_groups
            else vote_edges
        ),
        "a",
        "b",
    ) as routes:
        for step in range(1, iterations + 1):
            votes = routes.send(labels).groupBy("uid", "community").count()
            if node_groups:
                votes = node_groups.add_votes(votes, labels)
            labels = votes.groupBy("uid").agg(
                F.expr("min(struct(-count, community)).community AS community")
            )
            # Group voting reads the labels more than once, so materialize them at every step in that case.
            if node_groups or step % STEPS_PER_PLAN == 0 or step == iterations:
                labels = iteration_state.advance(labels)
    sizes = labels.groupBy("community").agg(F.count("*").alias("community_size"))
    return join_skewed_to_summary(labels, sizes, "community").select(
        "uid", "community", "community_size"
    )
