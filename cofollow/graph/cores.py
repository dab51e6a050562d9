"""K-core decomposition, which distinguishes dense subgraphs from sparse ones."""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.graph.groups import find_connected_components
from cofollow.graph.routes import STEPS_PER_PLAN, Routes
from cofollow.graph.structure import both_ways, count_friends
from cofollow.scaling.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)
from cofollow.scaling.skew import join_skewed_to_summary

# If estimates have not converged after this many query plans, updates are probably propagating along a chain.
_PLANS_BEFORE_CHAIN_COLLAPSE = 5


def compute_core_numbers(pairs: DataFrame) -> DataFrame:
    """Return ``uid, n_friends, core``, where ``core`` is the largest k for which the account is in a k-core.

    A k-core is a subgraph in which every node has at least k neighbours. Each estimate starts at the
    node's degree and is lowered to the largest k such that k neighbours have an estimate of at least k,
    until convergence (Montresor et al., "Distributed k-core decomposition", 2013).
    """
    edges = materialize(pairs)
    degrees, metrics = materialize_with_metrics(
        count_friends(edges), total="sum(n_friends)"
    )
    cores = degrees.toDF("uid", "core")
    iteration_state = IterationState()
    with Routes(both_ways(edges), "a", "b") as routes:
        for plan_number in count(1):
            previous_metrics = metrics
            for _ in range(STEPS_PER_PLAN):
                cores = _update_core_estimates(routes, cores)
            cores, metrics = iteration_state.advance_with(cores, total="sum(core)")
            if metrics == previous_metrics:
                break
            if plan_number % _PLANS_BEFORE_CHAIN_COLLAPSE == 0:
                cores = _collapse_chains(edges, cores)
    return degrees.join(cores, "uid").withColumn("core", F.col("core").cast("int"))


def _update_core_estimates(routes: Routes, cores: DataFrame) -> DataFrame:
    # Pre-aggregate by estimate so a hub's window partition has one row per distinct estimate, not per neighbour.
    cumulative_count = F.sum("count").over(
        Window.partitionBy("uid").orderBy(F.desc("core"))
    )
    support = (
        routes.send(cores)
        .groupBy("uid", "core")
        .count()
        .withColumn("n_reaching", cumulative_count)
    )
    return support.groupBy("uid").agg(F.expr("max(least(core, n_reaching)) AS core"))


def _collapse_chains(pairs: DataFrame, cores: DataFrame) -> DataFrame:
    """Decrement in one pass the estimates that would otherwise decrease one hop per iteration.

    A node's support is the number of neighbours whose estimate is at least its own. With no surplus
    support, its estimate drops as soon as that of a neighbour with the same estimate does. A connected
    component of such nodes can therefore be decremented together if any member has insufficient support.
    """
    edge_estimates = (
        both_ways(pairs)
        .join(cores.toDF("a", "core"), "a")
        .join(cores.toDF("b", "friend_core"), "b")
    )
    slack = edge_estimates.groupBy("a", "core").agg(
        F.expr("count_if(friend_core >= core) - core AS spare")
    )
    no_slack_nodes = materialize(
        slack.filter("spare <= 0").withColumnRenamed("a", "uid")
    )
    endpoints = no_slack_nodes.select("uid", "core")
    chains = find_connected_components(
        pairs.join(endpoints.toDF("a", "core"), "a").join(
            endpoints.toDF("b", "core"), ["b", "core"]
        )
    )
    unsupported_chains = (
        chains.join(no_slack_nodes.filter("spare < 0"), "uid")
        .select("component")
        .distinct()
    )
    decrements = join_skewed_to_summary(
        chains, unsupported_chains, "component"
    ).selectExpr("uid", "1 AS fall")
    return materialize(
        cores.join(decrements, "uid", "left").selectExpr(
            "uid", "core - coalesce(fall, 0) AS core"
        )
    )
