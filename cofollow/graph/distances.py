"""Hop distances from a set of trusted accounts, computed by multi-source breadth-first search (BFS)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.graph.routes import Routes
from cofollow.graph.structure import get_all_accounts
from cofollow.scaling.scratch import materialize, materialize_with_metrics

# Single-hop BFS steps over the full edge set. These cover nearly all reachable nodes, leaving only sparse chains.
_SINGLE_HOPS = 8
# Path doubling continues while its estimated row count is at most the larger of this and the graph's edge count.
_SHORTCUT_ALLOWANCE = 2_000_000
# Number of per-step BFS results to union before compacting them into one table.
_MAX_STEP_TABLES = 16


class _BfsState:
    """BFS state: ``reached`` holds all visited nodes, and ``frontier`` holds those at the current depth."""

    def __init__(self, sources: DataFrame):
        self._hops = self._steps = 0
        self.reached = self._store(
            sources.selectExpr("uid", "0 AS hops", "uid AS nearest_uid")
        )

    def advance(self, routes: Routes, stride: int = 1) -> None:
        """Expand the frontier by ``stride`` hops. Each route must have a ``length`` of at most ``stride``."""
        messages = routes.send(self.frontier).groupBy("uid")
        nearest = messages.agg(
            F.expr("min(struct(hops + length AS hops, nearest_uid)) AS way")
        ).select("uid", "way.*")
        self._hops += stride
        self._steps += 1
        self.reached = self.reached.unionByName(
            self._store(nearest.join(self.reached, "uid", "left_anti"))
        )
        if self._steps % _MAX_STEP_TABLES == 0:
            self.reached = materialize(self.reached)

    def _store(self, new_nodes: DataFrame) -> DataFrame:
        is_frontier = f"hops = {self._hops}"
        new_nodes, metrics = materialize_with_metrics(
            new_nodes, n_outermost=f"count_if({is_frontier})"
        )
        self.frontier, self.is_over = (
            new_nodes.filter(is_frontier),
            not metrics["n_outermost"],
        )
        return new_nodes


def compute_hop_distances(
    sources: DataFrame, users: DataFrame, follows: DataFrame
) -> DataFrame:
    """Return ``uid, hops, nearest_uid``: each account's distance along follow edges from its nearest source.

    Ties between sources are broken by the smallest id. ``hops`` and ``nearest_uid`` are null for
    unreachable accounts.
    """
    bfs = _BfsState(sources)
    paths = follows.selectExpr("src", "dst", "1 AS length")
    with Routes(paths, "src", "dst") as routes:
        for _ in range(_SINGLE_HOPS):
            if not bfs.is_over:
                bfs.advance(routes)
    if not bfs.is_over:
        unexplored_paths = materialize(
            paths.join(bfs.reached.selectExpr("uid AS dst"), "dst", "left_anti")
        )
        _finish_with_path_doubling(
            bfs, unexplored_paths, max(routes.n_edges, _SHORTCUT_ALLOWANCE)
        )
    return get_all_accounts(users, follows).join(bfs.reached, "uid", "left")


def _finish_with_path_doubling(bfs: _BfsState, paths: DataFrame, max_rows: int) -> None:
    """Finish the BFS, doubling the stride while the estimate fits in ``max_rows`` so long chains take few steps."""
    stride = 1
    while not bfs.is_over:
        can_double = _estimate_doubling_rows(paths, stride) <= max_rows
        if can_double:
            paths = _double_paths(paths, stride)
            stride = 2 * stride
        with Routes(paths, "src", "dst") as routes:
            bfs.advance(routes, stride)
            while not (can_double or bfs.is_over):
                bfs.advance(routes, stride)


def _estimate_doubling_rows(paths: DataFrame, stride: int) -> float:
    endpoints = paths.selectExpr(
        f"stack(2, dst, length = {stride:d}, false, src, false, true) AS (uid, arrives, leaves)"
    )
    rows_per_node = endpoints.groupBy("uid").agg(
        F.expr("(1D + count_if(arrives)) * count_if(leaves) AS n_rows")
    )
    return rows_per_node.agg(F.sum("n_rows")).first()[0] or 0


def _double_paths(paths: DataFrame, stride: int) -> DataFrame:
    """Extend shortest paths of up to ``stride`` hops to shortest paths of up to ``2 * stride`` hops."""
    prefixes = paths.filter(f"length = {stride:d}").selectExpr("src", "dst AS via")
    suffixes = paths.selectExpr("src AS via", "dst", f"length + {stride:d} AS length")
    candidate_paths = paths.unionByName(
        prefixes.join(suffixes, "via").drop("via")
    ).filter("src != dst")
    return materialize(
        candidate_paths.groupBy("src", "dst").agg(F.min("length").alias("length"))
    )
