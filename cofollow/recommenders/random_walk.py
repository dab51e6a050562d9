"""Recommendations based on random walks from a seed, through its fans, to the seeds they follow.

Fans and seeds are partitioned into blocks of bounded size. In each step, a seed's scores are sent once to every
block that contains one of its fans. Fan scores stay local to the block, which emits only per-seed partial sums.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cofollow.operators.recommend import LIST_LENGTH, top_candidates
from cofollow.operators.roles import build_audience_edges, select_eligible_candidates
from cofollow.recommenders.chances import Chances
from cofollow.scaling.ordering import with_rank
from cofollow.scaling.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
)
from cofollow.scaling.skew import join_skewed_to_summary, compute_task_count, tiled_join
from cofollow.scaling.workers import add_package_to_worker_path

# Target (min, max) edges per fan block, and the number of edges whose scores a task aggregates at once.
EDGES_PER_BLOCK = (5_000, 1_000_000)
EDGES_PER_SUM = 100_000
# A fan following more seeds than this would overflow a block, so its scores are aggregated by pair across tasks.
MAX_FOLLOWS_IN_BLOCK = 50_000

_FLOOR_GROWTH = 1.4
_PARCELS = pa.schema({"block": pa.int32(), "parcel": pa.binary()})
_PARCEL_COLUMNS = "block int, parcel binary"
_SEED_COLUMNS = "uid int, n_stops int, fan_blocks array<int>, rec_uids array<int>, scores array<double>"


def random_walk_recommendations(
    users: DataFrame,
    follows: DataFrame,
    since_ms: int,
    tolerance: float = 0.02,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Return each seed's top ``k`` candidates by the probability that a random walk ends there.

    A walk stops with probability 0.5 after each step. No walks are sampled. Instead, each seed and fan
    stores its probability of ending at each candidate, iteratively updated to the mean over its neighbours
    (Sarlos et al., "To randomize or not to randomize", 2006). Each account keeps its top ``k`` + 1 scores,
    enough to fill the lists, plus any that reach a pruning threshold, so it stores at most
    ``k`` + 1 + 1 / threshold entries. Every ``score`` is a lower bound on the true probability and within
    ``tolerance`` of it.
    """
    add_package_to_worker_path()
    edges = build_audience_edges(users, follows, since_ms).select("fan", "uid")
    graph = _BlockedGraph(edges, select_eligible_candidates(users, since_ms))
    seed_scores = graph.start()
    state = IterationState()
    floors = _compute_pruning_thresholds(tolerance)
    for floor, next_floor in zip(floors, [*floors[1:], math.inf], strict=True):
        seed_scores = state.advance(
            graph.move(seed_scores, floor, 2 * next_floor, k + 1)
        )
    ranked = top_candidates(
        _explode_scores(seed_scores).filter("uid != rec_uid"), k, by="score"
    )
    decoded = ranked.join(graph.names.toDF("uid", "name"), "uid").join(
        graph.names.toDF("rec_uid", "rec"), "rec_uid"
    )
    return materialize(
        decoded.selectExpr("name AS uid", "rec AS rec_uid", "score", "rank")
    )


class _BlockedGraph:
    """Edges partitioned into fan blocks. Seeds are indexed in id order, and ``names`` maps indices back to ids."""

    def __init__(self, edges: DataFrame, candidates: DataFrame):
        edges, metrics = materialize_with_metrics(edges, n_edges="count(*)")
        self._n_fan_blocks = compute_task_count(
            edges.sparkSession, metrics["n_edges"], *EDGES_PER_BLOCK
        )
        self._n_seed_blocks = self._n_fan_blocks * (
            metrics["n_edges"] // (self._n_fan_blocks * EDGES_PER_SUM) + 1
        )
        edges = edges.withColumn(
            "block", F.pmod(F.hash("fan"), F.lit(self._n_fan_blocks))
        )

        seeds = edges.groupBy("uid").agg(
            F.expr("int(count(*)) AS n_fans"),
            F.collect_set("block").alias("fan_blocks"),
        )
        stop_counts = candidates.groupBy("uid").agg(F.expr("int(count(*)) AS n_stops"))
        seeds = (
            seeds.join(stop_counts, "uid", "left")
            .fillna(0, ["n_stops"])
            .withColumn("is_seed", F.lit(True))
        )
        seeds = materialize(
            with_rank(seeds, ["is_seed"], ["uid"]).withColumn(
                "rank", F.col("rank").cast("int")
            )
        )
        self.names = seeds.select("rank", "uid")
        self._seeds = seeds.selectExpr(
            f"rank % {self._n_seed_blocks} AS block",
            "rank AS uid",
            "n_stops",
            "fan_blocks",
        )

        indexed_edges = edges.join(seeds, "uid").selectExpr(
            "block", "fan", "rank AS uid", "n_fans"
        )
        degrees = edges.groupBy("fan").agg(F.count("*").alias("n_follows"))
        hot_fans, metrics = materialize_with_metrics(
            degrees.filter(f"n_follows > {MAX_FOLLOWS_IN_BLOCK}"), n_wide="count(*)"
        )
        self._wide_edges = (
            materialize(indexed_edges.join(hot_fans, "fan"))
            if metrics["n_wide"]
            else None
        )
        block_edges = (
            indexed_edges.join(hot_fans, "fan", "left_anti")
            if metrics["n_wide"]
            else indexed_edges
        )
        fans = block_edges.groupBy("block", "fan").agg(
            F.expr("sort_array(collect_list(struct(uid, n_fans))) AS seeds")
        )
        self._fans = materialize(
            fans.selectExpr("block", "seeds.uid AS uids", "seeds.n_fans AS audiences")
        )

    def start(self) -> DataFrame:
        """Return the initial state, in which every seed has an empty score vector."""
        return self._seeds.withColumns(
            {
                "rec_uids": F.array().cast("array<int>"),
                "scores": F.array().cast("array<double>"),
            }
        )

    def move(
        self, seed_scores: DataFrame, fan_floor: float, seed_floor: float, n_best: int
    ) -> DataFrame:
        """Extend the maximum walk length by one step and return the updated seed scores."""
        arrival_scores = seed_scores.selectExpr(
            "uid",
            "fan_blocks",
            "concat(rec_uids, array_repeat(uid, n_stops)) AS rec_uids",
            "concat(scores, array_repeat(1D, n_stops)) AS scores",
        )
        fan_messages = arrival_scores.mapInArrow(_route_to_fan_blocks, _PARCEL_COLUMNS)
        propagate = partial(
            _propagate_through_fans, fan_floor, n_best, self._n_seed_blocks
        )
        seed_messages = self._by_block(
            self._fans, fan_messages, propagate, _PARCEL_COLUMNS
        )
        if self._wide_edges is not None:
            contribs = _propagate_through_high_degree_fans(
                self._wide_edges, _explode_scores(arrival_scores), fan_floor, n_best
            )
            seed_messages = seed_messages.union(
                contribs.mapInArrow(
                    partial(_route_to_seed_blocks, self._n_seed_blocks), _PARCEL_COLUMNS
                )
            )
        return self._by_block(
            self._seeds,
            seed_messages,
            partial(_aggregate_seed_scores, seed_floor, n_best),
            _SEED_COLUMNS,
        )

    def _by_block(
        self,
        accounts: DataFrame,
        messages: DataFrame,
        func: Callable[[pa.Table, Chances], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's accounts and the scores routed to that block."""

        def process_block(table: pa.Table) -> pa.Table:
            return func(
                table.filter(table["parcel"].is_null()),
                Chances.unpacked(table["parcel"].drop_null()),
            )

        combined = accounts.unionByName(messages, allowMissingColumns=True)
        return (
            combined.repartitionById(self._n_fan_blocks, "block")
            .groupBy("block")
            .applyInArrow(process_block, schema)
        )


def _route_to_fan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uids = batch["uid"].to_numpy()
        (score_rows, rec_uids), (src_rows, blocks) = _flatten_lists(
            batch["rec_uids"]
        ), _flatten_lists(batch["fan_blocks"])
        scores = Chances(score_rows, rec_uids, batch["scores"].flatten().to_numpy())
        for block, idx in _group_indices_by_key(blocks):
            block_scores = scores.along(
                src_rows[idx], uids[src_rows[idx]], np.ones(len(idx))
            )
            yield pa.record_batch([[block], [block_scores.packed()]], schema=_PARCELS)


def _propagate_through_fans(
    floor: float, n_best: int, n_seed_blocks: int, block: pa.Table, arrived: Chances
) -> pa.Table:
    """Return the score contributions of this block's fans, serialized as one payload per seed block."""
    if not block.num_rows:
        return _PARCELS.empty_table()
    fans, uids = _flatten_lists(block["uids"].combine_chunks())
    _, audience_sizes = _flatten_lists(block["audiences"].combine_chunks())
    weights = 1 / np.bincount(fans)[fans] / 2
    fan_scores = Chances.joined(
        arrived.along(uids[idx], fans[idx], weights[idx])
        .summed()
        .worth_keeping(floor, n_best)
        for _, idx in _group_indices_by_key(
            np.searchsorted(fans, fans) // EDGES_PER_SUM
        )
    )
    payloads = {
        seed_block: fan_scores.along(fans[idx], uids[idx], 1 / audience_sizes[idx])
        .summed()
        .packed()
        for seed_block, idx in _group_indices_by_key(uids % n_seed_blocks, uids)
    }
    return pa.table([list(payloads), list(payloads.values())], schema=_PARCELS)


def _propagate_through_high_degree_fans(
    edges: DataFrame, arrival_scores: DataFrame, floor: float, n_best: int
) -> DataFrame:
    """Return the ``uid, rec_uid, score`` contributions of fans with too many follows to fit in a block."""
    pairs = tiled_join(edges, arrival_scores, ["uid"]).groupBy(
        F.col("fan").alias("uid"), "rec_uid"
    )
    fan_scores = _worth_keeping(
        pairs.agg(F.expr("sum(score * (1 / n_follows / 2)) AS score")), floor, n_best
    )
    contribs = tiled_join(edges, fan_scores.withColumnRenamed("uid", "fan"), ["fan"])
    return contribs.selectExpr("uid", "rec_uid", "score * (1 / n_fans) AS score")


def _route_to_seed_blocks(
    n_seed_blocks: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores = Chances(*(column.to_numpy() for column in batch.columns))
        for block, idx in _group_indices_by_key(scores.uid % n_seed_blocks):
            yield pa.record_batch(
                [[block], [scores.take(idx).packed()]], schema=_PARCELS
            )


def _aggregate_seed_scores(
    floor: float, n_best: int, block: pa.Table, returned: Chances
) -> pa.Table:
    """Sum and prune the fan contributions for each seed in the block."""
    seeds = block.select(["uid", "n_stops", "fan_blocks"]).sort_by("uid")
    pruned = returned.summed().worth_keeping(floor, n_best)
    offsets = pa.array(
        np.append(
            np.searchsorted(pruned.uid, seeds["uid"].to_numpy()), len(pruned.uid)
        ),
        pa.int32(),
    )
    seeds = seeds.append_column(
        "rec_uids", pa.ListArray.from_arrays(offsets, pruned.rec_uid)
    )
    return seeds.append_column(
        "scores", pa.ListArray.from_arrays(offsets, pruned.score)
    )


def _flatten_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index and value of every list element."""
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()


def _group_indices_by_key(
    keys: np.ndarray, *sort_keys: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct key with the indices where it occurs, ordered by ``sort_keys``."""
    indices = np.lexsort((*sort_keys, keys))
    unique_keys, starts = np.unique(keys[indices], return_index=True)
    return zip(unique_keys.tolist(), np.split(indices, starts)[1:], strict=True)


def _explode_scores(seeds: DataFrame) -> DataFrame:
    return seeds.selectExpr(
        "uid", "inline(arrays_zip(rec_uids, scores)) AS (rec_uid, score)"
    )


def _compute_pruning_thresholds(tolerance: float) -> list[float]:
    """Return one pruning threshold per step, chosen so that the total error stays within ``tolerance``.

    Walks longer than ``n_steps`` have total probability 2 ** -n_steps. Each step loses less than twice its
    threshold, and every later step halves that error, so earlier steps can use higher thresholds.
    """
    n_steps = math.ceil(math.log2(2 / tolerance))
    error_factor = sum(
        2 * (_FLOOR_GROWTH / 2) ** steps_left for steps_left in range(n_steps)
    )
    base_threshold = (tolerance - 2**-n_steps) / error_factor
    return [
        base_threshold * _FLOOR_GROWTH**steps_left
        for steps_left in reversed(range(n_steps))
    ]


def _worth_keeping(scores: DataFrame, floor: float, n_best: int) -> DataFrame:
    # Scores at or above the threshold all tie for rank 1. Each task prunes the rest before the shuffle.
    is_below_floor = F.col("score") < floor
    order = (
        F.least("score", F.lit(floor)).desc(),
        F.when(is_below_floor, F.col("rec_uid")),
    )
    rank = F.rank().over(Window.partitionBy("uid").orderBy(*order))
    return scores.withColumn("place", rank).filter(f"place <= {n_best:d}").drop("place")
