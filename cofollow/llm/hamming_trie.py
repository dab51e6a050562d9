"""Hamming-distance self-join of 64-bit fingerprints using a binary trie.

The search traverses pairs of nodes, accumulating the Hamming distance between their prefixes. A pair that exceeds
the distance limit is pruned along with its subtrees. For any two matching fingerprints, one of the two halves holds
at most half of the differing bits. The search therefore uses two tries, one with the halves swapped, and allows only
half the maximum distance in the top 32 levels of each. This misses no matches and keeps the frontier small where the
trie is dense.

Spark joins traverse the top of the trie until both nodes of a pair are small, then a task searches that pair down to
the leaves. Dense regions are split by descending further, so no task holds more than two small subtrees.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.llm.forest import UnionFind
from cofollow.llm.tasks import Batches, map_batches
from cofollow.scaling.scratch import materialize, materialize_with_metrics

FINGERPRINT_BITS = 64
MAX_SUBTREE_SIZE = 2**16

_HALF_BITS = FINGERPRINT_BITS // 2
_LEVELS_PER_JOIN = 4
_MAX_FRONTIER_SIZE = 2**17


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_subtree: int = MAX_SUBTREE_SIZE
) -> DataFrame:
    """Return edges ``a, b`` that connect distinct ``fingerprint`` values within ``max_distance`` of each other.

    Each task emits a spanning forest instead of every matching pair, which gives the same connected components.
    """
    if max_subtree < 2**_LEVELS_PER_JOIN:
        raise ValueError(f"max_subtree must be at least {2**_LEVELS_PER_JOIN}")
    swapped_halves = f"(fingerprint << {_HALF_BITS}) | (fingerprint >>> {_HALF_BITS})"
    keys = fingerprints.selectExpr(
        f"stack(2, 0L, fingerprint, 1L, {swapped_halves}) AS (trie, key)"
    )
    subtree_pairs = reduce(
        DataFrame.union, _find_subtree_pairs(keys, max_distance, max_subtree)
    )
    return map_batches(
        subtree_pairs.repartition("a", "b"),
        partial(_find_subtree_edges, max_distance),
        "a BIGINT, b BIGINT",
    )


def _max_distance_at_depth(depth: int, max_distance: int) -> int:
    return max_distance // 2 if depth <= _HALF_BITS else max_distance


def _find_subtree_pairs(
    keys: DataFrame, max_distance: int, max_subtree: int
) -> Iterator[DataFrame]:
    """For each depth, yield the candidate pairs of small subtrees ``a <= b`` with their sorted keys.

    A node id is the trie index followed by the node's prefix bits.
    """
    pairs = keys.sparkSession.range(2, numPartitions=1).selectExpr(
        "id AS parent_a", "id AS parent_b"
    )
    for depth in range(_LEVELS_PER_JOIN, FINGERPRINT_BITS, _LEVELS_PER_JOIN):
        node_keys = keys.selectExpr(
            "trie",
            "key",
            f"(trie << {depth}) | (key >>> {FINGERPRINT_BITS - depth}) AS node",
        )
        nodes = (
            node_keys.groupBy("node")
            .count()
            .selectExpr(f"node >>> {_LEVELS_PER_JOIN} AS parent", "node", "count")
        )
        nodes = materialize(nodes)
        child_pairs = (
            pairs.join(nodes.toDF("parent_a", "a", "size_a"), "parent_a")
            .join(nodes.toDF("parent_b", "b", "size_b"), "parent_b")
            .filter(
                f"(a < b OR a = b AND size_a > 1) AND bit_count(a ^ b) <= {_max_distance_at_depth(depth, max_distance):d}"
            )
            .selectExpr(
                "a", "b", f"greatest(size_a, size_b) > {max_subtree:d} AS crowded"
            )
        )
        child_pairs, metrics = materialize_with_metrics(
            child_pairs, crowded="count_if(crowded)"
        )
        small_pairs = child_pairs.filter("NOT crowded")
        oversized_pairs = child_pairs.filter("crowded")
        subtrees = (
            _filter_subtree_keys(node_keys, small_pairs)
            .groupBy("node")
            .agg(F.sort_array(F.collect_list("key")))
        )
        yield (
            small_pairs.join(subtrees.toDF("a", "keys_a"), "a")
            .join(subtrees.toDF("b", "keys_b"), "b")
            .selectExpr(
                "a",
                "b",
                f"{depth} AS depth",
                "keys_a",
                "IF(a = b, array(), keys_b) AS keys_b",
            )
        )
        if not metrics["crowded"]:
            return
        keys = materialize(_filter_subtree_keys(node_keys, oversized_pairs))
        pairs = oversized_pairs.selectExpr("a AS parent_a", "b AS parent_b")


def _filter_subtree_keys(node_keys: DataFrame, pairs: DataFrame) -> DataFrame:
    # Join on the bitwise complement so a later groupBy on node cannot reuse this shuffle, leaving Spark free to split it.
    join_keys = pairs.selectExpr("explode(array(~a, ~b)) AS complement")
    return node_keys.join(join_keys, F.expr("~node = complement"), "left_semi")


def _find_subtree_edges(max_distance: int, batches: Batches):
    for pair in (pair for batch in batches for pair in batch.to_struct_array()):
        keys_a = pair["keys_a"].values
        keys_b = pair["keys_b"].values
        depth = pair["depth"].as_py()
        keys = np.concatenate([keys_a.to_numpy(), keys_b.to_numpy()]).view(np.uint64)
        range_b = (len(keys_a), len(keys)) if len(keys_b) else (0, len(keys_a))
        union_find = UnionFind(len(keys))
        for matches in _search_subtrees(
            keys, (0, len(keys_a), *range_b), depth, max_distance
        ):
            union_find.link(*matches)
        if pair["a"].as_py() >> depth:
            keys = (keys << _HALF_BITS) | (keys >> _HALF_BITS)
        members, roots = union_find.edges()
        yield {"a": keys[roots].view(np.int64), "b": keys[members].view(np.int64)}


def _search_subtrees(
    keys: np.ndarray, root_ranges: tuple[int, ...], depth: int, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of keys within ``max_distance`` in two subtrees, each given as a range of the sorted keys.

    Each column of the frontier is a node pair: two index ranges and the Hamming distance between their prefixes.
    """
    prefix_distance = (
        int(keys[root_ranges[0]] ^ keys[root_ranges[2]]) >> (FINGERPRINT_BITS - depth)
    ).bit_count()
    pending = [(depth, np.array([*root_ranges, prefix_distance], np.int32)[:, None])]
    while pending:
        depth, frontier = pending.pop()
        start_a, end_a, start_b, end_b, _ = frontier
        # When both nodes hold a single key there is no further branching, so compare the full keys directly.
        is_leaf_pair = (end_a - start_a == 1) & (end_b - start_b == 1)
        leaves = np.stack([start_a[is_leaf_pair], start_b[is_leaf_pair]])
        yield leaves[
            :, np.bitwise_count(keys[leaves[0]] ^ keys[leaves[1]]) <= max_distance
        ]
        if not is_leaf_pair.all():
            next_frontier = _expand_frontier(
                keys,
                frontier[:, ~is_leaf_pair],
                depth,
                _max_distance_at_depth(depth + 1, max_distance),
            )
            pending += [
                (depth + 1, next_frontier[:, i : i + _MAX_FRONTIER_SIZE])
                for i in range(0, next_frontier.shape[1], _MAX_FRONTIER_SIZE)
            ]


def _expand_frontier(
    keys: np.ndarray, frontier: np.ndarray, depth: int, max_prefix_distance: int
) -> np.ndarray:
    start_a, end_a, start_b, end_b, prefix_distances = frontier
    zero_counts = np.cumulative_sum(
        (keys >> (FINGERPRINT_BITS - 1 - depth)) & 1 == 0,
        dtype=np.int32,
        include_initial=True,
    )
    split_a = start_a + zero_counts[end_a] - zero_counts[start_a]
    split_b = start_b + zero_counts[end_b] - zero_counts[start_b]
    children = []
    for bit_a, (low_a, high_a) in enumerate([(start_a, split_a), (split_a, end_a)]):
        for bit_b, (low_b, high_b) in enumerate([(start_b, split_b), (split_b, end_b)]):
            child_distances = prefix_distances + (bit_a ^ bit_b)
            valid_indices = np.flatnonzero(
                (child_distances <= max_prefix_distance)
                & (low_a < high_a)
                & (low_b < high_b)
                & (low_a <= low_b)
            )
            children.append(
                np.stack(
                    [
                        row[valid_indices]
                        for row in (low_a, high_a, low_b, high_b, child_distances)
                    ]
                )
            )
    return np.concatenate(children, axis=1)
