"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products with error bounds.

Distinct vectors with the same label and dimension form a pool. Large pools are partitioned into cells, which prunes
most pairs geometrically, and large cells are split into tiles. Each task holds one tile in memory (the build side)
and streams probe vectors against it. It multiplies their 8-bit codes and verifies in double precision only the
candidate pairs that could reach the threshold.

All vectors in the core of a dense near-duplicate cluster are guaranteed to match, so one aggregation counts their
edges. A tile with many probe vectors has them salted into buckets (the ``shift`` column), so the work per task does
not grow with the size of a label or cluster. Task output is linear in task input: an edge count per vector and a
spanning forest.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cofollow.graph.groups import find_connected_components
from cofollow.llm.cells import Cells
from cofollow.llm.forest import UnionFind
from cofollow.llm.quantised import QuantisedVectors
from cofollow.llm.tasks import Batches, map_batches
from cofollow.scaling.scratch import materialize, materialize_with_metrics
from cofollow.scaling.skew import join_skewed_to_summary, compute_task_count

MIN_COSINE = 0.98
TILE_ROWS = 4096
# Cap on the total number of components across all pivots, which limits the data sent to tasks to 32 MB.
MAX_PIVOT_VALUES = 2**22

_CELLS_PER_TILE = 2
# Pools of up to this many tiles are not partitioned, because nearly every vector would probe every cell.
_MAX_UNCUT_TILES = 4
_TILES_PER_SHIFT = 32
_VALUES_AT_ONCE = 2**20
# Partition key of a comparison group: one tile and one salt bucket of its probe vectors.
_MEETING = ["pool", "cell", "tile", "shift"]


def cluster_duplicate_embeddings(
    embeddings: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Cluster rows of ``vec_id, embedding, label`` and return ``vec_id, n_links, component_id, kept`` for each.

    Two rows match if they have the same label and a cosine similarity of at least ``min_cosine``. ``n_links`` counts
    the other rows that match directly, including exact duplicates, and ``component_id`` is the smallest id in the
    connected component. Vectors of different dimensions never match. Neither do rows with a null label, or with a
    vector that is null, empty, all zeros or contains a null or non-finite value. A row with a null id is matched
    normally, but never supplies the component id and is not kept. Empty input returns no rows. Other columns are
    ignored.
    """
    if min_cosine > 1:
        raise ValueError("min_cosine must not exceed 1")
    is_valid = F.expr("""coalesce(label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> abs(x) < double('inf')), false)""")
    input_df = embeddings.select("vec_id", "label", "embedding")
    distinct_vectors = (
        input_df.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(F.count("*").alias("copies"), F.min("vec_id"))
    )
    nodes = materialize(
        distinct_vectors.toDF("label", "embedding", "copies", "smallest").withColumn(
            "node", F.monotonically_increasing_id()
        )
    )
    clustered_nodes = _assign_component_ids(
        nodes, materialize(_find_similarity_edges(nodes, min_cosine, tile_rows))
    )
    # Only vectors with exact duplicates need to be joined back to the input rows.
    duplicate_vectors = materialize(
        nodes.filter("copies > 1").select("label", "embedding", "node")
    )
    duplicate_rows = input_df.join(duplicate_vectors, ["label", "embedding"]).join(
        clustered_nodes, "node"
    )
    return (
        clustered_nodes.filter("copies = 1")
        .selectExpr("smallest AS vec_id", "n_links", "component_id")
        .union(duplicate_rows.select("vec_id", "n_links", "component_id"))
        .union(
            input_df.filter(~is_valid).selectExpr(
                "vec_id", "0L AS n_links", "vec_id AS component_id"
            )
        )
        .withColumn("kept", F.expr("coalesce(vec_id = component_id, false)"))
    )


def _assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, copies, smallest, n_links, component_id`` for each distinct vector."""
    components = find_connected_components(
        edges.filter("node != root").selectExpr("root AS a", "node AS b")
    )
    node_components = materialize(
        nodes.join(
            edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components.selectExpr("uid AS node", "component"), "node", "left")
        .selectExpr(
            "node",
            "copies",
            "smallest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, node) AS component",
        )
    )
    return join_skewed_to_summary(
        node_components,
        node_components.groupBy("component").agg(
            F.min("smallest").alias("component_id")
        ),
        "component",
    )


def _find_similarity_edges(
    nodes: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return ``node, links, root``: partial edge counts per vector, each with a root from the same component."""
    nodes_with_dims = nodes.withColumn("dimensions", F.size("embedding"))
    is_large_pool = f"n_vectors > {_MAX_UNCUT_TILES * tile_rows:d}"
    pools, metrics = materialize_with_metrics(
        nodes_with_dims.groupBy("label", "dimensions")
        .agg(F.min("node").alias("pool"), F.count("*").alias("n_vectors"))
        .filter("n_vectors > 1"),
        n_rows="coalesce(sum(n_vectors), 0)",
        n_large=f"count_if({is_large_pool})",
    )
    vectors = nodes_with_dims.join(pools, ["label", "dimensions"])
    members = vectors.select("pool", "node", "copies", "embedding")
    if not metrics["n_large"]:
        placed = members.selectExpr(
            "*", "0L AS home", "false AS in_core", "array(0L) AS cells"
        )
        return _find_pairwise_edges(
            placed, metrics["n_rows"], {}, min_cosine, tile_rows
        )

    cells = _build_cells(
        vectors.filter(is_large_pool),
        pools.filter(is_large_pool),
        min_cosine,
        tile_rows,
    )
    input_schema = ", ".join(f"{name} {dtype}" for name, dtype in members.dtypes)
    output_schema = f"{input_schema}, home BIGINT, in_core BOOLEAN, cells ARRAY<BIGINT>"
    placed, metrics = materialize_with_metrics(
        map_batches(
            members.sortWithinPartitions("pool"),
            partial(_assign_to_cells, cells),
            output_schema,
        ),
        n_rows="sum(size(cells))",
    )
    return _find_pairwise_edges(
        placed, metrics["n_rows"], cells, min_cosine, tile_rows
    ).union(_find_core_edges(placed))


def _find_pairwise_edges(
    placed: DataFrame,
    n_assignments: int,
    cells: dict[int, Cells],
    min_cosine: float,
    tile_rows: int,
) -> DataFrame:
    n_partitions = compute_task_count(
        placed.sparkSession, n_assignments, TILE_ROWS, 8 * _TILES_PER_SHIFT * TILE_ROWS
    )
    comparison_groups = (
        _meetings(placed, tile_rows)
        .repartition(n_partitions, *_MEETING)
        .sortWithinPartitions(*_MEETING, "visiting")
    )
    return map_batches(
        comparison_groups,
        partial(_compare_tiles, min_cosine, cells),
        "node BIGINT, links BIGINT, root BIGINT",
    )


def _find_core_edges(placed: DataFrame) -> DataFrame:
    """Count the edges within each core by aggregation, since all of its members match each other."""
    members = placed.filter("in_core").select("pool", "home", "node", "copies")
    cores = members.groupBy("pool", "home").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return join_skewed_to_summary(members, cores, ["pool", "home"]).selectExpr(
        "node", "total - copies AS links", "root"
    )


def _build_cells(
    vectors: DataFrame, pools: DataFrame, min_cosine: float, tile_rows: int
) -> dict[int, Cells]:
    """Build each pool's cells from a bounded sample of pivot vectors. A pool with no pivots remains a single cell."""
    n_vectors, max_dimensions = pools.agg(
        F.sum("n_vectors"), F.max("dimensions")
    ).first()
    max_pivots = max(1, MAX_PIVOT_VALUES // max_dimensions)
    stride = max(tile_rows // _CELLS_PER_TILE, math.ceil(n_vectors / max_pivots))
    sampled_vectors = vectors.filter(
        f"pmod(xxhash64('pivot', node), {stride:d}) = 0"
    ).select("pool", "embedding")
    pivots = (
        sampled_vectors.limit(max_pivots).toArrow().sort_by("pool").combine_chunks()
    )
    return {
        pool: Cells.around(_to_embedding_matrix(batch), min_cosine)
        for (pool,), batch in _split_batches_by_key(pivots.to_batches(), ["pool"])
    }


def _meetings(placed: DataFrame, tile_rows: int) -> DataFrame:
    """Replicate each vector to its comparison groups, on either the build side or the probe side (``visiting``).

    A vector from another cell probes every tile of the cell. For each pair of tiles within a cell, exactly one probes
    the other, chosen by a parity rule that balances the load across tiles. Core vectors get separate tiles with
    negative ids. All other vectors probe those tiles, and core vectors probe nothing in their home cell.
    """
    cell_assignments = placed.withColumn("cell", F.explode("cells")).withColumn(
        "in_core", F.expr("in_core AND home = cell")
    )
    cell_counts = cell_assignments.groupBy("pool", "cell").agg(
        F.expr(
            f"ceil(count_if(home = cell AND NOT in_core) / {tile_rows:d}) AS n_tiles"
        ),
        F.expr(f"ceil(count_if(in_core) / {tile_rows:d}) AS n_core_tiles"),
        F.expr(
            f"ceil(count_if(NOT in_core) / {_TILES_PER_SHIFT * tile_rows:d}) AS n_shifts"
        ),
    )
    cells_to_split = materialize(
        cell_counts.filter("n_tiles > 1 OR n_core_tiles > 0 OR n_shifts > 1")
    )
    tile_hash = "xxhash64('tile', node)"
    build_side_expr = """transform(IF(home = cell, sequence(0L, n_shifts - 1), array()),
        shift -> named_struct('tile', own_tile, 'shift', shift, 'visiting', 0))"""
    probe_side_expr = """transform(
        filter(IF(in_core, array(), sequence(-n_core_tiles, n_tiles - 1)),
            tile -> home != cell OR tile < 0 OR tile != own_tile AND (tile < own_tile) = ((tile + own_tile) % 2 = 0)),
        tile -> named_struct('tile', tile, 'shift', own_shift, 'visiting', 1))"""
    return (
        cell_assignments.join(cells_to_split, ["pool", "cell"], "left")
        .withColumn("n_tiles", F.expr("greatest(n_tiles, 1L)"))
        .withColumn("n_core_tiles", F.expr("coalesce(n_core_tiles, 0L)"))
        .withColumn("n_shifts", F.expr("greatest(n_shifts, 1L)"))
        .withColumn(
            "own_tile",
            F.expr(
                f"IF(in_core, -1 - pmod({tile_hash}, n_core_tiles), pmod({tile_hash}, n_tiles))"
            ),
        )
        .withColumn("own_shift", F.expr("pmod(xxhash64('shift', node), n_shifts)"))
        .selectExpr(
            "pool",
            "cell",
            f"inline(concat({build_side_expr}, {probe_side_expr}))",
            "node",
            "copies",
            "home",
            "embedding",
        )
    )


def _split_batches_by_key(
    batches: Batches, keys: list[str]
) -> Iterator[tuple[tuple[int, ...], pa.RecordBatch]]:
    """Split each batch into runs of consecutive rows with equal integer keys, yielding ``(key, slice)`` pairs."""
    for batch in filter(len, batches):
        key_values = np.stack([batch[key].to_numpy() for key in keys], axis=1)
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield tuple(key_values[start].tolist()), batch[start:end]


def _to_embedding_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch["embedding"].flatten().to_numpy().reshape(len(batch), -1)


def _assign_to_cells(cells: dict[int, Cells], batches: Batches):
    for (pool,), batch in _split_batches_by_key(batches, ["pool"]):
        chunk_size = (
            max(1, _VALUES_AT_ONCE // len(cells[pool].pivots))
            if pool in cells
            else len(batch)
        )
        for chunk in (
            batch.slice(start, chunk_size) for start in range(0, len(batch), chunk_size)
        ):
            home_cells = np.zeros(len(chunk), np.int64)
            cell_mask = np.ones((len(chunk), 1), bool)
            in_core = np.zeros(len(chunk), bool)
            if pool in cells:
                home_cells, cell_mask = cells[pool].place(_to_embedding_matrix(chunk))
                in_core = cells[pool].in_core(_to_embedding_matrix(chunk), home_cells)
            offsets = np.cumulative_sum(
                cell_mask.sum(axis=1), dtype=np.int32, include_initial=True
            )
            cell_columns = {
                "home": home_cells,
                "in_core": in_core,
                "cells": pa.ListArray.from_arrays(offsets, cell_mask.nonzero()[1]),
            }
            yield {name: chunk[name] for name in chunk.column_names} | cell_columns


@dataclass(frozen=True)
class _Tile:
    nodes: np.ndarray
    copies: np.ndarray
    homes: np.ndarray
    quantised: QuantisedVectors

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> "_Tile":
        return cls(
            *(batch[name].to_numpy() for name in ("node", "copies", "home")),
            QuantisedVectors.of(_to_embedding_matrix(batch)),
        )


def _compare_tiles(min_cosine: float, cells: dict[int, Cells], batches: Batches):
    build_key, build_tile = None, None
    for (*group_key, is_probe), runs in groupby(
        _split_batches_by_key(batches, [*_MEETING, "visiting"]), key=lambda run: run[0]
    ):
        pool, _, tile_id, salt = group_key
        if not is_probe:
            build_key, build_tile = group_key, _Tile.of(
                pa.concat_batches([batch for _, batch in runs])
            )
            if salt == 0 and tile_id >= 0:
                yield _aggregate_edges(
                    build_tile,
                    build_tile,
                    build_tile.quantised.close_pairs(build_tile.quantised, min_cosine),
                )
        elif group_key == build_key:
            for probe_tile in (_Tile.of(batch) for _, batch in runs):
                pairs = probe_tile.quantised.close_pairs(
                    build_tile.quantised, min_cosine
                )
                if pool in cells:
                    pairs = (
                        _deduplicate_cross_cell_pairs(
                            cells[pool], probe_tile, build_tile, *indices
                        )
                        for indices in pairs
                    )
                yield _aggregate_edges(probe_tile, build_tile, pairs)


def _deduplicate_cross_cell_pairs(
    cells: Cells,
    probe_tile: _Tile,
    build_tile: _Tile,
    probe_indices: np.ndarray,
    build_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate pairs whose vectors probe each other's home cell, keeping the pair in the lower-numbered cell."""
    current_cell = build_tile.homes[0]
    keep_mask = np.ones(len(probe_indices), bool)
    possible_duplicates = np.flatnonzero(probe_tile.homes[probe_indices] < current_cell)
    if len(possible_duplicates):
        members, member_codes = _factorise(build_indices[possible_duplicates])
        home_cells, home_codes = _factorise(
            probe_tile.homes[probe_indices[possible_duplicates]]
        )
        keep_mask[possible_duplicates] = ~cells.visits(
            build_tile.quantised.vectors[members], current_cell, home_cells
        )[member_codes, home_codes]
    return probe_indices[keep_mask], build_indices[keep_mask]


def _factorise(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique values and inverse indices of an array of small non-negative integers, without sorting."""
    is_present = np.bincount(values) > 0
    return np.flatnonzero(is_present), (is_present.cumsum() - 1)[values]


def _aggregate_edges(
    probe_tile: _Tile, build_tile: _Tile, pairs: Iterator[tuple[np.ndarray, np.ndarray]]
) -> dict[str, np.ndarray]:
    offset = 0 if probe_tile is build_tile else len(probe_tile.nodes)
    nodes = np.append(probe_tile.nodes[:offset], build_tile.nodes)
    union_find = UnionFind(len(nodes))
    edge_counts = np.zeros(len(nodes), np.int64)
    for probe_indices, build_indices in pairs:
        np.add.at(edge_counts, probe_indices, build_tile.copies[build_indices])
        np.add.at(edge_counts, build_indices + offset, probe_tile.copies[probe_indices])
        union_find.link(probe_indices, build_indices + offset)
    matched_indices = np.flatnonzero(edge_counts)
    return {
        "node": nodes[matched_indices],
        "links": edge_counts[matched_indices],
        "root": nodes[union_find.roots[matched_indices]],
    }
