"""Voronoi partitioning for exact cosine similarity joins (based on Das Sarma, He and Chaudhuri, 2014).

A vector's home cell is that of its nearest pivot. Two vectors with different home cells lie on opposite sides of the
hyperplane bisecting their pivots, so at least one is within half their distance of it. Each vector is therefore
replicated to every cell whose hyperplane is within half the distance threshold, and every similar pair is co-located
in the home cell of one of its vectors. The choice of pivots affects only performance, never recall.

Pivots sampled from the same cluster of near-duplicates are merged into their centroid, so the cluster forms one cell.
Its core is the set of vectors within half the threshold angle of that centroid. By the triangle inequality, all pairs
in a core meet the threshold and need no comparison.

Vectors are quantised to integers, whose dot products are exact in any summation order. Replication is therefore
deterministic across tasks and machines, and each task can tell whether a pair also occurs in another cell.
"""

import math
from dataclasses import dataclass

import numpy as np

_QUANTISATION_SCALE = 2**16
_ROUNDING_TOLERANCE = 1e-12
# Number of pivots probed for near-duplicates. A cluster holding 1% of all vectors is missed about once in 30,000 runs.
_N_PROBE_PIVOTS = 1024


@dataclass(frozen=True)
class Cells:
    """Quantised pivots, each cell's minimum cosine for core membership, and the replication margin (``reach``)."""

    pivots: np.ndarray
    core_cosines: np.ndarray
    reach: float

    @classmethod
    def around(cls, pivots: np.ndarray, min_cosine: float) -> "Cells":
        """Build cells that co-locate all pairs with similarity >= ``min_cosine``. Pivots must be finite and non-zero."""
        quantisation_error = math.sqrt(pivots.shape[1]) / _QUANTISATION_SCALE
        centroids, is_merged = _merge_close_pivots(_quantise(pivots), min_cosine)
        core_angle = math.acos(max(min_cosine, -1)) / 2 - 2 * quantisation_error
        core_cosines = np.where(
            is_merged & (core_angle > 0), math.cos(core_angle), np.inf
        )
        return cls(
            centroids,
            core_cosines,
            math.sqrt(2 - 2 * min_cosine) / 2 + 2 * quantisation_error,
        )

    def in_core(self, vectors: np.ndarray, home_cells: np.ndarray) -> np.ndarray:
        """Return a mask of the vectors in their home cell's core, where all pairs meet the similarity threshold."""
        return (
            np.vecdot(
                _l2_normalise(_quantise(vectors)),
                _l2_normalise(self.pivots[home_cells]),
            )
            >= self.core_cosines[home_cells]
        )

    def place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's home cell and a vector-by-cell assignment mask, which includes the home cell."""
        similarities = _pairwise_cosine_similarity(_quantise(vectors), self.pivots)
        home_cells = similarities.argmax(axis=1)
        cosine_gaps = similarities.max(axis=1, keepdims=True) - similarities
        return home_cells, self._in_reach(
            cosine_gaps,
            _pairwise_cosine_similarity(self.pivots[home_cells], self.pivots),
        )

    def visits(
        self, vectors: np.ndarray, home_cell: int, cell_ids: np.ndarray
    ) -> np.ndarray:
        """Return the assignment mask of ``place``, restricted to ``cell_ids``, for vectors sharing one home cell."""
        quantised = _quantise(vectors)
        home_pivot = self.pivots[[home_cell]]
        other_pivots = self.pivots[cell_ids]
        return self._in_reach(
            _pairwise_cosine_similarity(quantised, home_pivot)
            - _pairwise_cosine_similarity(quantised, other_pivots),
            _pairwise_cosine_similarity(home_pivot, other_pivots),
        )

    def _in_reach(
        self, cosine_gaps: np.ndarray, pivot_similarities: np.ndarray
    ) -> np.ndarray:
        """Check whether the hyperplane distance (cosine gap divided by pivot distance) is within ``reach``."""
        return (
            cosine_gaps
            <= self.reach * np.sqrt(2 + _ROUNDING_TOLERANCE - 2 * pivot_similarities)
            + _ROUNDING_TOLERANCE
        )


def _merge_close_pivots(
    pivots: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Merge each probed pivot and its near-duplicates into their centroid. Return the pivots and a mask of merged ones."""
    unit_vectors = _l2_normalise(pivots)
    centroids = pivots.copy()
    is_retained = np.ones(len(pivots), bool)
    is_merged = np.zeros(len(pivots), bool)
    for probe_index in np.random.default_rng(0).permutation(len(pivots))[
        :_N_PROBE_PIVOTS
    ]:
        if is_retained[probe_index]:
            # Clamp the threshold at 0 to keep the vectors in one half-space, so that they cannot sum to zero.
            in_cluster = (
                is_retained
                & ~is_merged
                & (unit_vectors @ unit_vectors[probe_index] >= max(min_cosine, 0))
            )
            if in_cluster.sum() > 1:
                centroids[probe_index] = _quantise(
                    unit_vectors[in_cluster].sum(axis=0, keepdims=True)
                )[0]
                is_retained[in_cluster] = False
                is_retained[probe_index] = is_merged[probe_index] = True
    return centroids[is_retained], is_merged[is_retained]


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _quantise(vectors: np.ndarray) -> np.ndarray:
    return np.rint(
        vectors.astype(np.float64)
        / np.abs(vectors).max(axis=1, keepdims=True)
        * _QUANTISATION_SCALE
    )


def _pairwise_cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.sqrt(np.vecdot(left, left)), np.sqrt(np.vecdot(right, right)))
    )
