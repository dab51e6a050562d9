"""Pairwise dot products between two tiles of int8-quantised vectors, with a rigorous error bound for each pair.

A unit vector ``u`` and its dequantised form ``u'`` differ by a known error norm ``e``, and Cauchy-Schwarz gives
``|dot(u, v) - dot(u', v')| <= e_u + e_v + e_u e_v``. Only pairs whose upper bound reaches the threshold are verified in
double precision, so there are no false negatives or false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MAX_QUANTISED_VALUE = 127
# Up to this many dimensions, float32 represents every partial sum of a quantised dot product exactly.
_MAX_EXACT_DIMENSIONS = 2**24 // _MAX_QUANTISED_VALUE**2
# Covers the float32 rounding error from scaling a dot product and adding the error bound.
_ROUNDING_TOLERANCE = 1e-5
_ROWS_PER_BATCH = 128
_VALUES_PER_BATCH = 2**20
# Above this fraction of candidate pairs in a batch, one dense matrix product is cheaper than gathering each pair.
_DENSITY_THRESHOLD = 1 / 16


@dataclass(frozen=True)
class QuantisedVectors:
    """Double-precision vectors with the int8 codes, quantisation step and error norm of each normalised vector."""

    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    steps: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "QuantisedVectors":
        """Quantise the rows of a matrix. Each row must be finite and non-zero."""
        # Scaling by a power of two preserves cosine similarity and prevents overflow or underflow when squaring.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        norms = np.linalg.norm(vectors, axis=1)
        unit_vectors = vectors / norms[:, None]
        steps = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_VALUE
        codes = np.rint(unit_vectors / steps[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * steps[:, None], axis=1)
        return cls(
            vectors, norms, codes, steps.astype(np.float32), errors.astype(np.float32)
        )

    def cosine_bounds(
        self, other: "QuantisedVectors", rows: slice = slice(None)
    ) -> np.ndarray:
        """Return an upper bound on the cosine similarity between each selected row and each vector in ``other``."""
        # NumPy has no fast integer matmul, so multiply the codes in a float type wide enough to stay exact.
        dtype = (
            np.float32 if self.codes.shape[1] <= _MAX_EXACT_DIMENSIONS else np.float64
        )
        bounds = self.codes[rows].astype(dtype) @ other.codes.astype(dtype).T
        bounds *= self.steps[rows, None]
        bounds *= other.steps
        bounds += (
            self.errors[rows, None] * (1 + other.errors.max()) + _ROUNDING_TOLERANCE
        )
        bounds += other.errors
        return bounds

    def close_pairs(
        self, other: "QuantisedVectors", min_cosine: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(self, other)`` index arrays for pairs at or above ``min_cosine``. A self-join yields each pair once."""
        for offset in range(0, len(self.codes), _ROWS_PER_BATCH):
            batch = slice(offset, offset + _ROWS_PER_BATCH)
            is_candidate = self.cosine_bounds(other, batch) >= min_cosine
            if other is self:
                is_candidate = np.triu(is_candidate, offset + 1)
            rows, columns = np.divmod(np.flatnonzero(is_candidate), len(other.codes))
            if len(rows):
                dot_products = _compute_dot_products(
                    self.vectors[batch], rows, other.vectors, columns
                )
                is_match = (
                    dot_products / (self.norms[batch][rows] * other.norms[columns])
                    >= min_cosine
                )
                yield offset + rows[is_match], columns[is_match]


def _compute_dot_products(
    left: np.ndarray, rows: np.ndarray, right: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    if len(rows) > _DENSITY_THRESHOLD * len(left) * len(right):
        return (left @ right.T)[rows, columns]
    batch_size = max(1, _VALUES_PER_BATCH // left.shape[1])
    batches = (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    )
    return np.concatenate(
        [np.vecdot(left[rows[batch]], right[columns[batch]]) for batch in batches]
    )
