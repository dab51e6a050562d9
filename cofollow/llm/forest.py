"""Reduce a task's edges to a spanning forest, to avoid emitting every pair in a duplicate cluster."""

import numpy as np


class UnionFind:
    """Vectorised union-find over the indices ``0 .. size - 1``."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing ``left[i]`` and ``right[i]`` for every ``i``."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all non-root indices and their corresponding roots."""
        members = np.flatnonzero(self.roots != np.arange(len(self.roots)))
        return members, self.roots[members]
