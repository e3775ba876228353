"""A forest of random-projection trees (Dasgupta and Freund, 2008) over the vectors of one shard."""

from __future__ import annotations

import heapq

import numpy as np


class ProjectionForest:
    """An approximate nearest-neighbour index built from random-projection trees.

    Each internal node splits its vectors in half by projecting them onto the line through two randomly chosen ones.
    Internal nodes are numbered from 0 and leaves from -1 downwards. Identical vectors can't be split and share a leaf.
    """

    def __init__(
        self, vectors: np.ndarray, trees: int, leaf_size: int, rng: np.random.Generator
    ) -> None:
        self._size = len(vectors)
        self._children: list[tuple[int, int]] = []
        self._leaves: list[np.ndarray] = []
        normals, offsets = [], []

        def build_tree(indices: np.ndarray) -> int:
            plane = (
                _find_split_hyperplane(vectors[indices], rng)
                if len(indices) > leaf_size
                else None
            )
            if plane is None:
                self._leaves.append(indices)
                return -len(self._leaves)
            normal, offset, is_above = plane
            self._children.append(
                (build_tree(indices[~is_above]), build_tree(indices[is_above]))
            )
            normals.append(normal)
            offsets.append(offset)
            return len(self._children) - 1

        self._roots = [
            build_tree(np.arange(len(vectors), dtype=np.int32)) for _ in range(trees)
        ]
        self._normals = np.reshape(normals, (-1, vectors.shape[1]))
        self._offsets = np.array(offsets)

    @property
    def leaf_count(self) -> int:
        return len(self._leaves)

    def candidates(self, query: np.ndarray, max_leaves: int) -> np.ndarray:
        """Return the sorted row indices from the ``max_leaves`` lowest-cost leaves in the forest.

        All trees share one priority queue, so the search focuses on the trees that best fit the query. A branch's cost
        is the sum of squared distances from the query to the hyperplanes that separate it from that branch.
        """
        margins = (self._normals @ query - self._offsets).tolist()
        queue = sorted((0.0, root) for root in self._roots)
        visited_leaves = []
        while queue and len(visited_leaves) < max_leaves:
            cost, node = heapq.heappop(queue)
            while node >= 0:
                margin, (below, above) = margins[node], self._children[node]
                node, sibling = (above, below) if margin > 0 else (below, above)
                heapq.heappush(queue, (cost + margin * margin, sibling))
            visited_leaves.append(self._leaves[-node - 1])
        is_candidate = np.zeros(self._size, bool)
        is_candidate[np.concatenate(visited_leaves)] = True
        return np.flatnonzero(is_candidate)


def _find_split_hyperplane(
    vectors: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, float, np.ndarray] | None:
    """Return a unit normal, a near-median offset and a mask of vectors above the plane, or None if the split fails."""
    first, second = vectors[rng.integers(len(vectors), size=2)]
    if (first == second).all():
        other_indices = np.flatnonzero((vectors != first).any(axis=1))
        if not len(other_indices):
            return None
        second = vectors[rng.choice(other_indices)]
    normal = (second - first) / np.abs(second - first).max()
    normal /= np.linalg.norm(normal)
    projections = np.einsum("ij,j->i", vectors, normal)
    unique_values = np.unique(projections)
    offset = (
        unique_values[(len(unique_values) - 2) // 2]
        + unique_values[len(unique_values) // 2]
    ) / 2
    is_above = projections > offset
    return (normal, offset, is_above) if 0 < is_above.sum() < len(vectors) else None
