"""Approximate cosine nearest-neighbour search via Gaussian random projection, as in Sun et al. (2014).

The squared distance between two projected vectors is their true squared distance times a chi-square
variable. A vector that is distant in the low-dimensional projection is therefore unlikely to improve on
the neighbours found so far, and a chi-square test gives the early-termination threshold.
"""

import math
from bisect import bisect_left

import numpy as np

from shoptrail.llm.batches import concat_ranges, run_offsets

DEFAULT_LEAF_SIZE = 256

_VERIFY_BATCH_VALUES = 1 << 17


def chi_square_quantile(dof: int, probability: float) -> float:
    """Return the chi-square quantile at `probability` for `dof` degrees of freedom, rounded up to a thousandth."""

    def cdf(thousandths: int) -> float:
        shape, half_x = dof / 2, thousandths / 2000
        terms = range(int(2 * half_x) + 100)
        return sum(
            math.exp(
                (shape + k) * math.log(half_x) - half_x - math.lgamma(shape + k + 1)
            )
            for k in terms
        )

    return (
        bisect_left(range(1, 1000 * (4 * dof + 100)), probability, key=cdf) + 1
    ) / 1000


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, first scaling by a power of two to avoid overflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class Projection:
    """Project vectors from `width` to `dimensions`. A true neighbour is within `reach` with probability `confidence`."""

    def __init__(self, width: int, dimensions: int, confidence: float, seed: int):
        self.width = width
        self.matrix = np.random.default_rng(seed).standard_normal((width, dimensions))
        self._quantile = chi_square_quantile(dimensions, confidence)

    def __call__(self, unit_vecs: np.ndarray) -> np.ndarray:
        return np.einsum("ij,jk->ik", unit_vecs, self.matrix)

    def reach(self, cosines: np.ndarray) -> np.ndarray:
        """Return the squared projected distance beyond which a vector is unlikely to have at least the given cosine."""
        return self._quantile * (2 - 2 * cosines + 1e-12)


class KdTree:
    """A k-d tree that splits at the median of the highest-variance axis until leaves fit within `leaf_size`."""

    def __init__(self, points: np.ndarray, leaf_size: float):
        self.lows, self.highs = (
            np.full((1, points.shape[1]), bound) for bound in (-np.inf, np.inf)
        )
        self._levels = []
        cells = [points]
        while len(points) / len(cells) > max(leaf_size, 4):
            axes = np.array([cell.var(axis=0).argmax() for cell in cells])
            sorted_cells = [
                cell[np.argsort(cell[:, axis], kind="stable")]
                for cell, axis in zip(cells, axes)
            ]
            cells = [
                child for cell in sorted_cells for child in np.array_split(cell, 2)
            ]
            splits = np.array([left[-1, axis] for left, axis in zip(cells[::2], axes)])
            self.lows, self.highs = np.repeat(self.lows, 2, axis=0), np.repeat(
                self.highs, 2, axis=0
            )
            left_children = 2 * np.arange(len(splits))
            self.highs[left_children, axes] = self.lows[left_children + 1, axes] = (
                splits
            )
            self._levels.append((axes, splits))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        leaves = np.zeros(len(points), np.int64)
        for axes, splits in self._levels:
            leaves = 2 * leaves + (
                points[np.arange(len(points)), axes[leaves]] > splits[leaves]
            )
        return leaves

    def box_distances(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        per_axis = zip(points.T[:, :, None], self.lows.T, self.highs.T)
        return sum(
            (np.clip(values, low, high) - values) ** 2 for values, low, high in per_axis
        )


class ProjectionIndex:
    """An index of unit vectors and their ids, backed by a k-d tree over their projections."""

    def __init__(self, ids: np.ndarray, unit_vecs: np.ndarray, projection: Projection):
        self._ids = ids
        self._units = unit_vecs
        self._projection = projection
        self._points = projection(unit_vecs)
        self._tree = KdTree(self._points, DEFAULT_LEAF_SIZE)
        leaves = self._tree.locate(self._points)
        self._members = [
            np.flatnonzero(leaves == leaf) for leaf in range(len(self._tree.lows))
        ]

    def search(
        self,
        query_ids: np.ndarray,
        unit_vecs: np.ndarray,
        min_cosines: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, vector ids and cosines for each query's top `k` neighbours at or above `min_cosines`.

        Each query visits leaves nearest first and verifies candidates within its search radius, excluding itself.
        Its threshold rises to its `k`-th best cosine, and it stops at the first leaf outside the radius.
        """
        points = self._projection(unit_vecs)
        min_cosines = min_cosines.copy()
        distances = self._tree.box_distances(points)
        top_k = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        for leaves, distance in zip(
            np.argsort(distances, kind="stable").T, np.sort(distances).T
        ):
            sq_radii = self._projection.reach(min_cosines)
            is_active = distance <= sq_radii
            if not is_active.any():
                break
            candidates = [
                self._within_reach(
                    leaf, np.flatnonzero(is_active & (leaves == leaf)), points, sq_radii
                )
                for leaf in np.unique(leaves[is_active])
            ]
            query_idx, vec_idx = map(np.concatenate, zip(*candidates))
            cosines = self._cosines(unit_vecs, query_idx, vec_idx)
            valid = (cosines >= min_cosines[query_idx]) & (
                self._ids[vec_idx] != query_ids[query_idx]
            )
            top_k = _top_k_per_query(
                *map(
                    np.concatenate,
                    zip(
                        top_k,
                        (query_idx[valid], self._ids[vec_idx[valid]], cosines[valid]),
                    ),
                ),
                k
            )
            offsets = run_offsets(top_k[0])
            kth = offsets[1:][np.diff(offsets) == k] - 1
            min_cosines[top_k[0][kth]] = top_k[2][kth]
        return query_ids[top_k[0]], top_k[1], top_k[2]

    def _within_reach(
        self, leaf: int, queries: np.ndarray, points: np.ndarray, sq_radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        query_points = points[queries]
        leaf_points = self._points[self._members[leaf]]
        sq_dists = (
            (query_points**2).sum(axis=1)[:, None]
            + (leaf_points**2).sum(axis=1)
            - 2 * query_points @ leaf_points.T
        )
        query_idx, vec_idx = np.nonzero(sq_dists <= sq_radii[queries, None])
        return queries[query_idx], self._members[leaf][vec_idx]

    def _cosines(
        self, unit_vecs: np.ndarray, query_idx: np.ndarray, vec_idx: np.ndarray
    ) -> np.ndarray:
        """Compute cosines row by row, since a matrix product could round identical vectors differently."""
        cosines = np.empty(len(query_idx))
        batch_size = _VERIFY_BATCH_VALUES // unit_vecs.shape[1] + 1
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(query_idx), batch_size)
        ):
            np.einsum(
                "ij,ij->i",
                unit_vecs.take(query_idx[batch], 0),
                self._units.take(vec_idx[batch], 0),
                out=cosines[batch],
            )
        return cosines.clip(-1, 1)


def _top_k_per_query(
    query_idx: np.ndarray, ids: np.ndarray, cosines: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, -cosines, query_idx))
    offsets = run_offsets(query_idx[order])
    top_k_idx = order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))]
    return query_idx[top_k_idx], ids[top_k_idx], cosines[top_k_idx]
