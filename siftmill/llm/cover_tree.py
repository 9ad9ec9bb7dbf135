"""A cover tree (Beygelzimer, Kakade and Langford, 2006) for maximum inner product search within a score range.

Each vector is augmented with one component so that its norm equals the maximum norm (Bachrach et al., 2014). Queries
are padded with a zero, so inner products are unchanged while all vectors lie on one sphere. A node's covering radius
then corresponds to an angle, which gives upper and lower bounds on the inner products of all its descendants.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from siftmill.llm.ragged import sizes_to_bounds, run_bounds

# Ratio between the covering radii of consecutive levels.
BASE = 1.3
# Angular tolerance larger than any rounding error. Bounds are widened by it so that pruning never drops a result.
_TOLERANCE = 1e-6
_LEAF_BATCH_SIZE = 256
_SENTINEL_SCORE = -np.iinfo(np.int64).max


def project_to_unit_sphere(vectors: np.ndarray) -> tuple[np.ndarray, float]:
    """Return the augmented vectors normalized to unit length, and their common norm before normalization."""
    sq_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
    max_sq_norm = max(sq_norms.max(), 1.0)
    return np.column_stack([vectors, np.sqrt(max_sq_norm - sq_norms)]) / math.sqrt(
        max_sq_norm
    ), math.sqrt(max_sq_norm)


def _build_ball_cover(
    points: np.ndarray, cosines: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Partition ``points`` into balls whose centres are more than ``radius`` apart. Each ball lists its centre first.

    ``cosines`` holds each point's cosine similarity to the first point, which is always a centre.
    """
    assignments = np.zeros(len(points), np.intp)
    max_cosines = cosines.copy()
    while max_cosines[centre := max_cosines.argmin()] < 1 - radius**2 / 2:
        cosines = points @ points[centre]
        assignments[cosines > max_cosines] = centre
        np.maximum(max_cosines, cosines, out=max_cosines)
    order = np.lexsort((assignments != np.arange(len(points)), assignments))
    return np.split(order, run_bounds(assignments[order])[1:-1])


class SearchResult(NamedTuple):
    """Search hits in descending score order per query, and the number of inner products computed at leaves."""

    queries: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    n_verified: int


class CoverTree(NamedTuple):
    """A cover tree stored in breadth-first order, with each node's centre row, radius, and child and leaf ranges.

    Every row is a leaf of exactly one node.
    """

    centres: np.ndarray
    radii: np.ndarray
    child_bounds: np.ndarray
    leaf_bounds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, leaf_rows: int) -> CoverTree:
        """Build a tree over one or more vectors. Balls of at most ``leaf_rows`` rows become leaves instead of nodes."""
        points, _ = project_to_unit_sphere(vectors)
        nodes, radii, n_children, leaves = [np.arange(len(points))], [], [], []
        for rows in nodes:
            node_points = points[rows]
            cosines = node_points @ node_points[0]
            radii.append(radius := math.sqrt(max(2 - 2 * cosines.min(), 0)))
            balls = [rows]
            if radius > _TOLERANCE:
                level = math.ceil(math.log(radius, BASE) - 0.01)
                balls = [
                    rows[ball]
                    for ball in _build_ball_cover(
                        node_points, cosines, BASE ** (level - 1)
                    )
                ]
            child_mask = [leaf_rows < len(ball) < len(rows) for ball in balls]
            nodes += [ball for ball, is_child in zip(balls, child_mask) if is_child]
            leaves.append(
                np.concatenate(
                    [
                        rows[:0],
                        *(
                            ball
                            for ball, is_child in zip(balls, child_mask)
                            if not is_child
                        ),
                    ]
                )
            )
            n_children.append(sum(child_mask))
        centres = np.array([rows[0] for rows in nodes])
        leaf_bounds = sizes_to_bounds(np.array(list(map(len, leaves))))
        return cls(
            centres,
            np.array(radii),
            1 + sizes_to_bounds(np.array(n_children)),
            leaf_bounds,
            np.concatenate(leaves),
        )

    def search(
        self,
        vectors: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        max_scores: np.ndarray,
        k: int,
        pair_filter: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ) -> SearchResult:
        """Return the exact top ``k`` rows by inner product in ``[min_scores, max_scores]`` for each integer query.

        Ties are broken by lowest row index, and only (query, row) pairs that pass ``pair_filter`` are eligible. All
        queries share one best-first traversal. Each query prunes nodes that fall outside its score range or below
        its current ``k``-th best score.
        """
        points, max_norm = project_to_unit_sphere(vectors)
        norms = np.linalg.norm(queries, axis=1)
        directions = queries / np.maximum(norms, 1)[:, None]
        max_products = norms * max_norm
        # float64 multiplication is fastest, and is exact as long as every sum fits in the 53-bit significand.
        dtype = np.float64 if max_products.max() < 2**52 else np.int64
        scores = np.full((len(queries), k), _SENTINEL_SCORE)
        rows = np.full((len(queries), k), -1)
        thresholds, n_verified = min_scores.copy(), 0

        frontier = [
            (
                0.0,
                0,
                np.arange(len(queries)),
                max_products + 1 + _TOLERANCE * max_products,
            )
        ]
        while frontier:
            _, node, active, upper = heapq.heappop(frontier)
            if not len(active := active[upper >= thresholds[active]]):
                continue
            leaves = self.leaves[slice(*self.leaf_bounds[node : node + 2])]
            query_batch = queries[active].astype(dtype)
            for start in range(0, len(leaves), _LEAF_BATCH_SIZE):
                leaf_batch = leaves[start : start + _LEAF_BATCH_SIZE]
                products = (query_batch @ vectors[leaf_batch].T.astype(dtype)).astype(
                    np.int64
                )
                i, j = np.nonzero(
                    (products >= thresholds[active, None])
                    & (products <= max_scores[active, None])
                )
                i, j = np.compress(
                    pair_filter(active[i], leaf_batch[j]), [i, j], axis=1
                )
                _merge_top_k(scores, rows, active[i], leaf_batch[j], products[i, j])
                thresholds = np.maximum(min_scores, scores[:, -1])
                n_verified = n_verified + products.size

            children = np.arange(*self.child_bounds[node : node + 2])
            angles = np.arccos(
                np.clip(
                    points[self.centres[children], :-1] @ directions[active].T, -1, 1
                )
            )
            angular_radii = (
                2 * np.arcsin(np.minimum(self.radii[children] / 2, 1)) + _TOLERANCE
            )
            for child, angle, angular_radius in zip(
                children.tolist(), angles, angular_radii
            ):
                upper = max_products[active] * (
                    np.cos(np.maximum(angle - angular_radius, 0)) + _TOLERANCE
                )
                lower = max_products[active] * (
                    np.cos(np.minimum(angle + angular_radius, np.pi)) - _TOLERANCE
                )
                if (
                    in_range := (upper >= thresholds[active])
                    & (lower <= max_scores[active])
                ).any():
                    priority = np.minimum(upper, max_scores[active])[in_range].max()
                    heapq.heappush(
                        frontier, (-priority, child, active[in_range], upper[in_range])
                    )
        return SearchResult(
            np.nonzero(rows >= 0)[0], rows[rows >= 0], scores[rows >= 0], n_verified
        )


def _merge_top_k(
    top_scores: np.ndarray,
    top_rows: np.ndarray,
    query_ids: np.ndarray,
    rows: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new hits into each query's ``top_scores`` and ``top_rows`` in place."""
    unique_ids = np.unique(query_ids)
    k = top_scores.shape[1]
    query_ids = np.concatenate([unique_ids.repeat(k), query_ids])
    rows = np.append(top_rows[unique_ids], rows)
    scores = np.append(top_scores[unique_ids], scores)
    order = np.lexsort((rows, -scores, query_ids))
    top_indices = order[
        np.searchsorted(query_ids[order], unique_ids)[:, None] + np.arange(k)
    ]
    top_scores[unique_ids], top_rows[unique_ids] = (
        scores[top_indices],
        rows[top_indices],
    )
