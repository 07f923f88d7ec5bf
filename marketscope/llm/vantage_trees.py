"""Vantage-point trees over 64-bit fingerprints, with overlapping branches so that close pairs always share a leaf.

Each node computes the Hamming distance from its points to a vantage point. By the triangle inequality, these distances
differ by at most ``radius`` for two points within ``radius`` of each other. The outer branch therefore takes distances
of at least ``threshold`` and the inner branch takes those below ``threshold + radius``, which prunes a point from any
branch where it cannot have a match.

Distances between fingerprints concentrate around 32, so with a radius of 4 over all bits nearly 40% of the points
would enter both branches at every level. A forest is far more efficient: each tree uses only a subset of the bits (a
projection), and a close pair must be within a much smaller radius in at least one projection.
"""

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from marketscope.llm.batches import mix64

BITS = 64
_MAX_LEAF_POINTS = 192
_COMPARISONS_PER_BATCH = 1 << 18


class BitProjection(NamedTuple):
    """The bit mask a tree uses, and the masked distance within which pairs are guaranteed to share a leaf."""

    mask: int
    radius: int

    def distances(self, points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        """Return the Hamming distances to the vantage point over the masked bits."""
        return np.bitwise_count((points ^ vantage) & np.uint64(self.mask))

    def branches(
        self, points: np.ndarray, vantage: np.ndarray, threshold: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the points in the inner and outer branches of their node."""
        distances = self.distances(points, vantage)
        return distances < threshold + self.radius, distances >= threshold

    def split(self, points: np.ndarray) -> tuple[np.uint64, np.intp] | None:
        """Return a vantage point and the threshold that minimizes candidate pairs, or None if no split reduces them."""
        vantage = points[mix64(points + np.uint64(len(points))).argmin()]
        counts = np.bincount(
            self.distances(points, vantage), minlength=BITS + self.radius + 1
        )
        fraction_below = (np.cumsum(counts) - counts) / len(points)
        pair_fraction = (
            fraction_below[self.radius :] ** 2 + (1 - fraction_below[: BITS + 1]) ** 2
        )
        return (vantage, pair_fraction.argmin()) if pair_fraction.min() < 1 else None


class Forest(NamedTuple):
    """A forest that splits the bits round-robin into ``fields``, with one tree per combination of ``measured`` fields.

    Every configuration finds the same pairs. ``Forest(1, 1)`` is a single standard vantage-point tree. A projection's
    number of possible values should not be much smaller than the number of fingerprints, so use ``Forest(6, 3)``
    (20 trees of 32 bits) for billions of fingerprints.
    """

    fields: int = 3
    measured: int = 1

    def views(self, max_distance: int) -> list[BitProjection]:
        """Return projections such that any pair within ``max_distance`` shares a leaf in at least one of them."""
        if not (
            1 <= self.measured <= self.fields <= BITS and 0 <= max_distance <= BITS
        ):
            raise ValueError(
                f"a forest needs 1 <= measured <= fields <= {BITS} and a distance of 0 to {BITS}"
            )
        # In the worst case the differing bits are spread evenly. The radius is their count in the least affected fields.
        per_field, remainder = divmod(max_distance, self.fields)
        radius = per_field * self.measured + max(
            0, remainder - (self.fields - self.measured)
        )
        masks = [
            sum(1 << bit for bit in range(field, BITS, self.fields))
            for field in range(self.fields)
        ]
        return [
            BitProjection(sum(selected), radius)
            for selected in combinations(masks, self.measured)
        ]


class ShardTree:
    """The top levels of a tree, built by splitting a sample down to ``max_leaf_points``. Each leaf is a shard."""

    def __init__(
        self, projection: BitProjection, sample: np.ndarray, max_leaf_points: float
    ) -> None:
        nodes, pending = [], {0: sample}
        while pending:
            points = pending.pop(len(nodes))
            split = projection.split(points) if len(points) > max_leaf_points else None
            inner_id = len(nodes) + len(pending) + 1
            nodes.append((*split, inner_id) if split else (0, 0, 0))
            for child_id, in_branch in enumerate(
                projection.branches(points, *split) if split else (), inner_id
            ):
                pending[child_id] = points[in_branch]
        self.view = projection
        self.nodes = np.array(
            nodes, [("vantage", "u8"), ("edge", "i2"), ("inner", "i4")]
        )

    def route(self, points: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield shard IDs and their points, level by level. A point near a boundary is routed to multiple shards."""
        node_ids = np.zeros(len(points), np.int32)
        while len(points):
            is_leaf = self.nodes["inner"][node_ids] == 0
            yield node_ids[is_leaf], points[is_leaf]
            points = points[~is_leaf]
            nodes = self.nodes[node_ids[~is_leaf]]
            in_inner, in_outer = self.view.branches(
                points, nodes["vantage"], nodes["edge"]
            )
            points = np.concatenate([points[in_inner], points[in_outer]])
            node_ids = np.concatenate(
                [nodes["inner"][in_inner], nodes["inner"][in_outer] + 1]
            )


def iter_leaves(points: np.ndarray, projection: BitProjection) -> Iterator[np.ndarray]:
    """Yield the indices of the points in each leaf. The tree is built depth first and is not stored."""
    stack = [np.arange(len(points))]
    while stack:
        indices = stack.pop()
        node_points = points[indices]
        if split := len(indices) > _MAX_LEAF_POINTS and projection.split(node_points):
            stack += [
                indices[in_branch]
                for in_branch in projection.branches(node_points, *split)
            ]
        else:
            yield indices


def _iter_close_pairs(
    points: np.ndarray, projection: BitProjection, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield ``(2, n)`` batches of index pairs that share a leaf and are within ``max_distance`` over all bits."""
    for indices in iter_leaves(points, projection):
        leaf_points = points[indices]
        batch_size = max(1, _COMPARISONS_PER_BATCH // len(indices))
        for start in range(0, len(leaf_points), batch_size):
            is_close = (
                np.bitwise_count(
                    leaf_points[start : start + batch_size, None] ^ leaf_points[start:]
                )
                <= max_distance
            )
            pairs = (
                np.stack(np.divmod(np.flatnonzero(is_close), is_close.shape[1])) + start
            )
            yield indices[pairs[:, pairs[0] < pairs[1]]]


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Union the components of each pair, attaching the larger root to the smaller until every pair shares a root."""
    while (pairs := roots[pairs[:, roots[pairs[0]] != roots[pairs[1]]]]).size:
        np.minimum.at(roots, np.maximum(*pairs), np.minimum(*pairs))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def label_components(
    points: np.ndarray, projection: BitProjection, max_distance: int
) -> np.ndarray:
    """Label each point with the smallest index in its connected component, using this projection's close pairs.

    Pairs are merged incrementally, so memory stays proportional to the number of points even in a dense cluster.
    """
    roots = np.arange(len(points))
    pair_buffer = []
    num_buffered = 0
    for pairs in _iter_close_pairs(points, projection, max_distance):
        pair_buffer.append(pairs)
        num_buffered += pairs.shape[1]
        if num_buffered > len(points):
            roots = _union_pairs(roots, np.concatenate(pair_buffer, axis=1))
            pair_buffer = []
            num_buffered = 0
    return (
        _union_pairs(roots, np.concatenate(pair_buffer, axis=1))
        if num_buffered
        else roots
    )
