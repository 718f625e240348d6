"""A k-d tree over count vectors (Bentley, 1975), with construction and search vectorised level by level."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from gradtrail.llm.arrays import sizes_to_offsets, sizes_to_row_indices, concat_ranges

_QUERIES_PER_CHUNK = 512


@dataclass(frozen=True)
class KdTree:
    """An array-backed k-d tree.

    Node ``i`` has the bounding box ``low[i]`` to ``high[i]`` and ``sizes[i]`` points starting at ``order[firsts[i]]``.
    Its children are ``left[i]`` and ``left[i] + 1``. Node 0 is the root, so a ``left`` of 0 marks a leaf.
    """

    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    firsts: np.ndarray
    sizes: np.ndarray
    order: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: float = 1, cover_space: bool = False
    ) -> KdTree:
        """Build a tree from one or more points, splitting each node at the mean of its most balanced axis.

        A node becomes a leaf when it has at most ``leaf_size`` points or all its points are identical. Bounding boxes
        are tight by default. With ``cover_space``, they extend to the splitting planes instead, so that every
        possible vector falls in exactly one leaf.
        """
        order, firsts, sizes = (
            np.arange(len(points)),
            np.array([0]),
            np.array([len(points)]),
        )
        low, high = np.zeros_like(points[:1]), np.full_like(
            points[:1], np.iinfo(points.dtype).max
        )
        levels, node_count = [], 0
        while len(sizes):
            positions = concat_ranges(firsts, sizes)
            offsets = sizes_to_offsets(sizes)[:-1]
            node_indices = sizes_to_row_indices(sizes)
            level_points = points[order[positions]]
            if not cover_space:
                low, high = np.minimum.reduceat(
                    level_points, offsets
                ), np.maximum.reduceat(level_points, offsets)
            means = (
                np.add.reduceat(level_points, offsets, dtype=np.int64) // sizes[:, None]
            ).astype(points.dtype)
            is_above = level_points > means[node_indices]
            num_above = np.add.reduceat(is_above, offsets, dtype=np.int64)
            axes = np.minimum(num_above, sizes[:, None] - num_above).argmax(axis=1)
            goes_right = is_above[np.arange(len(node_indices)), axes[node_indices]]
            order[positions] = order[
                positions[np.argsort(2 * node_indices + goes_right, kind="stable")]
            ]

            split = np.flatnonzero((sizes > leaf_size) & num_above.any(axis=1))
            left_indices = 2 * np.arange(len(split))
            axes = axes[split]
            node_count = node_count + len(sizes)
            left = np.zeros_like(sizes)
            left[split] = node_count + left_indices
            levels.append((low, high, left, firsts, sizes))

            low, high, firsts, sizes = (
                np.repeat(values[split], 2, axis=0)
                for values in (low, high, firsts, sizes)
            )
            high[left_indices, axes], low[left_indices + 1, axes] = (
                means[split, axes],
                means[split, axes] + 1,
            )
            sizes[left_indices + 1] = num_above[split, axes]
            sizes[left_indices] -= sizes[left_indices + 1]
            firsts[left_indices + 1] += sizes[left_indices]
        return cls(*map(np.concatenate, zip(*levels, strict=True)), order)

    def leaves_within(
        self, queries: np.ndarray, gain: int, loss: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, leaf indices) for the leaves in range of each query.

        A box is in range if the query can reach it with total increases of at most ``gain`` and total decreases of at
        most ``loss``, which implies an L1 distance of at most ``gain + loss``. Out-of-range subtrees are pruned.
        """
        for start in range(0, len(queries), _QUERIES_PER_CHUNK):
            query_ids = np.arange(start, min(start + _QUERIES_PER_CHUNK, len(queries)))
            nodes, matches = np.zeros_like(query_ids), []
            while len(query_ids):
                vectors = queries.take(query_ids, axis=0)
                deltas = (
                    vectors.clip(
                        self.low.take(nodes, axis=0), self.high.take(nodes, axis=0)
                    )
                    - vectors
                )
                distance, net_change = (
                    np.einsum("ij->i", part, dtype=np.int32)
                    for part in (np.abs(deltas), deltas)
                )
                in_range = (distance + net_change <= 2 * gain) & (
                    distance - net_change <= 2 * loss
                )
                query_ids = query_ids[in_range]
                nodes = nodes[in_range]
                is_leaf = self.left[nodes] == 0
                matches.append((query_ids[is_leaf], nodes[is_leaf]))
                query_ids = np.repeat(query_ids[~is_leaf], 2)
                nodes = (self.left[nodes[~is_leaf], None] + [0, 1]).ravel()
            yield tuple(map(np.concatenate, zip(*matches, strict=True)))

    def points_within(
        self, queries: np.ndarray, gain: int, loss: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, point indices) for all points in the leaves in range of each query."""
        for query_ids, leaves in self.leaves_within(queries, gain, loss):
            yield np.repeat(query_ids, self.sizes[leaves]), self.order[
                concat_ranges(self.firsts[leaves], self.sizes[leaves])
            ]
