"""Multi-probe LSH with 2-stable projections (Datar et al., 2004; Lv et al., "Multi-Probe LSH", 2007).

Each table quantises a few random Gaussian projections into equal-width slots, and a bucket combines one slot per
projection. A neighbour outside the query's bucket most likely lies just across the slot boundaries closest to the
query, so perturbed buckets from all tables are probed in ascending order of the squared distances to the boundaries
crossed. For unit vectors, Euclidean distance and cosine similarity give the same ranking.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product

import numpy as np

from gradtrail.llm.arrays import mix64

# Each table stores a copy of the vectors, so use few tables and compensate with more probes.
NUM_TABLES = 4
PROBES_PER_TABLE = 256

# Tuning grid: projections per table, and slot widths as multiples of the neighbour distance.
PROJECTION_COUNTS = (20, 16, 12, 10, 8, 6, 4, 2, 1)
WIDTHS_PER_DISTANCE = (1.5, 2.5, 4.0)

# Approximate cost of sending a query to a bucket, relative to scoring one vector.
PROBE_COST = 300

_VECTORS_PER_CHUNK = 128
_MIN_DISTANCE = 0.01


@dataclass(frozen=True)
class HashTables:
    """LSH hash functions and the total number of buckets probed per query across all tables."""

    projections: np.ndarray
    offsets: np.ndarray
    probes: int = NUM_TABLES * PROBES_PER_TABLE

    @classmethod
    def draw(cls, dimension: int, num_projections: int, width: float) -> HashTables:
        rng = np.random.default_rng(0)
        return cls(
            rng.standard_normal((dimension, NUM_TABLES * num_projections)) / width,
            rng.random((NUM_TABLES, num_projections)),
        )

    @classmethod
    def tuned(
        cls,
        queries: np.ndarray,
        neighbours: np.ndarray,
        recall: float,
        sample: np.ndarray,
        population: int,
    ) -> HashTables:
        """Return the lowest-cost tables and probe count that reach ``recall`` on the query-neighbour pairs.

        The cost covers the probes and the candidates they retrieve, extrapolated from ``sample`` to ``population``
        vectors. Larger datasets therefore get finer buckets.
        """
        distances = np.append(
            np.linalg.norm(queries - neighbours, axis=1), _MIN_DISTANCE
        )
        radius = max(np.quantile(distances, recall), _MIN_DISTANCE)
        unique_queries, query_indices = np.unique(queries, axis=0, return_inverse=True)
        best_tables = cls.draw(queries.shape[1], 1, max(WIDTHS_PER_DISTANCE) * radius)
        best_cost = np.inf
        for num_projections, width_factor in (
            product(PROJECTION_COUNTS, WIDTHS_PER_DISTANCE) if len(queries) else ()
        ):
            tables = cls.draw(queries.shape[1], num_projections, width_factor * radius)
            sequences = tables.probe_sequences(unique_queries)
            is_hit = (
                sequences[query_indices] == tables.keys(neighbours).T[:, :, None]
            ).any(axis=0)
            probes_needed = np.where(
                is_hit.any(axis=1), is_hit.argmax(axis=1) + 1, np.inf
            )
            if (
                num_probes := max(
                    np.quantile(probes_needed, recall, method="higher"), NUM_TABLES
                )
            ) == np.inf:
                continue
            sample_keys = np.sort(tables.keys(sample), axis=None)
            probe_keys = sequences[:, : int(num_probes)]
            avg_candidates = (
                (
                    np.searchsorted(sample_keys, probe_keys, "right")
                    - np.searchsorted(sample_keys, probe_keys)
                )
                .sum(axis=1)
                .mean()
            )
            if (
                cost := PROBE_COST * num_probes
                + avg_candidates * population / len(sample)
            ) < best_cost:
                best_tables = replace(tables, probes=int(num_probes))
                best_cost = cost
        return best_tables

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return np.concatenate(
            [self._place(chunk)[0] for chunk in _split_into_chunks(vectors)]
        )

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe for each query, most likely first."""
        return np.concatenate(
            [self._probe(chunk) for chunk in _split_into_chunks(queries)]
        )

    def _probe(self, queries: np.ndarray) -> np.ndarray:
        base_keys, fractions = self._place(queries)
        boundary_distances = np.concatenate([fractions, 1 - fractions], axis=2)
        boundary_order = np.argsort(boundary_distances, axis=2, kind="stable")
        costs = np.take_along_axis(
            boundary_distances, boundary_order, axis=2
        ) ** 2 @ self._perturbations.T.astype(float)
        keys = (
            base_keys[:, :, None]
            + np.concatenate([-self._strides, self._strides])[boundary_order]
            @ self._perturbations.T
        )
        flat_shape = len(queries), NUM_TABLES * len(self._perturbations)
        probe_order = np.argsort(costs.reshape(flat_shape), axis=1, kind="stable")[
            :, : self.probes
        ]
        return np.take_along_axis(keys.reshape(flat_shape), probe_order, axis=1)

    def _place(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return bucket keys and fractional slot positions. Keys are linear in slots, so perturbations are additive."""
        positions = (vectors @ self.projections).reshape(
            len(vectors), *self.offsets.shape
        ) + self.offsets
        slots = np.floor(positions)
        return (
            slots.astype(np.int64) @ self._strides + np.arange(NUM_TABLES),
            positions - slots,
        )

    @cached_property
    def _strides(self) -> np.ndarray:
        return mix64(np.arange(1, self.offsets.shape[1] + 1)).view(np.int64)

    @cached_property
    def _perturbations(self) -> np.ndarray:
        """Perturbation sets with the lowest expected cost. Column j represents a query's j-th nearest boundary."""
        num_projections = self.offsets.shape[1]
        expected_distances = np.arange(1, num_projections + 1) / (
            2 * num_projections + 2
        )
        expected_costs = (
            np.concatenate([expected_distances, 1 - expected_distances[::-1]]) ** 2
        )
        sets = np.zeros((1, 2 * num_projections), np.int64)
        one_hot = np.eye(2 * num_projections, dtype=np.int64)
        for j in range(num_projections):
            # The j-th nearest and j-th farthest boundaries belong to the same slot, so a set crosses at most one.
            sets = np.concatenate([sets, sets + one_hot[j], sets + one_hot[-1 - j]])
            sets = sets[
                np.argsort(sets @ expected_costs, kind="stable")[:PROBES_PER_TABLE]
            ]
        return sets


def _split_into_chunks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, len(vectors) // _VECTORS_PER_CHUNK + 1)
