"""Exact cosine similarity reranking within one task. Each query is compared with the vectors in its tile."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from gradtrail.llm.arrays import slice_by_size, concat_ranges, find_runs

_ELEMENTS_PER_CHUNK = 2**20

# Matrix multiplication may round identical rows differently, but by far less than this tolerance.
_ROUNDING_TOLERANCE = 1e-10


class Vectors(NamedTuple):
    """A batch of double-precision vectors. A query is compared with the vectors that share its id in ``tiles``."""

    ids: np.ndarray
    tiles: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimension: int) -> Vectors:
        """Build from the ``vec_id``, ``embedding`` and ``tile`` columns. Without ``tile``, all rows share one tile."""
        ids = table["vec_id"].to_numpy()
        tiles = (
            table["tile"].to_numpy()
            if "tile" in table.column_names
            else np.zeros_like(ids)
        )
        values = (
            table["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(float)
            .reshape(len(ids), dimension)
        )
        # Scaling by a power of two keeps the squares from overflowing and leaves the cosines bit-for-bit identical.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        return cls(ids, tiles, values, np.linalg.norm(values, axis=1))

    @property
    def units(self) -> np.ndarray:
        return self.values / self.norms[:, None]

    def take(self, indices: np.ndarray | slice) -> Vectors:
        return Vectors(*(column[indices] for column in self))


def top_k_per_tile(queries: Vectors, vectors: Vectors, k: int) -> pa.Table:
    """Return the ``k`` most similar vectors in each query's tile as ``query_id``, ``vec_id`` and cosine ``score``.

    Vectors with the query's own id are excluded, and ties go to the smaller id.
    """
    queries = queries.take(np.argsort(queries.tiles))
    vectors = _prune_duplicate_vectors(vectors, k)
    results = [(queries.ids[:0], vectors.ids[:0], vectors.norms[:0])]
    for query_idx, vector_idx in _iter_candidate_pairs(queries, vectors, k):
        not_self = queries.ids[query_idx] != vectors.ids[vector_idx]
        query_idx = query_idx[not_self]
        vector_idx = vector_idx[not_self]
        # Unlike matrix multiplication, this rounds identical rows the same way at any position, so they tie exactly.
        scores = (queries.values[query_idx] * vectors.values[vector_idx]).sum(axis=1)
        scores /= queries.norms[query_idx] * vectors.norms[vector_idx]
        order = np.lexsort((vectors.ids[vector_idx], -scores, query_idx))
        top_k = order[concat_ranges(0, find_runs(query_idx[order])[1]) < k]
        results.append(
            (
                queries.ids[query_idx[top_k]],
                vectors.ids[vector_idx[top_k]],
                scores[top_k],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results, strict=True))),
        names=["query_id", "vec_id", "score"],
    )


def _prune_duplicate_vectors(vectors: Vectors, k: int) -> Vectors:
    """Sort by tile and keep the ``k + 1`` smallest ids of each group of duplicate vectors in a tile.

    Duplicates tie, so no others can reach the top ``k``. The extra one allows for excluding the query's own id.
    """
    as_bytes = vectors.values.view(
        f"V{vectors.values.itemsize * vectors.values.shape[1]}"
    ).ravel()
    group_ids = np.unique(as_bytes, return_inverse=True)[1]
    order = np.lexsort((vectors.ids, group_ids, vectors.tiles))
    return vectors.take(
        order[
            concat_ranges(0, find_runs(vectors.tiles[order], group_ids[order])[1]) <= k
        ]
    )


def _iter_candidate_pairs(
    queries: Vectors, vectors: Vectors, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded chunks of (query, vector) index pairs that include the top ``k``. Inputs must be sorted by tile."""
    tile_starts = np.searchsorted(vectors.tiles, queries.tiles)
    tile_sizes = np.searchsorted(vectors.tiles, queries.tiles, "right") - tile_starts
    pairs_per_chunk = _ELEMENTS_PER_CHUNK // vectors.values.shape[1]

    is_sparse = tile_sizes <= 2 * k
    sparse_idx = np.flatnonzero(is_sparse)
    for chunk in slice_by_size(tile_sizes[sparse_idx], pairs_per_chunk):
        batch_idx = sparse_idx[chunk]
        yield np.repeat(batch_idx, tile_sizes[batch_idx]), concat_ranges(
            tile_starts[batch_idx], tile_sizes[batch_idx]
        )

    dense_idx = np.flatnonzero(~is_sparse)
    unit_queries = queries.units
    unit_vectors = vectors.units
    for chunk in slice_by_size(tile_sizes[dense_idx], _ELEMENTS_PER_CHUNK):
        candidates = []
        for batch_idx in np.split(
            dense_idx[chunk], find_runs(tile_starts[dense_idx[chunk]])[0][1:]
        ):
            tile_start = tile_starts[batch_idx[0]]
            scores = (
                unit_queries[batch_idx]
                @ unit_vectors[tile_start : tile_start + tile_sizes[batch_idx[0]]].T
            )
            rows, columns = np.nonzero(
                scores
                >= np.partition(scores, -k - 1)[:, [-k - 1]] - _ROUNDING_TOLERANCE
            )
            candidates.append((batch_idx[rows], tile_start + columns))
        query_idx, vector_idx = map(np.concatenate, zip(*candidates, strict=True))
        starts, counts = find_runs(query_idx)
        for subchunk in slice_by_size(counts, pairs_per_chunk):
            pair_idx = concat_ranges(starts[subchunk], counts[subchunk])
            yield query_idx[pair_idx], vector_idx[pair_idx]
