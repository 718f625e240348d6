"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM trained with the Nystrom approximation.

Two strings are similar if they share subsequences, contiguous or not. Each skipped character multiplies a
subsequence's weight by ``DECAY``, so an inserted character weakens a match without breaking it.
The kernel is normalised and uses an explicit hashed feature map. A trained model can therefore collapse its
landmarks into one weight vector, making scoring cost independent of the number of landmarks. Gap length is
unbounded, so the feature count is O(n^4) in the string length: use this on words, not whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, combinations

import numpy as np

from gradtrail.llm.arrays import (
    sizes_to_offsets,
    mix64,
    sizes_to_row_indices,
    hash_pairs,
    slice_by_size,
    concat_ranges,
    reduce_rows,
    find_runs,
)
from gradtrail.llm.linear import SparseRows, minimise

SUBSEQUENCE_LENGTHS = (3, 4)
DECAY = 0.7
FEATURE_BITS = 22

_SKIP_BITS = 32 - FEATURE_BITS
_SKIP_WEIGHTS = DECAY ** np.arange(2**_SKIP_BITS, dtype=np.float32)
_CELLS_PER_CHUNK = 2**18


@dataclass(frozen=True)
class PackedStrings:
    """Strings stored as slices of a shared code point array."""

    codes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, indices: np.ndarray) -> PackedStrings:
        return PackedStrings(self.codes, self.starts[indices], self.lengths[indices])

    def followed_by(self, other: PackedStrings) -> PackedStrings:
        starts = np.concatenate([self.starts, other.starts + len(self.codes)])
        return PackedStrings(
            np.concatenate([self.codes, other.codes]),
            starts,
            np.concatenate([self.lengths, other.lengths]),
        )

    def hashes(self) -> np.ndarray:
        positions = concat_ranges(0, self.lengths)
        chars = self.codes[positions + np.repeat(self.starts, self.lengths)]
        return reduce_rows(np.add, mix64(positions << 32 | chars), self.lengths)

    def substrings(self) -> PackedStrings:
        suffix_lengths = np.repeat(self.lengths, self.lengths) - concat_ranges(
            0, self.lengths
        )
        return PackedStrings(
            self.codes,
            np.repeat(concat_ranges(self.starts, self.lengths), suffix_lengths),
            concat_ranges(1, suffix_lengths),
        )

    def with_insertion(self, rng: np.random.Generator) -> PackedStrings:
        """Insert one character sampled from ``codes`` into each string, at a random position after the first."""
        positions = sizes_to_offsets(self.lengths)[:-1] + rng.integers(
            1, np.maximum(self.lengths, 2)
        )
        codes = np.insert(
            self.codes[concat_ranges(self.starts, self.lengths)],
            positions,
            rng.choice(self.codes, len(self)),
        )
        return PackedStrings(
            codes, sizes_to_offsets(self.lengths + 1)[:-1], self.lengths + 1
        )

    def features(self) -> Iterator[tuple[np.ndarray, SparseRows]]:
        """Yield the string indices and unit feature vectors for each batch of equal-length strings."""
        for batch_indices, _, columns, skips in self._subsequences():
            yield batch_indices, _build_unit_vectors(columns, skips)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return each unit feature vector's dot product with ``weights``, without materialising the vectors."""
        products = np.empty(len(self), np.float32)
        for batch_indices, chars, columns, skips in self._subsequences():
            products[batch_indices] = np.einsum(
                "p,ps->s", _SKIP_WEIGHTS[skips], weights.take(columns)
            ) / _compute_norms(chars)
        return products

    def _subsequences(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield string indices, characters, subsequence hashes and skip counts per batch of equal-length strings.

        The character and hash arrays have one column per string.
        """
        for length in np.unique(self.lengths).tolist():
            # The start and end of a string each count as a boundary character.
            patterns = [
                _index_combinations(length + 2, size) for size in SUBSEQUENCE_LENGTHS
            ]
            skips = np.concatenate(
                [
                    combos[:, -1] - combos[:, 0] + 1 - combos.shape[1]
                    for combos in patterns
                ]
            )
            indices = np.flatnonzero(self.lengths == length)
            batch_size = -(-_CELLS_PER_CHUNK // max(len(skips), 1))
            for batch_indices in np.split(
                indices, range(batch_size, len(indices), batch_size)
            ):
                chars = np.pad(
                    self.codes[np.arange(length)[:, None] + self.starts[batch_indices]],
                    ((1, 1), (0, 0)),
                )
                yield batch_indices, chars, np.concatenate(
                    [_hash_subsequences(chars, combos) for combos in patterns]
                ), skips


def _index_combinations(length: int, size: int) -> np.ndarray:
    """Return all combinations of ``size`` indices from ``range(length)``, one per row."""
    return np.fromiter(
        chain.from_iterable(combinations(range(length), size)), np.intp
    ).reshape(-1, size)


def _hash_subsequences(chars: np.ndarray, combos: np.ndarray) -> np.ndarray:
    size = combos.shape[1]
    columns = np.zeros((len(combos), chars.shape[1]), np.uint32)
    for position in range(size):
        char_hashes = (
            hash_pairs(chars, 8 * size + position) >> 64 - FEATURE_BITS
        ).astype(np.uint32)
        columns ^= char_hashes.take(combos[:, position], axis=0)
    return columns


def _compute_norms(chars: np.ndarray) -> np.ndarray:
    """Compute the norm sqrt(kernel(s, s)) of each string by dynamic programming.

    ``dp[s, i, j]`` is the total weight of the matching subsequence pairs in string s that end at positions i and j.
    """
    gaps = np.subtract.outer(np.arange(len(chars)), np.arange(len(chars))) - 1
    gap_weights = np.tril(_SKIP_WEIGHTS[gaps], -1)
    dp = is_equal = (chars.T[:, :, None] == chars.T[:, None, :]).astype(
        np.float32, order="C"
    )
    squared_norms = np.zeros(chars.shape[1], np.float32)
    for size in range(2, max(SUBSEQUENCE_LENGTHS) + 1):
        dp = is_equal * (gap_weights @ dp @ gap_weights.T.copy())
        if size in SUBSEQUENCE_LENGTHS:
            squared_norms += dp.sum(axis=(1, 2))
    return np.sqrt(squared_norms)


def _build_unit_vectors(columns: np.ndarray, skips: np.ndarray) -> SparseRows:
    # Sort so that occurrences of the same subsequence are adjacent and their weights can be summed.
    packed = np.ascontiguousarray(columns.T << _SKIP_BITS | skips.astype(np.uint32))
    packed.sort(axis=1)
    columns = packed >> _SKIP_BITS
    values = _SKIP_WEIGHTS[packed & (2**_SKIP_BITS - 1)]
    rows, positions = np.nonzero(columns[:, 1:] == columns[:, :-1])
    run_starts, run_sizes = find_runs(rows, positions - np.arange(len(positions)))
    np.add.at(
        values,
        (rows, np.repeat(positions[run_starts], run_sizes)),
        values[rows, positions + 1],
    )
    values[rows, positions + 1] = 0
    values /= np.sqrt(np.einsum("ij,ij->i", values, values))[:, None]
    return SparseRows(
        columns.ravel(), values.ravel(), np.full(len(packed), packed.shape[1])
    )


def compute_kernel_matrix(
    strings: PackedStrings, landmarks: PackedStrings
) -> np.ndarray:
    """Compute the kernel between every string and every landmark, using an inverted index of landmark features."""
    batches = list(landmarks.features())
    vectors = SparseRows.stack([chunk for _, chunk in batches])
    column_order = np.argsort(vectors.columns, kind="stable")
    landmark_indices = np.repeat(
        np.concatenate([indices for indices, _ in batches]), vectors.sizes
    )[column_order]
    values, (run_starts, run_sizes) = vectors.values[column_order], find_runs(
        vectors.columns[column_order]
    )
    column_to_run = np.full(2**FEATURE_BITS, -1, np.int32)
    column_to_run[vectors.columns[column_order[run_starts]]] = np.arange(
        len(run_starts)
    )

    kernel_matrix = np.zeros((len(strings), len(landmarks)))
    for batch_indices, features in strings.features():
        matches = np.flatnonzero(column_to_run[features.columns] >= 0)
        rows = batch_indices[sizes_to_row_indices(features.sizes)[matches]]
        runs = column_to_run[features.columns[matches]]
        for chunk in slice_by_size(run_sizes[runs], 2**20):
            counts = run_sizes[runs[chunk]]
            postings = concat_ranges(run_starts[runs[chunk]], counts)
            flat_indices = (
                np.repeat(rows[chunk] * len(landmarks), counts)
                + landmark_indices[postings]
            )
            np.add.at(
                kernel_matrix.ravel(),
                flat_indices,
                (
                    np.repeat(features.values[matches[chunk]], counts)
                    * values[postings]
                ).astype(float),
            )
    return kernel_matrix


@dataclass(frozen=True)
class KernelMachine:
    """Kernel SVM that scores sum(beta_l * kernel(x, landmark_l)) + bias, with landmarks collapsed into ``weights``."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        strings: PackedStrings,
        labels: np.ndarray,
        sample_weights: np.ndarray,
        landmarks: PackedStrings,
    ) -> KernelMachine:
        """Minimise the squared hinge loss, weighted by ``sample_weights``, over the span of the ``landmarks``."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            compute_kernel_matrix(landmarks, landmarks)
        )
        # After whitening, dot products between rows of ``embeddings`` give the Nystrom approximation of the kernel.
        whitening = eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
            eigenvalues[eigenvalues > 1e-4]
        )
        embeddings = compute_kernel_matrix(strings, landmarks) @ whitening

        def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
            coef = parameters[:-1]
            slack = np.maximum(1 - labels * (embeddings @ coef + parameters[-1]), 0)
            score_grad = -2 * sample_weights * slack * labels
            return coef @ coef / 2 + sample_weights @ slack**2, np.append(
                coef + score_grad @ embeddings, score_grad.sum()
            )

        parameters = minimise(objective, np.zeros(whitening.shape[1] + 1))
        betas = whitening @ parameters[:-1]
        weights = np.zeros(2**FEATURE_BITS, np.float32)
        for batch_indices, vectors in landmarks.features():
            np.add.at(
                weights,
                vectors.columns,
                np.repeat(betas[batch_indices], vectors.sizes).astype(np.float32)
                * vectors.values,
            )
        return cls(weights, float(parameters[-1]))

    def margins(self, strings: PackedStrings) -> np.ndarray:
        return strings.dot(self.weights) + self.bias
