"""Sparse feature matrices and the L-BFGS optimiser shared by the linear models."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from gradtrail.llm.arrays import distinct, reduce_rows

CURVATURE_PAIRS = 8
RELATIVE_TOLERANCE = 1e-6


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style matrix. ``columns`` and ``values`` store entries row by row, and ``sizes`` counts them per row."""

    columns: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_hashes(
        cls, rows: np.ndarray, hashes: np.ndarray, num_rows: int, bits: int
    ) -> SparseRows:
        """Hash features into ``2**bits`` columns. Values are square roots of the relative frequencies in each row."""
        dtype = np.min_scalar_type(max(num_rows, 1) << bits)
        flat_indices, counts = distinct(
            rows.astype(dtype) << bits | (hashes >> 64 - bits).astype(dtype)
        )
        row_indices = (flat_indices >> bits).astype(np.intp)
        values = np.sqrt(counts / np.bincount(rows, minlength=num_rows)[row_indices])
        return cls(
            (flat_indices & (2**bits - 1)).astype(np.intp),
            values,
            np.bincount(row_indices, minlength=num_rows),
        )

    @classmethod
    def stack(cls, matrices: list[SparseRows]) -> SparseRows:
        empty = cls(np.empty(0, np.intp), np.empty(0, np.float32), np.empty(0, np.intp))
        return cls(
            *(
                np.concatenate([vars(matrix)[name] for matrix in (empty, *matrices)])
                for name in vars(empty)
            )
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return reduce_rows(np.add, weights[self.columns] * self.values, self.sizes)

    def transposed_times(self, vector: np.ndarray, num_columns: int) -> np.ndarray:
        return np.bincount(
            self.columns, np.repeat(vector, self.sizes) * self.values, num_columns
        )


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x0: np.ndarray
) -> np.ndarray:
    """Run L-BFGS from ``x0`` until convergence. ``objective`` must return its value and gradient."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=CURVATURE_PAIRS)
    while True:
        step = -_inverse_hessian_times(gradient, history)
        while not (trial := objective(x + step))[0] <= value + 1e-4 * (gradient @ step):
            step /= 2
            if not np.abs(step).max() > 1e-12:
                return x
        grad_diff = trial[1] - gradient
        improvement = value - trial[0]
        x, (value, gradient) = x + step, trial
        if improvement <= RELATIVE_TOLERANCE * max(abs(value), 1):
            return x
        if step @ grad_diff > 0:
            history.append((step, grad_diff, step @ grad_diff))


def _inverse_hessian_times(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff, curvature in reversed(history):
        alphas.append(step @ direction / curvature)
        direction -= alphas[-1] * grad_diff
    _, grad_diff, curvature = history[-1]
    direction *= curvature / (grad_diff @ grad_diff)
    for (step, grad_diff, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        direction += (alpha - grad_diff @ direction / curvature) * step
    return direction
