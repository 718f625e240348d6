"""Newton solver for a single logistic regression: additive likelihood sums and the update step derived from them."""

from __future__ import annotations

import numpy as np

# The solver has converged once a step changes no row's log-odds by more than this. Saturated rows are ignored:
# their probability of the wrong class is about to underflow, so they do not contribute to the step.
TOLERANCE = 1e-5
SATURATED_LOG_ODDS = 700

# With linearly separable classes, every step changes some row's log-odds by at least 1. Below this threshold, a step
# that no longer reduces the loss is rounding noise.
MAX_LOG_ODDS_STEP = 0.5

# A scaled Hessian with an eigenvalue below this is numerically singular.
SINGULARITY_THRESHOLD = 1e-13

# Log-odds within this distance of 0 are treated as 0, to allow for rounding error.
EVEN_ODDS_TOLERANCE = 1e-9

# A row takes up to 700 steps to saturate. Needing many times more indicates a fault, so the solver raises an error.
MAX_STEPS = 20_000

_NUM_SCALAR_SUMS = 4


def likelihood_sums_length(num_coefficients: int) -> int:
    return _NUM_SCALAR_SUMS + 3 * num_coefficients + num_coefficients**2


def compute_likelihood_sums(
    features: np.ndarray, rows: np.ndarray, positives: np.ndarray, solver: NewtonSolver
) -> np.ndarray:
    """Compute the statistics ``solver`` needs at its current coefficients. They are additive over disjoint point sets.

    The returned vector holds the loss, the number of correctly classified rows, the numbers of points whose log-odds
    changed by more than ``TOLERANCE`` and ``MAX_LOG_ODDS_STEP`` in the last step, the numbers of rows whose label
    agrees and disagrees with the sign of each design matrix column, the gradient and the Hessian.
    """
    design = np.column_stack([np.ones(len(features)), features])
    negatives = rows - positives
    with np.errstate(all="ignore"):
        log_odds, deltas = design @ solver.coefficients, design @ solver.step
        loss_if_positive = np.logaddexp(0, -log_odds)
        loss_if_negative = np.logaddexp(0, log_odds)
        prob_positive = np.exp(-loss_if_positive)
        prob_negative = np.exp(-loss_if_negative)
        loss = positives @ loss_if_positive + negatives @ loss_if_negative
        num_correct = np.where(
            log_odds > EVEN_ODDS_TOLERANCE, positives, negatives
        ).sum()

        label_sign = np.sign(positives) - np.sign(negatives)
        deltas = np.abs(
            deltas[
                np.minimum(label_sign * log_odds, label_sign * (log_odds - deltas))
                < SATURATED_LOG_ODDS
            ]
        )
        above_zero, below_zero = design > 0, design < 0
        sign_counts = [
            positives @ above_zero + negatives @ below_zero,
            positives @ below_zero + negatives @ above_zero,
        ]

        design = (
            design
            / solver.units
            * (label_sign * log_odds < SATURATED_LOG_ODDS)[:, None]
        )
        gradient = design.T @ (positives * prob_negative - negatives * prob_positive)
        hessian = design.T @ (design * (rows * prob_positive * prob_negative)[:, None])
    scalars = [
        loss,
        num_correct,
        (deltas > TOLERANCE).sum(),
        (deltas > MAX_LOG_ODDS_STEP).sum(),
    ]
    return np.concatenate([scalars, *sign_counts, gradient, hessian.ravel()])


class NewtonSolver:
    """Newton's method with step halving. Call ``update`` with the output of ``compute_likelihood_sums`` until ``done``.

    ``result`` then holds the coefficients (intercept first), the loss and the number of correctly classified rows.
    It is None only if a feature is infinite or one of three checks shows that no unique finite maximum exists: the
    sign of one column separates the classes, the coefficients separate them, or the unsaturated rows are collinear
    at convergence. ``magnitudes`` holds each feature's maximum absolute value.
    """

    def __init__(self, magnitudes: np.ndarray):
        # Scale features so that squaring neither overflows for the largest value nor underflows for a typical one.
        self.units = np.sqrt(np.maximum(np.concatenate([[1.0], magnitudes]), 1))
        self.coefficients = self.step = np.zeros(len(self.units))
        self._loss = np.inf
        self._steps = 0
        self._is_full_step = self._is_singular = False
        self.done = not np.isfinite(self.units).all()
        self.result: tuple[list[float], float, float] | None = None

    def update(self, sums: np.ndarray) -> None:
        size = len(self.coefficients)
        (
            (loss, num_correct, num_changed, num_large_changes),
            sign_counts,
            gradient,
            hessian,
        ) = np.split(sums, _NUM_SCALAR_SUMS + size * np.array([0, 2, 3]))
        self._steps += 1
        if self._steps > MAX_STEPS:
            raise ArithmeticError(
                f"a logistic fit did not converge; it was at {self.coefficients}"
            )
        if not sign_counts.all() or loss < np.log(2):
            # A total loss below log(2) means every row is classified correctly, so the classes are separable.
            self.done = True
        elif self._is_full_step and (
            not num_changed or (not num_large_changes and loss >= self._loss)
        ):
            self.done = True
            self.result = (
                None
                if self._is_singular
                else (self.coefficients.tolist(), float(loss), float(num_correct))
            )
        elif not loss <= self._loss * (1 + 1e-10):
            self.step, self._is_full_step = self.step / 2, False
            self.coefficients = self.coefficients - self.step
        else:
            step, self._is_singular = _solve_newton_step(
                hessian.reshape(size, size), gradient
            )
            self.step, self._is_full_step, self._loss = step / self.units, True, loss
            self.coefficients = self.coefficients + self.step


def _solve_newton_step(
    hessian: np.ndarray, gradient: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return the Newton step, using the pseudoinverse of the scaled Hessian, and whether the Hessian is singular."""
    scale = np.sqrt(np.diag(hessian))
    scale[scale == 0] = 1
    eigenvalues, eigenvectors = np.linalg.eigh(hessian / scale / scale[:, None])
    is_nonzero = eigenvalues > SINGULARITY_THRESHOLD
    eigenbasis_step = (
        (gradient / scale) @ eigenvectors[:, is_nonzero] / eigenvalues[is_nonzero]
    )
    return eigenvectors[:, is_nonzero] @ eigenbasis_step / scale, not is_nonzero.all()
