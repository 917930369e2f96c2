"""Logistic regression on a bounded in-memory sample."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NEWTON_STEPS = 30
_CONJUGATE_GRADIENT_STEPS = 50
_TOLERANCE = 1e-3


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, dense: np.ndarray) -> SparseMatrix:
        rows, columns = np.nonzero(dense)
        return cls(rows, columns, dense[rows, columns], dense.shape)

    def beside(self, other: SparseMatrix) -> SparseMatrix:
        return SparseMatrix(
            np.concatenate([self.rows, other.rows]),
            np.concatenate([self.columns, other.columns + self.shape[1]]),
            np.concatenate([self.values, other.values]),
            (self.shape[0], self.shape[1] + other.shape[1]),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def column_sums(self, row_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def _newton_step(
    features: SparseMatrix, curvature: np.ndarray, ridge: float, gradient: np.ndarray
) -> np.ndarray:
    """Solve for the Newton step using conjugate gradients, preconditioned with the Hessian's diagonal."""
    diagonal = (
        np.bincount(
            features.columns,
            features.values**2 * curvature[features.rows],
            features.shape[1],
        )
        + ridge
    )
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient / diagonal
    error = initial_error = residual @ direction
    for _ in range(_CONJUGATE_GRADIENT_STEPS):
        if error <= _TOLERANCE * initial_error:
            break
        hessian_product = (
            features.column_sums(curvature * features.times(direction))
            + ridge * direction
        )
        step_size = error / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return step


def fit_logistic(
    features: SparseMatrix,
    labels: np.ndarray,
    ridge: float,
    prior: np.ndarray | None = None,
) -> np.ndarray:
    """Fit weights that minimize the log loss plus the L2 penalty `ridge / 2 * ||weights - prior||^2`."""
    prior = np.zeros(features.shape[1]) if prior is None else prior

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = features.times(weights)
        return np.sum(
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + ridge / 2 * np.sum((weights - prior) ** 2)

    weights, current_loss = prior, compute_loss(prior)
    for _ in range(_NEWTON_STEPS):
        probabilities = sigmoid(features.times(weights))
        gradient = features.column_sums(probabilities - labels) + ridge * (
            weights - prior
        )
        step = _newton_step(
            features, probabilities * (1 - probabilities), ridge, gradient
        )
        if gradient @ step < _TOLERANCE:
            break
        while (new_loss := compute_loss(weights - step)) > current_loss:
            step = step / 2
        weights, current_loss = weights - step, new_loss
    return weights
