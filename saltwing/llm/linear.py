"""In-memory logistic regression on a sparse matrix."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_ITERATIONS = 200
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


class SparseMatrix(NamedTuple):
    """A sparse matrix with `height` rows, stored in coordinate (COO) format."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def entries(self, selection: np.ndarray) -> SparseMatrix:
        return SparseMatrix(
            self.height,
            self.rows[selection],
            self.columns[selection],
            self.values[selection],
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    sparse: SparseMatrix,
    num_sparse_features: int,
    dense: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit logistic regression with an L2 penalty and return the sparse weights, dense weights and intercept.

    Rows with a NaN label are ignored.
    """
    has_label = ~np.isnan(labels)
    targets = np.nan_to_num(labels)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        logits = (
            sparse.times(weights) + dense @ weights[num_sparse_features:] + params[-1]
        )
        residuals = has_label * (sigmoid(logits) - targets)
        weight_gradient = np.append(
            np.bincount(
                sparse.columns,
                sparse.values * residuals[sparse.rows],
                num_sparse_features,
            ),
            residuals @ dense,
        )
        loss = (
            has_label @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty / 2 * weights @ weights
        )
        return loss, np.append(weight_gradient + l2_penalty * weights, residuals.sum())

    solution = _minimise_lbfgs(
        loss_and_gradient, np.zeros(num_sparse_features + dense.shape[1] + 1)
    )
    return (
        solution[:num_sparse_features],
        solution[num_sparse_features:-1],
        float(solution[-1]),
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a convex objective using L-BFGS (Nocedal, 1980) with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step and step @ step > 1e-20:
            step /= 2
        gradient_delta = trial[1] - gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta))
        params, improvement, (loss, gradient) = params + step, loss - trial[0], trial
        if improvement <= _TOLERANCE * max(loss, 1):
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, gradient_delta in reversed(history):
        alphas.append(step @ direction / (step @ gradient_delta))
        direction -= alphas[-1] * gradient_delta
    step, gradient_delta = history[-1]
    direction *= step @ gradient_delta / (gradient_delta @ gradient_delta)
    for (step, gradient_delta), alpha in zip(history, reversed(alphas)):
        direction += step * (
            alpha - gradient_delta @ direction / (step @ gradient_delta)
        )
    return direction
