"""Cumulative-link (proportional odds) regression on sparse features.

All grades share one score: P(grade > k) = sigmoid(score - thresholds[k]), with increasing
thresholds.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_LBFGS_HISTORY_SIZE = 8
_TOLERANCE = 1e-6


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` in ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``. Rows must be non-empty."""
        products = weights.astype(np.float32, copy=False)[self.columns] * self.values
        return np.add.reduceat(products, self.offsets[:-1], dtype=np.float64)

    def only(self, column_mask: np.ndarray) -> SparseRows:
        """Return a copy with only the entries in columns selected by ``column_mask``."""
        indices = np.flatnonzero(column_mask[self.columns])
        offsets = np.searchsorted(indices, self.offsets)
        return SparseRows(self.columns[indices], self.values[indices], offsets)

    def extended(
        self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray
    ) -> SparseRows:
        """Return a copy with the given entries added. Entries must be sorted by ``rows``."""
        row_ends = self.offsets[rows + 1]
        return SparseRows(
            np.insert(self.columns, row_ends, columns),
            np.insert(self.values, row_ends, values),
            self.offsets + np.searchsorted(rows, np.arange(len(self.offsets))),
        )

    def weighted_columns(self, row_weights: np.ndarray, num_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by ``row_weights``."""
        entry_weights = np.repeat(row_weights.astype(np.float32), np.diff(self.offsets))
        return np.bincount(self.columns, entry_weights * self.values, num_columns)


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: SparseRows, labels: np.ndarray, prior_stds: np.ndarray, iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximum a posteriori (MAP) estimates of the weights and thresholds.

    ``prior_stds`` holds the standard deviations of the weights' normal priors. ``labels`` must
    encode at least two grades as consecutive integers from 0. Thresholds are parameterized as the
    first threshold and the log of each gap, which keeps them ordered.
    """
    num_features = len(prior_stds)
    num_thresholds = int(labels.max())

    def unpack_params(params):
        increments = np.concatenate(
            [
                params[num_features : num_features + 1],
                np.exp(params[num_features + 1 :]),
            ]
        )
        return params[:num_features] * prior_stds, np.cumsum(increments)

    def loss_and_gradient(params):
        weights, thresholds = unpack_params(params)
        scores = features.times(weights)
        edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
        lower = edges[labels] - scores
        upper = edges[labels + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into three terms to avoid catastrophic cancellation.
        gap = -np.expm1(lower - upper)
        loss = np.sum(np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(gap))
        grad_lower = sigmoid(lower) + 1 / gap - 1
        grad_upper = -sigmoid(-upper) - 1 / gap + 1
        grad_edges = np.bincount(labels, grad_lower, num_thresholds + 2) + np.bincount(
            labels + 1, grad_upper
        )
        grad_increments = np.cumsum(grad_edges[num_thresholds:0:-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        grad_weights = (
            features.weighted_columns(-grad_lower - grad_upper, num_features)
            * prior_stds
            + params[:num_features]
        )
        return loss + params[:num_features] @ params[:num_features] / 2, np.concatenate(
            [grad_weights, grad_increments]
        )

    return unpack_params(
        _minimize_lbfgs(
            loss_and_gradient, np.zeros(num_features + num_thresholds), iterations
        )
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimize ``objective`` using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(iterations):
        step = -_quasi_newton_step(gradient, history)
        while True:
            if -(gradient @ step) <= _TOLERANCE * loss:
                return params
            with np.errstate(all="ignore"):
                new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _quasi_newton_step(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
