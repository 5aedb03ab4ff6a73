"""Linear classifiers over hashed features."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from varloom.llm.texts import reduce_segments

# Maps signed margins to their losses and loss derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class SparseRows(NamedTuple):
    """A CSR-like matrix. Each column index in row ``i`` adds ``scales[i]`` to that entry."""

    columns: np.ndarray
    offsets: np.ndarray
    scales: np.ndarray

    @classmethod
    def normalized(cls, columns: np.ndarray, offsets: np.ndarray) -> SparseRows:
        """Build a matrix with each row divided by the square root of its entry count."""
        return cls(columns, offsets, 1 / np.sqrt(np.maximum(np.diff(offsets), 1)))

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return (
            reduce_segments(weights.take(self.columns), self.offsets, dtype=float)
            * self.scales
        )

    def weighted_sum(self, row_weights: np.ndarray, num_features: int) -> np.ndarray:
        """Return the sum of all rows, weighted by ``row_weights``."""
        values = np.repeat(row_weights * self.scales, np.diff(self.offsets))
        return np.bincount(self.columns, values, num_features)


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def squared_hinge(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    slack = np.maximum(1 - margins, 0)
    return slack**2, -2 * slack


def logistic_loss(margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.logaddexp(0, -margins), -sigmoid(-margins)


def fit_linear(
    blocks: Sequence[SparseRows],
    labels: np.ndarray,
    num_features: int,
    loss_fn: Loss,
    l2_penalty: float,
) -> np.ndarray:
    """Fit weights that minimize the total loss plus ``l2_penalty / 2`` times their squared L2 norm.

    ``blocks`` are consecutive row blocks of the feature matrix, and ``labels`` is +1 or -1 per row.
    """
    split_indices = np.cumsum([len(block.scales) for block in blocks])[:-1]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        total_loss = l2_penalty / 2 * (weights @ weights)
        gradient = l2_penalty * weights
        for block, block_labels in zip(blocks, np.split(labels, split_indices)):
            losses, derivatives = loss_fn(block_labels * block.dot(weights))
            total_loss += losses.sum()
            gradient += block.weighted_sum(block_labels * derivatives, num_features)
        return total_loss, gradient

    return minimize(objective, np.zeros(num_features)).astype(np.float32)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 100,
    tolerance: float = 1e-3,
) -> np.ndarray:
    """Minimize a smooth convex function with L-BFGS. ``objective`` returns its value and gradient.

    Stops once an iteration's relative improvement is at most ``tolerance``.
    """
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(max_iter):
        direction = -_lbfgs_direction(gradient, history)
        armijo_slope = 1e-4 * (gradient @ direction)
        for step_size in 0.5 ** np.arange(30):
            new_value, new_gradient = objective(x + step_size * direction)
            if new_value <= value + step_size * armijo_slope:
                break
        converged = history and value - new_value <= tolerance * abs(value)
        delta_x = step_size * direction
        delta_grad = new_gradient - gradient
        x = x + delta_x
        value = new_value
        gradient = new_gradient
        if converged or delta_x @ delta_grad <= 0:
            break
        history.append((delta_x, delta_grad))
    return x


def _lbfgs_direction(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for delta_x, delta_grad in reversed(history):
        alphas.append(delta_x @ direction / (delta_x @ delta_grad))
        direction -= alphas[-1] * delta_grad
    delta_x, delta_grad = history[-1]
    direction *= delta_x @ delta_grad / (delta_grad @ delta_grad)
    for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
        direction += (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
    return direction
