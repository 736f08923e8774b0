"""Cumulative-link ordinal regression (McCullagh, 1980): P(level > k) = sigmoid(x . weights - thresholds[k])."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    shape: tuple[int, int]
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> "SparseRows":
        """Return the transpose of the matrix."""
        return SparseRows(self.shape[::-1], self.columns, self.rows, self.values)


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(level > k) for each score and each threshold index k."""
    return 0.5 + 0.5 * np.tanh(np.subtract.outer(scores, thresholds) / 2)


def fit(
    features: SparseRows, levels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit shared weights and increasing thresholds by maximum likelihood, with an L2 penalty on the weights.

    ``levels`` must cover consecutive integers starting at 0, with at least two distinct values.
    """
    n_weights = features.shape[1]
    sample_indices = np.arange(len(levels))

    def unpack_parameters(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Thresholds after the first are parameterised as log increments to keep them in increasing order.
        increments = np.append(
            parameters[n_weights], np.exp(parameters[n_weights + 1 :])
        )
        return parameters[:n_weights], np.cumsum(increments)

    def compute_loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_parameters(parameters)
        exceedance_probs = exceedance_probabilities(
            features.times(weights), np.concatenate([[-np.inf], thresholds, [np.inf]])
        )
        p_at_least = exceedance_probs[sample_indices, levels]
        p_above = exceedance_probs[sample_indices, levels + 1]
        likelihood = np.maximum(p_at_least - p_above, 1e-15)
        threshold_grad = np.bincount(
            levels, p_at_least * (1 - p_at_least) / likelihood
        )[1:]
        threshold_grad -= np.bincount(levels, p_above * (1 - p_above) / likelihood)[:-1]
        increment_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.diff(thresholds)
        )
        weight_grad = (
            features.transposed().times(p_at_least + p_above - 1) + penalty * weights
        )
        return penalty / 2 * weights @ weights - np.log(likelihood).sum(), np.append(
            weight_grad, increment_grad
        )

    empirical_cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    initial_thresholds = np.log(empirical_cdf / (1 - empirical_cdf))
    return unpack_parameters(
        _minimise_lbfgs(
            compute_loss_and_gradient,
            np.concatenate(
                [
                    np.zeros(n_weights),
                    initial_thresholds[:1],
                    np.log(np.diff(initial_thresholds)),
                ]
            ),
        )
    )


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    parameters: np.ndarray,
    max_steps: int = 300,
) -> np.ndarray:
    """Minimise ``loss_fn`` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = loss_fn(parameters)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    for _ in range(max_steps):
        step = -_lbfgs_direction(gradient, history)
        step /= max(1, np.abs(step).max())
        while (trial := loss_fn(parameters + step))[
            0
        ] > loss + 1e-4 * gradient @ step and np.abs(step).max() > 1e-12:
            step /= 2
        loss_decrease = loss - trial[0]
        grad_delta = trial[1] - gradient
        parameters, (loss, gradient) = parameters + step, trial
        if loss_decrease <= 1e-7 * max(loss, 1):
            break
        if step @ grad_delta > 0:
            history.append((step, grad_delta))
    return parameters


def _lbfgs_direction(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    if history:
        step, grad_delta = history[-1]
        direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas)):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction
