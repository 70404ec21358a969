"""A linear-chain conditional random field (CRF) with binary labels.

The score of a label sequence is the sum of the emission scores at positions labeled 1, plus the ``coupling``
for each adjacent pair with equal labels. With two labels, this can represent any transition matrix. Messages
are log odds, and message passing is vectorized across all sequences in a `RaggedArray`.
"""

from collections import deque
from collections.abc import Callable

import numpy as np

from tillbook.llm.arrays import RaggedArray

_LBFGS_HISTORY_SIZE = 20
_MAX_ITERATIONS = 150
_TOLERANCE = 1e-6


def compute_marginals(emissions: RaggedArray, coupling: float) -> np.ndarray:
    """Compute the probability of label 1 at each position using forward-backward. Sequences must be non-empty."""
    forward, backward = _forward_backward(emissions, coupling)
    return _sigmoid(forward + backward - emissions.values)


def negative_log_likelihood(
    params: np.ndarray, features: np.ndarray, labels: RaggedArray
) -> tuple[float, np.ndarray]:
    """Return the loss and its gradient. ``params`` holds one weight per feature, followed by the coupling."""
    emissions = features @ params[:-1]
    coupling = params[-1]
    forward, backward = _forward_backward(
        RaggedArray(emissions, labels.bounds), coupling
    )
    final_idx = labels.bounds[1:] - 1
    nonfinal_idx = np.delete(np.arange(len(emissions)), final_idx)
    left = forward[nonfinal_idx]
    right = backward[nonfinal_idx + 1]

    log_partition = (
        np.logaddexp(left, coupling).sum() + np.logaddexp(forward[final_idx], 0).sum()
    )
    agreements = np.count_nonzero(
        labels.values[nonfinal_idx] == labels.values[nonfinal_idx + 1]
    )
    expected_agreements = _sigmoid(
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    ).sum()
    errors = _sigmoid(forward + backward - emissions) - labels.values
    loss = log_partition - emissions @ labels.values - coupling * agreements
    return loss, np.append(errors @ features, expected_agreements - agreements)


def fit_crf(
    features: np.ndarray, labels: RaggedArray, penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and coupling by maximum conditional likelihood, with L2 term ``penalty * ||params||^2 / 2``."""

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(params, features, labels)
        return loss + penalty * params @ params / 2, gradient + penalty * params

    fitted_params = _minimise(objective, np.zeros(features.shape[1] + 1))
    return fitted_params[:-1], float(fitted_params[-1])


def _forward_backward(
    emissions: RaggedArray, coupling: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward log odds at each position. Both include that position's emission score."""
    forward = emissions.values.astype(float)
    backward = emissions.values.astype(float)
    for log_odds, idx, step in (
        (forward, emissions.bounds[:-1], 1),
        (backward, emissions.bounds[1:] - 1, -1),
    ):
        remaining = emissions.sizes - 1
        while (active := remaining > 0).any():
            prev_log_odds = log_odds[idx[active]]
            idx = idx[active] + step
            remaining = remaining[active] - 1
            log_odds[idx] += np.logaddexp(prev_log_odds + coupling, 0) - np.logaddexp(
                prev_log_odds, coupling
            )
    return forward, backward


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    scale = 1 / max(np.linalg.norm(gradient), 1)
    for _ in range(_MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_diff, grad_diff in reversed(history):
            alphas.append(param_diff @ step / (param_diff @ grad_diff))
            step = step - alphas[-1] * grad_diff
        step = step * scale
        for param_diff, grad_diff in history:
            step = (
                step
                + (alphas.pop() - grad_diff @ step / (param_diff @ grad_diff))
                * param_diff
            )

        new_loss, new_gradient = objective(params + step)
        while new_loss > loss + 1e-4 * gradient @ step:
            step = step / 2
            new_loss, new_gradient = objective(params + step)
        if loss - new_loss <= _TOLERANCE * loss:
            break
        grad_diff = new_gradient - gradient
        history.append((step, grad_diff))
        params = params + step
        loss = new_loss
        gradient = new_gradient
        scale = step @ grad_diff / (grad_diff @ grad_diff)
    return params
