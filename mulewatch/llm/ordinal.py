"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse feature matrix.

A single weight vector scores each row, and ordered thresholds split the score range into grades. The probability of
exceeding threshold k is sigmoid(score - threshold k).
"""

from __future__ import annotations

import logging
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

log = logging.getLogger(__name__)

MAX_ITERATIONS = 10_000

_LBFGS_HISTORY_SIZE = 10
_L1_SMOOTHING = 0.02


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def taken(self, rows: np.ndarray) -> SparseMatrix:
        """Return the submatrix for the given row indices, which must be distinct."""
        row_map = np.full(self.shape[0], -1)
        row_map[rows] = np.arange(len(rows))
        mask = row_map[self.rows] >= 0
        return SparseMatrix(
            row_map[self.rows[mask]],
            self.columns[mask],
            self.values[mask],
            (len(rows), self.shape[1]),
        )

    def transposed(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


class OrdinalModel(NamedTuple):
    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, features: SparseMatrix) -> np.ndarray:
        """Return predicted probabilities, with one row per sample and one column per grade."""
        cumulative_probs = _sigmoid(
            self.thresholds - features.times(self.weights)[:, None]
        )
        return np.diff(cumulative_probs, axis=1, prepend=0.0, append=1.0)


def _params_to_thresholds(params: np.ndarray) -> np.ndarray:
    """Build thresholds from the first threshold and the log gaps, a parameterisation that keeps them ordered."""
    return np.cumsum(np.append(params[:1], np.exp(params[1:])))


def penalised_loss(
    params: np.ndarray,
    features: SparseMatrix,
    grade_indices: np.ndarray,
    lasso: float,
    ridge: float,
) -> tuple[float, np.ndarray]:
    """Return the penalised negative log-likelihood and its gradient (weights first, then threshold parameters)."""
    weights, threshold_params = np.split(params, [features.shape[1]])
    edges = np.concatenate(
        [[-np.inf], _params_to_thresholds(threshold_params), [np.inf]]
    )
    scores = features.times(weights)
    low = edges[grade_indices]
    high = edges[grade_indices + 1]
    smoothed_abs = np.hypot(weights, _L1_SMOOTHING)
    nll = (
        np.logaddexp(0, scores - high)
        + np.logaddexp(0, low - scores)
        - np.log(-np.expm1(low - high))
    )
    loss = nll.sum() + lasso * smoothed_abs.sum() + ridge / 2 * weights @ weights

    p_above = _sigmoid(scores - high)
    p_below = _sigmoid(low - scores)
    gap_term = 1 / np.expm1(high - low)
    weight_grad = (
        features.transposed().times(p_above - p_below)
        + lasso * weights / smoothed_abs
        + ridge * weights
    )
    edge_grad = np.bincount(
        grade_indices, p_below + gap_term, len(edges)
    ) - np.bincount(grade_indices + 1, p_above + gap_term, len(edges))
    threshold_grad = np.cumsum(edge_grad[-2:0:-1])[::-1] * np.append(
        1.0, np.exp(threshold_params[1:])
    )
    return float(loss), np.append(weight_grad, threshold_grad)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise ``objective`` from the initial ``params``, using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    scale = 1 / max(np.linalg.norm(gradient), 1.0)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for past_step, grad_diff in reversed(history):
            alphas.append(past_step @ step / (past_step @ grad_diff))
            step = step - alphas[-1] * grad_diff
        step = step * scale
        for past_step, grad_diff in history:
            step = (
                step
                + (alphas.pop() - grad_diff @ step / (past_step @ grad_diff))
                * past_step
            )
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step = step / 2
        improvement = loss - trial[0]
        grad_diff = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        if improvement <= 1e-9 * loss:
            return params
        if step @ grad_diff > 0:
            history.append((step, grad_diff))
            scale = step @ grad_diff / (grad_diff @ grad_diff)
    log.warning(
        "the ordinal regression has not converged after %d steps; its loss is %g",
        MAX_ITERATIONS,
        loss,
    )
    return params


def fit_ordinal(
    features: SparseMatrix, grades: np.ndarray, lasso: float = 0.1, ridge: float = 0.01
) -> OrdinalModel:
    """Fit a model to the observed grades. It always predicts the same grade if only one occurs, or 0 given no rows."""
    unique_grades, grade_indices, grade_counts = np.unique(
        grades, return_inverse=True, return_counts=True
    )
    num_features = features.shape[1]
    if len(unique_grades) < 2:
        return OrdinalModel(
            unique_grades if len(unique_grades) else np.zeros(1, int),
            np.zeros(0),
            np.zeros(num_features),
        )
    cumulative_counts = np.cumsum(grade_counts)[:-1]
    log_odds = np.log(cumulative_counts / (len(grades) - cumulative_counts))
    initial_params = np.concatenate(
        [np.zeros(num_features), log_odds[:1], np.log(np.diff(log_odds))]
    )
    # A trial step may overflow, in which case the line search backtracks.
    with np.errstate(all="ignore"):
        best_params = _minimise_lbfgs(
            lambda params: penalised_loss(
                params, features, grade_indices, lasso, ridge
            ),
            initial_params,
        )
    return OrdinalModel(
        unique_grades,
        _params_to_thresholds(best_params[num_features:]),
        best_params[:num_features],
    )
