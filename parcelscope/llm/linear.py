"""Logistic regression on sparse count features and a few dense features, for a training sample of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from parcelscope.llm.batches import lists, offsets_to_parent_indices, unpack_lists

MAX_ITERATIONS = 200
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """Sparse matrix of small counts in coordinate (COO) format, with one entry per occurrence, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    n_rows: int
    n_columns: int

    @classmethod
    def from_lists(
        cls, list_array: pa.Array | pa.ChunkedArray, n_columns: int
    ) -> SparseRows:
        offsets, columns = unpack_lists(list_array)
        return cls(
            offsets_to_parent_indices(offsets), columns, len(list_array), n_columns
        )

    def to_lists(self) -> pa.Array:
        return lists(
            np.searchsorted(self.rows, np.arange(self.n_rows + 1)),
            self.columns.astype(np.int32),
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.columns], self.n_rows)

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.rows], self.n_columns)


@dataclass(frozen=True)
class LinearModel:
    sparse_weights: np.ndarray
    dense_weights: np.ndarray
    intercept: float

    def margins(self, sparse: SparseRows, dense: Sequence[np.ndarray]) -> np.ndarray:
        return (
            sparse.times(self.sparse_weights)
            + sum(map(np.multiply, self.dense_weights, dense))
            + self.intercept
        )

    def predict(self, sparse: SparseRows, dense: Sequence[np.ndarray]) -> np.ndarray:
        return _sigmoid(self.margins(sparse, dense))


def fit_logistic(
    sparse: SparseRows,
    dense: Sequence[np.ndarray],
    labels: np.ndarray,
    train_mask: np.ndarray,
    scales: np.ndarray,
    penalty: float,
) -> LinearModel:
    """Fit an L2-regularised logistic regression on the rows selected by ``train_mask``.

    Sparse features with a larger scale are penalised less, and those with scale 0 are ignored. If the training
    rows contain only one class, the model always predicts that class.
    """
    if labels[train_mask].all() or not labels[train_mask].any():
        return LinearModel(
            0 * scales,
            np.zeros(len(dense)),
            np.inf if labels[train_mask].any() else -np.inf,
        )
    entry_mask = train_mask[sparse.rows] & (scales[sparse.columns] > 0)
    sparse = SparseRows(
        sparse.rows[entry_mask],
        sparse.columns[entry_mask],
        sparse.n_rows,
        sparse.n_columns,
    )

    def build_model(params: np.ndarray) -> LinearModel:
        return LinearModel(
            params[: len(scales)] * scales, params[len(scales) : -1], params[-1]
        )

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        margins = build_model(params).margins(sparse, dense)
        errors = (_sigmoid(margins) - labels) * train_mask
        loss = (
            np.logaddexp(0, margins) - margins * labels
        ) @ train_mask + penalty / 2 * params @ params
        dense_gradient = [*(errors @ feature for feature in dense), errors.sum()]
        return (
            loss,
            np.append(sparse.transposed_times(errors) * scales, dense_gradient)
            + penalty * params,
        )

    return build_model(
        _minimise_lbfgs(loss_and_gradient, np.zeros(len(scales) + len(dense) + 1))
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimise_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
) -> np.ndarray:
    """Minimise a strongly convex function using L-BFGS with a backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step = -_apply_inverse_hessian(history, gradient)
        if -gradient @ step < TOLERANCE * loss:
            break
        while (trial := loss_and_gradient(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(history: deque, gradient: np.ndarray) -> np.ndarray:
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
