"""Shared model training utilities: distributed vector sums, a sparse matrix and L-BFGS."""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

LBFGS_HISTORY_SIZE = 10
ROWS_PER_BLOCK = 200


def sum_over_batches(
    df: DataFrame, statistic: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum a vector statistic of length ``size`` over all batches, with one partial sum per task."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(statistic, batches), np.zeros(size))
        nonzero_idx = np.flatnonzero(total)
        yield pa.record_batch({"cell": nonzero_idx, "total": total[nonzero_idx]})

    partial_sums = df.mapInArrow(sum_partition, "cell bigint, total double")
    summed = partial_sums.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    total = np.zeros(size)
    total[summed["cell"].to_numpy()] = summed["total"].to_numpy()
    return total


class BlockSparseMatrix:
    """Sparse matrix built from per-row lists of feature ids and ``values`` (ones by default).

    Only the ``features`` that occur get a column. Rows are stored in blocks so that matrix-vector
    products need little memory beyond the entries.
    """

    def __init__(
        self, features: pa.ChunkedArray, values: pa.ChunkedArray | None = None
    ):
        self._count, self._blocks = len(features), []
        self.features = np.sort(pc.unique(pc.list_flatten(features)).to_numpy())
        feature_to_col = np.zeros(self.features.max(initial=0) + 1, np.int32)
        feature_to_col[self.features] = np.arange(len(self.features))
        for start in range(0, self._count, ROWS_PER_BLOCK):
            rows = slice(start, start + ROWS_PER_BLOCK)
            lengths = pc.list_value_length(features[rows]).to_numpy()
            row_idx = np.repeat(np.arange(len(lengths), dtype=np.uint8), lengths)
            entries = (
                1.0 if values is None else pc.list_flatten(values[rows]).to_numpy()
            )
            col_idx = feature_to_col[pc.list_flatten(features[rows]).to_numpy()]
            self._blocks.append((rows, row_idx, col_idx, entries))

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        sums = np.zeros(self._count)
        for rows, row_idx, col_idx, entries in self._blocks:
            sums[rows] = np.bincount(
                row_idx, weights[col_idx] * entries, len(sums[rows])
            )
        return sums

    def gradient(self, row_gradients: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to the weights, ``X.T @ row_gradients``."""
        totals = np.zeros(len(self.features))
        for rows, row_idx, col_idx, entries in self._blocks:
            np.add.at(totals, col_idx, row_gradients[rows][row_idx] * entries)
        return totals

    def occurrences(self, row_mask: np.ndarray) -> np.ndarray:
        """Count each feature's occurrences in the rows selected by ``row_mask``."""
        counts = np.zeros(len(self.features))
        for rows, row_idx, col_idx, _ in self._blocks:
            np.add.at(counts, col_idx[row_mask[rows][row_idx]], 1.0)
        return counts


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without BLAS, whose threads stall under load and affect rounding."""
    return np.einsum("i,i", a, b)


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def minimise_lbfgs(
    objective: Objective, x0: np.ndarray, tolerance: float = 1e-3
) -> np.ndarray:
    """Minimise a non-negative loss with L-BFGS. ``objective`` returns the loss and its gradient.

    Stops when the last ``LBFGS_HISTORY_SIZE`` steps reduce the loss by at most ``tolerance`` times
    the initial loss. Backtracking line search halves any step that gives a non-finite loss or an
    insufficient decrease.
    """

    def evaluate(candidate: np.ndarray) -> tuple[float, np.ndarray]:
        with np.errstate(all="ignore"):
            return objective(candidate)

    x, (loss, gradient) = x0, objective(x0)
    losses = [loss]
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    while gradient.any():
        step = -_apply_inverse_hessian(gradient, history)
        loss, next_gradient = evaluate(x + step)
        while not loss <= losses[-1] + 1e-4 * dot(gradient, step) and step.any():
            step = step / 2
            loss, next_gradient = evaluate(x + step)
        if dot(step, next_gradient - gradient) > 0:
            history.append((step, next_gradient - gradient))
        x, gradient = x + step, next_gradient
        losses.append(loss)
        if (
            len(losses) > LBFGS_HISTORY_SIZE
            and not losses[-LBFGS_HISTORY_SIZE - 1] - loss > tolerance * losses[0]
        ):
            break
    return x


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / np.sqrt(dot(gradient, gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(dot(step, direction) / dot(step, grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= dot(step, grad_diff) / dot(grad_diff, grad_diff)
    for step, grad_diff in history:
        direction += (
            alphas.pop() - dot(grad_diff, direction) / dot(step, grad_diff)
        ) * step
    return direction
