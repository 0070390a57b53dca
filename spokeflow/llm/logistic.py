"""Logistic regression on a bounded sample of labelled documents."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokeflow.functions.columns import any_of
from spokeflow.llm.arrays import lengths_to_offsets, sum_lists

MAX_NEWTON_ITERATIONS = 50
MAX_CG_ITERATIONS = 40


class SparseRows(NamedTuple):
    """Compressed sparse row (CSR) matrix. Row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    width: int

    @classmethod
    def of(cls, matrix: np.ndarray) -> "SparseRows":
        num_rows, num_cols = matrix.shape
        columns = np.tile(np.arange(num_cols), num_rows)
        return cls(
            columns, matrix.ravel(), num_cols * np.arange(num_rows + 1), num_cols
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        return sum_lists(self.values * weights[self.columns], self.offsets)

    def transposed_times(self, row_weights: np.ndarray) -> np.ndarray:
        entry_weights = np.repeat(row_weights, np.diff(self.offsets))
        return np.bincount(self.columns, self.values * entry_weights, self.width)

    def select(self, columns: np.ndarray) -> "SparseRows":
        """Select the given columns and reindex them from 0."""
        index_map = np.full(self.width, -1, np.int32)
        index_map[columns] = np.arange(len(columns))
        reindexed = index_map[self.columns]
        selected = np.flatnonzero(reindexed >= 0)
        offsets = np.searchsorted(selected, self.offsets)
        return SparseRows(
            reindexed[selected], self.values[selected], offsets, len(columns)
        )

    def beside(self, column: np.ndarray) -> "SparseRows":
        """Return a copy of the matrix with ``column`` appended."""
        row_ends = self.offsets[1:]
        return SparseRows(
            np.insert(self.columns, row_ends, self.width),
            np.insert(self.values, row_ends, column),
            lengths_to_offsets(np.diff(self.offsets) + 1),
            self.width + 1,
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def fit_logistic(
    features: SparseRows, targets: np.ndarray, l2_penalty: float = 1.0
) -> tuple[np.ndarray, float]:
    """Fit L2-regularised weights and an intercept by Newton's method with backtracking line search.

    Rows with a NaN target are ignored. A small penalty on the intercept keeps it finite when
    all targets are equal.
    """
    features = features.beside(np.ones(len(targets)))
    has_target, targets = ~np.isnan(targets), np.nan_to_num(targets)
    penalty = np.append(np.full(features.width - 1, l2_penalty), 0.01)

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            has_target @ (np.logaddexp(0, logits) - targets * logits)
            + penalty @ weights**2 / 2
        )

    weights = np.zeros(features.width)
    for _ in range(MAX_NEWTON_ITERATIONS):
        probs = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(has_target * (probs - targets))
            + penalty * weights
        )
        step = _newton_step(
            features, has_target * probs * (1 - probs), penalty, gradient
        )
        if gradient @ step < 1e-6:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights[:-1], float(weights[-1])


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    target_cols: list[str],
    features: Column,
    max_rows: int,
) -> pa.Table:
    """Collect features and targets for up to ``max_rows`` labelled documents, sampled by id hash.

    Multiple labels for a document are averaged. Null labels and those with no document are ignored.
    """
    valid_labels = labels.filter(
        any_of(F.col(name).isNotNull() for name in target_cols)
    )
    avg_labels = valid_labels.groupBy("doc_id").agg(
        *(F.avg(name).alias(name) for name in target_cols)
    )
    matched_labels = avg_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id")).limit(max_rows)
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    sort_key = F.xxhash64("doc_id", "text").alias("order")
    sample_df = texts.select(sort_key, features.alias("features"), *target_cols)
    return sample_df.sort("order").limit(max_rows).toArrow()


def _newton_step(
    features: SparseRows,
    curvature: np.ndarray,
    penalty: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Approximately solve ``Hessian @ step = gradient`` with the conjugate gradient method."""
    step = np.zeros(features.width)
    residual = gradient
    direction = gradient
    for _ in range(MAX_CG_ITERATIONS):
        residual_norm_sq = residual @ residual
        if residual_norm_sq <= 1e-3 * (gradient @ gradient):
            break
        hessian_product = (
            features.transposed_times(curvature * features.times(direction))
            + penalty * direction
        )
        step_size = residual_norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        direction = residual + (residual @ residual) / residual_norm_sq * direction
    return step
