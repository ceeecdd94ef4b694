"""Sparse multinomial logistic regression trained with FTRL-Proximal (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from surgeline.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)


@dataclass
class SparseRows:
    """A sparse matrix in CSR format: concatenated ``columns`` and ``values``, with row offsets."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def take(self, indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = concat_ranges(self.offsets[indices], lengths)
        return SparseRows(
            self.columns[entries], self.values[entries], lengths_to_offsets(lengths)
        )


class WeightSupport:
    """The sparsity pattern of the weights: the (feature, class) pairs observed in training.

    This bounds the model size by the training data size, regardless of the number of classes.

    Args:
        pairs: feature * ``n_classes`` + class for each weight, in ascending order.
    """

    def __init__(self, pairs: np.ndarray, n_features: int, n_classes: int):
        self.n_classes = n_classes
        self.features, self.classes = np.divmod(pairs, max(n_classes, 1))
        self.offsets = np.searchsorted(self.features, np.arange(n_features + 1))
        ends = np.cumsum(np.bincount(self.classes, minlength=n_classes))
        self._by_class = np.split(np.argsort(self.classes, kind="stable"), ends[:-1])

    def logits(self, rows: SparseRows, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each class's weights."""
        logits = np.empty((len(rows.offsets) - 1, self.n_classes))
        for class_id, weight_ids in enumerate(self._by_class):
            dense = np.zeros(len(self.offsets) - 1, weights.dtype)
            dense[self.features[weight_ids]] = weights[weight_ids]
            logits[:, class_id] = segment_sums(
                dense.take(rows.columns) * rows.values, rows.offsets
            )
        return logits


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader with a learning rate per weight and an elastic-net penalty.

    The state has two rows with one entry per weight: the adjusted gradient sums and the sums of
    squared gradients. A weight is exactly 0 while its adjusted sum is at most ``l1`` in magnitude.
    """

    alpha: float = 2.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01
    batch_rows: int = 16

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss for the gradients in ``state``."""
        grad_sums, sq_sums = state
        thresholded = grad_sums - np.clip(grad_sums, -self.l1, self.l1)
        return -thresholded / ((self.beta + np.sqrt(sq_sums)) / self.alpha + self.l2)

    def learn(
        self,
        state: np.ndarray,
        support: WeightSupport,
        rows: SparseRows,
        labels: np.ndarray,
        order: np.ndarray,
    ) -> None:
        """Update ``state`` in place with mini-batches of the rows indexed by ``order``."""
        n_classes = support.n_classes
        for start in range(0, len(order), self.batch_rows):
            row_ids = order[start : start + self.batch_rows]
            batch = rows.take(row_ids)
            starts = support.offsets[batch.columns]
            counts = support.offsets[batch.columns + 1] - starts
            weight_ids = concat_ranges(starts, counts)
            values = np.repeat(batch.values, counts)
            logit_ids = (
                np.repeat(offsets_to_parent_indices(batch.offsets) * n_classes, counts)
                + support.classes[weight_ids]
            )
            weight_ids, active_ids = pd.factorize(weight_ids)
            grad_sums, sq_sums = batch_state = state[:, active_ids]
            weights = self.weights(batch_state)
            logits = np.bincount(
                logit_ids, weights[weight_ids] * values, len(row_ids) * n_classes
            )
            errors = softmax(logits.reshape(-1, n_classes))
            errors[np.arange(len(row_ids)), labels[row_ids]] -= 1
            gradient = np.bincount(weight_ids, errors.take(logit_ids) * values)
            new_sq_sums = sq_sums + gradient**2
            proximal_term = (
                (np.sqrt(new_sq_sums) - np.sqrt(sq_sums)) / self.alpha * weights
            )
            state[:, active_ids] = grad_sums + gradient - proximal_term, new_sq_sums


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True), dtype=np.float64)
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Find the temperature that minimises the log loss of held-out logits (Guo et al., 2017).

    Targets are smoothed as in Platt scaling; otherwise perfect hold-out accuracy would drive the
    temperature to zero. The loss is convex in the inverse temperature, so bisection on its
    derivative finds the minimum.
    """
    n_rows, n_classes = logits.shape
    if not n_rows or n_classes < 2:
        return 1.0
    targets = np.full(logits.shape, 1 / (n_rows + 2) / (n_classes - 1))
    targets[np.arange(n_rows), labels] = (n_rows + 1) / (n_rows + 2)
    low, high = 1e-3, 1e3
    while high > low * (1 + 1e-6):
        middle = (low * high) ** 0.5
        is_overconfident = ((softmax(logits / middle) - targets) * logits).sum() > 0
        low, high = (middle, high) if is_overconfident else (low, middle)
    return high
