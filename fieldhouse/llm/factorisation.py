"""A second-order factorisation machine (Rendle, 2010) for binary classification of sparse rows."""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np

from fieldhouse.llm.batches import expand_counts

LEARNING_RATE = 0.2
WEIGHT_DECAY = 1e-4
BATCH_ROWS = 32

_INIT_WEIGHT_SCALE = 0.01
# Keeps a rare feature's first updates proportional to its gradient.
_INITIAL_ACCUMULATOR = 1e-2


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in a CSR-like layout. Each row has at least one feature and no duplicates."""

    counts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.counts) - self.counts

    def take(self, indices: np.ndarray) -> "SparseRows":
        row_ids, offsets = expand_counts(self.counts[indices])
        entries = self.starts[indices][row_ids] + offsets
        return SparseRows(
            self.counts[indices], self.features[entries], self.values[entries]
        )


def init_weights(n_features: int, rank: int, seed: int) -> np.ndarray:
    """Initialise one row per feature: its linear weight, then its ``rank`` latent factors."""
    factors = np.random.default_rng(seed).normal(
        0, _INIT_WEIGHT_SCALE, (n_features, rank)
    )
    return np.column_stack([np.zeros(n_features), factors]).astype(np.float32)


def predict_probabilities(weights: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return each row's probability of class 1."""
    return _forward(weights, rows)[0]


def iter_shuffled_batches(
    n_rows: int, min_steps: int, seed: int
) -> Iterator[np.ndarray]:
    """Yield shuffled mini-batches of row indices, for enough full epochs to reach ``min_steps``."""
    rng = np.random.default_rng(seed)
    n_batches = ceil(n_rows / BATCH_ROWS)
    for _ in range(ceil(min_steps / n_batches)):
        yield from np.array_split(rng.permutation(n_rows), n_batches)


def train_adagrad(
    weights: np.ndarray, rows: SparseRows, labels: np.ndarray, min_steps: int, seed: int
) -> np.ndarray:
    """Return new weights trained by AdaGrad on logistic loss over :func:`iter_shuffled_batches`."""
    weights, accumulator = weights.copy(), np.full_like(weights, _INITIAL_ACCUMULATOR)
    for batch_indices in iter_shuffled_batches(len(labels), min_steps, seed):
        features, gradient = compute_gradient(
            weights, rows.take(batch_indices), labels[batch_indices]
        )
        gradient += WEIGHT_DECAY * weights[features]
        accumulator[features] += gradient**2
        weights[features] -= LEARNING_RATE * gradient / np.sqrt(accumulator[features])
    return weights


def compute_gradient(
    weights: np.ndarray, rows: SparseRows, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features present in the rows and the gradient of the mean loss for their weights."""
    probabilities, terms, sums = _forward(weights, rows)
    gradients = np.repeat(sums, rows.counts, axis=0) - terms
    gradients[:, 0] = 1
    gradients *= (
        np.repeat(probabilities - labels, rows.counts) * rows.values / len(labels)
    )[:, None]
    features, inverse = np.unique_inverse(rows.features)
    return features, np.column_stack(
        [np.bincount(inverse, column) for column in gradients.T]
    )


def _forward(
    weights: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run the forward pass, returning the probabilities, weighted terms and their per-row sums.

    Pairwise interactions are computed as ``(square of the sum - sum of the squares) / 2``.
    """
    terms = weights[rows.features] * rows.values[:, None]
    sums = np.add.reduceat(terms, rows.starts)
    sum_squares = np.add.reduceat(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.starts
    )
    logits = sums[:, 0] + (np.square(sums[:, 1:]).sum(axis=1) - sum_squares) / 2
    return (1 + np.tanh(logits.astype(np.float64) / 2)) / 2, terms, sums
