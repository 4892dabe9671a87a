"""A second-order factorisation machine for binary labels (Rendle, "Factorization Machines", 2010).

Every pair of features interacts with the weight <v[i], v[j]>. By the identity

    sum over i < j of <v[i], v[j]> x[i] x[j] = (|sum of v[i] x[i]|^2 - sum of |v[i]|^2 x[i]^2) / 2

a row is scored in time that is linear in its number of features.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from logweir.llm.batches import counts_to_offsets

_BATCH_ROWS = 64
_MIN_STEPS = 300


class SparseRows(NamedTuple):
    """A feature matrix in compressed sparse row (CSR) format. Rows must not be empty."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        counts = self.offsets[row_indices + 1] - self.offsets[row_indices]
        offsets = counts_to_offsets(counts)
        entries = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_indices] - offsets[:-1], counts
        )
        return SparseRows(offsets, self.features[entries], self.values[entries])

    def sums(self, per_entry: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_entry, self.offsets[:-1], axis=-1)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        return np.repeat(per_row, np.diff(self.offsets), axis=-1)


@dataclass
class FactorizationMachine:
    """A model with a global bias, plus a weight and a column of latent ``factors`` per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return log-loss gradients for the bias and each entry's stacked weight and factors."""
        probabilities, terms, totals = self._forward(rows)
        errors = probabilities - labels
        grads = rows.spread(errors) * rows.values
        return errors.sum(), np.vstack((grads, grads * (rows.spread(totals) - terms)))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.factors.take(rows.features, axis=1) * rows.values
        totals = rows.sums(terms)
        interactions = (
            np.square(totals).sum(axis=0) - rows.sums(np.square(terms).sum(axis=0))
        ) / 2
        logits = (
            self.bias
            + rows.sums(self.weights[rows.features] * rows.values)
            + interactions
        )
        return (1 + np.tanh(logits / 2)) / 2, terms, totals


def fit_factorization_machine(
    rows: SparseRows,
    labels: np.ndarray,
    width: int,
    rank: int = 8,
    epochs: int = 3,
    learning_rate: float = 0.1,
    l2_penalty: float = 0.02,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit a model with ``width`` features to labels in [0, 1] using mini-batch AdaGrad.

    If the training set is empty, the model predicts 0.5 for every input.
    """
    rng = np.random.default_rng(seed)
    parameters = np.zeros((1 + rank, width))
    model = FactorizationMachine(0.0, parameters[0], parameters[1:])
    if not len(labels):
        return model
    model.bias = math.log((labels.sum() + 1) / ((1 - labels).sum() + 1))
    parameters[1:] = rng.normal(0, 0.01, (rank, width))
    # Start the squared-gradient accumulators above zero to dampen updates for rare words.
    accumulators = np.ones_like(parameters)
    bias_accumulator = 1.0
    for _ in range(max(_MIN_STEPS, epochs * len(labels) // _BATCH_ROWS)):
        batch_indices = rng.choice(
            len(labels), min(_BATCH_ROWS, len(labels)), replace=False
        )
        batch = rows.take(batch_indices)
        bias_grad, entry_grads = model.gradients(batch, labels[batch_indices])
        feature_ids, inverse = np.unique(batch.features, return_inverse=True)
        for values, accumulator, per_entry in zip(
            parameters, accumulators, entry_grads
        ):
            grads = np.bincount(inverse, per_entry) + l2_penalty * values[feature_ids]
            accumulator[feature_ids] += np.square(grads)
            values[feature_ids] -= (
                learning_rate * grads / np.sqrt(accumulator[feature_ids])
            )
        bias_accumulator += bias_grad**2
        model.bias -= learning_rate * bias_grad / math.sqrt(bias_accumulator)
    return model
