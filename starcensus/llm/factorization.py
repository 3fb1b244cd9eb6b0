"""A second-order factorisation machine for binary labels (Rendle, 2010).

Each feature has a linear weight and a latent vector, and two features interact through the dot
product of their vectors. The sum over a row's feature pairs is computed without enumerating them::

    sum over i < j of <v_i, v_j> x_i x_j  =  (|sum of v_i x_i|^2 - sum of |v_i x_i|^2) / 2

The cost per row is therefore its number of features times the rank.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from starcensus.llm.batches import lengths_to_offsets, parent_indices, concat_ranges

_BATCH_ROWS = 128
_LEARNING_RATE = 0.02
_STEPS_PER_EVAL = 25
_EARLY_STOPPING_PATIENCE = 8
_MIN_IMPROVEMENT = 1e-4
_INIT_SCALE = 0.02
_VALIDATION_DIVISOR = 8

# Adam's decay rates for the first and second moments of the gradient.
_ADAM_BETAS = (0.9, 0.999)


class SparseRows(NamedTuple):
    """Feature rows in compressed sparse row (CSR) format. Rows must be non-empty."""

    offsets: np.ndarray
    index: np.ndarray
    value: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths), self.index[positions], self.value[positions]
        )


class FactorizationMachine(NamedTuple):
    """Model parameters: ``table[0]`` holds the linear weights, and each later row a latent factor."""

    bias: float
    table: np.ndarray

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.logits(rows)[0])

    def logits(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's log odds and the per-dimension sums of its scaled latent vectors."""
        starts = rows.offsets[:-1]
        sums = np.empty((len(self.table) - 1, len(starts)))
        squared_norms = np.zeros(len(rows.index))
        for dim, factors in enumerate(self.table[1:]):
            scaled = factors[rows.index] * rows.value
            sums[dim] = np.add.reduceat(scaled, starts)
            squared_norms += scaled * scaled
        unary_terms = np.add.reduceat(
            self.table[0][rows.index] * rows.value - squared_norms / 2, starts
        )
        return (
            self.bias + unary_terms + sum(dim_sum * dim_sum for dim_sum in sums) / 2,
            sums,
        )

    def loss(self, rows: SparseRows, labels: np.ndarray) -> float:
        logits, _ = self.logits(rows)
        return float(np.mean(np.logaddexp(0, logits) - labels * logits))

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of ``loss`` with respect to ``table``."""
        logits, sums = self.logits(rows)
        row_indices = parent_indices(rows.offsets)
        n_features = self.table.shape[1]
        scaled_errors = ((_sigmoid(logits) - labels) / len(labels))[
            row_indices
        ] * rows.value
        gradient = [np.bincount(rows.index, scaled_errors, n_features)]
        for factors, dim_sum in zip(self.table[1:], sums):
            sum_of_others = dim_sum[row_indices] - factors[rows.index] * rows.value
            gradient.append(
                np.bincount(rows.index, scaled_errors * sum_of_others, n_features)
            )
        return np.array(gradient)


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    n_features: int,
    rank: int,
    l2_penalty: float,
    seed: int,
) -> FactorizationMachine:
    """Minimise L2-regularised log loss with Adam, using early stopping on a validation split.

    The bias is the log odds of the labels. With too few rows to split, return a bias-only model.
    """
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    best_model = FactorizationMachine(bias, np.zeros((rank + 1, n_features)))
    if len(labels) < _VALIDATION_DIVISOR:
        return best_model
    rng = np.random.default_rng(seed)
    val_indices, train_indices = np.split(
        rng.permutation(len(labels)), [len(labels) // _VALIDATION_DIVISOR]
    )
    validation = rows.take(val_indices), labels[val_indices]

    model = FactorizationMachine(
        bias, rng.normal(0, _INIT_SCALE, best_model.table.shape)
    )
    first_moment, second_moment = np.zeros((2, *best_model.table.shape))
    best_loss = best_model.loss(*validation)
    evals_since_best = 0
    step = 0
    while evals_since_best < _EARLY_STOPPING_PATIENCE:
        for step in range(step + 1, step + 1 + _STEPS_PER_EVAL):
            batch = rng.choice(train_indices, _BATCH_ROWS)
            gradient = (
                model.gradient(rows.take(batch), labels[batch])
                + l2_penalty * model.table
            )
            first_moment += (1 - _ADAM_BETAS[0]) * (gradient - first_moment)
            second_moment += (1 - _ADAM_BETAS[1]) * (
                gradient * gradient - second_moment
            )
            step_size = (
                _LEARNING_RATE
                * np.sqrt(1 - _ADAM_BETAS[1] ** step)
                / (1 - _ADAM_BETAS[0] ** step)
            )
            model.table[:] -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        loss = model.loss(*validation)
        evals_since_best += 1
        if loss < best_loss - _MIN_IMPROVEMENT:
            best_model = FactorizationMachine(bias, model.table.copy())
            best_loss = loss
            evals_since_best = 0
    return best_model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
