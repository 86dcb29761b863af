"""Factorisation machines (Rendle, 2010) over sparse rows.

Each feature has a weight and a low-dimensional latent vector, and the interaction between two features is the dot
product of their vectors. At rank 0 there are no latent vectors, and the model reduces to a linear classifier.
"""

from dataclasses import dataclass

import numpy as np

from grantwatch.llm.arrays import Ragged, sizes_to_offsets, count_hashes_per_row

_BATCH_SIZE = 64
_LEARNING_RATE = 0.3
_INIT_SCALE = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A CSR-style sparse matrix with ``width`` columns, storing each row's feature indices and their values."""

    features: Ragged
    values: np.ndarray
    width: int

    @classmethod
    def dense(cls, matrix: np.ndarray) -> "SparseRows":
        """Build sparse rows from a dense matrix, with one feature per column."""
        num_rows, width = matrix.shape
        return cls(
            Ragged(
                np.tile(np.arange(width), num_rows), np.arange(num_rows + 1) * width
            ),
            matrix.ravel(),
            width,
        )

    @classmethod
    def hashed(cls, tokens: Ragged, bits: int) -> "SparseRows":
        """Build bag-of-words features by mapping token hashes to ``2 ** bits`` buckets.

        Values are the square roots of relative frequencies, so non-empty rows have unit L2 norm.
        """
        buckets, counts = count_hashes_per_row(
            tokens.owners, (tokens.values >> (64 - bits)) << 16, len(tokens)
        )
        values = np.sqrt(counts / np.repeat(tokens.sizes, buckets.sizes))
        return cls(
            Ragged(buckets.values.view(np.int64), buckets.offsets), values, 2**bits
        )

    @classmethod
    def side_by_side(cls, *blocks: "SparseRows") -> "SparseRows":
        """Horizontally stack feature matrices that describe the same rows."""
        offsets = sizes_to_offsets(sum(block.features.sizes for block in blocks))
        features = np.empty(offsets[-1], np.int32)
        values = np.empty(offsets[-1], np.float32)
        write_offsets, width = offsets[:-1], 0
        for block in blocks:
            sizes = block.features.sizes
            indices = np.arange(len(block.values)) + np.repeat(
                write_offsets - block.features.offsets[:-1], sizes
            )
            features[indices], values[indices] = (
                block.features.values + width,
                block.values,
            )
            write_offsets = write_offsets + sizes
            width = width + block.width
        return cls(Ragged(features, offsets), values, width)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        indices = self.features.places(row_indices)
        features = Ragged(self.features.values[indices.values], indices.offsets)
        return SparseRows(features, self.values[indices.values], self.width)


@dataclass(frozen=True)
class FactorisationMachine:
    """A binary classifier with a ``bias``, linear ``weights``, and latent vectors as the columns of ``factors``."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's predicted probability and the weighted sum of its latent vectors.

        Pairwise interactions are computed in linear time as ``(square of sum - sum of squares) / 2``.
        """
        sum_by_row = rows.features.sums
        features = rows.features.values.astype(np.intp)
        logits = self.bias + sum_by_row(self.weights[features] * rows.values)
        factor_sums = np.zeros((len(self.factors), len(logits)))
        for factor_sum, factor in zip(factor_sums, self.factors):
            scaled = factor[features] * rows.values
            factor_sum[:] = sum_by_row(scaled)
            logits += (factor_sum**2 - sum_by_row(scaled**2)) / 2
        return 0.5 + 0.5 * np.tanh(logits / 2), factor_sums

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the positive-class probability for each row."""
        return self.forward(rows)[0]


def fit_factorisation_machine(
    rows: SparseRows,
    targets: np.ndarray,
    rank: int,
    steps: int = 600,
    weight_decay: float = 1e-3,
) -> FactorisationMachine:
    """Minimise log loss against ``targets`` in [0, 1], using AdaGrad on mini-batches sampled with a fixed seed.

    If the training set is empty, the model always predicts 0.5.
    """
    if not len(targets):
        return FactorisationMachine(
            0.0, np.zeros(rows.width), np.zeros((rank, rows.width))
        )
    rng = np.random.default_rng(0)
    parameters = np.vstack(
        (np.zeros(rows.width), rng.normal(0, _INIT_SCALE, (rank, rows.width)))
    )
    # A positive initial accumulator prevents a feature seen only once from taking a full-size step.
    grad_sq_sums = np.full_like(parameters, 1 / _BATCH_SIZE)
    bias = float(np.log((targets.sum() + 0.5) / (len(targets) - targets.sum() + 0.5)))
    for _ in range(steps):
        batch_indices = rng.integers(len(targets), size=_BATCH_SIZE)
        batch = rows.take(batch_indices)
        predictions, factor_sums = FactorisationMachine(
            bias, parameters[0], parameters[1:]
        ).forward(batch)
        errors = (predictions - targets[batch_indices]) / _BATCH_SIZE
        features, row_indices = (
            batch.features.values.astype(np.intp),
            batch.features.owners,
        )
        grad_terms = errors[row_indices] * batch.values
        grads = np.stack(
            [
                np.bincount(features, terms, rows.width)
                for terms in (grad_terms, *(factor_sums[:, row_indices] * grad_terms))
            ]
        )
        grads[1:] -= parameters[1:] * np.bincount(
            features, grad_terms * batch.values, rows.width
        )
        grads += weight_decay * parameters
        grad_sq_sums += grads**2
        parameters -= _LEARNING_RATE * grads / np.sqrt(grad_sq_sums)
        bias -= _LEARNING_RATE * float(errors.sum())
    return FactorisationMachine(bias, parameters[0], parameters[1:])
