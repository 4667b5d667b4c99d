"""A factorisation machine (Rendle, 2010) for binary classification on sparse features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from grainwise.llm.tasks import sizes_to_bounds, positions_in_runs

_BATCH_SIZE = 64
_MIN_EPOCHS = 3
_MIN_STEPS = 150


class SparseRows(NamedTuple):
    """CSR matrix: row `i` spans `bounds[i]:bounds[i + 1]` of `features` and `values`. Rows must be non-empty."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def take(self, row_idx: np.ndarray) -> SparseRows:
        sizes = self.bounds[row_idx + 1] - self.bounds[row_idx]
        runs, offsets = positions_in_runs(sizes)
        entry_idx = self.bounds[row_idx][runs] + offsets
        return SparseRows(
            self.features[entry_idx], self.values[entry_idx], sizes_to_bounds(sizes)
        )

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        return np.add.reduceat(entries, self.bounds[:-1], axis=-1)


@dataclass
class FactorisationMachine:
    """A linear model plus pairwise feature interactions, each weighted by the inner product of the pair's `factors`."""

    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # Compute the pairwise interactions in linear time as (square of the sum - sum of the squares) / 2.
        terms = self.factors.take(rows.features, axis=1) * rows.values
        sums = rows.row_sums(terms)
        pairwise = sum(sums**2 - rows.row_sums(terms**2)) / 2
        return (
            rows.row_sums(self.weights[rows.features] * rows.values) + pairwise,
            terms,
            sums,
        )

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        return self._forward(rows)[0]

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        return _sigmoid(self.log_odds(rows).astype(np.float64))

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        width: int,
        rank: int,
        penalty: float,
        learning_rate: float = 0.05,
    ) -> FactorisationMachine:
        """Minimise log loss with an L2 `penalty` using AdaGrad. With no training rows, the model always predicts 0.5."""
        rng = np.random.default_rng(0)
        parameters = np.zeros((1 + rank, width), np.float32)
        parameters[1:] = rng.normal(0, 0.01 if len(labels) else 0, (rank, width))
        model = cls(parameters[0], parameters[1:])
        squared_grad_sum = np.full_like(parameters, 1e-3)
        for _ in range(
            max(_MIN_EPOCHS, _MIN_STEPS // (1 + len(labels) // _BATCH_SIZE))
        ):
            order = rng.permutation(len(labels))
            for batch_start in range(0, len(order), _BATCH_SIZE):
                batch_idx = order[batch_start : batch_start + _BATCH_SIZE]
                gradient = (
                    model._gradient(rows.take(batch_idx), labels[batch_idx])
                    + penalty * parameters
                )
                squared_grad_sum += gradient**2
                parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum)
        return model

    def _gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        log_odds, terms, sums = self._forward(rows)
        sizes = np.diff(rows.bounds)
        linear_grads = (
            np.repeat((_sigmoid(log_odds) - labels) / len(labels), sizes) * rows.values
        )
        entry_grads = [
            linear_grads,
            *(linear_grads * (np.repeat(sums, sizes, axis=1) - terms)),
        ]
        return np.array(
            [
                np.bincount(rows.features, grads, len(self.weights))
                for grads in entry_grads
            ],
            np.float32,
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
