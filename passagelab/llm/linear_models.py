"""Linear support vector machines over hashed features, fitted by dual coordinate descent."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from passagelab.llm.batches import batch_bounds, counts_to_offsets

# With unit-norm rows, a larger constant would couple the coordinate updates and slow convergence.
_BIAS_FEATURE = 0.3


class SparseRows(NamedTuple):
    """A CSR matrix: the ``columns`` and ``values`` of row i are stored at ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of entries in each row."""
        return np.diff(self.offsets)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        return self._row_sums(weights.take(self.columns) * self.values)

    def normalised(self) -> SparseRows:
        """Return the rows scaled to unit L2 norm. All-zero rows are unchanged."""
        norms = np.sqrt(self._row_sums(np.square(self.values))).astype(np.float32)
        return self._replace(
            values=self.values / np.repeat(np.where(norms > 0, norms, 1), self.sizes)
        )

    def where(self, row_mask: np.ndarray) -> SparseRows:
        """Return the rows selected by a boolean mask."""
        entry_mask = np.repeat(row_mask, self.sizes)
        return SparseRows(
            counts_to_offsets(self.sizes[row_mask]),
            self.columns[entry_mask],
            self.values[entry_mask],
        )

    def _row_sums(self, terms: np.ndarray) -> np.ndarray:
        is_non_empty = self.sizes > 0
        sums = np.zeros(len(is_non_empty))
        sums[is_non_empty] = np.add.reduceat(terms, self.offsets[:-1][is_non_empty])
        return sums


def count_features(
    batches: Iterable[Iterable[tuple[np.ndarray, np.ndarray]]], n_rows: int, bits: int
) -> SparseRows:
    """Build a feature count matrix from pairs of row indices and hashes. A hash's top bits are its column index.

    Batches are consumed lazily: each is counted before the next is generated.
    """
    key_type = np.uint32 if n_rows << bits < 1 << 32 else np.uint64
    shift = key_type(bits)
    unique_keys = np.empty(0, key_type)
    counts = np.empty(0)
    for batch in batches:
        keys = [
            rows.astype(key_type) << shift
            | (hashes >> hashes.dtype.type(8 * hashes.itemsize - bits)).astype(key_type)
            for rows, hashes in batch
        ]
        new_keys, new_counts = np.unique(np.concatenate(keys), return_counts=True)
        if len(unique_keys):
            new_keys, inverse = np.unique(
                np.concatenate([unique_keys, new_keys]), return_inverse=True
            )
            new_counts = np.bincount(inverse, np.concatenate([counts, new_counts]))
        unique_keys, counts = new_keys, new_counts
    return SparseRows(
        np.searchsorted(unique_keys, np.arange(n_rows + 1, dtype=key_type) << shift),
        (unique_keys & key_type((1 << bits) - 1)).astype(np.int32),
        counts.astype(np.float32),
    )


def featurise(
    texts: pa.ChunkedArray, extract_features: Callable[[pa.Array], SparseRows]
) -> SparseRows:
    """Apply ``extract_features`` in batches and stack the results. Requires at least one text."""
    texts = texts.combine_chunks()
    parts = [extract_features(texts[bounds]) for bounds in batch_bounds(texts)]
    return SparseRows(
        counts_to_offsets(np.concatenate([part.sizes for part in parts])),
        np.concatenate([part.columns for part in parts]),
        np.concatenate([part.values for part in parts]),
    )


class Hyperplane(NamedTuple):
    """A linear decision boundary."""

    weights: np.ndarray
    bias: float

    def margins(self, rows: SparseRows) -> np.ndarray:
        """Return the signed decision function value for each row."""
        return rows.dot(self.weights) + self.bias


def fit_svm(
    rows: SparseRows,
    is_positive: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.1,
) -> Hyperplane:
    """Minimise ``|w|^2 / 2 + cost * sum(hinge loss)`` by dual coordinate descent (Hsieh et al., ICML 2008).

    Each step solves exactly for one row's Lagrange multiplier. Each pass visits only the free support vectors and
    the rows that violate the KKT conditions, and training stops when no violation exceeds ``tolerance``.
    The bias is learned as the weight of a constant feature.
    """
    signs = np.where(is_positive, 1.0, -1.0)
    alphas = np.zeros(len(signs))
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    while True:
        gradients = signs * (rows.dot(weights) + bias) - 1
        can_increase = alphas < cost
        can_decrease = alphas > 0
        violates_kkt = (can_increase & (gradients < -tolerance)) | (
            can_decrease & (gradients > tolerance)
        )
        if not violates_kkt.any():
            return Hyperplane(weights, bias)
        for row in rng.permutation(
            np.flatnonzero(violates_kkt | (can_increase & can_decrease))
        ):
            entries = slice(rows.offsets[row], rows.offsets[row + 1])
            columns = rows.columns[entries].astype(np.intp)
            values = rows.values[entries]
            active_weights = weights.take(columns)
            gradient = signs[row] * (float(active_weights @ values) + bias) - 1
            new_alpha = min(
                max(
                    alphas[row]
                    - gradient / (float(values @ values) + _BIAS_FEATURE**2),
                    0.0,
                ),
                cost,
            )
            if step := float((new_alpha - alphas[row]) * signs[row]):
                weights[columns] = active_weights + step * values
                bias += step * _BIAS_FEATURE**2
                alphas[row] = new_alpha


class Sigmoid(NamedTuple):
    """A logistic function that maps margins to probabilities."""

    slope: float
    intercept: float

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return 0.5 + 0.5 * np.tanh((self.slope * margins + self.intercept) / 2)


def fit_sigmoid(margins: np.ndarray, is_positive: np.ndarray) -> Sigmoid:
    """Fit a sigmoid by Platt scaling. Targets are smoothed to keep the parameters finite on separable data."""
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    design_matrix = np.column_stack([margins, np.ones(len(margins))])

    def loss(params: np.ndarray) -> float:
        logits = design_matrix @ params
        return (np.logaddexp(0, logits) - targets * logits).sum()

    current = np.zeros(2)
    while True:
        probs = Sigmoid(*current)(margins)
        hessian = (
            design_matrix.T * probs * (1 - probs)
        ) @ design_matrix + 1e-9 * np.eye(2)
        newton_step = np.linalg.solve(hessian, design_matrix.T @ (probs - targets))
        best = min(
            (current - newton_step / 2**halvings for halvings in range(12)), key=loss
        )
        if loss(best) > loss(current) - 1e-8:
            return Sigmoid(*current.tolist())
        current = best
