"""Conversions between Arrow list columns and NumPy matrices, for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Work that makes several passing copies of its vectors takes so many at once.
VECTOR_BATCH_SIZE = 2048


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """One or more non-null vectors of equal length as the rows of a matrix of doubles."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def to_vectors(matrix: np.ndarray, is_null: pa.Array | None = None) -> pa.ListArray:
    """The rows of a matrix as a list column, null where ``is_null`` is set."""
    n_rows, width = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * width
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=is_null)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Every row scaled to length 1; a row of zeros stays as it is."""
    lengths = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(lengths > 0, lengths, 1)[:, None]


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The :func:`unit_rows` of :func:`to_matrix`, without a second matrix of that size on the way."""
    matrix = to_matrix(vectors)
    for start in range(0, len(matrix), VECTOR_BATCH_SIZE):
        matrix[start : start + VECTOR_BATCH_SIZE] = normalize_rows(
            matrix[start : start + VECTOR_BATCH_SIZE]
        )
    return matrix


def valid_vector_mask(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Which vectors have elements that are all finite and not all zero. A null element counts as NaN."""
    largest = np.zeros(len(vectors))
    for start in range(0, len(vectors), VECTOR_BATCH_SIZE):
        some = vectors[start : start + VECTOR_BATCH_SIZE]
        lengths = pc.list_value_length(some).fill_null(0).to_numpy()
        magnitudes = np.abs(pc.list_flatten(some).to_numpy(zero_copy_only=False))
        filled = np.flatnonzero(lengths)
        largest[start + filled] = np.maximum.reduceat(
            magnitudes, (np.cumsum(lengths) - lengths)[filled]
        )
    return np.isfinite(largest) & (largest > 0)


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a new run of equal values begins."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)
