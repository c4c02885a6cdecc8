"""Deterministic vector aggregations that do not depend on row order or partitioning.

Tasks sum integers instead of floats. Integer addition is exact in any order, so a model fitted from these sums
is reproducible across runs, however the data is partitioned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.functions.matrices import to_matrix, normalize_rows

# A statistic is computed on at most this many vectors at once, so 12 bits of headroom prevent overflow.
SLICE_ROWS = 1 << 12


def iter_normalized_slices(vectors: pa.Array) -> Iterator[np.ndarray]:
    """Yield matrices of at most ``SLICE_ROWS`` L2-normalized rows. Vectors must be valid and of equal dimension."""
    for start in range(0, len(vectors), SLICE_ROWS):
        yield normalize_rows(to_matrix(vectors.slice(start, SLICE_ROWS)))


def sum_statistic(
    vectors: DataFrame,
    statistic_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``statistic_fn`` over normalized slices of ``embedding``. It must return an integer array of ``shape``."""
    size = int(np.prod(shape))

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Sum the upper and lower 32 bits separately so the total can exceed 64 bits.
        high = np.zeros(size, np.int64)
        low = np.zeros(size, np.int64)
        for batch in batches:
            for matrix in iter_normalized_slices(batch["embedding"]):
                slice_stats = statistic_fn(matrix).ravel()
                high += slice_stats >> 32
                low += slice_stats & 0xFFFFFFFF
        yield pa.record_batch({"position": np.arange(size), "high": high, "low": low})

    partial_sums = vectors.select("embedding").mapInArrow(
        sum_partition, "position bigint, high bigint, low bigint"
    )
    sums = partial_sums.groupBy("position").agg(F.sum("high"), F.sum("low")).toArrow()
    total = np.zeros(size)
    for position, high, low in zip(
        *(column.to_numpy().tolist() for column in sums.columns)
    ):
        total[position] = (high << 32) + low
    return total.reshape(shape)
