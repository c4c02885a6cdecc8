"""Vectorized NumPy helpers for processing text batches without per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from passagelab.functions.matrices import run_starts

# Sized so that a batch's working arrays fit in the CPU cache.
BATCH_BYTES = 128 << 10
# Per-row overhead added to the text size, so batches of empty texts are also bounded.
_ROW_BYTES = 64
# Number of tokens or bytes of a long text to process at a time.
_WINDOW = 1 << 17

TRANSFER_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_TRANSFER_SIZE = "4m"

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TextBytes(NamedTuple):
    """A buffer of newline-terminated UTF-8 texts, with ``offsets`` marking their boundaries."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TextBytes:
        """Build the buffer from one or more texts, treating nulls as empty."""
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        offsets = np.frombuffer(
            terminated.buffers()[1], np.int32, len(terminated) + 1
        ).astype(np.int64)
        return cls(
            np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position. Positions must be in ascending order."""
        return owners(np.diff(np.searchsorted(positions, self.offsets)))


def batch_bounds(texts: pa.Array, max_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return consecutive slices of similar byte size, each exceeding ``max_bytes`` by at most one text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = run_starts((np.cumsum(sizes) - sizes) // max_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def iter_padded_windows(size: int, padding: int = 0) -> Iterator[tuple[slice, slice]]:
    """Yield each bounded window as a slice with ``padding`` on both sides, and the unpadded slice relative to it."""
    for start in range(0, size, _WINDOW):
        left_padding = min(start, padding)
        yield slice(start - left_padding, start + _WINDOW + padding), slice(
            left_padding, left_padding + _WINDOW
        )


def map_texts(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF, in batches of bounded size."""

    def apply(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[bounds]) for bounds in batch_bounds(texts)]
        )
        release_memory()
        return results

    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()("text")


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit from 64 MB to 4 MB, unless it is already set explicitly.

    A task holds several off-heap copies of each batch. The batch size does not affect results.
    """
    if spark.conf.get(TRANSFER_SETTING, None) is None:
        spark.conf.set(TRANSFER_SETTING, _TRANSFER_SIZE)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Workers outlive their tasks and would otherwise hold it while idle."""
    pa.default_memory_pool().release_unused()


def owners(counts: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of contiguous groups."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its group, given the sizes of contiguous groups."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert the sizes of contiguous groups to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def combine_hashes(hashes: np.ndarray, *others: np.ndarray | int) -> np.ndarray:
    """Combine hashes element-wise into an order-dependent 64-bit hash."""
    for other in others:
        hashes = hashes * _GOLDEN_RATIO + np.asarray(other, np.uint64)
    return mix_hash(hashes)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span in eight-byte blocks. Spans must be non-empty."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    n_blocks = (ends - starts + 7) >> 3
    positions = np.repeat(starts, n_blocks) + 8 * positions_in_groups(n_blocks)
    remaining = np.repeat(ends, n_blocks) - positions
    block_hashes = combine_hashes(
        remaining.view(np.uint64),
        uint64_view[positions] & _FIRST_BYTES[np.minimum(remaining, 8)],
    )
    return np.diff(
        np.cumsum(block_hashes)[np.cumsum(n_blocks) - 1], prepend=np.uint64(0)
    )
