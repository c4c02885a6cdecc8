"""Helpers that bound Python worker memory regardless of the number of rows processed."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagelab.functions.matrices import run_starts

# Splitting or tokenising needs about ten times the input size in memory, so texts are processed in slices.
MAX_TEXT_SLICE_BYTES = 2 << 20
# Per-row overhead, which also bounds the size of a slice of empty texts.
_ROW_BYTES = 64


def text_slices(texts: pa.Array) -> list[slice]:
    """Return one or more consecutive slices, each exceeding ``MAX_TEXT_SLICE_BYTES`` by at most one text."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    boundaries = run_starts((np.cumsum(sizes) - sizes) // MAX_TEXT_SLICE_BYTES)[
        1:
    ].tolist()
    return list(map(slice, [0, *boundaries], [*boundaries, len(texts)]))


def map_text_slices(texts: pa.Array, func: Callable[[slice], pa.Array]) -> pa.Array:
    """Apply ``func`` to each slice from :func:`text_slices` and concatenate the results."""
    results = pa.concat_arrays([func(text_slice) for text_slice in text_slices(texts)])
    release_memory()
    return results


def release_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system.

    Workers are reused across tasks and stages, so each would otherwise retain the peak memory of its largest task.
    """
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
