"""Task-side operations on batches of texts: word shingling, MinHash sketches and exact Jaccard similarity."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from passagelab.functions.matrices import run_starts
from passagelab.llm.batches import (
    TextBytes,
    batch_bounds,
    combine_hashes,
    hash_spans,
    map_texts,
    mix_hash,
    counts_to_offsets,
    owners,
    positions_in_groups,
    true_runs,
)

# Number of MinHash values per signature. Each is truncated to its low bytes, which represent the sampled shingle.
SIGNATURE_TOKENS = 128
TOKEN_BYTES = 2
SKETCH_SCHEMA = "set_digest binary, n_shingles bigint, signature binary"

_TOKEN_TYPE = f"<u{TOKEN_BYTES}"
_PERMUTATIONS = mix_hash(np.arange(1, SIGNATURE_TOKENS + 1, dtype=np.uint64)).astype(
    np.uint32
) | np.uint32(1)
_SHINGLES_PER_MATMUL = 2048


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's lowercased ``n_words``-word shingles.

    Words are split on ASCII whitespace. A text with fewer words, including an empty one, yields a single shingle.
    """
    return [
        shingles
        for bounds in batch_bounds(texts)
        for shingles in _hash_shingle_batch(texts[bounds], n_words)
    ]


def shingle_column(n_words: int) -> Column:
    """Return an array column that applies :func:`compute_shingle_sets` to the ``text`` column."""

    def shingle_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hashes.view("int64") for hashes in compute_shingle_sets(texts, n_words)],
            pa.list_(pa.int64()),
        )

    return map_texts(shingle_texts, "array<bigint>")


def compute_minhash_sketches(texts: pa.Array, n_words: int) -> pa.StructArray:
    """Return the digest, size and MinHash signature of each text's shingle set."""
    sets = compute_shingle_sets(texts, n_words)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets).astype(np.uint32)
    starts = counts_to_offsets(sizes)[:-1]
    minhashes = np.column_stack(
        [np.minimum.reduceat(shingles * factor, starts) for factor in _PERMUTATIONS]
    )
    digests = [hashlib.sha256(shingles).digest()[:16] for shingles in sets]
    signatures = [signature.tobytes() for signature in minhashes.astype(_TOKEN_TYPE)]
    return pa.StructArray.from_arrays(
        [digests, sizes, signatures], ["set_digest", "n_shingles", "signature"]
    )


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Decode binary signatures into a matrix of tokens with one row per signature."""
    return np.frombuffer(b"".join(signatures.to_pylist()), _TOKEN_TYPE).reshape(
        -1, SIGNATURE_TOKENS
    )


def jaccard_matrix(sets: list[np.ndarray], left: slice, right: slice) -> np.ndarray:
    """Compute the exact Jaccard similarity between each ``left`` set and every other ``right`` set.

    Shingles that occur only once cannot be shared and are skipped, so self-similarities are not meaningful. The
    rest become columns of an indicator matrix, and a matrix product gives all intersection sizes at once.
    Near-duplicates need few columns, regardless of how many sets there are.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    counts = np.diff(run_starts(shingles[order]), append=len(order))
    set_indices = owners(sizes)[order[np.repeat(counts > 1, counts)]]
    counts = counts[counts > 1]
    offsets = counts_to_offsets(counts)

    intersections = np.zeros((len(sizes[left]), len(sizes[right])))
    for start in range(0, len(counts), _SHINGLES_PER_MATMUL):
        stop = min(start + _SHINGLES_PER_MATMUL, len(counts))
        indicators = np.zeros((len(sets), stop - start), np.float32)
        indicators[
            set_indices[offsets[start] : offsets[stop]], owners(counts[start:stop])
        ] = 1
        intersections += indicators[left] @ indicators[right].T
    return intersections / (sizes[left, None] + sizes[right] - intersections)


def _hash_shingle_batch(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    encoded = TextBytes.of(pc.utf8_lower(texts))
    data = encoded.data
    starts, ends = true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    counts = np.diff(np.searchsorted(starts, encoded.offsets))
    # Zero-pad each text's word hashes so that a short text still yields one full shingle.
    offsets = counts_to_offsets(counts + n_words)
    word_hashes = np.zeros(offsets[-1] + n_words, np.uint64)
    word_hashes[np.repeat(offsets[:-1], counts) + positions_in_groups(counts)] = (
        hash_spans(data, starts, ends)
    )
    shingles = combine_hashes(
        *(word_hashes[shift : shift + offsets[-1]] for shift in range(n_words)), n_words
    )
    n_shingles = np.maximum(counts - n_words + 1, 1)
    sorted_hashes = (
        np.sort(shingles[offset : offset + n])
        for offset, n in zip(offsets.tolist(), n_shingles.tolist())
    )
    return [hashes[run_starts(hashes)] for hashes in sorted_hashes]
