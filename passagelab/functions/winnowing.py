"""Winnowed fingerprints of texts (Schleimer et al., SIGMOD 2003), for use inside tasks.

Of every window of consecutive byte n-grams, the lowest hash is a fingerprint. Each window of a passage is also a
window of any text that contains it, so that text has all the passage's fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

# Up to this many bytes, a passage has one fingerprint, which spells it out and so proves that a text contains it.
EXACT_BYTES = 7

# For each scale, which is the shortest passage that it serves, the bytes in an n-gram and the n-grams in a window.
_SHAPES = {8: (8, 1), 15: (8, 8), 31: (16, 16), 63: (32, 32)}
SCALES = [*range(EXACT_BYTES + 1), *_SHAPES]

_PIECE_BYTES = 1 << 18
# 2⁶⁴ over the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def fingerprints(text: bytes, scales: Iterable[int]) -> np.ndarray:
    """The distinct fingerprints of a text at some ``scales``. The top byte of each is its scale."""
    found = [
        np.unique(_winnow(text[start : start + _PIECE_BYTES + scale], scale))
        | np.uint64(scale << 56)
        for scale in scales
        for start in range(0, len(text) - scale + 1, _PIECE_BYTES)
    ]
    return np.unique(np.concatenate([np.empty(0, np.uint64), *found])).view(np.int64)


def _winnow(piece: bytes, scale: int) -> np.ndarray:
    eight_bytes_at = np.ndarray(len(piece) + 1, "<u8", piece + bytes(8), strides=(1,))
    if scale <= EXACT_BYTES:
        return eight_bytes_at[: len(piece) - scale + 1] & np.uint64(
            (1 << 8 * scale) - 1
        )

    ngram_bytes, window = _SHAPES[scale]
    hashes = np.zeros(len(piece) - ngram_bytes + 1, np.uint64)
    for offset in range(0, ngram_bytes, 8):
        hashes = (
            hashes
            ^ hashes >> np.uint64(32)
            ^ eight_bytes_at[offset : offset + len(hashes)]
        ) * _HASH_FACTOR
    for doubling in range(window.bit_length() - 1):
        hashes = np.minimum(hashes[: -(1 << doubling)], hashes[1 << doubling :])
    return hashes[np.append(True, hashes[1:] != hashes[:-1])] >> np.uint64(8)
