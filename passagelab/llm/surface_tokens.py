"""Tokenize text into words, numbers and punctuation, with shape features for the quality and PII models."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np

from passagelab.llm.batches import TextBytes, hash_spans, iter_padded_windows

# A word's shape is a bitmask of the byte classes it contains. A punctuation mark's shape is MARK plus its byte value.
LOWER = 1
UPPER = 2
DIGIT = 4
NON_ASCII = 8
MARK = 128


def _shape_of_byte(byte: int) -> int:
    char_classes = {
        " \t\r\v\f": 0,
        string.ascii_lowercase: LOWER,
        string.ascii_uppercase: UPPER,
        string.digits: DIGIT,
    }
    default = NON_ASCII if byte >= 0x80 else MARK + byte
    return next(
        (shape for chars, shape in char_classes.items() if chr(byte) in chars), default
    )


_SHAPES = bytes(map(_shape_of_byte, range(256)))


class SurfaceTokens(NamedTuple):
    """Parallel arrays of each token's text index, byte span, shape and ASCII case-insensitive hash."""

    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    shapes: np.ndarray
    hashes: np.ndarray

    def part(self, span: slice) -> SurfaceTokens:
        """Return the tokens in ``span``."""
        return SurfaceTokens(*(column[span] for column in self))

    def neighbours(self, values: np.ndarray, offset: int) -> np.ndarray:
        """Return the value ``offset`` positions after each token in the same text, or 0 if out of bounds."""
        head = slice(-abs(offset))
        tail = slice(abs(offset), None)
        dst, src = (head, tail) if offset > 0 else (tail, head)
        shifted = np.zeros_like(values)
        np.copyto(shifted[dst], values[src], where=self.texts[dst] == self.texts[src])
        return shifted


def extract_surface_tokens(encoded: TextBytes) -> SurfaceTokens:
    """Tokenize into alphanumeric runs and individual punctuation marks or newlines. Every text ends in a newline."""
    starts, ends, shapes = _spans_and_shapes(encoded.data)
    hashes = np.empty(len(starts), np.uint64)
    for window, _ in iter_padded_windows(len(starts)):
        offset = starts[window.start]
        lowercased = np.frombuffer(
            encoded.data[offset : ends[window][-1]].tobytes().lower(), np.uint8
        )
        hashes[window] = hash_spans(
            lowercased, starts[window] - offset, ends[window] - offset
        )
    return SurfaceTokens(
        encoded.text_at(starts).astype(np.int32), starts, ends, shapes, hashes
    )


def _spans_and_shapes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shapes = np.frombuffer(data.tobytes().translate(_SHAPES), np.uint8)
    in_word = (shapes > 0) & (shapes < MARK)
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])
    starts = np.flatnonzero((shapes > 0) & ~continues_word[:-1]).astype(np.int32)
    ends = np.flatnonzero((shapes > 0) & ~continues_word[1:]).astype(np.int32) + 1
    return starts, ends, np.bitwise_or.reduceat(shapes, starts)
