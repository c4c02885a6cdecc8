"""Blocked Bloom filters, one per word length, for testing single-character edits against a vocabulary.

Words use a polynomial hash of their code points, so an edit's hash is derived in constant time without building
the edited string. Each key sets one bit in each of the eight lanes of a single block, which is one cache line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagelab.llm.batches import (
    combine_hashes,
    mix_hash,
    counts_to_offsets,
    owners,
    positions_in_groups,
)

N_LANES = 8
BLOCK_BYTES = 8 * N_LANES

# Any odd number works; this is the multiplier of Knuth's 64-bit linear congruential generator.
_HASH_BASE = np.uint64(6364136223846793005)
_SHARD_LENGTH_BITS = 6


class WordBatch:
    """Non-empty words flattened into ``letters``, each with a word index (``owner``) and position (``place``)."""

    def __init__(self, words: pa.Array) -> None:
        self.lengths = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.letters = np.frombuffer(
            "".join(words.to_pylist()).encode("utf-32-le"), "<u4"
        ).astype(np.uint64)
        self.owner, self.place = owners(self.lengths), positions_in_groups(self.lengths)
        self._weights = np.cumprod(np.full(self.lengths.max(), _HASH_BASE))[self.place]
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self.letters * self._weights)]
        )
        self._bounds = counts_to_offsets(self.lengths)
        self.hashes = np.diff(self._sums[self._bounds])

    def without(self, indices: np.ndarray) -> np.ndarray:
        """For each letter index, return the hash of its word with that letter deleted."""
        suffix = (
            self._sums[self._bounds[self.owner[indices] + 1]] - self._sums[indices + 1]
        )
        return (
            self._sums[indices]
            - self._sums[self._bounds[self.owner[indices]]]
            + suffix * np.uint64(pow(int(_HASH_BASE), -1, 2**64))
        )

    def replaced(self, indices: np.ndarray, letter: str) -> np.ndarray:
        """For each letter index, return the hash of its word with ``letter`` substituted at that position."""
        return (
            self.hashes[self.owner[indices]]
            + (np.uint64(ord(letter)) - self.letters[indices]) * self._weights[indices]
        )


def shard_for_lengths(lengths: np.ndarray) -> np.ndarray:
    """Map each length to its shard's minimum length. From 64 up, nearby lengths share a shard, for under 900 in total."""
    dropped_bits = np.maximum(np.frexp(lengths)[1] - _SHARD_LENGTH_BITS, 0)
    return lengths >> dropped_bits << dropped_bits


class FilterLayout(NamedTuple):
    """The non-empty ``shards`` in ascending order, and the ``offsets`` that delimit each shard's blocks."""

    shards: np.ndarray
    offsets: np.ndarray

    def extents(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first block and block count of each length's filter. The count is 0 for an empty shard."""
        target_shards = shard_for_lengths(lengths)
        start, end = (
            self.offsets[np.searchsorted(self.shards, target_shards, side)]
            for side in ("left", "right")
        )
        return start, end - start

    def lengths_in(self, blocks: range) -> tuple[int, int]:
        """Return lower and upper bounds on the word lengths whose filters overlap ``blocks``."""
        lowest, highest = self.shards[
            np.searchsorted(self.offsets, [blocks[0], blocks[-1]], "right") - 1
        ].tolist()
        return lowest, highest + (highest >> (_SHARD_LENGTH_BITS - 1))

    def marks(self, words: WordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each word's block index and its bitmask for each lane."""
        bit_hashes = combine_hashes(words.hashes, 1)
        return _block(words.hashes, *self.extents(words.lengths)), [
            _lane_bitmask(bit_hashes, lane) for lane in range(N_LANES)
        ]


@dataclass(frozen=True)
class BloomFilters:
    """A slice of a layout's filter ``blocks``, starting at ``first_block``. Keys in other blocks are rejected."""

    layout: FilterLayout
    first_block: int
    blocks: np.ndarray

    def passing_edits(
        self, words: WordBatch, alphabet: str
    ) -> Iterator[tuple[np.ndarray, str]]:
        """Yield (letter indices, replacement) for edits that may give a vocabulary word, using '' for deletions.

        Each pair of words one edit apart is generated once: from the longer word, or from the one whose letter is
        later in ``alphabet``. With frequent letters first, most positions have few substitutions to test.
        """
        start, n_blocks = self.layout.extents(words.lengths - 1)
        starts_run = (words.place == 0) | (words.letters != np.roll(words.letters, 1))
        indices = np.flatnonzero(starts_run & (n_blocks[words.owner] > 0))
        yield indices[
            self._passing(
                words.without(indices),
                start[words.owner[indices]],
                n_blocks[words.owner[indices]],
            )
        ], ""

        start, n_blocks = self.layout.extents(words.lengths)
        indices = np.arange(len(words.letters))
        for letter in alphabet:
            indices = indices[words.letters[indices] != ord(letter)]
            if not len(indices):
                return
            yield indices[
                self._passing(
                    words.replaced(indices, letter),
                    start[words.owner[indices]],
                    n_blocks[words.owner[indices]],
                )
            ], letter

    def _passing(
        self, hashes: np.ndarray, start: np.ndarray, n_blocks: np.ndarray
    ) -> np.ndarray:
        blocks = _block(hashes, start, n_blocks) - self.first_block
        bit_hashes = combine_hashes(hashes, 1)
        candidates = np.flatnonzero((blocks >= 0) & (blocks < len(self.blocks)))
        for lane in range(N_LANES):
            candidates = candidates[
                self.blocks[blocks[candidates], lane]
                & _lane_bitmask(bit_hashes[candidates], lane)
                != 0
            ]
        return candidates


def _block(hashes: np.ndarray, start: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
    return start + (mix_hash(hashes) >> np.uint64(1)).view(np.int64) % n_blocks


def _lane_bitmask(bit_hashes: np.ndarray, lane: int) -> np.ndarray:
    return np.uint64(1) << (bit_hashes >> np.uint64(6 * lane) & np.uint64(63))
