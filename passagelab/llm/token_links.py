"""Align two tokenizations of the same text by byte offset."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagelab.llm.encoding import Encoder
from passagelab.llm.token_counts import ENCODING_BATCH_BYTES

# Bit flags indicating which tokenizers have a token boundary at a byte offset.
_A, _B, _BOTH = 1, 2, 3
_GROUPS_PER_BATCH = 1 << 16


class AlignedText(NamedTuple):
    """One text's alignment: counts, serialized ``groups``, and distinct linked id ``pairs`` counted in ``repeats``.

    Each pair is packed into an int64, with tokenizer A's id in the upper 32 bits.
    """

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups: bytes = b""
    pairs: np.ndarray = np.empty(0, np.int64)
    repeats: np.ndarray = np.empty(0, np.int32)


class _PrefixSpaceTokenizer:
    """Tokenizer wrapper that ensures every text is encoded with a leading space."""

    def __init__(self, encoder: Encoder) -> None:
        self._encoder = encoder
        self.spellings = encoder.spellings()
        [(_, probe_ids)] = encoder.ids(pa.array(["a"]), ENCODING_BATCH_BYTES)
        self._prefix = "" if self.ends(probe_ids, b" a") is not None else " "

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        chunks = self._encoder.ids(
            pc.binary_join_element_wise(self._prefix, texts, ""), ENCODING_BATCH_BYTES
        )
        return (
            np.concatenate([ids for _, ids in group])
            for _, group in groupby(chunks, key=itemgetter(0))
        )

    def ends(self, ids: np.ndarray, content: bytes) -> np.ndarray | None:
        """Return each token's end offset, or None if the tokens do not decode exactly to ``content``."""
        _, offsets, data = self.spellings.take(ids).buffers()
        ends = np.frombuffer(offsets, np.int32, len(ids) + 1)
        return (
            ends[1:]
            if ends[-1] == len(content)
            and data[: len(content)].equals(pa.py_buffer(content))
            else None
        )


class Aligner:
    """Aligns the output of two byte-level or SentencePiece tokenizers, A and B."""

    def __init__(self, encoder_a: Encoder, encoder_b: Encoder) -> None:
        self._a = _PrefixSpaceTokenizer(encoder_a)
        self._b = _PrefixSpaceTokenizer(encoder_b)
        # Each id as an 8-byte decimal string. The last byte is reserved for a separator; padding is stripped later.
        self._digits = np.arange(
            max(len(self._a.spellings), len(self._b.spellings))
        ).astype("S8")

    def align(self, texts: pa.Array) -> Iterator[AlignedText]:
        """Yield each text's alignment, which is empty if the text is empty or either tokenizer cannot round-trip it."""
        texts = texts.cast(pa.string()).fill_null("")
        for text, ids_a, ids_b in zip(
            texts.cast(pa.binary()), self._a.ids(texts), self._b.ids(texts)
        ):
            boundaries = self._edges(b" " + text.as_py(), ids_a, ids_b)
            yield (
                AlignedText()
                if boundaries is None
                else self._describe(ids_a, ids_b, boundaries)
            )

    def _edges(
        self, content: bytes, ids_a: np.ndarray, ids_b: np.ndarray
    ) -> np.ndarray | None:
        """Return the flags at every token boundary. Each boundary ends one link: an overlap of an A and a B token."""
        ends_a = self._a.ends(ids_a, content)
        ends_b = self._b.ends(ids_b, content)
        if content == b" " or ends_a is None or ends_b is None:
            return None
        flags = np.zeros(len(content) + 1, np.uint8)
        flags[ends_a] = _A
        flags[ends_b] |= _B
        return flags[flags > 0]

    def _describe(
        self, ids_a: np.ndarray, ids_b: np.ndarray, boundaries: np.ndarray
    ) -> AlignedText:
        groups, pairs, pair_counts = [], [], []
        for batch in _iter_group_batches(ids_a, ids_b, boundaries):
            groups.append(self._spell_groups(*batch))
            distinct, counts = np.unique(_linked_pairs(*batch), return_counts=True)
            pairs.append(distinct)
            pair_counts.append(counts)
        if len(pairs) > 1:
            distinct, inverse = np.unique(np.concatenate(pairs), return_inverse=True)
            counts = np.bincount(inverse, np.concatenate(pair_counts))
        n_groups = len(ids_a) + len(ids_b) - len(boundaries)
        return AlignedText(
            len(ids_a),
            len(ids_b),
            n_groups,
            len(boundaries),
            b";".join(groups),
            distinct,
            counts.astype(np.int32),
        )

    def _spell_groups(
        self, ids_a: np.ndarray, ids_b: np.ndarray, boundaries: np.ndarray
    ) -> bytes:
        ends_group_a = boundaries[boundaries != _B] == _BOTH
        ends_group_b = boundaries[boundaries != _A] == _BOTH
        serialized = self._digits[np.concatenate([ids_a, ids_b])]
        separators = np.where(ends_group_a, ord("|"), ord(",")), np.where(
            ends_group_b, ord(";"), ord(",")
        )
        serialized.view(np.uint8)[7::8] = np.concatenate(separators)
        order = np.argsort(
            np.concatenate(
                [_exclusive_cumsum(ends_group_a), _exclusive_cumsum(ends_group_b)]
            ),
            kind="stable",
        )
        return serialized[order].tobytes().translate(None, b"\0")[:-1]


def _iter_group_batches(
    ids_a: np.ndarray, ids_b: np.ndarray, boundaries: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield token ids and boundaries in batches that hold a bounded number of complete groups."""
    for batch in np.split(
        boundaries,
        np.flatnonzero(boundaries == _BOTH)[_GROUPS_PER_BATCH:-1:_GROUPS_PER_BATCH] + 1,
    ):
        n_a = np.count_nonzero(batch != _B)
        n_b = np.count_nonzero(batch != _A)
        yield ids_a[:n_a], ids_b[:n_b], batch
        ids_a, ids_b = ids_a[n_a:], ids_b[n_b:]


def _linked_pairs(
    ids_a: np.ndarray, ids_b: np.ndarray, boundaries: np.ndarray
) -> np.ndarray:
    return (
        ids_a.astype(np.int64)[_exclusive_cumsum(boundaries != _B)] << 32
        | ids_b[_exclusive_cumsum(boundaries != _A)]
    )


def _exclusive_cumsum(flags: np.ndarray) -> np.ndarray:
    return np.cumsum(flags) - flags
