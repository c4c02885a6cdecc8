"""The tokens of a whole Arrow batch of texts as integer arrays, for embedders that run inside a task."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagelab.functions.memory import map_text_slices
from passagelab.functions.text import tokenize

# Lower-cases ASCII letters and turns all other ASCII but the digits into spaces.
_FOLDED_BYTES = bytes(
    ord(chr(b).lower() if chr(b).isalnum() else " ") for b in range(128)
) + bytes(range(128, 256))


class TokenBatch(NamedTuple):
    """The distinct ``words`` of a batch, and for each token occurrence its text and its word."""

    words: pa.Array
    text_of: np.ndarray
    word_of: np.ndarray


def map_distinct_texts(
    texts: pa.Array, compute: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """``compute(texts)`` for a function of each text alone, which sees a repeated text, or null, only once.

    Chunkings that share a scan cut most short documents alike, so such a batch is full of repeats.
    """
    encoded = texts.dictionary_encode(null_encoding="encode")
    distinct = encoded.dictionary
    return map_text_slices(distinct, lambda some: compute(distinct[some])).take(
        encoded.indices
    )


def distinct_words(texts: pa.Array) -> pa.Array:
    """Every token of the texts once."""
    return map_text_slices(
        texts, lambda some: tokenize_batch(texts[some]).words
    ).unique()


def tokenize_batch(texts: pa.Array) -> TokenBatch:
    """The tokens of all texts; null has none.

    Arrow cuts at ASCII white space and punctuation, and only the distinct stretches with other characters go through
    the token pattern. That is several times faster than matching every token and sending the lists to the task.
    """
    stretches = pc.ascii_split_whitespace(_normalize_ascii(texts))
    occurrences = pc.list_flatten(stretches).dictionary_encode()
    token_lists = _token_lists(occurrences.dictionary.cast(pa.string()))
    words = token_lists.flatten().dictionary_encode()
    per_stretch = pa.ListArray.from_arrays(token_lists.offsets, words.indices).take(
        occurrences.indices
    )
    text_of = pc.list_parent_indices(stretches).take(
        pc.list_parent_indices(per_stretch)
    )
    return TokenBatch(
        words.dictionary, text_of.to_numpy(), per_stretch.flatten().to_numpy()
    )


def _normalize_ascii(texts: pa.Array) -> pa.Array:
    """Texts with the same tokens and fewer distinct stretches."""
    # A copy of a slice has buffers that hold its own texts only.
    validity, offsets, data = pa.concat_arrays([texts]).buffers()
    encoded = data.to_pybytes()
    buffers = [validity, offsets, pa.py_buffer(encoded.translate(_FOLDED_BYTES))]
    folded = pa.Array.from_buffers(texts.type, len(texts), buffers)
    # Sigma is the one letter whose lower case depends on what surrounds it, punctuation included.
    return (
        pc.if_else(pc.match_substring(texts, "Σ"), texts, folded)
        if "Σ".encode() in encoded
        else folded
    )


def _token_lists(stretches: pa.Array) -> pa.Array:
    is_word = pc.ascii_is_alnum(stretches).to_numpy(zero_copy_only=False)
    words = pc.ascii_lower(stretches.filter(is_word))
    single = pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32), words)
    others = pa.array(
        [tokenize(stretch) for stretch in stretches.filter(~is_word).to_pylist()],
        single.type,
    )
    places = np.where(is_word, np.cumsum(is_word), len(words) + np.cumsum(~is_word)) - 1
    return pa.concat_arrays([single, others]).take(places)
