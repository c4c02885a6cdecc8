"""Tokenize text in size-balanced batches with a word cache, producing exactly the tokenizer library's ids.

Most tokenizers never form a token across a word boundary, so a text can be split there without changing its
ids. Long texts are split at these boundaries so that batches can be balanced by bytes. Each batch is then
split into words so that the library encodes only those missing from the worker's cache.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from passagelab.llm.batches import (
    TextBytes,
    batch_bounds,
    counts_to_offsets,
    owners,
    release_memory,
)

FOLDER_VARIABLE = "TOKENIZER_DIR"

_REMEMBERED_BYTES = 64 << 20
_LATIN_LETTERS = [letter for letter in map(chr, range(0x180)) if letter.isalpha()]
_LONG_WORD = 40
# Match a single space between visible characters. Byte 0x81 ends "▁", which SentencePiece reads as a space.
# The bytes immediately before and after the space must not both match non-ASCII whitespace.
_WIDE_SPACES = [
    space.encode() for space in map(chr, range(0x80, 0x3001)) if space.isspace()
]
_WIDE_SPACE_STARTS, _WIDE_SPACE_ENDS = (
    sorted({space[end] for space in _WIDE_SPACES}) for end in (0, -1)
)
_PLAIN_GAP = re.compile(
    rb"(?<=[^\x00-\x20\x81]) (?=[^\x00-\x20])(?!(?<=[%b] )[%b])"
    % (bytes(_WIDE_SPACE_ENDS), bytes(_WIDE_SPACE_STARTS))
)
# Match a vocabulary entry in which a space, in any common representation, follows a visible character.
_SPANS_A_GAP = re.compile(r"[^\s▁Ā-Ġ][ ▁Ġ]")
_PROBE = " It's 3.50 of the  day's\tpay:\n\n Éa, ΑΣ 語 語 (x) 'll á ́b ▁ 1 2\r\nend "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[FOLDER_VARIABLE], name)


class _SentencePieceBackend:
    def __init__(self, content: bytes) -> None:
        self._model = sentencepiece.SentencePieceProcessor(model_proto=content)

    def may_join_words(self) -> bool:
        return any(
            map(
                _SPANS_A_GAP.search,
                self._model.id_to_piece(list(range(len(self._model)))),
            )
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self._model.encode(texts, num_threads=1), pa.list_(pa.uint32()))

    def spellings(self) -> Iterator[bytes]:
        for token_id, piece in enumerate(
            self._model.id_to_piece(list(range(len(self._model))))
        ):
            is_byte = piece.startswith("<0x") and self._model.is_byte(token_id)
            yield (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace("▁", " ").encode()
            )


class _TokenizerJsonBackend:
    """Backend for ``tokenizers`` files. Normalising and pre-tokenizing take three times as long as the model, so
    words whose letters both steps map independently go straight to the model, ignoring trailing punctuation.
    """

    def __init__(self, content: bytes, specials_are_text: bool) -> None:
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.encode_special_tokens = specials_are_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = self._tokenizer.get_added_tokens_decoder().values()
        self._spellings = {
            ord(letter): spelling
            for letter in _LATIN_LETTERS
            if (spelling := self._spelling(letter))
        }
        punctuation = "".join(
            mark
            for mark in string.punctuation
            if self._pieces(f"aa{mark}") == ["aa", mark]
        )
        self._marks = punctuation if self._spellings else ""
        self._letters = "".join(map(chr, self._spellings))
        # A byte-level vocabulary treats the leading space as the word's first character.
        self._lead = " " if self._spellings and self._pieces(" aa") == ["Ġaa"] else ""
        self._spellings[ord(" ")] = "Ġ"

    def may_join_words(self) -> bool:
        is_unsplit = len(self._pieces("of the")) < 2
        return is_unsplit or any(
            token.rstrip or re.search(r"\s", token.content) for token in self._added
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        words = [
            word if self._is_plain(word := text.rstrip(self._marks)) else ""
            for text in texts
        ]
        suffixes = [text[len(word) :] for text, word in zip(texts, words)]
        ids_by_suffix = self._encode_fully(list(set(suffixes)))
        tokenize = self._tokenizer.model.tokenize
        ids = (
            (
                [token.id for token in tokenize(word.translate(self._spellings))]
                if word
                else []
            )
            for word in words
        )
        return pa.array(
            [
                prefix_ids + ids_by_suffix[suffix]
                for prefix_ids, suffix in zip(ids, suffixes)
            ],
            pa.list_(pa.uint32()),
        )

    def spellings(self) -> Iterator[bytes]:
        if not isinstance(self._tokenizer.decoder, tokenizers.decoders.ByteLevel):
            raise ValueError(
                "Only the entries of a byte-level vocabulary stand for bytes of the text"
            )
        # Visible bytes map to themselves. The rest are assigned code points in order, starting at 256.
        alphabet = set(tokenizers.pre_tokenizers.ByteLevel.alphabet())
        byte_by_code_point = dict(
            enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
        )
        for token_id in range(self._tokenizer.get_vocab_size()):
            yield self._tokenizer.id_to_token(token_id).translate(
                byte_by_code_point
            ).encode("latin-1", "replace")

    def _is_plain(self, word: str) -> bool:
        return word != self._lead and not word.removeprefix(self._lead).strip(
            self._letters
        )

    def _encode_fully(self, texts: list[str]) -> dict[str, list[int]]:
        # Passing the texts as one pre-tokenized sequence still encodes each independently, on a single thread.
        encoded = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        ids: dict[str, list[int]] = {text: [] for text in texts}
        for text_index, token_id in zip(encoded.word_ids, encoded.ids):
            ids[texts[text_index]].append(token_id)
        return ids

    def _spelling(self, letter: str) -> str | None:
        """Return the model's representation of a letter, or None if it may depend on the position in the word."""
        spelling = "".join(self._pieces(letter))
        probes = {
            f"a{letter}a": f"a{spelling}a",
            letter * _LONG_WORD: spelling * _LONG_WORD,
        }
        is_position_independent = all(
            self._pieces(word) == [piece] for word, piece in probes.items()
        )
        return (
            spelling
            if is_position_independent
            and not any(token.content[:1].isalpha() for token in self._added)
            else None
        )

    def _pieces(self, text: str) -> list[str]:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = text if normalizer is None else normalizer.normalize_str(text)
        return (
            [normalized]
            if pre_tokenizer is None
            else [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
        )


@dataclass(frozen=True)
class _SplitStrategy:
    """Defines where texts can be split, and whether the separating space is attached to the next word or dropped."""

    at_any_white_space: bool
    keeps_space: bool

    def words(self, texts: pa.Array) -> pa.ListArray:
        if self.at_any_white_space:
            return pc.ascii_split_whitespace(texts)
        data, offsets = TextBytes.of(texts)
        is_separator = (
            (data[1:-1] == 0x20)
            & (data[:-2] > 0x20)
            & (data[:-2] != 0x81)
            & (data[2:] > 0x20)
        )
        ambiguous = np.flatnonzero(is_separator & (data[2:] >= 0x80))
        is_separator[ambiguous] = ~(
            np.isin(data[ambiguous], _WIDE_SPACE_ENDS)
            & np.isin(data[ambiguous + 2], _WIDE_SPACE_STARTS)
        )
        is_split_point = np.pad(is_separator, 1)[: len(data)]
        is_split_point[offsets[1:] - 1] = True
        is_dropped = (
            is_split_point & (data != 0x20) if self.keeps_space else is_split_point
        )
        split_points = np.flatnonzero(is_split_point)
        bounds = np.append(
            0, split_points - counts_to_offsets(is_dropped[split_points])[:-1]
        ).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(split_points), pa.py_buffer(bounds), pa.py_buffer(data[~is_dropped])
        )
        return pa.ListArray.from_arrays(np.searchsorted(split_points, offsets), words)

    def parts(self, text: bytes, part_bytes: int) -> Iterator[bytes]:
        start = 0
        while separator := _PLAIN_GAP.search(text, start + part_bytes):
            yield text[start : separator.start()]
            start = separator.start() if self.keeps_space else separator.end()
        yield text[start:]


class Encoder:
    """A tokenizer with a bounded cache of encoded words.

    A split strategy is used only if no token can span words and splitting leaves a probe text's ids unchanged.
    If no strategy qualifies, texts are encoded without splitting.
    """

    def __init__(
        self, file_name: str, content: bytes, specials_are_text: bool = False
    ) -> None:
        is_json = not file_name.endswith(".model")
        self._library = (
            _TokenizerJsonBackend(content, specials_are_text)
            if is_json
            else _SentencePieceBackend(content)
        )
        self._spellings: pa.Array | None = None
        self._words = pa.chunked_array([], pa.string())
        self._ids = pa.chunked_array([], pa.list_(pa.uint32()))
        strategies = (
            _SplitStrategy(True, False),
            _SplitStrategy(False, False),
            _SplitStrategy(False, True),
        )
        self._cutting = (
            None
            if self._library.may_join_words()
            else next(filter(self._keeps_ids, strategies), None)
        )

    def lengths(self, texts: pa.Array, batch_bytes: int) -> np.ndarray:
        """Count the tokens in each text without assembling its id sequence."""
        totals = np.zeros(len(texts), np.int64)
        for rows, parts in self._balanced_batches(texts, batch_bytes):
            bounds, codes, ids = self._encode_words(parts)
            np.add.at(
                totals,
                rows,
                np.diff(
                    counts_to_offsets(ids.value_lengths().to_numpy()[codes])[bounds]
                ),
            )
        return totals

    def ids(
        self, texts: pa.Array, batch_bytes: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each text's index and token ids, in order. A long text is yielded in several parts."""
        for rows, parts in self._balanced_batches(texts, batch_bytes):
            bounds, codes, ids = self._encode_words(parts)
            expanded_ids = ids.take(codes)
            split_points = expanded_ids.offsets.to_numpy()[bounds[1:-1]]
            yield from zip(
                rows.tolist(), np.split(expanded_ids.values.to_numpy(), split_points)
            )

    def spellings(self) -> pa.Array:
        """Return the byte sequence for each token id."""
        if self._spellings is None:
            self._spellings = pa.array(self._library.spellings(), pa.binary())
        return self._spellings

    def _keeps_ids(self, strategy: _SplitStrategy) -> bool:
        words = strategy.words(pa.array([_PROBE])).flatten().to_pylist()
        return (
            self._library.encode(words)
            .flatten()
            .equals(self._library.encode([_PROBE]).flatten())
        )

    def _balanced_batches(
        self, texts: pa.Array, batch_bytes: int
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        # Splitting copies the texts, so process one batch at a time.
        for batch_slice in batch_bounds(texts, batch_bytes):
            rows, parts = self._cut_long_texts(
                texts[batch_slice].cast(pa.string()).fill_null(""),
                max(1, batch_bytes // 8),
            )
            yield from (
                (batch_slice.start + rows[bounds], parts[bounds])
                for bounds in batch_bounds(parts, batch_bytes)
            )
            release_memory()

    def _cut_long_texts(
        self, texts: pa.Array, part_bytes: int
    ) -> tuple[np.ndarray, pa.Array]:
        if (
            self._cutting is None
            or pc.max(pc.binary_length(texts)).as_py() <= part_bytes
        ):
            return np.arange(len(texts)), texts
        parts_per_text = [
            list(self._cutting.parts(text, part_bytes))
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        return owners(np.array([*map(len, parts_per_text)])), pa.array(
            chain.from_iterable(parts_per_text), pa.string()
        )

    def _encode_words(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, pa.ListArray]:
        """Return each text's word offset, each word's dictionary index, and the token ids of the distinct words."""
        if self._cutting is None:
            return (
                np.arange(len(texts) + 1),
                np.arange(len(texts)),
                self._call_library(texts),
            )
        words = self._cutting.words(texts)
        dict_encoded = words.flatten().dictionary_encode()
        return (
            words.offsets.to_numpy(),
            dict_encoded.indices.to_numpy(),
            self._look_up(dict_encoded.dictionary),
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words. Cache misses are appended as a new chunk to avoid copying the cache."""
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Frequent words are cached early, so evict the newer half.
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._ids) // 2],
            )
        input_indices = pc.index_in(self._words, value_set=words)
        hit_indices = input_indices.drop_null().to_numpy()
        id_chunks = self._ids.filter(input_indices.is_valid()).chunks
        take_indices = np.full(len(words), -1)
        take_indices[hit_indices] = np.arange(len(hit_indices))
        new_words = words.filter(take_indices < 0)
        if len(new_words):
            take_indices[take_indices < 0] = len(hit_indices) + np.arange(
                len(new_words)
            )
            id_chunks.append(self._call_library(new_words))
            self._words = pa.chunked_array([*self._words.chunks, new_words])
            self._ids = pa.chunked_array([*self._ids.chunks, id_chunks[-1]])
        return (
            pa.chunked_array(id_chunks, self._ids.type)
            .combine_chunks()
            .take(take_indices)
        )

    def _call_library(self, texts: pa.Array) -> pa.ListArray:
        return pa.concat_arrays(
            [
                self._library.encode(texts[bounds].to_pylist())
                for bounds in batch_bounds(texts)
            ]
        )


def distribute_encoder(
    spark: SparkSession, path: str, specials_are_text: bool = False
) -> Callable[[], Encoder]:
    """Broadcast a SentencePiece ``.model`` or a ``tokenizers`` JSON file from the driver to the executors.

    Call the returned function in a task to get the worker's encoder, whose word cache persists across tasks.
    SentencePiece always treats special token strings as plain text; ``tokenizers`` needs ``specials_are_text``.
    """
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_worker_encoder() -> Encoder:
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(
                path, worker_state["content"], specials_are_text
            )
        return worker_state["encoder"]

    return get_worker_encoder
