"""Detect and mask personal data (PII) with validated patterns and a skip-chain tagger.

Pattern matches are always kept and serve as evidence for the tagger. The tagger labels every token of every
text and adds what the patterns miss: mistyped numbers, credentials, names, and later mentions with no context
cue. The model has a fixed size, so tagging is a single narrow transformation with no shuffle.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.functions.matrices import run_starts
from passagelab.llm.batches import (
    TextBytes,
    batch_bounds,
    combine_hashes,
    map_texts,
    iter_padded_windows,
)
from passagelab.llm.documents import text_or_empty, with_derived_columns
from passagelab.llm.personal_patterns import (
    MAY_HAVE_CHECKED_SPAN,
    MAY_HAVE_HEURISTIC_SPAN,
    Span,
    checked_spans,
    sort_spans,
    find_heuristic_spans,
)
from passagelab.llm.sampling import SampleBound, draw_sample
from passagelab.llm.skip_chain import UNKNOWN, SkipChain, TokenGraph, fit_skip_chain
from passagelab.llm.surface_tokens import (
    DIGIT,
    MARK,
    UPPER,
    SurfaceTokens,
    extract_surface_tokens,
)

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
TAGGER_SAMPLE = SampleBound(800, 2 << 20)

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)
_OUTSIDE_LABEL = 0
_FEATURE_BITS = 16
_TRAINING_BATCH_BYTES = 32 << 10
_TRAINING_STEP_TOKENS = 8192
_TRAINING_PASSES = 3
_MIN_TRAINING_STEPS = 100
_MAX_LENGTH_FEATURE = 24
_MIN_TIED_TOKEN_LENGTH = 3
_CONTEXT_TOKENS = 3


class _TaggingBatch:
    """A batch of tokenized texts, with conversions between token labels and code point spans."""

    def __init__(self, texts: pa.Array) -> None:
        encoded = TextBytes.of(texts)
        self.tokens = extract_surface_tokens(encoded)
        self._bounds = np.searchsorted(self.tokens.starts, encoded.offsets)
        self._text_offsets = encoded.offsets
        self._continuation_bytes = np.flatnonzero(encoded.data & 0xC0 == 0x80)

    def graph(self) -> TokenGraph:
        """Build token features, plus skip edges between capitalised words and numbers that match case-insensitively."""
        tokens = self.tokens
        shift = self.tokens.neighbours
        is_attached = (shift(tokens.ends, -1) == tokens.starts) & (
            shift(tokens.shapes, -1) > 0
        )
        is_line_end = tokens.shapes == MARK + ord("\n")
        segment_ids = np.cumsum(
            ~is_attached | is_line_end | shift(is_line_end, -1), dtype=np.int32
        )
        has_at_sign = np.zeros(segment_ids[-1] + 1, bool)
        has_at_sign[segment_ids[tokens.shapes == MARK + ord("@")]] = True
        in_address = has_at_sign[segment_ids]
        features = np.hstack(
            [
                _extract_features(
                    tokens.part(padded), is_attached[padded], in_address[padded]
                )[:, unpadded]
                for padded, unpadded in iter_padded_windows(
                    len(segment_ids), _CONTEXT_TOKENS
                )
            ]
        )

        is_long_word = (tokens.shapes < MARK) & (
            tokens.ends - tokens.starts >= _MIN_TIED_TOKEN_LENGTH
        )
        mentions = np.flatnonzero(
            is_long_word & ((tokens.shapes & (UPPER | DIGIT) > 0) | in_address)
        )
        mentions = mentions[np.argsort(tokens.hashes[mentions], kind="stable")]
        earlier, later = mentions[:-1], mentions[1:]
        is_skip_edge = (tokens.hashes[earlier] == tokens.hashes[later]) & (
            tokens.texts[earlier] == tokens.texts[later]
        )
        return TokenGraph(
            features, self._bounds[1:-1], earlier[is_skip_edge], later[is_skip_edge]
        )

    def labels(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str], default_label: int
    ) -> np.ndarray:
        """Label each token in a span with the 1-based index of its kind, or the outside label for an unlisted kind."""
        labels = np.full(len(self.tokens.starts), default_label, np.int16)
        for text_index in (
            index for index, text_spans in enumerate(spans) if text_spans
        ):
            token_slice = slice(self._bounds[text_index], self._bounds[text_index + 1])
            starts, ends = (
                self._code_points(text_index, offsets[token_slice])
                for offsets in (self.tokens.starts, self.tokens.ends)
            )
            for kind, start, end in spans[text_index]:
                overlapping = slice(
                    np.searchsorted(ends, start, "right"), np.searchsorted(starts, end)
                )
                labels[token_slice][overlapping] = (
                    1 + kinds.index(kind) if kind in kinds else _OUTSIDE_LABEL
                )
        return labels

    def spans(self, labels: np.ndarray, kinds: Sequence[str]) -> list[list[Span]]:
        """Convert runs of tokens with the same label to spans for each text, skipping punctuation-only runs."""
        labels = labels.copy()
        labels[self._bounds[1:] - 1] = _OUTSIDE_LABEL
        spans_by_text: list[list[Span]] = [[] for _ in self._bounds[1:]]
        runs = run_starts(labels)
        for run in np.flatnonzero(labels[runs] != _OUTSIDE_LABEL):
            start, stop = runs[run], runs[run + 1]
            if (self.tokens.shapes[start:stop] < MARK).any():
                text_index = self.tokens.texts[start]
                offsets = self._code_points(
                    text_index,
                    np.array([self.tokens.starts[start], self.tokens.ends[stop - 1]]),
                )
                spans_by_text[text_index].append(
                    Span(kinds[labels[start] - 1], *offsets.tolist())
                )
        return spans_by_text

    def _code_points(self, text: int, positions: np.ndarray) -> np.ndarray:
        byte_offsets = np.append(positions, self._text_offsets[text])
        code_point_offsets = byte_offsets - np.searchsorted(
            self._continuation_bytes, byte_offsets
        )
        return code_point_offsets[:-1] - code_point_offsets[-1]


def _extract_features(
    tokens: SurfaceTokens, is_attached: np.ndarray, in_address: np.ndarray
) -> np.ndarray:
    shift = tokens.neighbours
    has_digit = (tokens.shapes < MARK) & (tokens.shapes & DIGIT > 0)
    # Token length is informative for numbers but not for words.
    form = combine_hashes(
        tokens.shapes,
        np.minimum(tokens.ends - tokens.starts, _MAX_LENGTH_FEATURE) * has_digit,
        is_attached,
    )
    prev_form = shift(form, -1)
    next_form = shift(form, 1)
    templates = [
        (in_address,),
        (prev_form,),
        (next_form,),
        (prev_form, shift(form, -2)),
        (next_form, shift(form, 2)),
        (prev_form, next_form, in_address),
        *((shift(tokens.hashes, offset),) for offset in range(-_CONTEXT_TOKENS, 0)),
    ]
    hashes = (
        combine_hashes(form, *parts, template_id)
        for template_id, parts in enumerate(templates)
    )
    return np.array(
        [
            (values >> np.uint64(64 - _FEATURE_BITS)).astype(np.uint16)
            for values in hashes
        ]
    )


@dataclass(frozen=True)
class Tagger:
    """A fitted tagger for the given ``kinds`` of personal data; see :func:`train_tagger`."""

    kinds: list[str]
    field: SkipChain

    def find(self, texts: pa.Array) -> tuple[list[list[Span]], list[list[Span]]]:
        """Return two per-text lists: the validated spans, and the validated and predicted spans combined."""
        candidate_mask = pc.match_substring_regex(
            texts, MAY_HAVE_CHECKED_SPAN
        ).to_pylist()
        validated = [
            checked_spans(texts[row].as_py()) if is_candidate else []
            for row, is_candidate in enumerate(candidate_mask)
        ]
        batch = _TaggingBatch(texts)
        known_labels = batch.labels(validated, self.kinds, UNKNOWN)
        marginals = self.field.marginals(batch.graph(), known_labels)
        is_predicted = (known_labels == UNKNOWN) & (marginals[_OUTSIDE_LABEL] < 0.5)
        marginals[_OUTSIDE_LABEL] = 0
        labels = np.full_like(known_labels, _OUTSIDE_LABEL)
        labels[is_predicted] = marginals[:, is_predicted].argmax(axis=0)
        return validated, [
            sort_spans(matched + predicted)
            for matched, predicted in zip(validated, batch.spans(labels, self.kinds))
        ]


def train_tagger(
    labelled: DataFrame, sample_bound: SampleBound = TAGGER_SAMPLE
) -> Tagger:
    """Fit a tagger on a bounded sample of rows with ``text`` and ``spans`` (kind, start, end).

    The sample is balanced so that half of its texts have spans. Null spans and spans with a null field are
    ignored. If there are no spans at all, the tagger adds nothing to the pattern matches.
    """
    spans = F.coalesce(F.col("spans").cast(SPANS_SCHEMA), F.array())
    rows = labelled.select(
        text_or_empty().alias("text"),
        spans.alias("spans"),
        (F.array_size(spans) > 0).alias("has_any"),
    )
    examples = draw_sample(rows, sample_bound, balance="has_any")
    gold_spans = [
        [Span(**span) for span in text_spans if span and None not in span.values()]
        for text_spans in examples["spans"].to_pylist()
    ]
    return fit_tagger(examples["text"].combine_chunks(), gold_spans)


def bootstrap_tagger(
    docs: DataFrame, sample_bound: SampleBound = TAGGER_SAMPLE
) -> Tagger:
    """Fit a tagger with weak supervision, using heuristic rules to label a bounded sample of the documents."""
    # Unlike Spark's regex engine, Arrow matches all alternatives of the pattern in a single pass.
    is_candidate = map_texts(
        lambda texts: pc.match_substring_regex(texts, MAY_HAVE_HEURISTIC_SPAN),
        "boolean",
    )
    rows = docs.select(text_or_empty().alias("text")).withColumn(
        "is_promising", is_candidate
    )
    texts = draw_sample(rows, sample_bound, balance="is_promising")[
        "text"
    ].combine_chunks()
    return fit_tagger(texts, [find_heuristic_spans(text) for text in texts.to_pylist()])


def fit_tagger(texts: pa.Array, spans: Sequence[Sequence[Span]]) -> Tagger:
    """Fit a tagger on in-memory texts given in random order."""
    kinds = sorted({span.kind for text_spans in spans for span in text_spans})
    examples = []
    for bounds in batch_bounds(texts, _TRAINING_BATCH_BYTES):
        batch = _TaggingBatch(texts[bounds])
        graph, labels = batch.graph(), batch.labels(
            spans[bounds], kinds, _OUTSIDE_LABEL
        )
        # Split long texts across several training steps to bound the time and memory per step.
        splits = np.linspace(
            0, len(labels), max(1, len(labels) // _TRAINING_STEP_TOKENS) + 1
        ).astype(int)
        examples += [
            (graph.part(start, stop), labels[start:stop])
            for start, stop in zip(splits, splits[1:])
        ]
    random.Random(0).shuffle(examples)
    n_steps = max(_MIN_TRAINING_STEPS, _TRAINING_PASSES * len(examples)) if kinds else 0
    return Tagger(
        kinds, fit_skip_chain(examples, 1 << _FEATURE_BITS, 1 + len(kinds), n_steps)
    )


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``checked_spans`` (validated pattern matches) and ``spans`` (those plus the tagger's predictions).

    A span has a ``kind`` and covers code points ``start`` to ``end`` (exclusive). Both lists are sorted by start,
    then by kind. Predicted spans never overlap a validated one. They depend only on the full text, so duplicate
    rows get identical results. Null and empty texts get empty lists. Other columns pass through unless they
    have one of these two names. Memory per task is about 25 times the size of the longest text.
    """
    columns = ["checked_spans", "spans"]

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [pa.array(spans, _ARROW_SPANS_TYPE) for spans in tagger.find(texts)],
            columns,
        )

    spans_struct = map_texts(
        find_spans, ", ".join(f"{name} {SPANS_SCHEMA}" for name in columns)
    )
    return with_derived_columns(
        docs, spans_struct, lambda value: {name: value[name] for name in columns}
    )


def mask_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Replace each span in ``text`` with its kind, e.g. ``<EMAIL>``. Overlapping spans are merged; nulls are preserved."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_spans, texts.to_pylist(), tagger.find(texts)[1]), pa.string()
        )

    return docs.withColumn("text", map_texts(mask_batch, "string"))


def _mask_spans(text: str | None, spans: Sequence[Span]) -> str | None:
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"<{kind.upper()}>"]
        position = max(position, end)
    return "".join(parts) + text[position:] if parts else text
