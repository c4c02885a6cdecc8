"""Deduplicate blocks of lines across a corpus using only built-in Spark functions.

Texts are split by content-defined chunking: a rolling hash over the last few line hashes selects anchor lines,
and a chunk spans two consecutive anchors, inclusive. Anchors depend on local content rather than line numbers, so
a duplicate block yields the same chunks wherever it appears, except at its boundaries. A short block may contain
no such chunk, so the shortest passages of more than ``paragraph_words`` words starting and ending at each line are
also chunks. These cover every line of a duplicate block of that length, regardless of the surrounding text.

Chunks are counted by a fingerprint of their line hashes. Only chunks with a duplicate fingerprint have their text
built, one at a time, and compared byte for byte, so a hash collision never removes a line. The comparison and the
removal share one shuffle of the affected texts, and other texts are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.functions.scalars import array_sum, let, coalesce_zero
from passagelab.llm.documents import (
    row_key,
    unused_column_name,
    text_or_empty,
    join_document_results,
)
from passagelab.operators.bloom import apply_bloom_filter, split_by_bloom_filter
from passagelab.operators.grouping import first_n_per_key
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize


@dataclass(frozen=True)
class LineChunking:
    """Configuration for line chunking. Blank lines are never anchors and belong to the enclosing chunk.

    Attributes:
        window: number of lines covered by the rolling hash.
        anchor_spacing: average number of lines per anchor.
        min_bytes: minimum chunk size. Shorter chunks, such as two closing braces, are ignored.
        paragraph_words: a duplicate run of one or more lines with more words than this is removed entirely,
            regardless of anchor positions. If ``None``, only chunks between anchors are removed.
        fingerprint_bits: fewer bits send more chunks to the byte comparison but never affect the result.
    """

    window: int = 2
    anchor_spacing: int = 2
    min_bytes: int = 32
    paragraph_words: int | None = 50
    fingerprint_bits: int = 64

    def __post_init__(self) -> None:
        if not (
            1 <= self.window <= 64
            and 1 <= self.fingerprint_bits <= 64
            and self.anchor_spacing >= 1
        ):
            raise ValueError(
                "window and fingerprint_bits must be from 1 to 64, and anchor_spacing positive"
            )


def remove_repeated_chunks(
    docs: DataFrame, chunking: LineChunking = LineChunking()
) -> DataFrame:
    """Remove the lines of duplicate chunks from ``text`` and add ``n_chunks_removed`` and ``n_lines_removed``.

    A chunk is a duplicate if it occurs earlier in the same or another document, ordered by ``doc_id`` and then
    by line. The first occurrence of every non-blank line is therefore kept. Lines are split on line feeds.

    No rows are dropped: a text with all lines removed becomes empty, and one with none removed is unchanged,
    even if null. Rows with the same id and text count as one document and get the same result. Null ids sort
    last. Existing columns named like the two counts are overwritten; all others pass through. A task holds a few
    copies of the longest text in memory, regardless of how many chunks overlap in it.
    """
    names = "text", "n_chunks_removed", "n_lines_removed"
    return _with_cleaned_texts(
        docs, chunking, lambda cleaned: {name: cleaned[name] for name in names}
    )


def drop_repeated_chunks(
    docs: DataFrame, chunking: LineChunking = LineChunking()
) -> DataFrame:
    """Like :func:`remove_repeated_chunks`, but omit the counts and drop rows that become blank."""
    keep_col = unused_column_name(docs, "is_kept")

    def derive_columns(cleaned: Column) -> dict[str, Column]:
        return {
            "text": cleaned["text"],
            keep_col: (cleaned["n_lines_removed"] == 0) | cleaned["text"].rlike(r"\S"),
        }

    return (
        _with_cleaned_texts(docs, chunking, derive_columns)
        .where(keep_col)
        .drop(keep_col)
    )


def line_chunks(chunking: LineChunking = LineChunking()) -> Column:
    """Return the chunks of ``text``, each with its zero-based ``first`` and ``last`` line and a ``fingerprint``."""

    def build_chunks(lines: Column, hashes: Column) -> Column:
        def build_spans(non_blank: Column) -> Column:
            anchor_spans = let(
                _find_anchors(hashes, non_blank, chunking), _spans_between_anchors
            )
            if chunking.paragraph_words is None:
                return anchor_spans
            return _distinct_spans(
                F.concat(
                    anchor_spans, _passages(lines, non_blank, chunking.paragraph_words)
                )
            )

        def find_long_spans(sizes: Column) -> Column:
            non_blank = F.filter(
                _line_numbers(lines), lambda line_no: lines[line_no].rlike(r"\S")
            )
            return F.filter(
                let(non_blank, build_spans),
                lambda span: array_sum(_slice_by_span(sizes, span))
                > chunking.min_bytes,
            )

        def add_fingerprint(span: Column) -> Column:
            fingerprint = F.shiftrightunsigned(
                F.xxhash64(_slice_by_span(hashes, span)), 64 - chunking.fingerprint_bits
            )
            return span.withField("fingerprint", fingerprint)

        return F.transform(
            let(
                F.transform(lines, lambda line: F.octet_length(line) + 1),
                find_long_spans,
            ),
            add_fingerprint,
        )

    def hash_and_chunk(lines: Column) -> Column:
        return let(
            F.transform(lines, lambda line: F.xxhash64(line)),
            lambda hashes: build_chunks(lines, hashes),
        )

    return let(_split_lines(), hash_and_chunk)


def _find_anchors(
    line_hashes: Column, non_blank: Column, chunking: LineChunking
) -> Column:
    def is_anchor(hashes: Column, idx: Column) -> Column:
        # Cyclic polynomial hash (Buzhash): rotate each line hash by its lag, then XOR the results.
        rotated = (
            _rotate_left(coalesce_zero(F.get(hashes, idx - lag)), lag)
            for lag in range(chunking.window)
        )
        is_boundary = (
            F.pmod(
                reduce(lambda a, b: a.bitwiseXOR(b), rotated),
                F.lit(chunking.anchor_spacing),
            )
            == 0
        )
        return is_boundary | (idx == 0) | (idx == F.array_size(non_blank) - 1)

    non_blank_hashes = F.transform(non_blank, lambda line_no: line_hashes[line_no])
    return let(
        non_blank_hashes,
        lambda hashes: F.filter(non_blank, lambda _, idx: is_anchor(hashes, idx)),
    )


def _passages(lines: Column, non_blank: Column, n_words: int) -> Column:
    """Return the shortest spans of more than ``n_words`` words starting and ending at each non-blank line."""

    def scan(
        line_numbers: Column,
        counts: Column,
        make_span: Callable[[Column, Column], Column],
    ) -> Column:
        def find_endpoint(idx: Column) -> Column:
            # A non-blank line has at least one word, so no span is longer than this slice.
            return F.get(
                line_numbers,
                idx
                + _first_index_exceeding(
                    F.slice(counts, idx + 1, n_words + 1), n_words
                ),
            )

        return F.transform(
            line_numbers, lambda line_no, idx: make_span(line_no, find_endpoint(idx))
        )

    def scan_backward(counts: Column) -> Column:
        return let(
            F.reverse(non_blank),
            lambda line_numbers: scan(
                line_numbers, counts, lambda last, first: _span(first, last)
            ),
        )

    word_counts = F.transform(
        non_blank, lambda line_no: F.regexp_count(lines[line_no], F.lit(r"\S+"))
    )
    spans = let(
        word_counts,
        lambda counts: F.concat(
            scan(non_blank, counts, _span), let(F.reverse(counts), scan_backward)
        ),
    )
    return F.filter(
        spans, lambda span: span["first"].isNotNull() & span["last"].isNotNull()
    )


def _first_index_exceeding(counts: Column, limit: int) -> Column:
    """Return the first zero-based index where the running total of ``counts`` exceeds ``limit``, or null if none."""

    def make_state(total: Column, idx: Column) -> Column:
        return F.struct(total.alias("total"), idx.alias("place"))

    def accumulate(acc: Column, count: Column) -> Column:
        return F.when(acc["total"] > limit, acc).otherwise(
            make_state(acc["total"] + count, acc["place"] + 1)
        )

    return F.aggregate(
        counts,
        make_state(F.lit(0), F.lit(-1)),
        accumulate,
        lambda acc: F.when(acc["total"] > limit, acc["place"]),
    )


def _with_cleaned_texts(
    docs: DataFrame,
    chunking: LineChunking,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Add the columns that ``derive_columns`` computes from each cleaned text and its removal counts."""
    key = unused_column_name(docs, "row")
    zero = F.lit(0).cast("bigint")
    candidates = _find_duplicate_candidates(
        docs.select(row_key().alias("row"), "text"), chunking
    )
    splits = split_by_bloom_filter(
        docs.withColumn(key, row_key()), candidates.select(F.col("row").alias(key)), key
    )
    matched, unmatched = (split.drop(key) for split in splits)
    cleaned = _cleaned_texts(matched.select(row_key().alias("row"), "text"), candidates)
    unchanged = F.struct(
        "text", zero.alias("n_chunks_removed"), zero.alias("n_lines_removed")
    )
    return join_document_results(matched, cleaned, derive_columns).unionByName(
        unmatched.withColumns(dict(derive_columns(unchanged)))
    )


def _cleaned_texts(keyed_texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the cleaned ``text`` and removal counts for each distinct ``row``."""
    # Both uses of the texts are in one query plan, so Spark shuffles them once and reuses the exchange.
    texts = first_n_per_key(keyed_texts, ["row"], ["row"], 1)
    duplicates = _spans_by_row(
        candidates.subtract(_find_first_occurrences(texts, candidates))
    )
    n_chunks = F.array_size("spans").cast("bigint")
    removals = duplicates.select(
        "row",
        n_chunks.alias("n_chunks"),
        let(F.sort_array("spans"), _covered_lines).alias("gone"),
    )
    remaining_text = let(
        _split_lines(),
        lambda lines: _join_lines(lines, F.array_except(_line_numbers(lines), "gone")),
    )
    cleaned = F.struct(
        F.when(F.isnull("gone"), F.col("text")).otherwise(remaining_text).alias("text"),
        coalesce_zero("n_chunks").alias("n_chunks_removed"),
        coalesce_zero(F.array_size("gone")).cast("bigint").alias("n_lines_removed"),
    )
    # The generator blocks predicate pushdown, which would make downstream filters recompute the text.
    return texts.join(removals, "row", "left").select("row", F.inline(F.array(cleaned)))


def _find_duplicate_candidates(texts: DataFrame, chunking: LineChunking) -> DataFrame:
    """Return the ``row`` and the ``first`` and ``last`` line of each chunk with a duplicate fingerprint."""
    chunks = materialize(
        texts.select("row", F.inline(line_chunks(chunking))), "line-chunks"
    )
    duplicates = materialize(
        chunks.groupBy("fingerprint").count().where(F.col("count") > 1),
        "repeated-chunks",
    )
    prefiltered = apply_bloom_filter(chunks, duplicates, "fingerprint")
    candidates = skew_join(
        prefiltered, duplicates, "fingerprint", "left_semi", sizes=duplicates
    )
    return materialize(candidates.drop("fingerprint"), "suspect-chunks")


def _find_first_occurrences(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the first candidate for each distinct chunk text. Frequent chunks are reduced map-side."""
    # Use explode_outer: with plain explode, Spark would infer a filter and might split each text into lines twice.
    doc_lines = texts.join(_spans_by_row(candidates), "row").select(
        "row", "spans", _split_lines().alias("lines")
    )
    chunks = doc_lines.select("row", "lines", F.explode_outer("spans").alias("span"))
    content = F.array_join(_slice_by_span(F.col("lines"), F.col("span")), "\n")
    location = F.struct("row", "span.*")
    chunk_texts = chunks.select(content.alias("content"), location.alias("place"))
    return (
        chunk_texts.groupBy("content")
        .agg(F.min("place").alias("place"))
        .select("place.*")
    )


def _spans_by_row(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy("row").agg(
        F.collect_set(_span(F.col("first"), F.col("last"))).alias("spans")
    )


def _covered_lines(sorted_spans: Column) -> Column:
    """Return the line numbers covered by any span, without duplicates where consecutive spans overlap."""

    def expand_span(span: Column, idx: Column) -> Column:
        start = F.greatest(span["first"], F.get(sorted_spans, idx - 1)["last"] + 1)
        return F.sequence(F.least(start, span["last"]), span["last"])

    return F.array_distinct(F.flatten(F.transform(sorted_spans, expand_span)))


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _line_numbers(lines: Column) -> Column:
    return F.sequence(F.lit(0), F.array_size(lines) - 1)


def _join_lines(lines: Column, line_numbers: Column) -> Column:
    return F.array_join(F.transform(line_numbers, lambda line_no: lines[line_no]), "\n")


def _span(first: Column, last: Column) -> Column:
    return F.struct(first.alias("first"), last.alias("last"))


def _spans_between_anchors(anchors: Column) -> Column:
    spans = F.transform(
        anchors, lambda anchor, idx: _span(anchor, F.get(anchors, idx + 1))
    )
    return F.filter(spans, lambda span: span["last"].isNotNull())


def _distinct_spans(spans: Column) -> Column:
    # Pack spans into bigints: array_distinct hashes numbers but compares structs pairwise, in quadratic time.
    def pack(span: Column) -> Column:
        return (
            F.shiftleft((span["last"] - span["first"]).cast("bigint"), 32)
            + span["first"]
        )

    def unpack(packed: Column) -> Column:
        first = packed.bitwiseAND(2**32 - 1).cast("int")
        return _span(first, first + F.shiftright(packed, 32).cast("int"))

    return F.transform(F.array_distinct(F.transform(spans, pack)), unpack)


def _slice_by_span(line_values: Column, span: Column) -> Column:
    return F.slice(line_values, span["first"] + 1, span["last"] - span["first"] + 1)


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )
