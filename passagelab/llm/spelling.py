"""Group rare spelling variants in a corpus under frequent words at edit distance 1.

Each word has hundreds of single-character edits, almost none of which are real words. Tasks therefore pre-filter the
edits with broadcast Bloom filters of the vocabulary and shuffle only the candidates to an exact join, which removes
false positives. A word is an edit of a bounded number of others, so the join has no hot keys, even for frequent words.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.functions.scalars import coalesce_zero
from passagelab.llm.batches import batch_bounds, counts_to_offsets, owners
from passagelab.llm.edit_filters import (
    BLOCK_BYTES,
    N_LANES,
    BloomFilters,
    FilterLayout,
    WordBatch,
    shard_for_lengths,
)
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.scratch import materialize

_EDIT_SCHEMA = "word string, n bigint, place bigint, letter string"
_WORD_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class Spelling:
    """Settings for word extraction and spelling variant detection.

    Attributes:
        letters: body of a regex character class. A word is a maximal run of these characters.
        min_length: minimum word length. A single edit turns most shorter words into other valid words.
        min_count: minimum number of occurrences for a word to be included.
        dominance: minimum ratio of the frequency of a word's preferred form to that of the word.
        bits_per_word: Bloom filter bits per word. Longer words have more edits and get at least one bit per letter.
        broadcast_bytes: maximum size of a filter broadcast. Larger filters are probed in chunks, each only by words
            of the relevant lengths. Neither this nor ``bits_per_word`` affects the result.
    """

    letters: str = r"A-Za-zÀ-ÿ"
    min_length: int = 7
    min_count: int = 2
    dominance: int = 10
    bits_per_word: int = 24
    broadcast_bytes: int = 64 << 20

    def __post_init__(self) -> None:
        if (
            min(self.min_length, self.min_count) < 1
            or self.dominance < 2
            or self.broadcast_bytes < BLOCK_BYTES
        ):
            raise ValueError(
                "Minimums must be positive, dominance at least 2, and a broadcast must hold a block"
            )


def extract_word_occurrences(
    docs: DataFrame, spelling: Spelling = Spelling()
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every word of at least ``min_length`` characters, with A-Z lowercased.

    Null and empty texts produce no rows, and duplicate rows are each processed. Other columns are ignored.
    """
    matches = F.regexp_extract_all(
        "text", F.lit(f"[{spelling.letters}]{{{spelling.min_length},}}"), 0
    )
    is_ascii = F.octet_length("run") == F.char_length("run")
    translated = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    word = F.when(is_ascii, F.lower("run")).otherwise(translated)
    return docs.select("doc_id", F.explode(matches).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_spelling_variants(
    occurrences: DataFrame, spelling: Spelling = Spelling()
) -> DataFrame:
    """Map each distinct word that meets the length and count thresholds to its preferred spelling.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. ``n`` is the word's count and ``n_near`` is
    its number of neighbours: words that differ by one inserted, deleted or substituted code point. ``form`` is the
    most frequent neighbour, with ties broken by code-point order, if it meets the ``dominance`` ratio; otherwise
    ``form`` and ``form_n`` are null. ``root`` is the word reached by following ``form`` transitively.

    Null words and other columns are ignored, and empty input gives no rows. A task needs about 100 bytes of memory
    per letter of the longest word.
    """
    word_counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    is_eligible = (F.char_length("word") >= spelling.min_length) & (
        F.col("n") >= spelling.min_count
    )
    vocabulary = materialize(word_counts.where(is_eligible), "vocabulary")

    def make_edge(src_col: str, dst_col: str, dst_count_col: str) -> Column:
        return F.struct(
            F.col(src_col).alias("word"),
            (-F.col(dst_count_col)).alias("rank"),
            F.col(dst_col).alias("other"),
        )

    edges = find_single_edit_pairs(vocabulary, spelling).select(
        F.inline(
            F.array(
                make_edge("word", "other", "other_n"), make_edge("other", "word", "n")
            )
        )
    )
    neighbours = edges.groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct("rank", "other")).alias("best")
    )
    best = F.when(-F.col("best.rank") >= spelling.dominance * F.col("n"), F.col("best"))
    word_forms = vocabulary.join(neighbours, "word", "left").select(
        "word",
        best["other"].alias("form"),
        "n",
        coalesce_zero("n_near").alias("n_near"),
        (-best["rank"]).alias("form_n"),
    )
    word_forms = materialize(word_forms, "word-forms")
    return word_forms.join(_resolve_roots(word_forms, spelling), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_single_edit_pairs(
    vocabulary: DataFrame, spelling: Spelling = Spelling()
) -> DataFrame:
    """Find all word pairs at edit distance 1 in a materialized vocabulary.

    Returns one row per pair, with ``word``, ``n``, ``other`` and ``other_n``.
    """
    layout = _build_filter_layout(vocabulary, spelling)
    alphabet = _collect_alphabet(vocabulary)
    all_blocks = range(layout.offsets[-1])
    step = spelling.broadcast_bytes // BLOCK_BYTES
    chunks = (
        _probe_filters(vocabulary, layout, all_blocks[start : start + step], alphabet)
        for start in all_blocks[::step]
    )
    candidates = reduce(
        DataFrame.unionByName,
        chunks,
        create_local_dataframe(vocabulary.sparkSession, [], _EDIT_SCHEMA),
    )
    edits = candidates.select(
        "word",
        "n",
        F.overlay("word", "letter", F.col("place").cast("int") + 1, 1).alias("other"),
    )
    other_words = vocabulary.select(
        F.col("word").alias("other"), F.col("n").alias("other_n")
    )
    return edits.join(other_words, "other").select("word", "n", "other", "other_n")


def _build_filter_layout(vocabulary: DataFrame, spelling: Spelling) -> FilterLayout:
    def assign_shards(lengths: pa.Array) -> pa.Array:
        return pa.array(shard_for_lengths(lengths.to_numpy()))

    length_counts = vocabulary.groupBy(F.char_length("word").alias("length")).count()
    n_blocks = F.ceil(
        F.sum(F.col("count") * F.greatest("length", F.lit(spelling.bits_per_word)))
        / (8 * BLOCK_BYTES)
    )
    sizes = sorted(
        length_counts.groupBy(F.arrow_udf(assign_shards, "int")("length"))
        .agg(n_blocks)
        .collect()
    )
    shards, counts = np.array(sizes, np.int64).reshape(-1, 2).T
    return FilterLayout(shards, counts_to_offsets(counts))


def _collect_alphabet(vocabulary: DataFrame) -> str:
    """Return the vocabulary's distinct code points in descending order of frequency."""
    counts = (
        vocabulary.select(F.explode(F.split("word", "")).alias("letter"))
        .groupBy("letter")
        .count()
    )
    return "".join(
        letter
        for letter, _ in sorted(
            counts.collect(), key=lambda row: (-row["count"], row["letter"])
        )
    )


def _build_filter_blocks(
    words: DataFrame, layout: FilterLayout, blocks: range
) -> np.ndarray:
    lanes = [f"lane_{index}" for index in range(N_LANES)]

    def compute_masks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            block, lane_masks = layout.marks(WordBatch(batch["word"]))
            yield pa.record_batch(
                [block, *(mask.view(np.int64) for mask in lane_masks)],
                ["block", *lanes],
            )

    masks = words.select("word").mapInArrow(
        compute_masks, ", ".join(f"{name} bigint" for name in ["block", *lanes])
    )
    masks_in_range = masks.where(F.col("block").between(blocks[0], blocks[-1]))
    merged = (
        masks_in_range.groupBy("block")
        .agg(*(F.bit_or(lane).alias(lane) for lane in lanes))
        .toArrow()
    )
    bitset = np.zeros((len(blocks), N_LANES), np.int64)
    for index, lane in enumerate(lanes):
        bitset[merged["block"].to_numpy() - blocks.start, index] = merged[
            lane
        ].to_numpy()
    return bitset.view(np.uint64)


def _probe_filters(
    vocabulary: DataFrame, layout: FilterLayout, blocks: range, alphabet: str
) -> DataFrame:
    """Return the edits that pass these Bloom filter blocks, as a word, position (``place``) and new ``letter``."""
    min_length, max_length = layout.lengths_in(blocks)
    relevant_words = vocabulary.select("word", "n").where(
        F.char_length("word").between(min_length, max_length + 1)
    )
    broadcast_blocks = vocabulary.sparkSession.sparkContext.broadcast(
        _build_filter_blocks(relevant_words, layout, blocks)
    )

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters = BloomFilters(layout, blocks.start, broadcast_blocks.value)
        for batch in _split_batches(batches):
            words = WordBatch(batch["word"])
            hits, letters = zip(*filters.passing_edits(words, alphabet))
            indices = np.concatenate(hits)
            letter = pa.array(letters).take(owners(np.array([*map(len, hits)])))
            yield batch.take(words.owner[indices]).append_column(
                "place", words.place[indices]
            ).append_column("letter", letter)

    candidates = materialize(
        relevant_words.mapInArrow(probe, _EDIT_SCHEMA), "passing-edits"
    )
    broadcast_blocks.destroy()
    return candidates


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[bounds]
        for batch in batches
        for bounds in batch_bounds(batch["word"], _WORD_BATCH_BYTES)
    )


def _resolve_roots(word_forms: DataFrame, spelling: Spelling) -> DataFrame:
    """Resolve the ``root`` of each ``word`` that has a form, using pointer jumping.

    Counts grow by at least a factor of ``dominance`` at each step of a chain, which bounds its length.
    """
    roots = word_forms.where(F.isnotnull("form")).select(
        "word", F.col("form").alias("root")
    )
    max_count = word_forms.agg(coalesce_zero(F.max("form_n"))).first()[0]
    max_depth = 1
    while spelling.min_count * spelling.dominance ** (max_depth + 1) <= max_count:
        max_depth += 1
    for _ in range(math.ceil(math.log2(max_depth))):
        joined = skew_join(roots, roots.toDF("root", "further"), "root", "left")
        roots = materialize(
            joined.select("word", F.coalesce("further", "root").alias("root")),
            "word-roots",
        )
    return roots
