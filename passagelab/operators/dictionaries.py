"""Embedders backed by a token lookup table: word vector centroids and IDF-weighted feature hashing.

A dictionary within the broadcast threshold is broadcast to avoid a shuffle. For a larger one, the rows are
partitioned into blocks, and each block is joined to the entries for its distinct words. An entry is therefore
shuffled once per block that uses it, not once per token. Both strategies produce the same vectors.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Callable
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from passagelab.functions.matrices import run_starts, to_matrix, to_vectors
from passagelab.functions.scalars import coalesce_empty_array, coalesce_zero
from passagelab.functions.text import tokens
from passagelab.functions.token_batches import (
    TokenBatch,
    distinct_words,
    map_distinct_texts,
    tokenize_batch,
)
from passagelab.functions.vectors import DEFAULT_DIMENSION, is_finite_vector
from passagelab.operators.blocks import SizeLimits, row_bytes
from passagelab.operators.embedding import Embedder, hashed_position, hashed_sign
from passagelab.sources.scratch import materialize

# Weight reduction for the most frequent word, relative to the rarest one.
FREQUENCY_DISCOUNT = 0.75

_WORDS_PER_BATCH = 2048
_ELEMENT_BYTES = {"float": 4, "double": 8}


class DictionaryEmbedder(Embedder):
    """Embeds text by combining entries from a lookup table keyed by ``word``. Skips out-of-vocabulary tokens."""

    kind: str
    element_type: str

    def __init__(self, entries: DataFrame, dimension: int, limits: SizeLimits) -> None:
        self.entries = entries
        self.dimension = dimension
        self.limits = limits

    @property
    def name(self) -> str:
        """The embedder kind and a checksum of its dictionary, since the vectors depend on both."""
        return f"{self.kind}-{self._measures.checksum % (1 << 64):016x}"

    @property
    def moves_rows(self) -> bool:
        """Whether the dictionary is too large to broadcast, so embedding requires a shuffle."""
        return self._measures.size > self.limits.broadcast_bytes

    def embed(
        self, df: DataFrame, text: str = "text", output: str = "embedding"
    ) -> DataFrame:
        return (
            self._look_up(df, text)
            .withColumn(output, F.col("_found.embedding"))
            .drop("_found")
        )

    def embed_with_counts(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Add ``embedding``, the token count ``n_tokens``, and the in-vocabulary token count ``n_known``."""
        return self._look_up(df, text).select(*df.columns, "_found.*")

    @staticmethod
    @abstractmethod
    def _combine_in_task(
        entries: pa.Table,
        text_indices: np.ndarray,
        entry_indices: np.ndarray,
        counts: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        """Compute one vector per text from (text, entry) occurrence counts, sorted by text and entry."""

    @cached_property
    def _measures(self) -> Row:
        return self.entries.agg(
            coalesce_zero(F.sum(row_bytes(self.entries))).alias("size"),
            coalesce_zero(F.bit_xor(F.xxhash64(*self.entries.columns))).alias(
                "checksum"
            ),
        ).first()

    @cached_property
    def _shared_entries(self) -> Broadcast:
        return self.entries.sparkSession.sparkContext.broadcast(
            self.entries.toArrow().sort_by("word")
        )

    @property
    def _found_type(self) -> StructType:
        return StructType.fromDDL(
            f"n_tokens int, n_known int, embedding array<{self.element_type}>"
        )

    def _look_up(self, df: DataFrame, text: str) -> DataFrame:
        if self.moves_rows:
            return self._look_up_by_join(df, text)
        return df.withColumn("_found", self._look_up_in_task(text))

    def _look_up_in_task(self, text: str) -> Column:
        broadcast_entries = self._shared_entries
        embed_texts = partial(_describe, self._combine_in_task, self.dimension)

        @F.arrow_udf(self._found_type)
        def look_up_tokens(texts: pa.Array) -> pa.Array:
            return map_distinct_texts(
                texts, partial(embed_texts, broadcast_entries.value)
            )

        return look_up_tokens(text)

    def _look_up_by_join(self, df: DataFrame, text: str) -> DataFrame:
        schema = StructType(
            [*df.schema, StructField("_found", self._found_type)]
        ).toNullable()
        arrow_schema = to_arrow_schema(schema)
        embed_texts = partial(_describe, self._combine_in_task, self.dimension)

        def list_words(block: pa.Table) -> pa.Table:
            words = distinct_words(block[text].combine_chunks())
            return pa.table(
                {"_block": pa.repeat(block["_block"][0], len(words)), "word": words}
            )

        def embed_block(block: pa.Table, entries: pa.Table) -> pa.Table:
            results = map_distinct_texts(
                block[text].combine_chunks(),
                partial(embed_texts, entries.sort_by("word")),
            )
            return (
                block.drop_columns("_block")
                .append_column("_found", results)
                .cast(arrow_schema)
            )

        # Materialize each row's salt so both passes assign it to the same block. Duplicate rows get different salts.
        salted = materialize(
            df.withColumn("_block", F.xxhash64(F.monotonically_increasing_id())),
            "texts",
        )
        output_row_bytes = (
            row_bytes(salted) + self.dimension * _ELEMENT_BYTES[self.element_type]
        )
        n_blocks = (
            1
            + salted.agg(coalesce_zero(F.sum(output_row_bytes))).first()[0]
            // self.limits.block_bytes
        )
        blocks = salted.withColumn("_block", F.pmod("_block", F.lit(n_blocks))).groupBy(
            "_block"
        )
        block_entries = blocks.applyInArrow(
            list_words, "_block bigint, word string"
        ).join(self.entries, "word")
        return materialize(
            blocks.cogroup(block_entries.groupBy("_block")).applyInArrow(
                embed_block, schema
            ),
            "text-vectors",
        )


def _describe(
    combine: Callable[..., np.ndarray],
    dimension: int,
    dictionary: pa.Table,
    texts: pa.Array,
) -> pa.Array:
    """Compute ``n_tokens``, ``n_known`` and ``embedding`` for each text.

    ``dictionary`` must be sorted by word and include at least the entries that these texts use.
    """
    batch = tokenize_batch(texts)
    entries, text_indices, entry_indices, counts = _count_entries(batch, dictionary)
    vectors = to_vectors(
        combine(entries, text_indices, entry_indices, counts, (len(texts), dimension)),
        texts.is_null(),
    )
    n_tokens = np.bincount(batch.text_of, minlength=len(texts)).astype(np.int32)
    n_known = np.bincount(text_indices, counts, len(texts)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [n_tokens, n_known, vectors], ["n_tokens", "n_known", "embedding"]
    )


def _count_entries(
    batch: TokenBatch, entries: pa.Table
) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries used by a batch and their occurrence counts per text.

    Counts are in dictionary order, so sums are independent of word order and batch composition.
    """
    word_indices = pc.index_in(entries["word"], batch.words).fill_null(-1).to_numpy()
    is_used = word_indices >= 0
    word_to_entry = np.full(len(batch.words), -1)
    word_to_entry[word_indices[is_used]] = np.arange(is_used.sum())
    entry_indices = word_to_entry[batch.word_of]
    packed_pairs, counts = np.unique(
        ((batch.text_of << 32) | entry_indices)[entry_indices >= 0], return_counts=True
    )
    return (
        entries.filter(is_used),
        packed_pairs >> 32,
        packed_pairs & 0xFFFFFFFF,
        counts,
    )


def with_occurrence_weights(words: DataFrame) -> DataFrame:
    """Add a ``weight`` that decreases linearly with ``occurrences``, starting at 1 for the rarest word."""
    bounds = words.agg(
        F.struct(F.min("occurrences").alias("low"), F.max("occurrences").alias("high"))
    ).scalar()
    scaled_frequency = F.try_divide(
        F.col("occurrences") - bounds["low"], bounds["high"] - bounds["low"]
    )
    return words.withColumn(
        "weight", 1 - FREQUENCY_DISCOUNT * coalesce_zero(scaled_frequency)
    )


class CentroidEmbedder(DictionaryEmbedder):
    """Averages a text's word vectors, down-weighting frequent words. Returns a zero vector if no word is known.

    ``word_vectors`` has ``word``, ``vector`` and ``occurrences``. Words with invalid vectors are out of vocabulary.
    """

    kind = "centroid"
    element_type = "float"

    def __init__(
        self,
        word_vectors: DataFrame,
        dimension: int = DEFAULT_DIMENSION,
        limits: SizeLimits = SizeLimits(),
    ) -> None:
        is_valid = is_finite_vector("vector") & (F.size("vector") == dimension)
        entries = (
            with_occurrence_weights(word_vectors)
            .where(is_valid)
            .select("word", "weight", "vector")
        )
        super().__init__(entries, dimension, limits)

    @staticmethod
    def _combine_in_task(
        entries: pa.Table,
        text_indices: np.ndarray,
        entry_indices: np.ndarray,
        counts: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        vectors = np.zeros(shape, np.float32)
        if entries.num_rows:
            word_vectors = to_matrix(entries["vector"])
            weights = counts * entries["weight"].to_numpy()[entry_indices]
            starts = run_starts(text_indices)
            n_words = np.diff(starts, append=len(text_indices))
            # Vectorize over texts with the same number of distinct words, in batches that fit the CPU cache.
            for length in np.unique(n_words):
                group_starts = starts[n_words == length]
                batch_size = max(1, _WORDS_PER_BATCH // length)
                for batch_starts in np.split(
                    group_starts, range(batch_size, len(group_starts), batch_size)
                ):
                    spans = batch_starts[:, None] + np.arange(length)
                    weighted_sums = np.einsum(
                        "tw,twd->td", weights[spans], word_vectors[entry_indices[spans]]
                    )
                    vectors[text_indices[batch_starts]] = weighted_sums / weights[
                        spans
                    ].sum(axis=1, keepdims=True)
        return vectors


def fit_idf_weights(chunks: DataFrame) -> DataFrame:
    """Return each ``word`` with its smoothed IDF as ``weight``, treating each chunk as a document."""
    # Append an empty-string sentinel to every chunk so the same pass also counts the chunks.
    chunk_words = F.array_append(
        F.array_distinct(coalesce_empty_array(tokens("text"))), ""
    )
    doc_frequencies = materialize(
        chunks.select(F.explode(chunk_words).alias("word")).groupBy("word").count(),
        "word-holders",
    )
    n_chunks = doc_frequencies.where("word = ''").select("count").scalar()
    return doc_frequencies.where("word <> ''").select(
        "word", F.log((n_chunks + 1) / (F.col("count") + 1)).alias("weight")
    )


class WeightedHashedEmbedder(DictionaryEmbedder):
    """Double-precision feature hashing where each token contributes its ``weight`` instead of 1."""

    kind = "weighted-hashed"
    element_type = "double"

    def __init__(
        self,
        weights: DataFrame,
        dimension: int = 256,
        limits: SizeLimits = SizeLimits(),
    ) -> None:
        entries = weights.select(
            "word",
            hashed_position("word", dimension).alias("position"),
            (hashed_sign("word") * F.col("weight")).alias("weight"),
        )
        super().__init__(entries, dimension, limits)

    @staticmethod
    def _combine_in_task(
        entries: pa.Table,
        text_indices: np.ndarray,
        entry_indices: np.ndarray,
        counts: np.ndarray,
        shape: tuple[int, int],
    ) -> np.ndarray:
        vectors = np.zeros(shape)
        flat_indices = (
            text_indices * shape[1] + entries["position"].to_numpy()[entry_indices]
        )
        np.add.at(
            vectors.ravel(),
            flat_indices,
            counts * entries["weight"].to_numpy()[entry_indices],
        )
        return vectors
