"""Text embedding: the embedder interface, feature hashing and user-supplied models."""

from __future__ import annotations

import hashlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from passagelab.functions.matrices import to_vectors
from passagelab.functions.text import text_digest
from passagelab.functions.token_batches import map_distinct_texts, tokenize_batch
from passagelab.functions.vectors import DEFAULT_DIMENSION
from passagelab.operators.bloom import apply_bloom_filter
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize

VECTOR_TYPE = ArrayType(FloatType())

# A model takes a list of texts and returns one vector per text.
Model = Callable[[list[str]], ArrayLike]


class Embedder(ABC):
    """Adds an embedding to each row. Embeddings are comparable if ``name`` and ``dimension`` match."""

    name: str
    dimension: int

    @property
    def moves_rows(self) -> bool:
        """Whether :meth:`embed` shuffles the input rows, including all their columns."""
        return False

    @abstractmethod
    def embed(
        self, df: DataFrame, text: str = "text", output: str = "embedding"
    ) -> DataFrame:
        """Add the embedding of the ``text`` column as ``output``. A null text gets a null embedding."""


@dataclass(frozen=True)
class HashedEmbedder(Embedder):
    """Signed feature hashing of tokens. Requires no model and captures lexical overlap, not semantics."""

    dimension: int = DEFAULT_DIMENSION
    name = "hashed"

    def embed(
        self, df: DataFrame, text: str = "text", output: str = "embedding"
    ) -> DataFrame:
        dimension = self.dimension

        def embed_texts(texts: pa.Array) -> pa.Array:
            return to_vectors(
                hashed_counts(texts, dimension).astype(np.float32), texts.is_null()
            )

        @F.arrow_udf(VECTOR_TYPE)
        def hash_tokens(texts: pa.Array) -> pa.Array:
            return map_distinct_texts(texts, embed_texts)

        return df.withColumn(output, hash_tokens(text))


def hashed_counts(texts: pa.Array, dimension: int) -> np.ndarray:
    """Return one row of signed token counts per text. Each distinct token in the batch is hashed once."""
    words, text_indices, word_indices = tokenize_batch(texts)
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = np.frombuffer(
        b"".join(
            hashlib.md5(word, usedforsecurity=False).digest() for word in word_bytes
        ),
        ">u4",
    )
    buckets = digests[0::4].astype(np.int64) % dimension
    signs = np.where(digests[1::4] < 1 << 31, 1.0, -1.0)
    flat_indices = text_indices * dimension + buckets[word_indices]
    return np.bincount(
        flat_indices, signs[word_indices], len(texts) * dimension
    ).reshape(-1, dimension)


def hashed_position(token: Column | str, dimension: int) -> Column:
    """Return a token's bucket in :func:`hashed_counts`: the first eight hex digits of its MD5, modulo ``dimension``."""
    return (
        F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint") % dimension
    ).cast("int")


def hashed_sign(token: Column | str) -> Column:
    """Return a token's sign in :func:`hashed_counts`: +1 if the ninth hex digit of its MD5 is below 8, else -1."""
    return F.when(F.substring(F.md5(token), 9, 1) < "8", 1).otherwise(-1)


@dataclass(frozen=True)
class ModelEmbedder(Embedder):
    """Runs batch inference with a user-supplied model. ``load`` is called once per task; null texts are skipped."""

    name: str
    dimension: int
    load: Callable[[], Model]
    batch_size: int = 1024

    def embed(
        self, df: DataFrame, text: str = "text", output: str = "embedding"
    ) -> DataFrame:
        @F.arrow_udf(VECTOR_TYPE)
        def run_model(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = None
            for texts in batches:
                model = self.load() if model is None else model
                yield self._encode(model, texts)

        # Mark the UDF nondeterministic so a downstream filter on the embedding does not run the model twice.
        return df.withColumn(output, run_model.asNondeterministic()(text))

    def _encode(self, model: Model, texts: pa.Array) -> pa.Array:
        dict_encoded = texts.dictionary_encode()
        unique_texts = dict_encoded.dictionary.to_pylist()
        vectors = np.empty((len(unique_texts), self.dimension), np.float32)
        for start in range(0, len(unique_texts), self.batch_size):
            batch = unique_texts[start : start + self.batch_size]
            batch_vectors = model(batch)
            if len(batch_vectors) != len(batch) or any(
                np.shape(vector) != (self.dimension,) for vector in batch_vectors
            ):
                raise ValueError(
                    f"Model {self.name} must return one vector of {self.dimension} numbers per text"
                )
            vectors[start : start + len(batch)] = batch_vectors
        return to_vectors(vectors).take(dict_encoded.indices)


def embed_per_model(
    df: DataFrame, embedders: Mapping[str, Embedder], text: str = "text"
) -> DataFrame:
    """Return each row once per embedder, with ``embed_model`` (the embedder's key) and ``embedding``, in one scan."""
    embedded, embedding_structs = df, []
    # Run embedders that shuffle first, so the other embedders' vectors are not shuffled.
    for index, (model_name, embedder) in enumerate(
        sorted(embedders.items(), key=lambda item: not item[1].moves_rows)
    ):
        embedded = embedder.embed(embedded, text, f"_vector_{index}")
        embedding_structs.append(
            F.struct(
                F.lit(model_name).alias("embed_model"),
                F.col(f"_vector_{index}").alias("embedding"),
            )
        )
    return embedded.select(*df.columns, F.inline(F.array(*embedding_structs)))


def embed_with_cache(
    chunks: DataFrame, cache: DataFrame, embedder: Embedder
) -> DataFrame:
    """Embed ``chunks``, reusing embeddings from ``cache`` where the text matches exactly.

    Adds ``embedding`` and ``reused``. Each distinct uncached text is embedded once. ``chunks`` is scanned
    twice and ``cache`` once; a Bloom filter drops most unneeded cache rows before the shuffle.
    """
    keyed_chunks = chunks.withColumn("_digest", text_digest("text"))
    unique_texts = distinct_texts(keyed_chunks, "text")
    cache_hits = materialize(
        apply_bloom_filter(
            cache.select(text_digest("text").alias("_digest"), "embedding"),
            unique_texts,
            "_digest",
        )
        .dropDuplicates(["_digest"])
        .join(unique_texts.select("_digest"), "_digest", "left_semi"),
        "reused-vectors",
    )
    new_vectors = embedder.embed(
        unique_texts.join(cache_hits, "_digest", "left_anti")
    ).select("_digest", "embedding")
    vectors = cache_hits.withColumn("reused", F.lit(True)).unionByName(
        new_vectors.withColumn("reused", F.lit(False))
    )
    key_counts = unique_texts.select("_digest", "_copies")
    return skew_join(
        keyed_chunks, materialize(vectors, "vectors"), "_digest", "left", key_counts
    ).drop("_digest")


def distinct_texts(df: DataFrame, text: str) -> DataFrame:
    """Materialize one row per ``_digest``, with its ``text`` and its row count as ``_copies``."""
    deduplicated = df.groupBy("_digest").agg(
        F.first(text).alias(text), F.count("*").alias("_copies")
    )
    return materialize(deduplicated, "distinct-texts")
