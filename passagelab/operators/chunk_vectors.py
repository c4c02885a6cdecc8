"""Chunk and embed in one step, for searches that need the chunk embeddings but not the chunk texts.

Spark starts a Python worker for each Python step of a task and passes all rows through the JVM between steps.
Here one worker does both, in batches of a few thousand chunks regardless of document length, and returns no text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from passagelab.functions.matrices import to_vectors
from passagelab.operators.chunking import Chunking, chunks_of
from passagelab.operators.embedding import HashedEmbedder, hashed_counts

_CHUNKS_PER_BATCH = 4096


def chunk_vectors(
    documents: DataFrame,
    chunking: Chunking = Chunking(),
    embedder: HashedEmbedder = HashedEmbedder(),
) -> DataFrame:
    """Return each chunk's ``id`` and ``embedding``, as stored in a collection. Null and blank texts have no chunks."""
    # Chunking references a Spark UDF, so it cannot be serialized into the task closure.
    size = chunking.chunk_size
    overlap = chunking.chunk_overlap
    dimension = embedder.dimension

    def embed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            (doc_id, position, chunk)
            for batch in batches
            for doc_id, text in zip(batch["id"].to_pylist(), batch["text"])
            for position, chunk in enumerate(chunks_of(text.as_py(), size, overlap))
        )
        while chunk_batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
            ids, positions, texts = zip(*chunk_batch)
            vectors = to_vectors(
                hashed_counts(pa.array(texts), dimension).astype(np.float32)
            )
            yield pa.record_batch(
                [pa.array(ids, pa.string()), positions, vectors],
                ["id", "position", "embedding"],
            )

    embedded = documents.select("id", "text").mapInArrow(
        embed, "id string, position bigint, embedding array<float>"
    )
    return embedded.selectExpr("concat(id, '_', string(position)) AS id", "embedding")
