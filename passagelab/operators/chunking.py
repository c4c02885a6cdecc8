"""Split documents into bounded, overlapping chunks at natural boundaries."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from passagelab.functions.memory import map_text_slices
from passagelab.functions.text import WHITE_SPACE

# Separators in priority order: paragraphs, lines, words. The fallback is to split into single characters.
SEPARATORS = ("\n\n", "\n", " ")
MIN_CHUNK_SIZE = 2
# Maximum number of chunking configurations that share one scan of the documents.
CHUNKINGS_PER_PASS = 16


@dataclass(frozen=True, order=True)
class Chunking:
    """The maximum chunk size and the maximum overlap with the previous chunk, in code points."""

    chunk_size: int = 512
    chunk_overlap: int = 32

    def __post_init__(self) -> None:
        if self.chunk_size < MIN_CHUNK_SIZE:
            raise ValueError(
                f"The chunk size must be at least {MIN_CHUNK_SIZE}, not {self.chunk_size}"
            )
        if not 0 <= self.chunk_overlap < self.chunk_size:
            raise ValueError(
                f"The overlap must be from 0 to {self.chunk_size - 1}, not {self.chunk_overlap}"
            )

    def split(self, text: Column | str) -> Column:
        """Split a text column into an array of chunks."""
        return split_text(text, F.lit(self.chunk_size), F.lit(self.chunk_overlap))


def is_valid_chunking() -> Column:
    """Return whether ``chunk_size`` and ``chunk_overlap`` form a valid :class:`Chunking`; null if either is null."""
    size = F.col("chunk_size")
    overlap = F.col("chunk_overlap")
    return (size >= MIN_CHUNK_SIZE) & (overlap >= 0) & (overlap < size)


def split_documents(documents: DataFrame, chunking: Chunking = Chunking()) -> DataFrame:
    """Split documents (``id``, ``text``) into one row per chunk without a shuffle. Null and blank texts are dropped.

    The result has ``id`` (``<document>_<position>``), ``original_document_id``, ``chunk_index``, ``text``
    and any additional document columns.
    """
    return _explode_chunks(documents, chunking.split("text"))


def split_documents_per_chunking(
    documents: DataFrame, chunkings: Sequence[Chunking]
) -> DataFrame:
    """Like :func:`split_documents` for several chunkings in one scan, keyed by ``chunk_size`` and ``chunk_overlap``."""
    chunks = split_text("text", "chunk_size", "chunk_overlap")
    return _explode_chunks(repeat_per_chunking(documents, chunkings), chunks)


def batch_chunkings(chunkings: Sequence[Chunking]) -> list[Sequence[Chunking]]:
    """Split the chunkings into batches that are small enough to share a scan."""
    return [
        chunkings[start : start + CHUNKINGS_PER_PASS]
        for start in range(0, len(chunkings), CHUNKINGS_PER_PASS)
    ]


def repeat_per_chunking(df: DataFrame, chunkings: Sequence[Chunking]) -> DataFrame:
    """Replicate each row once per chunking, adding ``chunk_size`` and ``chunk_overlap``."""
    settings = [
        F.struct(
            F.lit(chunking.chunk_size).alias("chunk_size"),
            F.lit(chunking.chunk_overlap).alias("chunk_overlap"),
        )
        for chunking in chunkings
    ]
    return df.select("*", F.inline(F.array(*settings)))


def document_of(chunk_id: Column | str) -> Column:
    """Extract the document id from a chunk id."""
    return F.regexp_replace(chunk_id, r"_\d+\z", "")


@F.arrow_udf(ArrayType(StringType()))
def split_text(texts: pa.Array, sizes: pa.Array, overlaps: pa.Array) -> pa.Array:
    """Arrow UDF that splits each text into an ordered array of chunks."""

    def split(row_slice: slice) -> pa.Array:
        rows = zip(
            texts[row_slice].to_pylist(),
            sizes[row_slice].to_numpy().tolist(),
            overlaps[row_slice].to_numpy().tolist(),
        )
        return pa.array(
            [chunks_of(text, size, overlap) for text, size, overlap in rows],
            pa.list_(pa.string()),
        )

    return map_text_slices(texts, split)


def chunks_of(text: str | None, size: int, overlap: int) -> list[str]:
    """Split one text into stripped, non-empty chunks."""
    if not text:
        return []
    raw_chunks = (
        [text]
        if len(text) <= size
        else _split_recursively(text, size, overlap, SEPARATORS)
    )
    return [
        chunk for raw_chunk in raw_chunks if (chunk := raw_chunk.strip(WHITE_SPACE))
    ]


def _split_recursively(
    text: str, size: int, overlap: int, separators: Sequence[str]
) -> Iterator[str]:
    """Split before each separator, merge the short splits and recurse on the long ones with the next separator."""
    if not separators:
        yield from _merge_splits(text, range(len(text) + 1), size, overlap)
        return
    if (
        separators == (" ",)
        and (chunks := _merge_word_splits(text, size, overlap)) is not None
    ):
        yield from chunks
        return
    first, *rest = text.split(separators[0])
    separator_len = len(separators[0])
    lengths = ([len(first)] if first else []) + [
        len(part) + separator_len for part in rest
    ]
    offsets = [0, *accumulate(lengths)]
    run_start = 0
    for split_idx in [
        split_idx for split_idx, length in enumerate(lengths) if length >= size
    ]:
        yield from _merge_splits(
            text, offsets[run_start : split_idx + 1], size, overlap
        )
        yield from _split_recursively(
            text[offsets[split_idx] : offsets[split_idx + 1]],
            size,
            overlap,
            separators[1:],
        )
        run_start = split_idx + 1
    yield from _merge_splits(text, offsets[run_start:], size, overlap)


def _merge_splits(
    text: str, offsets: Sequence[int], size: int, overlap: int
) -> Iterator[str]:
    """Greedily merge adjacent splits into the longest chunks that start and end on one of the ``offsets``."""
    start, end, last = 0, 0, len(offsets) - 1
    while end < last:
        end = bisect_right(offsets, offsets[start] + size) - 1
        yield text[offsets[start] : offsets[end]]
        if end < last:
            start = bisect_left(
                offsets, max(offsets[end] - overlap, offsets[end + 1] - size)
            )


def _merge_word_splits(text: str, size: int, overlap: int) -> list[str] | None:
    """Like :func:`_merge_splits` with a split before every space, but without building the list of offsets.

    Returns None if a word may be too long for a chunk.
    """
    # A word that fills a chunk would cover one of these windows.
    window = (size - 1) // 2
    if not window or any(
        text.find(" ", pos, pos + window) < 0
        for pos in range(0, len(text) - window + 1, window)
    ):
        return None
    chunks, start, padded = [], 0, text + " "
    while (end := padded.rfind(" ", start, start + size + 1)) < len(text):
        chunks.append(text[start:end])
        start = padded.find(" ", max(end - overlap, padded.find(" ", end + 1) - size))
    return [*chunks, text[start:]]


def _explode_chunks(documents: DataFrame, chunks: Column) -> DataFrame:
    passthrough_cols = [
        column for column in documents.columns if column not in ("id", "text")
    ]
    return documents.select(
        "id", *passthrough_cols, F.posexplode(chunks).alias("chunk_index", "text")
    ).select(
        F.concat("id", F.lit("_"), F.col("chunk_index").cast("string")).alias("id"),
        F.col("id").alias("original_document_id"),
        "chunk_index",
        "text",
        *passthrough_cols,
    )
