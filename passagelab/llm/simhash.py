"""Near-duplicate detection with SimHash (Charikar, STOC 2002): texts that share most shingles share most bits.

Texts are read once and never shuffled. Fingerprints are deduplicated before the search, and each task immediately
reduces the edges it finds to component labels, so pairs are never shuffled either.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.llm.batches import map_texts
from passagelab.llm.components import (
    LABELS_SCHEMA,
    label_local_components,
    merge_labels,
)
from passagelab.llm.documents import (
    materialize_summary,
    filter_to_selected_rows,
    row_key,
)
from passagelab.llm.hamming_join import find_hamming_pairs
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize

# Texts are hashed in chunks of about this size, which hold too few shingles to overflow a 16-bit counter.
_PIECE_BYTES = 64 << 10
_WHITE_SPACE = re.compile(rb"\s")


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash fingerprinting and matching.

    Attributes:
        shingle_words: number of words per shingle. Words are split on ASCII whitespace, and only A-Z is lowercased.
        seed: XXH64 seed for hashing a shingle, whose words are joined by spaces.
        radius: maximum Hamming distance between two linked fingerprints.
        bucket_size: buckets with more fingerprints are split instead of searched. Does not affect the result.
    """

    shingle_words: int = 3
    seed: int = 42
    radius: int = 3
    bucket_size: int = 256

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bucket_size) < 1 or not 0 <= self.radius <= 7:
            raise ValueError(
                "shingle_words and bucket_size must be positive, and radius from 0 to 7"
            )


def text_fingerprint(simhash: SimHashConfig = SimHashConfig()) -> Column:
    """Return the 64-bit SimHash of the ``text`` column. A bit is set if over half of the shingle hashes set it.

    A text shorter than a shingle counts as one shingle. Null, empty and blank texts give 0. Apart from a copy of
    the text, a task needs only a few megabytes of memory regardless of text length.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        contents = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        return pa.array(
            np.frombuffer(
                b"".join(_compute_fingerprint(text, simhash) for text in contents),
                "<i8",
            )
        )

    return map_texts(compute_fingerprints, "bigint")


def link_fingerprints(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for every row.

    The search is exact: every pair within the Hamming radius is linked. Each connected component is identified by
    its lowest non-null ``doc_id``, or by null if it has none. Texts without words have fingerprint 0 and are matched
    as usual, and duplicate rows are treated like any other copies. Other columns are ignored.
    """
    rows, distinct, components = _find_connected_components(docs, simhash)
    lookup = skew_join(
        distinct,
        components,
        "label",
        sizes=components.select("label", "component_size"),
    ).select(
        "fingerprint", F.col("first.doc_id").alias("component_id"), "component_size"
    )
    sizes = distinct.select("fingerprint", "copies")
    joined = skew_join(
        rows.select("row.doc_id", "fingerprint"), lookup, "fingerprint", sizes=sizes
    )
    return joined.select("doc_id", "fingerprint", "component_id", "component_size")


def deduplicate_by_simhash(
    docs: DataFrame, simhash: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one full row per :func:`link_fingerprints` component: the one that provides its ``component_id``."""
    rows, _, components = _find_connected_components(docs, simhash)
    return filter_to_selected_rows(
        docs, rows, components.select(F.col("first").alias("row"))
    )


def _find_connected_components(
    docs: DataFrame, simhash: SimHashConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the fingerprint per ``row``, the component ``label`` per fingerprint, and the ``first`` row per label."""
    rows = docs.select(
        row_key().alias("row"), text_fingerprint(simhash).alias("fingerprint")
    )
    rows = materialize(rows, "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(
        F.min("row").alias("row"), F.count("*").alias("copies")
    )
    distinct = materialize_summary(distinct, "distinct-fingerprints")

    edges = find_hamming_pairs(distinct, simhash.radius, simhash.bucket_size)
    labels = merge_labels(
        materialize(
            edges.mapInArrow(_label_local_components, LABELS_SCHEMA),
            "linked-fingerprints",
        )
    )
    labelled = distinct.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    labelled = materialize_summary(
        labelled.withColumn("label", F.coalesce("label", "fingerprint")),
        "labelled-fingerprints",
    )
    components = labelled.groupBy("label").agg(
        F.min("row").alias("first"), F.sum("copies").alias("component_size")
    )
    return rows, labelled, materialize_summary(components, "components")


def _label_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (
        label_local_components(
            batch["fingerprint"].to_numpy(), batch["other"].to_numpy()
        )
        for batch in batches
    )


def _compute_fingerprint(text: bytes, simhash: SimHashConfig) -> bytes:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingles(text, simhash.shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(simhash.seed)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(hashes)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _iter_shingles(text: bytes, n_words: int) -> Iterator[Iterable[bytes]]:
    """Yield a text's shingles one chunk at a time, carrying each chunk's trailing words over to the next."""
    start, overlap, is_short = 0, [], True
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _PIECE_BYTES)
        end = separator.end() if separator else len(text)
        words = overlap + text[start:end].lower().split()
        yield map(b" ".join, zip(*(words[offset:] for offset in range(n_words))))
        start = end
        overlap = words[max(0, len(words) - n_words + 1) :]
        is_short = is_short and len(words) < n_words
    if is_short and overlap:
        yield [b" ".join(overlap)]
