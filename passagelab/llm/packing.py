"""Pack tokenised documents into training sequences, splitting only those longer than one sequence.

Pieces are placed by Sum-of-Squares bin packing (Csirik et al., JACM 2006): count the open sequences by remaining
capacity (their gap), and place each piece so as to minimise the sum of the squared counts. This keeps many
different gap sizes available, so later pieces tend to find an exact fit.

Packing shuffles only lengths and checksums, never token ids or texts. Pieces are hash-partitioned into pools of
bounded size, each of which has the same length distribution and is packed by one task.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagelab.llm.encoding import distribute_encoder
from passagelab.llm.token_counts import ENCODING_BATCH_BYTES
from passagelab.operators.grouping import ordered_list
from passagelab.sources.scratch import materialize

_PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
_NO_GAP_SENTINEL = 1 << 30


@dataclass(frozen=True)
class Packing:
    """Configuration for sequence packing.

    Attributes:
        capacity: maximum number of tokens per sequence.
        end_id: id of the EOS token appended to every document.
        pool_pieces: approximate number of pieces packed together by one task.
    """

    capacity: int = 4096
    end_id: int = 1
    pool_pieces: int = 50_000

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.pool_pieces < 1:
            raise ValueError("capacity and pool_pieces must be positive")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: Packing = Packing()
) -> DataFrame:
    """Split documents with :func:`split_into_pieces` and assign each piece a ``sequence_id`` and ``offset``."""
    return pack_pieces(split_into_pieces(docs, tokenizer_file, config), config)


def split_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    config: Packing = Packing(),
    with_ids: bool = False,
) -> DataFrame:
    """Return one row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and optionally ``ids``.

    The EOS token is appended to every document, so a null or empty text yields one piece of length 1. Only
    documents longer than a sequence are split, into full-length pieces and a remainder, numbered from 0.
    The checksum is computed over little-endian 32-bit token ids. Every row is treated as a document, including
    duplicates and rows with a null ``doc_id``. Other columns are ignored.
    """
    encoder = distribute_encoder(docs.sparkSession, tokenizer_file)
    piece_type = pa.struct(
        [
            ("length", pa.int64()),
            ("ids_crc32", pa.int64()),
            ("ids", pa.list_(pa.int32())),
        ]
    )

    def build_piece_records(parts: Iterable[tuple[int, np.ndarray]]) -> list[tuple]:
        return [
            (
                len(ids),
                zlib.crc32(ids.astype("<u4")),
                ids.astype(np.int32) if with_ids else None,
            )
            for ids in _split_token_ids(map(itemgetter(1), parts), config)
        ]

    def encode_and_split(texts: pa.Array) -> pa.Array:
        by_document = groupby(
            encoder().ids(texts, ENCODING_BATCH_BYTES), key=itemgetter(0)
        )
        return pa.array(
            [build_piece_records(parts) for _, parts in by_document],
            pa.list_(piece_type),
        )

    return_type = "array<struct<length: bigint, ids_crc32: bigint, ids: array<int>>>"
    pieces = F.posexplode(F.arrow_udf(encode_and_split, return_type)("text")).alias(
        "piece", "content"
    )
    return (
        docs.select("doc_id", pieces)
        .select(
            "*",
            "content.*",
            (F.col("piece").cast("bigint") * config.capacity).alias("start"),
        )
        .select(*_PIECE_COLUMNS, *(["ids"] if with_ids else []))
    )


def pack_pieces(pieces: DataFrame, config: Packing = Packing()) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to each piece. The result is independent of the input partitioning."""
    staged = materialize(
        pieces.select(*_PIECE_COLUMNS, F.monotonically_increasing_id().alias("serial")),
        "pieces",
    )
    n_pools = max(1, math.ceil(staged.count() / config.pool_pieces))
    # Identical pieces share a hash. Salt hot keys with the serial number so that they do not overflow one pool.
    hash_counts = staged.groupBy(F.xxhash64(*_PIECE_COLUMNS).alias("hash")).count()
    hot_keys = materialize(
        hash_counts.where(F.col("count") > config.pool_pieces), "flooding-pieces"
    )
    pool = F.pmod(
        F.xxhash64("hash", F.when(F.isnotnull("count"), F.col("serial"))),
        F.lit(n_pools),
    )
    pooled = (
        staged.withColumn("hash", F.xxhash64(*_PIECE_COLUMNS))
        .join(hot_keys, "hash", "left")
        .select(*_PIECE_COLUMNS, pool.alias("pool"))
    )

    def pack_pool(members: pa.Table) -> pa.Table:
        ordered = members.sort_by(
            [
                ("length", "descending"),
                *((column, "ascending") for column in _PIECE_COLUMNS),
            ]
        )
        sequences, offsets = pack_with_refinement(
            ordered["length"].to_numpy(), config.capacity
        )
        sequence_ids = sequences * n_pools + ordered["pool"][0].as_py()
        packed = ordered.append_column("sequence_id", [sequence_ids]).append_column(
            "offset", [offsets]
        )
        return packed.drop_columns("pool")

    schema = StructType(
        [
            *pooled.drop("pool").schema,
            *StructType.fromDDL("sequence_id bigint, offset bigint"),
        ]
    )
    return pooled.groupBy("pool").applyInArrow(pack_pool, schema.toNullable())


def build_sequences(
    docs: DataFrame, tokenizer_file: str, config: Packing = Packing()
) -> DataFrame:
    """Return one row per training sequence: ``sequence_id``, token ``ids`` and the start ``offsets`` of its pieces."""
    pieces = materialize(
        split_into_pieces(docs, tokenizer_file, config, with_ids=True), "token-ids"
    )
    join_key = F.struct(*_PIECE_COLUMNS).alias("key")
    token_ids = pieces.select(join_key, "ids").dropDuplicates(["key"])
    packed = (
        pack_pieces(pieces, config)
        .select(join_key, "sequence_id", "offset")
        .join(token_ids, "key")
    )
    sequences = packed.groupBy("sequence_id").agg(
        ordered_list(["offset"], "ids").alias("parts")
    )
    return sequences.select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col("parts.offset").alias("offsets"),
    )


def pack_with_refinement(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`pack_sum_of_squares`, then recursively repack the emptier half if that uses fewer sequences.

    The algorithm keeps gaps of many sizes open for future pieces, which wastes space once the input ends.
    """
    sequences, offsets = pack_sum_of_squares(lengths.tolist(), capacity)
    fullest_first = np.argsort(-np.bincount(sequences, lengths), kind="stable")
    sequences = np.argsort(fullest_first)[sequences]
    n_fixed = len(fullest_first) // 2
    if n_fixed:
        repack_mask = sequences >= n_fixed
        new_sequences, new_offsets = pack_with_refinement(
            lengths[repack_mask], capacity
        )
        if n_fixed + new_sequences.max() < sequences.max():
            sequences[repack_mask], offsets[repack_mask] = (
                n_fixed + new_sequences,
                new_offsets,
            )
    return sequences, offsets


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in the given order and return their sequence indices and offsets. Ties are broken by best fit."""
    open_by_gap: defaultdict[int, list[int]] = defaultdict(list)
    # Track the change in the sum of squares when a sequence is removed from, or added to, each gap size's count.
    # Empty sequences are always available and those too full for any piece are closed, so neither is counted.
    min_length = min(lengths, default=1)
    remove_delta = np.full(capacity + 1, _NO_GAP_SENTINEL, np.int32)
    add_delta = np.ones(capacity + 1, np.int32)
    remove_delta[capacity] = add_delta[:min_length] = 0

    sequences, offsets, n_sequences = [], [], 0
    for length in lengths:
        new_gap = int(
            (remove_delta[length:] + add_delta[: capacity + 1 - length]).argmin()
        )
        gap = new_gap + length
        if gap == capacity:
            open_by_gap[gap].append(n_sequences)
            n_sequences += 1
        sequences.append(open_by_gap[gap].pop())
        offsets.append(capacity - gap)
        open_by_gap[new_gap].append(sequences[-1])
        for changed_gap in (
            size for size in (gap, new_gap) if min_length <= size < capacity
        ):
            count = len(open_by_gap[changed_gap])
            remove_delta[changed_gap] = 1 - 2 * count if count else _NO_GAP_SENTINEL
            add_delta[changed_gap] = 1 + 2 * count
    return np.array(sequences, np.int64), np.array(offsets, np.int64)


def _split_token_ids(
    parts: Iterable[np.ndarray], config: Packing
) -> Iterator[np.ndarray]:
    buffer = np.empty(0, np.uint32)
    for part in chain(parts, [np.array([config.end_id], np.uint32)]):
        buffer = np.concatenate([buffer, part])
        while len(buffer) > config.capacity:
            yield buffer[: config.capacity]
            buffer = buffer[config.capacity :]
    yield buffer
