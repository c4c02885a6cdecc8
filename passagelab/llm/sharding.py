"""Balanced, stable sharding with Maglev consistent hashing (Eisenbud et al., NSDI 2016).

Each shard's name determines its preference order over the slots of a prime-sized lookup table. Shards take
turns claiming their most preferred free slot until the table is full. Their slot counts therefore differ by
at most one, and adding or removing a shard reassigns very few of the other slots.
A document's key hashes to a slot, and the broadcast table gives its shard in constant time.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.llm.documents import unused_column_name
from passagelab.sources.literals import create_local_dataframe

# With fewer slots per shard, shard sizes could differ by more than one percent.
_MIN_SLOTS_PER_SHARD = 100
_MAX_SLOTS = 1 << 22


@dataclass(frozen=True)
class ShardTable:
    """A lookup table from slot to shard name."""

    owners: tuple[str, ...]

    @classmethod
    def numbered(cls, n_shards: int, n_slots: int = 65_537) -> ShardTable:
        """Build a table of equally weighted shards named ``shard-00000``, ``shard-00001`` and so on."""
        return cls.weighted(
            {f"shard-{index:05d}": 1 for index in range(n_shards)}, n_slots
        )

    @classmethod
    def weighted(
        cls, weights: Mapping[str, float], n_slots: int = 65_537
    ) -> ShardTable:
        """Build a table that assigns slots to each named shard in proportion to its weight.

        Keep ``n_slots`` fixed when the shards change: resizing the table reassigns nearly every document.
        """
        if not weights or min(weights.values()) <= 0:
            raise ValueError(
                "There must be at least one shard, and every weight must be positive"
            )
        min_slots = _MIN_SLOTS_PER_SHARD * len(weights)
        if not min_slots <= n_slots <= _MAX_SLOTS or not _is_prime(n_slots):
            raise ValueError(
                f"n_slots must be a prime from {min_slots} to {_MAX_SLOTS}"
            )

        owners: list[str | None] = [None] * n_slots
        preferences = {name: iter_slot_preferences(name, n_slots) for name in weights}
        shard_heap = sorted((1 / weight, name, 1) for name, weight in weights.items())
        for _ in range(n_slots):
            _, name, n_turns = shard_heap[0]
            owners[next(slot for slot in preferences[name] if owners[slot] is None)] = (
                name
            )
            heapq.heapreplace(
                shard_heap, ((n_turns + 1) / weights[name], name, n_turns + 1)
            )
        return cls(tuple(owners))

    def share_moved(self, other: ShardTable) -> float:
        """Return the fraction of documents reassigned by switching to another table of the same size."""
        return sum(
            a != b for a, b in zip(self.owners, other.owners, strict=True)
        ) / len(self.owners)


def iter_slot_preferences(shard: str, n_slots: int) -> Iterator[int]:
    """Iterate over slots in a shard's preference order. Any stride covers every slot because ``n_slots`` is prime."""
    digest = hashlib.sha256(shard.encode()).digest()
    offset = int.from_bytes(digest[:8], "big") % n_slots
    stride = int.from_bytes(digest[8:16], "big") % (n_slots - 1) + 1
    return ((offset + step * stride) % n_slots for step in range(n_slots))


def assign_shards(
    docs: DataFrame, table: ShardTable, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Assignment depends only on ``key_cols``, so rows with equal keys share a shard and editing a text does not
    move it. Null is treated like any other key. Other columns pass through unless they have one of these two names.
    """
    slot_col = unused_column_name(docs, "slot")
    owner_col = unused_column_name(docs, "owner")
    lookup = create_local_dataframe(
        docs.sparkSession,
        enumerate(table.owners),
        f"{slot_col} int, {owner_col} string",
    )
    with_slots = docs.withColumn(
        slot_col, F.pmod(F.xxhash64(*key_cols), F.lit(len(table.owners))).cast("int")
    )
    sharded = with_slots.join(F.broadcast(lookup), slot_col)
    return sharded.withColumns(
        {"slot": F.col(slot_col), "shard": F.col(owner_col)}
    ).drop(slot_col, owner_col)


def write_shards(
    docs: DataFrame, table: ShardTable, path: str, key_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new directory, partitioned by shard, and read it back.

    A shard that is too large for one task, for example because of a hot key, is split across several tasks.
    """
    sharded = assign_shards(docs, table, key_cols)
    sharded.hint("rebalance", "shard").write.partitionBy("shard").parquet(
        path, compression="zstd"
    )
    return docs.sparkSession.read.schema(sharded.schema).parquet(path)


def shard_sizes(sharded: DataFrame) -> DataFrame:
    """Return the shard manifest: ``n_documents`` and ``n_bytes`` of text for each non-empty shard."""
    n_bytes = F.coalesce(F.sum(F.octet_length("text")), F.lit(0))
    return sharded.groupBy("shard").agg(
        F.count("*").alias("n_documents"), n_bytes.alias("n_bytes")
    )


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )
