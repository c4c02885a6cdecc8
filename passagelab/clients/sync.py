"""Client interface for incrementally syncing a live collection, with a file-based implementation."""

from __future__ import annotations

import hashlib
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.clients.stores import (
    OBJECT_VERSION,
    FolderStoreClient,
    UpsertClient,
    read_folder_versions,
)
from passagelab.operators.grouping import latest_per_key
from passagelab.sources.files import get_file_count_and_size, exists, to_uri
from passagelab.sources.scratch import create_scratch_folder

SUMMARY_SCHEMA = "prefix string, n_objects bigint, digest bigint"
LISTING_SCHEMA = "chunk_id string, digest bigint"

# Approximate input size per task when building the digest listing.
_BYTES_PER_TASK = 32 << 20


def key_hash() -> Column:
    """Return the hex MD5 of ``chunk_id``. Key ranges are defined by hash prefix, so they are evenly populated."""
    return F.md5("chunk_id")


def digest_of(chunk_id: str, text: str, embedding: Sequence[float]) -> int:
    """Return the first eight bytes of an object's SHA-256 as an integer, which clients can store as a property."""
    key_bytes = chunk_id.encode()
    text_bytes = text.encode()
    content = b"%d:%d:%b%b%b" % (
        len(key_bytes),
        len(text_bytes),
        key_bytes,
        text_bytes,
        np.asarray(embedding, "<f4").tobytes(),
    )
    return int.from_bytes(hashlib.sha256(content).digest()[:8], "big", signed=True)


def object_digest() -> Column:
    """Apply :func:`digest_of` to the ``chunk_id``, ``text`` and ``embedding`` columns, treating null text as empty."""

    @F.arrow_udf("bigint")
    def compute_digests(
        chunk_ids: pa.Array, texts: pa.Array, embeddings: pa.Array
    ) -> pa.Array:
        columns = (
            chunk_ids.to_pylist(),
            texts.fill_null("").to_pylist(),
            embeddings.to_numpy(zero_copy_only=False),
        )
        return pa.array(map(digest_of, *columns), pa.int64())

    return compute_digests("chunk_id", "text", "embedding")


class SyncClient(UpsertClient, Protocol):
    """Interface for reading digests and deleting objects. Each call's ``prefixes`` are sorted and of equal length."""

    def summarize(
        self, collection_name: str, prefixes: list[str], prefix_length: int
    ) -> pa.Table:
        """Return ``n_objects`` and the digest XOR per non-empty ``prefix`` of the given length under ``prefixes``."""

    def list_digests(self, collection_name: str, prefixes: list[str]) -> pa.Table:
        """Return the ``chunk_id`` and ``digest`` of each object whose key hash starts with one of ``prefixes``."""

    def delete(self, collection_name: str, chunk_ids: list[str]) -> None:
        """Delete the given objects, if they exist."""


class FolderSyncClient(FolderStoreClient):
    """File-based sync client that uses a sorted digest listing at ``listing_path`` instead of a key index.

    If the listing is restricted by ``collection_filter``, querying any other collection raises an error.
    """

    def __init__(
        self, folder: str, listing_path: str, collection_filter: str | None = None
    ) -> None:
        super().__init__(folder)
        self._listing = listing_path
        self._only = collection_filter

    def summarize(
        self, collection_name: str, prefixes: list[str], prefix_length: int
    ) -> pa.Table:
        """Aggregate the listing by hash prefix, one batch at a time."""
        counts, digests = Counter(), Counter()
        for batch in self._listed(collection_name, prefixes):
            for hashed_key, digest in zip(
                batch["place"].to_pylist(), batch["digest"].to_pylist()
            ):
                counts[hashed_key[:prefix_length]] += 1
                digests[hashed_key[:prefix_length]] ^= digest
        return pa.table(
            {
                "prefix": [*counts],
                "n_objects": [*counts.values()],
                "digest": [*digests.values()],
            }
        )

    def list_digests(self, collection_name: str, prefixes: list[str]) -> pa.Table:
        """Return the listing rows that match the collection and prefixes."""
        return self._listed(collection_name, prefixes).read_all()

    def delete(self, collection_name: str, chunk_ids: list[str]) -> None:
        """Write a tombstone (a new version without an embedding) for each object."""
        common_fields = {
            "collection_name": collection_name,
            "generation": self._generation(collection_name),
        }
        tombstones = [
            {**common_fields, "chunk_id": key, "written_at": datetime.now(timezone.utc)}
            for key in chunk_ids
        ]
        self._put(
            pa.Table.from_pylist(tombstones),
            f"{self._folder}/objects/{uuid.uuid4().hex}.parquet",
        )

    def _listed(
        self, collection_name: str, prefixes: list[str]
    ) -> pa.RecordBatchReader:
        if self._only not in (None, collection_name):
            raise ValueError(
                f"The folder was opened for the collection {self._only!r}, not {collection_name!r}"
            )
        name_col = ds.field("collection_name")
        hash_col = ds.field("place")
        in_range = (
            (name_col == collection_name)
            & (hash_col >= prefixes[0])
            & (hash_col < f"{prefixes[-1]}g")
        )
        matches_prefix = in_range & pc.utf8_slice_codeunits(
            hash_col, 0, len(prefixes[0])
        ).isin(prefixes)
        return (
            ds.dataset(self._listing)
            .scanner(filter=matches_prefix, use_threads=False)
            .to_reader()
        )


def create_folder_sync_factory(
    spark: SparkSession, folder: str, collection_filter: str | None = None
) -> Callable[[], SyncClient]:
    """Return a client factory backed by a snapshot of the folder's digests, optionally for a single collection."""
    listing_path = f"{create_scratch_folder(spark, 'listing')}/rows"
    versions = read_folder_versions(spark, folder)
    if collection_filter is not None:
        collection_filter = collection_filter.lower()
        versions = versions.where(F.col("collection_name") == collection_filter)
    size_bytes = (
        get_file_count_and_size(spark, folder)[1] if exists(spark, folder) else 0
    )
    n_tasks = max(spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK)
    # Each batch is a small file, so coalesce to avoid the overhead of one Python UDF call per file.
    _sorted_digests(versions.coalesce(n_tasks), n_tasks).write.parquet(listing_path)
    return partial(
        FolderSyncClient,
        to_uri(spark, folder),
        to_uri(spark, listing_path),
        collection_filter,
    )


def _sorted_digests(versions: DataFrame, n_partitions: int) -> DataFrame:
    """Return the digest of each object's latest version, range-partitioned by key hash and sorted within partitions.

    Text and embeddings are never shuffled. Key hashes are uniformly distributed, so range boundaries need no
    sampling pass, and a single shuffle serves both version deduplication and sorting.
    """
    key_cols = ["range", "collection_name", "place", "chunk_id"]
    hash_fraction = F.conv(F.substring("place", 1, 8), 16, 10).cast("bigint") / 16**8
    digest = F.when(F.isnotnull("embedding"), object_digest()).alias("digest")
    digests = versions.select(
        "collection_name",
        key_hash().alias("place"),
        "chunk_id",
        *OBJECT_VERSION,
        digest,
    )
    partitioned = digests.withColumn(
        "range", (hash_fraction * n_partitions).cast("int")
    ).repartitionById(n_partitions, "range")
    live_digests = latest_per_key(partitioned, key_cols, OBJECT_VERSION).where(
        "digest IS NOT NULL"
    )
    return live_digests.sortWithinPartitions(*key_cols).drop("range", *OBJECT_VERSION)
