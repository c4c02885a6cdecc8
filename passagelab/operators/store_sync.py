"""Incrementally sync a live collection with a table of objects, sending only the changes.

Source and target each summarise their objects as a Merkle-style tree of digests over key ranges. The comparison
descends only into ranges whose digests differ and lists the keys of the leaf ranges. Texts and vectors are never
fetched, and an unchanged collection needs just one summary of its top-level ranges, regardless of its size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.clients.stores import OBJECT_SCHEMA
from passagelab.clients.sync import (
    LISTING_SCHEMA,
    SUMMARY_SCHEMA,
    SyncClient,
    key_hash,
    object_digest,
)
from passagelab.functions.vectors import DEFAULT_DIMENSION
from passagelab.operators.bloom import apply_bloom_filter
from passagelab.operators.calls import (
    RetryPolicy,
    call_once,
    call_per_batch,
    send_batches,
)
from passagelab.operators.columns import project
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.scratch import materialize

# Ranges with more objects than this are split into 16 subranges. Smaller ranges are cheaper to list directly.
LEAF_OBJECTS = 256

_TOP_RANGES = [(f"{number:02x}",) for number in range(256)]
_RANGES_PER_CALL = 256


def sync_collection(
    name: str,
    objects: DataFrame,
    open_client: Callable[[], SyncClient],
    dimension: int = DEFAULT_DIMENSION,
    batch_size: int = 1000,
    retries: RetryPolicy = RetryPolicy(),
    source_file: Column | None = None,
) -> DataFrame:
    """Sync the collection to match ``objects`` exactly and return the result of :func:`find_differences`.

    ``objects`` must be materialised and have unique keys. Deletes run only after all upserts succeed, so the collection
    stays searchable throughout. After a failure, the next run picks up the remaining changes. If ``source_file``
    identifies each object's file, only files containing objects to upsert are read a second time.
    """
    call_once(open_client, lambda client: client.declare(name, dimension), retries)
    objects = objects.withColumn(
        "_file", F.lit(0) if source_file is None else F.xxhash64(source_file)
    )
    differences = find_differences(name, objects, open_client, retries, carry=["_file"])
    upserts = differences.where("action <> 'deleted'")
    deletes = differences.where("action = 'deleted'")
    file_hashes = [row["_file"] for row in upserts.select("_file").distinct().collect()]
    candidates = apply_bloom_filter(
        objects.where(F.col("_file").isin(file_hashes)), upserts, "chunk_id"
    )
    objects_to_upsert = candidates.join(upserts, "chunk_id", "left_semi")

    def upsert(client: SyncClient, batch: pa.Table) -> None:
        client.upsert(batch)

    def delete(client: SyncClient, batch: pa.Table) -> None:
        client.delete(name, batch["chunk_id"].to_pylist())

    send_batches(
        project(objects_to_upsert, OBJECT_SCHEMA),
        open_client,
        upsert,
        batch_size,
        retries,
    )
    send_batches(deletes.select("chunk_id"), open_client, delete, batch_size, retries)
    return differences.drop("_file")


def find_differences(
    name: str,
    objects: DataFrame,
    open_client: Callable[[], SyncClient],
    retries: RetryPolicy = RetryPolicy(),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each ``chunk_id`` to insert, update or delete, with its ``action``. Does not modify the collection.

    The ``carry`` columns are passed through from ``objects`` and are null for deletes.
    """
    spark = objects.sparkSession
    n_partitions = objects.sparkSession.sparkContext.defaultParallelism
    source_digests = objects.select(
        "chunk_id", key_hash().alias("place"), object_digest().alias("own"), *carry
    )
    source_digests = materialize(source_digests, "digests")

    def query_store(
        ranges: DataFrame,
        fetch: Callable[[SyncClient, list[str]], pa.Table],
        schema: str,
    ) -> DataFrame:
        def fetch_batch(client: SyncClient, batch: pa.Table) -> pa.Table:
            return fetch(client, batch["prefix"].to_pylist())

        sorted_ranges = (
            ranges.select("prefix")
            .repartitionByRange(n_partitions, "prefix")
            .sortWithinPartitions("prefix")
        )
        return call_per_batch(
            sorted_ranges, open_client, fetch_batch, schema, _RANGES_PER_CALL, retries
        )

    def filter_source(ranges: DataFrame, prefix_length: int) -> DataFrame:
        return source_digests.withColumn(
            "prefix", F.left("place", F.lit(prefix_length))
        ).join(ranges, "prefix", "left_semi")

    def summarize(
        prefix_length: int, client: SyncClient, prefixes: list[str]
    ) -> pa.Table:
        return client.summarize(name, prefixes, prefix_length)

    ranges, prefix_length = (
        create_local_dataframe(spark, _TOP_RANGES, "prefix string"),
        2,
    )
    needs_split = True
    while needs_split:
        next_length = prefix_length + 1
        source_summary = filter_source(ranges, prefix_length).groupBy(
            F.left("place", F.lit(next_length)).alias("prefix")
        )
        source_summary = source_summary.agg(
            F.count("*").alias("n_own"), F.bit_xor("own").alias("own")
        )
        joined = source_summary.join(
            query_store(ranges, partial(summarize, next_length), SUMMARY_SCHEMA),
            "prefix",
            "full",
        )
        mismatches = joined.where("NOT (own <=> digest AND n_own <=> n_objects)")
        ranges = materialize(
            mismatches.select("prefix", F.greatest("n_own", "n_objects").alias("size")),
            "key-ranges",
        )
        prefix_length, needs_split = (
            next_length,
            not ranges.where(F.col("size") > LEAF_OBJECTS).isEmpty(),
        )

    target_digests = query_store(
        ranges,
        lambda client, prefixes: client.list_digests(name, prefixes),
        LISTING_SCHEMA,
    )
    action = (
        F.when(F.isnull("digest"), "inserted")
        .when(F.isnull("own"), "deleted")
        .otherwise("updated")
    )
    mismatches = (
        filter_source(ranges, prefix_length)
        .join(target_digests, "chunk_id", "full")
        .where("NOT own <=> digest")
    )
    return materialize(
        mismatches.select("chunk_id", action.alias("action"), *carry), "differences"
    )
