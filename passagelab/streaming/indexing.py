"""Incrementally update a collection from a stream of document updates and deletes."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from passagelab.operators.changes import CHANGE_ORDER, get_latest_changes
from passagelab.operators.chunking import Chunking
from passagelab.operators.columns import as_documents
from passagelab.operators.embedding import Embedder, HashedEmbedder
from passagelab.operators.grouping import filter_to_range
from passagelab.plans.indexing import chunk_and_embed
from passagelab.sources.collections import Collection
from passagelab.sources.keyed import KeyedTable
from passagelab.sources.scratch import materialize, scratch_scope
from passagelab.sources.versioned import VersionedTable


def index_changes(
    changes: DataFrame,
    collection: Collection,
    chunking: Chunking = Chunking(),
    embedder: Embedder = HashedEmbedder(),
) -> DataStreamWriter:
    """Merge each micro-batch of changes into the collection.

    If the stream creates the collection, every chunk records its source ``change_id``. An existing
    collection keeps its schema and chunking settings.

    A narrow side table tracks the last change applied to each document, including deletes, so stale changes
    that arrive out of order are ignored. It is updated after the collection, which makes replays idempotent: a
    batch replayed between the two writes overwrites the same chunks, and one replayed later has no new changes.
    """
    passthrough_columns = ["change_id"]
    if collection.exists():
        passthrough_columns = [
            column
            for column in passthrough_columns
            if column in collection.read(embedder).columns
        ]
        chunking = Chunking(**collection.properties["chunking"])
        collection.by_document.ensure_buckets()

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        applied_changes = KeyedTable(
            VersionedTable(
                batch.sparkSession, f"{collection.table.path}/applied-changes"
            ),
            ["doc_id"],
        )
        latest_changes = get_latest_changes(batch)
        if applied_changes.base.exists():
            previous_changes = filter_to_range(
                applied_changes.read(), batch, "doc_id"
            ).join(latest_changes.select("doc_id"), "doc_id", "left_semi")
            applied_versions = previous_changes.select(
                "doc_id", F.struct(*CHANGE_ORDER).alias("stamp")
            )
            is_newer = F.isnull("stamp") | (F.struct(*CHANGE_ORDER) > F.col("stamp"))
            latest_changes = (
                latest_changes.join(applied_versions, "doc_id", "left")
                .where(is_newer)
                .drop("stamp")
            )
        with scratch_scope():
            latest_changes = materialize(latest_changes, "changes")
            documents = as_documents(latest_changes, carry=passthrough_columns)
            chunks = chunk_and_embed(documents, chunking, embedder)
            collection.replace_documents(
                documents, chunks, embedder, {"chunking": asdict(chunking)}
            )
            applied_changes.upsert(
                latest_changes.drop("text"), latest_changes.select("doc_id")
            )

    return changes.writeStream.foreachBatch(merge_batch)
