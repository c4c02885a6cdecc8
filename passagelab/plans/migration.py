"""Migrate stored objects to an external store or a different embedding model."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from passagelab.clients.stores import UpsertClient
from passagelab.functions.scalars import hash_partition_value
from passagelab.functions.vectors import DEFAULT_DIMENSION
from passagelab.operators.calls import RetryPolicy
from passagelab.operators.embedding import Embedder
from passagelab.operators.external_store import upsert_objects
from passagelab.operators.stored import normalize_collection_names, validate_objects
from passagelab.sources.collections import Collection
from passagelab.sources.versioned import keep


def export_objects(
    objects: DataFrame,
    open_client: Callable[[], UpsertClient],
    quarantine_path: str,
    dimension: int = DEFAULT_DIMENSION,
    batch_size: int = 1000,
    retries: RetryPolicy = RetryPolicy(),
) -> int:
    """Quarantine objects that fail schema validation, upsert the valid ones and return the number sent."""
    validated = validate_objects(objects, dimension)
    keep(validated.where("fault IS NOT NULL"), quarantine_path)
    return upsert_objects(
        validated.where("fault IS NULL"), open_client, dimension, batch_size, retries
    )


def reembed_objects(
    objects: DataFrame, embedder: Embedder, target: Collection
) -> DataFrame:
    """Re-embed each object's text and write the results to ``target``, partitioned by source collection.

    Texts are repartitioned before embedding to avoid shuffling the new vectors.
    """
    texts = normalize_collection_names(objects.drop("embedding")).withColumn(
        "collection_key", hash_partition_value("collection_name")
    )
    embedded = embedder.embed(texts.hint("rebalance", "collection_key"))
    return target.write(embedded, embedder, partition_by=["collection_key"]).drop(
        "collection_key"
    )
