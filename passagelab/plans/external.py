"""Indexing and evaluation pipelines for an external vector store."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.clients.stores import UpsertClient
from passagelab.clients.sync import SyncClient
from passagelab.operators.calls import RetryPolicy
from passagelab.operators.chunking import Chunking
from passagelab.operators.embedding import Embedder, HashedEmbedder
from passagelab.operators.external_store import (
    StoreAccess,
    look_up_if_collection_exists,
    replace_collection,
)
from passagelab.operators.judging import Judge, LexicalJudge, metric_means
from passagelab.operators.store_sync import sync_collection
from passagelab.operators.stored import validate_objects
from passagelab.plans.evaluation import Evaluation
from passagelab.plans.indexing import chunk_and_embed
from passagelab.sources.collections import DEFAULT_COLLECTION
from passagelab.sources.results import write_results
from passagelab.sources.scratch import materialize
from passagelab.sources.versioned import keep, write_with_quarantine


def index_to_store(
    documents: DataFrame,
    open_client: Callable[[], UpsertClient],
    output_dir: str,
    collection_name: str = DEFAULT_COLLECTION,
    chunking: Chunking = Chunking(),
    embedder: Embedder = HashedEmbedder(),
    batch_size: int = 1000,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Chunk and embed documents, overwrite a store collection with the valid chunks, and return them.

    Chunks are first persisted to ``<output_dir>/chunks``, and invalid ones are quarantined with their ``fault``.
    This way a model failure leaves the store unchanged, and task retries do not recompute embeddings.
    """
    valid_objects = _build_and_persist_objects(
        documents, output_dir, collection_name, chunking, embedder
    )
    replace_collection(
        collection_name.lower(),
        valid_objects,
        open_client,
        embedder.dimension,
        batch_size,
        retries,
    )
    return valid_objects


def sync_to_store(
    documents: DataFrame,
    open_client: Callable[[], SyncClient],
    output_dir: str,
    collection_name: str = DEFAULT_COLLECTION,
    chunking: Chunking = Chunking(),
    embedder: Embedder = HashedEmbedder(),
    batch_size: int = 1000,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Incrementally sync the store to the state :func:`index_to_store` would produce, keeping the collection online.

    Returns each affected ``chunk_id`` with its ``action``. These rows are also persisted to ``<output_dir>/actions``
    with their ``collection_name``.
    """
    valid_objects = _build_and_persist_objects(
        documents, output_dir, collection_name, chunking, embedder
    )
    name = collection_name.lower()
    source_file = F.col("_metadata.file_name")
    actions = sync_collection(
        name,
        valid_objects,
        open_client,
        embedder.dimension,
        batch_size,
        retries,
        source_file,
    )
    collection_actions = actions.withColumn("collection_name", F.lit(name))
    return keep(collection_actions, f"{output_dir}/actions").drop("collection_name")


def _build_and_persist_objects(
    documents: DataFrame,
    output_dir: str,
    collection_name: str,
    chunking: Chunking,
    embedder: Embedder,
) -> DataFrame:
    objects = chunk_and_embed(documents, chunking, embedder).select(
        F.lit(collection_name).alias("collection_name"),
        F.col("id").alias("chunk_id"),
        F.xxhash64("id").alias("object_id"),
        "text",
        "embedding",
        F.lit(datetime.now(timezone.utc)).alias("written_at"),
    )
    valid_objects, _ = write_with_quarantine(
        validate_objects(objects, embedder.dimension), f"{output_dir}/chunks", "fault"
    )
    return valid_objects


def evaluate_store(
    questions: DataFrame,
    store: StoreAccess,
    results_path: str,
    collection_name: str = DEFAULT_COLLECTION,
    evaluation: Evaluation = Evaluation(),
) -> DataFrame:
    """Embed questions and evaluate them against one store collection using :func:`evaluate_store_requests`."""
    requests = evaluation.embedder.embed(questions, text="question").withColumns(
        {
            "collection_name": F.lit(collection_name.lower()),
            "top_k": F.lit(evaluation.top_k),
        }
    )
    return evaluate_store_requests(
        materialize(requests, "requests"), store, results_path, evaluation.judge
    )


def evaluate_store_requests(
    requests: DataFrame,
    store: StoreAccess,
    output_dir: str,
    judge: Judge = LexicalJudge(),
) -> DataFrame:
    """Query the store for each request, score the retrieved passages, and write mean scores per collection as CSV.

    Failed requests get null scores and are excluded from the means, since they do not reflect retrieval quality.
    Each request's passages and scores, or its failure reason, are persisted to ``<output_dir>/scores``.
    """
    responses = look_up_if_collection_exists(requests, store).drop(
        "embedding", *store.request_columns, *store.collection_columns
    )
    # Avoid a column name collision: a judge may report its own calls under the same names.
    responses = responses.withColumnsRenamed(
        {"n_calls": "n_lookups", "error_text": "failure"}
    )
    failed = responses.where("NOT succeeded")
    scored = judge.score(responses.where("succeeded")).unionByName(
        failed, allowMissingColumns=True
    )
    means = (
        keep(scored, f"{output_dir}/scores")
        .groupBy("collection_name", "is_present")
        .agg(
            F.count("*").alias("n_requests"),
            F.sum("n_lookups").alias("n_calls"),
            F.count_if(~F.col("succeeded")).alias("n_failed"),
            F.count_if(F.array_size("retrieved_chunks") == 0).alias("n_without_hits"),
            *metric_means(),
        )
    )
    return write_results(means, f"{output_dir}/means")
