"""Validate, load, search and monitor an external vector store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.clients.recordings import REPLAY_RETRIES, with_recordings
from passagelab.clients.stores import (
    OBJECT_KEY,
    FolderStoreClient,
    InterruptedSearchClient,
    RecordedSearchClient,
    read_folder_store,
)
from passagelab.clients.sync import create_folder_sync_factory
from passagelab.operators.changes import apply_changes
from passagelab.operators.external_store import StoreAccess, look_up_passages
from passagelab.operators.hot_keys import skew_join
from passagelab.operators.stored import (
    deduplicate_requests,
    normalize_collection_names,
    validate_objects,
)
from passagelab.plans.external import (
    evaluate_store_requests,
    index_to_store,
    sync_to_store,
)
from passagelab.plans.lookups import look_up_in_passes
from passagelab.plans.migration import export_objects
from passagelab.reports.store import (
    audit_recall,
    catalog,
    coverage,
    summarize_daily_health,
    reconcile,
    compute_embedding_drift,
)
from passagelab.sources.collections import DEFAULT_COLLECTION
from passagelab.sources.files import to_uri
from passagelab.sources.scratch import materialize, resolve_output_folder
from passagelab.sources.tables import Tables
from passagelab.sources.versioned import VersionedTable, keep, write_with_quarantine

_CALLS_BEFORE_OUTAGE = 32


def validate_stored_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate objects against the collection schema, writing valid rows and quarantining invalid ones."""
    validated = validate_objects(
        Tables(spark, data_dir).read("stored_chunks", spread=True)
    )
    with_dimension = validated.withColumn("dimension", F.array_size("embedding"))
    valid, quarantined = write_with_quarantine(
        with_dimension, f"{resolve_output_folder(spark, output_dir)}/objects", "fault"
    )
    statuses = valid.withColumn("status", F.lit("ok")).unionByName(
        quarantined.withColumnRenamed("fault", "status")
    )
    return statuses.select("object_id", "collection_name", "dimension", "status")


def export_to_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert all valid objects into a simulated, folder-backed store and return its contents."""
    folder = resolve_output_folder(spark, output_dir)
    client_factory = partial(FolderStoreClient, to_uri(spark, f"{folder}/store"))
    export_objects(
        Tables(spark, data_dir).read("stored_chunks"),
        client_factory,
        f"{folder}/quarantine",
    )
    return read_folder_store(spark, f"{folder}/store").drop("written_at")


def index_into_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed a store with the exported objects, index the corpus into one collection, and return all objects."""
    folder = resolve_output_folder(spark, output_dir)
    export_to_store(spark, data_dir, folder)
    client_factory = partial(FolderStoreClient, to_uri(spark, f"{folder}/store"))
    index_to_store(Tables(spark, data_dir).documents(), client_factory, folder)
    return read_folder_store(spark, f"{folder}/store").drop("object_id", "written_at")


def sync_live_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally sync a live store from the change log and return the action taken for each object.

    Runs :func:`index_into_store` first if the store has not been populated yet.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    if not VersionedTable(spark, f"{folder}/chunks").exists():
        index_into_store(spark, data_dir, folder)
    documents = apply_changes(tables.documents(), tables.read("corpus_changes"))
    sync_to_store(
        documents,
        create_folder_sync_factory(spark, f"{folder}/store", DEFAULT_COLLECTION),
        folder,
    )
    # The saved actions have the full object key, so the join reuses the shuffle that selects the latest versions.
    actions = VersionedTable(spark, f"{folder}/actions").read()
    objects = read_folder_store(spark, f"{folder}/store").join(
        actions, OBJECT_KEY, "full"
    )
    return objects.select(
        *OBJECT_KEY,
        F.coalesce("action", F.lit("kept")).alias("action"),
        "text",
        "embedding",
    )


def store_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch each request's passages with retries, using a store client that replays the response log.

    Also writes failed requests with their last error.
    """
    requests = _read_requests_with_responses(Tables(spark, data_dir)).drop("question")
    results = look_up_passages(
        requests, RecordedSearchClient, REPLAY_RETRIES, pass_along=["recorded"]
    )
    failures = results.where("NOT succeeded").select(
        "request_id", "collection_name", "n_calls", "error_text"
    )
    keep(failures, f"{resolve_output_folder(spark, output_dir)}/failed-requests")
    return results.select("request_id", "n_calls", "succeeded", "retrieved_chunks")


def lookup_through_outage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fetch each request's passages, simulating a store outage early in the first pass and recovery by the second."""
    client_factory = partial(InterruptedSearchClient, _CALLS_BEFORE_OUTAGE)
    store_config = StoreAccess(
        client_factory,
        REPLAY_RETRIES,
        request_columns=["recorded", "pass_number", "n_calls"],
    )
    requests = _read_requests_with_responses(Tables(spark, data_dir)).drop("question")
    results = look_up_in_passes(
        requests,
        store_config,
        resolve_output_folder(spark, output_dir),
        pause_seconds=0,
    )
    return results.select(
        "request_id",
        "pass_number",
        "n_refused",
        "n_calls",
        "succeeded",
        "retrieved_chunks",
    )


def evaluate_through_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return mean scores and failed lookup counts per collection, replaying the store from its dump and log."""
    tables = Tables(spark, data_dir)
    objects = normalize_collection_names(tables.read("stored_chunks"))
    object_counts = objects.groupBy("collection_name").agg(
        F.count("*").alias("n_dumped")
    )
    request_counts = (
        normalize_collection_names(tables.read("search_requests"))
        .groupBy("collection_name")
        .count()
    )
    requests = skew_join(
        _read_requests_with_responses(tables),
        object_counts,
        "collection_name",
        "left",
        request_counts,
    )
    store_config = StoreAccess(
        RecordedSearchClient,
        REPLAY_RETRIES,
        request_columns=["recorded"],
        collection_columns=["n_dumped"],
    )
    return evaluate_store_requests(
        materialize(requests, "requests"),
        store_config,
        resolve_output_folder(spark, output_dir),
    )


def collection_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List collections with their size and dimension, including requested collections that do not exist."""
    tables = Tables(spark, data_dir)
    return catalog(tables.read("stored_chunks"), tables.read("search_requests"))


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store against the corpus to identify missing, stale and orphaned documents."""
    tables = Tables(spark, data_dir)
    return reconcile(
        tables.read("corpus"),
        tables.read("corpus_changes"),
        tables.read("stored_chunks"),
    )


def embedding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the embedding distance between consecutive versions of each chunk."""
    return compute_embedding_drift(Tables(spark, data_dir).read("stored_chunks"))


def store_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report latency and counts of unanswered, failed and retried searches per collection and day."""
    tables = Tables(spark, data_dir)
    return summarize_daily_health(
        tables.read("search_requests"), tables.read("store_responses", spread=True)
    )


def audit_store_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-collection recall of the store's logged responses against an exact search."""
    tables = Tables(spark, data_dir)
    responses = tables.read("store_responses", spread=True)
    objects = tables.read("stored_chunks", spread=True)
    return audit_recall(tables.read("search_requests"), responses, objects)


def index_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fraction of objects ever retrieved and the most frequently retrieved object per collection."""
    tables = Tables(spark, data_dir)
    return coverage(
        tables.read("search_requests"), tables.read("stored_chunks", spread=True)
    )


def _read_requests_with_responses(tables: Tables) -> DataFrame:
    return with_recordings(
        deduplicate_requests(tables.read("search_requests")).drop(
            "requested_at", "logged_at"
        ),
        tables.read("store_responses"),
        key="request_id",
        order=["answered_at", "response_id"],
        max_calls=REPLAY_RETRIES.max_calls,
    )
