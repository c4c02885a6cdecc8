"""Operators for a vector store's exported objects and request logs."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.functions.vectors import (
    DEFAULT_DIMENSION,
    is_finite_vector,
    is_zero_vector,
)
from passagelab.operators.embedding import Embedder
from passagelab.operators.hits import SearchColumns
from passagelab.operators.search import (
    STORE_TOP_K,
    nearest_neighbours,
    retrieve_contexts,
)

# Each request searches only the objects in its own collection.
REQUEST_SEARCH = SearchColumns(
    query_key=["request_id"], object_id="object_id", within=["collection_name"]
)


def normalize_collection_names(df: DataFrame) -> DataFrame:
    """Lowercase ``collection_name``, since stores treat it as case-insensitive."""
    return df.withColumn("collection_name", F.lower("collection_name"))


def deduplicate_requests(request_log: DataFrame) -> DataFrame:
    """Deduplicate requests by ``request_id`` and lowercase their collection names. Supports streaming DataFrames."""
    return normalize_collection_names(request_log.dropDuplicates(["request_id"]))


def requested_top_k() -> Column:
    """Return the request's ``top_k``, falling back to the store's default."""
    return F.coalesce("top_k", F.lit(STORE_TOP_K))


def search_stored(
    request_log: DataFrame, objects: DataFrame, with_passages: bool = False
) -> DataFrame:
    """Run an exact search for each logged request, optionally including each object's text as ``passage``."""
    index = normalize_collection_names(objects).withColumnRenamed("text", "passage")
    columns = replace(REQUEST_SEARCH, carry=["passage"] if with_passages else [])
    return nearest_neighbours(
        deduplicate_requests(request_log), index, requested_top_k(), columns
    )


def search_stored_documents(request_log: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the nearest source documents for each logged request, each represented by its nearest chunk."""
    columns = replace(REQUEST_SEARCH, one_per="original_document_id")
    return nearest_neighbours(
        deduplicate_requests(request_log),
        normalize_collection_names(objects),
        requested_top_k(),
        columns,
    )


def retrieve_stored_contexts(
    requests: DataFrame, objects: DataFrame, top_k: int | None = None
) -> DataFrame:
    """Add hits as arrays to the output of :func:`deduplicate_requests`. ``top_k`` overrides the per-request value."""
    effective_top_k = requested_top_k() if top_k is None else top_k
    return retrieve_contexts(
        requests, normalize_collection_names(objects), effective_top_k, REQUEST_SEARCH
    )


def validate_objects(
    objects: DataFrame, dimension: int = DEFAULT_DIMENSION
) -> DataFrame:
    """Validate each object's vector and text. Set ``fault`` to the first failed check, or null if all pass."""
    fault = (
        F.when(F.isnull("embedding"), "no_vector")
        .when(F.size("embedding") != dimension, "wrong_length")
        .when(~is_finite_vector("embedding"), "not_finite")
        .when(is_zero_vector("embedding"), "zero_vector")
        .when(F.coalesce("text", F.lit("")) == "", "no_text")
    )
    return normalize_collection_names(objects).withColumn("fault", fault)


def fill_vectors(objects: DataFrame, embedder: Embedder) -> DataFrame:
    """Compute missing embeddings and record each vector's ``origin`` in a single scan."""
    is_supplied = F.isnotnull("embedding")
    origin = (
        F.when(is_supplied, "supplied")
        .when(F.isnull("text"), "none")
        .otherwise("default")
    )
    embedded = embedder.embed(
        objects.withColumn("_text", F.when(~is_supplied, F.col("text"))),
        "_text",
        "_vector",
    )
    filled = embedded.withColumns(
        {"origin": origin, "embedding": F.coalesce("embedding", "_vector")}
    )
    return filled.drop("_text", "_vector")
