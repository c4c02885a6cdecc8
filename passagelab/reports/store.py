"""Vector store reports: inventory, reconciliation and response quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.functions.scalars import coalesce_zero, utc_day
from passagelab.functions.text import has_content, text_digest
from passagelab.functions.vectors import cosine_distance
from passagelab.operators.changes import CHANGE_ORDER
from passagelab.operators.grouping import earliest_per_key, latest_per_key
from passagelab.operators.ordering import with_predecessor
from passagelab.operators.responses import parse_responses
from passagelab.operators.stored import (
    deduplicate_requests,
    normalize_collection_names,
    search_stored,
)
from passagelab.sources.scratch import materialize


def has_collection(objects: DataFrame, name: str) -> bool:
    """Return whether the named collection (case-insensitive) has any objects. Stops at the first match."""
    return not objects.where(F.lower("collection_name") == name.lower()).isEmpty()


def catalog(objects: DataFrame, log: DataFrame) -> DataFrame:
    """List every stored or requested collection with its size, most common vector dimension and request count."""
    by_collection = normalize_collection_names(objects).groupBy("collection_name")
    sizes = by_collection.agg(
        F.count("*").alias("n_objects"),
        F.count_distinct("chunk_id").alias("n_chunk_ids"),
        F.max("written_at").alias("last_written_at"),
    )
    dimensions = by_collection.agg(
        F.mode(F.array_size("embedding"), deterministic=True).alias("dimension")
    )
    request_counts = (
        normalize_collection_names(log)
        .groupBy("collection_name")
        .agg(F.count_distinct("request_id").alias("n"))
    )
    return (
        sizes.join(dimensions, "collection_name")
        .join(request_counts, "collection_name", "full")
        .select(
            "collection_name",
            F.isnotnull("n_objects").alias("is_present"),
            coalesce_zero("n_objects").alias("n_objects"),
            coalesce_zero("n_chunk_ids").alias("n_chunk_ids"),
            "dimension",
            "last_written_at",
            coalesce_zero("n").alias("n_requests"),
        )
    )


def reconcile(corpus: DataFrame, changes: DataFrame, objects: DataFrame) -> DataFrame:
    """Classify each document's state in the store as ``missing``, ``orphaned``, ``stale`` or ``current``.

    Text is reduced to a boolean flag before the shuffle, and the three sources are combined in one aggregation.
    """
    is_content_upsert = (~F.col("is_delete") & has_content("text")).alias(
        "is_wanted_now"
    )
    latest_changes = latest_per_key(
        changes.select("doc_id", *CHANGE_ORDER, is_content_upsert),
        ["doc_id"],
        CHANGE_ORDER,
    )
    writes = objects.select(
        F.col("original_document_id").alias("doc_id"), "written_at"
    ).where("doc_id IS NOT NULL")
    documents = (
        corpus.select("doc_id", has_content("text").alias("was_wanted"))
        .unionByName(latest_changes, allowMissingColumns=True)
        .unionByName(writes, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.coalesce(F.max("is_wanted_now"), F.max("was_wanted"), F.lit(False)).alias(
                "is_wanted"
            ),
            F.count("written_at").alias("n_objects"),
            (F.max("changed_at") > F.max("written_at")).alias("is_stale"),
        )
    )
    is_expected = F.col("is_wanted")
    is_stored = F.col("n_objects") > 0
    status = (
        F.when(~is_stored, "missing")
        .when(~is_expected, "orphaned")
        .when(F.col("is_stale"), "stale")
    )
    return documents.where(is_expected | is_stored).select(
        "doc_id", "n_objects", status.otherwise("current").alias("status")
    )


def compute_embedding_drift(objects: DataFrame) -> DataFrame:
    """Compare each chunk version with the previous one, reporting text changes and cosine distance.

    Versions are linked using only their keys; text and embeddings are then joined on the unique object id.
    """
    keys = ["collection_name", "chunk_id"]
    order_by = ["written_at", "object_id"]
    versions = with_predecessor(
        normalize_collection_names(objects).select(*keys, *order_by),
        keys,
        order_by,
        "previous",
    )
    links = versions.select(
        "object_id", F.col("previous.object_id").alias("previous_object_id")
    ).dropna()
    lookup_ids = materialize(links, "rewrites").withColumn(
        "wanted", F.explode(F.array("object_id", "previous_object_id"))
    )
    content = F.struct(text_digest("text").alias("digest"), "embedding")
    is_new = F.col("wanted") == F.col("object_id")
    pairs = (
        lookup_ids.join(
            objects.select(F.col("object_id").alias("wanted"), "text", "embedding"),
            "wanted",
        )
        .groupBy("object_id", "previous_object_id")
        .agg(
            F.first(F.when(is_new, content), ignorenulls=True).alias("new"),
            F.first(F.when(~is_new, content), ignorenulls=True).alias("old"),
        )
    )
    return pairs.select(
        "object_id",
        "previous_object_id",
        (~F.equal_null("new.digest", "old.digest")).alias("text_changed"),
        cosine_distance("new.embedding", "old.embedding").alias("distance"),
    )


def summarize_daily_health(log: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize latency and counts of unanswered, failed and retried requests per collection and UTC day."""
    response_stats = (
        parse_responses(responses)
        .groupBy("request_id")
        .agg(
            (F.min("response_id") < F.max("response_id")).alias("is_retried"),
            F.min(F.when(F.isnull("fault"), F.col("answered_at"))).alias(
                "first_good_at"
            ),
        )
    )
    elapsed_ms = (F.unix_micros("first_good_at") - F.unix_micros("requested_at")) / 1000
    latency_ms = F.when(elapsed_ms < 0, 0.0).otherwise(elapsed_ms)
    has_response = F.isnotnull("is_retried")
    return (
        deduplicate_requests(log)
        .join(response_stats, "request_id", "left")
        .groupBy("collection_name", utc_day("requested_at").alias("request_day"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(~has_response).alias("n_unanswered"),
            F.count_if(has_response & F.isnull("first_good_at")).alias("n_failed"),
            F.count_if("is_retried").alias("n_retried"),
            F.avg(latency_ms).alias("mean_latency_ms"),
            F.max(latency_ms).alias("max_latency_ms"),
        )
    )


def audit_recall(log: DataFrame, responses: DataFrame, objects: DataFrame) -> DataFrame:
    """Compute passage recall against exact search per collection, using each request's first successful response."""
    order_by = ["answered_at", "response_id"]
    successful_responses = parse_responses(responses).where(F.isnull("fault"))
    digests = successful_responses.select(
        "request_id",
        *order_by,
        F.transform("hits.passage", text_digest).alias("digests"),
    )
    first_responses = earliest_per_key(digests, ["request_id"], order_by).drop(
        *order_by
    )
    requests = deduplicate_requests(log).select(
        "request_id", "collection_name", "embedding", "top_k"
    )
    audited = materialize(
        requests.join(first_responses, "request_id"), "audited-requests"
    )

    keys = ["collection_name", "request_id"]
    expected = search_stored(audited, objects, with_passages=True).select(
        *keys, text_digest("passage").alias("digest"), F.lit(True).alias("is_expected")
    )
    actual = audited.select(
        *keys, F.explode("digests").alias("digest"), F.lit(False).alias("is_expected")
    )
    matches = (
        expected.unionByName(actual)
        .groupBy(*keys, "digest")
        .agg(
            F.count_if("is_expected").alias("expected"),
            F.count_if(~F.col("is_expected")).alias("claimed"),
        )
        .groupBy("collection_name")
        .agg(
            F.sum("expected").alias("n_expected"),
            F.sum(F.least("expected", "claimed")).alias("n_found"),
        )
    )
    request_counts = audited.groupBy("collection_name").agg(
        F.count("*").alias("n_requests")
    )
    totals = request_counts.join(matches, "collection_name", "left").fillna(0)
    return totals.withColumn("recall", F.try_divide("n_found", "n_expected"))


def coverage(log: DataFrame, objects: DataFrame) -> DataFrame:
    """Count the objects retrieved at least once per collection, and identify the most frequently retrieved."""
    hit_counts = (
        search_stored(log, objects)
        .groupBy("collection_name", "object_id")
        .agg(F.count("*").alias("n"))
    )
    usage = hit_counts.groupBy("collection_name").agg(
        F.count("*").alias("n_retrieved"),
        F.sum("n").alias("n_hits"),
        F.min_by("object_id", F.struct(-F.col("n"), "object_id")).alias(
            "top_object_id"
        ),
        F.max("n").alias("top_hits"),
    )
    sizes = (
        normalize_collection_names(objects)
        .groupBy("collection_name")
        .agg(F.count("*").alias("n_objects"))
    )
    return sizes.join(usage, "collection_name", "left").select(
        "collection_name",
        "n_objects",
        coalesce_zero("n_retrieved").alias("n_retrieved"),
        coalesce_zero("n_hits").alias("n_hits"),
        (coalesce_zero("n_retrieved") / F.col("n_objects")).alias("coverage"),
        "top_object_id",
        "top_hits",
    )
