"""Answer streaming search requests, and join them to an external store's responses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from passagelab.operators.grouping import filter_to_range
from passagelab.operators.responses import parse_responses
from passagelab.operators.stored import (
    deduplicate_requests,
    normalize_collection_names,
    retrieve_stored_contexts,
)
from passagelab.sources.scratch import materialize
from passagelab.sources.versioned import Properties, VersionedTable
from passagelab.streaming.runner import (
    make_idempotent_batch_writer,
    deduplicate_within_batches,
)

# Above this many requested collections per batch, searching all collections is cheaper than a long IN filter.
_MAX_LISTED_COLLECTIONS = 10_000


def answer_requests(
    requests: DataFrame, objects: DataFrame, answers: VersionedTable
) -> DataStreamWriter:
    """Append each request's ``object_ids`` and ``retrieved_chunks`` to ``answers``, exactly once.

    Requests are deduplicated against the output table, so arbitrarily late duplicates need no streaming state.
    Each micro-batch reads only the answers in its id range, and searches only the requested collections.
    """

    def answer_batch(batch: DataFrame, properties: Properties) -> None:
        new_requests = materialize(deduplicate_requests(batch), "requests")
        if answers.exists():
            existing_answers = filter_to_range(
                answers.read(), new_requests, "request_id"
            )
            new_requests = materialize(
                new_requests.join(existing_answers, "request_id", "left_anti"),
                "requests",
            )
        contexts = retrieve_stored_contexts(
            new_requests, _filter_requested_collections(objects, new_requests)
        ).withColumnRenamed("chunk_ids", "object_ids")
        answers.append(
            contexts.select("request_id", "object_ids", "retrieved_chunks"), properties
        )

    return requests.writeStream.foreachBatch(
        make_idempotent_batch_writer(answers, answer_batch)
    )


def match_responses(
    requests: DataFrame,
    responses: DataFrame,
    matches: VersionedTable,
    max_latency_seconds: int = 60,
    max_lateness: str | None = None,
) -> DataStreamWriter:
    """Append each valid response within the latency limit to ``matches``, joined to its request's question.

    Either side of the stream-stream join may arrive first. By default join state is kept indefinitely;
    ``max_lateness``, such as ``"7 days"``, sets a watermark that bounds the state and drops later rows.
    """

    def deduplicate(df: DataFrame, key: str, time_column: str) -> DataFrame:
        batch_deduplicated = deduplicate_within_batches(df, key)
        return (
            batch_deduplicated.withWatermark(time_column, max_lateness)
            if max_lateness
            else batch_deduplicated
        ).dropDuplicates([key, time_column])

    def time_bucket(time_column: str) -> Column:
        return F.floor(F.unix_seconds(time_column) / max_latency_seconds)

    # Adding a time bucket to the join key reduces state store skew when one request has many responses.
    bucketed_requests = deduplicate(
        requests.select("request_id", "question", "requested_at"),
        "request_id",
        "requested_at",
    )
    bucketed_requests = bucketed_requests.withColumn(
        "slot",
        F.explode(
            F.array(time_bucket("requested_at"), time_bucket("requested_at") + 1)
        ),
    )
    valid_responses = parse_responses(responses).where(F.isnull("fault"))
    passages = valid_responses.select(
        "response_id",
        "request_id",
        "answered_at",
        F.col("hits.passage").alias("retrieved_chunks"),
    )
    bucketed_responses = deduplicate(passages, "response_id", "answered_at").withColumn(
        "slot", time_bucket("answered_at")
    )

    deadline = bucketed_requests["requested_at"] + F.expr(
        f"INTERVAL {max_latency_seconds:d} SECONDS"
    )
    join_conditions = [
        bucketed_requests["request_id"] == bucketed_responses["request_id"],
        bucketed_requests["slot"] == bucketed_responses["slot"],
        bucketed_responses["answered_at"].between(
            bucketed_requests["requested_at"], deadline
        ),
    ]
    latency = F.unix_micros("answered_at") - F.unix_micros("requested_at")
    matched = bucketed_requests.join(bucketed_responses, join_conditions).select(
        "response_id",
        bucketed_requests["request_id"],
        "question",
        "retrieved_chunks",
        latency.alias("latency_us"),
    )
    return matched.writeStream.foreachBatch(
        make_idempotent_batch_writer(matches, matches.append)
    )


def _filter_requested_collections(objects: DataFrame, requests: DataFrame) -> DataFrame:
    names = (
        requests.select("collection_name")
        .distinct()
        .limit(_MAX_LISTED_COLLECTIONS + 1)
        .collect()
    )
    if len(names) > _MAX_LISTED_COLLECTIONS:
        return objects
    return normalize_collection_names(objects).where(
        F.col("collection_name").isin([name for (name,) in names])
    )
