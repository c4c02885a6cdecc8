"""Load objects into an external vector store, and search one."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField

from passagelab.clients.stores import (
    OBJECT_KEY,
    OBJECT_SCHEMA,
    OBJECT_VERSION,
    SearchClient,
    SearchRequest,
    UpsertClient,
)
from passagelab.functions.vectors import DEFAULT_DIMENSION
from passagelab.operators.breaker import call_with_circuit_breaker
from passagelab.operators.calls import RetryPolicy, call_per_row, send_batches
from passagelab.operators.columns import project
from passagelab.operators.grouping import latest_per_key
from passagelab.operators.hot_keys import skew_join
from passagelab.operators.responses import parse_passages
from passagelab.operators.search import STORE_TOP_K

_REQUEST_COLUMNS = ["collection_name", "embedding", "top_k"]
_PASSAGES_FIELD = StructField("retrieved_chunks", ArrayType(StringType()))


@dataclass(frozen=True)
class StoreAccess:
    """How tasks search a store.

    Attributes:
        open_client: called once per task.
        concurrency: how many calls a task makes at a time.
        request_columns: further columns that the client gets with each search.
        collection_columns: further columns, equal for all requests of a collection, that it gets with the
            question whether that collection exists.
        max_refusals: where lookups can be deferred, a client gives up after so many refused calls in a row.
    """

    open_client: Callable[[], SearchClient]
    retries: RetryPolicy = RetryPolicy()
    concurrency: int = 1
    request_columns: Sequence[str] = ()
    collection_columns: Sequence[str] = ()
    max_refusals: int = 3


def upsert_objects(
    objects: DataFrame,
    open_client: Callable[[], UpsertClient],
    dimension: int = DEFAULT_DIMENSION,
    batch_size: int = 1000,
    retries: RetryPolicy = RetryPolicy(),
) -> int:
    """Declare every collection, then send the latest version of each object. Returns how many were sent.

    A key is sent once, so neither the order of batches nor a repeated task can change the outcome.
    """

    def declare(client: UpsertClient, names: pa.Table) -> None:
        client.declare(names["collection_name"][0].as_py(), dimension)

    send_batches(
        objects.select("collection_name").distinct(), open_client, declare, 1, retries
    )
    latest = latest_per_key(project(objects, OBJECT_SCHEMA), OBJECT_KEY, OBJECT_VERSION)
    return send_batches(latest, open_client, _upsert, batch_size, retries)


def replace_collection(
    name: str,
    objects: DataFrame,
    open_client: Callable[[], UpsertClient],
    dimension: int = DEFAULT_DIMENSION,
    batch_size: int = 1000,
    retries: RetryPolicy = RetryPolicy(),
) -> int:
    """Empty a collection, declare it anew and send objects with distinct keys, without a shuffle. Returns how many."""
    with closing(open_client()) as client:
        retries.insist(client.drop, name)
        retries.insist(client.declare, name, dimension)
    return send_batches(
        project(objects, OBJECT_SCHEMA), open_client, _upsert, batch_size, retries
    )


def _upsert(client: UpsertClient, batch: pa.Table) -> None:
    client.upsert(batch)


def look_up_passages(
    requests: DataFrame,
    open_client: Callable[[], SearchClient],
    retries: RetryPolicy = RetryPolicy(),
    concurrency: int = 1,
    pass_along: Sequence[str] = (),
) -> DataFrame:
    """Search the store for each row's ``collection_name``, ``embedding`` and ``top_k``.

    Adds ``n_calls``, ``succeeded``, ``retrieved_chunks`` and ``error_text``. A bad response is retried like
    a failed call. A failed request has a null list, which sets it apart from one without hits.
    """
    inputs = [*_REQUEST_COLUMNS, *pass_along]
    search = partial(_search, pass_along)
    answered = call_per_row(
        requests, open_client, search, inputs, _PASSAGES_FIELD, retries, concurrency
    )
    return answered.withColumn("succeeded", F.isnull("error_text"))


def look_up_with_circuit_breaker(requests: DataFrame, store: StoreAccess) -> DataFrame:
    """:func:`look_up_passages` behind a circuit breaker; see :func:`call_until_outage`."""
    inputs = [*_REQUEST_COLUMNS, *store.request_columns]
    search = partial(_search, store.request_columns)
    limits = store.retries, store.concurrency, store.max_refusals
    answered = call_with_circuit_breaker(
        requests, store.open_client, search, inputs, _PASSAGES_FIELD, *limits
    )
    return answered.withColumn("succeeded", F.isnull("error_text"))


def _search(
    pass_along: Sequence[str], client: SearchClient, row: dict[str, Any]
) -> list[str | None]:
    top_k = STORE_TOP_K if row["top_k"] is None else row["top_k"]
    metadata = {column: row[column] for column in pass_along}
    return parse_passages(
        client.search(
            SearchRequest(row["collection_name"], row["embedding"], top_k, metadata)
        )
    )


def look_up_if_collection_exists(requests: DataFrame, store: StoreAccess) -> DataFrame:
    """:func:`look_up_passages` after asking the store once per collection whether it exists. Adds ``is_present``.

    The requests for any other collection fail without a call. If the store does not say, ``is_present`` is null.
    """

    def ask(client: SearchClient, row: dict[str, Any]) -> bool:
        metadata = {column: row[column] for column in store.collection_columns}
        return bool(client.has_collection(row["collection_name"], metadata))

    names = requests.select(
        "collection_name", *store.collection_columns
    ).dropDuplicates(["collection_name"])
    answer = StructField("is_present", BooleanType())
    checks = call_per_row(
        names,
        store.open_client,
        ask,
        names.columns,
        answer,
        store.retries,
        store.concurrency,
    )
    checked = skew_join(
        requests,
        checks.select("collection_name", "is_present", "error_text"),
        "collection_name",
    )

    present = checked.where("is_present").drop("error_text")
    reason = F.coalesce("error_text", F.lit("the collection does not exist"))
    refused = checked.where("is_present IS NOT TRUE").withColumns(
        {"error_text": reason, "n_calls": F.lit(0), "succeeded": F.lit(False)}
    )
    answered = look_up_passages(
        present,
        store.open_client,
        store.retries,
        store.concurrency,
        store.request_columns,
    )
    return answered.unionByName(refused, allowMissingColumns=True)
