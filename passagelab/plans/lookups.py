"""Run lookups in checkpointed passes so that a retrieval run can resume after a store outage."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.operators.breaker import CALL_COUNT_COLUMNS
from passagelab.operators.external_store import (
    StoreAccess,
    look_up_with_circuit_breaker,
)
from passagelab.sources.scratch import materialize_if_expensive
from passagelab.sources.versioned import VersionedTable

# Each client has to detect a store outage independently, so avoid opening extra clients for small batches.
_MIN_REQUESTS_PER_CLIENT = 256


def look_up_in_passes(
    requests: DataFrame,
    store: StoreAccess,
    output_dir: str,
    max_passes: int = 2,
    pause_seconds: float = 60.0,
) -> DataFrame:
    """Query the store for each request, deferring those blocked by an outage to the next pass after a pause.

    Returns one row per request with its latest ``pass_number``, ``n_refused``, ``n_calls``, ``succeeded``,
    ``retrieved_chunks`` and ``error_text``. Requests still marked ``is_deferred`` after the last pass count as failed,
    have null ``retrieved_chunks``, and can be retried with :func:`resume_lookups`. The results of each pass are
    persisted to ``<output_dir>/lookups``, partitioned by ``is_deferred``.
    """
    spark = requests.sparkSession
    pending = requests.withColumns(dict.fromkeys(CALL_COUNT_COLUMNS, F.lit(0)))
    outcomes = _run_lookup_pass(materialize_if_expensive(pending, "requests"), store, 1)
    _table(spark, output_dir).replace(
        outcomes, {"pass_number": 1}, partition_by=["is_deferred"]
    )
    for _ in range(1, max_passes):
        if _read_latest_outcomes(spark, output_dir).where("is_deferred").isEmpty():
            break
        time.sleep(pause_seconds)
        resume_lookups(spark, store, output_dir)
    return _read_latest_outcomes(spark, output_dir)


def resume_lookups(
    spark: SparkSession, store: StoreAccess, output_dir: str
) -> DataFrame:
    """Retry the requests deferred by the previous pass, and return the latest outcome of every request."""
    table = _table(spark, output_dir)
    pass_number = table.properties["pass_number"] + 1
    deferred = _read_latest_outcomes(spark, output_dir).where("is_deferred")
    table.append(
        _run_lookup_pass(deferred, store, pass_number), {"pass_number": pass_number}
    )
    return _read_latest_outcomes(spark, output_dir)


def _run_lookup_pass(
    requests: DataFrame, store: StoreAccess, pass_number: int
) -> DataFrame:
    n_clients = max(1, requests.count() // _MIN_REQUESTS_PER_CLIENT)
    return look_up_with_circuit_breaker(
        requests.withColumn("pass_number", F.lit(pass_number)).coalesce(n_clients),
        store,
    )


def _read_latest_outcomes(spark: SparkSession, output_dir: str) -> DataFrame:
    table = _table(spark, output_dir)
    return table.read().where(
        ~F.col("is_deferred")
        | (F.col("pass_number") == table.properties["pass_number"])
    )


def _table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/lookups")
