"""Tests that the circuit breaker limits calls during a store outage and retry passes match an uninterrupted run."""

from dataclasses import replace
from functools import partial

import pytest

from passagelab.clients.recordings import REPLAY_RETRIES
from passagelab.clients.stores import InterruptedSearchClient
from passagelab.operators.breaker import CircuitBreaker
from passagelab.operators.external_store import StoreAccess
from passagelab.plans.lookups import look_up_in_passes, resume_lookups
from passagelab.queries import store, store_sql
from passagelab.sources.tables import Tables
from tests.support import assert_same_rows, data_dir, rows_of, run_sql


def test_transient_connection_refusals_keep_breaker_closed_and_consume_no_attempts():
    refused_error = ConnectionRefusedError()
    timeout_error = TimeoutError("slow")
    responses = iter(
        [
            refused_error,
            refused_error,
            timeout_error,
            refused_error,
            "found",
            timeout_error,
            refused_error,
            refused_error,
            refused_error,
        ]
    )

    def call(client, row):
        if isinstance(response := next(responses), Exception):
            raise response
        return response

    breaker = CircuitBreaker(REPLAY_RETRIES, max_refusals=3)
    assert [
        breaker.run(call, None, {"n_calls": 0, "n_refused": 0}) for _ in range(3)
    ] == [
        (2, "found", None, 3, False),
        (1, None, "the service is down", 3, True),
        (0, None, "the service is down", 0, True),
    ]


def test_replayed_outage_defers_most_requests_without_changing_results(spark):
    results = store.lookup_through_outage(spark, data_dir("sf0.1"))
    assert_same_rows(
        results.drop("pass_number", "n_refused"),
        run_sql(store_sql.STORE_LOOKUP, data_dir("sf0.1")),
    )
    first_pass, second_pass = (
        [n for (n,) in rows_of(results.where(f"pass_number = {n}"), "n_refused")]
        for n in (1, 2)
    )
    assert (
        set(first_pass) == {0}
        and len(second_pass) > 4 * len(first_pass)
        and 0 < sum(second_pass) <= len(second_pass) / 50
    )


@pytest.mark.parametrize("n_calls", [0, 2, 10**6])
def test_results_do_not_depend_on_when_outage_starts(
    spark, awkward_dir, folder, n_calls
):
    columns = ["recorded", "pass_number", "n_calls"]
    config = StoreAccess(
        partial(InterruptedSearchClient, n_calls), REPLAY_RETRIES, 2, columns
    )
    requests = store._read_requests_with_responses(Tables(spark, awkward_dir))
    results = look_up_in_passes(requests, config, folder, pause_seconds=0)
    expected = run_sql(store_sql.STORE_LOOKUP, awkward_dir)
    assert_same_rows(results.select(*expected.column_names), expected)


def test_persistent_outage_fails_all_requests_and_resume_recovers_them(spark, folder):
    n_calls = spark.sparkContext.accumulator(0)
    n_open = spark.sparkContext.accumulator(0)

    class Client:
        def __init__(self, is_up):
            self.is_up = is_up
            n_open.add(1)

        def search(self, request):
            n_calls.add(1)
            if not self.is_up:
                raise ConnectionRefusedError()
            return '{"data": {"Get": {"Index": []}}}'

        def close(self):
            n_open.add(-1)

    columns = "id", "'index' AS collection_name", "array(1F) AS embedding", "2 AS top_k"
    requests = spark.range(5000, numPartitions=4).selectExpr(*columns)
    outage_config = StoreAccess(partial(Client, False))
    failed = look_up_in_passes(
        requests,
        replace(outage_config, retries=REPLAY_RETRIES),
        folder,
        pause_seconds=0,
    )
    assert (
        rows_of(failed, "pass_number", "n_calls", "succeeded", "retrieved_chunks")
        == [(2, 0, False, None)] * 5000
    )
    assert n_calls.value == 2 * 4 * outage_config.max_refusals

    for _ in range(2):
        resumed = resume_lookups(
            spark, replace(outage_config, open_client=partial(Client, True)), folder
        )
    assert rows_of(resumed, "id", "pass_number", "retrieved_chunks") == [
        (n, 3, []) for n in range(5000)
    ]
    assert n_calls.value == 24 + 5000 and n_open.value == 0
