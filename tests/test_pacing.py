"""Tests that tasks share a global rate limit, honor retry delays and drop no rows when throttled."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.types import StringType, StructField

from passagelab.clients.endpoint import ThrottledError
from passagelab.operators.calls import RetryPolicy
from passagelab.operators.pacing import CallBudget, SimulatedClock, call_with_rate_limit
from passagelab.queries import judging, judging_sql
from passagelab.sources.results import has_results
from passagelab.sources.versioned import VersionedTable
from tests.support import assert_same_rows, data_dir, rows_of, run_sql


def assert_within_rate(call_times, calls_per_minute):
    call_times = sorted(call_times)
    assert all(
        later - earlier >= 60_000
        for earlier, later in zip(call_times, call_times[calls_per_minute:])
    )


def call_fake_service(spark, n_rows, rate_limit, n_throttles):
    """Call a fake service that throttles row n ``n_throttles(n)`` times (5 s each) and always fails every tenth row."""
    n_open = spark.sparkContext.accumulator(0)

    class Client:
        def __init__(self):
            n_open.add(1)

        def close(self):
            n_open.add(-1)

    def call(client, row):
        row["n_seen"] = row.get("n_seen", 0) + 1
        if row["n_seen"] <= n_throttles(row["id"]):
            raise ThrottledError(5000)
        return str(1 / (row["id"] % 10))

    result_field = StructField("answer", StringType())
    retry_policy = RetryPolicy(2, 0.01)
    results = call_with_rate_limit(
        spark.range(n_rows, numPartitions=5),
        Client,
        call,
        ["id"],
        result_field,
        retry_policy,
        rate_limit,
    )
    assert n_open.value == 0
    return results


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.integers(1, 50),
    st.integers(1, 9000),
    st.lists(st.tuples(st.integers(0), st.integers(0, 999)), min_size=60),
)
def test_lanes_stay_within_rate_limit_for_any_request_timing(
    calls_per_minute, call_ms, requests
):
    rate_limit = CallBudget(calls_per_minute, call_ms)
    last_slots = {}
    call_times = []
    for lane, delay in ((lane % rate_limit.n_lanes, delay) for lane, delay in requests):
        token, call_time = last_slots.get(lane, (-1, 0))
        last_slots[lane] = rate_limit.next_turn(lane, call_time + delay, token)
        call_times.append(last_slots[lane][1])
        assert call_times[-1] >= call_time + delay
    assert_within_rate(call_times, calls_per_minute)


def test_throttled_rows_back_off_without_blocking_other_rows(spark):
    rows = call_fake_service(
        spark, 3000, CallBudget(1500, open_clock=SimulatedClock), lambda n: n % 7
    ).collect()
    assert sorted(row.id for row in rows) == list(range(3000))
    for row in rows:
        assert (row.n_throttled, row.n_calls - row.n_throttled) == (
            row.id % 7,
            1 if row.id % 10 else 2,
        )
        assert (
            (row.answer is None) == (row.error_text is not None) == (row.id % 10 == 0)
        )
        assert all(
            b - a >= 5000
            for a, b in zip(row.call_times[: row.n_throttled], row.call_times[1:])
        )
    call_times = [call_time for row in rows for call_time in row.call_times]
    assert_within_rate(call_times, 1500)
    assert max(call_times) < 1.15 * len(call_times) * 60_000 / 1500


def test_rate_limit_delays_calls_with_wall_clock(spark):
    results = call_fake_service(spark, 40, CallBudget(1200, call_ms=200), lambda n: 0)
    call_times = sorted(
        call_time
        for (row_times,) in rows_of(results, "call_times")
        for call_time in row_times
    )
    assert (
        len(call_times) == 44
        and call_times[-1] - call_times[0] >= 2000
        and call_times[-1] <= time.time() * 1000
    )


def test_persistent_throttling_fails_job(spark):
    with pytest.raises(PythonException, match="ThrottledError"):
        call_fake_service(
            spark, 3, CallBudget(open_clock=SimulatedClock), lambda n: 10**9
        )


@pytest.mark.parametrize("source", ["sf0.1", "awkward"])
def test_judging_replayed_log_meets_time_bound_and_rate_limit(
    spark, awkward_dir, folder, source
):
    input_dir = awkward_dir if source == "awkward" else data_dir(source)
    judged = judging.judge_within_rate_limit(spark, input_dir, folder)
    assert_same_rows(
        judged.drop("call_times"), run_sql(judging_sql.THROTTLED_JUDGEMENTS, input_dir)
    )
    rows = judged.collect()
    call_times = [call_time for row in rows for call_time in row.call_times]
    assert_within_rate(call_times, 600)
    assert len(call_times) == sum(row.n_calls for row in rows) and max(
        call_times
    ) <= 30_000 + 120 * len(call_times)
    saved_scores = VersionedTable(spark, f"{folder}/scores").read()
    assert saved_scores.where(
        "isnull(context_relevancy) = isnull(error_text)"
    ).isEmpty()
    assert has_results(spark, f"{folder}/means")
