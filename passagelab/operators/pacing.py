"""Enforce a cluster-wide rate limit on service calls without coordination between tasks.

The limiter is a token bucket that issues tokens at fixed intervals. Tokens are assigned round-robin to a fixed number
of workers (lanes) and expire unless used immediately. The limit therefore holds regardless of scheduling, and a late
or retried task cannot burst. This requires synchronized clocks, and speculative execution must be disabled.
"""

from __future__ import annotations

import heapq
import math
import random
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass, field
from functools import partial
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from passagelab.clients.endpoint import ThrottledError
from passagelab.operators.calls import (
    RetryPolicy,
    describe_error,
    replace_surrogates,
    outcome_fields,
    with_outcomes,
)
from passagelab.sources.scratch import materialize

_MINUTE_MS = 60_000
# Retry delays are extended by up to this fraction, so requests throttled together do not retry together.
_JITTER = 0.2


class Clock(Protocol):
    """A millisecond time source that supports waiting."""

    def now(self) -> int:
        """Return the current time in milliseconds."""

    def wait_until(self, timestamp_ms: int) -> None:
        """Block until at least ``timestamp_ms``."""


class WallClock:
    """A clock backed by the system time."""

    def now(self) -> int:
        """Return the milliseconds since the Unix epoch."""
        return time.time_ns() // 1_000_000

    def wait_until(self, timestamp_ms: int) -> None:
        """Sleep until ``timestamp_ms``."""
        time.sleep(max(0, timestamp_ms - self.now()) / 1000)


class SimulatedClock:
    """A virtual clock for estimating run time. It starts at 0 and advances only on waits, which return immediately."""

    def __init__(self) -> None:
        self._time = 0

    def now(self) -> int:
        """Return the elapsed simulated time in milliseconds."""
        return self._time

    def wait_until(self, timestamp_ms: int) -> None:
        """Advance to ``timestamp_ms`` without sleeping."""
        self._time = max(self._time, timestamp_ms)


@dataclass(frozen=True)
class CallBudget:
    """A service rate limit shared by all tasks.

    Attributes:
        calls_per_minute: maximum number of calls in any one-minute window, including retries.
        call_ms: approximate call latency. Each worker makes one call at a time, so this determines the worker count.
        patience_ms: fail the job if a worker is continuously throttled for this long; ``None`` waits indefinitely.
        open_clock: clock factory, called once per worker on the executor.
    """

    calls_per_minute: int = 600
    call_ms: int = 800
    patience_ms: int | None = 60 * _MINUTE_MS
    open_clock: Callable[[], Clock] = WallClock

    def __post_init__(self) -> None:
        if min(self.calls_per_minute, self.call_ms) < 1:
            raise ValueError("calls_per_minute and call_ms must be positive")

    @property
    def n_lanes(self) -> int:
        """The number of concurrent workers needed to saturate the rate limit."""
        return math.ceil(self.calls_per_minute * self.call_ms / _MINUTE_MS)

    def next_turn(
        self, worker_id: int, earliest_ms: int, last_token: int
    ) -> tuple[int, int]:
        """Return the index and time of the worker's first token after ``last_token`` and not before ``earliest_ms``."""
        min_token = max(
            last_token + 1, -(-earliest_ms * self.calls_per_minute // _MINUTE_MS)
        )
        token = min_token + (worker_id - min_token) % self.n_lanes
        return token, token * _MINUTE_MS // self.calls_per_minute


@dataclass
class _RequestState:
    value: Any = None
    error_text: str | None = None
    n_throttled: int = 0
    call_times: list[int] = field(default_factory=list)


class _RateLimitedWorker:
    def __init__(
        self,
        worker_id: int,
        budget: CallBudget,
        retries: RetryPolicy,
        call: Callable[[dict], Any],
    ) -> None:
        self._number = worker_id
        self._budget = budget
        self._retries = retries
        self._call = call
        self._clock = budget.open_clock()
        self._random = random.Random(worker_id)
        self._token, self._throttled_since = -1, None

    def work_off(self, requests: list[dict[str, Any]]) -> list[tuple]:
        """Process all requests and return their outcomes. A request in backoff does not block the others."""
        states: list[_RequestState] = []
        retry_queue: list[tuple[int, int]] = []
        while retry_queue or len(states) < len(requests):
            if len(states) == len(requests) or (
                retry_queue and retry_queue[0][0] <= self._clock.now()
            ):
                due_ms, index = heapq.heappop(retry_queue)
            else:
                due_ms, index = self._clock.now(), len(states)
                states.append(_RequestState())
            self._token, scheduled_ms = self._budget.next_turn(
                self._number, max(due_ms, self._clock.now()), self._token
            )
            self._clock.wait_until(scheduled_ms)
            wait_ms = self._attempt(requests[index], states[index])
            if wait_ms is not None:
                jittered_ms = math.ceil(wait_ms * self._random.uniform(1, 1 + _JITTER))
                heapq.heappush(retry_queue, (self._clock.now() + jittered_ms, index))
        return [
            (
                len(state.call_times),
                state.value,
                state.error_text,
                state.n_throttled,
                state.call_times,
            )
            for state in states
        ]

    def _attempt(self, request: dict[str, Any], state: _RequestState) -> float | None:
        """Make one call and return the retry delay in milliseconds, or None if it will not be retried."""
        now = self._clock.now()
        state.call_times.append(now)
        throttled_since, self._throttled_since = self._throttled_since, None
        try:
            state.value, state.error_text = (
                replace_surrogates(self._call(request)),
                None,
            )
        except ThrottledError as error:
            self._throttled_since = now if throttled_since is None else throttled_since
            if (
                self._budget.patience_ms is not None
                and now - self._throttled_since > self._budget.patience_ms
            ):
                raise
            state.n_throttled += 1
            return error.wait_ms
        except Exception as error:
            state.error_text, n_failures = (
                describe_error(error),
                len(state.call_times) - state.n_throttled,
            )
            if n_failures < self._retries.max_calls:
                return 1000 * self._retries.seconds_after(n_failures)
        return None


def call_with_rate_limit(
    df: DataFrame,
    client_factory: Callable[[], Any],
    call: Callable[[Any, dict[str, Any]], Any],
    input_columns: Sequence[str],
    result_field: StructField,
    retries: RetryPolicy = RetryPolicy(),
    budget: CallBudget = CallBudget(),
) -> DataFrame:
    """Make rate-limited calls like ``call_per_row``, also adding ``n_throttled`` and ``call_times`` to each row.

    Throttled calls are retried when the service allows and do not count as failures. Rows are distributed evenly
    across workers regardless of content, and each task runs its workers as threads that share one client.
    """
    output_fields = [
        *outcome_fields(result_field),
        *StructType.fromDDL("n_throttled int, call_times array<bigint>"),
    ]
    n_tasks = min(budget.n_lanes, df.sparkSession.sparkContext.defaultParallelism)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        workers: dict[int, _RateLimitedWorker] = {}

        def run_worker(batch: pa.RecordBatch, worker_id: int) -> pa.RecordBatch:
            if worker_id not in workers:
                workers[worker_id] = _RateLimitedWorker(
                    worker_id, budget, retries, partial(call, client)
                )
            worker_batch = batch.filter(
                pc.equal(batch["_lane"], worker_id)
            ).drop_columns("_lane")
            return with_outcomes(
                worker_batch,
                output_fields,
                workers[worker_id].work_off(
                    worker_batch.select(list(input_columns)).to_pylist()
                ),
            )

        with closing(client_factory()) as client, ThreadPoolExecutor(
            math.ceil(budget.n_lanes / n_tasks)
        ) as pool:
            for batch in batches:
                yield from pool.map(
                    partial(run_worker, batch), pc.unique(batch["_lane"]).to_pylist()
                )

    # Materialize the worker assignments so a task retry cannot distribute its rows differently.
    worker_id_col = F.pmod(
        F.monotonically_increasing_id() + F.spark_partition_id(), F.lit(budget.n_lanes)
    ).cast("int")
    assigned_df = materialize(
        df.withColumn("_lane", worker_id_col), "lanes"
    ).repartitionById(n_tasks, F.col("_lane") % n_tasks)
    return materialize(
        assigned_df.mapInArrow(
            process_partition, StructType([*df.schema, *output_fields]).toNullable()
        ),
        "calls",
    )
