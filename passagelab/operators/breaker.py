"""Circuit breaker that stops calling an unavailable service and defers the pending rows to a later pass."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from passagelab.operators.calls import (
    RetryPolicy,
    describe_error,
    replace_surrogates,
    map_calls,
    outcome_fields,
)

# Per-row counters that carry over from earlier passes and are also passed to the client call.
CALL_COUNT_COLUMNS = ["n_calls", "n_refused"]


class CircuitBreaker:
    """Per-client circuit breaker. Opens and blocks further calls after ``max_refusals`` consecutive refused calls.

    A refused call raises ``ConnectionRefusedError`` and never reaches the service. The failure is unrelated to the
    row, so it does not count towards the row's retry limit.
    """

    def __init__(self, retries: RetryPolicy, max_refusals: int) -> None:
        self._retries = retries
        self._max_refusals = max_refusals
        self._refusals, self._is_open = 0, False

    def run(
        self,
        call: Callable[[Any, dict[str, Any]], Any],
        client: Any,
        row: dict[str, Any],
    ) -> tuple:
        """Call the service for one row and return ``(n_calls, value, error_text, n_refused, is_deferred)``."""
        value = error_text = None
        is_done = False
        while not (is_done or self._is_open):
            try:
                value, error_text = replace_surrogates(call(client, row)), None
            except ConnectionRefusedError:
                row["n_refused"] += 1
                self._refusals += 1
                self._is_open |= self._refusals >= self._max_refusals
                self._back_off(self._refusals)
                continue
            except Exception as error:
                error_text = describe_error(error)
            row["n_calls"] += 1
            self._refusals = 0
            is_done = error_text is None or row["n_calls"] >= self._retries.max_calls
            if not is_done:
                self._back_off(row["n_calls"])
        return (
            row["n_calls"],
            value,
            error_text if is_done else "the service is down",
            row["n_refused"],
            not is_done,
        )

    def _back_off(self, n_failures: int) -> None:
        if not self._is_open:
            time.sleep(self._retries.seconds_after(n_failures))


def call_with_circuit_breaker(
    df: DataFrame,
    open_client: Callable[[], Any],
    call: Callable[[Any, dict[str, Any]], Any],
    input_cols: Sequence[str],
    result_field: StructField,
    retries: RetryPolicy = RetryPolicy(),
    concurrency: int = 1,
    max_refusals: int = 3,
) -> DataFrame:
    """Like ``call_per_row``, but increment each row's existing ``CALL_COUNT_COLUMNS`` and add ``is_deferred``.

    During an outage, a task makes ``max_refusals`` calls plus one per additional thread, regardless of its row count.
    """
    output_fields = [
        *outcome_fields(result_field),
        *StructType.fromDDL("n_refused int, is_deferred boolean"),
    ]

    def create_handler(client: Any) -> Callable[[dict[str, Any]], tuple]:
        breaker = CircuitBreaker(retries, max_refusals)
        return lambda row: breaker.run(call, client, row)

    return map_calls(
        df,
        open_client,
        create_handler,
        list(dict.fromkeys([*input_cols, *CALL_COUNT_COLUMNS])),
        output_fields,
        concurrency,
    )
