"""Call an outside service from the tasks, with one client per task and bounded retries."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from passagelab.functions.scalars import coalesce_zero
from passagelab.sources.scratch import materialize


class ServiceError(RuntimeError):
    """A service kept refusing a call that the job cannot do without."""


class CallOutcome(NamedTuple):
    """How a call ended. ``error_text`` is the last error, or None after a success."""

    n_calls: int
    value: Any
    error_text: str | None


@dataclass(frozen=True)
class RetryPolicy:
    """Try at most ``max_calls`` times, waiting ``backoff_seconds`` and then twice as long each time."""

    max_calls: int = 3
    backoff_seconds: float = 0.5

    def __post_init__(self) -> None:
        if self.max_calls < 1:
            raise ValueError(f"At least one call is needed, not {self.max_calls}")

    def seconds_after(self, n_failures: int) -> float:
        """How long to wait after so many failed calls."""
        return self.backoff_seconds * 2 ** (n_failures - 1)

    def run(self, call: Callable[..., Any], *arguments: Any) -> CallOutcome:
        """Call until no exception is raised or the calls are used up."""
        error_text = None
        for attempt in range(self.max_calls):
            if attempt and self.backoff_seconds:
                time.sleep(self.seconds_after(attempt))
            try:
                return CallOutcome(
                    attempt + 1, replace_surrogates(call(*arguments)), None
                )
            except Exception as error:
                error_text = describe_error(error)
        return CallOutcome(self.max_calls, None, error_text)

    def insist(self, call: Callable[..., Any], *arguments: Any) -> Any:
        """The value of a call that the job cannot do without."""
        outcome = self.run(call, *arguments)
        if outcome.error_text:
            raise ServiceError(
                f"The service refused a call {outcome.n_calls} times: {outcome.error_text}"
            )
        return outcome.value


def replace_surrogates(value: Any) -> Any:
    """A text, or a list of them, with ``?`` for each half of a surrogate pair. JSON can hold those, UTF-8 cannot."""
    if isinstance(value, list):
        return [replace_surrogates(element) for element in value]
    return value.encode(errors="replace").decode() if isinstance(value, str) else value


def describe_error(error: Exception) -> str:
    """The kind and the message of an error, as a row keeps them."""
    return replace_surrogates(f"{type(error).__name__}: {error}")


def outcome_fields(result: StructField) -> list[StructField]:
    """The columns of an :class:`Outcome`."""
    return [
        StructField("n_calls", IntegerType()),
        result,
        StructField("error_text", StringType()),
    ]


def with_outcomes(
    batch: pa.RecordBatch, added: Sequence[StructField], outcomes: Sequence[tuple]
) -> pa.RecordBatch:
    """The batch with one of the ``added`` columns for each part of its rows' outcomes, in place of any of that name."""
    batch = batch.drop_columns(
        [field.name for field in added if field.name in batch.schema.names]
    )
    for part, field in enumerate(added):
        values = pa.array(
            [outcome[part] for outcome in outcomes], to_arrow_type(field.dataType)
        )
        batch = batch.append_column(field.name, values)
    return batch


def call_per_row(
    rows: DataFrame,
    open_client: Callable[[], Any],
    call: Callable[[Any, dict[str, Any]], Any],
    inputs: Sequence[str],
    result: StructField,
    retries: RetryPolicy = RetryPolicy(),
    concurrency: int = 1,
) -> DataFrame:
    """Add ``n_calls``, the ``result`` of ``call(client, values of inputs)`` and ``error_text`` to each row.

    A row that keeps failing gets a null result and does not stop the job.
    """
    added = outcome_fields(result)
    return map_calls(
        rows,
        open_client,
        lambda client: partial(retries.run, call, client),
        inputs,
        added,
        concurrency,
    )


def map_calls(
    rows: DataFrame,
    open_client: Callable[[], Any],
    caller: Callable[[Any], Callable[[dict[str, Any]], tuple]],
    inputs: Sequence[str],
    added: Sequence[StructField],
    concurrency: int,
) -> DataFrame:
    """Give each row the ``added`` columns that ``caller(client)`` returns for the values of its ``inputs``.

    A task shares its client among ``concurrency`` threads and closes it however it ends. The outcome is written
    down before it is returned, so using it twice does not call the service twice.
    """

    def call_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(open_client()) as client, ThreadPoolExecutor(concurrency) as pool:
            map_rows = partial(pool.map if concurrency > 1 else map, caller(client))
            for batch in batches:
                yield with_outcomes(
                    batch, added, list(map_rows(batch.select(list(inputs)).to_pylist()))
                )

    kept = rows.drop(*(field.name for field in added)).schema
    return materialize(
        rows.mapInArrow(call_partition, StructType([*kept, *added])), "calls"
    )


def call_once(
    open_client: Callable[[], Any], call: Callable[[Any], Any], retries: RetryPolicy
) -> None:
    """Make one call from this process."""
    with closing(open_client()) as client:
        retries.insist(call, client)


def call_per_batch(
    rows: DataFrame,
    open_client: Callable[[], Any],
    call: Callable[[Any, pa.Table], pa.Table],
    schema: str,
    batch_size: int,
    retries: RetryPolicy,
) -> DataFrame:
    """The rows of ``schema`` that ``call`` returns for bounded batches. A batch that keeps failing stops the job."""
    answer_schema = to_arrow_schema(StructType.fromDDL(schema))

    def call_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with closing(open_client()) as client:
            for batch in batches:
                for start in range(0, batch.num_rows, batch_size):
                    answer = retries.insist(
                        call,
                        client,
                        pa.Table.from_batches([batch.slice(start, batch_size)]),
                    )
                    yield from answer.select(answer_schema.names).cast(
                        answer_schema
                    ).to_batches()

    return rows.mapInArrow(call_partition, schema)


def send_batches(
    rows: DataFrame,
    open_client: Callable[[], Any],
    send: Callable[[Any, pa.Table], None],
    batch_size: int,
    retries: RetryPolicy,
) -> int:
    """Hand all rows to ``send`` in bounded batches, and return how many they were."""

    def call(client: Any, batch: pa.Table) -> pa.Table:
        send(client, batch)
        return pa.table({"n_sent": [batch.num_rows]})

    counts = call_per_batch(
        rows, open_client, call, "n_sent bigint", batch_size, retries
    )
    return counts.agg(coalesce_zero(F.sum("n_sent"))).first()[0]
