"""Shared test helpers."""

from __future__ import annotations

import math
import os
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame

from passagelab.operators.hot_keys import SLICE_ROWS_CONF_KEY
from passagelab.operators.judging import Judge, LexicalJudge
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.tables import SCHEMAS

START = datetime(2025, 3, 1, tzinfo=timezone.utc)


def data_dir(scale_factor: str) -> str:
    """Return the directory of the generated tables for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def timestamp_at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after the start of the test period."""
    return START + timedelta(seconds=seconds)


def table(spark, name: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the schema of the named standard table."""
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as a sorted list of tuples, nulls first."""
    rows = (frame.select(*columns) if columns else frame).collect()
    return sorted(map(tuple, rows), key=_sort_key)


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan as a string."""
    return frame._jdf.queryExecution().executedPlan().toString()


def get_shuffle_bytes_written(spark) -> int:
    """Return the total shuffle bytes written by the session's tasks so far."""
    return _get_task_counter(spark, "shuffleBytesWritten")


def get_rows_read(spark) -> int:
    """Return the total number of rows read from files by the session's tasks so far."""
    return _get_task_counter(spark, "recordsRead")


def _get_task_counter(spark, name: str) -> int:
    executor_source = (
        spark.sparkContext._jsc.sc()
        .env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
    )
    return executor_source.metricRegistry().counter(name).getCount()


def counting(frame: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator that counts its rows as they are computed."""
    row_counter = frame.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return frame.mapInArrow(count_rows, frame.schema), row_counter


@contextmanager
def settings(spark, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark configs. Keys are unset on exit, so use only those the session leaves at default."""
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


def override_hot_key_threshold(
    spark, threshold: int = 1
) -> AbstractContextManager[None]:
    """Temporarily treat join keys with more than ``threshold`` rows as hot keys."""
    return settings(spark, {SLICE_ROWS_CONF_KEY: str(threshold)})


class RecordingJudge(Judge):
    """Test spy that delegates to ``LexicalJudge`` and records every input context in ``seen``."""

    def __init__(self) -> None:
        self.seen = []

    def score(self, contexts: DataFrame) -> DataFrame:
        self.seen += contexts.collect()
        return LexicalJudge().score(contexts)


def run_sql(sql: str, input_dir: str) -> pa.Table:
    """Run a DuckDB query against the standard tables in ``input_dir``."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(input_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert list(map(_type_name, actual.schema.types)) == list(
        map(_type_name, expected.schema.types)
    )
    assert actual.num_rows == expected.num_rows
    tolerances = [
        1e-6 if "float" in _type_name(dtype) else 1e-11 for dtype in actual.schema.types
    ]
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_is_close, actual_row, expected_row, tolerances)
        ), f"{actual_row} != {expected_row}"


def _type_name(kind: pa.DataType) -> str:
    if pa.types.is_list(kind):
        return f"list of {_type_name(kind.value_type)}"
    return "timestamp" if pa.types.is_timestamp(kind) else str(kind)


def _sorted_rows(arrow_table: pa.Table) -> list[tuple]:
    sort_columns = sorted(
        range(arrow_table.num_columns),
        key=lambda i: _type_name(arrow_table.schema.types[i]).endswith("double"),
    )
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: _sort_key([row[i] for i in sort_columns]))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(element) for element in value]
    return (0, 0) if value is None else (1, value)


def _is_close(got, wanted, tolerance: float) -> bool:
    if got == wanted:
        return True
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(
            _is_close(a, b, tolerance) for a, b in zip(got, wanted)
        )
    if not (isinstance(got, float) and isinstance(wanted, float)):
        return False
    return (math.isnan(got) and math.isnan(wanted)) or math.isclose(
        got, wanted, rel_tol=tolerance, abs_tol=1e-11
    )
