"""Run user-defined steps on a DataFrame, with declared input and output schemas."""

from __future__ import annotations

import gc
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passagelab.functions.memory import release_memory
from passagelab.operators.columns import SchemaError, project, require_columns

# Approximate size of each batch passed to a step. Rows use several times more memory once converted to pandas.
_BATCH_BYTES = 4 << 20


class BatchStep(ABC):
    """Base class for transformations of pandas batches. Pass step parameters to the constructor.

    Attributes:
        consumes: the DDL schema of the input columns.
        produces: the DDL schema of the output columns.
        keeps_rows: if true, the step returns the same ids it received and the dataset's other columns
            are preserved. Otherwise it may return any number of rows with new ids.
    """

    consumes: str
    produces: str
    keeps_rows: bool = False

    def setup(self) -> None:
        """Initialise resources such as models and clients. Runs on the executor before a task's first batch."""

    @abstractmethod
    def transform(self, batch: pd.DataFrame) -> pd.DataFrame:
        """Transform a non-empty batch into the output columns. Both input and output are indexed by id."""

    def teardown(self) -> None:
        """Release resources. Runs after a task's last batch, or after a batch fails."""


class DerivedColumn(BatchStep):
    """Add the single ``produces`` column by applying ``function`` to the single ``consumes`` column."""

    keeps_rows = True

    def __init__(
        self, function: Callable[[pd.Series], pd.Series], consumes: str, produces: str
    ) -> None:
        self.function = function
        self.consumes = consumes
        self.produces = produces

    def transform(self, batch: pd.DataFrame) -> pd.DataFrame:
        return self.function(batch.iloc[:, 0]).to_frame(self.produces.split()[0])


class TableWriter(ABC):
    """Base class for sinks that receive the whole table as a DataFrame with the ``consumes`` columns."""

    consumes: str

    @abstractmethod
    def write(self, table: DataFrame) -> Any:
        """Aggregate and write the table. The return value is passed through to the caller."""


def apply_writer(
    df: DataFrame, writer: TableWriter, bind: Mapping[str, str] | None = None
) -> Any:
    """Run the writer on its declared input columns. ``bind`` maps their names to columns of ``df``."""
    return writer.write(project(df, writer.consumes, bind))


def apply_step(
    df: DataFrame,
    step: BatchStep,
    bind: Mapping[str, str] | None = None,
    id_column: str = "id",
) -> DataFrame:
    """Run the step on every batch. ``bind`` maps the step's input names to columns of ``df``."""
    input_schema = StructType.fromDDL(step.consumes)
    output_schema = StructType.fromDDL(step.produces)
    sources = {
        field.name: (bind or {}).get(field.name, field.name) for field in input_schema
    }
    require_columns(df, [id_column, *sources.values()])
    passthrough = (
        [c for c in df.columns if c not in output_schema.names]
        if step.keeps_rows
        else [id_column]
    )
    inputs = {f"_input_{field.name}": field for field in input_schema}
    id_type = to_arrow_schema(df.select(id_column).schema).types[0]
    arrow_schema = to_arrow_schema(output_schema)

    def run_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pdf = (
            batch.select(list(inputs))
            .rename_columns(input_schema.names)
            .to_pandas(integer_object_nulls=True)
        )
        result = step.transform(
            pdf.set_axis(pd.Index(batch[id_column].to_pandas(), name=id_column))
        )
        ids = _as_declared(result.index, pa.field(id_column, id_type))
        passthrough_arrays = (
            _rows_by_id(batch.select(passthrough), id_column, ids).columns
            if step.keeps_rows
            else [ids]
        )
        return pa.record_batch(
            [*passthrough_arrays, *_produced_columns(result, arrow_schema)],
            [*passthrough, *arrow_schema.names],
        )

    def run_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step.setup()
        try:
            for batch in filter(len, batches):
                n_rows = math.ceil(batch.num_rows / (1 + batch.nbytes // _BATCH_BYTES))
                yield from (
                    run_batch(batch.slice(start, n_rows))
                    for start in range(0, batch.num_rows, n_rows)
                )
                # Accessors such as Series.str create reference cycles that keep a batch in memory until the next GC.
                gc.collect()
                release_memory()
        finally:
            step.teardown()

    input_df = df.select(
        *passthrough,
        *(
            df[sources[f.name]].cast(f.dataType).alias(name)
            for name, f in inputs.items()
        ),
    )
    return input_df.mapInArrow(
        run_partition,
        StructType([*df.select(*passthrough).schema, *output_schema]).toNullable(),
    )


def _produced_columns(result: pd.DataFrame, schema: pa.Schema) -> list[pa.Array]:
    if not len(result):
        return [pa.array([], field.type) for field in schema]
    missing = [name for name in schema.names if name not in result.columns]
    if missing:
        raise SchemaError(f"The step did not produce its declared columns {missing}")
    return [_as_declared(result[field.name], field) for field in schema]


def _as_declared(values: pd.Series | pd.Index, field: pa.Field) -> pa.Array:
    try:
        return pa.array(values if len(values) else [], field.type, from_pandas=True)
    except pa.ArrowException as error:
        raise SchemaError(
            f"The step's {field.name!r} is not of the declared type {field.type}: {error}"
        ) from None


def _rows_by_id(batch: pa.RecordBatch, id_column: str, ids: pa.Array) -> pa.RecordBatch:
    if ids.equals(batch[id_column]):
        return batch
    positions = pc.index_in(ids, batch[id_column])
    if (
        positions.null_count
        or len(pc.unique(positions)) != batch.num_rows
        or len(ids) != batch.num_rows
    ):
        raise SchemaError(
            "A step that keeps its rows must return each id that it was given exactly once"
        )
    return batch.take(positions)
