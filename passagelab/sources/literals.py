"""Convert small configuration tables, such as parameter grids, between driver-side rows and DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SETTINGS = 100_000


def collect_settings(settings: DataFrame) -> list[Row]:
    """Collect a settings table. Raises if it exceeds ``MAX_SETTINGS`` rows, to avoid crashing the driver."""
    rows = settings.limit(MAX_SETTINGS + 1).collect()
    if len(rows) > MAX_SETTINGS:
        raise ValueError(
            f"There are more than {MAX_SETTINGS} values of {settings.columns}; split the grid"
        )
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a local relation, which gives the optimizer size statistics and needs no Python worker to read."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)
