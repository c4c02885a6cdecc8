"""Helpers for schema enforcement, column mapping, row ID generation and row limits."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Duplicate rows are numbered in ranges of this size, so the ranges can be spread across tasks.
COPIES_PER_RANGE = 10_000


class SchemaError(ValueError):
    """Raised when data does not match its declared columns or types."""


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise :class:`SchemaError` if any of the named columns is missing."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise SchemaError(f"Missing columns {missing}; the data has {df.columns}")


def project(
    df: DataFrame, schema: str, column_mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select the columns in the DDL ``schema`` and cast them to their declared types.

    ``column_mapping`` maps a schema field name to its source column, e.g. ``{"text": "question"}``.
    """
    fields = StructType.fromDDL(schema).fields
    source_columns = [
        (column_mapping or {}).get(field.name, field.name) for field in fields
    ]
    require_columns(df, source_columns)
    cast_exprs = (
        f"CAST(`{source}` AS {field.dataType.simpleString()})"
        for source, field in zip(source_columns, fields)
    )
    return df.selectExpr(
        *(f"{expr} AS `{field.name}`" for expr, field in zip(cast_exprs, fields))
    )


def as_documents(
    df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Select string ``id`` and ``text`` columns, passing through the ``carry`` columns. A null ID fails the job."""
    require_columns(df, [id_column, text_column, *carry])
    null_id_error = F.raise_error(F.lit(f"A document has a null {id_column}"))
    return df.select(
        F.coalesce(F.col(id_column).cast("string"), null_id_error).alias("id"),
        F.col(text_column).cast("string").alias("text"),
        *carry,
    )


def take_ordered(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Return the ``limit`` rows with the lowest ``key``, regardless of file layout."""
    require_columns(df, [key])
    if limit < 0:
        raise ValueError(f"A row limit cannot be negative: {limit}")
    return df.orderBy(key).limit(limit)


def with_row_ids(
    df: DataFrame, id_column: str = "id", copies_per_range: int = COPIES_PER_RANGE
) -> DataFrame:
    """Add a deterministic unique ID and a ``copy_number`` that numbers duplicate rows from 1.

    The ID depends only on the row's values and its copy number. Duplicates are interchangeable, so they
    are counted and then regenerated instead of being sorted in a single task.
    """
    columns = df.columns
    row_json = F.to_json(
        F.struct(*columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    row_counts = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    row_counts = row_counts.withColumn("_digest", F.sha2(row_json, 256))
    n_copies = F.col("_copies")
    range_start = F.col("_first")

    small_groups = row_counts.where(n_copies <= copies_per_range).withColumn(
        "_first", F.lit(1).cast("bigint")
    )
    large_groups = (
        row_counts.where(n_copies > copies_per_range)
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(1), n_copies, F.lit(copies_per_range)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, "_digest", "_first"
        )
    )
    numbered = small_groups.unionByName(large_groups).withColumn(
        "copy_number",
        F.explode(
            F.sequence(
                range_start, F.least(n_copies, range_start + copies_per_range - 1)
            )
        ),
    )
    return numbered.select(
        F.concat_ws("-", "_digest", "copy_number").alias(id_column),
        *columns,
        "copy_number",
    )
