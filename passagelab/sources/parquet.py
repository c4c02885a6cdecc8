"""Parquet input with a declared schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.operators.columns import (
    as_documents,
    take_ordered,
    project,
    with_row_ids,
)
from passagelab.sources.files import get_file_count_and_size

# Typical Parquet row group size. A row group is the smallest unit a task can read.
_ROW_GROUP_BYTES = 128 << 20
# Below this input size per task, scheduling overhead outweighs the extra parallelism.
_MIN_TASK_BYTES = 128 << 10


def read_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    column_mapping: Mapping[str, str] | None = None,
    spread: bool = False,
) -> DataFrame:
    """Read the ``schema`` columns from a file or directory. Raises if a column is missing.

    ``column_mapping`` maps schema column names to source column names. Set ``spread`` before expensive per-row
    processing to repartition inputs that have fewer row groups than the cluster has cores. Large inputs are
    never shuffled.
    """
    df = project(spark.read.parquet(path), schema, column_mapping)
    return _repartition_if_needed(df, path) if spread else df


def read_documents(
    spark: SparkSession,
    path: str,
    id_column: str | None = "doc_id",
    text_column: str = "text",
    limit: int | None = None,
) -> DataFrame:
    """Read documents as ``id`` and ``text``. If ``limit`` is set, keep only those with the lowest ids.

    If ``id_column`` is None, each row gets a stable id derived from its text.
    """
    df = spark.read.parquet(path)
    if id_column is None:
        df = with_row_ids(project(df, f"`{text_column}` string"))
        id_column = "id"
    if limit is not None:
        df = take_ordered(df, id_column, limit)
    return _repartition_if_needed(as_documents(df, id_column, text_column), path)


def fingerprint_files(spark: SparkSession, path: str) -> str:
    """Return a fingerprint that changes when a file under ``path`` is added, removed or rewritten.

    Only file metadata is read.
    """
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    count, digest = files.agg(
        F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{count}:{digest}"


def _repartition_if_needed(df: DataFrame, path: str) -> DataFrame:
    n_files, size_bytes = get_file_count_and_size(df.sparkSession, path)
    n_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, size_bytes // _MIN_TASK_BYTES
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > max(n_files, size_bytes // _ROW_GROUP_BYTES)
        else df
    )
