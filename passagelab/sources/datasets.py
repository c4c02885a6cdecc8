"""Named datasets, each stored as a directory of Parquet files under a common root."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.functions.scalars import hash_partition_value
from passagelab.operators.columns import project
from passagelab.operators.grouping import first_n_per_key
from passagelab.sources.files import exists

_KEY = "dataset_key"
# A mirror may nest its shards in variant and split subdirectories.
_MIRROR_FILES = "{*,*/*,*/*/*}.parquet"


class UnknownDatasetError(LookupError):
    """Raised when the requested dataset does not exist."""


def export_datasets(df: DataFrame, root: str) -> None:
    """Write ``df`` to a new root directory, with one partition per value of the ``dataset`` column."""
    keyed_df = df.withColumn(_KEY, hash_partition_value("dataset"))
    if df.isEmpty():
        keyed_df.write.parquet(root)
    else:
        keyed_df.hint("rebalance", _KEY).write.partitionBy(_KEY).parquet(root)


def dataset_path(spark: SparkSession, root: str, name: str) -> str:
    """Return the path or glob pattern for a dataset's files. The name must match exactly.

    Resolves to either a partition written by :func:`export_datasets` or a plain mirror at ``<root>/<name>``.
    """
    if name and exists(spark, f"{root}/{name}"):
        return f"{root}/{name}/{_MIRROR_FILES}"
    partition_value = (
        spark.range(1, numPartitions=1)
        .select(hash_partition_value(F.lit(name)))
        .first()[0]
    )
    partition_path = f"{root}/{_KEY}={partition_value}"
    if not exists(spark, partition_path):
        raise UnknownDatasetError(f"No dataset named {name!r} under {root}")
    return partition_path


def read_datasets(
    spark: SparkSession,
    root: str,
    schema: str,
    names: Sequence[str] | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read the ``schema`` columns plus ``dataset`` from the named datasets, or from all exported ones by default.

    Raises if a name is unknown or a column is missing. If ``limit`` is set, returns at most that many rows per
    dataset, taking those with the lowest values in the first schema column.
    """
    if names is None:
        return limit_datasets(spark.read.parquet(root), schema, limit)
    dfs = (
        spark.read.parquet(dataset_path(spark, root, name)).withColumn(
            "dataset", F.lit(name)
        )
        for name in names
    )
    combined_df = reduce(
        DataFrame.unionByName, (limit_datasets(df, schema) for df in dfs)
    )
    return limit_datasets(combined_df, schema, limit)


def select_datasets(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Filter ``df`` to rows whose ``dataset`` is in ``names``. Raises if a name is unknown."""
    selected_df = df.where(F.col("dataset").isin(list(names)))
    if unknown_names := set(names) - {
        row.dataset for row in selected_df.select("dataset").distinct().collect()
    }:
        raise UnknownDatasetError(
            f"There are no datasets named {sorted(unknown_names)}"
        )
    return selected_df


def limit_datasets(df: DataFrame, schema: str, limit: int | None = None) -> DataFrame:
    """Apply the projection and per-dataset limit of :func:`read_datasets` to a table with a ``dataset`` column."""
    projected = project(df, f"{schema}, dataset string")
    return (
        projected
        if limit is None
        else first_n_per_key(projected, ["dataset"], [projected.columns[0]], limit)
    )
