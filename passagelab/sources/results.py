"""Result tables stored as CSV with a header, for manual review and dashboards.

Each write creates a new directory, ``<path>/version-<n>``, and adds a completion marker when it finishes,
so reruns never overwrite or mix with earlier results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from passagelab.sources.files import (
    create_text_atomically,
    get_max_path_number,
    numbered,
    iter_path_numbers,
)

# Escape quotes by doubling them and preserve whitespace and microseconds, so that values round-trip unchanged.
CSV_WRITE_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# With a null sentinel that never occurs in the data, an empty field is read as null, or as an empty string if quoted.
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "multiLine": True, "nullValue": "\uffff"}

_COMPLETE = "_COMPLETE"


def write_results(
    results: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a new version of the results and read it back."""
    spark = results.sparkSession
    prefix = f"{path}/version-"
    folder = numbered(prefix, get_max_path_number(spark, prefix) + 1)
    rebalanced_df = (
        results.hint("rebalance", partition_by)
        if partition_by
        else results.hint("rebalance")
    )
    rebalanced_df.write.options(**CSV_WRITE_OPTIONS).save(
        folder, "csv", partitionBy=partition_by
    )
    create_text_atomically(spark, f"{folder}/{_COMPLETE}", "")
    return _read_folder(spark, folder, results.schema)


def read_results(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    every_version: bool = False,
) -> DataFrame:
    """Read the latest complete version, or the union of all complete versions if ``every_version`` is set."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    folders = list(
        islice(_iter_complete_versions(spark, path), None if every_version else 1)
    )
    if not folders:
        raise FileNotFoundError(f"No complete results at {path}")
    return reduce(
        DataFrame.unionByName,
        (_read_folder(spark, folder, spark_schema) for folder in folders),
    )


def has_results(spark: SparkSession, path: str) -> bool:
    """Return whether a complete version has been written."""
    return any(_iter_complete_versions(spark, path))


def _iter_complete_versions(spark: SparkSession, path: str) -> Iterator[str]:
    prefix = f"{path}/version-"
    return (
        numbered(prefix, version)
        for version in iter_path_numbers(spark, prefix, f"/{_COMPLETE}")
    )


def _read_folder(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    reader = spark.read.schema(schema).options(
        **CSV_READ_OPTIONS, mode="FAILFAST", enforceSchema=False
    )
    return reader.csv(folder).select(*schema.names)
