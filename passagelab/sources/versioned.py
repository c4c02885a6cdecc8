"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory and is committed by a small numbered manifest that lists the active data
directories. Readers never see partial writes, and no files are overwritten or deleted. A table supports only
one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from passagelab.sources.buckets import BucketSpec, read_buckets, write_buckets
from passagelab.sources.files import (
    get_file_count_and_size,
    create_text_atomically,
    get_max_path_number,
    numbered,
    read_text,
)

Properties = Mapping[str, Any]


class VersionedTable:
    """A Parquet table with JSON properties that supports atomic replace and append."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._manifest_prefix = f"{self.path}/_versions/"

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return get_max_path_number(self.spark, self._manifest_prefix, ".json")

    @property
    def properties(self) -> dict[str, Any]:
        """The table properties recorded by writers; empty before the first commit."""
        return self._manifest()["properties"] if self.exists() else {}

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucket spec of the current version, or None if it is not bucketed."""
        raw_spec = self._manifest()["buckets"]
        return raw_spec and BucketSpec(*raw_spec)

    @property
    def size(self) -> int:
        """The total file size of the current version, in bytes."""
        return self._manifest()["size"]

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version > 0

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame remains valid and unchanged after later writes."""
        return self._scan(self._manifest())

    def folders_in_use(self) -> set[str]:
        """Return the data directories of the current version. All others are eligible for cleanup."""
        return {f"{self.path}/{name}" for name in self._manifest()["folders"]}

    def replace(
        self,
        rows: DataFrame,
        properties: Properties | None = None,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Replace the table's contents with ``rows``, optionally partitioned or bucketed, and read them back."""
        if partition_by and buckets:
            raise ValueError("A table has either subfolders or buckets")
        layout = {
            "schema": rows.schema.jsonValue(),
            "partition_by": list(partition_by),
            "buckets": buckets,
        }
        return self._add(
            rows, {**layout, "folders": [], "size": 0, "properties": {}}, properties
        )

    def append(
        self, rows: DataFrame, properties: Properties | None = None
    ) -> DataFrame:
        """Append ``rows`` using the table's existing partitioning and return the full table."""
        if not self.exists():
            return self.replace(rows, properties)
        manifest = self._manifest()
        return self._add(
            conform_to_schema(rows, StructType.fromJson(manifest["schema"]), self.path),
            manifest,
            properties,
        )

    def compact(self) -> DataFrame:
        """Rewrite the table into one directory, preserving its rows and properties. Useful after many appends."""
        return self.replace(
            self.read(), self.properties, self._manifest()["partition_by"], self.buckets
        )

    def _manifest(self) -> dict[str, Any]:
        version = self.version
        if not version:
            raise FileNotFoundError(f"No finished table at {self.path}")
        return json.loads(
            read_text(self.spark, numbered(self._manifest_prefix, version, ".json"))
        )

    def _add(
        self, rows: DataFrame, manifest: dict[str, Any], properties: Properties | None
    ) -> DataFrame:
        name = f"data-{uuid.uuid4().hex}"
        if manifest["buckets"]:
            write_buckets(rows, f"{self.path}/{name}", BucketSpec(*manifest["buckets"]))
        else:
            rows.write.parquet(
                f"{self.path}/{name}", partitionBy=manifest["partition_by"] or None
            )
        manifest["folders"].append(name)
        manifest["size"] += get_file_count_and_size(self.spark, f"{self.path}/{name}")[
            1
        ]
        manifest["properties"].update(properties or {})
        path = numbered(self._manifest_prefix, self.version + 1, ".json")
        create_text_atomically(self.spark, path, json.dumps(manifest, indent=1))
        return self._scan(manifest)

    def _scan(self, manifest: dict[str, Any]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        folders = [f"{self.path}/{x}" for x in manifest["folders"]]
        if manifest["buckets"]:
            scans = [
                read_buckets(
                    self.spark, folder, schema, BucketSpec(*manifest["buckets"])
                )
                for folder in folders
            ]
        else:
            # Partition discovery does not work across multiple root directories in a single scan.
            path_groups = (
                [[folder] for folder in folders]
                if manifest["partition_by"]
                else [folders]
            )
            scans = [
                self.spark.read.schema(schema).parquet(*paths) for paths in path_groups
            ]
        return reduce(DataFrame.unionByName, scans).select(*schema.names)


def conform_to_schema(rows: DataFrame, schema: StructType, path: str) -> DataFrame:
    """Reorder the columns of ``rows`` to match ``schema``. Raises if the column names or types differ."""
    expected_dtypes = {field.name: field.dataType.simpleString() for field in schema}
    if dict(rows.dtypes) != expected_dtypes:
        raise ValueError(
            f"{path} has the columns {expected_dtypes}, not {dict(rows.dtypes)}"
        )
    return rows.select(*expected_dtypes)


def keep(rows: DataFrame, path: str, properties: Properties | None = None) -> DataFrame:
    """Replace the contents of the table at ``path`` with ``rows`` and read them back."""
    return VersionedTable(rows.sparkSession, path).replace(rows, properties)


def write_with_quarantine(
    rows: DataFrame, path: str, reason_column: str
) -> tuple[DataFrame, DataFrame]:
    """Write accepted and quarantined rows to separate partitions in one pass and read both back.

    A row is quarantined if its ``reason_column`` is not null.
    """
    labeled_df = rows.withColumn(
        "outcome",
        F.when(F.col(reason_column).isNull(), "accepted").otherwise("quarantined"),
    )
    written_df = VersionedTable(rows.sparkSession, path).replace(
        labeled_df, partition_by=["outcome"]
    )
    is_accepted = F.col("outcome") == "accepted"
    return written_df.where(is_accepted).drop(
        "outcome", reason_column
    ), written_df.where(~is_accepted).drop("outcome")
