"""Read and write bucketed Parquet data, which Spark can join on the bucket key without a shuffle.

Spark only gets bucketing metadata from its catalog, so a directory is registered as an external table just long
enough to write it or plan its scan. Dropping the table does not delete the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from passagelab.sources.files import to_absolute_uri

_BUCKET_BYTES = 256 << 20


class BucketSpec(NamedTuple):
    """The ``key`` columns hashed to assign rows to buckets, and the ``number`` of buckets."""

    key: list[str]
    number: int

    @classmethod
    def for_size(
        cls, spark: SparkSession, key: list[str], size_bytes: int
    ) -> BucketSpec:
        """Choose a bucket count that uses all cores and keeps buckets small.

        The count is rounded up to a power of two so that it rarely changes.
        """
        target_buckets = max(
            spark.sparkContext.defaultParallelism, size_bytes // _BUCKET_BYTES
        )
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        return cls(key, min(1 << (target_buckets - 1).bit_length(), max_buckets))

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by the bucket key into one partition per bucket."""
        return df.repartition(self.number, *self.key)


def write_buckets(df: DataFrame, folder: str, buckets: BucketSpec) -> None:
    """Write bucketed data to a new directory without a shuffle. Each task writes one file per bucket in its data."""
    spark = df.sparkSession
    with _temporary_catalog_table(spark) as name:
        df.write.bucketBy(buckets.number, *buckets.key).saveAsTable(
            name, "parquet", path=to_absolute_uri(spark, folder)
        )


def read_buckets(
    spark: SparkSession, folder: str, schema: StructType, buckets: BucketSpec
) -> DataFrame:
    """Read a directory written by :func:`write_buckets` in this or an earlier session."""
    bucket_columns = ", ".join(f"`{column}`" for column in buckets.key)
    location = to_absolute_uri(spark, folder).replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_catalog_table(spark) as name:
        layout = f"USING parquet CLUSTERED BY ({bucket_columns}) INTO {buckets.number} BUCKETS LOCATION '{location}'"
        spark.sql(f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) {layout}")
        return spark.table(name)


@contextmanager
def _temporary_catalog_table(spark: SparkSession) -> Iterator[str]:
    name = f"passagelab_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
