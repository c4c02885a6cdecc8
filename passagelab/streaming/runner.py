"""Read a directory of Parquet files as a stream, and run streaming queries over all available data."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from passagelab.sources.scratch import scratch_scope
from passagelab.sources.versioned import Properties, VersionedTable

# Maximum micro-batch input size per core.
_BATCH_BYTES_PER_CORE = 128 << 20
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_query_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet file or directory at ``path`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory unless it is given a glob pattern, and by default skips files that
    # are a week older than the newest one.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.option("maxFileAge", "36500d").parquet(
        f"{parent}{separator}{{{name}}}"
    )


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` in each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side aggregation, so a heavily duplicated row would
    otherwise overload a single task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return df.mapInArrow(deduplicate_batches, df.schema)


def run_available_now(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> None:
    """Process all data that has arrived since the last run with this checkpoint directory, then stop."""
    start(spark, writer.trigger(availableNow=True), checkpoint_dir).awaitTermination()


def start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint_dir: str
) -> StreamingQuery:
    """Start a streaming query, defaulting to a RocksDB state store with one partition per core.

    Explicit session settings take precedence. The provider and partition count cannot change after the first
    start. The query copies the session config, which is then restored.
    """
    defaults = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism),
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    with _query_start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            return writer.option("checkpointLocation", checkpoint_dir).start()
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def make_idempotent_batch_writer(
    table: VersionedTable, write: Callable[[DataFrame, Properties], object]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` function that skips a replayed batch already committed to ``table``.

    ``write`` must write to ``table`` last, and commit the given properties with that write.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        commit_marker = f"{query_id}/{batch_id}"
        if table.properties.get("last_batch") == commit_marker:
            # Stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("append").save()
        else:
            with scratch_scope():
                write(batch, {"last_batch": commit_marker})

    return write_batch
