"""Materialize intermediate tables on shared storage, so that completed work survives executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from passagelab.sources.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Logical plan operators that cost more to recompute than to materialize.
_EXPENSIVE_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(\w*EvalPython|MapIn\w+|FlatMap\w+|Generate|Join|Aggregate|Window)\b",
    re.MULTILINE,
)

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scoped_folders")


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage, deleted when the :func:`scratch_scope` or application exits."""
    folder = TemporaryFolder(spark, _get_shared_folder(spark), f"passagelab-{label}")
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block, so they do not accumulate in streaming jobs."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def resolve_output_folder(spark: SparkSession, path: str | None) -> str:
    """Return ``path`` if given, otherwise a new scratch directory for the job's output."""
    return path or create_scratch_folder(spark, "output")


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, so that they are computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics: a join broadcasts the table
    if it is below the broadcast threshold, and otherwise shuffles both sides in a way that allows skew handling.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_if_expensive(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` for reuse if the plan has expensive operators. Plain scans are returned unchanged."""
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    return (
        materialize(rows, label) if _EXPENSIVE_OPERATOR_PATTERN.search(plan) else rows
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors until the context exits. Lost blocks are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
