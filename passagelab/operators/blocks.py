"""Compare two tables block by block, keeping only the reduced result of each comparison.

Nearest-neighbour search is logically a cross join, but it does not have to materialize the pairs: a task takes one
bounded block from each side and returns only the relevant rows. The join strategy depends on the measured size of
the left side:

- If it is small, it is broadcast and the right side is never shuffled.
- Otherwise both sides of each group are split into blocks and cogrouped in one shuffle, without collecting rows to
  the driver. If either side of a group fits in a task, the shuffle size is linear in the input size. A search first
  partitions any other group into cells, so that this holds for each cell.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    FloatType,
    IntegerType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from passagelab.functions.memory import release_memory
from passagelab.functions.scalars import coalesce_zero
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.scratch import materialize, materialize_if_expensive

# Non-null join key present on both sides. Only rows with equal values need to be compared.
GROUP = "_group"

# Target rows per comparison. Limits memory use, as the intermediate arrays are about 10x the size of the vectors.
_ROWS_PER_SLICE = 1 << 14
# Results that are smaller than this are not worth merging yet.
_MIN_MERGE_BYTES = 2 << 20


@dataclass(frozen=True)
class SizeLimits:
    """Size thresholds that select an execution strategy. They never affect the result.

    Attributes:
        broadcast_bytes: the maximum size of data that is collected and broadcast to the executors.
        block_bytes: the size of the blocks that a task compares.
        inline_hits: up to this many requested hits, a search returns their texts from the same scan of the
            index. Above it, texts are joined to the final hits only.
    """

    broadcast_bytes: int = 64 << 20
    block_bytes: int = 16 << 20
    inline_hits: int = 50_000

    @property
    def task_bytes(self) -> int:
        """The maximum size of left-side data that a task holds."""
        return max(self.broadcast_bytes, self.block_bytes)


@dataclass(frozen=True)
class BlockComparison:
    """Callbacks and options for comparing a pair of blocks.

    Attributes:
        prepare: converts a left block into the input of ``compare``; a broadcast side is prepared once per task.
        compare: takes the prepared left block and a right block, either of which may span several groups.
            It yields its result as one or more tables.
        schema: the output schema of ``compare``.
        splits_left: disable if each left group is small by construction and must not be split.
        merge: reduces the results of several blocks, so that a task's output does not grow with its block count.
        right_rows: the target number of right rows per ``compare`` call.
        kept_together: a right-side column whose equal values should preferably be compared in the same call.
        bounds_pairs: also limit shuffled blocks by row count. Enable if the rows are so small that a block of
            the usual size would cause a long-running task.
    """

    prepare: Callable[[pa.Table], Any]
    compare: Callable[[Any, pa.Table], Iterable[pa.Table]]
    schema: StructType
    splits_left: bool = True
    merge: Callable[[pa.Table], pa.Table] | None = None
    right_rows: int = _ROWS_PER_SLICE
    kept_together: str | None = None
    bounds_pairs: bool = False


@dataclass(frozen=True)
class MeasuredSide:
    """The left side of a comparison, with a ``local`` copy if it is small enough to broadcast."""

    rows: DataFrame
    weight: Column
    local: pa.Table | None
    limits: SizeLimits


def measure_side(
    df: DataFrame, limits: SizeLimits, result_bytes: Column | int = 0
) -> MeasuredSide:
    """Compute the size of ``df`` on the cluster, and collect it only if it is within the broadcast limit.

    ``result_bytes`` is the extra memory that a task may need per row, on top of the row itself.
    """
    row_size = row_bytes(df) + result_bytes
    return MeasuredSide(
        df,
        row_size,
        df.toArrow() if _fits_broadcast(df, row_size, limits) else None,
        limits,
    )


def compare_blocks(
    left: MeasuredSide, right: DataFrame, comparison: BlockComparison
) -> DataFrame:
    """Compare each left row with each right row of its group exactly once. ``right`` is computed once."""
    spark = right.sparkSession
    if left.local is None:
        return _compare_with_shuffle(left, right, comparison)
    if not left.local.num_rows:
        return create_local_dataframe(spark, [], comparison.schema)
    # Combine the Arrow chunks before broadcasting so that each worker does not have to.
    left_broadcast = spark.sparkContext.broadcast(left.local.combine_chunks())
    return _compare_with_broadcast(left_broadcast, right, comparison, left.limits)


def row_bytes(df: DataFrame) -> Column:
    """Estimate the Arrow size of a row of scalars, strings and numeric vectors. Other nested values count as text."""
    return F.expr(" + ".join(map(_field_bytes, df.schema)))


def _field_bytes(field: StructField) -> str:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return f"4L + coalesce(octet_length(`{field.name}`), 0)"
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        element_bytes = (
            4 if isinstance(field.dataType.elementType, (FloatType, IntegerType)) else 8
        )
        return f"4L + {element_bytes}L * coalesce(array_size(`{field.name}`), 0)"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"4L + coalesce(octet_length(string(`{field.name}`)), 0)"
    return "8L"


def _fits_broadcast(df: DataFrame, row_size: Column, limits: SizeLimits) -> bool:
    return df.agg(coalesce_zero(F.sum(row_size))).first()[0] <= limits.broadcast_bytes


def join_group_stats(
    sides: Iterable[DataFrame], stats: DataFrame, limits: SizeLimits
) -> list[DataFrame]:
    """Join each side to a materialized table of one row per group, avoiding skew from large groups."""
    if _fits_broadcast(stats, row_bytes(stats), limits):
        return [side.join(F.broadcast(stats), GROUP) for side in sides]
    return [
        skew_join(materialize_if_expensive(side, "grouped-side"), stats, GROUP)
        for side in sides
    ]


def _compare_with_broadcast(
    left: Broadcast, right: DataFrame, comparison: BlockComparison, limits: SizeLimits
) -> DataFrame:
    def compare_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prepared = comparison.prepare(left.value)
        # Each block has an overhead per left row, so scale the block's row count with the left side to amortize it.
        blocks = _coalesce_batches(
            batches, limits.block_bytes, max(comparison.right_rows, left.value.num_rows)
        )
        results = (
            result for block in blocks for result in comparison.compare(prepared, block)
        )
        for result in (
            _merge_incrementally(results, comparison.merge, limits.task_bytes)
            if comparison.merge
            else results
        ):
            yield from result.to_batches()

    def compare_and_release(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from compare_partition(batches)
        release_memory()

    return right.mapInArrow(compare_and_release, comparison.schema)


def _coalesce_batches(
    batches: Iterable[pa.RecordBatch], block_bytes: int, block_rows: int
) -> Iterator[pa.Table]:
    pending, size, n_rows = [], 0, 0
    for batch in batches:
        pending.append(batch)
        size = size + batch.nbytes
        n_rows = n_rows + batch.num_rows
        if size >= block_bytes or n_rows >= block_rows:
            yield pa.Table.from_batches(pending)
            pending, size, n_rows = [], 0, 0
            release_memory()
    if pending:
        yield pa.Table.from_batches(pending)


def _merge_incrementally(
    results: Iterable[pa.Table], merge: Callable[[pa.Table], pa.Table], max_bytes: int
) -> Iterator[pa.Table]:
    """Merge partial results into a running result, which is flushed early only if it exceeds ``max_bytes``.

    The buffer is merged whenever it has doubled in size, so memory use scales with the output rather than the input.
    """
    buffer, size, merged_size = [], 0, 0
    for result in results:
        buffer.append(result)
        size += result.nbytes
        if size > 2 * min(max(merged_size, _MIN_MERGE_BYTES), max_bytes):
            buffer = [merge(pa.concat_tables(buffer))]
            if buffer[0].nbytes > max_bytes:
                yield buffer.pop()
            size = merged_size = sum(table.nbytes for table in buffer)
    if buffer:
        yield merge(pa.concat_tables(buffer))


def _compare_with_shuffle(
    left: MeasuredSide, right: DataFrame, comparison: BlockComparison
) -> DataFrame:
    left_df = materialize(left.rows, "left-side")
    right = materialize_if_expensive(right, "right-side")
    limits = left.limits
    left_sizes = left_df.groupBy(GROUP).agg(
        F.sum(left.weight).alias("left"), F.count("*").alias("left_rows")
    )
    right_sizes = right.groupBy(GROUP).agg(
        F.sum(row_bytes(right)).alias("right"), F.count("*").alias("right_rows")
    )
    sizes = left_sizes.join(right_sizes, GROUP)
    n_left = (
        F.ceil(F.col("left") / limits.task_bytes)
        if comparison.splits_left
        else F.lit(1).cast("bigint")
    )
    # A right block is at least as large as the left block that is replicated to it.
    n_right = F.ceil(
        F.col("right") / F.greatest(F.col("left") / n_left, F.lit(limits.block_bytes))
    )
    if comparison.bounds_pairs:
        n_left = F.greatest(n_left, F.ceil(F.col("left_rows") / _ROWS_PER_SLICE))
        n_right = F.greatest(
            n_right, F.ceil(F.col("right_rows") / comparison.right_rows)
        )
    layout = materialize(
        sizes.select(GROUP, n_left.alias("_left"), n_right.alias("_right")),
        "block-layout",
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_block_col: str
    ) -> GroupedData:
        salted = df.withColumn(
            block_col, F.pmod(F.xxhash64(*df.columns), F.col(block_col))
        )
        replicated = salted.withColumn(
            other_block_col, F.explode(F.sequence(F.lit(0), F.col(other_block_col) - 1))
        )
        return replicated.groupBy(GROUP, "_left", "_right")

    def compare_pair(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
        results = pa.concat_tables(
            _compare_in_slices(left_block, right_block, comparison, limits)
        )
        release_memory()
        return results

    left_joined, right_joined = join_group_stats([left_df, right], layout, limits)
    pairs = group_by_block_pair(left_joined, "_left", "_right").cogroup(
        group_by_block_pair(right_joined, "_right", "_left")
    )
    return pairs.applyInArrow(compare_pair, comparison.schema)


def _compare_in_slices(
    left: pa.Table, right: pa.Table, comparison: BlockComparison, limits: SizeLimits
) -> Iterator[pa.Table]:
    order = (
        pc.sort_indices(right[comparison.kept_together])
        if comparison.kept_together
        else None
    )
    for left_slice in (
        _row_slices(left, _ROWS_PER_SLICE) if comparison.splits_left else [slice(None)]
    ):
        prepared, right_slices = comparison.prepare(left[left_slice]), _row_slices(
            right, comparison.right_rows
        )
        blocks = (
            right[right_slice] if order is None else right.take(order[right_slice])
            for right_slice in right_slices
        )
        results = (
            result for block in blocks for result in comparison.compare(prepared, block)
        )
        yield from (
            _merge_incrementally(results, comparison.merge, limits.task_bytes)
            if comparison.merge and len(right_slices) > 1
            else results
        )


def _row_slices(table: pa.Table, target_rows: int) -> list[slice]:
    """Return one or more evenly sized slices of approximately ``target_rows`` rows each."""
    n = max(1, round(table.num_rows / target_rows))
    return [
        slice(table.num_rows * i // n, table.num_rows * (i + 1) // n) for i in range(n)
    ]
