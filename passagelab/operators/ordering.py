"""Window functions over a whole table, or over arbitrarily large keys, without a single-partition sort.

The table is range-partitioned by its sort order. The window is evaluated within each partition and then
combined with a one-row aggregate of the preceding partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagelab.functions.scalars import coalesce_zero
from passagelab.sources.scratch import materialize


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number according to ``order``."""
    return _with_preceding_aggregate(
        df,
        order,
        F.lit(1),
        F.sum,
        lambda a, b: coalesce_zero(a) + coalesce_zero(b) + 1,
        output_col,
    )


def with_preceding_max(
    df: DataFrame, order: Sequence[Column | str], value: Column, output_col: str
) -> DataFrame:
    """Add the maximum ``value`` over all preceding rows, or null if there is none."""
    return _with_preceding_aggregate(df, order, value, F.max, F.greatest, output_col)


def with_predecessor(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a struct of the ``order`` columns of the previous row with the same key, or null for the first row."""
    key = F.struct(*keys)
    sort_key = F.struct(key.alias("key"), F.struct(*order).alias("order"))
    lagged_df = with_preceding_max(df, [*keys, *order], sort_key, output_col)
    return lagged_df.withColumn(
        output_col, F.when(F.col(output_col)["key"] == key, F.col(output_col)["order"])
    )


def _with_preceding_aggregate(
    df: DataFrame,
    order: Sequence[Column | str],
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    output_col: str,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitions before reading them twice.
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()),
        "ranges",
    )
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    # One row per shuffle partition, regardless of table size.
    prefix_aggregates = (
        partitioned_df.groupBy("_range")
        .agg(aggregate(value).alias("_summary"))
        .select(
            "_range",
            aggregate(F.col("_summary"))
            .over(preceding_window.orderBy("_range"))
            .alias("_carried"),
        )
    )
    local_aggregate = aggregate(value).over(
        preceding_window.partitionBy("_range").orderBy(*order)
    )
    return partitioned_df.join(F.broadcast(prefix_aggregates), "_range").select(
        *df.columns, combine(F.col("_carried"), local_aggregate).alias(output_col)
    )
