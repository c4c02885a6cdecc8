"""Per-key deduplication and top-N selection with map-side reduction, so a hot key cannot overload a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of buckets a key is split into when it is salted.
N_SALTS = 1024


def salt(*columns: Column | str) -> Column:
    """Return a deterministic salt below :data:`N_SALTS` for spreading a key's rows across partitions."""
    return F.pmod(F.xxhash64(*columns), F.lit(N_SALTS))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by the ``order`` columns. Also supports streaming DataFrames."""
    return _deduplicate_by_key(df, keys, order, F.max_by)


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key by the ``order`` columns."""
    return _deduplicate_by_key(df, keys, order, F.min_by)


def first_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``.

    For ``n`` up to the window group limit threshold, Spark limits each key to ``n`` rows before the shuffle.
    Above the threshold, a salted first pass reduces each key instead.
    """

    def limit_per_group(
        candidates: DataFrame, *partition_columns: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        )
        return (
            candidates.withColumn("_position", row_number)
            .where(F.col("_position") <= n)
            .drop("_position")
        )

    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = limit_per_group(df, *keys, salt(*order))
    return limit_per_group(df, *keys)


def filter_to_range(df: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Filter to the min/max range of ``column`` in ``reference_df``, using literal bounds to allow file skipping."""
    min_value, max_value = reference_df.agg(F.min(column), F.max(column)).first()
    return df.where(F.col(column).between(F.lit(min_value), F.lit(max_value)))


def ordered_list(order: Sequence[str], *values: str) -> Column:
    """Collect ``order`` and ``values`` into a sorted array of structs. Use only on groups of bounded size."""
    return F.sort_array(F.collect_list(F.struct(*order, *values)))


def aggregate_to_rows(
    df: DataFrame, aggregate_lists: Iterable[Sequence[Column]]
) -> DataFrame:
    """Return one row per list of named aggregates, computed in a single pass, even if ``df`` is empty."""
    return df.agg(
        F.array(*(F.struct(*aggregates) for aggregates in aggregate_lists)).alias(
            "_rows"
        )
    ).select(F.inline("_rows"))


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_columns = [column for column in df.columns if column not in keys]
    deduplicated = df.groupBy(*keys).agg(
        agg_func(F.struct(*value_columns), F.struct(*order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*df.columns)
