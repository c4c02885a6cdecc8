"""Helpers for keying document rows, materialising per-document results and joining them back."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagelab.operators.bloom import apply_bloom_filter, split_by_bloom_filter
from passagelab.sources.scratch import materialize

_PARTITIONS_PER_SUMMARY_FILE = 8
_TASKS_PER_CORE = 4


def row_key() -> Column:
    """Build a non-null key that sorts by ``doc_id`` (nulls last) and distinguishes texts that share an id."""
    # Fields read from a file are always nullable. These must be too, or a join would cast the key and reshuffle.
    return F.struct(
        F.when(F.isnull("doc_id"), True).alias("is_unnamed"),
        F.when(F.isnotnull("doc_id"), F.col("doc_id")).alias("doc_id"),
        F.when(F.isnotnull("text"), F.xxhash64("text")).alias("text_hash"),
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing:
        name = f"_{name}"
    return name


def with_derived_columns(
    docs: DataFrame,
    value: Column,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``derive_columns`` builds from it."""
    value_col = unused_column_name(docs, "value")
    return (
        docs.withColumn(value_col, value)
        .withColumns(dict(derive_columns(F.col(value_col))))
        .drop(value_col)
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``results`` and add the columns ``derive_columns`` builds from each result (null if unmatched).

    ``results`` must have at most one row per :func:`row_key`, with the key in its ``row`` column.
    """
    key = unused_column_name(docs, "row")
    result_col = unused_column_name(docs, "found")
    packed = results.select(
        F.col("row").alias(key),
        F.struct(*results.drop("row").columns).alias(result_col),
    )
    joined = docs.withColumn(key, row_key()).join(packed, key, "left")
    return joined.withColumns(dict(derive_columns(F.col(result_col)))).drop(
        key, result_col
    )


def materialize_summary(df: DataFrame, label: str) -> DataFrame:
    """Materialise a table with one narrow row per key, coalescing first since partitions are sized for full texts."""
    spark = df.sparkSession
    n_files = (
        int(spark.conf.get("spark.sql.shuffle.partitions"))
        // _PARTITIONS_PER_SUMMARY_FILE
    )
    return materialize(
        df.coalesce(
            max(n_files, _TASKS_PER_CORE * spark.sparkContext.defaultParallelism)
        ),
        label,
    )


def selective_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner join for when few ``left`` rows match. A Bloom filter drops most unmatched rows before the shuffle."""
    return apply_bloom_filter(left, right, key).join(right, key)


def filter_to_selected_rows(
    docs: DataFrame, all_keys: DataFrame, selected_keys: DataFrame
) -> DataFrame:
    """Keep one document per ``row`` in ``selected_keys``, given every document's materialised ``row`` in ``all_keys``.

    Only documents that are not selected, or that have a duplicate key, need to be shuffled.
    """
    key = unused_column_name(docs, "row")
    key_counts = (
        all_keys.groupBy("row")
        .count()
        .join(selected_keys.select("row", F.lit(True).alias("wins")), "row", "left")
    )
    affected_keys = key_counts.where(F.isnull("wins") | (F.col("count") > 1)).select(
        F.col("row").alias(key), "wins"
    )
    affected_keys = materialize_summary(affected_keys, "doubtful-rows")
    candidates, unaffected = split_by_bloom_filter(
        docs.withColumn(key, row_key()), affected_keys, key
    )
    retained = deduplicate_by_key(candidates, key).join(
        affected_keys.where(F.isnull("wins")), key, "left_anti"
    )
    return unaffected.unionByName(retained).drop(key)


def deduplicate_by_key(docs: DataFrame, key: str) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` for each ``key``. Each task deduplicates locally before the shuffle."""
    tiebreak_cols = [
        _quote_identifier(column) for column in docs.columns if column.lower() != "text"
    ]
    rank_window = Window.partitionBy(key).orderBy(
        row_key(), F.struct(*tiebreak_cols).cast("string")
    )
    rank_col = unused_column_name(docs, "rank")
    return (
        docs.withColumn(rank_col, F.row_number().over(rank_window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"
