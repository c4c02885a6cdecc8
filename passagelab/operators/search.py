"""Exact nearest-neighbour search by cosine distance.

Small query sets are broadcast to avoid shuffling the index. Large ones are shuffled by collection. If a collection's
queries do not fit in one task, it is partitioned into cells and each query is routed only to cells that may have a hit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from passagelab.operators.blocks import (
    GROUP,
    BlockComparison,
    MeasuredSide,
    SizeLimits,
    compare_blocks,
    join_group_stats,
)
from passagelab.operators.cell_index import CellIndex
from passagelab.operators.hits import (
    SearchColumns,
    collect_contexts,
    join_carried_columns,
    hit_comparison,
    measure_queries,
    rank_hits,
    search_groups,
    with_search_group,
    prepare_queries,
)
from passagelab.operators.vector_blocks import QueryBlock
from passagelab.sources.scratch import materialize, materialize_if_expensive

# Default number of hits for store requests and for evaluations, respectively.
STORE_TOP_K = 25
EVALUATION_TOP_K = 2


def nearest_neighbours(
    queries: DataFrame,
    index: DataFrame,
    top_k: int | Column = STORE_TOP_K,
    columns: SearchColumns = SearchColumns(),
    limits: SizeLimits = SizeLimits(),
) -> DataFrame:
    """Return the ``top_k`` nearest objects for each query, one row per hit with ``hit_rank`` and ``distance``.

    Only valid vectors of the same dimension are compared. ``top_k`` may be an expression on the query. Each task keeps
    the best hits across its blocks and returns at most ``top_k`` rows per query, so pairs are never materialised.
    An index that is not yet materialised is computed only once.
    """
    return _search(
        measure_queries(prepare_queries(queries, top_k, columns), limits),
        index,
        top_k,
        columns,
    )


def retrieve_contexts(
    queries: DataFrame,
    index: DataFrame,
    top_k: int | Column = EVALUATION_TOP_K,
    columns: SearchColumns = SearchColumns(),
    limits: SizeLimits = SizeLimits(),
) -> DataFrame:
    """Replace each query's ``embedding`` with ``retrieved_chunks``, ``chunk_ids`` and ``distances``."""
    hits = nearest_neighbours(
        queries, index, top_k, replace(columns, carry=["text"]), limits
    )
    return collect_contexts(queries, hits, columns)


def retrieve_and_count(
    queries: DataFrame,
    index: DataFrame,
    top_k: int | Column,
    columns: SearchColumns,
    limits: SizeLimits = SizeLimits(),
) -> tuple[DataFrame, DataFrame]:
    """Return the :func:`retrieve_contexts` result and ``n_objects`` per ``within`` group in one pass over the index."""
    columns, group_columns = replace(columns, carry=["text"]), list(columns.within)
    measured_queries = measure_queries(prepare_queries(queries, top_k, columns), limits)
    if _can_inline_columns(measured_queries) and measured_queries.local.num_rows:
        objects = _prepare_objects(index, columns, [*columns.carry, *group_columns])
        comparison = _with_object_counts(
            hit_comparison(measured_queries, objects, columns), group_columns
        )
        results = materialize(
            compare_blocks(measured_queries, objects, comparison), "hits-and-tallies"
        )
        hits = rank_hits(results.where(F.isnull("n_objects")), top_k, columns)
        counts = results.where(F.isnotnull("n_objects"))
    else:
        index = materialize_if_expensive(index, "index")
        hits = _search(measured_queries, index, top_k, columns)
        counts = index.withColumn("n_objects", F.lit(1))
    return collect_contexts(queries, hits, columns), counts.groupBy(*group_columns).agg(
        F.sum("n_objects").alias("n_objects")
    )


def _search(
    queries: MeasuredSide, index: DataFrame, top_k: int | Column, columns: SearchColumns
) -> DataFrame:
    inline_columns = columns.carry if _can_inline_columns(queries) else ()
    if columns.carry and not inline_columns:
        index = materialize_if_expensive(
            index.select(
                *columns.within, "embedding", *columns.tie_break, *columns.carry
            ),
            "index",
        )
    search = _search_large_query_set if queries.local is None else search_groups
    return join_carried_columns(
        search(
            queries, _prepare_objects(index, columns, inline_columns), top_k, columns
        ),
        index,
        columns,
    )


def _search_large_query_set(
    queries: MeasuredSide,
    objects: DataFrame,
    top_k: int | Column,
    columns: SearchColumns,
) -> DataFrame:
    queries, limits = (
        replace(queries, rows=materialize_if_expensive(queries.rows, "queries")),
        queries.limits,
    )
    group_stats = queries.rows.groupBy(GROUP).agg(
        (F.sum(queries.weight) > limits.task_bytes).alias("_is_busy")
    )
    group_stats = materialize(group_stats, "query-loads")
    if group_stats.where("_is_busy").isEmpty():
        return search_groups(queries, objects, top_k, columns)

    sides = join_group_stats(
        [queries.rows, materialize_if_expensive(objects, "objects")],
        group_stats,
        limits,
    )
    regular_queries, regular_objects = (
        side.where("NOT _is_busy").drop("_is_busy") for side in sides
    )
    skewed_queries, skewed_objects = (
        side.where("_is_busy").drop("_is_busy") for side in sides
    )
    cell_index = CellIndex.fit(skewed_objects, columns, limits)
    regular_hits = search_groups(
        replace(queries, rows=regular_queries), regular_objects, top_k, columns
    )
    return regular_hits.unionByName(
        cell_index.search(cell_index.exact_routes(skewed_queries))
    )


def _can_inline_columns(queries: MeasuredSide) -> bool:
    return (
        queries.local is not None
        and (pc.sum(queries.local["top_k"]).as_py() or 0) <= queries.limits.inline_hits
    )


def _prepare_objects(
    index: DataFrame, columns: SearchColumns, extra_columns: Sequence[str]
) -> DataFrame:
    eligible = index.where(F.isnotnull(columns.one_per)) if columns.one_per else index
    return with_search_group(eligible, columns.within).select(
        GROUP, "embedding", *columns.tie_break, *extra_columns
    )


def _with_object_counts(
    comparison: BlockComparison, group_columns: list[str]
) -> BlockComparison:
    """Extend a comparison to also emit count rows per block, with only ``group_columns`` and ``n_objects`` set."""

    def append_counts(
        hits: pa.Table, rows: pa.Table, aggregation: tuple[str | list[str], str]
    ) -> pa.Table:
        # Disable threading because each Arrow thread would retain its own heap for the lifetime of the worker.
        counts = rows.group_by(group_columns, use_threads=False).aggregate(
            [aggregation]
        )
        names = [
            column if column in group_columns else "n_objects"
            for column in counts.column_names
        ]
        count_rows = counts.rename_columns(names)[: rows.num_rows]
        return pa.concat_tables([hits, count_rows], promote_options="default")

    def compare(query_block: QueryBlock, block: pa.Table) -> Iterator[pa.Table]:
        for hits in comparison.compare(query_block, block):
            yield append_counts(hits, block, ([], "count_all"))
            # Count the block only in the first output batch to avoid double counting.
            block = block[:0]

    def merge(rows: pa.Table) -> pa.Table:
        is_hit = rows["n_objects"].is_null()
        return append_counts(
            comparison.merge(rows.filter(is_hit)),
            rows.filter(pc.invert(is_hit)),
            ("n_objects", "sum"),
        )

    schema = StructType([*comparison.schema, StructField("n_objects", LongType())])
    return replace(comparison, compare=compare, schema=schema, merge=merge)
