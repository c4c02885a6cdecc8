"""Shared vector search utilities: column configuration, blockwise comparison of groups, and hit ranking."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from passagelab.functions.scalars import coalesce_empty_array
from passagelab.operators.blocks import (
    GROUP,
    BlockComparison,
    MeasuredSide,
    SizeLimits,
    compare_blocks,
    measure_side,
)
from passagelab.operators.grouping import earliest_per_key, ordered_list, salt
from passagelab.operators.vector_blocks import (
    CELL,
    QueryBlock,
    VectorBlock,
    best_hits,
    concatenate_hits,
    nearest_in_block,
    take_unique_rows,
    hits_to_tables,
)
from passagelab.sources.scratch import materialize

# Approximate task memory per requested hit.
_HIT_BYTES = 48
# Each task may produce one hit list per query. Clusters with more cores than this merge the lists in two stages.
_LISTS_PER_MERGE = 1024


@dataclass(frozen=True)
class SearchColumns:
    """The columns used by a search, in addition to ``embedding`` on both sides.

    Attributes:
        query_key: together with ``within``, identifies a query.
        object_id: together with ``within``, identifies an object. Ties are broken by the lowest value.
        within: columns that must match between a query and its candidates.
        carry: additional object columns to return with the hits.
        one_per: an object column to deduplicate hits by. Objects with a null value are excluded.
    """

    query_key: Sequence[str] = ("question_id",)
    object_id: str = "id"
    within: Sequence[str] = ()
    carry: Sequence[str] = ()
    one_per: str | None = None

    @property
    def query(self) -> list[str]:
        """The columns that uniquely identify a query."""
        return [*self.query_key, *self.within]

    @property
    def tie_break(self) -> list[str]:
        """The sort columns that break ties between hits of equal distance."""
        return [self.one_per, self.object_id] if self.one_per else [self.object_id]


def with_search_group(
    rows: DataFrame, within: Sequence[str], dimension: str = "array_size(embedding)"
) -> DataFrame:
    """Add the key of the group within which each row is matched.

    Invalid vectors are dropped later, by the task that loads them into a matrix. Filtering here would make
    Spark compute a vector twice when it comes directly from an embedder.
    """
    quoted_names = [f"`{column}`" for column in within]
    key_exprs = ", ".join(f"string({expr})" for expr in [*quoted_names, dimension])
    non_null_df = (
        rows.where(" AND ".join(f"{name} IS NOT NULL" for name in quoted_names))
        if within
        else rows
    )
    return non_null_df.withColumn(GROUP, F.expr(f"to_json(array({key_exprs}))"))


def prepare_queries(
    queries: DataFrame, top_k: int | Column, columns: SearchColumns
) -> DataFrame:
    """Select the key, group, ``embedding`` and ``top_k`` of queries with a positive ``top_k``."""
    top_k_col = F.lit(top_k).cast("int").alias("top_k")
    return (
        with_search_group(queries, columns.within)
        .select(GROUP, *columns.query, "embedding", top_k_col)
        .where("top_k > 0")
    )


def measure_queries(queries: DataFrame, limits: SizeLimits) -> MeasuredSide:
    """Estimate the size of prepared queries, including the hits that one block can return for them."""
    return measure_side(
        queries, limits, F.expr(f"least({_HIT_BYTES}L * top_k, {limits.block_bytes}L)")
    )


def search_groups(
    queries: MeasuredSide,
    objects: DataFrame,
    top_k: int | Column,
    columns: SearchColumns,
) -> DataFrame:
    """Return ranked hits for prepared queries, with all object columns except the vector."""
    return rank_hits(
        compare_blocks(queries, objects, hit_comparison(queries, objects, columns)),
        top_k,
        columns,
    )


def rank_hits(
    hits: DataFrame, top_k: int | Column, columns: SearchColumns
) -> DataFrame:
    """Keep the ``top_k`` nearest candidate hits per query and add their ``hit_rank``."""
    if columns.one_per:
        hits = earliest_per_key(
            hits, [*columns.query, columns.one_per], ["distance", columns.object_id]
        )
    max_rank = top_k if isinstance(top_k, int) else F.col("top_k")

    def keep_top_k(rows: DataFrame, *extra_keys: Column) -> DataFrame:
        window = Window.partitionBy(*columns.query, *extra_keys).orderBy(
            "distance", *columns.tie_break
        )
        return rows.withColumn("hit_rank", F.row_number().over(window)).where(
            F.col("hit_rank") <= max_rank
        )

    if hits.sparkSession.sparkContext.defaultParallelism > _LISTS_PER_MERGE:
        hits = keep_top_k(hits, salt(columns.object_id))
    return keep_top_k(hits)


def hit_schema(queries: DataFrame, objects: DataFrame) -> StructType:
    """Build a nullable schema of the query columns, the object columns and ``distance``."""
    return StructType(
        [*queries.schema, *objects.schema, StructField("distance", DoubleType())]
    ).toNullable()


def join_carried_columns(
    hits: DataFrame, index: DataFrame, columns: SearchColumns
) -> DataFrame:
    """Select the search result columns, joining any missing ``carry`` columns from the index."""
    missing_columns = [column for column in columns.carry if column not in hits.columns]
    if missing_columns:
        join_keys = [*columns.within, columns.object_id]
        hits = materialize(hits, "hits").join(
            index.select(*join_keys, *missing_columns), join_keys
        )
    return hits.select(
        *columns.query, "hit_rank", *columns.tie_break, *columns.carry, "distance"
    )


def collect_contexts(
    queries: DataFrame, hits: DataFrame, columns: SearchColumns
) -> DataFrame:
    """Replace each query's ``embedding`` with arrays of its hits in rank order, which are empty if it has none."""
    source_columns = {
        "retrieved_chunks": "text",
        "chunk_ids": columns.object_id,
        "distances": "distance",
    }
    hits_by_query = hits.groupBy(*columns.query).agg(
        ordered_list(["hit_rank"], *source_columns.values()).alias("_hits")
    )
    base_df = queries.drop("embedding")
    return base_df.join(hits_by_query, columns.query, "left").select(
        *base_df.columns,
        *(
            coalesce_empty_array(F.col("_hits")[source]).alias(name)
            for name, source in source_columns.items()
        ),
    )


def hit_comparison(
    queries: MeasuredSide, objects: DataFrame, columns: SearchColumns
) -> BlockComparison:
    """Build a comparison that finds the nearest neighbours of a query block in an object block."""
    query_columns = [*columns.query, "top_k"]
    object_columns = [
        column
        for column in objects.columns
        if column not in (GROUP, "embedding", *query_columns)
    ]
    comparison_columns = [
        column
        for column in objects.columns
        if column in (GROUP, "embedding", CELL, *columns.tie_break)
    ]

    def compare(query_block: QueryBlock, block: pa.Table) -> Iterator[pa.Table]:
        object_block = VectorBlock(block.select(comparison_columns), columns.tie_break)
        candidates = concatenate_hits(
            nearest_in_block(query_block, object_block, columns.one_per)
        )
        # Hits from different blocks may share a ``one_per`` value, so they cannot all be counted towards ``top_k``.
        hits = candidates if columns.one_per else query_block.contenders(candidates)
        # Objects may contain long texts, so copy only the matched ones out of the block.
        hit_objects, indices = take_unique_rows(
            block.select(object_columns), object_block.positions[hits.objects]
        )
        return hits_to_tables(
            [hits._replace(objects=indices)],
            query_block.rows.select(query_columns),
            hit_objects,
        )

    return BlockComparison(
        prepare=QueryBlock,
        compare=compare,
        schema=hit_schema(
            queries.rows.select(*query_columns), objects.select(*object_columns)
        ),
        merge=partial(
            best_hits,
            query=columns.query,
            tie_break=columns.tie_break,
            one_per=columns.one_per,
        ),
        kept_together=CELL if CELL in objects.columns else None,
    )
