"""Partition each group of vectors into cells with two-level spherical k-means, using one algorithm at every scale.

A group of n vectors gets about 4 * sqrt(n) cells. It is first split into regions of a few hundred cells each, whose
centroids are initialized from random members and updated in distributed passes. Each region is then clustered in its
own task. As a result, no task processes more than a few thousand sample vectors, and assigning a vector needs only
the region centroids and the cell centroids of one region.

Sampling is based on content hashes and all sums are exact, so the cells do not depend on partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passagelab.functions.matrices import (
    VECTOR_BATCH_SIZE,
    run_starts,
    to_matrix,
    to_vectors,
    normalize_rows,
)
from passagelab.functions.vectors import is_valid_vector, is_zero_vector
from passagelab.learning.kmeans import (
    nearest_centroids,
    quantize_vectors,
    refine_centroids,
)
from passagelab.operators.blocks import (
    GROUP,
    BlockComparison,
    MeasuredSide,
    SizeLimits,
    compare_blocks,
    measure_side,
    row_bytes,
    join_group_stats,
)
from passagelab.operators.grouping import latest_per_key, ordered_list
from passagelab.operators.vector_blocks import CELL, VectorBlock
from passagelab.sources.scratch import materialize, materialize_if_expensive

CELLS_PER_REGION = 256

_CELLS_PER_ROOT = 4
_SAMPLES_PER_CELL = 16
_REGION_PASSES = 2
_CELL_ITERATIONS = 6
_HELD_OUT, _LEAST_VECTORS_PER_HELD_OUT = 256, 6
_SIMILARITIES_AT_ONCE = 1 << 21
_PLACE = f"{CELL} int, bucket int, _similarity double"

# Takes centroids of one group and their unit vectors, then a batch of that group's rows and their unit vectors.
CentroidFunction = Callable[[pa.Table, np.ndarray, pa.Table, np.ndarray], pa.Table]


def quantise(
    objects: DataFrame, limits: SizeLimits = SizeLimits()
) -> tuple[DataFrame, DataFrame]:
    """Build a cell index over searchable objects and return its materialized ``centroids`` and ``members``."""
    vectors = materialize_if_expensive(objects, "vectors").where(
        is_valid_vector("embedding")
    )
    group_stats = vectors.groupBy(GROUP).agg(
        F.count_distinct(vector_hash()).alias("_size"),
        F.min(vector_hash()).alias("_lowest"),
        F.sum(row_bytes(vectors)).alias("_bytes"),
    )
    group_stats = materialize(group_stats, "collection-sizes")
    [enriched_df] = join_group_stats([vectors], group_stats, limits)
    # One vector per group is never held out, so every group has at least one cell.
    flagged_df = enriched_df.withColumn(
        "is_held_out", is_held_out(F.col("_size")) & (vector_hash() != F.col("_lowest"))
    )
    sampled_rows = flagged_df.where(
        ~F.col("is_held_out")
        & (F.pmod(vector_hash(), "_size") < _SAMPLES_PER_CELL * _n_cells())
    )
    sample = sampled_rows.select(
        GROUP, "embedding", "_size", "_bytes", _n_cells().alias("_cells")
    ).distinct()
    rows = flagged_df.select(*vectors.columns, "is_held_out")

    if group_stats.where(_n_cells() > CELLS_PER_REGION).isEmpty():
        sample, rows = (df.withColumn("_region", F.lit(0)) for df in (sample, rows))
    else:
        sample, rows = _with_regions(materialize(sample, "sample"), rows, limits)
    centroids = _fit_cells(_group_by_region(sample), limits)
    centroids = _update_centroids(
        centroids, _group_by_region(rows.where("NOT is_held_out")), limits
    )

    assigned_df = (
        _with_nearest_centroid(centroids, _group_by_region(rows), _PLACE, limits)
        .drop(GROUP)
        .withColumnRenamed("_whole", GROUP)
    )
    members = materialize(assigned_df, "cell-members")
    cells = (
        centroids.drop(GROUP)
        .withColumnRenamed("_whole", GROUP)
        .join(compute_cell_stats(members), [GROUP, CELL])
    )
    return materialize(cells, "cells"), members.drop(
        "_region", "_similarity"
    ).withColumn("is_added", F.lit(False))


def compute_cell_stats(members: DataFrame) -> DataFrame:
    """Compute each cell's counts and the angular ``radius`` covering its members with a non-null ``_similarity``."""
    return members.groupBy(GROUP, CELL).agg(
        F.count("*").alias("n_members"),
        F.count_distinct(vector_hash()).alias("n_vectors"),
        F.acos(F.min("_similarity")).alias("radius"),
    )


def assign_nearest_cells(
    centroids: DataFrame, rows: DataFrame, key: Sequence[str], limits: SizeLimits
) -> DataFrame:
    """Add the nearest fitted ``cell``, its ``bucket`` and ``_similarity`` to each row, identified by ``key``."""
    cells = measure_side(centroids, limits)
    assign_fn = partial(_place, StructType.fromDDL(_PLACE).names)
    candidates = map_with_centroids(
        cells, rows, assign_fn, rows.schema, _PLACE, in_slices=True
    )
    return (
        latest_per_key(candidates, key, ["_similarity", CELL])
        if cells.local is None
        else candidates
    )


def vector_hash() -> Column:
    """Hash the ``embedding`` to a pseudorandom value that is the same for duplicate vectors."""
    return F.xxhash64("embedding")


def is_held_out(size: Column) -> Column:
    """Check whether an ``embedding`` is in the small holdout set of proxy queries for a group of ``size`` vectors."""
    n_held_out = F.least(F.floor(size / _LEAST_VECTORS_PER_HELD_OUT), F.lit(_HELD_OUT))
    return F.pmod(F.xxhash64(vector_hash()), size) < n_held_out


def map_with_centroids(
    centroids: MeasuredSide,
    rows: DataFrame,
    map_fn: CentroidFunction,
    base_schema: StructType,
    added: str,
    in_slices: bool = False,
) -> DataFrame:
    """Apply ``map_fn`` to each group's centroids and valid rows, returning the ``base_schema`` and ``added`` columns.

    With ``in_slices``, centroids that do not fit in one task are passed one slice at a time.
    """
    schema = StructType([*base_schema, *StructType.fromDDL(added)]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compare(cells: VectorBlock, block: pa.Table) -> Iterator[pa.Table]:
        yield arrow_schema.empty_table()
        members = VectorBlock(block, [])
        for group in members.groups.keys() & cells.groups.keys():
            span, directions = members.groups[group], cells.unit_vectors(
                cells.groups[group]
            )
            batch_size = max(
                1, min(VECTOR_BATCH_SIZE, _SIMILARITIES_AT_ONCE // len(directions))
            )
            for batch_slice in (
                slice(start, min(start + batch_size, span.stop))
                for start in range(span.start, span.stop, batch_size)
            ):
                result = map_fn(
                    cells.rows[cells.groups[group]],
                    directions,
                    members.rows[batch_slice],
                    members.unit_vectors(batch_slice),
                )
                yield result.select(arrow_schema.names).cast(arrow_schema)

    return compare_blocks(
        centroids,
        rows,
        BlockComparison(_sorted_centroid_block, compare, schema, splits_left=in_slices),
    )


def _sorted_centroid_block(centroids: pa.Table) -> VectorBlock:
    return VectorBlock(
        centroids, [CELL if CELL in centroids.column_names else "_region"]
    )


def _n_cells() -> Column:
    return F.ceil(_CELLS_PER_ROOT * F.sqrt("_size"))


def _with_regions(
    sample: DataFrame, rows: DataFrame, limits: SizeLimits
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``_region`` to each row of both DataFrames, using only regions that contain sample vectors."""
    initial_region = F.pmod(
        F.xxhash64(vector_hash(), F.lit(1)), F.ceil(F.col("_cells") / CELLS_PER_REGION)
    ).cast("int")
    seeds = sample.groupBy(GROUP, initial_region.alias("_region")).agg(
        F.min_by("embedding", vector_hash()).alias("embedding")
    )
    regions = materialize(seeds, "regions")
    for _ in range(_REGION_PASSES):
        regions = _update_centroids(regions, sample, limits)
    sample = materialize(
        _with_nearest_centroid(regions, sample, "_region int", limits), "sample"
    )
    non_empty_regions = materialize(
        regions.join(sample.select(GROUP, "_region").distinct(), [GROUP, "_region"]),
        "regions",
    )
    return sample, _with_nearest_centroid(
        non_empty_regions, rows, "_region int", limits
    )


def _group_by_region(rows: DataFrame) -> DataFrame:
    """Append the region to the group key, preserving the original key in ``_whole``."""
    return rows.withColumns(
        {"_whole": F.col(GROUP), GROUP: F.concat_ws("/", GROUP, "_region")}
    )


def _fit_cells(sample: DataFrame, limits: SizeLimits) -> DataFrame:
    def cluster_region(region: pa.Table) -> pa.Table:
        [metadata] = region[:1].to_pylist()
        sample_fraction = region.num_rows / min(
            metadata["_size"], _SAMPLES_PER_CELL * metadata["_cells"]
        )
        points = normalize_rows(to_matrix(region.sort_by("_draw")["embedding"]))
        centroids = refine_centroids(
            points,
            points[: math.ceil(sample_fraction * metadata["_cells"])],
            True,
            _CELL_ITERATIONS,
        )
        local_ids = np.arange(len(centroids))
        n_regions = math.ceil(metadata["_cells"] / CELLS_PER_REGION)
        n_buckets = math.ceil(sample_fraction * metadata["_bytes"] / limits.block_bytes)
        cells, buckets = (
            np.int32(ids * n_regions + metadata["_region"])
            for ids in (local_ids, local_ids % n_buckets)
        )
        cell_keys = region.select([GROUP, "_whole"])[: len(local_ids)].append_column(
            CELL, [cells]
        )
        return cell_keys.append_column("bucket", [buckets]).append_column(
            "embedding", to_vectors(np.float32(centroids))
        )

    schema = (
        f"{GROUP} string, _whole string, {CELL} int, bucket int, embedding array<float>"
    )
    return materialize(
        sample.withColumn("_draw", vector_hash())
        .groupBy(GROUP)
        .applyInArrow(cluster_region, schema),
        "seeds",
    )


def _update_centroids(
    centroids: DataFrame, vectors: DataFrame, limits: SizeLimits
) -> DataFrame:
    """Update each centroid to the direction of the sum of its assigned vectors, dropping empty clusters."""
    key = centroids.drop("embedding")
    points = vectors.select(GROUP, "embedding")
    partial_sums = map_with_centroids(
        measure_side(centroids, limits),
        points,
        _sum_by_nearest_centroid,
        key.schema,
        "sums array<bigint>",
    )
    updated_centroids = (
        partial_sums.select(
            *key.columns, F.posexplode("sums").alias("position", "part")
        )
        .groupBy(*key.columns, "position")
        .agg(F.sum("part").cast("float").alias("total"))
        .groupBy(*key.columns)
        .agg(ordered_list(["position"], "total")["total"].alias("embedding"))
    )
    # Opposite vectors can sum to zero, in which case any direction works.
    fallback_vector = F.array_repeat(F.lit(1).cast("float"), F.array_size("embedding"))
    nonzero_embedding = F.when(is_zero_vector("embedding"), fallback_vector).otherwise(
        F.col("embedding")
    )
    return materialize(
        updated_centroids.withColumn("embedding", nonzero_embedding), "centroids"
    )


def _sum_by_nearest_centroid(
    centroids: pa.Table, directions: np.ndarray, _: pa.Table, points: np.ndarray
) -> pa.Table:
    assignments = nearest_centroids(points, directions)
    order = np.argsort(assignments)
    starts = run_starts(assignments[order])
    sums = np.add.reduceat(quantize_vectors(points[order]).astype(np.int64), starts)
    return centroids.take(assignments[order][starts]).append_column(
        "sums", to_vectors(sums)
    )


def _with_nearest_centroid(
    centroids: DataFrame, rows: DataFrame, added: str, limits: SizeLimits
) -> DataFrame:
    """Append the ``added`` columns of each row's nearest centroid, which may include the ``_similarity`` to it."""
    assign_fn = partial(_place, StructType.fromDDL(added).names)
    return map_with_centroids(
        measure_side(centroids, limits), rows, assign_fn, rows.schema, added
    )


def _place(
    added: list[str],
    cells: pa.Table,
    directions: np.ndarray,
    rows: pa.Table,
    points: np.ndarray,
) -> pa.Table:
    assignments = nearest_centroids(points, directions)
    similarities = np.einsum("ij,ij->i", points, directions[assignments]).clip(-1, 1)
    nearest_cells = (
        cells.drop_columns("embedding")
        .take(assignments)
        .append_column("_similarity", [similarities])
    )
    return pa.table(
        [*rows.columns, *nearest_cells.select(added).columns],
        [*rows.column_names, *added],
    )
