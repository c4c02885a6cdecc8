"""Inverted file (IVF) vector index: a query is routed to a subset of cells and compared exactly with their members.

Routing uses either a candidate budget, probing the nearest cells first, or a distance bound. To compute the bound, a
query first retrieves its ``top_k`` hits from its nearest cells. By the triangle inequality on angles, a cell can contain
a closer vector only if its centroid lies within the angle of the k-th hit plus the cell's radius. All other cells
can be pruned without losing recall.

Queries and members are equi-joined on the bucket, which holds as many cells of one region as fill a block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passagelab.functions.matrices import run_starts
from passagelab.functions.scalars import coalesce_zero
from passagelab.learning.kmeans import quantize_vectors
from passagelab.operators.blocks import GROUP, MeasuredSide, SizeLimits, measure_side
from passagelab.operators.hits import SearchColumns, measure_queries, search_groups
from passagelab.operators.quantiser import map_with_centroids, quantise
from passagelab.operators.vector_blocks import (
    BOUND,
    CELL,
    PROBED_CELLS,
    similarity_thresholds,
)
from passagelab.sources.scratch import materialize

# The column with the number of distinct vectors to scan for a query.
BUDGET = "_budget"

_MAX_DISTANCE = 2.0
# Candidates per hit used to compute the distance bound. More candidates tighten it, but each is compared twice.
_CANDIDATES_PER_HIT = 8


@dataclass(frozen=True)
class CellIndex:
    """An IVF index that can be persisted and reused across searches.

    Attributes:
        centroids: one row per group and ``cell``, with its ``bucket``, ``embedding`` (centroid direction),
            ``n_members``, ``n_vectors`` (distinct vector count) and ``radius`` (upper bound on member angles).
        members: every object with a valid vector, with its group, ``cell``, ``bucket``, ``is_held_out`` and
            ``is_added`` (whether it was added after the cells were fitted).
    """

    centroids: DataFrame
    members: DataFrame
    columns: SearchColumns = SearchColumns()
    limits: SizeLimits = SizeLimits()

    @classmethod
    def fit(
        cls,
        objects: DataFrame,
        columns: SearchColumns,
        limits: SizeLimits = SizeLimits(),
    ) -> CellIndex:
        """Build the index by clustering the searchable objects of all groups in parallel."""
        return cls(
            *quantise(objects.select(GROUP, "embedding", *columns.tie_break), limits),
            columns,
            limits,
        )

    def budgeted_routes(self, queries: DataFrame) -> DataFrame:
        """Route searchable queries to their nearest cells until their ``BUDGET`` is reached.

        Each route holds a query, one ``bucket``, the cells to probe in it, and their member count as ``n_compared``.
        """
        centroids = measure_side(self.centroids, self.limits)
        key = self.columns.query
        if centroids.local is None:
            # A task may hold only some cells, so first merge the tasks' candidates into one similarity floor per query.
            passthrough_schema = queries.select(*key, BUDGET).schema
            added_schema = "_floor double, n_vectors bigint"
            candidates = map_with_centroids(
                centroids,
                queries,
                _find_candidate_cells,
                passthrough_schema,
                added_schema,
                in_slices=True,
            )
            window = (
                Window.partitionBy(*key)
                .orderBy(F.desc("_floor"))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            selected = candidates.withColumn(
                "_seen", coalesce_zero(F.sum("n_vectors").over(window))
            ).where(f"_seen < {BUDGET}")
            thresholds = selected.groupBy(F.struct(*key).alias("_key")).agg(
                F.min("_floor").alias("_floor")
            )
            queries = (
                queries.withColumn("_key", F.struct(*key))
                .join(thresholds, "_key")
                .drop("_key")
            )
        return self._routes(
            centroids, queries.withColumn(BOUND, F.lit(_MAX_DISTANCE)), _within_budget
        )

    def exact_routes(self, queries: DataFrame) -> DataFrame:
        """Route searchable queries to every cell that could contain one of their exact nearest neighbours."""
        probe_queries = queries.withColumn(
            BUDGET, _CANDIDATES_PER_HIT * F.col("top_k").cast("bigint")
        )
        kth_hits = self.search(self.budgeted_routes(probe_queries)).where(
            "hit_rank = top_k"
        )
        bounds = kth_hits.select(*self.columns.query, F.col("distance").alias(BOUND))
        bounded_queries = queries.join(bounds, self.columns.query, "left").fillna(
            _MAX_DISTANCE, [BOUND]
        )
        return self._routes(
            measure_side(self.centroids, self.limits), bounded_queries, _within_bound
        )

    def search(self, routes: DataFrame) -> DataFrame:
        """Return the ranked hits for the routed queries."""
        bucket_key = F.concat_ws("/", GROUP, "bucket").alias(GROUP)
        objects = self.members.select(
            bucket_key, "embedding", CELL, *self.columns.tie_break
        )
        queries = routes.select(
            bucket_key, *self.columns.query, "embedding", "top_k", PROBED_CELLS, BOUND
        )
        return search_groups(
            measure_queries(queries, self.limits), objects, F.col("top_k"), self.columns
        ).drop(CELL)

    def _routes(
        self,
        centroids: MeasuredSide,
        queries: DataFrame,
        choose: Callable[..., np.ndarray],
    ) -> DataFrame:
        added_schema = f"bucket int, {PROBED_CELLS} array<int>, n_compared bigint"
        route_fn = partial(_route_queries, choose)
        return materialize(
            map_with_centroids(
                centroids,
                queries,
                route_fn,
                queries.schema,
                added_schema,
                in_slices=True,
            ),
            "routes",
        )


def quantised_similarity(points: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Return an integer-valued similarity score for each point and centroid, deterministic across tasks."""
    return quantize_vectors(points) @ quantize_vectors(directions).T


def _within_budget(
    cells: pa.Table, directions: np.ndarray, queries: pa.Table, points: np.ndarray
) -> np.ndarray:
    similarity = quantised_similarity(points, directions)
    if "_floor" in queries.column_names:
        return similarity >= queries["_floor"].to_numpy()[:, None]
    nearest_first = np.argsort(-similarity, axis=1)
    query_idx = np.arange(len(points))
    cumulative_counts = np.cumsum(
        cells["n_vectors"].to_numpy()[nearest_first[:, :-1]], axis=1
    )
    cutoff_idx = nearest_first[
        query_idx, (cumulative_counts < queries[BUDGET].to_numpy()[:, None]).sum(axis=1)
    ]
    return similarity >= similarity[query_idx, cutoff_idx][:, None]


def _find_candidate_cells(
    cells: pa.Table, directions: np.ndarray, queries: pa.Table, points: np.ndarray
) -> pa.Table:
    query_idx, cell_idx = np.nonzero(_within_budget(cells, directions, queries, points))
    candidates = (
        queries.drop_columns("embedding")
        .take(query_idx)
        .append_column("n_vectors", cells["n_vectors"].take(cell_idx))
    )
    return candidates.append_column(
        "_floor", [quantised_similarity(points, directions)[query_idx, cell_idx]]
    )


def _within_bound(
    cells: pa.Table, directions: np.ndarray, queries: pa.Table, points: np.ndarray
) -> np.ndarray:
    max_angle = (
        np.arccos(similarity_thresholds(queries).clip(-1, 1))[:, None]
        + cells["radius"].to_numpy()
    )
    # Allow a tolerance: near 0 and 180 degrees, an angle is only accurate to the square root of the rounding error.
    return np.arccos((points @ directions.T).clip(-1, 1)) <= max_angle + 1e-6


def _route_queries(
    choose: Callable[..., np.ndarray],
    cells: pa.Table,
    directions: np.ndarray,
    rows: pa.Table,
    points: np.ndarray,
) -> pa.Table:
    buckets = cells["bucket"].to_numpy()
    bucket_order = np.argsort(buckets, kind="stable")
    query_idx, sorted_idx = np.nonzero(
        choose(cells, directions, rows, points)[:, bucket_order]
    )
    cell_idx = bucket_order[sorted_idx]
    starts = run_starts(query_idx << 32 | buckets[cell_idx])
    return (
        rows.take(query_idx[starts])
        .append_column("bucket", [buckets[cell_idx[starts]]])
        .append_column(
            PROBED_CELLS,
            pa.ListArray.from_arrays(
                [*starts, len(cell_idx)], cells[CELL].to_numpy()[cell_idx]
            ),
        )
        .append_column(
            "n_compared",
            [np.add.reduceat(cells["n_members"].to_numpy()[cell_idx], starts)],
        )
    )
