"""Cluster vectors into the cells of an inverted file (IVF) index."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.functions.matrices import to_matrix, to_vectors, normalize_rows
from passagelab.functions.scalars import COMPARED_DECIMALS, rounded
from passagelab.functions.vectors import DEFAULT_DIMENSION, is_valid_vector
from passagelab.learning.kmeans import (
    FitError,
    cluster_means,
    fit_local_kmeans,
    cluster_sums,
    nearest_centroids,
    sample_seed_vectors,
)
from passagelab.learning.sums import sum_statistic
from passagelab.sources.scratch import cached

_SEEDS_PER_CELL = 64
_MAX_SEEDS = 1 << 16


@dataclass(frozen=True)
class IvfCells:
    """Fitted IVF cells. ``anchors`` are the centres used for assignment; ``centroids`` are the resulting cell means."""

    anchors: np.ndarray
    centroids: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of the indexed vectors."""
        return self.anchors.shape[1]

    def assign(self, df: DataFrame) -> DataFrame:
        """Keep rows with a valid ``embedding`` and add the nearest anchor's ``cell`` and its centroid ``distance``."""
        anchors = self.anchors
        unit_centroids = normalize_rows(self.centroids)

        @F.arrow_udf("cell int, distance double")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            points = normalize_rows(to_matrix(vectors))
            cells = nearest_centroids(points, anchors)
            distances = 1 - np.einsum("ij,ij->i", points, unit_centroids[cells])
            return pa.StructArray.from_arrays(
                [cells.astype(np.int32), distances], ["cell", "distance"]
            )

        return self._with_place(df, assign_cells("embedding"))

    def admit(self, df: DataFrame) -> DataFrame:
        """Like :meth:`assign` for rows added after fitting, but by nearest centroid. Ties go to the lowest cell ID."""
        unit_centroids = normalize_rows(self.centroids)

        @F.arrow_udf("cell int, distance double")
        def assign_cells(vectors: pa.Array) -> pa.Array:
            distances = 1 - np.einsum(
                "ij,kj->ik", normalize_rows(to_matrix(vectors)), unit_centroids
            )
            cells = distances.round(COMPARED_DECIMALS).argmin(axis=1).astype(np.int32)
            return pa.StructArray.from_arrays(
                [cells, distances[np.arange(len(cells)), cells]], ["cell", "distance"]
            )

        return self._with_place(df, assign_cells("embedding"))

    def with_probe_order(self, queries_df: DataFrame) -> DataFrame:
        """Keep queries with a valid ``embedding`` and add ``probe_order``: all cells, nearest centroid first."""
        unit_centroids = normalize_rows(self.centroids)

        @F.arrow_udf("array<int>")
        def order_cells(vectors: pa.Array) -> pa.Array:
            return to_vectors(
                np.argsort(
                    -to_matrix(vectors) @ unit_centroids.T, kind="stable"
                ).astype(np.int32)
            )

        return self._usable(queries_df).withColumn(
            "probe_order", order_cells("embedding")
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise to a DataFrame with the ``anchor`` and ``centroid`` of each ``cell``."""
        cells = np.arange(len(self.anchors), dtype=np.int32)
        return spark.createDataFrame(
            pa.table(
                {
                    "cell": cells,
                    "anchor": to_vectors(self.anchors),
                    "centroid": to_vectors(self.centroids),
                }
            )
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> IvfCells:
        """Load the cells from a DataFrame produced by :meth:`to_frame`."""
        table = df.toArrow().sort_by("cell")
        return cls(to_matrix(table["anchor"]), to_matrix(table["centroid"]))

    def _with_place(self, df: DataFrame, assignment: Column) -> DataFrame:
        assigned_df = self._usable(df).withColumn("_place", assignment)
        return assigned_df.select(
            *df.columns, "_place.cell", rounded("_place.distance").alias("distance")
        )

    def _usable(self, df: DataFrame) -> DataFrame:
        return df.where(is_valid_vector("embedding", self.dimension))


def fit_ivf_cells(
    df: DataFrame,
    n_cells: int = 64,
    dimension: int = DEFAULT_DIMENSION,
    settled_share: float = 0.975,
    max_passes: int = 100,
) -> IvfCells:
    """Fit spherical k-means on all valid vectors, with bitwise reproducible results.

    The fit converges when at least ``settled_share`` of the vectors are already assigned to their nearest centroid.
    Raises :class:`FitError` if it does not converge within ``max_passes``. Each pass shuffles one small array per task.
    """
    with cached(
        df.where(is_valid_vector("embedding", dimension)).select("embedding")
    ) as vectors_df:
        seeds = sample_seed_vectors(
            vectors_df, min(_SEEDS_PER_CELL * n_cells, _MAX_SEEDS)
        )
        if seeds is None:
            return IvfCells(np.zeros((1, dimension)), np.zeros((1, dimension)))
        anchors = fit_local_kmeans(seeds, n_cells, spherical=True)
        sums, _ = _reassign(vectors_df, anchors, anchors)
        for _ in range(max_passes):
            new_anchors = normalize_rows(cluster_means(sums, anchors))
            new_sums, n_unchanged = _reassign(vectors_df, anchors, new_anchors)
            if n_unchanged >= settled_share * sums[:, -1].sum():
                break
            anchors, sums = new_anchors, new_sums
        else:
            raise FitError(
                f"Fewer than {settled_share:.1%} of the vectors were settled after {max_passes} passes"
            )
    is_non_empty = sums[:, -1] > 0
    return IvfCells(anchors[is_non_empty], cluster_means(sums, anchors)[is_non_empty])


def _reassign(
    vectors_df: DataFrame, old_anchors: np.ndarray, new_anchors: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the cluster sums under ``new_anchors`` and the number of vectors whose assignment is unchanged."""
    k, dimension = new_anchors.shape

    def compute_batch_stats(points: np.ndarray) -> np.ndarray:
        cells = nearest_centroids(points, new_anchors)
        unchanged_counts = np.bincount(
            cells[cells == nearest_centroids(points, old_anchors)], minlength=k
        )
        return np.column_stack([cluster_sums(points, cells, k), unchanged_counts])

    totals = sum_statistic(vectors_df, compute_batch_stats, (k, dimension + 2))
    return totals[:, :-1], totals[:, -1].sum()
