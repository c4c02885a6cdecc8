"""Dimensionality reduction by principal component analysis (PCA)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.functions.matrices import to_matrix, to_vectors, normalize_rows
from passagelab.functions.scalars import rounded
from passagelab.functions.vectors import DEFAULT_DIMENSION, is_valid_vector
from passagelab.learning.sums import sum_statistic

# Each coordinate is split into two fixed-point digits in this base, so their products sum exactly within a slice.
_BASE = 1 << 20


@dataclass(frozen=True)
class Projection:
    """A PCA model that L2-normalises a vector, subtracts ``mean`` and projects it onto the rows of ``directions``."""

    mean: np.ndarray
    directions: np.ndarray

    def project(self, df: DataFrame) -> DataFrame:
        """Keep rows with a valid ``embedding`` and add ``reduced`` and ``residual`` (squared reconstruction error)."""
        mean, components = self.mean, self.directions

        @F.arrow_udf("reduced array<double>, residual double")
        def project_vectors(vectors: pa.Array) -> pa.Array:
            centred = normalize_rows(to_matrix(vectors)) - mean
            reduced = np.einsum("ij,kj->ik", centred, components)
            residual = (centred**2).sum(axis=1) - (reduced**2).sum(axis=1)
            return pa.StructArray.from_arrays(
                [to_vectors(reduced), residual], ["reduced", "residual"]
            )

        valid_df = df.where(is_valid_vector("embedding", len(mean)))
        return valid_df.withColumn("_projected", project_vectors("embedding")).select(
            *df.columns,
            "_projected.reduced",
            rounded("_projected.residual").alias("residual"),
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise to a single-row DataFrame with ``mean`` and ``directions``."""
        return spark.createDataFrame(
            pa.table({"mean": [self.mean], "directions": [self.directions.tolist()]})
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Projection:
        """Load the projection from a DataFrame produced by :meth:`to_frame`."""
        row = df.first()
        return cls(np.array(row["mean"]), np.array(row["directions"]))


def fit_projection(
    df: DataFrame, n_components: int = 16, dimension: int = DEFAULT_DIMENSION
) -> Projection:
    """Compute the exact principal components of all valid vectors in a single pass."""
    if not 1 <= n_components <= dimension:
        raise ValueError(f"Cannot keep {n_components} of {dimension} dimensions")
    vectors_df = df.where(is_valid_vector("embedding", dimension))
    digit_moments = sum_statistic(
        vectors_df, _digit_moments, (2 * dimension + 1, 2 * dimension + 1)
    )
    digit_moments /= max(digit_moments[-1, -1], 1)
    digit_weights = np.hstack([np.eye(dimension) / _BASE, np.eye(dimension) / _BASE**2])
    mean = digit_weights @ digit_moments[:-1, -1]
    covariance = digit_weights @ digit_moments[:-1, :-1] @ digit_weights.T - np.outer(
        mean, mean
    )
    components = np.linalg.eigh(covariance)[1].T[::-1][:n_components]
    dominant_loadings = components[
        np.arange(n_components), np.abs(components).argmax(axis=1)
    ]
    return Projection(
        mean, np.ascontiguousarray(components * np.sign(dominant_loadings)[:, None])
    )


def _digit_moments(points: np.ndarray) -> np.ndarray:
    high_digits = np.rint(points * _BASE)
    digits = np.column_stack(
        [
            high_digits,
            np.rint((points * _BASE - high_digits) * _BASE),
            np.ones(len(points)),
        ]
    )
    return (digits.T @ digits).astype(np.int64)
