"""K-means helpers shared by IVF indexes, product quantisation and approximate search."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.functions.matrices import run_starts, to_matrix, normalize_rows

# Coordinates of unit vectors are summed as multiples of 1 / FIXED_POINT_SCALE.
FIXED_POINT_SCALE = 1 << 46

# Dot products of unit vectors quantised at this scale are exact in double precision.
_QUANTIZATION_SCALE = 1 << 24
_MAX_DISTANCES_PER_BATCH = 1 << 22


class FitError(RuntimeError):
    """Raised when a fit does not reach the requested quality threshold."""


def sample_seed_vectors(vectors_df: DataFrame, size: int) -> np.ndarray | None:
    """Return up to ``size`` distinct vectors with the lowest hashes as normalised seeds, or None for empty input."""
    hashed_df = vectors_df.select(F.xxhash64("embedding").alias("hash"), "embedding")
    hash_threshold = (
        hashed_df.select("hash")
        .distinct()
        .orderBy("hash")
        .limit(size)
        .agg(F.max("hash"))
        .scalar()
    )
    sample = (
        hashed_df.where(F.col("hash") <= hash_threshold)
        .dropDuplicates(["hash"])
        .toArrow()
        .sort_by("hash")
    )
    return normalize_rows(to_matrix(sample["embedding"])) if sample.num_rows else None


def quantize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Quantise vectors of norm at most 1 to integer values, making dot products independent of summation order."""
    return np.rint(vectors * _QUANTIZATION_SCALE)


def nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid. Exact arithmetic gives identical points the same result."""
    centroids = quantize_vectors(centroids)
    half_sq_norms = (centroids**2).sum(axis=1) / 2
    batches = np.array_split(
        quantize_vectors(points),
        1 + len(points) * len(centroids) // _MAX_DISTANCES_PER_BATCH,
    )
    return np.concatenate(
        [(batch @ centroids.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )


def cluster_sums(points: np.ndarray, labels: np.ndarray, k: int) -> np.ndarray:
    """Return the fixed-point sum of each cluster's points, with the point count in the last column."""
    order = np.argsort(labels)
    starts = run_starts(labels[order])
    augmented = np.column_stack(
        [np.rint(points[order] * FIXED_POINT_SCALE), np.ones(len(points))]
    ).astype(np.int64)
    sums = np.zeros((k, augmented.shape[1]), np.int64)
    sums[labels[order][starts]] = np.add.reduceat(augmented, starts)
    return sums


def cluster_means(sums: np.ndarray, prev_centroids: np.ndarray) -> np.ndarray:
    """Compute means from the output of :func:`cluster_sums`. Empty clusters keep their previous centroid."""
    counts = sums[..., -1:]
    return np.where(
        counts > 0,
        sums[..., :-1] / FIXED_POINT_SCALE / np.maximum(counts, 1),
        prev_centroids,
    )


def fit_local_kmeans(
    points: np.ndarray, k: int, spherical: bool, iterations: int = 10
) -> np.ndarray:
    """Fit up to ``k`` centroids on a bounded sample, using k-means++ initialisation and Lloyd's algorithm.

    With ``spherical``, the centroids are kept at unit length, which clusters by cosine distance.
    """
    rng = np.random.default_rng(0)
    sq_norms = np.einsum("ij,ij->i", points, points)
    seeds, sq_dists = [0], np.inf
    while len(seeds) < k:
        sq_dists = np.minimum(
            sq_dists,
            np.maximum(
                sq_norms
                + sq_norms[seeds[-1]]
                - 2 * (points @ points[seeds[-1]])
                - 1e-12,
                0,
            ),
        )
        if not sq_dists.any():
            break
        seeds.append(
            int(np.searchsorted(np.cumsum(sq_dists), rng.random() * sq_dists.sum()))
        )
    return refine_centroids(points, points[seeds], spherical, iterations)


def refine_centroids(
    points: np.ndarray, centroids: np.ndarray, spherical: bool, iterations: int
) -> np.ndarray:
    """Run ``iterations`` steps of Lloyd's algorithm, moving each centroid to the mean of its assigned points."""
    for _ in range(iterations):
        means = cluster_means(
            cluster_sums(points, nearest_centroids(points, centroids), len(centroids)),
            centroids,
        )
        centroids = normalize_rows(means) if spherical else means
    return centroids
