"""Product quantisation (PQ): compress a vector to one byte per segment."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.functions.matrices import to_matrix, to_vectors, normalize_rows
from passagelab.functions.vectors import DEFAULT_DIMENSION, is_valid_vector
from passagelab.learning.kmeans import (
    FIXED_POINT_SCALE,
    FitError,
    cluster_means,
    fit_local_kmeans,
    cluster_sums,
    nearest_centroids,
    sample_seed_vectors,
)
from passagelab.learning.sums import sum_statistic, iter_normalized_slices
from passagelab.sources.scratch import cached

CODEWORDS_PER_SEGMENT = 256
_SEED_SAMPLE_SIZE = 8 * CODEWORDS_PER_SEGMENT
# Training has plateaued when a pass reduces the distortion by less than this fraction.
_MIN_IMPROVEMENT = 0.001


@dataclass(frozen=True)
class Codebook:
    """A PQ codebook for unit vectors. ``words[segment, byte]`` is the codeword that the byte decodes to."""

    words: np.ndarray

    @property
    def dimension(self) -> int:
        """The dimension of the uncompressed vectors."""
        return len(self.words) * self.words.shape[2]

    def encode(self, df: DataFrame) -> DataFrame:
        """Keep rows with a valid ``embedding`` and add its PQ ``code``."""

        @F.arrow_udf("binary")
        def to_code(vectors: pa.Array) -> pa.Array:
            codes = np.vstack(
                [
                    self.nearest_words(points)
                    for points in iter_normalized_slices(vectors)
                ]
            ).astype(np.uint8)
            return pa.array([code.tobytes() for code in codes], pa.binary())

        return df.where(is_valid_vector("embedding", self.dimension)).withColumn(
            "code", to_code("embedding")
        )

    def decode(self, df: DataFrame, output_col: str = "decoded") -> DataFrame:
        """Add the vector reconstructed from each ``code`` as ``output_col``."""
        codewords = self.words.astype(np.float32)

        @F.arrow_udf("array<float>")
        def from_code(codes: pa.Array) -> pa.Array:
            indices = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(
                len(codes), len(codewords)
            )
            return to_vectors(
                codewords[np.arange(len(codewords)), indices].reshape(len(codes), -1)
            )

        return df.withColumn(output_col, from_code("code"))

    def nearest_words(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the nearest codeword for each segment of each unit vector."""
        segments = np.hsplit(points, len(self.words))
        return np.column_stack(
            [
                nearest_centroids(seg, codewords)
                for seg, codewords in zip(segments, self.words)
            ]
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialise to a DataFrame with one codeword (``word``) per ``segment`` and ``byte``."""
        segment, byte = np.divmod(
            np.arange(len(self.words) * CODEWORDS_PER_SEGMENT), CODEWORDS_PER_SEGMENT
        )
        codewords = to_vectors(self.words.reshape(len(segment), -1))
        return spark.createDataFrame(
            pa.table({"segment": segment, "byte": byte, "word": codewords})
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Codebook:
        """Load the codebook from a DataFrame produced by :meth:`to_frame`."""
        codewords = to_matrix(
            df.toArrow().sort_by([("segment", "ascending"), ("byte", "ascending")])[
                "word"
            ]
        )
        return cls(codewords.reshape(-1, CODEWORDS_PER_SEGMENT, codewords.shape[1]))


def fit_codebook(
    df: DataFrame,
    code_bytes: int = 16,
    dimension: int = DEFAULT_DIMENSION,
    min_passes: int = 3,
    max_distortion: float = 0.08,
) -> Codebook:
    """Initialise codewords from a bounded sample, then refine all segments together on every valid vector.

    Iterates until the mean cosine distance between the vectors and their reconstructions is at most
    ``max_distortion``. Raises :class:`FitError` if it plateaus above that, which means the codes are too short.
    """
    if dimension % code_bytes:
        raise ValueError(
            f"{dimension} dimensions cannot be cut into {code_bytes} equal segments"
        )
    segment_shape = (CODEWORDS_PER_SEGMENT, dimension // code_bytes)
    with cached(
        df.where(is_valid_vector("embedding", dimension)).select("embedding")
    ) as vectors_df:
        seeds = sample_seed_vectors(vectors_df, _SEED_SAMPLE_SIZE)
        if seeds is None:
            return Codebook(np.zeros((code_bytes, *segment_shape)))
        initial_codewords = [
            np.resize(
                fit_local_kmeans(
                    segment, CODEWORDS_PER_SEGMENT, spherical=False, iterations=2
                ),
                segment_shape,
            )
            for segment in np.hsplit(seeds, code_bytes)
        ]
        codebook, prev_distortion = Codebook(np.stack(initial_codewords)), np.inf
        for n_passes in count(1):
            refined, distortion = _refine_codebook(vectors_df, codebook)
            if n_passes >= min_passes and distortion <= max_distortion:
                return codebook
            if distortion > max(
                max_distortion, (1 - _MIN_IMPROVEMENT) * prev_distortion
            ):
                raise FitError(
                    f"Codes of {code_bytes} bytes distort by {distortion:.3f}, more than {max_distortion}"
                )
            codebook, prev_distortion = refined, distortion


def _refine_codebook(
    vectors_df: DataFrame, codebook: Codebook
) -> tuple[Codebook, float]:
    """Run one k-means iteration and return the updated codebook and the mean distortion of the input codebook."""
    n_segments, _, segment_dim = codebook.words.shape

    def compute_batch_stats(points: np.ndarray) -> np.ndarray:
        codes = codebook.nearest_words(points)
        segments = zip(np.hsplit(points, n_segments), codes.T)
        sums = [
            cluster_sums(segment, labels, CODEWORDS_PER_SEGMENT)
            for segment, labels in segments
        ]
        decoded = normalize_rows(
            codebook.words[np.arange(n_segments), codes].reshape(points.shape)
        )
        similarities = np.rint(
            np.einsum("ij,ij->i", points, decoded) * FIXED_POINT_SCALE
        ).astype(np.int64)
        return np.append(sums, similarities.sum())

    totals = sum_statistic(
        vectors_df,
        compute_batch_stats,
        (n_segments * CODEWORDS_PER_SEGMENT * (segment_dim + 1) + 1,),
    )
    sums = totals[:-1].reshape(n_segments, CODEWORDS_PER_SEGMENT, segment_dim + 1)
    return (
        Codebook(cluster_means(sums, codebook.words)),
        1 - totals[-1] / FIXED_POINT_SCALE / sums[0, :, -1].sum(),
    )
