"""Define and rank parameter sets ("configs"), which hold the four hyperparameters of a retrieval setup."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagelab.functions.scalars import rounded
from passagelab.operators.chunking import Chunking, is_valid_chunking
from passagelab.operators.dictionaries import CentroidEmbedder
from passagelab.operators.embedding import Embedder, HashedEmbedder
from passagelab.operators.ordering import with_global_row_number
from passagelab.operators.search import EVALUATION_TOP_K

OFFLINE_MODELS = (HashedEmbedder.name, CentroidEmbedder.kind)


class Parameters(NamedTuple):
    """The parameter values of one config. The defaults are the baseline for comparing other configs."""

    chunk_size: int = Chunking.chunk_size
    chunk_overlap: int = Chunking.chunk_overlap
    embed_model: str = HashedEmbedder.name
    top_k: int = EVALUATION_TOP_K

    @property
    def chunking(self) -> Chunking:
        """The chunk size and overlap settings."""
        return Chunking(self.chunk_size, self.chunk_overlap)

    def n_differences(self) -> Column:
        """Count the parameters in which a row differs from this config; null if any of them is null."""
        return sum(
            (F.col(name) != value).cast("int") for name, value in self._asdict().items()
        )


PARAMETERS = list(Parameters._fields)


def offline_embedders(word_vectors: DataFrame) -> dict[str, Embedder]:
    """Return the embedders that need no external model, keyed by their names in a parameter grid."""
    return dict(zip(OFFLINE_MODELS, (HashedEmbedder(), CentroidEmbedder(word_vectors))))


def is_valid_config(models: Iterable[str] = OFFLINE_MODELS) -> Column:
    """Check that a row's parameters are valid and use one of ``models``; false if any is null."""
    return (
        is_valid_chunking() & (F.col("top_k") >= 1) & F.col("embed_model").isin(*models)
    ).eqNullSafe(True)


def baseline_id(grid: DataFrame, baseline: Parameters = Parameters()) -> Column:
    """Return the lowest ``config_id`` matching the baseline as a scalar subquery; null if none matches."""
    return grid.where(baseline.n_differences() == 0).agg(F.min("config_id")).scalar()


def best_first(score_col: str = "context_relevancy") -> list[Column]:
    """Return the config sort order: score descending with nulls last, then id ascending."""
    return [rounded(score_col).desc_nulls_last(), F.col("config_id").asc()]


def best_config_by(score_col: str) -> Column:
    """Aggregate to the ``config_id`` and score of the top row in :func:`best_first` order; null if none is scored."""
    return F.min_by(
        F.struct("config_id", score_col),
        F.when(F.isnotnull(score_col), F.struct(-rounded(score_col), "config_id")),
    )


def with_config_ranks(configs: DataFrame) -> DataFrame:
    """Rank the configs of a grid from 1 in :func:`best_first` order.

    Each config needs a full index build, so there are few at any data size and a single task can rank them.
    """
    return configs.withColumn(
        "place", F.row_number().over(Window.orderBy(*best_first()))
    )


def with_logged_config_ranks(configs: DataFrame) -> DataFrame:
    """Rank configs like :func:`with_config_ranks`, but for a log, which may contain arbitrarily many."""
    return with_global_row_number(configs, best_first(), "place").withColumn(
        "place", F.col("place").cast("int")
    )
