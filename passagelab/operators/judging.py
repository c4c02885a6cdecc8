"""Score retrieved contexts: rows with a ``question`` and its ``retrieved_chunks`` in rank order."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.functions.metrics import (
    METRICS,
    average_precision,
    lexical_verdicts,
    relevancy,
    useful_flags,
    useful_ranks,
)
from passagelab.functions.scalars import array_sum, finite, coalesce_zero


class Judge(ABC):
    """Evaluates the relevance of retrieved chunks to their question."""

    @abstractmethod
    def score(self, contexts: DataFrame) -> DataFrame:
        """Add ``context_relevancy`` and ``context_precision``, each from 0 to 1, or null if unknown."""


@dataclass(frozen=True)
class LexicalJudge(Judge):
    """An offline judge: a sentence is relevant if it shares ``min_shared`` distinct tokens with the question.

    It is free to run and deterministic, but its scores are not comparable with a chat model's.
    """

    min_shared: int = 2

    def verdicts(self, chunks: Column | str = "retrieved_chunks") -> Column:
        """Return ``n_sentences`` and ``n_relevant`` for each chunk, judged against the row's ``question``."""
        return lexical_verdicts("question", chunks, self.min_shared)

    def score(self, contexts: DataFrame) -> DataFrame:
        """Add both metrics and their underlying counts."""
        verdicts, scores = _lexical_columns(self)
        return (
            contexts.withColumn("_verdicts", verdicts)
            .withColumns(scores)
            .drop("_verdicts")
        )


@cache
def _lexical_columns(judge: LexicalJudge) -> tuple[Column, dict[str, Column]]:
    """Build the verdict and score expressions. Cached because searches call the judge many times."""
    verdicts = F.col("_verdicts")
    is_useful = useful_flags(verdicts)
    return judge.verdicts(), {
        "n_chunks": F.size(verdicts),
        "n_sentences": array_sum(verdicts["n_sentences"]),
        "n_relevant": array_sum(verdicts["n_relevant"]),
        "n_useful": F.size(useful_ranks(is_useful)),
        "context_relevancy": relevancy(verdicts),
        "context_precision": average_precision(is_useful),
    }


def metric_means(metrics: Sequence[str] = METRICS) -> list[Column]:
    """Return aggregate expressions for the unweighted mean of each metric's finite values."""
    return [F.avg(finite(metric)).alias(metric) for metric in metrics]


def count_without_chunks() -> Column:
    """Return an aggregate expression that counts contexts with a null or empty chunk array."""
    return F.count_if(coalesce_zero(F.array_size("retrieved_chunks")) == 0)


def summarize_scores(scored_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Compute the metric means, along with counts that expose empty retrievals and judge failures."""
    return scored_df.groupBy(*group_by).agg(
        F.count("*").alias("n_questions"),
        count_without_chunks().alias("n_without_hits"),
        F.count(finite("context_relevancy")).alias("n_scored"),
        *metric_means(),
    )
