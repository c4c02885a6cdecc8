"""Train a chunk relevance model on human labels and use it for judging or reranking."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.functions.metrics import (
    average_precision,
    relevancy,
    shared_token_counts,
    useful_flags,
)
from passagelab.functions.scalars import coalesce_empty_array, coalesce_zero
from passagelab.functions.text import sentence_count, text_digest, tokens
from passagelab.functions.vectors import cosine_distance
from passagelab.operators.embedding import Embedder
from passagelab.operators.grouping import ordered_list
from passagelab.operators.judging import Judge
from passagelab.operators.search import STORE_TOP_K
from passagelab.sources.collections import EmbedderMismatchError
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.scratch import cached, materialize
from passagelab.sources.versioned import VersionedTable, keep

TEXT_FEATURES = (
    "sentence_overlap",
    "chunk_overlap",
    "chunk_length",
    "question_length",
    "similarity",
)
RANKING_FEATURES = (*TEXT_FEATURES, "log_rank")


def chunk_examples(
    contexts: DataFrame, embedder: Embedder, key_col: str = "context_id"
) -> DataFrame:
    """Return one row per retrieved chunk with ``key_col``, ``hit_rank``, ``label``, ``is_missing`` and the features."""
    has_labels = "human_labels" in contexts.columns
    label = (
        F.get("human_labels", F.col("position"))
        if has_labels
        else F.lit(None).cast("boolean")
    )
    chunks = embedder.embed(contexts, "question", "question_vector").select(
        "*", F.posexplode("retrieved_chunks").alias("position", "chunk")
    )
    pairs = chunks.select(
        key_col,
        (F.col("position") + 1).alias("hit_rank"),
        label.alias("label"),
        "question",
        "question_vector",
        "chunk",
    )
    question_tokens = coalesce_empty_array(tokens("question"))
    chunk_tokens = coalesce_empty_array(tokens("chunk"))
    return embedder.embed(pairs, "chunk", "chunk_vector").select(
        key_col,
        "hit_rank",
        "label",
        F.isnull("chunk").alias("is_missing"),
        F.log1p(
            coalesce_zero(F.array_max(shared_token_counts("question", "chunk")))
        ).alias("sentence_overlap"),
        F.log1p(F.size(F.array_intersect(chunk_tokens, question_tokens))).alias(
            "chunk_overlap"
        ),
        F.log1p(F.size(chunk_tokens)).alias("chunk_length"),
        F.log1p(F.size(question_tokens)).alias("question_length"),
        coalesce_zero(1 - cosine_distance("question_vector", "chunk_vector")).alias(
            "similarity"
        ),
        F.log("hit_rank").alias("log_rank"),
    )


@dataclass(frozen=True)
class RelevanceModel:
    """A logistic regression model over the features from :func:`chunk_examples`."""

    intercept: float
    weights: Mapping[str, float]

    def probability(self) -> Column:
        """Return the predicted probability that the row's chunk is useful."""
        log_odds = sum(
            (F.col(name) * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-log_odds))

    def save(self, spark: SparkSession, path: str, embedder: Embedder) -> None:
        """Save the coefficients and the name of the embedder used to compute the features."""
        coefficients = [("intercept", self.intercept), *self.weights.items()]
        keep(
            create_local_dataframe(spark, coefficients, "term string, weight double"),
            path,
            {"embedder": embedder.name},
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str, embedder: Embedder) -> RelevanceModel:
        """Load a saved model and check that it was trained with ``embedder``."""
        table = VersionedTable(spark, path)
        coefficients = dict(sorted(table.read().collect()))
        if table.properties["embedder"] != embedder.name:
            raise EmbedderMismatchError(
                f"The model was trained with {table.properties['embedder']}"
            )
        return cls(coefficients.pop("intercept"), coefficients)


def fit_relevance_model(examples: DataFrame, features: Sequence[str]) -> RelevanceModel:
    """Fit a model on all labelled examples."""
    with cached(_training_rows(examples, features)) as train_df:
        return _fit(train_df, features)


def cross_fit(
    examples: DataFrame, features: Sequence[str], n_folds: int = 3
) -> tuple[RelevanceModel, DataFrame]:
    """Return a model fitted on all labels, and the examples with an out-of-fold ``probability``.

    Contexts are hashed into folds, and each fold is scored by a model trained on the other folds.
    """
    fold = F.pmod(F.xxhash64("context_id"), F.lit(n_folds))
    with cached(_training_rows(examples, features)) as train_df, ThreadPoolExecutor(
        n_folds + 1
    ) as pool:
        training_sets = [
            train_df,
            *(train_df.where(fold != held_out) for held_out in range(n_folds)),
        ]
        full_model, *fold_models = pool.map(
            lambda df: _fit(df, features), training_sets
        )
    probabilities = F.array(*(model.probability() for model in fold_models))
    return full_model, examples.withColumn(
        "probability", F.get(probabilities, fold.cast("int"))
    )


def _training_rows(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_vector = array_to_vector(F.array(*features)).alias("features")
    return examples.where(F.isnotnull("label")).select(
        "context_id", F.col("label").cast("double"), feature_vector
    )


def _fit(train_df: DataFrame, features: Sequence[str]) -> RelevanceModel:
    n_positive, n_negative = train_df.agg(
        F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)
    ).first()
    if not (n_positive and n_negative):
        return RelevanceModel(math.log((n_positive + 1) / (n_negative + 1)), {})
    model = LogisticRegression(regParam=1e-3, tol=1e-4).fit(
        train_df.select("label", "features")
    )
    return RelevanceModel(
        model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
    )


def with_chunk_probabilities(
    contexts: DataFrame, model: RelevanceModel, embedder: Embedder
) -> DataFrame:
    """Add ``probabilities``, one per element of ``retrieved_chunks``. Duplicate contexts are scored only once."""
    keyed = contexts.withColumn(
        "_context", text_digest(F.to_json(F.struct("question", "retrieved_chunks")))
    )
    deduplicated = keyed.select(
        "_context", "question", "retrieved_chunks"
    ).dropDuplicates(["_context"])
    scored = chunk_examples(deduplicated, embedder, "_context").withColumn(
        "probability", model.probability()
    )
    context_scores = scored.groupBy("_context").agg(
        ordered_list(["hit_rank"], "probability")["probability"].alias("_list")
    )
    joined = keyed.join(
        materialize(context_scores, "probabilities"), "_context", "left"
    )
    return joined.select(
        *contexts.columns, coalesce_empty_array("_list").alias("probabilities")
    )


@dataclass(frozen=True)
class LearnedJudge(Judge):
    """Counts all sentences of a chunk as relevant if its predicted probability is at least ``threshold``."""

    model: RelevanceModel
    embedder: Embedder
    threshold: float = 0.5

    def score(self, contexts: DataFrame) -> DataFrame:
        def build_verdict(chunk: Column, probability: Column) -> Column:
            n_relevant = F.when(
                probability >= self.threshold, sentence_count(chunk)
            ).otherwise(0)
            return F.struct(
                sentence_count(chunk).alias("n_sentences"),
                n_relevant.alias("n_relevant"),
            )

        verdicts = F.col("_verdicts")
        return (
            with_chunk_probabilities(contexts, self.model, self.embedder)
            .withColumn(
                "_verdicts",
                F.zip_with(
                    coalesce_empty_array("retrieved_chunks"),
                    "probabilities",
                    build_verdict,
                ),
            )
            .withColumn("context_relevancy", relevancy(verdicts))
            .withColumn("context_precision", average_precision(useful_flags(verdicts)))
            .drop("_verdicts")
        )


@dataclass(frozen=True)
class Reranker:
    """Reranks retrieved chunks by model score. The retriever should supply ``n_candidates`` chunks per context."""

    model: RelevanceModel
    embedder: Embedder
    n_candidates: int = STORE_TOP_K

    def rerank(
        self,
        contexts: DataFrame,
        top_k: int,
        array_cols: Sequence[str] = ("retrieved_chunks",),
    ) -> DataFrame:
        """Sort the parallel ``array_cols`` by descending probability, null chunks last, and truncate to ``top_k``."""

        def sort_key(chunk: Column, index: Column) -> Column:
            return F.struct(
                chunk.isNull(), -F.get("probabilities", index), index.alias("index")
            )

        def reorder(name: str) -> Column:
            return F.transform("_order", lambda index: F.get(name, index))

        top_indices = F.slice(
            F.sort_array(F.transform("retrieved_chunks", sort_key))["index"], 1, top_k
        )
        ranked = with_chunk_probabilities(
            contexts, self.model, self.embedder
        ).withColumn("_order", top_indices)
        return ranked.withColumns({name: reorder(name) for name in array_cols}).drop(
            "probabilities", "_order"
        )
