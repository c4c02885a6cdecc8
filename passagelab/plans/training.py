"""Train a judge or reranker on human labels, save the model and report held-out metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagelab.functions.metrics import average_precision
from passagelab.learning.relevance import (
    RANKING_FEATURES,
    TEXT_FEATURES,
    chunk_examples,
    cross_fit,
)
from passagelab.operators.embedding import Embedder
from passagelab.operators.grouping import ordered_list
from passagelab.sources.results import write_results
from passagelab.sources.scratch import materialize

# Round probabilities to this many decimals when computing ROC AUC, to bound the size of the aggregated table.
_CURVE_DECIMALS = 4


def train_judge(contexts: DataFrame, embedder: Embedder, output_dir: str) -> DataFrame:
    """Train a judge, write ``model`` and ``quality``, and return each chunk with its held-out ``probability``."""
    model, predictions = cross_fit(
        materialize(chunk_examples(contexts, embedder), "examples"), TEXT_FEATURES
    )
    model.save(contexts.sparkSession, f"{output_dir}/model", embedder)
    write_results(classification_quality(predictions), f"{output_dir}/quality")
    return predictions.select("context_id", "hit_rank", "label", "probability")


def train_ranker(contexts: DataFrame, embedder: Embedder, output_dir: str) -> DataFrame:
    """Train a reranker, write ``model`` and ``quality``, and return each chunk with its held-out ``new_rank``."""
    model, predictions = cross_fit(
        materialize(chunk_examples(contexts, embedder), "examples"), RANKING_FEATURES
    )
    model.save(contexts.sparkSession, f"{output_dir}/model", embedder)
    rank_window = Window.partitionBy("context_id").orderBy(
        "is_missing", F.desc("probability"), "hit_rank"
    )
    reranked = predictions.withColumn("new_rank", F.row_number().over(rank_window))
    write_results(ranking_quality(reranked), f"{output_dir}/quality")
    return reranked.select("context_id", "hit_rank", "new_rank")


def classification_quality(predictions: DataFrame) -> DataFrame:
    """Return one row with calibration metrics and ROC AUC for ``probability`` against ``label``."""
    bins = (
        predictions.where(F.isnotnull("label"))
        .groupBy(F.round("probability", _CURVE_DECIMALS).alias("level"))
        .agg(
            F.count_if("label").alias("useful"),
            F.count_if(~F.col("label")).alias("other"),
        )
    )
    n_pos, n_neg = F.col("useful"), F.col("other")
    ranked = bins.withColumn(
        "beaten", F.sum(n_neg).over(Window.orderBy("level")) - n_neg / 2
    )
    n_labels = F.sum(n_pos + n_neg)
    return ranked.agg(
        n_labels.alias("n_labels"),
        (F.sum(n_pos) / n_labels).alias("useful_share"),
        (F.sum(F.col("level") * (n_pos + n_neg)) / n_labels).alias("mean_probability"),
        F.try_divide(
            F.sum(n_pos * F.col("beaten")), F.sum(n_pos).cast("double") * F.sum(n_neg)
        ).alias("roc_area"),
    )


def ranking_quality(reranked: DataFrame) -> DataFrame:
    """Return one row with mean average precision before and after reranking, over contexts with both label classes."""

    def average_precision_by(rank_column: str) -> Column:
        return average_precision(ordered_list([rank_column], "label")["label"])

    per_context = (
        reranked.where(F.isnotnull("label"))
        .groupBy("context_id")
        .agg(
            (F.bool_or("label") & ~F.bool_and("label")).alias("is_mixed"),
            average_precision_by("hit_rank").alias("before"),
            average_precision_by("new_rank").alias("after"),
        )
    )
    return per_context.where("is_mixed").agg(
        F.count("*").alias("n_contexts"),
        F.avg("before").alias("precision_before"),
        F.avg("after").alias("precision_after"),
    )
