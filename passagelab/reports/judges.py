"""Reports on judge cost and reliability."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagelab.clients.endpoint import HTTP_TOO_MANY_REQUESTS
from passagelab.functions.metrics import (
    average_precision,
    reciprocal_rank,
    shared_token_counts,
)
from passagelab.functions.scalars import coalesce_zero, ratio_or_zero, utc_day
from passagelab.operators.chat_judging import is_successful_call, score_logged_replies
from passagelab.operators.grouping import aggregate_to_rows, first_n_per_key, salt
from passagelab.operators.judging import Judge, LexicalJudge, metric_means
from passagelab.sources.scratch import materialize


def compute_judge_agreement(
    contexts: DataFrame, replies: DataFrame, judge: Judge = LexicalJudge()
) -> DataFrame:
    """Measure agreement between the offline judge and each chat model on the contexts both scored."""
    model_score = F.col("context_relevancy")
    lexical_score = F.col("lexical")
    offline_scores = judge.score(contexts).select(
        "context_id", "retrieved_chunks", model_score.alias("lexical")
    )
    both_vary = (F.min(model_score) < F.max(model_score)) & (
        F.min(lexical_score) < F.max(lexical_score)
    )
    correlation = F.try_divide(
        F.covar_pop(model_score, lexical_score),
        F.stddev_pop(model_score) * F.stddev_pop(lexical_score),
    )
    return (
        score_logged_replies(offline_scores, replies)
        .where(F.isnotnull("reply_id"))
        .groupBy("judge")
        .agg(
            F.count("*").alias("n_contexts"),
            F.avg(model_score).alias("model_mean"),
            F.avg(lexical_score).alias("lexical_mean"),
            F.avg(F.abs(model_score - lexical_score)).alias("mean_abs_gap"),
            F.count_if((model_score > 0) == (lexical_score > 0)).alias(
                "n_same_verdict"
            ),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )


def summarize_daily_usage(replies: DataFrame) -> DataFrame:
    """Summarize calls, failures and billed tokens per judge and UTC day, including tokens spent on rescoring."""
    calls = replies.select(
        "judge",
        "context_id",
        salt("reply_id").alias("salt"),
        F.struct("replied_at", "reply_id").alias("moment"),
        is_successful_call().alias("succeeded"),
        F.col("http_status").eqNullSafe(HTTP_TOO_MANY_REQUESTS).alias("throttled"),
        coalesce_zero("billed_tokens").alias("tokens"),
    )
    # Aggregate each context's first success and join it back on a salted key to avoid skew: a context with
    # many calls is never shuffled to a single task.
    salted_keys = ["judge", "context_id", "salt"]
    first_successes = (
        calls.groupBy(*salted_keys)
        .agg(F.min(F.when(F.col("succeeded"), F.col("moment"))).alias("first_success"))
        .withColumn(
            "first_success",
            F.min("first_success").over(Window.partitionBy("judge", "context_id")),
        )
    )
    return (
        calls.distinct()
        .join(first_successes, salted_keys)
        .groupBy("judge", utc_day("moment.replied_at").alias("reply_day"))
        .agg(
            F.count("*").alias("n_calls"),
            F.count_distinct("context_id").alias("n_contexts"),
            F.count_if(~F.col("succeeded")).alias("n_failed"),
            F.count_if("throttled").alias("n_throttled"),
            F.sum("tokens").alias("billed_tokens"),
            coalesce_zero(
                F.sum(F.when(F.col("moment") > F.col("first_success"), F.col("tokens")))
            ).alias("repeat_tokens"),
        )
    )


def compute_human_ranking_metrics(contexts: DataFrame) -> DataFrame:
    """Compute each config's hit rate, reciprocal rank and precision over its fully labelled contexts."""
    labels = F.col("human_labels")
    n_chunks = F.array_size("retrieved_chunks")
    return (
        contexts.where(
            F.isnotnull("config_id")
            & (n_chunks > 0)
            & (F.array_size(labels) == n_chunks)
        )
        .groupBy("config_id")
        .agg(
            F.count("*").alias("n_contexts"),
            F.avg((F.array_position(labels, True) > 0).cast("int")).alias("hit_rate"),
            F.avg(reciprocal_rank(labels)).alias("reciprocal_rank"),
            F.avg(average_precision(labels)).alias("context_precision"),
        )
    )


def calibrate_threshold(
    contexts: DataFrame, thresholds: Sequence[int] = range(1, 7)
) -> DataFrame:
    """Compute the lexical judge's confusion matrix against human labels for each ``min_shared`` threshold."""
    examples = (
        contexts.where(F.isnotnull("human_labels"))
        .select(
            "question",
            "human_labels",
            F.posexplode("retrieved_chunks").alias("position", "chunk"),
        )
        .withColumn("label", F.get("human_labels", F.col("position")))
        .where(F.isnotnull("label"))
    )
    max_shared_tokens = coalesce_zero(
        F.array_max(shared_token_counts("question", "chunk"))
    )
    histogram = examples.groupBy(
        "label", max_shared_tokens.alias("most_shared")
    ).count()

    def build_metrics(min_shared: int) -> list[Column]:
        def count_outcome(prediction: bool, label: bool) -> Column:
            matches_outcome = ((F.col("most_shared") >= min_shared) == prediction) & (
                F.col("label") == label
            )
            return coalesce_zero(F.sum(F.when(matches_outcome, F.col("count"))))

        tp = count_outcome(True, True)
        fp = count_outcome(True, False)
        fn = count_outcome(False, True)
        return [
            F.lit(min_shared).alias("min_shared"),
            tp.alias("true_positives"),
            fp.alias("false_positives"),
            fn.alias("false_negatives"),
            count_outcome(False, False).alias("true_negatives"),
            ratio_or_zero(2 * tp, 2 * tp + fp + fn).alias("f1"),
        ]

    per_threshold = aggregate_to_rows(histogram, map(build_metrics, thresholds))
    return per_threshold.withColumn(
        "is_best", F.row_number().over(Window.orderBy(F.desc("f1"), "min_shared")) == 1
    )


def estimate_from_sample(
    contexts: DataFrame, sample_size: int = 100, judge: Judge = LexicalJudge()
) -> DataFrame:
    """Estimate each config's relevancy by judging only a deterministic uniform sample of its contexts."""
    ids = contexts.where(F.isnotnull("config_id")).select("config_id", "context_id")
    sampled_ids = first_n_per_key(
        ids, ["config_id"], [F.xxhash64("context_id"), "context_id"], sample_size
    )
    sampled_contexts = contexts.join(
        materialize(sampled_ids.select("context_id"), "sample"), "context_id"
    )
    estimates = (
        judge.score(sampled_contexts)
        .groupBy("config_id")
        .agg(
            F.count("*").cast("int").alias("n_sampled"),
            F.sort_array(F.collect_list("context_id")).alias("sampled_ids"),
            *metric_means(["context_relevancy"]),
        )
    )
    return (
        ids.groupBy("config_id")
        .agg(F.count("*").alias("n_contexts"))
        .join(estimates, "config_id")
    )
