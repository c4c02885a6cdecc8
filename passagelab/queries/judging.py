"""Score retrieved contexts with the lexical judge, chat models, human labels and trained models."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.clients.chat import HostedChatClient, RecordedChatClient
from passagelab.clients.endpoint import HTTP_TOO_MANY_REQUESTS
from passagelab.clients.models import split_hosted_name
from passagelab.clients.recordings import REPLAY_RETRIES, with_recordings
from passagelab.functions.metrics import METRICS
from passagelab.operators.chat_judging import (
    DEFAULT_PROMPT,
    ChatJudge,
    score_logged_replies,
)
from passagelab.operators.dictionaries import CentroidEmbedder
from passagelab.operators.judging import LexicalJudge, summarize_scores
from passagelab.operators.pacing import CallBudget, SimulatedClock
from passagelab.plans.evaluation import judge_contexts
from passagelab.plans.training import train_judge, train_ranker
from passagelab.reports.judges import (
    compute_judge_agreement,
    calibrate_threshold,
    summarize_daily_usage,
    estimate_from_sample,
    compute_human_ranking_metrics,
)
from passagelab.session import get_required_setting
from passagelab.sources.scratch import resolve_output_folder
from passagelab.sources.tables import Tables

# Config key for the model used by judge_with_chat_model, in the format <model>@<chat-completions URL>.
CHAT_MODEL_SETTING = "spark.passagelab.chatModel"


def context_relevancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each context's sentences that the lexical judge finds relevant to the question."""
    scored = LexicalJudge().score(_read_contexts(spark, data_dir))
    return scored.select("context_id", "n_sentences", "n_relevant", "context_relevancy")


def context_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how highly each context's useful chunks are ranked, using the lexical judge."""
    scored = LexicalJudge().score(_read_contexts(spark, data_dir))
    return scored.select("context_id", "n_chunks", "n_useful", "context_precision")


def mean_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the overall mean relevancy and precision, and the number of contexts with no hits."""
    return summarize_scores(LexicalJudge().score(_read_contexts(spark, data_dir)))


def judge_with_chat_model(
    spark: SparkSession, data_dir: str, prompt: str = DEFAULT_PROMPT
) -> DataFrame:
    """Score each context by extracting its relevant sentences with a hosted chat model.

    Raises an error if no model is set in the session config.
    """
    url, model = split_hosted_name(get_required_setting(spark, CHAT_MODEL_SETTING))
    judge = ChatJudge(partial(HostedChatClient, url, model), prompt, concurrency=8)
    scored = judge.score(
        _read_contexts(spark, data_dir).select(
            "context_id", "question", "retrieved_chunks"
        )
    )
    return scored.withColumn("judge", F.lit(model)).select(
        "context_id",
        "judge",
        "n_calls",
        "reply",
        "n_extracted",
        "n_sentences",
        *METRICS,
        "error_text",
    )


def judge_with_retries(
    spark: SparkSession, data_dir: str, model: str = "arbiter_large"
) -> DataFrame:
    """Score each context by replaying the logged calls to ``model``, retrying on failure."""
    judge = ChatJudge(
        RecordedChatClient, retries=REPLAY_RETRIES, pass_along=["recorded"]
    )
    scored = judge.score(_read_contexts_with_replies(spark, data_dir, model))
    return scored.select("context_id", "n_calls", "context_relevancy", "error_text")


def judge_within_rate_limit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: str = "arbiter_large",
    calls_per_minute: int = 600,
) -> DataFrame:
    """Score each context under a shared rate limit, replaying the logged calls to ``model`` in simulated time."""
    rate_limit = CallBudget(
        calls_per_minute, patience_ms=None, open_clock=SimulatedClock
    )
    judge = ChatJudge(
        RecordedChatClient,
        retries=REPLAY_RETRIES,
        pass_along=["recorded"],
        budget=rate_limit,
    )
    contexts = _read_contexts_with_replies(
        spark, data_dir, model, F.col("http_status").eqNullSafe(HTTP_TOO_MANY_REQUESTS)
    )
    scored = judge_contexts(contexts, resolve_output_folder(spark, output_dir), judge)
    return scored.select(
        "context_id", "n_calls", "n_throttled", "context_relevancy", "call_times"
    )


def score_judge_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a relevancy score per context and chat model from the logged replies."""
    replies = Tables(spark, data_dir).read("judge_replies", spread=True)
    scored = score_logged_replies(_read_contexts(spark, data_dir), replies)
    return scored.select(
        "context_id",
        "judge",
        "reply_id",
        "n_extracted",
        "n_sentences",
        "context_relevancy",
    )


def judge_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between each chat model and the lexical judge, which has no API cost."""
    return compute_judge_agreement(
        _read_contexts(spark, data_dir),
        Tables(spark, data_dir).read("judge_replies", spread=True),
    )


def judge_usage_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, failures, billed tokens and tokens spent on redundant calls per chat model and day."""
    return summarize_daily_usage(Tables(spark, data_dir).read("judge_replies"))


def label_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking metrics for each config from human labels."""
    return compute_human_ranking_metrics(
        Tables(spark, data_dir).read("retrieved_contexts")
    )


def calibrate_lexical_judge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the word overlap threshold at which the lexical judge best matches human labels."""
    return calibrate_threshold(_read_contexts(spark, data_dir))


def sampled_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each config's relevancy from a random sample of 100 contexts to cap the cost of judging."""
    return estimate_from_sample(_read_contexts(spark, data_dir))


def train_relevance_judge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a lightweight judge on human labels and predict the probability that each retrieved chunk is useful."""
    embedder = CentroidEmbedder(Tables(spark, data_dir).read("word_vectors"))
    return train_judge(
        _read_contexts(spark, data_dir),
        embedder,
        resolve_output_folder(spark, output_dir),
    )


def train_reranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a reranker on human labels to rank useful chunks first, and return each retrieved chunk's new rank."""
    embedder = CentroidEmbedder(Tables(spark, data_dir).read("word_vectors"))
    return train_ranker(
        _read_contexts(spark, data_dir),
        embedder,
        resolve_output_folder(spark, output_dir),
    )


def _read_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read("retrieved_contexts", spread=True)


def _read_contexts_with_replies(
    spark: SparkSession,
    data_dir: str,
    model: str,
    is_retry_limit_exempt: Column | None = None,
) -> DataFrame:
    return with_recordings(
        _read_contexts(spark, data_dir).select(
            "context_id", "question", "retrieved_chunks"
        ),
        Tables(spark, data_dir)
        .read("judge_replies")
        .where(F.col("judge") == model)
        .drop("judge", "billed_tokens"),
        key="context_id",
        order=["replied_at", "reply_id"],
        max_calls=REPLAY_RETRIES.max_calls,
        is_free=is_retry_limit_exempt,
    )
