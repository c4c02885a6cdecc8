"""Evaluate contexts with a chat model as the judge, and score previously logged judge replies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from passagelab.clients.chat import HTTP_OK, ChatClient, ChatRequest
from passagelab.functions.metrics import (
    REFUSAL,
    average_precision,
    context_sentence_count,
    extracted_sentence_count,
    extraction_relevancy,
)
from passagelab.functions.scalars import let, coalesce_empty_array
from passagelab.functions.text import sentence_tokens
from passagelab.operators.calls import RetryPolicy, call_per_row
from passagelab.operators.judging import Judge
from passagelab.operators.pacing import CallBudget, call_with_rate_limit

DEFAULT_PROMPT = (
    "Below are a question and some passages. Copy out, unchanged and one per line, only those sentences of "
    f'the passages that are needed to answer the question. If there are none, reply "{REFUSAL}".\n\n'
    "Question: {question}\n\nPassages:\n{context}\n\nNeeded sentences:"
)


@dataclass(frozen=True)
class ChatJudge(Judge):
    """Uses a chat model to extract the sentences needed to answer each question.

    Relevancy is the fraction of sentences that the model extracted. For precision, a chunk is relevant if the
    reply quotes one of its sentences.

    Attributes:
        open_client: a client factory, called once per task on the executor.
        prompt: a template with the fields ``{question}`` and ``{context}``.
        retries: the retry policy for failed requests.
        concurrency: the number of concurrent requests per task.
        pass_along: additional columns passed to the client as request metadata.
        budget: an optional rate limit across all tasks. Replaces ``concurrency`` and adds ``n_throttled``
            and ``call_times``.
    """

    open_client: Callable[[], ChatClient]
    prompt: str = DEFAULT_PROMPT
    retries: RetryPolicy = RetryPolicy()
    concurrency: int = 1
    pass_along: Sequence[str] = ()
    budget: CallBudget | None = None

    def __post_init__(self) -> None:
        try:
            self.prompt.format(question="", context="")
        except (KeyError, IndexError) as error:
            raise ValueError(
                f"A prompt can only use the fields question and context, not {error}"
            ) from None

    def score(self, contexts: DataFrame) -> DataFrame:
        """Add the metric columns (null on failure), ``n_calls``, ``reply`` and ``error_text``."""
        input_cols = ["question", "retrieved_chunks", *self.pass_along]
        request_fn = partial(_request_judgement, self.prompt)
        reply_field = StructField("reply", StringType())
        is_quoted = let(
            sentence_tokens("reply"),
            lambda extracted: F.transform(
                coalesce_empty_array("retrieved_chunks"),
                lambda chunk: F.arrays_overlap(sentence_tokens(chunk), extracted),
            ),
        )
        if self.budget:
            replies = call_with_rate_limit(
                contexts,
                self.open_client,
                request_fn,
                input_cols,
                reply_field,
                self.retries,
                self.budget,
            )
        else:
            replies = call_per_row(
                contexts,
                self.open_client,
                request_fn,
                input_cols,
                reply_field,
                self.retries,
                self.concurrency,
            )
        return (
            replies.withColumn(
                "n_sentences", context_sentence_count("retrieved_chunks")
            )
            .withColumn("n_extracted", extracted_sentence_count("reply"))
            .withColumn(
                "context_relevancy", extraction_relevancy("n_extracted", "n_sentences")
            )
            .withColumn(
                "context_precision",
                F.when(F.isnotnull("reply"), average_precision(is_quoted)),
            )
        )


def _request_judgement(prompt: str, client: ChatClient, row: dict[str, Any]) -> str:
    context = "\n".join(chunk for chunk in row["retrieved_chunks"] or () if chunk)
    fields = {"question": row["question"] or "", "context": context}
    reply = client.complete(ChatRequest(prompt.format(**fields), {**row, **fields}))
    if reply is None:
        raise ValueError("the model sent no reply")
    return reply


def is_successful_call() -> Column:
    """Return whether a logged call has an OK ``http_status`` and a non-null ``reply``."""
    return F.col("http_status").eqNullSafe(HTTP_OK) & F.isnotnull("reply")


def score_logged_replies(contexts: DataFrame, replies: DataFrame) -> DataFrame:
    """Score each context in ``contexts`` using the latest successful reply of each ``judge`` called for it.

    Scores are null if a judge has no successful reply. Additional columns of ``contexts`` are preserved.
    """
    replies_with_counts = replies.withColumn(
        "n_extracted", extracted_sentence_count("reply")
    )
    sort_key = F.when(
        is_successful_call(), F.struct("replied_at", "reply_id", "n_extracted")
    )
    latest = replies_with_counts.groupBy("context_id", "judge").agg(
        F.max(sort_key).alias("latest")
    )
    return (
        latest.select("context_id", "judge", "latest.reply_id", "latest.n_extracted")
        .join(
            contexts.withColumn(
                "n_sentences", context_sentence_count("retrieved_chunks")
            ),
            "context_id",
        )
        .withColumn(
            "context_relevancy", extraction_relevancy("n_extracted", "n_sentences")
        )
    )
