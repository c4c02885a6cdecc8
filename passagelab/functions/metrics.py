"""Column expressions that compute retrieval metrics over one question's ranked results.

A *verdict* is a struct of ``n_sentences`` and ``n_relevant`` for one retrieved chunk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from passagelab.functions.scalars import (
    array_sum,
    as_column,
    let,
    coalesce_empty_array,
    ratio_or_zero,
)
from passagelab.functions.text import (
    matches_tokens,
    sentence_count,
    sentence_tokens,
    tokenize,
    tokens,
)

METRICS = ("context_relevancy", "context_precision")

# The reply a chat model is prompted to give when the context has no relevant sentence.
REFUSAL = "Insufficient Information"


def shared_token_counts(question: Column | str, chunk: Column | str) -> Column:
    """Count the distinct tokens that each sentence of the chunk shares with the question."""
    return let(
        coalesce_empty_array(tokens(question)),
        lambda question_tokens: _shared_counts(question_tokens, chunk),
    )


def lexical_verdicts(
    question: Column | str, chunks: Column | str, min_shared: int
) -> Column:
    """Return a verdict per chunk. A relevant sentence has at least ``min_shared`` distinct question tokens."""

    def build_verdict(counts: Column) -> Column:
        n_relevant = F.size(F.filter(counts, lambda count: count >= min_shared))
        return F.struct(
            F.size(counts).alias("n_sentences"), n_relevant.alias("n_relevant")
        )

    def count_shared_tokens(question_tokens: Column) -> Column:
        return F.transform(
            coalesce_empty_array(chunks),
            lambda chunk: _shared_counts(question_tokens, chunk),
        )

    return F.transform(
        let(coalesce_empty_array(tokens(question)), count_shared_tokens), build_verdict
    )


def _shared_counts(question_tokens: Column, chunk: Column | str) -> Column:
    return F.transform(
        sentence_tokens(chunk),
        lambda sentence: F.size(F.array_intersect(sentence, question_tokens)),
    )


def relevancy(verdicts: Column) -> Column:
    """Return the fraction of retrieved sentences that are relevant, or 0 if there are no sentences."""
    return ratio_or_zero(
        array_sum(verdicts["n_relevant"]), array_sum(verdicts["n_sentences"])
    )


def useful_flags(verdicts: Column) -> Column:
    """Return a flag per chunk indicating whether it contains a relevant sentence."""
    return F.transform(verdicts, lambda verdict: verdict["n_relevant"] > 0)


def useful_ranks(flags: Column) -> Column:
    """Return the 1-based ranks whose flag is true. Null flags are treated as false."""
    return F.array_compact(
        F.transform(flags, lambda flag, index: F.when(flag, index + 1))
    )


def average_precision(flags: Column) -> Column:
    """Return the mean precision@k over the relevant ranks, or 0 if no chunk is relevant."""
    precisions = F.transform(
        useful_ranks(flags), lambda rank, index: (index + 1) / rank
    )
    return let(
        precisions,
        lambda values: ratio_or_zero(
            F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x), F.size(values)
        ),
    )


def reciprocal_rank(flags: Column) -> Column:
    """Return the reciprocal rank of the first relevant chunk, or 0 if there is none."""
    return ratio_or_zero(F.lit(1), F.array_position(flags, True))


def context_sentence_count(chunks: Column | str) -> Column:
    """Count the sentences in an array of chunks, returning 0 for a null array."""
    return array_sum(F.transform(coalesce_empty_array(chunks), sentence_count))


def extracted_sentence_count(reply: Column | str) -> Column:
    """Count the sentences in a chat model's reply, returning 0 for ``REFUSAL`` and null for a null reply."""
    is_refusal = matches_tokens(reply, tokenize(REFUSAL))
    return F.when(is_refusal, 0).when(
        as_column(reply).isNotNull(), sentence_count(reply)
    )


def extraction_relevancy(
    n_extracted: Column | str, n_sentences: Column | str
) -> Column:
    """Return the ratio of extracted to available sentences, capped at 1, or null if the model did not reply."""
    ratio = F.least(ratio_or_zero(n_extracted, n_sentences), F.lit(1.0))
    return F.when(as_column(n_extracted).isNotNull(), ratio)
