"""Train word vectors from co-occurrence counts.

The counts are converted to positive pointwise mutual information (PPMI), and each word's row of that sparse matrix
is reduced by a random projection, which approximately preserves cosine similarity. Every step is an aggregation
or a join, so the vocabulary never has to fit on one machine.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.functions.scalars import let
from passagelab.functions.text import tokens
from passagelab.functions.vectors import DEFAULT_DIMENSION, dot, is_valid_vector
from passagelab.operators.blocks import SizeLimits
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize

# Context distribution smoothing keeps rare neighbours from dominating the PMI.
_NEIGHBOUR_SMOOTHING = 0.75
# Approximate size of a word's hash and probability in the hash table of a broadcast join.
_BROADCAST_BYTES_PER_WORD = 64


def fit_word_vectors(
    documents: DataFrame,
    dimension: int = DEFAULT_DIMENSION,
    window: int = 4,
    min_occurrences: int = 1,
    limits: SizeLimits = SizeLimits(),
) -> DataFrame:
    """Build a lookup table for the centroid embedder with ``word``, a unit ``vector`` and ``occurrences``.

    Two words co-occur if they are at most ``window`` tokens apart in a document's ``text``. Every word that appears
    at least ``min_occurrences`` times gets a row. Words with no positive PMI fall back to a pseudorandom vector.
    """
    word_counts = (
        documents.select(F.explode(tokens("text")).alias("word"))
        .groupBy("word")
        .count()
    )
    frequent_words = word_counts.where(
        F.col("count") >= min_occurrences
    ).withColumnRenamed("count", "occurrences")
    vocabulary = materialize(
        frequent_words.withColumn("code", F.xxhash64("word")), "vocabulary"
    )

    smoothed_count = F.pow("occurrences", _NEIGHBOUR_SMOOTHING)
    neighbour_probs = vocabulary.select(
        F.col("code").alias("neighbour"),
        (smoothed_count / vocabulary.agg(F.sum(smoothed_count)).scalar()).alias(
            "chance"
        ),
    )
    expected_count = 2 * window * F.col("occurrences") * F.col("chance")
    # Derive each neighbour's random projection signs from hashes of its code, one bit per dimension.
    signs = {
        f"signs_{block}": F.xxhash64("neighbour", F.lit(block))
        for block in range(math.ceil(dimension / 64))
    }
    projection_sql = ", ".join(
        f"sum(information * (2 * getbit(signs_{i // 64}, {i % 64}) - 1))"
        for i in range(dimension)
    )
    cooccurrences = _neighbour_counts(documents, window)
    if vocabulary.count() * _BROADCAST_BYTES_PER_WORD <= limits.broadcast_bytes:
        pairs = cooccurrences.join(F.broadcast(neighbour_probs), "neighbour")
    else:
        pairs = skew_join(
            cooccurrences,
            neighbour_probs,
            "neighbour",
            sizes=vocabulary.select("code", "occurrences"),
        )
    # Repartition to co-locate each word's pairs (at most one per neighbour) before aggregating. Otherwise partial
    # aggregation would shuffle a full vector of partial sums for nearly every pair with a rare word.
    projections = (
        pairs.repartition("code")
        .join(vocabulary, "code")
        .withColumns(
            {"information": F.log(F.col("together") / expected_count), **signs}
        )
        .where(F.col("information") > 0)
        .groupBy("code", "word")
        .agg(F.expr(f"array({projection_sql})").cast("array<float>").alias("total"))
        .drop("code")
    )
    fallback_sql = ", ".join(
        f"2 * getbit(xxhash64(code, {i // 64}), {i % 64}) - 1" for i in range(dimension)
    )
    raw_vector = F.when(is_valid_vector("total"), F.col("total")).otherwise(
        F.expr(f"array({fallback_sql})").cast("array<float>")
    )
    unit_vector = let(
        F.sqrt(dot("total", "total")),
        lambda norm: F.transform("total", lambda value: value / norm),
    )
    return (
        vocabulary.join(projections, "word", "left")
        .withColumn("total", raw_vector)
        .select("word", unit_vector.cast("array<float>").alias("vector"), "occurrences")
    )


def _neighbour_counts(documents: DataFrame, window: int) -> DataFrame:
    """Count co-occurrences (``together``) per ``code`` and ``neighbour``, generating ``window`` pairs per token."""
    hashed_tokens = documents.select(
        F.transform(tokens("text"), lambda word: F.xxhash64(word)).alias("codes")
    )
    shift_cols = [f"shift_{offset}" for offset in range(window + 1)]
    shifted = (
        F.slice("codes", offset + 1, F.array_size("codes")).alias(name)
        for offset, name in enumerate(shift_cols)
    )
    pair_counts = (
        hashed_tokens.select(F.inline(F.arrays_zip(*shifted)))
        .select(
            F.col(shift_cols[0]).alias("first"),
            F.explode(F.array(*shift_cols[1:])).alias("second"),
        )
        .where(F.isnotnull("second"))
        .groupBy(
            F.least("first", "second").alias("low"),
            F.greatest("first", "second").alias("high"),
        )
        .count()
    )
    low, high = F.col("low"), F.col("high")
    return pair_counts.withColumn(
        "code", F.explode(F.array_distinct(F.array(low, high)))
    ).select(
        "code",
        F.when(F.col("code") == low, high).otherwise(low).alias("neighbour"),
        (F.col("count") * F.when(low == high, 2).otherwise(1)).alias("together"),
    )
