"""Tests that fitting a dictionary and embedding with a large one shuffle little more than the texts and entries."""

import random

import pytest

from passagelab.learning.word_vectors import fit_word_vectors
from passagelab.operators.blocks import SizeLimits
from passagelab.operators.dictionaries import CentroidEmbedder
from passagelab.sources.literals import create_local_dataframe
from tests.support import (
    assert_same_rows,
    timestamp_at,
    rows_of,
    settings,
    get_shuffle_bytes_written,
    override_hot_key_threshold,
    table,
)

WORDS = [f"w{i}" for i in range(2000)]
# Simulate a large dataset, where shuffle partitions are too big to coalesce.
NO_COALESCE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def texts(spark):
    rng = random.Random(1)
    return create_local_dataframe(
        spark,
        [(n, " ".join(rng.choices(WORDS, k=20))) for n in range(1000)],
        "id int, text string",
    )


def test_dictionary_join_does_not_shuffle_a_vector_per_token(spark, texts):
    rng = random.Random(2)
    word_vectors = table(
        spark,
        "word_vectors",
        [(word, [rng.random() for _ in range(64)], 1) for word in WORDS],
    )
    bytes_before = get_shuffle_bytes_written(spark)
    with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
        joined_rows = rows_of(
            CentroidEmbedder(word_vectors, limits=SizeLimits(0)).embed(texts)
        )
    assert get_shuffle_bytes_written(spark) - bytes_before < 3 * len(WORDS) * 64 * 4
    assert joined_rows == rows_of(CentroidEmbedder(word_vectors).embed(texts))


def test_block_join_preserves_columns_duplicates_and_out_of_vocabulary_rows(spark):
    word_vectors = table(
        spark, "word_vectors", [("a", [1.0, 0.0], 1), ("b", [0.0, 1.0], 9)]
    )
    rows = [
        (n, text, timestamp_at(n), [text, None])
        for n, text in enumerate([None, "", "unknown", "a b A", "b"])
    ] * 2
    df = create_local_dataframe(
        spark, rows, "id int, text string, seen_at timestamp, others array<string>"
    )
    joined_df = CentroidEmbedder(
        word_vectors, 2, SizeLimits(0, block_bytes=1)
    ).embed_with_counts(df)
    assert rows_of(joined_df) == rows_of(
        CentroidEmbedder(word_vectors, 2).embed_with_counts(df)
    )


def test_fit_does_not_shuffle_a_vector_per_word_per_task(spark, texts):
    def measure_shuffle_bytes(dimension):
        bytes_before = get_shuffle_bytes_written(spark)
        with settings(spark, NO_COALESCE_OR_BROADCAST_CONF):
            fit_word_vectors(texts, dimension).collect()
        return get_shuffle_bytes_written(spark) - bytes_before

    assert (
        measure_shuffle_bytes(64) - measure_shuffle_bytes(1) < 2 * len(WORDS) * 64 * 4
    )


def test_fit_with_vocabulary_join_matches_broadcast(spark, texts):
    with override_hot_key_threshold(spark, 12):
        joined_df = fit_word_vectors(texts, 8, limits=SizeLimits(0))
    assert_same_rows(joined_df, fit_word_vectors(texts, 8))
