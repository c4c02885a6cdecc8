"""Tests for embedders: feature hashing, broadcast and joined dictionaries, custom models and caching."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from passagelab.functions.text import sentence_count, sentence_tokens, tokenize, tokens
from passagelab.functions.token_batches import map_distinct_texts
from passagelab.operators.blocks import SizeLimits
from passagelab.operators.dictionaries import (
    CentroidEmbedder,
    WeightedHashedEmbedder,
    fit_idf_weights,
)
from passagelab.operators.embedding import (
    HashedEmbedder,
    ModelEmbedder,
    embed_with_cache,
    hashed_counts,
)
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.tables import Tables
from tests.awkward_tables import EDGE_CASE_QUESTIONS, EDGE_CASE_TEXTS
from tests.support import assert_same_rows, get_physical_plan, rows_of, table

NO_BROADCAST = SizeLimits(broadcast_bytes=0)


def create_texts_df(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "id int, text string")


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text(max_size=30), max_size=6))
def test_batch_hashing_matches_per_token_hashing(texts):
    expected = np.zeros((len(texts), 10))
    for i, text in enumerate(texts):
        for token in tokenize(text or ""):
            digest = hashlib.md5(token.encode()).hexdigest()
            expected[i, int(digest[:8], 16) % 10] += 1 if digest[8] < "8" else -1
    assert (hashed_counts(pa.array(texts, pa.string()), 10) == expected).all()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([None, "", "a", "A", "語"])))
def test_duplicate_texts_in_batch_are_processed_once(texts):
    seen = []

    def compute_lengths(distinct_texts):
        seen.extend(distinct_texts.to_pylist())
        return pc.binary_length(distinct_texts).fill_null(-1)

    result = map_distinct_texts(pa.array(texts, pa.string()), compute_lengths)
    assert result.to_pylist() == [
        -1 if text is None else len(text.encode()) for text in texts
    ]
    assert len(seen) == len(set(texts))


def test_spark_and_python_agree_on_tokens_and_sentences(spark):
    texts = [
        *filter(None, EDGE_CASE_TEXTS + EDGE_CASE_QUESTIONS),
        "ΟΔΟΣ İstanbul ẞ x² Ⅻ 𠀡ウピ。ダ",
    ]
    result_df = create_texts_df(spark, texts).select(
        "id", tokens("text"), sentence_count("text"), sentence_tokens("text")
    )
    for text_id, spark_tokens, n_sentences, sentences in result_df.collect():
        assert spark_tokens == tokenize(texts[text_id]) == sum(sentences, [])
        assert n_sentences == len(sentences)


def test_hashed_vectors_ignore_case_order_and_punctuation(spark):
    embedded_df = HashedEmbedder().embed(
        create_texts_df(spark, ["Red fox!", "FOX, red", "?!", None])
    )
    first, second, zeros, null = (
        vector for _, vector in rows_of(embedded_df, "id", "embedding")
    )
    assert first == second and any(first) and zeros == [0.0] * 64 and null is None


def test_centroid_downweights_frequent_words(spark):
    word_vectors = table(
        spark, "word_vectors", [("rare", [1.0, 0.0], 1), ("common", [0.0, 1.0], 1001)]
    )
    embedded_df = CentroidEmbedder(word_vectors, 2).embed_with_counts(
        create_texts_df(spark, ["Rare common unknown"])
    )
    assert rows_of(embedded_df, "n_tokens", "n_known", "embedding") == [
        (3, 2, pytest.approx([0.8, 0.2]))
    ]


def test_dictionary_join_matches_broadcast(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    documents = tables.documents()
    word_vectors = tables.read("word_vectors")
    for embedder_cls, dictionary in [
        (CentroidEmbedder, word_vectors),
        (WeightedHashedEmbedder, fit_idf_weights(documents)),
    ]:
        broadcast_df = embedder_cls(dictionary).embed_with_counts(documents)
        joined_df = embedder_cls(dictionary, limits=NO_BROADCAST).embed_with_counts(
            documents
        )
        assert "Exchange" not in get_physical_plan(
            broadcast_df
        ) and "Python" not in get_physical_plan(joined_df)
        assert_same_rows(joined_df, broadcast_df)


def test_embedder_name_depends_on_dictionary_contents(spark):
    entries = [("a", [1.0], 1), ("b", [2.0], 5)]
    original, reordered, changed = (
        CentroidEmbedder(table(spark, "word_vectors", rows), 1).name
        for rows in (entries, entries[::-1], [entries[0], ("b", [3.0], 5)])
    )
    assert original == reordered != changed


def test_model_loads_once_and_receives_bounded_batches_without_nulls(spark):
    def load_model():
        calls = []

        def model(texts):
            calls.append(texts)
            return [[len(text), len(texts), len(calls)] for text in texts]

        return model

    df = spark.range(25_000, numPartitions=1).selectExpr(
        "string(nullif(id, 0)) AS text"
    )
    embedded_df = ModelEmbedder("counting", 3, load_model, batch_size=5000).embed(df)
    stats = embedded_df.selectExpr(
        "count(embedding)", "max(embedding[1])", "max(embedding[2])"
    ).first()
    assert tuple(stats) == (24_999, 5000, 5)
    assert embedded_df.where("embedding[0] <> length(text)").isEmpty()


@pytest.mark.parametrize("answer", [[[1.0, 2.0]], [[1.0, 2.0], [1.0]]])
def test_rejects_model_output_with_wrong_shape(spark, answer):
    embedder = ModelEmbedder("faulty", 2, lambda: lambda texts: answer)
    with pytest.raises(PythonException, match="one vector of 2 numbers"):
        embedder.embed(create_texts_df(spark, ["a", "b"]).coalesce(1)).collect()


def test_embeds_only_distinct_uncached_texts(spark):
    n_embedded = spark.sparkContext.accumulator(0)

    def model(texts):
        n_embedded.add(len(texts))
        return [[len(text)] for text in texts]

    cached_rows = [("old", [-1.0]), ("old", [-1.0]), ("gone", [-2.0])]
    cache_df = create_local_dataframe(
        spark, cached_rows, "text string, embedding array<float>"
    )
    chunks = create_texts_df(spark, ["old", "newer", "newer", "Old"])
    embedded_df = embed_with_cache(
        chunks, cache_df, ModelEmbedder("length", 1, lambda: model)
    )
    assert rows_of(embedded_df, "id", "embedding", "reused") == [
        (0, [-1.0], True),
        (1, [5.0], False),
        (2, [5.0], False),
        (3, [3.0], False),
    ]
    assert n_embedded.value == 2
