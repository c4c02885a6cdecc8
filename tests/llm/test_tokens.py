"""Test that token ids and counts match the tokenizer libraries regardless of how texts are split and batched."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from passagelab.llm import encoding, queries
from passagelab.llm.batches import batch_bounds
from passagelab.llm.encoding import Encoder, tokenizer_path
from passagelab.llm.token_counts import count_tokens
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    generated_rows,
    sort_rows,
    make_edge_case_rows,
    check_passthrough_and_collect,
)
from tests.support import data_dir, get_physical_plan, rows_of

TOKENIZER_FILES = ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
FRAGMENTS = [
    *(
        "the",
        "The",
        "cat",
        "'s",
        "'",
        "ll",
        "1",
        "23",
        ".",
        "!!",
        ",",
        "é",
        "É",
        "ß",
        "İ",
        "Σ",
        "語",
        "😀",
        "ā",
        "ſ",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x1c",
        "\x00",
        "\xa0",
        "　",
        "▁",
        "́",
    ),
    *("<s>", "</s>", "<unk>", "<|endoftext|>"),
]


@cache
def library_encoder(name):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def own_encoder(name):
    return Encoder(name, Path(tokenizer_path(name)).read_bytes())


def encode_to_ids(encoder, texts, batch_bytes):
    ids = [[] for _ in texts]
    for row_index, chunk_ids in encoder.ids(pa.array(texts, pa.string()), batch_bytes):
        ids[row_index] += chunk_ids.tolist()
    return ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(
        st.none()
        | st.text(max_size=20)
        | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=8,
    ),
    batch_bytes=st.sampled_from([1, 40, 1 << 20]),
)
def test_splitting_and_batching_preserve_token_ids(name, texts, batch_bytes):
    expected = [library_encoder(name)(text or "") for text in texts]
    assert encode_to_ids(own_encoder(name), texts, batch_bytes) == expected
    assert own_encoder(name).lengths(
        pa.array(texts, pa.string()), batch_bytes
    ).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_long_text_is_encoded_correctly_in_chunks_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(encoding, "_REMEMBERED_BYTES", 2000)
    text = " ".join(text for _, text in generated_rows("sf0.001")[:20])
    chunks = [ids for _, ids in own_encoder(name).ids(pa.array([text]), 4000)]
    assert np.concatenate(chunks).tolist() == library_encoder(name)(text)
    assert max(map(len, chunks)) < 600


def test_text_is_not_split_when_tokenizer_merges_across_words():
    model = tokenizers.models.BPE(
        {"a": 0, " ": 1, "a ": 2, "a a": 3}, [("a", " "), ("a ", "a")]
    )
    assert encode_to_ids(
        Encoder("joining.json", tokenizers.Tokenizer(model).to_str().encode()),
        ["a a"],
        1,
    ) == [[3]]


def test_batches_are_balanced_by_bytes_not_row_count():
    texts = pa.array(["x" * 936] * 10 + ["x" * 36] * 50)
    assert [bounds.stop - bounds.start for bounds in batch_bounds(texts, 5000)] == [
        5,
        5,
        50,
    ]


def test_counts_tokens_in_edge_case_rows_without_shuffle(spark):
    counts_df = count_tokens(
        make_documents_with_extra_columns(
            spark, make_edge_case_rows(), "n_tokens", "N_BYTES"
        ),
        tokenizer_path(TOKENIZER_FILES[0]),
        50_000,
    )
    encode = library_encoder(TOKENIZER_FILES[0])
    expected = [
        (doc_id, len((text or "").encode()), len(encode(text or "")))
        for doc_id, text in make_edge_case_rows()
    ]
    assert check_passthrough_and_collect(
        counts_df, "doc_id", "n_bytes", "n_tokens"
    ) == sort_rows(expected)
    assert "Exchange" not in get_physical_plan(counts_df)


def test_job_matches_library_token_counts(spark):
    encode = library_encoder(TOKENIZER_FILES[0])
    expected_counts = [
        (doc_id, len(text.encode()), len(encode(text)))
        for doc_id, text in generated_rows("sf0.01")
    ]
    counts_df = queries.token_counts(spark, data_dir("sf0.01"))
    assert get_physical_plan(counts_df).count("lengths(") == 1
    assert rows_of(counts_df) == sorted(
        (*row, row[2] > 4096) for row in expected_counts
    )
