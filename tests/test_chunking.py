"""Test the text splitter against known examples and a reference implementation."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagelab.functions.text import WHITE_SPACE
from passagelab.operators.chunking import (
    Chunking,
    chunks_of,
    document_of,
    split_documents,
    split_documents_per_chunking,
)
from passagelab.sources.literals import create_local_dataframe
from tests.support import get_physical_plan, rows_of

TEXT_STRATEGY = st.lists(
    st.sampled_from(["a", "bc", "defgh", " ", "\n", "\n\n", "\xa0", "😀"]), max_size=60
).map("".join)
CHUNK_PARAMS_STRATEGY = st.integers(2, 24).flatmap(
    lambda size: st.tuples(st.just(size), st.integers(0, size - 1))
)


def chunk_text_reference(text, size, overlap, separators=("\n\n", "\n", " ", "")):
    separator_index, separator = next(
        (i, s) for i, s in enumerate(separators) if s in text
    )
    first, *rest = text.split(separator) if separator else ["", *text]
    chunks, buffer = [], []
    for segment in filter(None, [first, *(separator + part for part in rest)]):
        if len(segment) >= size:
            chunks += [
                "".join(buffer),
                *chunk_text_reference(
                    segment, size, overlap, separators[separator_index + 1 :]
                ),
            ]
            buffer = []
            continue
        if len("".join(buffer) + segment) > size:
            chunks.append("".join(buffer))
            while len("".join(buffer)) > min(overlap, size - len(segment)):
                buffer.pop(0)
        buffer.append(segment)
    return [chunk.strip() for chunk in [*chunks, "".join(buffer)] if chunk.strip()]


@pytest.mark.parametrize(
    ("text", "size", "overlap", "expected"),
    [
        ("aaa bbb ccc ddd", 8, 0, ["aaa bbb", "ccc ddd"]),
        ("aaa bbb ccc ddd", 8, 4, ["aaa bbb", "bbb ccc", "ccc ddd"]),
        ("aaa bbb ccc ddd", 8, 3, ["aaa bbb", "ccc ddd"]),
        ("abcdefghij", 4, 1, ["abcd", "defg", "ghij"]),
        ("ab\n\ncd ef gh\n\nij", 6, 0, ["ab", "cd ef", "gh", "ij"]),
        ("é😀é😀é", 2, 0, ["é😀", "é😀", "é"]),
        ("  hi \n", 512, 32, ["hi"]),
        ("\x1fhi\x85", 512, 32, ["\x1fhi"]),
        (" \n ", 512, 32, []),
        (None, 512, 32, []),
    ],
)
def test_splits_text_into_expected_chunks(text, size, overlap, expected):
    assert chunks_of(text, size, overlap) == expected


@settings(max_examples=1500, deadline=None, database=None)
@given(TEXT_STRATEGY, CHUNK_PARAMS_STRATEGY)
def test_chunks_match_reference_and_are_bounded_substrings(text, chunk_params):
    chunks = chunks_of(text, *chunk_params)
    assert chunks == chunk_text_reference(text, *chunk_params)
    assert all(len(chunk) <= chunk_params[0] and chunk in text for chunk in chunks)


@settings(deadline=None, database=None)
@given(TEXT_STRATEGY, st.integers(2, 24))
def test_chunking_without_overlap_drops_only_whitespace(text, size):
    whitespace_table = str.maketrans("", "", WHITE_SPACE)
    assert "".join(chunks_of(text, size, 0)).translate(
        whitespace_table
    ) == text.translate(whitespace_table)


@pytest.mark.parametrize(("size", "overlap"), [(1, 0), (8, -1), (8, 8)])
def test_rejects_invalid_size_or_overlap(size, overlap):
    with pytest.raises(ValueError):
        Chunking(size, overlap)


def test_chunks_are_numbered_per_document_without_shuffle(spark):
    rows = [("a_7", "aaa bbb ccc", "x"), ("8", None, "y")]
    documents = create_local_dataframe(
        spark, rows, "id string, text string, tag string"
    )
    chunks_df = split_documents(documents, Chunking(8, 4))
    assert rows_of(chunks_df) == [
        ("a_7_0", "a_7", 0, "aaa bbb", "x"),
        ("a_7_1", "a_7", 1, "bbb ccc", "x"),
    ]
    assert rows_of(chunks_df.select(document_of("id"))) == [("a_7",), ("a_7",)]
    assert "Exchange" not in get_physical_plan(chunks_df)


def test_multiple_chunking_configs_run_in_one_pass(spark):
    documents = create_local_dataframe(
        spark, [("1", "aaa bbb ccc")], "id string, text string"
    )
    chunks_df = split_documents_per_chunking(
        documents, [Chunking(8, 0), Chunking(99, 0)]
    )
    assert rows_of(chunks_df, "chunk_size", "text") == [
        (8, "aaa bbb"),
        (8, "ccc"),
        (99, "aaa bbb ccc"),
    ]
    assert get_physical_plan(chunks_df).count("ArrowEvalPython") == 1
