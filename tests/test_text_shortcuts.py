"""Tests that the tokenization and chunking fast paths match the general implementations."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from passagelab.functions import token_batches
from passagelab.functions.text import tokenize
from passagelab.operators import chunking


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.text(max_size=20)
        | st.text("aZ9 .'_\x1c\nΣΟİé\u0301", max_size=20),
        max_size=6,
    )
)
def test_tokenize_batch_on_sliced_array_matches_per_text_tokenization(texts):
    vocabulary, text_indices, word_indices = token_batches.tokenize_batch(
        pa.array(["before", *texts, "after"])[1:-1]
    )
    expected = [
        (text_index, token)
        for text_index, text in enumerate(texts)
        for token in tokenize(text or "")
    ]
    assert (
        list(zip(text_indices, vocabulary.take(word_indices).to_pylist())) == expected
    )


def test_only_non_ascii_words_use_fallback_tokenizer(monkeypatch):
    fallback_inputs = []
    monkeypatch.setattr(
        token_batches,
        "tokenize",
        lambda text: fallback_inputs.append(text) or tokenize(text),
    )
    batch = token_batches.tokenize_batch(pa.array(["Tea, café?", "Café! (tea)"]))
    assert batch.words.to_pylist() == ["tea", "café"] and list(
        filter(None, fallback_inputs)
    ) == ["café"]


@settings(deadline=None, database=None, max_examples=1000)
@given(
    st.lists(st.text("ab", max_size=7), min_size=2, max_size=30),
    st.integers(2, 24),
    st.integers(0, 23),
)
def test_merge_word_splits_matches_general_merge(words, chunk_size, overlap):
    text = " ".join(words)
    split_offsets = sorted(
        {
            0,
            len(text),
            *(offset for offset, character in enumerate(text) if character == " "),
        }
    )
    max_split_length = max(
        end - start for start, end in zip(split_offsets, split_offsets[1:])
    )
    chunks = chunking._merge_word_splits(text, chunk_size, overlap % chunk_size)
    if chunks is None:
        assert max_split_length >= (chunk_size - 1) // 2
    else:
        assert max_split_length < chunk_size and chunks == list(
            chunking._merge_splits(
                text, split_offsets, chunk_size, overlap % chunk_size
            )
        )
