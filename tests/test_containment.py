"""Tests that winnowing finds every document containing a passage of any length, with few candidates to verify."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from passagelab.functions import winnowing
from passagelab.functions.winnowing import SCALES, fingerprints
from passagelab.operators import containment
from passagelab.operators.containment import with_source_counts
from passagelab.sources.literals import create_local_dataframe
from tests.support import rows_of, override_hot_key_threshold


def compute_source_counts(spark, passages, documents):
    dfs = (
        create_local_dataframe(spark, enumerate(texts), "id int, text string")
        for texts in (passages, documents)
    )
    return [n for _, n in rows_of(with_source_counts(*dfs), "id", "n_sources")]


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.binary(max_size=80),
    st.integers(0, 90).flatmap(lambda n: st.binary(min_size=n, max_size=n)),
    st.binary(),
)
def test_passage_fingerprints_are_subset_of_document_fingerprints(
    prefix, passage, suffix
):
    scale = max(min_length for min_length in SCALES if min_length <= len(passage))
    passage_fingerprints = set(fingerprints(passage, [scale]))
    assert passage_fingerprints and passage_fingerprints <= set(
        fingerprints(prefix + passage + suffix, SCALES)
    )


def test_chunked_winnowing_matches_single_pass(monkeypatch):
    text = random.Random(0).randbytes(1000)
    expected = fingerprints(text, SCALES).tolist()
    monkeypatch.setattr(winnowing, "_PIECE_BYTES", 37)
    assert fingerprints(text, SCALES).tolist() == expected


def test_counts_documents_containing_each_passage(spark):
    documents = ["abab", "abab", "b😀c", "", None, "AB"]
    assert compute_source_counts(
        spark, ["ab", "ab", "b", "😀", "", None, "abc"], documents
    ) == [2, 2, 3, 1, 5, 0, 0]


def test_source_counts_match_brute_force_across_passage_lengths(spark):
    rng = random.Random(1)
    documents = [
        "".join(rng.choices("ab\0é", [9, 5, 1, 1], k=rng.randrange(400)))
        for _ in range(60)
    ]
    documents += [documents[0]] * 30 + ["a" * 500]
    passages = [
        rng.choice(documents)[rng.randrange(50) :][:length]
        for length in range(140)
        for _ in range(3)
    ]
    passages += [f"{passage}b" for passage in passages]
    with override_hot_key_threshold(spark, 25):
        counts = compute_source_counts(spark, passages, documents)
    assert counts == [
        sum(passage in document for document in documents) for passage in passages
    ]


def test_shared_prompt_adds_no_false_positive_candidates(spark, monkeypatch):
    rng = random.Random(2)
    candidates = []
    verify = containment._verified_counts
    monkeypatch.setattr(
        containment,
        "_verified_counts",
        lambda df, texts: candidates.append(df) or verify(df, texts),
    )
    prompt = rng.randbytes(200).hex()
    passages = [prompt + rng.randbytes(40).hex() for _ in range(200)]
    assert (
        compute_source_counts(spark, passages, [f"<{passage}>" for passage in passages])
        == [1] * 200
    )
    assert candidates[0].count() == 200
