"""Test that spelling normalization only replaces variants with their roots. All misspellings here are synthetic."""

import re

from passagelab.llm.respelling import normalize_spelling
from passagelab.llm.spelling import group_spelling_variants, extract_word_occurrences
from passagelab.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    documents,
    generated_rows,
    sort_rows,
    make_edge_case_rows,
    check_passthrough_and_collect,
)
from tests.llm.test_spelling import brute_force, extract_words
from tests.support import rows_of, override_hot_key_threshold


def groups(spark, roots):
    return create_local_dataframe(
        spark, list(roots.items()), "word string, root string"
    )


def test_replaces_whole_words_preserving_case_and_edge_case_rows(spark):
    roots = {"speling": "spelling", "spelling": "spelling", "écolers": "écoliers"}
    cases = [
        (
            20,
            "speling, Speling\r\nSPELING 1speling2",
            "spelling, Spelling\r\nSPELLING 1spelling2",
        ),
        (
            20,
            "mispeling spelings sPelling écolers Écolers",
            "mispeling spelings sPelling écoliers Écolers",
        ),
        *[(None, "😀 speling", "😀 spelling")] * 2,
        (21, "speling x " * 50_000, "spelling x " * 50_000),
    ]
    docs = make_documents_with_extra_columns(
        spark,
        [*make_edge_case_rows(), *((doc_id, before) for doc_id, before, _ in cases)],
        "word",
        "root",
        "roots",
    )
    with override_hot_key_threshold(spark):
        normalized_df = normalize_spelling(docs, groups(spark, roots))
    assert normalized_df.columns == docs.columns
    expected = sort_rows(
        [*make_edge_case_rows(), *((doc_id, after) for doc_id, _, after in cases)]
    )
    assert check_passthrough_and_collect(normalized_df, "doc_id", "text") == expected


def test_normalized_corpus_matches_brute_force_roots(spark):
    rows = [
        *generated_rows("sf0.001"),
        (-1, "grouping " * 200),
        (-2, "Groupng " * 20),
        (-3, "grouxng, grouxng"),
    ]
    roots = {word: root for word, _, root, *_ in brute_force(extract_words(rows))}
    docs = documents(spark, rows)
    normalized = dict(
        rows_of(
            normalize_spelling(
                docs, group_spelling_variants(extract_word_occurrences(docs))
            )
        )
    )
    assert len(normalized) == len(rows) and normalized[-3] == "grouping, grouping"
    for doc_id, text in rows:
        assert extract_words([(doc_id, normalized[doc_id])]) == [
            roots.get(w, w) for w in extract_words([(doc_id, text)])
        ]
        assert re.split("[A-Za-zÀ-ÿ]+", normalized[doc_id] or "") == re.split(
            "[A-Za-zÀ-ÿ]+", text or ""
        )


def test_handles_empty_variant_groups_and_empty_corpus(spark):
    assert rows_of(
        normalize_spelling(documents(spark, [(1, "speling")]), groups(spark, {}))
    ) == [(1, "speling")]
    assert normalize_spelling(
        documents(spark, []), groups(spark, {"speling": "spelling"})
    ).isEmpty()
