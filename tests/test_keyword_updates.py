"""Tests that an incrementally updated keyword index matches a full rebuild from the refreshed chunks."""

import pytest

from passagelab.operators.embedding import HashedEmbedder
from passagelab.operators.keywords import (
    KeywordIndex,
    postings_of,
    compute_term_stats,
    updated_terms,
)
from passagelab.plans import keyword_indexes
from passagelab.plans.indexing import build_collection, chunk_and_embed
from passagelab.plans.keyword_indexes import get_or_build_keyword_index
from passagelab.sources.collections import Collection
from passagelab.sources.keyed import KeyedTable
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.versioned import VersionedTable
from tests.support import get_physical_plan, rows_of, settings

TEXTS = {str(n): f"the word{n} and kind{n % 7}" for n in range(3000)}


def texts(spark, texts_by_id):
    return create_local_dataframe(spark, texts_by_id.items(), "id string, text string")


def edit(collection, texts_by_id):
    documents = texts(collection.table.spark, texts_by_id)
    collection.replace_documents(
        documents, chunk_and_embed(documents), HashedEmbedder()
    )


def assert_matches_full_rebuild(index, chunks):
    postings = postings_of(chunks)
    active_postings = (
        index.postings
        if index.retracted is None
        else index.postings.exceptAll(index.retracted)
    )
    assert rows_of(active_postings) == rows_of(postings)
    columns = "token", "n_holders", "n_uses", "rarity", "mean_length", "ceiling"
    updated = rows_of(index.terms, *columns)
    rebuilt = rows_of(compute_term_stats(postings, chunks.count()), *columns)
    assert [term[:-1] for term in updated] == [term[:-1] for term in rebuilt]
    assert all(
        updated_term[-1] >= rebuilt_term[-1] - 1e-12
        for updated_term, rebuilt_term in zip(updated, rebuilt)
    )


@pytest.fixture
def indexed(spark, folder):
    collection = Collection(spark, folder)
    build_collection(texts(spark, TEXTS), collection)
    get_or_build_keyword_index(collection)
    return collection


def test_changes_after_returns_before_and_after_rows_without_shuffling_base(
    spark, folder
):
    table = KeyedTable(VersionedTable(spark, folder), ["id"])
    table.base.replace(
        spark.range(2000).selectExpr(
            "string(id) AS id", "if(id < 9, 'base', md5(string(id))) AS text"
        )
    )
    table.ensure_buckets()
    for change in (
        {"1": "first", "2": None, "3": "first"},
        {"1": None, "2": "back", "4": "second", "new": "second"},
    ):
        table.upsert(texts(spark, change).dropna(), texts(spark, change))

    latest = [("2", "back"), ("4", "second"), ("new", "second")]
    assert [*map(rows_of, table.changes_after(0))] == [
        [(n, "base") for n in "1234"],
        sorted([*latest, ("3", "first")]),
    ]
    assert [*map(rows_of, table.changes_after(1))] == [
        [("1", "first"), ("4", "base")],
        latest,
    ]
    assert [*map(rows_of, table.changes_after(2))] == [[], []]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Bucketed: true" in get_physical_plan(table.changes_after(1)[0])


def test_index_applies_updates_deletes_and_reinserts_incrementally(spark, indexed):
    original_files = set(get_or_build_keyword_index(indexed).postings.inputFiles())
    edit(
        indexed,
        {
            "1": None,
            "2": "the the the",
            "3": TEXTS["3"],
            "4": "?",
            "new": "novel " * 200,
            "absent": None,
        },
    )
    index = get_or_build_keyword_index(indexed)
    assert rows_of(index.retracted.select("id").distinct()) == [
        ("1_0",),
        ("2_0",),
        ("4_0",),
    ]
    assert original_files < set(index.postings.inputFiles())

    edit(indexed, {"1": TEXTS["1"], "5": "passing"})
    edit(indexed, {"new": "novel kind1", "5": None})
    index = get_or_build_keyword_index(indexed)
    chunks = indexed.read()
    assert index.retracted is not None
    assert_matches_full_rebuild(index, chunks)
    questions = create_local_dataframe(
        spark,
        enumerate(["the word1", "word2 passing", "novel", "the"]),
        "n int, question string",
    )
    hits = rows_of(index.search(questions, 2, ["n"]), "n", "hit_rank", "id")
    assert hits == [
        (0, 1, "1_0"),
        (0, 2, "2_0"),
        (2, 1, "new_0"),
        (3, 1, "2_0"),
        (3, 2, "0_0"),
    ]


def test_interrupted_update_or_rewritten_collection_triggers_full_rebuild(
    indexed, monkeypatch
):
    edit(indexed, {"1": "changed"})
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(keyword_indexes, "updated_terms", None)
        get_or_build_keyword_index(indexed)
    index = get_or_build_keyword_index(indexed)
    assert index.retracted is None and rows_of(
        index.postings.where("id = '1_0'"), "token"
    ) == [("changed",)]

    build_collection(texts(indexed.table.spark, TEXTS), indexed)
    assert get_or_build_keyword_index(indexed).retracted is None
    edit(indexed, {"2": None})
    assert_matches_full_rebuild(get_or_build_keyword_index(indexed), indexed.read())


def test_concurrent_refresh_is_not_double_counted(indexed, monkeypatch):
    edit(indexed, {"1": "changed"})
    read_changes = indexed.by_document.changes_after
    with monkeypatch.context() as patch:
        patch.setattr(
            indexed.by_document,
            "changes_after",
            lambda n: edit(indexed, {"2": "late"}) or read_changes(n),
        )
        get_or_build_keyword_index(indexed)
    assert rows_of(
        get_or_build_keyword_index(indexed).terms.where("token = 'late'"), "n_holders"
    ) == [(1,)]


@pytest.mark.parametrize(
    ("before", "after"),
    [
        ({"a": "x y y"}, {"a": "x y y", "b": "z " * 500}),
        ({"a": "x"}, {}),
        ({"a": None}, {"a": None, "b": "x x"}),
    ],
    ids=["mean length soars", "emptied", "first tokens"],
)
def test_score_upper_bounds_hold_when_mean_length_changes(spark, before, after):
    def build_postings(chunks, exclude=()):
        return postings_of(
            texts(
                spark,
                {
                    chunk_id: text
                    for chunk_id, text in chunks.items()
                    if chunk_id not in exclude
                },
            )
        )

    added = build_postings(after, exclude=before)
    retracted = build_postings(before, exclude=after)
    terms = updated_terms(
        compute_term_stats(build_postings(before), len(before)),
        added,
        retracted,
        len(after),
    )
    assert_matches_full_rebuild(
        KeywordIndex(build_postings(before).union(added), terms, retracted),
        texts(spark, after),
    )
