"""Tests for pruned keyword search (checked against brute-force scoring) and rank fusion."""

import pytest

from passagelab.operators import keywords
from passagelab.operators.embedding import HashedEmbedder
from passagelab.operators.keywords import (
    KeywordIndex,
    fuse_rankings,
    postings_of,
    compute_term_stats,
)
from passagelab.plans.evaluation import Evaluation
from passagelab.plans.indexing import build_collection
from passagelab.plans.keyword_indexes import get_or_build_keyword_index
from passagelab.queries.evaluation_sql import KEYWORD_HITS
from passagelab.sources.collections import Collection
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    data_dir,
    rows_of,
    get_rows_read,
    run_sql,
    override_hot_key_threshold,
)


def test_top_25_hits_match_brute_force(spark, folder):
    tables = Tables(spark, data_dir("sf0.01"))
    collection = Collection(spark, folder)
    build_collection(tables.documents(), collection)
    hits = get_or_build_keyword_index(collection).search(
        tables.read("eval_questions"), 25
    )
    assert_same_rows(hits, run_sql(KEYWORD_HITS, tables.data_dir))


def test_common_term_generates_no_candidates_unless_it_is_the_only_query_term(
    spark, monkeypatch
):
    texts = [
        (f"{n:04d}", "the rare" + " the" * (n == 900) if n % 100 == 0 else "the rest")
        for n in range(1000)
    ]
    postings = postings_of(
        create_local_dataframe(
            spark, [*texts, ("none", "?"), ("null", None)], "id string, text string"
        )
    )
    questions = create_local_dataframe(
        spark,
        enumerate(["The RARE the", "the", "unknown", None]),
        "n int, question string",
    )
    captured, materialize = {}, keywords.materialize
    monkeypatch.setattr(
        keywords,
        "materialize",
        lambda df, name: captured.update({name: df}) or materialize(df, name),
    )
    with override_hot_key_threshold(spark, 100):
        hits = KeywordIndex(postings, compute_term_stats(postings, 1002)).search(
            questions, 2, ["n"]
        )
    assert rows_of(hits, "n", "hit_rank", "id") == [
        (0, 1, "0000"),
        (0, 2, "0100"),
        (1, 1, "0900"),
        (1, 2, "0000"),
    ]
    assert captured["keyword-candidates"].where("asker.n = 0").count() <= 10


@pytest.mark.parametrize(
    "texts",
    [
        [],
        [("null", None)],
        [
            ("a", "red red fox"),
            ("a", "red red fox"),
            (None, "fox"),
            ("b", "?"),
            ("c", None),
        ],
    ],
)
def test_index_build_scans_chunks_and_postings_once_and_counts_all_chunks(
    spark, folder, texts
):
    collection = Collection(spark, folder)
    chunks = collection.write(
        create_local_dataframe(spark, texts, "id string, text string"), HashedEmbedder()
    )
    rows_read_before = get_rows_read(spark)
    index = get_or_build_keyword_index(collection)
    assert (
        get_rows_read(spark) - rows_read_before == len(texts) + index.postings.count()
    )
    assert rows_of(index.terms) == rows_of(
        compute_term_stats(postings_of(chunks), len(texts))
    )


def test_rank_fusion_favors_hits_in_both_rankings_and_breaks_ties_by_lowest_id(spark):
    schema = "question_id int, hit_rank int, id string"
    rankings = [
        create_local_dataframe(spark, [(1, *hit) for hit in enumerate(ids, 1)], schema)
        for ids in ("bcd", "aec")
    ]
    assert rows_of(fuse_rankings(rankings, 3), "hit_rank", "id") == [
        (1, "c"),
        (2, "a"),
        (3, "b"),
    ]


def test_evaluation_config_rejects_unknown_method():
    with pytest.raises(ValueError, match="method"):
        Evaluation(method="guess")
