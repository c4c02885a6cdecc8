"""Test that handling heavy hitters separately gives the same result as grouping all rows by digest."""

import random

import pytest

from passagelab.llm import queries, queries_sql
from passagelab.llm.exact_dedup import (
    drop_exact_duplicates,
    find_copies,
    find_frequent_values,
)
from passagelab.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    documents,
    make_edge_case_rows,
    check_passthrough_and_collect,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    rows_of,
    run_sql,
)


def make_skewed_rows():
    """Build rows where a third share one text, ignoring whitespace, and other texts occur once or twice."""
    rows = [
        (n, "hot" + " \n\t"[n % 2 :] + "text" if n % 3 == 0 else f"text {n % 1000}")
        for n in range(10, 1500)
    ]
    return random.Random(2).sample(rows, len(rows)) + make_edge_case_rows()


def test_groups_duplicates_by_normalized_text(spark):
    rows = [
        (3, "a b"),
        (1, "a \r\n b"),
        (1, "a \r\n b"),
        (None, "a\tb"),
        (4, " a b"),
        (5, "a\xa0b"),
    ]
    rows += [(7, None), (6, "")]
    assert rows_of(
        find_copies(documents(spark, rows)), "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (None, 1, 4, False),
        (1, 1, 4, False),
        (1, 1, 4, True),
        (3, 1, 4, False),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 2, True),
        (7, 6, 2, False),
    ]


def test_job_matches_sql(spark):
    corpus_dir = data_dir("sf0.01")
    assert_same_rows(
        queries.exact_copies(spark, corpus_dir),
        run_sql(queries_sql.EXACT_COPIES, corpus_dir),
    )


@pytest.mark.parametrize("n_counters", [30, 30_000])
def test_result_is_independent_of_counter_limit_on_skewed_and_edge_case_rows(
    spark, tmp_path, n_counters
):
    docs = make_documents_with_extra_columns(
        spark, make_skewed_rows(), "kept", "winner", "rank"
    ).repartition(5)
    expected = run_sql(
        queries_sql.EXACT_COPIES, write_corpus(tmp_path, make_skewed_rows())
    )
    marked = find_copies(docs, n_counters)
    deduplicated = drop_exact_duplicates(docs, n_counters)
    assert_same_rows(marked, expected)
    assert deduplicated.columns == docs.columns
    assert check_passthrough_and_collect(deduplicated, "doc_id") == rows_of(
        marked.where("kept"), "doc_id"
    )
    assert not any(
        keyword in get_physical_plan(marked) + get_physical_plan(deduplicated)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_finds_all_frequent_values_with_few_counters(spark):
    values = [
        "hot" if n % 3 == 0 else "warm" if n % 4 == 0 else f"rare {n}"
        for n in range(9000)
    ]
    df = create_local_dataframe(
        spark, [(value,) for value in values], "value string"
    ).repartition(6)
    candidates = [value for (value,) in rows_of(find_frequent_values(df, "value", 50))]
    assert {"hot", "warm"} <= set(candidates) and len(candidates) <= 50
