"""Tests for schema projection, row IDs, and per-key and global windows on skewed data."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from passagelab.operators.columns import (
    SchemaError,
    as_documents,
    take_ordered,
    project,
    with_row_ids,
)
from passagelab.operators.dominance import count_dominating
from passagelab.operators.grouping import first_n_per_key
from passagelab.operators.ordering import (
    with_global_row_number,
    with_preceding_max,
    with_predecessor,
)
from passagelab.queries.loading import assign_row_ids
from passagelab.sources.literals import create_local_dataframe
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    rows_of,
    run_sql,
    settings,
)


def test_project_renames_casts_and_drops_columns(spark):
    df = create_local_dataframe(
        spark, [(7, "why?", "extra")], "n int, question string, other string"
    )
    assert rows_of(project(df, "text string, n string", {"text": "question"})) == [
        ("why?", "7")
    ]
    with pytest.raises(SchemaError, match="embedding"):
        project(df, "embedding array<float>")


def test_null_document_id_raises_error(spark):
    with pytest.raises(Exception, match="null doc_id"):
        as_documents(
            create_local_dataframe(
                spark, [(None, "text")], "doc_id bigint, text string"
            )
        ).collect()


def test_take_ordered_returns_lowest_keys_without_full_sort(spark):
    limited_df = take_ordered(
        spark.range(100).select((99 - F.col("id")).alias("key")), "key", 3
    )
    assert rows_of(limited_df) == [(0,), (1,), (2,)]
    assert "TakeOrderedAndProject" in get_physical_plan(limited_df)


def test_row_ids_are_unique_and_stable_across_inserts_and_repartitioning(spark):
    rows = [
        ("a", None),
        (None, "a"),
        ("a", ""),
        ("a", "null"),
        ("a,", "b"),
        ("a", ",b"),
        *[("hot", "row")] * 23,
    ]
    schema = "dataset string, text string"
    original_rows = rows_of(with_row_ids(create_local_dataframe(spark, rows, schema)))
    rows_after_insert = rows_of(
        with_row_ids(
            create_local_dataframe(spark, [("new", "row"), *rows[::-1]], schema),
            copies_per_range=5,
        )
    )
    assert len({row[0] for row in original_rows}) == len(rows)
    assert original_rows == [row for row in rows_after_insert if row[1] != "new"]


def test_assign_row_ids_preserves_all_corpus_rows(spark, awkward_dir):
    result_df = assign_row_ids(spark, awkward_dir)
    sql = "SELECT dataset, text, row_number() OVER (PARTITION BY dataset, text) AS copy_number FROM corpus"
    assert_same_rows(result_df.drop("id"), run_sql(sql, awkward_dir))
    assert result_df.select("id").distinct().count() == result_df.count()


@pytest.mark.parametrize("n", [3, 1500])
def test_first_n_per_key_handles_hot_key(spark, n):
    df = spark.range(5000).select("id", (F.col("id") > 1).alias("is_hot"))
    assert [
        row[0] for row in rows_of(first_n_per_key(df, ["is_hot"], ["id"], n))
    ] == list(range(n + 2))


@pytest.mark.parametrize("n_points", [0, 1, 700])
def test_count_dominating_matches_brute_force(spark, n_points):
    rng = random.Random(5)
    points = [tuple(rng.randrange(-4, 5) for _ in range(3)) for _ in range(n_points)]
    counts_df = count_dominating(
        create_local_dataframe(spark, [*points, (9, None, 9)], "x int, y int, z int"),
        ["x", "y", "z"],
    )
    assert rows_of(counts_df) == [
        (
            *point,
            sum(
                other != point and all(a >= b for a, b in zip(other, point))
                for other in points
            ),
        )
        for point in sorted(set(points))
    ]


def test_global_windows_span_range_partitions(spark):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["a", "hot", "hot", "hot", "z"]),
            i,
            rng.choice([None, rng.random()]),
        )
        for i in range(300)
    ]
    df = create_local_dataframe(
        spark, rng.sample(rows, len(rows)), "key string, n int, value double"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        row_number_df = with_global_row_number(df, [F.desc("n")], "position")
        preceding_max_df = with_preceding_max(df, ["n"], F.col("value"), "before")
        predecessor_df = with_predecessor(df, ["key"], ["n"], "previous")

    assert rows_of(row_number_df, "n", "position") == [(n, 300 - n) for n in range(300)]
    running_max = accumulate(
        (row[2] for row in rows),
        lambda acc, x: max(filter(None, (acc, x)), default=None),
    )
    assert rows_of(preceding_max_df, "n", "before") == list(
        zip(range(300), [None, *running_max])
    )
    expected_predecessors = [
        (n, max((m for other_key, m, _ in rows[:n] if other_key == key), default=None))
        for key, n, _ in rows
    ]
    assert rows_of(predecessor_df, "n", "previous.n") == expected_predecessors
