"""Test exact and approximate search against a brute-force baseline for each size-based strategy."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from passagelab.functions.vectors import cosine_distance
from passagelab.operators import hits as ranking
from passagelab.operators import quantiser
from passagelab.operators.blocks import SizeLimits
from passagelab.operators.cell_index import CellIndex
from passagelab.operators.hits import SearchColumns, with_search_group
from passagelab.operators.search import (
    nearest_neighbours,
    retrieve_and_count,
    retrieve_contexts,
)
from passagelab.operators.stored import deduplicate_requests, normalize_collection_names
from passagelab.plans import vector_indexes
from passagelab.queries import evaluation, evaluation_sql
from passagelab.queries.sql_parts import (
    CORPUS_INDEX,
    EMBEDDED_QUESTIONS,
    REQUESTS,
    candidates,
)
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.results import read_results
from tests.support import (
    counting,
    data_dir,
    get_physical_plan,
    rows_of,
    run_sql,
    settings,
    override_hot_key_threshold,
)

COLUMNS = SearchColumns(
    query_key=["query"], object_id="id", within=["scope"], carry=["text"]
)
STRATEGIES = {
    "broadcast": SizeLimits(),
    "broadcast with texts joined": SizeLimits(block_bytes=1, inline_hits=0),
    "cells and shuffled blocks": SizeLimits(broadcast_bytes=0, block_bytes=60_000),
}


def generate_clustered_rows(n_queries=300, n_objects=1500):
    """Generate query and object rows clustered around a few centroids. A third of the objects share one vector."""
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(12, 8))

    def sample_vector():
        return (
            (centroids[rng.integers(12)] + 0.4 * rng.normal(size=8))
            .astype(np.float32)
            .tolist()
        )

    shared_vector = sample_vector()
    objects = [
        (
            i,
            "big" if i > 4 else "tiny",
            i % 400 or None,
            f"text {i}",
            shared_vector if i % 3 == 0 else sample_vector(),
        )
        for i in rng.permutation(n_objects).tolist()
    ]
    queries = [
        (i, "big" if i > 9 else "tiny", [1, 2, 5, 40][i % 4], sample_vector())
        for i in range(n_queries)
    ]
    return [
        *queries,
        (-1, "big", 700, shared_vector),
        (-2, "absent", 2, shared_vector),
        (-3, "big", 2**31 - 1, sample_vector()),
    ], objects


def create_search_dfs(spark, queries, objects):
    return (
        create_local_dataframe(
            spark, queries, "query int, scope string, k int, embedding array<float>"
        ),
        create_local_dataframe(
            spark,
            objects,
            "id int, scope string, owner int, text string, embedding array<float>",
        ),
    )


def load_requests_and_objects(tables):
    return deduplicate_requests(
        tables.read("search_requests")
    ), normalize_collection_names(tables.read("stored_chunks"))


def brute_force_search(queries, objects, one_per_owner=False):
    vectors = np.array([row[-1] for row in objects])
    hits = []
    for query, scope, k, vector in queries:
        distances = (
            1
            - vectors
            @ vector
            / np.linalg.norm(vectors, axis=1)
            / np.linalg.norm(vector)
        ).round(9)
        nearest_by_key = {}
        for distance, (object_id, object_scope, owner, *_) in sorted(
            zip(distances, objects)
        ):
            if object_scope == scope and not (one_per_owner and owner is None):
                nearest_by_key.setdefault(
                    owner if one_per_owner else object_id, (distance, object_id)
                )
        ranked = sorted(
            (distance, key, object_id)
            for key, (distance, object_id) in nearest_by_key.items()
        )[:k]
        hits += [
            (query, rank, hit_id, f"text {hit_id}", distance)
            for rank, (distance, _, hit_id) in enumerate(ranked, 1)
        ]
    return sorted(hits)


def test_retrieve_contexts_handles_ties_and_invalid_vectors(spark):
    vectors = {
        "a": [1, 0],
        "b": [2, 0],
        "c": [0, 1],
        "d": [-1, 0],
        "z": [0, 0],
        "n": [1, None],
        "i": [np.inf, 0],
    }
    objects = [(name, name, vector) for name, vector in vectors.items()]
    index_df = create_local_dataframe(
        spark, objects, "id string, text string, embedding array<float>"
    )
    query_vectors = [[1, 0], [0, 1], [0, 0], None, [1, 0, 0], [np.nan, 1], []]
    queries_df = create_local_dataframe(
        spark, enumerate(query_vectors), "question_id int, embedding array<float>"
    )
    assert rows_of(
        retrieve_contexts(queries_df, index_df, 25),
        "question_id",
        "chunk_ids",
        "distances",
    ) == [
        (0, ["a", "b", "c", "d"], [0, 0, 1, 2]),
        (1, ["c", "a", "b", "d"], [0, 1, 1, 1]),
        *((question_id, [], []) for question_id in range(2, 7)),
    ]


def test_cosine_distance_is_null_for_invalid_or_mismatched_vectors(spark):
    vectors = [
        [3e38, 0],
        [0, 1e-40],
        [-1, 0],
        [0, 0],
        [1],
        [],
        None,
        [1, None],
        [1, np.nan],
        [1, -np.inf],
    ]
    pairs_df = create_local_dataframe(
        spark,
        [(i, [1, 0], v) for i, v in enumerate(vectors)],
        "i int, a array<float>, b array<float>",
    )
    assert [d for _, d in rows_of(pairs_df.select("i", cosine_distance("a", "b")))] == [
        0,
        1,
        2,
        *[None] * 7,
    ]


@pytest.mark.parametrize("strategy", STRATEGIES)
@pytest.mark.parametrize("one_per", [None, "owner"])
def test_every_strategy_matches_brute_force(spark, strategy, one_per):
    queries, objects = generate_clustered_rows()
    columns = replace(COLUMNS, one_per=one_per)
    hits_df = nearest_neighbours(
        *create_search_dfs(spark, queries, objects),
        F.col("k"),
        columns,
        STRATEGIES[strategy],
    )
    assert rows_of(
        hits_df, "query", "hit_rank", "id", "text", "distance"
    ) == brute_force_search(queries, objects, bool(one_per))


def test_shuffle_search_with_hot_key_matches_brute_force(spark):
    queries, objects = generate_clustered_rows()
    with override_hot_key_threshold(spark, 100):
        hits_df = nearest_neighbours(
            *create_search_dfs(spark, queries, objects),
            F.col("k"),
            COLUMNS,
            SizeLimits(0, 1 << 30),
        )
    assert rows_of(
        hits_df, "query", "hit_rank", "id", "text", "distance"
    ) == brute_force_search(queries, objects)


def test_two_stage_hit_merge_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranking, "_LISTS_PER_MERGE", 0)
    hits_df = nearest_neighbours(
        *create_search_dfs(spark, *generate_clustered_rows()), F.col("k"), COLUMNS
    )
    assert rows_of(
        hits_df, "query", "hit_rank", "id", "text", "distance"
    ) == brute_force_search(*generate_clustered_rows())


def test_ranking_resolves_differences_below_float32_precision(spark):
    rng = np.random.default_rng(2)
    centroid = rng.normal(size=64)
    near_duplicates = (
        (centroid + 1e-6 * rng.normal(size=(3000, 64))).astype(np.float32).tolist()
    )
    objects = [
        (i, "s", i, f"text {i}", vector) for i, vector in enumerate(near_duplicates)
    ]
    queries = [(0, "s", 5, rng.normal(size=64).astype(np.float32).tolist())]
    hits_df = nearest_neighbours(
        *create_search_dfs(spark, queries, objects), 5, COLUMNS
    )
    assert rows_of(
        hits_df, "query", "hit_rank", "id", "text", "distance"
    ) == brute_force_search(queries, objects)


def test_small_query_set_does_not_shuffle_index(spark):
    plan = get_physical_plan(
        nearest_neighbours(
            *create_search_dfs(spark, *generate_clustered_rows()), 2, COLUMNS
        )
    )
    assert "Exchange" not in plan.partition("MapInArrow")[2]
    assert "Join" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_task_emits_only_top_k_hits_regardless_of_block_count(
    spark, monkeypatch, block_bytes
):
    queries, objects = generate_clustered_rows()
    hit_counts, rank_hits = [], ranking.rank_hits
    monkeypatch.setattr(
        ranking,
        "rank_hits",
        lambda hits, *args: hit_counts.append(hits.count()) or rank_hits(hits, *args),
    )
    queries_df, index_df = create_search_dfs(spark, queries, objects)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        nearest_neighbours(
            queries_df,
            index_df.coalesce(1),
            F.col("k"),
            COLUMNS,
            SizeLimits(block_bytes=block_bytes),
        )
    assert hit_counts == [len(brute_force_search(queries, objects))]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_every_strategy_computes_and_counts_index_in_one_pass(spark, strategy):
    queries, objects = generate_clustered_rows()
    queries_df, index_df = create_search_dfs(spark, queries[:-1], objects)
    instrumented_df, n_computed = counting(index_df)
    contexts_df, counts_df = retrieve_and_count(
        queries_df, instrumented_df, F.col("k"), COLUMNS, STRATEGIES[strategy]
    )
    actual = [
        (query, text)
        for query, texts in rows_of(contexts_df, "query", "retrieved_chunks")
        for text in texts
    ]
    assert actual == [
        (query, text)
        for query, _, _, text, _ in brute_force_search(queries[:-1], objects)
    ]
    assert rows_of(counts_df) == [
        ("big", 1495),
        ("tiny", 5),
    ] and n_computed.value == len(objects)


def test_large_query_set_is_not_collected_and_action_count_is_constant(
    spark, monkeypatch
):
    action_results = []
    df_type = type(spark.range(1))
    writer_type = type(spark.range(1).write)

    def spy_on(action):
        return (
            lambda *args, **kwargs: action_results.append(action(*args, **kwargs))
            or action_results[-1]
        )

    def count_search_actions(n_queries):
        rows = generate_clustered_rows(n_queries, 600)
        with monkeypatch.context() as patch:
            patch.setattr(df_type, "toArrow", None)
            patch.setattr(df_type, "collect", spy_on(df_type.collect))
            patch.setattr(writer_type, "parquet", spy_on(writer_type.parquet))
            action_results.clear()
            hits_df = nearest_neighbours(
                *create_search_dfs(spark, *rows),
                F.col("k"),
                COLUMNS,
                SizeLimits(0, 20_000),
            )
        assert rows_of(
            hits_df, "query", "hit_rank", "id", "text", "distance"
        ) == brute_force_search(*rows)
        assert all(len(result or ()) <= 1 for result in action_results)
        return len(action_results)

    assert count_search_actions(100) == count_search_actions(600)


def test_exact_search_prunes_cells_at_both_index_levels(spark, monkeypatch, folder):
    monkeypatch.setattr(quantiser, "CELLS_PER_REGION", 16)
    queries, objects = generate_clustered_rows()
    objects += [
        (-n, "opposed", n, f"text {-n}", [sign] * 8)
        for n, sign in ((1, 1.0), (2, -1.0))
    ]
    queries = [*queries[:-3], (-4, "opposed", 2, [1.0, 2.0] * 4)]
    queries_df, index_df = create_search_dfs(spark, queries, objects)
    cell_index = CellIndex.fit(with_search_group(index_df, COLUMNS.within), COLUMNS)
    hits_df = vector_indexes.search_cells_exactly(
        queries_df, cell_index, F.col("k"), folder
    )
    assert rows_of(hits_df, "query", "hit_rank", "id") == [
        hit[:3] for hit in brute_force_search(queries, objects)
    ]
    assert (
        read_results(
            spark, folder, "n_compared long, n_pairs long, compared_share double"
        ).first()[2]
        < 0.3
    )

    repartitioned_index = CellIndex.fit(
        with_search_group(index_df.repartition(3), COLUMNS.within), COLUMNS
    )
    assert rows_of(repartitioned_index.members, "id", "cell") == rows_of(
        cell_index.members, "id", "cell"
    )


def test_calibrated_cell_index_maintains_recall_after_adding_objects(spark, folder):
    vectors = (
        np.random.default_rng(3).normal(size=(2200, 64)).astype(np.float32).tolist()
    )
    objects = [
        (i, "s", i, f"text {i}", vector) for i, vector in enumerate(vectors[200:])
    ]
    queries = [(i, "s", 2, vector) for i, vector in enumerate(vectors[:200])]
    queries_df, index_df = create_search_dfs(spark, queries, objects)
    exact_hits = {
        (query, object_id)
        for query, _, object_id, *_ in brute_force_search(queries, objects)
    }

    def count_correct_hits(scope):
        hits_df = vector_indexes.search_cells(
            queries_df.withColumn("scope", F.lit(scope)), folder, 2, COLUMNS
        )
        return len(exact_hits & set(rows_of(hits_df, "query", "id")))

    vector_indexes.write_cell_index(index_df, folder)
    vector_indexes.calibrate_cell_index(spark, folder, COLUMNS)
    assert 360 <= count_correct_hits("s") < 400
    vector_indexes.add_to_cell_index(
        index_df.withColumn("scope", F.lit("added")), folder, key="scope"
    )
    assert 360 <= count_correct_hits("added") < 400


def test_approximate_retrieval_evaluation_reports_exact_baseline(spark, folder):
    source = data_dir("sf0.01")
    rows = {
        row.question_id: row
        for row in evaluation.evaluate_approximate_retrieval(
            spark, source, folder
        ).collect()
    }
    candidates_sql = candidates(EMBEDDED_QUESTIONS, CORPUS_INDEX, "question_id", "id")
    pairs = run_sql(f"SELECT * FROM {candidates_sql}", source).to_pydict()
    distance_by_pair = dict(
        zip(zip(pairs["question_id"], pairs["id"]), pairs["distance"])
    )
    for exact in run_sql(evaluation_sql.EXACT_QUESTION_SCORES, source).to_pylist():
        row = rows[exact["question_id"]]
        hits = [
            (distance_by_pair[row.question_id, chunk_id], chunk_id)
            for chunk_id in row.chunk_ids
        ]
        assert hits == sorted(set(hits)) and len(hits) == len(exact["distances"])
        assert row.n_right == sum(
            distance <= exact["distances"][-1] for distance, _ in hits
        )
        assert (row.exact_relevancy, row.exact_precision) == (
            exact["context_relevancy"],
            exact["context_precision"],
        )
        assert hits or not any(row[2:])
    metrics = [
        "recall",
        "n_compared",
        "approx_relevancy",
        "approx_precision",
        "exact_relevancy",
        "exact_precision",
    ]
    means = read_results(
        spark, f"{folder}/means", ", ".join(f"{metric} double" for metric in metrics)
    ).first()
    assert means.recall == sum(row.n_right for row in rows.values()) / sum(
        len(row.chunk_ids) for row in rows.values()
    )
    assert 0.8 <= means.recall < 1 and means.n_compared <= len(set(pairs["id"])) / 3
    assert means.approx_relevancy == pytest.approx(means.exact_relevancy, rel=0.2)


STANDARD_REQUESTS = (
    f"(SELECT * REPLACE (2 AS top_k) FROM {REQUESTS} WHERE len(embedding) = 64)"
)


def validate_and_score_hits(hits, candidates_sql, folder):
    """Validate hit ranks and distances against the candidates; return recall and expected hit counts per request."""
    pairs = run_sql(
        f"SELECT * FROM {candidates_sql} ORDER BY distance", folder
    ).to_pylist()
    distance_by_pair = {
        (pair["request_id"], pair["object_id"]): pair["distance"] for pair in pairs
    }
    expected_counts = Counter()
    kth_distances = {}
    ranks = Counter()
    for pair in pairs:
        if expected_counts[pair["request_id"]] < pair["top_k"]:
            expected_counts[pair["request_id"]] += 1
            kth_distances[pair["request_id"]] = pair["distance"]
    for hit in sorted(hits, key=lambda hit: (hit.distance, hit.object_id)):
        ranks[hit.request_id] += 1
        assert hit.hit_rank == ranks[hit.request_id]
        assert hit.distance == pytest.approx(
            distance_by_pair.pop((hit.request_id, hit.object_id)), abs=1e-12
        )
    return (
        sum(hit.distance <= kth_distances[hit.request_id] for hit in hits)
        / expected_counts.total(),
        expected_counts,
    )


@pytest.mark.parametrize("one_per", [None, "owner"])
def test_shuffle_search_over_sliced_collection_matches_brute_force(spark, one_per):
    queries, objects = generate_clustered_rows(14, 40_000)
    columns = replace(COLUMNS, one_per=one_per)
    hits_df = nearest_neighbours(
        *create_search_dfs(spark, queries[:-1], objects),
        F.col("k"),
        columns,
        SizeLimits(0),
    )
    expected = brute_force_search(queries[:-1], objects, bool(one_per))
    assert rows_of(hits_df, "query", "hit_rank", "id", "text", "distance") == expected
