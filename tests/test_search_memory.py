"""Test that a search task keeps only one block and its running top-k hits in memory, regardless of block count."""

import tracemalloc
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.types import StructType

from passagelab.functions.matrices import to_matrix, to_vectors, normalize_rows
from passagelab.operators.blocks import GROUP, SizeLimits, measure_side
from passagelab.operators.hits import SearchColumns, hit_comparison
from passagelab.operators.quantiser import map_with_centroids
from passagelab.operators.search import _with_object_counts


def make_vector_rows(n, seed, **columns):
    """Build an Arrow table of ``n`` random vectors in a single search group."""
    vectors = to_vectors(
        np.random.default_rng(seed).normal(size=(n, 64)).astype(np.float32)
    )
    return pa.table(
        {GROUP: ["all"] * n, "scope": ["all"] * n, "embedding": vectors, **columns}
    )


def make_query_rows(n, top_k):
    return make_vector_rows(
        n, 1000, question_id=np.arange(n), top_k=np.full(n, top_k, np.int32)
    )


def make_object_rows(n, block_id=0, text="text"):
    return make_vector_rows(
        n, block_id, id=block_id * n + np.arange(n), text=[text] * n
    )


def measure_arrow_memory(func):
    """Call ``func`` and return its result and the net bytes allocated by Arrow."""
    bytes_before = pa.total_allocated_bytes()
    result = func()
    return result, pa.total_allocated_bytes() - bytes_before


def measure_peak_memory(func):
    """Call ``func`` and return its result and the peak NumPy and Python memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@pytest.fixture
def search(spark):
    queries_df, index_df = map(
        spark.createDataFrame, (make_query_rows(1, 1), make_object_rows(1))
    )
    return hit_comparison(
        SimpleNamespace(rows=queries_df), index_df, SearchColumns(within=["scope"])
    )


def test_search_with_counts_emits_bounded_batches_and_merges_to_one_count(search):
    search_with_counts = _with_object_counts(search, ["scope"])
    query_state = search_with_counts.prepare(make_query_rows(1000, 20))
    batches = [
        batch
        for block_id in range(5)
        for batch in search_with_counts.compare(
            query_state, make_object_rows(100, block_id)
        )
    ]
    merged = search_with_counts.merge(pa.concat_tables(batches))
    assert max(map(len, batches)) <= 5000
    assert (
        merged["n_objects"].drop_null().to_pylist() == [500]
        and merged.num_rows == 20_001
    )


def test_later_blocks_emit_only_top_k_candidates(search):
    queries = make_query_rows(50, 10)
    blocks = [make_object_rows(200, block_id) for block_id in range(40)]
    query_state = search.prepare(queries)
    candidates = pa.concat_tables(
        batch for block in blocks for batch in search.compare(query_state, block)
    )
    expected = pa.concat_tables(
        search.compare(search.prepare(queries), pa.concat_tables(blocks))
    )
    sort_keys = [("question_id", "ascending"), ("id", "ascending")]
    assert search.merge(candidates).sort_by(sort_keys) == expected.sort_by(sort_keys)
    assert candidates.num_rows <= 6 * expected.num_rows


def test_ties_are_broken_by_lowest_id_across_blocks(search):
    query_state = search.prepare(make_query_rows(1, 2))
    blocks = [
        make_vector_rows(1, 0, id=[object_id], text=["copy"])
        for object_id in (9, 8, 7, 1)
    ]
    candidates = pa.concat_tables(
        batch for block in blocks for batch in search.compare(query_state, block)
    )
    assert sorted(search.merge(candidates)["id"].to_pylist()) == [1, 7]


def test_text_is_copied_only_for_hits(search):
    block = pa.concat_tables(
        make_object_rows(1000, block_id, str(block_id) * 5000) for block_id in (1, 0)
    )
    query_state = search.prepare(make_query_rows(10, 2))
    batches, arrow_bytes = measure_arrow_memory(
        lambda: search.compare(query_state, block)
    )
    hits = pa.concat_tables(batches).to_pylist()
    assert len(hits) == 20 and all(
        hit["text"] == str(hit["id"] // 1000) * 5000 for hit in hits
    )
    assert arrow_bytes < block.nbytes / 10


def test_peak_memory_is_bounded_for_large_top_k_on_full_block(search):
    query_state = search.prepare(make_query_rows(200, 25))
    block = make_object_rows(20_000)
    hits, peak_bytes = measure_peak_memory(
        lambda: pa.concat_tables(search.compare(query_state, block))
    )
    assert hits.num_rows == 5000 and peak_bytes < 4.5 * block["embedding"].nbytes


def test_large_query_matrix_is_not_copied_or_upcast_in_full(search):
    queries = make_query_rows(100_000, 1)
    (query_state, arrow_bytes), prepare_peak = measure_peak_memory(
        lambda: measure_arrow_memory(lambda: search.prepare(queries))
    )
    hits, compare_peak = measure_peak_memory(
        lambda: pa.concat_tables(search.compare(query_state, make_object_rows(10)))
    )
    similarities = (
        to_matrix(queries["embedding"])
        @ normalize_rows(to_matrix(make_object_rows(10)["embedding"])).T
    )
    assert (
        hits.sort_by("question_id")["id"].to_pylist()
        == similarities.argmax(axis=1).tolist()
    )
    assert max(arrow_bytes, prepare_peak, compare_peak) < queries.nbytes / 2


def test_batch_size_is_bounded_with_few_centroids(spark):
    vectors_df = spark.range(0, 20_000, 1, 1).selectExpr(
        f"'all' AS {GROUP}", "id AS cell", "array(1F, 2F) AS embedding"
    )
    centroids = measure_side(vectors_df.where("cell < 3"), SizeLimits())
    counts_df = map_with_centroids(
        centroids,
        vectors_df,
        lambda *args: pa.table({"n": [len(args[-1])]}),
        StructType(),
        "n int",
    )
    batch_sizes = [row.n for row in counts_df.collect()]
    assert sum(batch_sizes) == 20_000 and max(batch_sizes) <= 2500
