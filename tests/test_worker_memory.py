"""Tests that Python worker memory usage stays bounded regardless of input row count."""

import gc
import tracemalloc
import weakref

import pyarrow as pa
from pyspark.sql.types import StructType

from passagelab.functions.token_batches import map_distinct_texts
from passagelab.operators.blocks import (
    GROUP,
    BlockComparison,
    SizeLimits,
    _merge_incrementally,
    compare_blocks,
    measure_side,
)
from passagelab.operators.chunking import chunks_of, split_text
from passagelab.operators.keywords import postings_of
from passagelab.operators.steps import DerivedColumn, apply_step


def collect_comparison_sizes(spark, n_left, n_right, limits):
    """Return the left and right row counts of each block comparison for one group in a single partition."""
    left_df, right_df = (
        spark.range(0, n, 1, 1).selectExpr(f"'all' AS {GROUP}", "id")
        for n in (n_left, n_right)
    )
    comparison = BlockComparison(
        prepare=len,
        compare=lambda left_count, block: [
            pa.table({"left": [left_count], "right": [len(block)]})
        ],
        schema=StructType.fromDDL("left bigint, right bigint"),
    )
    sizes = compare_blocks(
        measure_side(left_df, limits), right_df, comparison
    ).collect()
    assert sum(size.left * size.right for size in sizes) == n_left * n_right
    return sizes


def capture_partition_function(monkeypatch, df, operator):
    """Return the per-partition function that the operator passes to `mapInArrow`."""
    with monkeypatch.context() as patch:
        patch.setattr(type(df), "mapInArrow", lambda _, function, schema: function)
        return operator(df)


def test_broadcast_comparison_processes_large_partition_in_bounded_blocks(spark):
    assert (
        max(
            size.right
            for size in collect_comparison_sizes(spark, 10, 100_000, SizeLimits())
        )
        <= 20_000
    )


def test_postings_are_built_from_bounded_text_batches(spark, monkeypatch):
    build_postings = capture_partition_function(
        monkeypatch, spark.sql("SELECT '' AS id, '' AS text"), postings_of
    )
    batch = pa.record_batch(
        {"id": [str(n) for n in range(1000)], "text": ["some words " * 1000] * 1000}
    )
    batch_sizes = [postings.num_rows for postings in build_postings([batch])]
    assert sum(batch_sizes) == 2000 and max(batch_sizes) <= 400


def test_block_hits_are_merged_incrementally():
    merge_input_sizes = []

    def merge(hits):
        merge_input_sizes.append(hits.num_rows)
        return hits.sort_by("distance")[:1]

    block_hits = (
        pa.table({"distance": [abs(n - 30)], "text": ["a" * (1 << 20)]})
        for n in range(100)
    )
    [top_hit] = _merge_incrementally(block_hits, merge, SizeLimits().task_bytes)
    assert top_hit["distance"].to_pylist() == [0] and max(merge_input_sizes) <= 5


def test_split_text_does_not_materialize_full_batch_as_python_strings():
    text = ("a" * 400 + "\n\n") * 25
    texts, chunk_sizes, overlaps = (
        pa.array([value] * 3000) for value in (text, 512, 32)
    )
    tracemalloc.start()
    try:
        chunks = split_text.func(texts, chunk_sizes, overlaps)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        peak_bytes < texts.nbytes / 2
        and chunks.to_pylist() == [chunks_of(text, 512, 32)] * 3000
    )


def test_embedder_receives_bounded_text_batches():
    texts = pa.array([None, *(f"{n:010d}" * 1000 for n in range(1000))])
    batch_sizes = []
    assert (
        map_distinct_texts(texts, lambda batch: batch_sizes.append(len(batch)) or batch)
        == texts
    )
    assert max(batch_sizes) <= 250


def test_shuffled_blocks_are_compared_in_bounded_slices(spark):
    assert (
        max(map(max, collect_comparison_sizes(spark, 70_000, 100_000, SizeLimits(0))))
        <= 20_000
    )


def test_apply_step_bounds_batch_size_and_releases_processed_batches(
    spark, monkeypatch
):
    batch_refs, batch_sizes = [], []

    def to_uppercase(texts):
        batch_refs.append(weakref.ref(texts))
        batch_sizes.append(len(texts))
        return texts.str.upper()

    step = DerivedColumn(to_uppercase, "text string", "loud string")
    process_partition = capture_partition_function(
        monkeypatch,
        spark.sql("SELECT 0L AS id, '' AS text"),
        lambda df: apply_step(df, step),
    )
    batch = pa.record_batch(
        {
            "id": range(1000),
            "text": ["a" * 5000] * 1000,
            "_input_text": ["a" * 5000] * 1000,
        }
    )
    gc.disable()
    try:
        results = pa.Table.from_batches(process_partition([batch] * 3))
        assert all(batch_ref() is None for batch_ref in batch_refs)
    finally:
        gc.enable()
    assert results["id"].to_pylist() == [*range(1000)] * 3 and results[
        "loud"
    ].unique().to_pylist() == ["A" * 5000]
    assert max(batch_sizes) <= 500
