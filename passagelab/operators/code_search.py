"""Approximate nearest-neighbor search over product quantization (PQ) codes, decoded only in the scoring task.

Each code takes a few bytes, and a task decodes a bounded number at a time. A float32 matrix multiplication prunes
candidates that are too far from a query even with worst-case rounding error. The rest are scored with exact
integer-valued dot products, so the results are identical across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.learning.codes import Codebook
from passagelab.learning.kmeans import quantize_vectors
from passagelab.operators.blocks import (
    GROUP,
    BlockComparison,
    SizeLimits,
    compare_blocks,
)
from passagelab.operators.hits import (
    SearchColumns,
    hit_schema,
    measure_queries,
    rank_hits,
    with_search_group,
    prepare_queries,
)
from passagelab.operators.vector_blocks import (
    Hits,
    VectorBlock,
    best_hits,
    group_spans,
    prune_candidates,
    rank_similarities,
    hits_to_tables,
)

_SIMILARITIES_AT_ONCE = 1 << 21
_CODES_PER_BLOCK = 1 << 16
# Every query in a matrix multiplication is scored against the union of that batch's candidates.
_QUERIES_PER_PRODUCT = 32


def nearest_codes(
    queries: DataFrame,
    encoded_objects: DataFrame,
    codebook: Codebook,
    top_k: int | Column,
    columns: SearchColumns,
    limits: SizeLimits = SizeLimits(),
) -> DataFrame:
    """Return each query's ``top_k`` objects by ``distance`` to their decoded ``code``, with ``hit_rank``."""
    sized_queries = measure_queries(prepare_queries(queries, top_k, columns), limits)
    objects = with_search_group(
        encoded_objects, columns.within, str(codebook.dimension)
    ).select(GROUP, columns.object_id, "code")
    query_columns = [*columns.query, "top_k"]
    codewords = quantize_vectors(codebook.words)

    def search(query_block: VectorBlock, object_table: pa.Table) -> Iterator[Hits]:
        for group, object_span in group_spans(object_table).items():
            if query_span := query_block.groups.get(group):
                codes = np.frombuffer(
                    b"".join(object_table["code"][object_span].to_pylist()), np.uint8
                ).reshape(-1, len(codewords))
                for hits in _look_up(
                    query_block.unit_vectors(query_span),
                    query_block.rows["top_k"][query_span].to_numpy(),
                    codes,
                    codewords,
                ):
                    yield Hits(
                        query_span.start + hits.queries,
                        object_span.start + hits.objects,
                        hits.distances,
                    )

    def compare(query_block: VectorBlock, object_block: pa.Table) -> Iterator[pa.Table]:
        object_table = object_block.sort_by(
            [(GROUP, "ascending"), (columns.object_id, "ascending")]
        )
        return hits_to_tables(
            search(query_block, object_table),
            query_block.rows.select(query_columns),
            object_table.select([columns.object_id]),
        )

    comparison = BlockComparison(
        prepare=partial(VectorBlock, order=["top_k"]),
        compare=compare,
        schema=hit_schema(
            sized_queries.rows.select(*query_columns), objects.select(columns.object_id)
        ),
        merge=partial(best_hits, query=columns.query, tie_break=columns.tie_break),
        right_rows=_CODES_PER_BLOCK,
        bounds_pairs=True,
    )
    return rank_hits(
        compare_blocks(sized_queries, objects, comparison), F.col("top_k"), columns
    )


def _look_up(
    queries: np.ndarray, top_k: np.ndarray, codes: np.ndarray, codewords: np.ndarray
) -> Iterator[Hits]:
    norms = np.sqrt(
        np.square(codewords).sum(axis=2)[np.arange(len(codewords)), codes].sum(axis=1)
    ).clip(min=1)
    # The quantized values are integers that float32 represents exactly.
    decoded = codewords.astype(np.float32)[np.arange(len(codewords)), codes].reshape(
        len(codes), -1
    )
    unit_vectors = decoded / np.float32(norms)[:, None]
    positions = np.arange(len(codes))
    batch_size = max(1, min(_QUERIES_PER_PRODUCT, _SIMILARITIES_AT_ONCE // len(codes)))
    for start in range(0, len(queries), batch_size):
        query_batch = quantize_vectors(queries[start : start + batch_size])
        batch_top_k = top_k[start : start + batch_size]
        query_norms = np.sqrt(np.square(query_batch).sum(axis=1, keepdims=True))
        candidates = prune_candidates(
            np.float32(query_batch / query_norms),
            unit_vectors,
            positions,
            min(int(batch_top_k.max()), len(codes)),
        )
        hits = rank_similarities(
            query_batch
            @ decoded[candidates].astype(np.float64).T
            / norms[candidates]
            / query_norms,
            batch_top_k,
            candidates,
        )
        yield Hits(start + hits.queries, candidates[hits.objects], hits.distances)
