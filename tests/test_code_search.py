"""Tests that searching product quantization codes in bounded blocks matches a brute-force search."""

import numpy as np

from passagelab.functions.matrices import normalize_rows
from passagelab.learning.codes import Codebook
from passagelab.learning.kmeans import quantize_vectors
from passagelab.operators import code_search
from passagelab.operators.blocks import SizeLimits
from passagelab.operators.hits import SearchColumns
from passagelab.sources.literals import create_local_dataframe
from tests.support import rows_of


def test_large_code_search_is_partitioned_and_matches_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(1)
    codewords = rng.uniform(-0.2, 0.2, (16, 256, 4))
    vectors = rng.normal(size=(40, 64)).astype(np.float32)
    queries = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "question_id int, embedding array<float>"
    )
    codes_df = spark.range(150_000).selectExpr(
        "id", "unhex(md5(string(id % 100000))) AS code"
    )
    candidate_counts = []
    original_rank = code_search.rank_hits
    monkeypatch.setattr(
        code_search,
        "rank_hits",
        lambda df, *args: candidate_counts.append(df.count())
        or original_rank(df, *args),
    )
    hits = code_search.nearest_codes(
        queries, codes_df, Codebook(codewords), 5, SearchColumns(), SizeLimits(0)
    )

    codes = np.frombuffer(
        b"".join(code for _, code in rows_of(codes_df)), np.uint8
    ).reshape(-1, 16)
    decoded = normalize_rows(
        quantize_vectors(codewords)[np.arange(16), codes].reshape(-1, 64)
    )
    distances = (
        1
        - normalize_rows(quantize_vectors(normalize_rows(vectors.astype(np.float64))))
        @ decoded.T
    ).round(9)
    assert rows_of(hits, "question_id", "hit_rank", "id", "distance") == [
        (question_id, rank, hit_id, row[hit_id])
        for question_id, row in enumerate(distances)
        for rank, hit_id in enumerate(np.argsort(row, kind="stable")[:5], 1)
    ]
    assert candidate_counts == [3 * 40 * 5]
