"""Test that fused chunking and embedding produces the same ids and vectors as running the steps separately."""

from passagelab.operators.chunk_vectors import chunk_vectors
from passagelab.operators.chunking import Chunking
from passagelab.operators.embedding import HashedEmbedder
from passagelab.plans.indexing import chunk_and_embed
from passagelab.sources.literals import create_local_dataframe
from tests.support import get_physical_plan, rows_of


def test_single_fused_pass_matches_stepwise_vectors_for_edge_case_and_long_texts(spark):
    texts = [
        None,
        "",
        " \n",
        "?!",
        "Twice twice",
        "Twice twice",
        "é" * 99,
        " ".join(f"w{n}" for n in range(20_000)),
    ]
    rows = [*((str(n), text) for n, text in enumerate(texts)), (None, "unnamed")]
    args = (
        create_local_dataframe(spark, rows, "id string, text string"),
        Chunking(24, 8),
        HashedEmbedder(16),
    )
    stepwise_df = chunk_and_embed(*args)
    fused_df = chunk_vectors(*args)
    assert get_physical_plan(fused_df).count(
        "MapInArrow"
    ) == 1 and "EvalPython" not in get_physical_plan(fused_df)
    assert rows_of(fused_df) == rows_of(stepwise_df, "id", "embedding")
