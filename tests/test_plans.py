"""Tests for physical plan structure, which determines how jobs scale to large data."""

import pytest

from passagelab.clients.models import UNIT_HASHED, select_model
from passagelab.queries import history, indexing, judging, retrieval, store
from passagelab.sources.tables import Tables
from tests.support import data_dir, get_physical_plan


def test_retrieval_chunks_and_embeds_once_and_shuffles_only_hits(spark, awkward_dir):
    search_input_plan = get_physical_plan(
        retrieval.retrieve_chunks(spark, awkward_dir)
    ).partition("MapInArrow")[2]
    assert (
        search_input_plan.count("split_text("),
        search_input_plan.count("hash_tokens("),
    ) == (1, 1)
    assert "Exchange" not in search_input_plan


def test_filtering_on_embedding_does_not_run_model_twice(spark, awkward_dir):
    embedded = select_model("builtin", UNIT_HASHED, 8).embed(
        Tables(spark, awkward_dir).documents()
    )
    assert (
        get_physical_plan(embedded.where("embedding[0] > 0")).count("run_model(") == 1
    )


@pytest.mark.parametrize("job", [judging.context_relevancy, judging.context_precision])
def test_lexical_judging_prunes_columns_and_avoids_python_udfs_and_shuffles(
    spark, awkward_dir, job
):
    plan = get_physical_plan(job(spark, awkward_dir))
    assert not any(
        fragment in plan for fragment in ("Python", "Exchange", "human_labels")
    )
    assert plan.count("array_intersect") == 1


@pytest.mark.parametrize("job", [store.reconcile_store, store.store_health_daily])
def test_reports_prune_unused_embedding_column(spark, awkward_dir, job):
    assert "embedding" not in get_physical_plan(job(spark, awkward_dir))


def test_latest_scores_use_map_side_aggregation(spark, awkward_dir):
    plan = get_physical_plan(history.score_quantiles(spark, awkward_dir))
    assert "partial_max_by" in plan and "Window" not in plan


def test_single_row_group_is_repartitioned_only_for_large_input_on_multiple_cores(
    spark, awkward_dir
):
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert (
        "RoundRobin"
        in get_physical_plan(indexing.chunk_documents(spark, data_dir("sf0.1")))
    ) == has_multiple_cores
    assert "Exchange" not in get_physical_plan(
        indexing.chunk_documents(spark, awkward_dir)
    )
