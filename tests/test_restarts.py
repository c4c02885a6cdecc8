"""Tests for restarts of interrupted jobs, idempotent reruns and incremental refreshes."""

import re
from pathlib import Path

import pytest

from passagelab.operators.changes import apply_changes
from passagelab.operators.chunking import Chunking
from passagelab.operators.embedding import HashedEmbedder, ModelEmbedder
from passagelab.plans.evaluation import judge_with_checkpoints
from passagelab.plans.indexing import (
    DocumentSource,
    build_collection,
    build_collection_in_stages,
    build_idf_weighted_collection,
    build_refreshable_collection,
    chunk_and_embed,
    refresh_collection,
    load_idf_embedder,
)
from passagelab.queries.evaluation import resume_evaluation
from passagelab.queries.evaluation_sql import UNINTERRUPTED_SCORES
from passagelab.sources.collections import Collection, EmbedderMismatchError
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.stages import Stages
from passagelab.sources.tables import Tables
from tests.awkward_tables import write_table
from tests.support import (
    RecordingJudge,
    assert_same_rows,
    timestamp_at,
    data_dir,
    get_physical_plan,
    rows_of,
    run_sql,
    settings,
    table,
)


@pytest.fixture
def start_indexing(spark, tmp_path):
    """Provide a function that runs the staged indexing job on a small source and returns the computed stages."""
    write_table([(1, "d", "red fox den")], "corpus", tmp_path / "source" / "a.parquet")

    def run_indexing(no_reuse=(), **options):
        stages = Stages(spark, str(tmp_path), "run", no_reuse)
        source = DocumentSource(str(tmp_path / "source"))
        build_collection_in_stages(
            source, stages, Collection(spark, str(tmp_path)), **options
        )
        return stages.computed

    return run_indexing


def test_restart_computes_only_missing_or_invalidated_stages(
    spark, tmp_path, start_indexing
):
    collection = Collection(spark, str(tmp_path))
    assert (
        start_indexing(stop_after="chunk") == ["load", "chunk"]
        and not collection.exists()
    )
    assert start_indexing() == ["embed"]
    assert start_indexing() == [] and collection.table.version == 1
    assert start_indexing(no_reuse=["embed"]) == ["embed"]
    assert start_indexing(chunking=Chunking(8, 0)) == ["chunk", "embed"]
    write_table([(2, "d", "rain")], "corpus", tmp_path / "source" / "b.parquet")
    assert start_indexing(chunking=Chunking(8, 0)) == ["load", "chunk", "embed"]
    assert rows_of(collection.read(), "id", "text") == [
        ("1_0", "red fox"),
        ("1_1", "den"),
        ("2_0", "rain"),
    ]


def test_failed_stage_is_not_marked_complete(spark, tmp_path, start_indexing):
    with pytest.raises(Exception, match="ZeroDivisionError"):
        start_indexing(embedder=ModelEmbedder("model", 1, lambda: 1 / 0))
    assert not Collection(spark, str(tmp_path)).exists()
    assert start_indexing(
        embedder=ModelEmbedder("model", 1, lambda: lambda texts: [[1.0]] * len(texts))
    ) == ["embed"]


def test_refresh_preserves_chunking_and_is_idempotent(spark, folder):
    collection = Collection(spark, folder)
    documents = create_local_dataframe(
        spark,
        [("1", "red fox den"), ("2", "rain"), ("3", "moss")],
        "id string, text string",
    )
    before = build_collection(documents, collection, Chunking(8, 0))
    edits = [
        (1, 1, False, "rain", timestamp_at(9), timestamp_at(0)),
        (2, 1, True, None, timestamp_at(0), timestamp_at(1)),
        (3, 2, True, "x", timestamp_at(0), timestamp_at(2)),
    ]
    changes = table(
        spark,
        "corpus_changes",
        [*edits, (4, 4, False, "red fox lamp", timestamp_at(0), timestamp_at(3))],
    )

    refreshed = refresh_collection(collection, changes)
    assert rows_of(refreshed, "id", "text", "reused") == [
        ("1_0", "rain", True),
        ("3_0", "moss", True),
        ("4_0", "red fox", True),
        ("4_1", "lamp", False),
    ]
    assert rows_of(refresh_collection(collection, changes).drop("reused")) == rows_of(
        refreshed.drop("reused")
    )
    assert rows_of(before, "id") == [("1_0",), ("1_1",), ("2_0",), ("3_0",)]
    with pytest.raises(EmbedderMismatchError):
        refresh_collection(collection, changes, HashedEmbedder(32))


def get_shuffled_paths(plan) -> set[str]:
    """Return the names of the data directories scanned below any Exchange node in a physical plan."""
    if "Exchange" in plan.nodeName():
        return set(re.findall(r"data-\w+", plan.toString()))
    return set().union(
        *(
            get_shuffled_paths(plan.children().apply(n))
            for n in range(plan.children().size())
        )
    )


def test_refresh_matches_full_rebuild_and_shuffles_only_changes(spark, folder):
    tables = Tables(spark, data_dir("sf0.01"))
    collection = Collection(spark, folder)
    changes = tables.read("corpus_changes")
    build_refreshable_collection(tables.documents(), collection, expected_bytes=0)
    base_dirs = {Path(path).name for path in collection.table.folders_in_use()}
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(
        spark, {**large_table_conf, "spark.sql.maxMetadataStringLength": "1000"}
    ):
        refreshed = refresh_collection(collection, changes)
        reopened = Collection(spark, folder).read()
        shuffled_dirs = [
            get_shuffled_paths(df._jdf.queryExecution().executedPlan())
            for df in (refreshed, reopened)
        ]
        assert (
            shuffled_dirs[1]
            and not base_dirs & (shuffled_dirs[0] | shuffled_dirs[1])
            and "SortMergeJoin" in get_physical_plan(reopened)
        )
        assert_same_rows(
            reopened, chunk_and_embed(apply_changes(tables.documents(), changes))
        )
        assert_same_rows(collection.by_document.merge(), refreshed.drop("reused"))
    assert not spark.catalog.listTables(pattern="passagelab*")


def test_idf_weights_are_reloaded_with_collection(spark, awkward_dir, folder):
    fitted = build_idf_weighted_collection(
        Tables(spark, awkward_dir).documents(), Collection(spark, folder)
    )
    assert load_idf_embedder(Collection(spark, folder)).name == fitted.name


def test_checkpointed_judging_scores_each_context_once_and_writes_means_on_completion(
    spark, awkward_dir, folder
):
    contexts = Tables(spark, awkward_dir).read("retrieved_contexts")
    judge = RecordingJudge()
    assert (
        judge_with_checkpoints(
            contexts, folder, judge, n_instalments=4, stop_after=1
        ).count()
        == 10
    )
    assert not Path(folder, "means").exists()
    final_rows = rows_of(
        judge_with_checkpoints(contexts, folder, judge, n_instalments=2)
    )
    files = sorted(Path(folder).rglob("*"))
    assert rows_of(judge_with_checkpoints(contexts, folder, judge)) == final_rows
    assert sorted(row.context_id for row in judge.seen) == list(range(40))
    assert sorted(Path(folder).rglob("*")) == files and list(
        Path(folder, "means").rglob("*.csv")
    )


def test_resumed_scores_match_uninterrupted_run(spark, tables_dir):
    scores = resume_evaluation(spark, tables_dir)
    assert_same_rows(
        scores.drop("pass_number"), run_sql(UNINTERRUPTED_SCORES, tables_dir)
    )
    assert {row.pass_number for row in scores.collect()} == {1, 2}
