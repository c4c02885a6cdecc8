"""Test that streaming matches batch results regardless of micro-batch boundaries, ordering, replays and restarts."""

import random
from pathlib import Path

import pytest

from passagelab.operators.chunking import Chunking
from passagelab.plans.indexing import build_collection
from passagelab.queries import streams, streams_sql
from passagelab.sources.collections import Collection
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.tables import SCHEMAS
from passagelab.sources.versioned import VersionedTable
from passagelab.streaming.dashboards import track_daily_quality
from passagelab.streaming.indexing import index_changes
from passagelab.streaming.retrieval import match_responses
from passagelab.streaming.runner import run_available_now, read_stream
from tests.awkward_tables import VALID_BODIES, make_edge_case_tables, write_table
from tests.support import assert_same_rows, timestamp_at, rows_of, run_sql

STREAMED_TABLES = {
    "stream_index_changes": ["corpus_changes"],
    "stream_retrieve": ["search_requests"],
    "stream_match_responses": ["search_requests", "store_responses"],
    "stream_relevancy_daily": ["retrieved_contexts"],
    "stream_config_leaderboard": ["run_scores"],
}


def delete_last_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between the sink write and the stream commit."""
    last_commit = max(output_dir.glob("*checkpoint/commits/[0-9]*"))
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_restarts_and_batch_replay_do_not_change_result(spark, tmp_path, name):
    tables = make_edge_case_tables()
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    write_table(
        tables["stored_chunks"], "stored_chunks", source_dir / "stored_chunks.parquet"
    )
    shuffled = {
        table: random.Random(5).sample(tables[table], len(tables[table]))
        for table in STREAMED_TABLES[name]
    }
    for batch_id in range(3):
        for table, rows in shuffled.items():
            write_table(
                rows[batch_id::3],
                table,
                source_dir / f"{table}.parquet" / f"{batch_id}.parquet",
            )
        result_df = getattr(streams, name)(spark, str(source_dir), str(output_dir))
        assert_same_rows(
            result_df, run_sql(getattr(streams_sql, name.upper()), str(source_dir))
        )
        if batch_id == 1:
            delete_last_commit(output_dir)


def test_stream_applies_changes_to_batch_built_collection(spark, tmp_path):
    collection = Collection(spark, str(tmp_path))
    documents_df = create_local_dataframe(
        spark, [("1", "red fox den"), ("2", "rain")], "id string, text string"
    )
    build_collection(documents_df, collection, Chunking(8, 0))
    changes = [
        (1, 1, False, "moss", timestamp_at(0), timestamp_at(0)),
        (2, 3, False, "stone lamp", timestamp_at(0), timestamp_at(0)),
    ]
    write_table(changes, "corpus_changes", tmp_path / "changes" / "0.parquet")
    changes_df = read_stream(
        spark, str(tmp_path / "changes"), SCHEMAS["corpus_changes"]
    )
    run_available_now(
        spark, index_changes(changes_df, collection), str(tmp_path / "checkpoint")
    )
    text_by_id = dict(rows_of(collection.read(), "id", "text"))
    assert text_by_id == {"1_0": "moss", "2_0": "rain", "3_0": "stone", "3_1": "lamp"}


def test_dashboard_is_updated_after_each_micro_batch(spark, tmp_path):
    for i in range(2):
        row = (i, 1, "red fox", ["Red fox."] * i, None, timestamp_at(0))
        write_table([row], "retrieved_contexts", tmp_path / "contexts" / f"{i}.parquet")
    contexts_df = read_stream(
        spark,
        str(tmp_path / "contexts"),
        SCHEMAS["retrieved_contexts"],
        files_per_batch=1,
    )
    metrics_table = VersionedTable(spark, str(tmp_path / "figures"))
    run_available_now(
        spark,
        track_daily_quality(contexts_df, metrics_table),
        str(tmp_path / "checkpoint"),
    )
    assert metrics_table.version == 2
    assert rows_of(metrics_table.read()) == [(timestamp_at(0).date(), 2, 1, 0.5, 0.5)]


def test_watermark_evicts_old_requests_from_join_state(spark, tmp_path):
    matches_table = VersionedTable(spark, str(tmp_path / "matches"))
    batches = [
        (
            [
                (1, "c", "old", None, 2, timestamp_at(0), timestamp_at(0)),
                (2, "c", "new", None, 2, timestamp_at(9000), timestamp_at(0)),
            ],
            [(0, 9, timestamp_at(9000))],
        ),
        ([], [(1, 1, timestamp_at(1)), (2, 2, timestamp_at(9001))]),
    ]
    for batch_id, (requests, responses) in enumerate(batches):
        response_rows = [
            (response_id, request_id, VALID_BODIES[0], ts)
            for response_id, request_id, ts in responses
        ]
        write_table(
            requests,
            "search_requests",
            tmp_path / "search_requests" / f"{batch_id}.parquet",
        )
        write_table(
            response_rows,
            "store_responses",
            tmp_path / "store_responses" / f"{batch_id}.parquet",
        )
        stream_dfs = [
            read_stream(spark, str(tmp_path / table), SCHEMAS[table])
            for table in ("search_requests", "store_responses")
        ]
        run_available_now(
            spark,
            match_responses(*stream_dfs, matches_table, max_lateness="1 hour"),
            str(tmp_path / "checkpoint"),
        )
    assert rows_of(matches_table.read(), "question", "latency_us") == [
        ("new", 1_000_000)
    ]
