"""Run the streaming jobs over all currently available data.

When rerun with the same ``output_dir``, each job resumes from its checkpoint and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passagelab.sources.collections import Collection
from passagelab.sources.scratch import resolve_output_folder
from passagelab.sources.tables import SCHEMAS, Tables
from passagelab.sources.versioned import VersionedTable
from passagelab.streaming.dashboards import track_daily_quality, track_leaderboard
from passagelab.streaming.indexing import index_changes
from passagelab.streaming.retrieval import answer_requests, match_responses
from passagelab.streaming.runner import run_available_now, read_stream


def stream_index_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply streamed upserts and deletes to the collection and return its current contents."""
    folder = resolve_output_folder(spark, output_dir)
    changes = _read_table_stream(spark, data_dir, "corpus_changes")
    collection = Collection(spark, folder)
    run_available_now(
        spark, index_changes(changes, collection), f"{folder}/changes-checkpoint"
    )
    return collection.read().select(
        "id", "original_document_id", "text", "embedding", "change_id"
    )


def stream_retrieve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrieve passages from the stored collections for each streamed request."""
    results_table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/answers"
    )
    objects = Tables(spark, data_dir).read("stored_chunks", spread=True)
    requests = _read_table_stream(spark, data_dir, "search_requests")
    run_available_now(
        spark,
        answer_requests(requests, objects, results_table),
        _checkpoint(results_table),
    )
    return results_table.read()


def stream_match_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join requests to valid responses received within one minute, producing input for a judge."""
    matches_table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/matches"
    )
    requests = _read_table_stream(spark, data_dir, "search_requests")
    responses = _read_table_stream(spark, data_dir, "store_responses")
    run_available_now(
        spark,
        match_responses(requests, responses, matches_table),
        _checkpoint(matches_table),
    )
    return matches_table.read()


def stream_relevancy_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score streamed contexts and aggregate daily quality metrics for a dashboard."""
    metrics_table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/daily-quality"
    )
    run_available_now(
        spark,
        track_daily_quality(
            _read_table_stream(spark, data_dir, "retrieved_contexts"), metrics_table
        ),
        _checkpoint(metrics_table),
    )
    return metrics_table.read()


def stream_config_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the config leaderboard from streamed scores and score corrections."""
    leaderboard_table = VersionedTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/leaderboard"
    )
    run_available_now(
        spark,
        track_leaderboard(
            _read_table_stream(spark, data_dir, "run_scores"), leaderboard_table
        ),
        _checkpoint(leaderboard_table),
    )
    return leaderboard_table.read()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(spark, Tables(spark, data_dir).path(name), SCHEMAS[name])


def _checkpoint(table: VersionedTable) -> str:
    return f"{table.path}-checkpoint"
