"""Streaming quality metrics computed from retrieved contexts and scores.

Neither stream has a watermark: late rows always count towards their own day or run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from passagelab.functions.scalars import utc_day
from passagelab.operators.judging import (
    LexicalJudge,
    count_without_chunks,
    metric_means,
)
from passagelab.operators.parameters import with_logged_config_ranks
from passagelab.reports.runs import SCORE_KEY, get_latest_scores
from passagelab.sources.keyed import KeyedTable
from passagelab.sources.scratch import materialize
from passagelab.sources.versioned import Properties, VersionedTable
from passagelab.streaming.runner import make_idempotent_batch_writer


def track_daily_quality(
    contexts: DataFrame,
    metrics_table: VersionedTable,
    judge: LexicalJudge = LexicalJudge(),
) -> DataStreamWriter:
    """Score incoming contexts and maintain one row per UTC day in both ``metrics_table`` and the state store."""
    daily_metrics = (
        judge.score(contexts)
        .groupBy(utc_day("retrieved_at").alias("retrieved_day"))
        .agg(
            F.count("*").alias("n_contexts"),
            count_without_chunks().alias("n_without_chunks"),
            *metric_means(),
        )
    )
    return daily_metrics.writeStream.outputMode("complete").foreachBatch(
        make_idempotent_batch_writer(metrics_table, metrics_table.replace)
    )


def track_leaderboard(
    scores: DataFrame, leaderboard: VersionedTable
) -> DataStreamWriter:
    """Maintain one row per config in ``leaderboard`` from a stream of new and corrected scores.

    The stream tracks each question's latest score. A micro-batch contains only the scores that changed, and
    only the affected configs are re-aggregated.
    """

    def rank_batch(batch: DataFrame, properties: Properties) -> None:
        changed_scores = materialize(batch, "changed-scores")
        affected_configs = changed_scores.select("config_id").distinct()
        config_metrics = (
            KeyedTable(
                VersionedTable(
                    batch.sparkSession, f"{leaderboard.path}/current-scores"
                ),
                SCORE_KEY,
            )
            .upsert(changed_scores, changed_scores.select(*SCORE_KEY))
            .join(affected_configs, "config_id", "left_semi")
            .groupBy("config_id")
            .agg(
                F.count_distinct("run_id").alias("n_runs"),
                F.count("context_relevancy").alias("n_scored"),
                *metric_means(["context_relevancy"]),
            )
        )
        if leaderboard.exists():
            config_metrics = config_metrics.unionByName(
                leaderboard.read()
                .drop("place")
                .join(affected_configs, "config_id", "left_anti")
            )
        leaderboard.replace(
            with_logged_config_ranks(materialize(config_metrics, "standings")),
            properties,
        )

    latest_scores = get_latest_scores(scores.drop("context_precision")).select(
        *SCORE_KEY, "context_relevancy"
    )
    return latest_scores.writeStream.outputMode("update").foreachBatch(
        make_idempotent_batch_writer(leaderboard, rank_batch)
    )
