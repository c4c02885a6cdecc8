"""Reports on past evaluation runs and their questions, built from the per-question score log."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.functions.metrics import METRICS
from passagelab.functions.scalars import finite, rounded, utc_day
from passagelab.operators.grouping import latest_per_key, salt
from passagelab.operators.judging import metric_means
from passagelab.operators.ordering import with_global_row_number, with_preceding_max
from passagelab.operators.parameters import best_config_by
from passagelab.operators.steps import TableWriter
from passagelab.sources.results import write_results
from passagelab.sources.tables import SCHEMAS

RUN_KEY = ["run_id", "config_id"]
SCORE_KEY = [*RUN_KEY, "question_id"]

# There are few question sets and many runs, so the join on question set is salted to avoid skew.
_SALT_BUCKETS_PER_SET = 64


def get_latest_scores(log: DataFrame) -> DataFrame:
    """Return the latest score per run and question, replacing NaN and infinity with null. Supports streaming."""
    latest = latest_per_key(log, SCORE_KEY, ["scored_at", "score_id"])
    return latest.withColumns(
        {metric: finite(metric) for metric in METRICS if metric in log.columns}
    )


def get_relevancy_scores(log: DataFrame) -> DataFrame:
    """Return the latest scores, dropping those with a null ``context_relevancy``."""
    return get_latest_scores(log.drop("context_precision")).where(
        F.isnotnull("context_relevancy")
    )


def summarize_runs(log: DataFrame) -> DataFrame:
    """Return each run's question counts, metric means and finish time."""
    return (
        get_latest_scores(log)
        .groupBy(*RUN_KEY)
        .agg(
            F.count("*").alias("n_questions"),
            F.count("context_relevancy").alias("n_scored"),
            *metric_means(),
            F.max("scored_at").alias("finished_at"),
        )
    )


@dataclass(frozen=True)
class RunMeansWriter(TableWriter):
    """Writes :func:`summarize_runs` output as CSV, optionally partitioned by UTC day, and reads it back."""

    consumes = SCHEMAS["run_scores"]

    path: str
    by_day: bool = False

    def write(self, table: DataFrame) -> DataFrame:
        means = summarize_runs(table)
        if not self.by_day:
            return write_results(means, self.path)
        return write_results(
            means.withColumn("day", utc_day("finished_at")), self.path, "day"
        ).drop("day")


def compute_best_score_history(runs: DataFrame) -> DataFrame:
    """Compute the running maximum relevancy over run summaries by finish time, and flag each new best."""
    score = F.col("context_relevancy")
    previous_best = F.col("best_before")
    columns = [*RUN_KEY, "finished_at", "context_relevancy"]
    return with_preceding_max(
        runs.select(*columns), ["finished_at", *RUN_KEY], score, "best_before"
    ).select(
        *columns,
        F.greatest(score, previous_best).alias("best_so_far"),
        (
            score.isNotNull()
            & (previous_best.isNull() | (rounded(score) > rounded(previous_best)))
        ).alias("is_record"),
    )


def join_scores_to_questions(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Label every question in the sets used by each run as ``scored``, ``failed`` or ``missing``."""
    run_sets = (
        log.join(questions, "question_id").select(*RUN_KEY, "question_set").distinct()
    )
    latest_scores = get_latest_scores(log.drop("context_precision"))
    status = (
        F.when(F.isnull("score_id"), "missing")
        .when(F.isnull("context_relevancy"), "failed")
        .otherwise("scored")
    )
    salted_questions = questions.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS_PER_SET - 1)))
    )
    return (
        run_sets.withColumn("piece", salt(*RUN_KEY) % _SALT_BUCKETS_PER_SET)
        .join(salted_questions, ["question_set", "piece"])
        .join(latest_scores, SCORE_KEY, "left")
        .select(*SCORE_KEY, "question", status.alias("status"), "context_relevancy")
    )


def rank_questions(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Rank all questions by ascending mean relevancy, and report the best-scoring config for each."""
    score = F.col("context_relevancy")
    per_question = (
        get_relevancy_scores(log)
        .groupBy("question_id", "config_id")
        .agg(
            F.count("*").alias("n"),
            F.count_if(score == 0).alias("zeros"),
            F.sum(score).alias("total"),
        )
        .withColumn("mean", F.col("total") / F.col("n"))
        .groupBy("question_id")
        .agg(
            F.sum("n").alias("n_scores"),
            F.sum("zeros").alias("n_zero"),
            (F.sum("total") / F.sum("n")).alias("mean_relevancy"),
            best_config_by("mean")["config_id"].alias("best_config_id"),
        )
    )
    question_stats = questions.select("question_id").join(
        per_question, "question_id", "left"
    )
    order_by = [rounded("mean_relevancy").asc_nulls_last(), F.col("question_id")]
    ranked = with_global_row_number(
        question_stats.fillna(0, ["n_scores", "n_zero"]), order_by, "place"
    )
    return ranked.withColumn("place", F.col("place").cast("int"))
