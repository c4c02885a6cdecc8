"""Analyse the scores of past evaluation runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from passagelab.learning.config_effects import predict_scores
from passagelab.operators.parameters import is_valid_config
from passagelab.operators.steps import apply_writer
from passagelab.reports.configs import (
    cross_validate_config_selection,
    compute_parameter_effects,
    compute_gains_over_baseline,
    compute_pareto_front,
    rank_configs,
)
from passagelab.reports.runs import (
    RunMeansWriter,
    compute_best_score_history,
    rank_questions,
    get_relevancy_scores,
    join_scores_to_questions,
)
from passagelab.reports.uncertainty import (
    bootstrap_intervals,
    compute_relevancy_quantiles,
)
from passagelab.sources.scratch import resolve_output_folder
from passagelab.sources.tables import Tables


def run_means(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each run's mean scores and write them as CSV with a table-level writer."""
    writer = RunMeansWriter(f"{resolve_output_folder(spark, output_dir)}/means")
    return apply_writer(Tables(spark, data_dir).read("run_scores"), writer)


def results_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all run results as CSV by day, and compute the best score over time from the archive."""
    writer = RunMeansWriter(
        f"{resolve_output_folder(spark, output_dir)}/history", by_day=True
    )
    return compute_best_score_history(
        apply_writer(Tables(spark, data_dir).read("run_scores"), writer)
    )


def attach_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's scores to the questions, flagging those that failed or were never evaluated."""
    tables = Tables(spark, data_dir)
    return join_scores_to_questions(
        tables.read("run_scores"), tables.read("eval_questions")
    )


def hardest_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank questions from lowest to highest score, with the best config for each."""
    tables = Tables(spark, data_dir)
    return rank_questions(tables.read("run_scores"), tables.read("eval_questions"))


def best_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the parameter sets by all their past scores and flag the best one."""
    tables = Tables(spark, data_dir)
    return rank_configs(tables.read("run_scores"), tables.read("param_grid"))


def compare_with_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each parameter set's gain over the default on their shared questions, with its standard error."""
    tables = Tables(spark, data_dir)
    return compute_gains_over_baseline(
        tables.read("run_scores"), tables.read("param_grid")
    )


def parameter_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which values of chunk size, overlap, model and top_k are associated with higher scores."""
    tables = Tables(spark, data_dir)
    return compute_parameter_effects(
        tables.read("run_scores"), tables.read("param_grid")
    )


def pareto_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the Pareto-optimal parameter sets for relevancy, precision and context size."""
    tables = Tables(spark, data_dir)
    return compute_pareto_front(tables.read("run_scores"), tables.read("param_grid"))


def held_out_config_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check tuning for overfitting: select parameters with one question set held out, then score them on that set."""
    tables = Tables(spark, data_dir)
    return cross_validate_config_selection(
        tables.read("run_scores"), tables.read("eval_questions")
    )


def score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score quantiles per parameter set to show the spread that the mean does not capture."""
    return compute_relevancy_quantiles(Tables(spark, data_dir).read("run_scores"))


def bootstrap_config_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each parameter set's score, to separate gains from sampling noise."""
    return bootstrap_intervals(Tables(spark, data_dir).read("run_scores"))


def predict_config_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the score of each valid parameter set, to prioritise those not yet evaluated."""
    tables = Tables(spark, data_dir)
    valid_configs = tables.read("param_grid").where(is_valid_config())
    return predict_scores(
        get_relevancy_scores(tables.read("run_scores")), valid_configs
    )
