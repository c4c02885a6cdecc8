"""Compare parameter configurations using the scores of their past runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagelab.functions.metrics import METRICS
from passagelab.functions.scalars import coalesce_zero, rounded
from passagelab.operators.dominance import count_dominating
from passagelab.operators.judging import metric_means
from passagelab.operators.parameters import (
    PARAMETERS,
    Parameters,
    baseline_id,
    best_config_by,
    with_logged_config_ranks,
    with_config_ranks,
)
from passagelab.reports.runs import get_latest_scores, get_relevancy_scores
from passagelab.sources.scratch import materialize

# Per-question score differences within this tolerance count as ties.
_MIN_GAIN = 1e-6
_EFFECT_DECIMALS = 12
_PARETO_OBJECTIVES = ["relevancy", "precision", "thrift"]


def config_means(log: DataFrame, grid: DataFrame) -> DataFrame:
    """Add each config's run count and metric means, pooled across its runs, to the grid."""
    config_stats = (
        get_latest_scores(log)
        .groupBy("config_id")
        .agg(F.count_distinct("run_id").alias("n_runs"), *metric_means())
    )
    return grid.join(config_stats, "config_id", "left").fillna(0, ["n_runs"])


def question_means(log: DataFrame) -> DataFrame:
    """Return the mean relevancy across runs as ``score`` for each config and question."""
    return (
        get_relevancy_scores(log)
        .groupBy("config_id", "question_id")
        .agg(F.avg("context_relevancy").alias("score"))
    )


def rank_configs(log: DataFrame, grid: DataFrame) -> DataFrame:
    """Rank the grid's configs by relevancy, storing the rank in ``place``.

    Precision is also reported because relevancy is a ratio and favours small contexts.
    """
    ranked = with_config_ranks(
        config_means(log, grid).select("config_id", "n_runs", *METRICS)
    )
    return ranked.withColumn(
        "is_best", (F.col("place") == 1) & F.isnotnull("context_relevancy")
    )


def compute_gains_over_baseline(
    log: DataFrame, grid: DataFrame, baseline: Parameters = Parameters()
) -> DataFrame:
    """Run a paired comparison of every other config against the baseline on the questions both scored."""
    scores = materialize(question_means(log), "question-means")
    is_baseline = F.col("config_id") == baseline_id(grid, baseline)
    baseline_scores = scores.where(is_baseline).select(
        "question_id", F.col("score").alias("standard")
    )
    gain = F.col("score") - F.col("standard")
    return (
        scores.where(~is_baseline)
        .join(baseline_scores, "question_id")
        .groupBy("config_id")
        .agg(
            F.count("*").alias("n_questions"),
            F.count_if(gain > _MIN_GAIN).alias("n_better"),
            F.count_if(gain < -_MIN_GAIN).alias("n_worse"),
            F.avg(gain).alias("mean_gain"),
            (F.stddev_samp(gain) / F.sqrt(F.count("*"))).alias("std_error"),
        )
    )


def compute_parameter_effects(log: DataFrame, grid: DataFrame) -> DataFrame:
    """Compare the mean config score for each parameter value with the mean of all scored configs."""
    means = (
        get_relevancy_scores(log)
        .groupBy("config_id")
        .agg(F.avg("context_relevancy").alias("score"))
    )
    scored_configs = materialize(grid.join(means, "config_id"), "config-means")
    overall_mean = scored_configs.agg(F.avg("score")).scalar()
    return (
        scored_configs.select(
            "score", *(F.col(name).cast("string") for name in PARAMETERS)
        )
        .unpivot("score", PARAMETERS, "parameter_name", "parameter_value")
        .where(F.isnotnull("parameter_value"))
        .groupBy("parameter_name", "parameter_value")
        .agg(
            F.count("*").alias("n_configs"),
            F.avg("score").alias("mean_relevancy"),
            F.max("score").alias("best_relevancy"),
        )
        .withColumn(
            "effect", F.round(F.col("mean_relevancy") - overall_mean, _EFFECT_DECIMALS)
        )
    )


def compute_pareto_front(log: DataFrame, grid: DataFrame) -> DataFrame:
    """For each scored config, count the configs that Pareto-dominate it on both metrics and context size."""
    budget = (F.col("chunk_size").cast("bigint") * F.col("top_k")).alias(
        "context_budget"
    )
    configs = materialize(
        config_means(log, grid).select("config_id", *METRICS, budget).dropna(),
        "config-means",
    )
    objectives = configs.withColumns(
        dict(
            zip(_PARETO_OBJECTIVES, [*map(rounded, METRICS), -F.col("context_budget")])
        )
    )
    return objectives.join(
        count_dominating(objectives, _PARETO_OBJECTIVES), _PARETO_OBJECTIVES
    ).select(
        *configs.columns,
        F.col("n_dominating").cast("int"),
        (F.col("n_dominating") == 0).alias("on_front"),
    )


def cross_validate_config_selection(log: DataFrame, questions: DataFrame) -> DataFrame:
    """Hold out each question set, select the best config on the rest and evaluate it on the held-out set."""
    set_totals = materialize(
        get_relevancy_scores(log)
        .join(questions, "question_id")
        .groupBy("config_id", "question_set")
        .agg(F.sum("context_relevancy").alias("total"), F.count("*").alias("n")),
        "config-set-totals",
    )
    set_means = set_totals.select(
        "question_set",
        "config_id",
        (F.col("total") / F.col("n")).alias("held_out_relevancy"),
    )
    question_sets = questions.select("question_set").distinct()
    candidates = _leave_one_set_out_means(set_totals).unionByName(
        _best_config_absent_from_set(set_totals, question_sets)
    )
    selected_configs = candidates.groupBy("question_set").agg(
        best_config_by("tuned_relevancy").alias("choice")
    )
    best_scores = set_means.groupBy("question_set").agg(
        F.max("held_out_relevancy").alias("best_relevancy")
    )
    return (
        question_sets.join(
            selected_configs.select("question_set", "choice.*"), "question_set", "left"
        )
        .join(set_means, ["question_set", "config_id"], "left")
        .join(best_scores, "question_set", "left")
    )


def _leave_one_set_out_means(set_totals: DataFrame) -> DataFrame:
    # Sum the preceding and following sets: subtracting the held-out set would leak its rounding error.
    def sum_other_sets(column: str) -> Column:
        window = Window.partitionBy("config_id").rowsBetween(
            Window.unboundedPreceding, -1
        )
        preceding, following = (
            F.sum(column).over(window.orderBy(order("question_set")))
            for order in (F.asc, F.desc)
        )
        return coalesce_zero(preceding) + coalesce_zero(following)

    mean = F.try_divide(sum_other_sets("total"), sum_other_sets("n"))
    return set_totals.select("question_set", "config_id", mean.alias("tuned_relevancy"))


def _best_config_absent_from_set(
    set_totals: DataFrame, question_sets: DataFrame
) -> DataFrame:
    """Return the best config with no scores on each set: the first gap in the overall ranks of the set's configs.

    Configs with no scores on a set are compared by their overall mean, so only the best one can be selected.
    """
    means = set_totals.groupBy("config_id").agg(
        (F.sum("total") / F.sum("n")).alias("context_relevancy")
    )
    overall_ranks = with_logged_config_ranks(means)
    rank_in_set = F.row_number().over(
        Window.partitionBy("question_set").orderBy("place")
    )
    prefix_lengths = (
        set_totals.join(overall_ranks, "config_id")
        .withColumn("is_leading", rank_in_set == F.col("place"))
        .groupBy("question_set")
        .agg(F.count_if("is_leading").alias("n_leading"))
    )
    first_gaps = question_sets.join(prefix_lengths, "question_set", "left").withColumn(
        "place", coalesce_zero("n_leading") + 1
    )
    return first_gaps.join(overall_ranks, "place").select(
        "question_set", "config_id", F.col("context_relevancy").alias("tuned_relevancy")
    )
