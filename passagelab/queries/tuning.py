"""Hyperparameter search jobs for improving retrieval quality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from passagelab.operators.parameters import PARAMETERS, offline_embedders
from passagelab.plans.guided_tuning import TRIALS_PER_STEP, run_bayesian_search
from passagelab.plans.trials import Trials
from passagelab.plans.tuning import (
    publish_best_config,
    run_successive_halving,
    search_greedily,
    search_grid,
)
from passagelab.sources.collections import Collection
from passagelab.sources.scratch import resolve_output_folder
from passagelab.sources.tables import Tables


def tune_parameter_grid(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and evaluate an index for each config in the parameter grid."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return search_grid(
        _build_trials(tables), tables.read("param_grid"), f"{folder}/grid"
    ).drop(*PARAMETERS)


def publish_best_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a grid search and publish the collection built with the best config."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return publish_best_config(
        _build_trials(tables),
        tables.read("param_grid"),
        Collection(spark, folder),
        f"{folder}/ranking",
    )


def greedy_parameter_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Search greedily from the defaults, changing one parameter at a time until the score stops improving."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return search_greedily(
        _build_trials(tables), tables.read("param_grid"), f"{folder}/evaluated"
    )


def successive_halving_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce judge calls by pruning the bottom half of the configs and doubling the question count each round."""
    tables = Tables(spark, data_dir)
    return run_successive_halving(_build_trials(tables), tables.read("param_grid"))


def model_guided_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials_per_step: Sequence[int] = TRIALS_PER_STEP,
) -> DataFrame:
    """Run a Bayesian search over parameter ranges within a trial budget, selecting new trials from earlier scores."""
    path = f"{resolve_output_folder(spark, output_dir)}/trials"
    return run_bayesian_search(
        _build_trials(Tables(spark, data_dir)), path, trials_per_step=trials_per_step
    )


def _build_trials(tables: Tables) -> Trials:
    return Trials(
        tables.documents(),
        tables.read("eval_questions"),
        offline_embedders(tables.read("word_vectors")),
    )
