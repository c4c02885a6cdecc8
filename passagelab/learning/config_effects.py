"""Predict scores for unevaluated configs using an additive model fitted on the evaluated ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from passagelab.functions.scalars import coalesce_zero
from passagelab.operators.parameters import PARAMETERS
from passagelab.sources.literals import collect_settings, create_local_dataframe
from passagelab.sources.scratch import materialize

_INTERCEPT = "intercept"
_SOLVER_TOLERANCE = 1e-14


def predict_scores(
    scores_df: DataFrame, configs_df: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Return ``n_scores`` and ``predicted_relevancy`` per config, using ridge regression on its parameter values.

    Each row of ``scores_df`` has a ``config_id`` and a ``context_relevancy``. Spark aggregates them to a count and
    a sum per config, which are sufficient statistics for the fit.
    """
    totals_df = scores_df.groupBy("config_id").agg(
        F.count("*").alias("n"), F.sum("context_relevancy").alias("total")
    )
    features_df = configs_df.join(totals_df, "config_id", "left").select(
        "config_id",
        coalesce_zero("n").alias("n_scores"),
        "total",
        _regression_terms().alias("terms"),
    )
    materialized_df = materialize(features_df, "config-totals")
    coefficients = _solve_normal_equations(
        collect_settings(materialized_df.where(F.col("n_scores") > 0)), penalty
    )
    effects_df = create_local_dataframe(
        configs_df.sparkSession, coefficients.items(), "term string, effect double"
    )
    # Sum each config's five effects in sorted order so that identical configs get exactly equal predictions.
    prediction = F.when(
        F.size("effects") > 0,
        F.aggregate("effects", F.lit(0.0), lambda acc, x: acc + x),
    )
    return (
        materialized_df.withColumn("term", F.explode("terms"))
        .join(effects_df, "term", "left")
        .groupBy("config_id", "n_scores")
        .agg(F.sort_array(F.collect_list("effect")).alias("effects"))
        .select("config_id", "n_scores", prediction.alias("predicted_relevancy"))
    )


def _regression_terms() -> Column:
    values = [
        F.concat(F.lit(f"{name}="), F.col(name).cast("string")) for name in PARAMETERS
    ]
    return F.array(F.lit(_INTERCEPT), *values)


def _solve_normal_equations(
    scored_configs: list[Row], penalty: float
) -> dict[str, float]:
    """Solve the normal equations by preconditioned conjugate gradients, with memory linear in the number of configs."""
    if not scored_configs:
        return {}
    _, counts, totals, terms = map(np.array, zip(*sorted(scored_configs)))
    term_names, term_ids = np.unique(terms.ravel(), return_inverse=True)
    penalties = np.where(term_names == _INTERCEPT, 0.0, penalty)

    def sum_per_term(config_values: np.ndarray) -> np.ndarray:
        return np.bincount(term_ids, np.repeat(config_values, terms.shape[1]))

    diagonal = sum_per_term(counts) + penalties
    residual = sum_per_term(totals)
    effects = np.zeros(len(term_names))
    direction = residual / diagonal
    error = initial_error = residual @ direction
    while error > _SOLVER_TOLERANCE**2 * initial_error:
        matvec = (
            sum_per_term(counts * direction[term_ids].reshape(terms.shape).sum(axis=1))
            + penalties * direction
        )
        step_size = error / (direction @ matvec)
        effects = effects + step_size * direction
        residual = residual - step_size * matvec
        error, prev_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / prev_error * direction
    return dict(zip(term_names.tolist(), effects.tolist()))
