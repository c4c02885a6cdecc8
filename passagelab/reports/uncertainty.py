"""Score quantiles and confidence intervals for each config's mean."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.reports.configs import question_means
from passagelab.reports.runs import get_relevancy_scores
from passagelab.sources.scratch import materialize

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def compute_relevancy_quantiles(log: DataFrame) -> DataFrame:
    """Approximate the 10th, 50th and 90th percentiles of each config's scores with a mergeable sketch."""
    quantiles = F.percentile_approx(
        "context_relevancy", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY
    )
    return (
        get_relevancy_scores(log)
        .groupBy("config_id")
        .agg(
            F.count("*").alias("n_scores"),
            *(quantiles[i].alias(p) for i, p in enumerate(["p10", "p50", "p90"])),
        )
    )


def bootstrap_intervals(
    log: DataFrame,
    confidence: float = 0.95,
    n_resamples: int = 4000,
    stratum_size: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Compute a reproducible percentile-bootstrap confidence interval for each config's mean question score.

    Each config's questions are hashed into strata of about ``stratum_size`` that are resampled in separate
    tasks. Because the strata are random, summing their resamples approximates resampling all questions at once.
    """
    scores = materialize(question_means(log), "question-means")
    score_stats = scores.groupBy("config_id").agg(
        F.count("*").alias("n_questions"),
        F.min("score").alias("lowest"),
        F.max("score").alias("highest"),
    )
    score_stats = materialize(score_stats, "score-extents")
    stratum = F.pmod(
        F.xxhash64("question_id"), F.ceil(F.col("n_questions") / stratum_size)
    )

    def resample(questions: pa.Table) -> pa.Table:
        values = np.sort(questions["score"].to_numpy())
        config_id = questions["config_id"][0].as_py()
        stratum_id = questions["stratum"][0].as_py()
        rng = np.random.default_rng([seed, config_id % (1 << 64), stratum_id])
        samples = values[rng.integers(len(values), size=(n_resamples, len(values)))]
        # Resample 0 is the original sample.
        sums = np.append(values.sum(), samples.sum(axis=1))
        return pa.table(
            {
                "config_id": np.full(len(sums), config_id),
                "resample": np.arange(len(sums)),
                "total": sums,
            }
        )

    is_resample = F.col("resample") > 0
    tail_prob = (1 - confidence) / 2
    summary = (
        scores.join(score_stats, "config_id")
        .select("config_id", "score", stratum.alias("stratum"))
        .groupBy("config_id", "stratum")
        .applyInArrow(resample, "config_id bigint, resample bigint, total double")
        .groupBy("config_id", "resample")
        .agg(F.sum("total").alias("total"))
        .groupBy("config_id")
        .agg(
            F.max(F.when(~is_resample, F.col("total"))).alias("observed"),
            F.percentile_approx(
                F.when(is_resample, F.col("total")), [tail_prob, 1 - tail_prob]
            ).alias("bounds"),
        )
    )

    def to_clamped_mean(total: Column) -> Column:
        return F.least(
            F.greatest(total / F.col("n_questions"), F.col("lowest")), F.col("highest")
        )

    return summary.join(score_stats, "config_id").select(
        "config_id",
        "n_questions",
        to_clamped_mean(F.col("observed")).alias("context_relevancy"),
        to_clamped_mean(F.col("bounds")[0]).alias("lower_bound"),
        to_clamped_mean(F.col("bounds")[1]).alias("upper_bound"),
    )
