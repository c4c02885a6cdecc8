"""Tune parameters over ranges of values using Bayesian optimisation.

A Gaussian process fitted to the completed trials predicts the score and uncertainty of unevaluated candidates.
The most promising candidates run next, in small batches so that they share a corpus scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from passagelab.functions.scalars import coalesce_zero, rounded
from passagelab.operators.parameters import PARAMETERS, Parameters, with_config_ranks
from passagelab.plans.trials import Trials
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.results import write_results

# Five initial space-filling trials, then two model-guided steps. Each trial requires an index build.
TRIALS_PER_STEP = (5, 2, 2)

_TRIAL_SCHEMA = (
    "config_id bigint, step int, chunk_size int, chunk_overlap int, embed_model string, top_k int, "
    "predicted_relevancy double"
)
_N_CANDIDATES = 2000
_LENGTH_SCALE = 0.6
_NOISE = 1e-2
# Number of standard deviations added to the predicted mean in the upper confidence bound (UCB).
_EXPLORATION = 1.0


@dataclass(frozen=True)
class SearchSpace:
    """Inclusive parameter ranges to search. Overlap is a fraction of the chunk size."""

    chunk_size: tuple[int, int] = (128, 2048)
    overlap_share: tuple[float, float] = (0.0, 0.5)
    top_k: tuple[int, int] = (1, 10)

    def draw(
        self, models: Sequence[str], n: int, rng: np.random.Generator
    ) -> list[Parameters]:
        """Sample up to ``n`` distinct parameter sets, with log-uniform chunk size and ``top_k``."""
        sizes, top_ks = (
            np.rint(np.exp(rng.uniform(*np.log(bounds), n))).astype(int)
            for bounds in (self.chunk_size, self.top_k)
        )
        overlaps = np.minimum(
            sizes * rng.uniform(*self.overlap_share, n), sizes - 1
        ).astype(int)
        columns = (sizes, overlaps, rng.choice(models, n), top_ks)
        return list(
            dict.fromkeys(map(Parameters, *(column.tolist() for column in columns)))
        )

    def coordinates(
        self, parameter_sets: Sequence[Parameters], models: Sequence[str]
    ) -> np.ndarray:
        """Encode parameter sets as feature vectors, scaled so that each range spans a distance of about 1."""
        size_span, top_k_span = (
            np.log(high / low) or 1.0 for low, high in (self.chunk_size, self.top_k)
        )
        sizes, overlaps, model_names, top_ks = map(np.array, zip(*parameter_sets))
        numeric_features = [
            np.log(sizes) / size_span,
            overlaps / sizes,
            np.log(top_ks) / top_k_span,
        ]
        return np.column_stack(
            [*numeric_features, *((model_names == model) / 2 for model in models)]
        )


def run_bayesian_search(
    runner: Trials,
    results_path: str,
    space: SearchSpace = SearchSpace(),
    trials_per_step: Sequence[int] = TRIALS_PER_STEP,
    seed: int = 0,
) -> DataFrame:
    """Run one batch of trials per step, and write all trials as CSV with their predicted and observed scores.

    The first step has no observations, so it selects space-filling points.
    """
    spark = runner.documents.sparkSession
    models = sorted(runner.embedders)
    candidates = space.draw(models, _N_CANDIDATES, np.random.default_rng(seed))
    points = space.coordinates(candidates, models)
    scores: dict[int, float] = {}
    step_results = []
    for step, n_trials in enumerate(trials_per_step):
        proposed = enumerate(
            propose_trials(points, scores, n_trials).items(), start=len(scores) + 1
        )
        rows = [
            (config_id, step, *candidates[index], prediction)
            for config_id, (index, prediction) in proposed
        ]
        step_results.append(
            runner.score(create_local_dataframe(spark, rows, _TRIAL_SCHEMA))
        )
        for *values, score in (
            step_results[-1]
            .select(*PARAMETERS, coalesce_zero(rounded("context_relevancy")))
            .collect()
        ):
            scores[candidates.index(Parameters(*values))] = score
    return write_results(
        with_config_ranks(reduce(DataFrame.unionByName, step_results)), results_path
    )


def propose_trials(
    points: np.ndarray, scores: dict[int, float], n: int
) -> dict[int, float | None]:
    """Select up to ``n`` unevaluated points by upper confidence bound and return their predicted scores by index.

    Each selected point is treated as observed when the variance is recomputed, which keeps the batch diverse.
    """
    observed = sorted(scores)
    values = np.array([scores[index] for index in observed])
    mean, std = (values.mean(), values.std() or 1.0) if observed else (0.0, 1.0)
    posterior_mean = _observation_weights(points, observed) @ ((values - mean) / std)
    selected: dict[int, float | None] = {}
    for _ in range(min(n, len(points) - len(observed))):
        explored = [*observed, *selected]
        variance = 1 - (
            _observation_weights(points, explored)
            * _rbf_kernel(points, points[explored])
        ).sum(axis=1)
        ucb = posterior_mean + _EXPLORATION * np.sqrt(np.maximum(variance, 0))
        ucb[explored] = -np.inf
        best_index = int(ucb.argmax())
        selected[best_index] = (
            float(mean + std * posterior_mean[best_index]) if observed else None
        )
    return selected


def _observation_weights(points: np.ndarray, observed: list[int]) -> np.ndarray:
    """Return the weight of each observation in the posterior mean at each point."""
    covariance = _rbf_kernel(points[observed], points[observed]) + _NOISE * np.eye(
        len(observed)
    )
    return np.linalg.solve(covariance, _rbf_kernel(points[observed], points)).T


def _rbf_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.exp(
        -((left[:, None] - right[None]) ** 2).sum(axis=2) / (2 * _LENGTH_SCALE**2)
    )
