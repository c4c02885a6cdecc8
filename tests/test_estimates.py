"""Tests that sketch, bootstrap and regression estimates are within tolerance of their reference values."""

import numpy as np
import pytest

from passagelab.operators.parameters import PARAMETERS
from passagelab.queries import history, history_sql, indexing
from passagelab.queries.sql_parts import (
    CURRENT_SCORES,
    VALID_CONFIG,
    chunks,
    tokens,
)
from passagelab.reports.configs import compute_pareto_front
from passagelab.reports.uncertainty import bootstrap_intervals
from passagelab.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    timestamp_at,
    data_dir,
    rows_of,
    run_sql,
    table,
)


def test_embedding_load_has_exact_totals_and_approximate_distinct_count(
    spark, tables_dir
):
    sql = f"""
        SELECT dataset, count(c.text) AS n_chunks, coalesce(sum(len({tokens("c.text")})), 0)::BIGINT AS n_tokens,
               count(DISTINCT c.text) AS distinct_texts
        FROM corpus LEFT JOIN {chunks()} AS c USING (doc_id) GROUP BY 1 ORDER BY 1"""
    exact_rows = [tuple(row.values()) for row in run_sql(sql, tables_dir).to_pylist()]
    for estimate, exact in zip(
        rows_of(indexing.estimate_embedding_load(spark, tables_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:3] == exact[:3]
        assert (
            estimate[3] == pytest.approx(exact[3], rel=0.05, abs=2)
            and estimate[3] <= exact[1]
        )


def test_quantiles_are_observed_scores_within_rank_error(spark, tables_dir):
    sql = f"""
        SELECT config_id, list(context_relevancy) FROM {CURRENT_SCORES}
        WHERE context_relevancy IS NOT NULL GROUP BY 1"""
    scores = dict(row.values() for row in run_sql(sql, tables_dir).to_pylist())
    for config_id, n_scores, *quantiles in history.score_quantiles(
        spark, tables_dir
    ).collect():
        values = np.array(scores.pop(config_id))
        assert n_scores == len(values)
        for probability, quantile in zip([0.1, 0.5, 0.9], quantiles):
            assert quantile in values
            assert (
                (values < quantile).mean() - 0.01
                <= probability
                <= (values <= quantile).mean() + 0.01
            )
    assert not scores


@pytest.mark.parametrize("stratum_size", [1000, 100])
def test_bootstrap_intervals_are_deterministic_and_match_naive_bootstrap(
    spark, stratum_size
):
    rng = np.random.default_rng(4)
    scores = {
        -1: rng.random(600) ** 3,
        2: np.array([0.0] * 29 + [1.0]),
        3: np.array([0.3]),
        4: np.full(40, 0.1),
    }
    rows = [
        (0, 1, config, n, value, None, timestamp_at(0))
        for config in scores
        for n, value in enumerate(scores[config])
    ]
    first, second = (
        rows_of(
            bootstrap_intervals(
                table(spark, "run_scores", input_rows), stratum_size=stratum_size
            )
        )
        for input_rows in (rows, rows[::-1])
    )
    assert first == second and len(first) == len(scores)
    for config_id, n_questions, mean, lower, upper in first:
        values = scores[config_id].astype(np.float32).astype(float)
        expected_bounds = np.quantile(
            rng.choice(values, (20_000, len(values))).mean(axis=1), [0.025, 0.975]
        )
        assert (n_questions, mean) == (len(values), pytest.approx(values.mean()))
        assert [lower, upper] == pytest.approx(
            expected_bounds, abs=0.25 * values.std() / len(values) ** 0.5 + 1e-12
        )
        assert values.min() <= lower <= upper <= values.max()


def test_predictions_match_ridge_regression_on_unaggregated_scores(spark, tables_dir):
    valid_configs_sql = f"(SELECT * FROM param_grid WHERE {VALID_CONFIG})"
    configs = run_sql(
        f"SELECT * FROM {valid_configs_sql} ORDER BY config_id", tables_dir
    ).to_pylist()
    sql = f"SELECT * FROM {valid_configs_sql} JOIN {CURRENT_SCORES} USING (config_id) WHERE context_relevancy IS NOT NULL"
    examples = run_sql(sql, tables_dir).to_pylist()
    features = list({(name, config[name]) for config in configs for name in PARAMETERS})

    def build_design_matrix(rows):
        return np.array(
            [[1, *(row[name] == value for name, value in features)] for row in rows],
            float,
        )

    targets = [example["context_relevancy"] for example in examples] + [0] * len(
        features
    )
    coefficients = np.linalg.lstsq(
        np.vstack([build_design_matrix(examples), np.eye(len(features) + 1)[1:]]),
        targets,
    )[0]
    ids, counts, predictions = zip(
        *rows_of(history.predict_config_scores(spark, tables_dir))
    )
    assert list(counts) == [
        sum(example["config_id"] == config_id for example in examples)
        for config_id in ids
    ]
    assert predictions == pytest.approx(
        build_design_matrix(configs) @ coefficients, abs=1e-10
    )


def test_dominance_counts_match_pairwise_comparison(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    pareto_front = compute_pareto_front(
        tables.read("run_scores"), tables.read("param_grid")
    )
    assert_same_rows(pareto_front, run_sql(history_sql.PARETO_CONFIGS, awkward_dir))
