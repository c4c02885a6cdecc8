"""Tests that parameter searches avoid redundant judge calls and match standalone runs."""

from collections import Counter
from operator import ne

import numpy as np
import pytest

from passagelab.functions.metrics import METRICS
from passagelab.operators.parameters import PARAMETERS, Parameters, offline_embedders
from passagelab.plans.evaluation import Evaluation, evaluate_collection
from passagelab.plans.guided_tuning import (
    SearchSpace,
    propose_trials,
    run_bayesian_search,
)
from passagelab.plans.indexing import build_collection
from passagelab.plans.trials import Trials
from passagelab.plans.tuning import (
    publish_best_config,
    run_successive_halving,
    search_greedily,
    search_grid,
)
from passagelab.sources.collections import Collection
from passagelab.sources.tables import Tables
from tests.support import RecordingJudge, counting, rows_of


@pytest.fixture
def grid(spark, awkward_dir):
    return Tables(spark, awkward_dir).read("param_grid")


@pytest.fixture
def trials(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    embedders = offline_embedders(tables.read("word_vectors"))
    return Trials(
        tables.documents(), tables.read("eval_questions"), embedders, RecordingJudge()
    )


def parameters(row) -> Parameters:
    return Parameters(*(row[name] for name in PARAMETERS))


def count_judged_questions(runner) -> Counter:
    assert (
        max(
            Counter(
                (parameters(row), row.question_id) for row in runner.judge.seen
            ).values()
        )
        == 1
    )
    return Counter(map(parameters, runner.judge.seen))


def test_greedy_search_evaluates_only_neighbourhood_of_search_path(
    trials, grid, folder
):
    configs = {
        row.config_id: parameters(row) for row in grid.where("config_id <= 7").collect()
    }
    search_path = [
        configs[row.config_id]
        for row in search_greedily(trials, grid, folder).collect()
    ]
    expected_configs = {
        config
        for config in configs.values()
        for step in search_path
        if sum(map(ne, config, step)) <= 1
    }
    assert count_judged_questions(trials) == dict.fromkeys(expected_configs, 60)


def test_successive_halving_stops_evaluating_pruned_configs(trials, grid):
    configs = {row.config_id: parameters(row) for row in grid.collect()}
    round_results = rows_of(
        run_successive_halving(trials, grid, first_questions=5),
        "n_questions",
        "config_id",
    )
    assert Counter(n_questions for n_questions, _ in round_results) == {
        5: 7,
        10: 4,
        20: 2,
        40: 1,
    }
    assert count_judged_questions(trials) == {
        configs[config_id]: n_questions for n_questions, config_id in round_results
    }


def test_index_is_searched_again_when_top_k_increases(trials, grid):
    for config_id, top_k in [(1, 2), (4, 7), (1, 2)]:
        hit_counts = rows_of(
            trials.contexts(grid.where(f"config_id = {config_id}")).selectExpr(
                "size(retrieved_chunks)"
            )
        )
        assert (len(hit_counts), hit_counts[-1]) == (60, (top_k,))


def test_publish_records_best_config_and_skips_when_none_is_valid(
    spark, trials, grid, folder
):
    collection = Collection(spark, folder)
    assert publish_best_config(
        trials, grid.where("config_id > 7"), collection, f"{folder}/ranking"
    ).isEmpty()
    assert not collection.exists()
    publish_best_config(
        trials, grid.where("config_id <= 2"), collection, f"{folder}/ranking"
    )
    best_config = collection.properties["winner"]
    assert (best_config["config_id"], parameters(best_config)) == (
        1,
        Parameters(),
    ) and best_config["context_relevancy"] > 0


def test_proposed_trials_converge_toward_optimum():
    points = np.random.default_rng(0).random((2000, 3))
    objective_values = -((points - [0.3, 0.7, 0.5]) ** 2).sum(axis=1)
    scores = {}
    for n_trials in (5, 3, 3, 3, 3, 3):
        scores.update(
            {
                index: objective_values[index]
                for index in propose_trials(points, scores, n_trials)
            }
        )
    assert len(scores) == 20
    assert max(scores.values()) >= np.quantile(objective_values, 0.995)


def test_bayesian_search_stays_in_bounds_and_matches_standalone_run(
    spark, trials, folder
):
    space = SearchSpace(chunk_size=(30, 300), top_k=(1, 4))
    results = (
        run_bayesian_search(trials, folder, space, trials_per_step=(2, 1))
        .orderBy("config_id")
        .collect()
    )
    assert [(row.step, row.predicted_relevancy is None) for row in results] == [
        (0, True),
        (0, True),
        (1, False),
    ]
    assert all(30 <= row.chunk_size <= 300 and 1 <= row.top_k <= 4 for row in results)

    last_config = parameters(results[-1])
    collection = Collection(spark, folder)
    embedder = trials.embedders[last_config.embed_model]
    build_collection(trials.documents, collection, last_config.chunking, embedder)
    standalone_result = evaluate_collection(
        trials.questions, collection, folder, Evaluation(embedder, last_config.top_k)
    ).first()
    assert [standalone_result[metric] for metric in METRICS] == pytest.approx(
        [results[-1][metric] for metric in METRICS]
    )


def test_grid_search_evaluates_and_counts_chunks_in_single_corpus_scan(
    trials, grid, folder
):
    documents_df, rows_read = counting(trials.documents)
    results_df = search_grid(
        Trials(documents_df, trials.questions, trials.embedders), grid, folder
    )
    assert (
        results_df.where("n_chunks > 0").count() == 7
        and rows_read.value == trials.documents.count()
    )
