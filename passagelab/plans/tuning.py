"""Tune parameters with exhaustive grid search, greedy search or successive halving."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from passagelab.functions.metrics import METRICS
from passagelab.functions.scalars import finite, coalesce_zero, rounded
from passagelab.operators.ordering import with_global_row_number
from passagelab.operators.parameters import (
    PARAMETERS,
    Parameters,
    best_first,
    is_valid_config,
    with_config_ranks,
)
from passagelab.plans.indexing import build_collection, chunk_and_embed
from passagelab.plans.trials import INDEX_PARAMETERS, Trials
from passagelab.sources.collections import Collection
from passagelab.sources.literals import collect_settings, create_local_dataframe
from passagelab.sources.results import write_results
from passagelab.sources.scratch import materialize


def search_grid(trials: Trials, grid: DataFrame, results_path: str) -> DataFrame:
    """Score every config and write the grid with ``is_valid``, ``n_chunks`` and the metrics as CSV.

    An invalid config is reported with null results and does not stop the search.
    """
    flagged_grid = grid.withColumn("is_valid", is_valid_config(trials.embedders))
    means = trials.means(flagged_grid.where("is_valid"))
    scored = flagged_grid.join(means, PARAMETERS, "left").join(
        trials.chunk_counts(), INDEX_PARAMETERS, "left"
    )
    n_chunks = F.when(F.col("is_valid"), coalesce_zero("n_chunks")).alias("n_chunks")
    return write_results(
        scored.select(*flagged_grid.columns, n_chunks, *METRICS), results_path
    )


def publish_best_config(
    trials: Trials, grid: DataFrame, collection: Collection, ranking_path: str
) -> DataFrame:
    """Rank the configs, invalid ones last, and rebuild the collection with the best one.

    Returns the collection with the best config's ``config_id``. If no config has a score, the collection is
    left unchanged and the result is empty.
    """
    scores = trials.score(_filter_valid_configs(trials, grid)).select(
        "config_id", *METRICS
    )
    ranking = write_results(
        with_config_ranks(grid.join(scores, "config_id", "left")), ranking_path
    )
    best_config = ranking.where(
        (F.col("place") == 1) & F.isnotnull("context_relevancy")
    ).first()
    if best_config is None:
        return chunk_and_embed(trials.documents.limit(0)).withColumn(
            "config_id", F.lit(None).cast("bigint")
        )
    best_params = _to_parameters(best_config)
    embedder = trials.embedders[best_params.embed_model]
    published = build_collection(
        trials.documents,
        collection,
        best_params.chunking,
        embedder,
        {"winner": best_config.asDict()},
    )
    return published.withColumn(
        "config_id", F.lit(best_config.config_id).cast("bigint")
    )


def search_greedily(
    trials: Trials, grid: DataFrame, results_path: str, start: Parameters = Parameters()
) -> DataFrame:
    """Hill-climb one parameter at a time until relevancy stops improving, and return the search path.

    Only configs on the path and their neighbours are evaluated, each once; all of them are written as CSV.
    """
    valid_configs = _filter_valid_configs(trials, grid)
    depth = valid_configs.agg(coalesce_zero(F.max("top_k"))).first()[0]
    current = (
        valid_configs.where(start.n_differences() == 0).orderBy("config_id").first()
    )
    evaluated = valid_configs.limit(0).withColumns(
        {metric: F.lit(None).cast("double") for metric in METRICS}
    )
    is_evaluated = F.lit(False)
    path = []
    while current is not None:
        n_differences = _to_parameters(current).n_differences()
        evaluated = evaluated.unionByName(
            trials.score(
                valid_configs.where((n_differences <= 1) & ~is_evaluated), depth
            )
        )
        is_evaluated |= n_differences <= 1

        neighbourhood = evaluated.withColumns(
            {"n": n_differences, "score": rounded("context_relevancy")}
        ).where("n <= 1")
        ranked_configs = collect_settings(neighbourhood.orderBy(*best_first()))
        incumbent = next(
            config for config in ranked_configs if config.config_id == current.config_id
        )
        neighbours = [config for config in ranked_configs if config.n == 1]
        current = next(
            (
                n
                for n in neighbours
                if None not in (n.score, incumbent.score) and n.score > incumbent.score
            ),
            None,
        )
        path.append(
            (
                len(path),
                incumbent.config_id,
                incumbent.context_relevancy,
                len(neighbours),
                current is None,
            )
        )

    write_results(evaluated, results_path)
    schema = "step int, config_id bigint, context_relevancy double, n_neighbours int, is_final boolean"
    return create_local_dataframe(grid.sparkSession, path, schema)


def run_successive_halving(
    trials: Trials, grid: DataFrame, first_questions: int = 25
) -> DataFrame:
    """Prune the bottom half of the configs and double the questions each round. Return every round's ranking.

    Retrieval is shared and runs once, so the savings are in scoring: a config is scored at most once per
    question, and never after it has been pruned.
    """
    active_configs = _filter_valid_configs(trials, grid).withColumns(
        {"total": F.lit(0.0), "n_scored": F.lit(0)}
    )
    n_configs = active_configs.count()
    # Only one config remains after this many doublings, so later questions are never used.
    max_questions = first_questions << (n_configs - 1).bit_length()
    numbered_questions = with_global_row_number(
        trials.questions, ["question_id"], "position"
    )
    selected_questions = numbered_questions.where(F.col("position") <= max_questions)
    questions = materialize(selected_questions, "questions")
    n_available = questions.count()
    retrieved = Trials(trials.documents, questions, trials.embedders).contexts(
        active_configs
    )
    contexts = retrieved.join(questions.drop("question"), "question_id")

    rounds: list[DataFrame] = []
    n_judged, is_last_round = 0, False
    while not is_last_round:
        n_questions = min(first_questions << len(rounds), n_available)
        is_last_round = n_questions == n_available or n_configs <= 1
        n_configs = 1 if is_last_round else (n_configs + 1) // 2
        new_contexts = contexts.where(
            F.col("position").between(n_judged + 1, n_questions)
        )
        ranking = _accumulate_scores(trials, active_configs, new_contexts).withColumn(
            "survives", F.col("place") <= n_configs
        )
        rounds.append(
            ranking.withColumns(
                {
                    "round_number": F.lit(len(rounds) + 1),
                    "n_questions": F.lit(n_questions),
                }
            )
        )
        active_configs = ranking.where("survives").select(*active_configs.columns)
        n_judged = n_questions
    results = reduce(DataFrame.unionByName, rounds).where(F.col("n_questions") > 0)
    return results.select(
        "round_number",
        "config_id",
        "n_questions",
        "context_relevancy",
        "place",
        "survives",
    )


def _accumulate_scores(
    trials: Trials, active_configs: DataFrame, contexts: DataFrame
) -> DataFrame:
    """Score the contexts of the active configs, update their running totals and rank the configs."""
    score = finite("context_relevancy")
    scored = trials.judge.score(contexts.join(active_configs, PARAMETERS, "left_semi"))
    increments = scored.groupBy(*PARAMETERS).agg(
        F.sum(score).alias("gain"), F.count(score).alias("n_new")
    )
    totals = active_configs.join(increments, PARAMETERS, "left").withColumns(
        {
            "total": F.col("total") + coalesce_zero("gain"),
            "n_scored": F.col("n_scored") + coalesce_zero("n_new"),
        }
    )
    ranking = with_config_ranks(
        totals.withColumn("context_relevancy", F.try_divide("total", "n_scored"))
    )
    return materialize(ranking, "standings")


def _filter_valid_configs(trials: Trials, grid: DataFrame) -> DataFrame:
    return grid.where(is_valid_config(trials.embedders)).select(
        "config_id", *PARAMETERS
    )


def _to_parameters(config: Row) -> Parameters:
    return Parameters(*(config[name] for name in PARAMETERS))
