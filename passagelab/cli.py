"""The command line: index, refresh, evaluate and tune on your own paths, or run a ready-made job."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from passagelab import queries
from passagelab.clients.chat import HostedChatClient
from passagelab.clients.models import parse_model, split_hosted_name
from passagelab.functions.vectors import DEFAULT_DIMENSION
from passagelab.operators.approximate import Probing
from passagelab.operators.chat_judging import DEFAULT_PROMPT, ChatJudge
from passagelab.operators.chunking import Chunking
from passagelab.operators.dictionaries import CentroidEmbedder
from passagelab.operators.embedding import Embedder, HashedEmbedder
from passagelab.operators.external_store import StoreAccess
from passagelab.operators.judging import Judge, LexicalJudge
from passagelab.operators.pacing import CallBudget
from passagelab.operators.search import EVALUATION_TOP_K
from passagelab.plans.evaluation import Evaluation, evaluate_collection, judge_contexts
from passagelab.plans.external import evaluate_store, index_to_store, sync_to_store
from passagelab.plans.guided_tuning import TRIALS_PER_STEP, run_bayesian_search
from passagelab.plans.hybrid import METHODS
from passagelab.plans.indexing import (
    INDEX_STAGES,
    STORE_STEP,
    DocumentSource,
    build_collection,
    build_collection_in_stages,
    refresh_collection,
)
from passagelab.plans.trials import Trials
from passagelab.plans.tuning import (
    publish_best_config,
    run_successive_halving,
    search_greedily,
    search_grid,
)
from passagelab.reports.corpus import compare_length_histograms
from passagelab.session import build_session
from passagelab.sources.collections import DEFAULT_COLLECTION, Collection
from passagelab.sources.datasets import dataset_path
from passagelab.sources.parquet import read_parquet
from passagelab.sources.questions import DEFAULT_SEPARATOR, read_questions
from passagelab.sources.results import write_results
from passagelab.sources.scratch import materialize
from passagelab.sources.stages import LENGTH_BIN_WIDTH, Stages
from passagelab.sources.tables import SCHEMAS
from passagelab.sources.versioned import keep

_MODEL_HELP = "hashed, centroid, or <provider>:<dimension>:<name>"


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    options.command(spark, options).show(options.show, truncate=60)


def get_builtin_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of :mod:`passagelab.queries`, keyed by name."""
    module_names = [
        module.name
        for module in pkgutil.iter_modules(queries.__path__)
        if "sql" not in module.name
    ]
    modules = [
        importlib.import_module(f"{queries.__name__}.{name}") for name in module_names
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _index(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    chunking = Chunking(options.chunk_size, options.chunk_overlap)
    source = _build_source(spark, options)
    embedder = _build_embedder(spark, options, options.model)
    collection = Collection(spark, options.root, options.collection)
    if options.stages is None:
        return build_collection(source.read(spark), collection, chunking, embedder)
    stage_store = Stages(
        spark, options.stages, options.run, options.no_reuse, options.bin_width
    )
    return build_collection_in_stages(
        source, stage_store, collection, chunking, embedder
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    changes = read_parquet(spark, options.changes, SCHEMAS["corpus_changes"])
    collection = Collection(spark, options.root, options.collection)
    return refresh_collection(
        collection, changes, _build_embedder(spark, options, options.model)
    )


def _evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    probing = (
        Probing(options.recall, max_share=options.max_share)
        if options.search == "approximate"
        else None
    )
    embedder = _build_embedder(spark, options, options.model)
    config = Evaluation(
        embedder,
        options.top_k,
        _build_judge(options),
        probing=probing,
        method=options.method,
    )
    questions = read_questions(spark, options.questions, options.separator)
    collection = Collection(spark, options.root, options.collection)
    return evaluate_collection(questions, collection, options.results, config)


def _compare_runs(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    before, after = (
        Stages(spark, options.stages, run, bin_width=options.bin_width)
        for run in options.runs
    )
    return compare_length_histograms(before, after, INDEX_STAGES)


def _judge_contexts(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return judge_contexts(
        spark.read.parquet(options.contexts), options.results, _build_judge(options)
    )


def _send(
    job: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> DataFrame:
    chunking = Chunking(options.chunk_size, options.chunk_overlap)
    documents = _build_source(spark, options).read(spark)
    embedder = _build_embedder(spark, options, options.model)
    return job(
        documents,
        _build_client_factory(options),
        options.output_dir,
        options.collection,
        chunking,
        embedder,
    )


def _store_evaluate(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    config = Evaluation(
        _build_embedder(spark, options, options.model),
        options.top_k,
        _build_judge(options),
    )
    questions = read_questions(spark, options.questions, options.separator)
    return evaluate_store(
        questions,
        StoreAccess(_build_client_factory(options)),
        options.results,
        options.collection,
        config,
    )


def _tune(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    trial_runner = _build_trials(spark, options)
    if options.grid is None:
        return run_bayesian_search(
            trial_runner, options.results, trials_per_step=options.trials
        )
    grid = read_parquet(spark, options.grid, SCHEMAS["param_grid"])
    if options.strategy == "halving":
        return write_results(
            run_successive_halving(trial_runner, grid), options.results
        )
    search = search_greedily if options.strategy == "greedy" else search_grid
    return search(trial_runner, grid, options.results)


def _publish(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    grid = read_parquet(spark, options.grid, SCHEMAS["param_grid"])
    collection = Collection(spark, options.root, options.collection)
    return publish_best_config(
        _build_trials(spark, options), grid, collection, options.results
    )


def _run(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    job = get_builtin_jobs()[options.job]
    writes_output = "output_dir" in inspect.signature(job).parameters
    result = (
        job(spark, options.data_dir, output_dir=options.output_dir)
        if writes_output
        else job(spark, options.data_dir)
    )
    return (
        keep(result, f"{options.output_dir}/{options.job}")
        if options.output_dir
        else result
    )


def _build_source(spark: SparkSession, options: argparse.Namespace) -> DocumentSource:
    path = (
        options.source
        if options.dataset is None
        else dataset_path(spark, options.source, options.dataset)
    )
    return DocumentSource(
        path, options.id_column or None, options.text_column, options.limit
    )


def _build_embedder(
    spark: SparkSession, options: argparse.Namespace, model: str
) -> Embedder:
    if model == HashedEmbedder.name:
        return HashedEmbedder()
    if model != CentroidEmbedder.kind:
        return parse_model(model)
    if options.word_vectors is None:
        raise SystemExit("The centroid model needs --word-vectors")
    return CentroidEmbedder(
        read_parquet(spark, options.word_vectors, SCHEMAS["word_vectors"]),
        options.word_dimension,
    )


def _build_client_factory(options: argparse.Namespace) -> Callable:
    return partial(pkgutil.resolve_name(options.client), *options.client_argument)


def _build_judge(options: argparse.Namespace) -> Judge:
    if options.chat_model is None:
        return LexicalJudge()
    prompt = (
        Path(options.prompt_file).read_text(encoding="utf-8")
        if options.prompt_file
        else DEFAULT_PROMPT
    )
    client_factory = partial(HostedChatClient, *split_hosted_name(options.chat_model))
    rate_limit = (
        None
        if options.calls_per_minute is None
        else CallBudget(options.calls_per_minute)
    )
    return ChatJudge(client_factory, prompt, concurrency=8, budget=rate_limit)


def _build_trials(spark: SparkSession, options: argparse.Namespace) -> Trials:
    models = [
        HashedEmbedder.name,
        *([CentroidEmbedder.kind] if options.word_vectors else []),
        *options.extra_model,
    ]
    embedders = {model: _build_embedder(spark, options, model) for model in models}
    questions = read_questions(spark, options.questions, options.separator)
    return Trials(
        _build_source(spark, options).read(spark),
        materialize(questions, "questions"),
        embedders,
        _build_judge(options),
    )


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = [argparse.ArgumentParser(add_help=False) for _ in range(6)]
    source, collection, store, word_vectors, judging, tuning = parent_parsers
    source.add_argument(
        "--source",
        required=True,
        help="Parquet files of documents, or the root of named datasets",
    )
    source.add_argument("--dataset", help="the name of a dataset under --source")
    source.add_argument(
        "--id-column", default="doc_id", help="pass '' to derive ids from the texts"
    )
    source.add_argument("--text-column", default="text")
    source.add_argument("--limit", type=int, help="load only this many documents")
    collection.add_argument(
        "--root", required=True, help="the folder that holds the collections"
    )
    store.add_argument(
        "--client",
        required=True,
        help="<module>:<callable> that opens a client of the store",
    )
    store.add_argument(
        "--client-argument",
        action="append",
        default=[],
        help="passed to it, such as an address",
    )
    for parent_parser in (collection, store):
        parent_parser.add_argument("--collection", default=DEFAULT_COLLECTION)
    word_vectors.add_argument(
        "--word-vectors", help="Parquet dictionary for the centroid model"
    )
    word_vectors.add_argument(
        "--word-dimension",
        type=int,
        default=DEFAULT_DIMENSION,
        help="the length of its vectors",
    )
    judging.add_argument(
        "--results", required=True, help="where the results are written"
    )
    judging.add_argument(
        "--chat-model", help="judge with <model>@<url> instead of the lexical judge"
    )
    judging.add_argument(
        "--prompt-file",
        help="template for the chat model, with {question} and {context}",
    )
    judging.add_argument(
        "--calls-per-minute",
        type=int,
        help="the chat model's rate limit for the whole cluster",
    )
    questions = argparse.ArgumentParser(add_help=False, parents=[judging])
    questions.add_argument(
        "--questions", required=True, help="delimited file with a question column"
    )
    questions.add_argument("--separator", default=DEFAULT_SEPARATOR)
    tuning.add_argument(
        "--extra-model",
        action="append",
        default=[],
        help="<provider>:<dimension>:<name>",
    )

    parser = argparse.ArgumentParser(prog="passagelab", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--show", type=int, default=20, help="the number of result rows to print"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    index = add_command(
        "index",
        _index,
        "chunk, embed and store documents",
        source,
        collection,
        word_vectors,
    )
    index.add_argument(
        "--stages", help="keep every step under this folder, and reuse finished ones"
    )
    index.add_argument(
        "--run", default="indexing", help="the name of the run under --stages"
    )
    index.add_argument(
        "--no-reuse", action="append", default=[], choices=[*INDEX_STAGES, STORE_STEP]
    )
    refresh = add_command(
        "refresh",
        _refresh,
        "merge edits and deletions into a collection",
        collection,
        word_vectors,
    )
    refresh.add_argument("--changes", required=True, help="Parquet change log")
    evaluate = add_command(
        "evaluate",
        _evaluate,
        "score a collection on a question file",
        collection,
        questions,
        word_vectors,
    )
    evaluate.add_argument("--search", choices=["exact", "approximate"], default="exact")
    evaluate.add_argument(
        "--recall",
        type=float,
        default=Probing.recall,
        help="that an approximate search aims at",
    )
    evaluate.add_argument(
        "--max-share",
        type=float,
        default=Probing.max_share,
        help="of the chunks that it compares",
    )
    evaluate.add_argument("--method", choices=METHODS, default=Evaluation.method)
    judge = add_command(
        "judge",
        _judge_contexts,
        "score contexts that were retrieved elsewhere",
        judging,
    )
    judge.add_argument(
        "--contexts",
        required=True,
        help="Parquet files with question and retrieved_chunks",
    )
    compare_runs = add_command(
        "compare-runs",
        _compare_runs,
        "show how the lengths differ between two indexing runs",
    )
    compare_runs.add_argument(
        "--stages", required=True, help="the folder that both were kept under"
    )
    compare_runs.add_argument("runs", nargs=2, metavar="run")
    export_parents = source, store, word_vectors
    store_index = add_command(
        "store-index",
        partial(_send, index_to_store),
        "index into an external store",
        *export_parents,
    )
    store_sync = add_command(
        "store-sync",
        partial(_send, sync_to_store),
        "send a live store only what differs",
        *export_parents,
    )
    store_evaluate = add_command(
        "store-evaluate",
        _store_evaluate,
        "score an external store",
        store,
        questions,
        word_vectors,
    )
    for subparser in (index, compare_runs):
        subparser.add_argument(
            "--bin-width",
            type=int,
            default=LENGTH_BIN_WIDTH,
            help="of the kept length histograms",
        )
    for subparser in (store_index, store_sync):
        subparser.add_argument(
            "--output-dir", required=True, help="where sent and refused chunks are kept"
        )
    for subparser in (index, store_index, store_sync):
        subparser.add_argument("--chunk-size", type=int, default=Chunking.chunk_size)
        subparser.add_argument(
            "--chunk-overlap", type=int, default=Chunking.chunk_overlap
        )
    for subparser in (evaluate, store_evaluate):
        subparser.add_argument("--top-k", type=int, default=EVALUATION_TOP_K)
    for subparser in (
        index,
        refresh,
        evaluate,
        store_index,
        store_sync,
        store_evaluate,
    ):
        subparser.add_argument("--model", default=HashedEmbedder.name, help=_MODEL_HELP)

    tune = add_command(
        "tune", _tune, "score parameter sets", source, questions, word_vectors, tuning
    )
    tune.add_argument(
        "--grid", help="Parquet parameter sets; without them, open ranges are searched"
    )
    tune.add_argument(
        "--strategy",
        choices=["full", "greedy", "halving"],
        default="full",
        help="for a grid",
    )
    tune.add_argument(
        "--trials",
        type=int,
        nargs="+",
        default=TRIALS_PER_STEP,
        help="per step, for open ranges",
    )
    publish = add_command(
        "publish",
        _publish,
        "index with a grid's winner",
        source,
        questions,
        collection,
        word_vectors,
        tuning,
    )
    publish.add_argument("--grid", required=True, help="Parquet parameter sets")

    run = add_command(
        "run", _run, "run a ready-made job over a folder of the standard tables"
    )
    run.add_argument(
        "job",
        choices=sorted(get_builtin_jobs()),
        metavar="job",
        help="one of: %(choices)s",
    )
    run.add_argument("data_dir")
    run.add_argument(
        "--output-dir",
        help="keep the result, and whatever the job writes, in this folder",
    )
    return parser
