"""Evaluate retrieval: embed questions, retrieve their nearest chunks, score them and aggregate the metrics."""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.functions.metrics import METRICS
from passagelab.functions.scalars import rounded
from passagelab.learning.relevance import Reranker
from passagelab.operators.approximate import Probing
from passagelab.operators.chunking import Chunking, document_of
from passagelab.operators.columns import as_documents
from passagelab.operators.embedding import Embedder, HashedEmbedder
from passagelab.operators.hits import SearchColumns
from passagelab.operators.judging import (
    Judge,
    LexicalJudge,
    metric_means,
    summarize_scores,
)
from passagelab.operators.search import EVALUATION_TOP_K, retrieve_contexts
from passagelab.operators.stored import deduplicate_requests, retrieve_stored_contexts
from passagelab.plans.hybrid import METHODS, VECTOR, retrieve_per_method
from passagelab.plans.indexing import build_collection
from passagelab.plans.vector_indexes import get_or_build_collection_index
from passagelab.sources.collections import Collection
from passagelab.sources.questions import parse_question_files
from passagelab.sources.results import has_results, write_results
from passagelab.sources.stages import Stages
from passagelab.sources.versioned import VersionedTable, keep, write_with_quarantine


@dataclass(frozen=True)
class Evaluation:
    """Embedding, retrieval, reranking and scoring settings for an evaluation run.

    ``method`` is one of ``METHODS``: keyword, vector or hybrid retrieval. If ``probing`` is set, vector search
    uses the collection's approximate index instead of an exact search.
    """

    embedder: Embedder = HashedEmbedder()
    top_k: int = EVALUATION_TOP_K
    judge: Judge = LexicalJudge()
    reranker: Reranker | None = None
    probing: Probing | None = None
    method: str = VECTOR

    def __post_init__(self) -> None:
        if self.top_k < 1:
            raise ValueError(f"top_k must be at least 1, not {self.top_k}")
        if self.method not in ((VECTOR,) if self.probing else METHODS):
            raise ValueError(
                f"method must be one of {METHODS}, and {VECTOR!r} for an approximate search"
            )


def score_questions(
    questions: DataFrame,
    collection: Collection,
    stages: Stages,
    evaluation: Evaluation = Evaluation(),
    columns: SearchColumns = SearchColumns(),
) -> DataFrame:
    """Return each question with its retrieved chunks and scores, persisting each stage's output in ``stages``.

    Fails fast if the collection is missing or was built with a different embedder.
    """
    chunks = collection.read(evaluation.embedder)
    embedded = stages.keep(
        "embed", evaluation.embedder.embed(questions, text="question")
    )
    top_k = evaluation.top_k
    reranker = evaluation.reranker
    depth = max(top_k, reranker.n_candidates) if reranker else top_k
    queries = embedded.withColumn("_vector", F.col("embedding"))
    if evaluation.probing:
        contexts = get_or_build_collection_index(collection, columns).retrieve_contexts(
            queries, chunks, depth, evaluation.probing
        )
    elif evaluation.method == VECTOR:
        contexts = retrieve_contexts(queries, chunks, depth, columns)
    else:
        contexts = retrieve_per_method(
            queries, collection, depth, [evaluation.method], columns
        )
    retrieved = stages.keep(
        "retrieve", contexts.withColumnRenamed("_vector", "embedding")
    )
    if reranker:
        array_columns = ["retrieved_chunks", "chunk_ids", "distances"]
        retrieved = stages.keep(
            "rerank", reranker.rerank(retrieved, top_k, array_columns)
        )
    return stages.keep("score", evaluation.judge.score(retrieved))


def evaluate_collection(
    questions: DataFrame,
    collection: Collection,
    results_path: str,
    evaluation: Evaluation = Evaluation(),
) -> DataFrame:
    """Score the questions, write the mean scores as CSV to ``<results_path>/means`` and read them back."""
    stages = Stages(questions.sparkSession, results_path, "stages")
    scored = score_questions(questions, collection, stages, evaluation)
    return write_results(summarize_scores(scored), f"{results_path}/means")


def compare_searches(
    questions: DataFrame,
    collection: Collection,
    results_path: str,
    evaluation: Evaluation = Evaluation(),
    probing: Probing = Probing(),
) -> DataFrame:
    """Score each question with approximate and exact search, and write the mean scores side by side as CSV.

    Returns one row per question with the approximate ``chunk_ids``, ``n_right`` (the number of approximate hits
    within the maximum exact-hit distance), ``n_compared``, and both metrics for each search.
    """

    def score_search(
        label: str, search_probing: Probing | None, *columns: Column | str
    ) -> DataFrame:
        stages = Stages(questions.sparkSession, results_path, label)
        scores = (
            F.col(metric).alias(metric.replace("context", label)) for metric in METRICS
        )
        scored = score_questions(
            questions, collection, stages, replace(evaluation, probing=search_probing)
        )
        return scored.select("question_id", *columns, *scores)

    approximate = score_search(
        "approx", probing, "chunk_ids", "distances", "n_compared"
    )
    exact = score_search("exact", None, F.array_max("distances").alias("farthest"))
    n_correct = F.array_size(
        F.filter("distances", lambda distance: distance <= F.col("farthest"))
    )
    metrics = [
        "n_compared",
        "approx_relevancy",
        "approx_precision",
        "exact_relevancy",
        "exact_precision",
    ]
    joined = approximate.join(exact, "question_id").select(
        "question_id", "chunk_ids", n_correct.alias("n_right"), *metrics
    )
    recall = F.try_divide(F.sum("n_right"), F.sum(F.array_size("chunk_ids")))
    write_results(
        joined.agg(recall.alias("recall"), *metric_means(metrics)),
        f"{results_path}/means",
    )
    return joined


def compare_methods(
    questions: DataFrame,
    collection: Collection,
    results_path: str,
    evaluation: Evaluation = Evaluation(),
) -> DataFrame:
    """Score each question with keyword, vector and hybrid retrieval, and write mean scores per ``method`` as CSV."""
    collection.check(evaluation.embedder)
    stages = Stages(questions.sparkSession, results_path, "stages")
    embedded = stages.keep(
        "embed", evaluation.embedder.embed(questions, text="question")
    )
    retrieved = stages.keep(
        "retrieve", retrieve_per_method(embedded, collection, evaluation.top_k)
    )
    scored = stages.keep("score", evaluation.judge.score(retrieved))
    write_results(summarize_scores(scored, ["method"]), f"{results_path}/means")
    return scored


def judge_contexts(
    contexts: DataFrame, results_path: str, judge: Judge = LexicalJudge()
) -> DataFrame:
    """Persist each context's scores or last error to ``<results_path>/scores``, and write the mean scores as CSV."""
    scored = keep(judge.score(contexts), f"{results_path}/scores")
    write_results(summarize_scores(scored), f"{results_path}/means")
    return scored


def evaluate_uploads(
    files: DataFrame,
    corpus: DataFrame,
    output_dir: str,
    chunking: Chunking = Chunking(),
    evaluation: Evaluation = Evaluation(),
) -> DataFrame:
    """Evaluate each uploaded question file against the documents in its ``dataset`` and return mean scores per file.

    One job indexes all datasets, and another evaluates all files.
    """
    spark = files.sparkSession
    questions, _ = write_with_quarantine(
        parse_question_files(files), f"{output_dir}/questions", "reason"
    )
    collection = Collection(spark, output_dir)
    build_collection(
        as_documents(corpus, carry=["dataset"]),
        collection,
        chunking,
        evaluation.embedder,
    )

    columns = SearchColumns(query_key=["file_id", "record_number"], within=["dataset"])
    queries = questions.select(*columns.query, "question")
    scored = score_questions(
        queries, collection, Stages(spark, output_dir, "stages"), evaluation, columns
    )
    means = files.select("file_id", "dataset").join(
        summarize_scores(scored, ["file_id"]), "file_id", "left"
    )
    return write_results(
        means.fillna(0, ["n_questions", "n_without_hits", "n_scored"]),
        f"{output_dir}/means",
    )


def evaluate_request_log(
    request_log: DataFrame,
    objects: DataFrame,
    output_dir: str,
    judge: Judge = LexicalJudge(),
) -> DataFrame:
    """Evaluate logged requests using their recorded query vectors and return mean scores per collection."""
    per_request = judge.score(
        retrieve_stored_contexts(deduplicate_requests(request_log), objects)
    ).select(
        "request_id",
        "collection_name",
        *METRICS,
        F.size("distances").alias("n_hits"),
        F.aggregate(
            "distances", F.lit(0.0), lambda total, distance: total + distance
        ).alias("total_distance"),
    )
    means = (
        keep(per_request, f"{output_dir}/scores")
        .groupBy("collection_name")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(F.col("n_hits") == 0).alias("n_without_hits"),
            *metric_means(),
            F.try_divide(F.sum("total_distance"), F.sum("n_hits")).alias(
                "mean_distance"
            ),
        )
    )
    return write_results(means, f"{output_dir}/means")


def compare_chunkings(
    documents: DataFrame,
    questions: DataFrame,
    collection: Collection,
    before: Chunking,
    after: Chunking,
    results_path: str,
    evaluation: Evaluation = Evaluation(),
) -> DataFrame:
    """Build and evaluate the collection with two chunking configs in turn, and compare the results per question.

    Each run's mean scores and parameters are written as a separate version of ``<results_path>/means``.
    """

    def evaluate_chunking(chunking: Chunking, label: str) -> DataFrame:
        build_collection(documents, collection, chunking, evaluation.embedder)
        stages = Stages(documents.sparkSession, results_path, label)
        scored = score_questions(questions, collection, stages, evaluation)
        parameters = {
            **asdict(chunking),
            "embed_model": evaluation.embedder.name,
            "top_k": evaluation.top_k,
        }
        means = summarize_scores(scored).withColumns(
            {name: F.lit(value) for name, value in parameters.items()}
        )
        write_results(means, f"{results_path}/means")
        return scored.select(
            "question_id",
            F.col("context_relevancy").alias(f"relevancy_{label}"),
            F.transform("chunk_ids", document_of).alias(f"documents_{label}"),
        )

    joined = evaluate_chunking(before, "before").join(
        evaluate_chunking(after, "after"), "question_id"
    )
    old = rounded("relevancy_before")
    new = rounded("relevancy_after")
    return joined.select(
        "question_id",
        "relevancy_before",
        "relevancy_after",
        F.when(new > old, "better")
        .when(new < old, "worse")
        .when(new == old, "same")
        .alias("outcome"),
        F.size(F.array_intersect("documents_before", "documents_after")).alias(
            "n_shared_documents"
        ),
    )


def judge_with_checkpoints(
    contexts: DataFrame,
    output_dir: str,
    judge: Judge = LexicalJudge(),
    n_instalments: int = 8,
    stop_after: int | None = None,
) -> DataFrame:
    """Score the contexts that have not been checkpointed yet, and return all persisted scores.

    Contexts are batched by ``context_id`` range and checkpointed after each batch, so an interruption loses at
    most one batch. ``stop_after`` limits the number of batches in this pass, and ``pass_number`` records which pass
    wrote a row. Once all contexts are scored, the means are written to ``<output_dir>/means/<table version>``.
    """
    spark = contexts.sparkSession
    table = VersionedTable(spark, f"{output_dir}/scores")
    pass_number = table.properties.get("pass_number", 0) + 1
    pending = (
        contexts.join(table.read(), "context_id", "left_anti")
        if table.exists()
        else contexts
    )

    def score_and_checkpoint(batch: DataFrame) -> None:
        scores = judge.score(batch).select(
            "context_id", *METRICS, F.lit(pass_number).alias("pass_number")
        )
        table.append(scores, {"pass_number": pass_number})

    range_filters = _build_range_filters(pending, "context_id", n_instalments)
    for range_filter in range_filters[:stop_after]:
        score_and_checkpoint(pending.where(range_filter))
    if not table.exists():
        score_and_checkpoint(pending.limit(0))

    means_path = f"{output_dir}/means/{table.version}"
    is_complete = stop_after is None or stop_after >= len(range_filters)
    if is_complete and not has_results(spark, means_path):
        write_results(
            table.read().agg(F.count("*").alias("n_contexts"), *metric_means()),
            means_path,
        )
    return table.read()


def _build_range_filters(df: DataFrame, column: str, n_ranges: int) -> list[Column]:
    """Return range predicates that split ``df`` evenly and support Parquet pushdown, or ``[]`` if it is empty."""
    fractions = [(i + 1) / n_ranges for i in range(n_ranges)]
    quantiles = df.agg(F.percentile_approx(column, fractions)).first()[0]
    if quantiles is None:
        return []
    boundaries = sorted(set(quantiles))[:-1]
    lower_filters = [
        F.lit(True),
        *(F.col(column) > boundary for boundary in boundaries),
    ]
    upper_filters = [
        *(F.col(column) <= boundary for boundary in boundaries),
        F.lit(True),
    ]
    return [lower & upper for lower, upper in zip(lower_filters, upper_filters)]
