"""End-to-end retrieval evaluation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.functions.metrics import METRICS
from passagelab.learning.relevance import (
    RANKING_FEATURES,
    Reranker,
    chunk_examples,
    fit_relevance_model,
)
from passagelab.operators.approximate import Probing
from passagelab.operators.chunking import Chunking
from passagelab.operators.dictionaries import CentroidEmbedder
from passagelab.plans.evaluation import (
    Evaluation,
    compare_chunkings,
    compare_methods,
    compare_searches,
    evaluate_collection,
    evaluate_request_log,
    evaluate_uploads,
    judge_with_checkpoints,
    score_questions,
)
from passagelab.plans.indexing import build_collection
from passagelab.reports.corpus import profile_stages
from passagelab.reports.retrieval import trace_hits
from passagelab.sources.collections import Collection
from passagelab.sources.questions import read_questions, write_questions
from passagelab.sources.scratch import resolve_output_folder, create_scratch_folder
from passagelab.sources.stages import Stages
from passagelab.sources.tables import Tables


def evaluate_retrieval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the corpus, evaluate it on a file exported from ``eval_questions`` and write the mean scores."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    collection = Collection(spark, folder)
    question_file = f"{create_scratch_folder(spark, 'questions')}/questions"
    build_collection(tables.documents(), collection)
    write_questions(tables.read("eval_questions"), question_file)
    return evaluate_collection(
        read_questions(spark, question_file), collection, folder
    ).drop("n_scored")


def evaluate_approximate_retrieval(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_share: float = 0.3,
) -> DataFrame:
    """Compare each question's scores under approximate and exact search to measure the loss in quality.

    An index that needs more than ``max_share`` of the comparisons offers little benefit, so the job caps probing
    at that share and reports the resulting loss.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    collection = Collection(spark, folder)
    build_collection(tables.documents(), collection)
    return compare_searches(
        tables.read("eval_questions"),
        collection,
        folder,
        probing=Probing(max_share=max_share),
    )


def evaluate_hybrid_retrieval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each question under keyword, vector and hybrid retrieval to measure what the embeddings contribute."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    collection = Collection(spark, folder)
    build_collection(tables.documents(), collection)
    scored = compare_methods(tables.read("eval_questions"), collection, folder)
    return scored.select("question_id", "method", "chunk_ids", *METRICS)


def profile_evaluation_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Persist the output of each evaluation stage and profile its questions, vectors, chunks and scores."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    collection = Collection(spark, folder)
    stages = Stages(spark, folder, "evaluation")
    build_collection(tables.documents(), collection)
    questions = tables.read("eval_questions").select(
        F.col("question_id").cast("string").alias("id"), "question"
    )
    score_questions(
        stages.keep("load", questions).withColumn("question_id", F.col("id")),
        collection,
        stages,
    )
    profiled_columns = ["id", "question", "embedding", "retrieved_chunks", *METRICS]
    stage_outputs = {stage: stages.read(stage) for stage in stages.computed}
    return profile_stages(
        {
            stage: df.select([c for c in profiled_columns if c in df.columns])
            for stage, df in stage_outputs.items()
        }
    )


def evaluate_question_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each uploaded question file against its dataset and return the mean scores."""
    tables = Tables(spark, data_dir)
    files = tables.read("question_files", spread=True)
    corpus = tables.read("corpus", spread=True)
    return evaluate_uploads(
        files, corpus, resolve_output_folder(spark, output_dir)
    ).drop("n_scored")


def evaluate_stored_collections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each collection's mean scores over its logged search requests."""
    tables = Tables(spark, data_dir)
    objects = tables.read("stored_chunks", spread=True)
    return evaluate_request_log(
        tables.read("search_requests"),
        objects,
        resolve_output_folder(spark, output_dir),
    )


def reindex_and_compare(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the collection with chunk size 256 instead of 512 and compare the scores per question."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    questions = tables.read("eval_questions")
    collection = Collection(spark, folder)
    return compare_chunkings(
        tables.documents(), questions, collection, Chunking(512), Chunking(256), folder
    )


def trace_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the source document, offset and judge results for each hit in an evaluation."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    collection = Collection(spark, folder)
    build_collection(tables.documents(), collection)
    scored = score_questions(
        tables.read("eval_questions"), collection, Stages(spark, folder, "evaluation")
    )
    return trace_hits(scored, tables.read("corpus"))


def evaluate_with_reranker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each question after a reranker trained on human labels selects 2 of its 25 nearest chunks."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    embedder = CentroidEmbedder(tables.read("word_vectors"))
    labelled = tables.read("retrieved_contexts", spread=True).where(
        "human_labels IS NOT NULL"
    )
    model = fit_relevance_model(chunk_examples(labelled, embedder), RANKING_FEATURES)
    collection = Collection(spark, folder)
    config = Evaluation(reranker=Reranker(model, embedder))
    build_collection(tables.documents(), collection)
    scored = score_questions(
        tables.read("eval_questions"),
        collection,
        Stages(spark, folder, "evaluation"),
        config,
    )
    return scored.select("question_id", "chunk_ids", *METRICS)


def resume_evaluation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score all contexts in two runs; the second scores only the rows that the first did not checkpoint."""
    contexts = Tables(spark, data_dir).read("retrieved_contexts", spread=True)
    folder = resolve_output_folder(spark, output_dir)
    judge_with_checkpoints(contexts, folder, n_instalments=3, stop_after=1)
    return judge_with_checkpoints(contexts, folder, n_instalments=2)
