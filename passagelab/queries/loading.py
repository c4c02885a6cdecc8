"""Load and normalize documents, questions and responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.operators.columns import as_documents, project, with_row_ids
from passagelab.operators.responses import parse_responses, explode_response_hits
from passagelab.operators.steps import DerivedColumn, apply_step
from passagelab.sources.datasets import limit_datasets, read_datasets, select_datasets
from passagelab.sources.parquet import read_documents
from passagelab.sources.questions import (
    parse_question_files,
    read_questions,
    write_questions,
)
from passagelab.sources.scratch import resolve_output_folder, create_scratch_folder
from passagelab.sources.tables import Tables
from passagelab.sources.versioned import write_with_quarantine


def scan_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus as documents with a non-null string id and a text column."""
    return Tables(spark, data_dir).documents()


def limit_rows(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the documents with the lowest ids, so that trial runs do not depend on the file layout."""
    return read_documents(spark, Tables(spark, data_dir).path("corpus"), limit=limit)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logged search questions to CSV files and read them back as an evaluation would."""
    questions = (
        Tables(spark, data_dir)
        .read("search_requests")
        .select(F.col("request_id").alias("question_id"), "question")
    )
    path = f"{create_scratch_folder(spark, 'questions')}/questions"
    write_questions(questions.distinct(), path)
    return read_questions(spark, path).select("id", "question")


def typed_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select and cast the columns of the stored chunks to match a collection schema."""
    schema = "object_id string, original_document_id string, text string, embedding array<float>"
    return project(Tables(spark, data_dir).read("stored_chunks"), schema)


def column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retrieved contexts with the column names that external evaluation tools expect."""
    mapping = {"id": "context_id", "contexts": "retrieved_chunks"}
    contexts = Tables(spark, data_dir).read("retrieved_contexts")
    return project(
        contexts, "id string, question string, contexts array<string>", mapping
    )


def append_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an NFC-normalized text column to the corpus using a pandas function."""
    step = DerivedColumn(
        lambda texts: texts.str.normalize("NFC"), "text string", "composed_text string"
    )
    return apply_step(
        Tables(spark, data_dir).read("corpus", spread=True), step, id_column="doc_id"
    )


def load_dataset_rows(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] | None = None,
    limit: int | None = 100,
    exports: str | None = None,
) -> DataFrame:
    """Load the first ``limit`` documents per dataset for a trial run, optionally filtered to ``names``.

    Reads from per-dataset folders under ``exports`` if given, otherwise from the corpus. Unknown names raise an error.
    """
    schema = "doc_id bigint, text string"
    if exports is None:
        corpus = Tables(spark, data_dir).read("corpus")
        df = limit_datasets(
            corpus if names is None else select_datasets(corpus, names), schema, limit
        )
    else:
        df = read_datasets(spark, exports, schema, names, limit)
    return as_documents(df, carry=["dataset"]).select("id", "dataset", "text")


def load_question_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load questions from all uploaded files. Invalid files and records are quarantined with a reason."""
    records = parse_question_files(
        Tables(spark, data_dir).read("question_files", spread=True)
    )
    valid_records, _ = write_with_quarantine(
        records, f"{resolve_output_folder(spark, output_dir)}/questions", "reason"
    )
    return valid_records.select("file_id", "record_number", "id", "question")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the corpus key with a surrogate id that is stable across reruns and row reordering."""
    return with_row_ids(
        Tables(spark, data_dir).read("corpus").select("dataset", "text")
    )


def extract_response_passages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract ranked passages and distances from raw vector store responses. Invalid bodies are quarantined."""
    responses = parse_responses(
        Tables(spark, data_dir).read("store_responses", spread=True)
    )
    deduplicated = responses.withColumn(
        "body", F.when(F.isnotnull("fault"), F.col("body"))
    ).dropDuplicates(["response_id"])
    valid_responses, _ = write_with_quarantine(
        deduplicated, f"{resolve_output_folder(spark, output_dir)}/responses", "fault"
    )
    return explode_response_hits(valid_responses)
