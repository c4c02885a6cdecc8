"""The standard input tables, each stored as a file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from passagelab.sources.parquet import read_documents, read_parquet

SCHEMAS = {
    "corpus": "doc_id bigint, dataset string, text string",
    "corpus_changes": (
        "change_id bigint, doc_id bigint, is_delete boolean, text string, changed_at timestamp, "
        "received_at timestamp"
    ),
    "eval_questions": "question_id bigint, question_set string, question string",
    "question_files": "file_id bigint, dataset string, file_text string",
    "stored_chunks": (
        "object_id bigint, collection_name string, chunk_id string, original_document_id bigint, "
        "text string, embedding array<float>, written_at timestamp"
    ),
    "search_requests": (
        "request_id bigint, collection_name string, question string, embedding array<float>, top_k int, "
        "requested_at timestamp, logged_at timestamp"
    ),
    "store_responses": "response_id bigint, request_id bigint, body string, answered_at timestamp",
    "retrieved_contexts": (
        "context_id bigint, config_id bigint, question string, retrieved_chunks array<string>, "
        "human_labels array<boolean>, retrieved_at timestamp"
    ),
    "judge_replies": (
        "reply_id bigint, context_id bigint, judge string, http_status int, reply string, "
        "billed_tokens int, replied_at timestamp"
    ),
    "run_scores": (
        "score_id bigint, run_id bigint, config_id bigint, question_id bigint, context_relevancy float, "
        "context_precision float, scored_at timestamp"
    ),
    "param_grid": "config_id bigint, chunk_size int, chunk_overlap int, embed_model string, top_k int",
    "word_vectors": "word string, vector array<float>, occurrences bigint",
    "documents": "doc_id bigint, text string",
    "benchmark": "item_id bigint, text string",
}


@dataclass(frozen=True)
class Tables:
    """Reads the standard input tables under ``data_dir``."""

    spark: SparkSession
    data_dir: str

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{str(self.data_dir).rstrip('/')}/{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read a table with its declared schema; see :func:`read_parquet` for ``spread``."""
        return read_parquet(self.spark, self.path(name), SCHEMAS[name], spread=spread)

    def documents(self, name: str = "corpus") -> DataFrame:
        """Read a document table as ``id`` and ``text``, ready for chunking."""
        return read_documents(self.spark, self.path(name))
