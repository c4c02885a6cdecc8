"""DuckDB reference queries for the evaluation jobs."""

from passagelab.queries.loading_sql import LOAD_QUESTION_FILES
from passagelab.queries.sql_parts import (
    CORPUS_INDEX,
    EMBEDDED_QUESTIONS,
    METRIC_MEANS,
    candidates,
    chunks,
    contexts,
    hashed,
    judged,
    keyword_hits,
    request_contexts,
)

_CONTEXTS = contexts(EMBEDDED_QUESTIONS, CORPUS_INDEX)
_N_WITHOUT_HITS = "count(*) FILTER (n_chunks = 0) AS n_without_hits"

EVALUATE_RETRIEVAL = f"SELECT count(*) AS n_questions, {_N_WITHOUT_HITS}, {METRIC_MEANS} FROM {judged(_CONTEXTS)}"

_STAGE_COLUMN_COUNTS = {"load": 2, "embed": 3, "retrieve": 4, "score": 6}
_PROFILED_COLUMNS = [
    "id",
    "question",
    "embedding",
    "retrieved_chunks",
    "context_relevancy",
    "context_precision",
]
_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
           count(*) FILTER ({column} = 0) AS n_zero, min({column})::DOUBLE AS min_measure,
           avg({column}) AS mean_measure, max({column})::DOUBLE AS max_measure
    FROM measures"""
    for stage, n_columns in _STAGE_COLUMN_COUNTS.items()
    for column in _PROFILED_COLUMNS[:n_columns]
)

PROFILE_EVALUATION_STAGES = f"""
WITH measures AS MATERIALIZED (
    SELECT length(question_id::VARCHAR) AS id, length(scored.question) AS question, len(embedding) AS embedding,
           len(retrieved_chunks) AS retrieved_chunks, context_relevancy, context_precision
    FROM {judged(_CONTEXTS)} AS scored JOIN {EMBEDDED_QUESTIONS} USING (question_id)
)
{_COLUMN_PROFILES}
"""

# The exact-search baseline of evaluate_approximate_retrieval, which does not depend on the index.
EXACT_QUESTION_SCORES = f"SELECT question_id, distances, context_relevancy, context_precision FROM {judged(_CONTEXTS)}"

EVALUATE_QUESTION_FILES = f"""
WITH uploaded AS (
    SELECT file_id, record_number, dataset, question FROM ({LOAD_QUESTION_FILES}) JOIN question_files USING (file_id)
),
by_dataset AS (SELECT indexed.*, dataset FROM {CORPUS_INDEX} AS indexed JOIN corpus USING (doc_id)),
answered AS {contexts(hashed("uploaded", "question"), "by_dataset", 2, "file_id, record_number", "dataset")}
SELECT file_id, dataset, count(record_number) AS n_questions, {_N_WITHOUT_HITS}, {METRIC_MEANS}
FROM question_files LEFT JOIN {judged("answered")} USING (file_id, dataset)
GROUP BY file_id, dataset
"""

EVALUATE_STORED_COLLECTIONS = f"""
SELECT collection_name, count(*) AS n_requests, {_N_WITHOUT_HITS}, {METRIC_MEANS},
       list_avg(flatten(list(distances))) AS mean_distance
FROM {judged(request_contexts())} GROUP BY collection_name
"""

REINDEX_AND_COMPARE = f"""
WITH smaller_chunks AS {hashed(chunks(chunkings="(SELECT 256 AS chunk_size, 32 AS chunk_overlap)"))}
SELECT question_id, b.context_relevancy AS relevancy_before, a.context_relevancy AS relevancy_after,
       ['worse', 'same', 'better'][2 + sign(round(a.context_relevancy, 9) - round(b.context_relevancy, 9))] AS outcome,
       len(list_intersect(
           list_transform(b.chunk_ids, lambda c: split_part(c, '_', 1)),
           list_transform(a.chunk_ids, lambda c: split_part(c, '_', 1))
       ))::INT AS n_shared_documents
FROM {judged(_CONTEXTS)} AS b JOIN {judged(contexts(EMBEDDED_QUESTIONS, "smaller_chunks"))} AS a USING (question_id)
"""

TRACE_EVALUATION = f"""
WITH single_hits AS (
    SELECT question_id, question, generate_subscripts(chunk_ids, 1)::INT AS hit_rank, unnest(chunk_ids) AS chunk_id,
           unnest(distances) AS distance, [unnest(retrieved_chunks)] AS retrieved_chunks
    FROM {_CONTEXTS}
)
SELECT question_id, hit_rank, chunk_id, distance, doc_id, dataset,
       (strpos(text, retrieved_chunks[1]) - 1)::INT AS first_offset, n_sentences, n_relevant
FROM {judged("single_hits")} JOIN corpus ON doc_id = split_part(chunk_id, '_', 1)::BIGINT
"""

# All columns of resume_evaluation except the pass in which a row was checkpointed.
UNINTERRUPTED_SCORES = f"SELECT context_id, context_relevancy, context_precision FROM {judged('retrieved_contexts')}"

KEYWORD_HITS = f"SELECT * FROM {keyword_hits()}"

EVALUATE_HYBRID_RETRIEVAL = f"""
WITH listed AS MATERIALIZED (
    SELECT question_id, 'keyword' AS method, id, hit_rank FROM ({KEYWORD_HITS})
    UNION ALL
    SELECT question_id, 'vector', id, row_number() OVER (PARTITION BY question_id ORDER BY distance, id) AS hit_rank
    FROM {candidates(EMBEDDED_QUESTIONS, CORPUS_INDEX, "question_id", "id")} QUALIFY hit_rank <= 25
),
fused AS (
    SELECT question_id, 'hybrid', id,
           row_number() OVER (PARTITION BY question_id ORDER BY round(sum(1 / (60 + hit_rank)), 9) DESC, id)
    FROM listed GROUP BY question_id, id
),
retrieved AS (
    SELECT question_id, question, method, coalesce(ids, []) AS chunk_ids, coalesce(texts, []) AS retrieved_chunks
    FROM (SELECT *, unnest(['keyword', 'vector', 'hybrid']) AS method FROM eval_questions) LEFT JOIN (
        SELECT question_id, method, list(id ORDER BY hit_rank) AS ids, list(text ORDER BY hit_rank) AS texts
        FROM (SELECT * FROM listed UNION ALL SELECT * FROM fused) JOIN {chunks()} USING (id)
        WHERE hit_rank <= 2 GROUP BY ALL
    ) USING (question_id, method)
)
SELECT question_id, method, chunk_ids, context_relevancy, context_precision FROM {judged("retrieved")}
"""
