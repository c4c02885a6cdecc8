"""DuckDB reference queries for the embedding jobs."""

from passagelab.queries.sql_parts import (
    EMBEDDED_QUESTIONS,
    centroid,
    chunks,
    hashed,
    occurrence_weight,
    tokens,
)

EMBED_QUESTIONS = f"SELECT question_id, question, embedding FROM {EMBEDDED_QUESTIONS}"

EMBED_WORD_CENTROID = f"SELECT id, len({tokens('text')})::INT AS n_tokens, n_known, embedding FROM {centroid(chunks())}"

FILL_MISSING_VECTORS = f"""
SELECT object_id, if(text IS NULL, 'none', 'default') AS origin, embedding AS new_embedding
FROM {centroid("(SELECT object_id, text FROM stored_chunks WHERE embedding IS NULL)")}
UNION ALL SELECT object_id, 'supplied', NULL FROM stored_chunks WHERE embedding IS NOT NULL
"""

REEMBED_WITH_MODEL = f"""
SELECT object_id, list_transform(counts, lambda x: if(norm = 0, 0, x / norm))::FLOAT[] AS embedding
FROM (
    SELECT object_id, embedding::DOUBLE[] AS counts, sqrt(list_dot_product(counts, counts)) AS norm
    FROM {hashed("(SELECT object_id, text FROM stored_chunks)", dimension=128)}
)
"""

COUNT_WORD_OCCURRENCES = f"""
SELECT *, {occurrence_weight()} AS weight, word IN (SELECT word FROM word_vectors) AS has_vector
FROM (
    SELECT word, count(*) AS occurrences, count(DISTINCT doc_id) AS n_documents
    FROM (SELECT doc_id, unnest({tokens("text")}) AS word FROM corpus) GROUP BY word
)
"""
