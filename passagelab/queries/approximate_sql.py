"""DuckDB reference queries for the cell index search jobs that return exact results."""

from passagelab.queries.sql_parts import (
    CHANGED_CORPUS,
    EMBEDDED_QUESTIONS,
    OBJECTS,
    REQUESTS,
    candidates,
    chunks,
    hashed,
)

SEARCH_REFRESHED_INDEX = f"""
SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY distance, id)::INT AS hit_rank,
       id AS chunk_id, distance
FROM {candidates(EMBEDDED_QUESTIONS, hashed(chunks(CHANGED_CORPUS)), "question_id", "id")}
QUALIFY hit_rank <= 2
"""

KNN_SEARCH_ALL_COLLECTIONS = f"""
SELECT request_id, hit_rank, object_id, collection_name, distance
FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, object_id)::INT AS hit_rank
    FROM {candidates(REQUESTS, OBJECTS, "request_id", "object_id")} QUALIFY hit_rank <= 2
) JOIN {OBJECTS} USING (object_id)
"""
