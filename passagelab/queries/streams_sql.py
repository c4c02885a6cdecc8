"""DuckDB reference queries for the streaming jobs' output after all available data is processed."""

from passagelab.queries.sql_parts import (
    CONFIG_RANK_ORDER,
    CURRENT_SCORES,
    VALID_RESPONSES,
    LATEST_CHANGES,
    METRIC_MEANS,
    REQUESTS,
    chunks,
    hashed,
    judged,
    request_contexts,
)

STREAM_INDEX_CHANGES = f"""
WITH edits AS (SELECT * FROM {LATEST_CHANGES} WHERE NOT is_delete)
SELECT id, original_document_id, indexed.text, embedding, change_id
FROM {hashed(chunks("edits"))} AS indexed JOIN edits USING (doc_id)
"""

STREAM_RETRIEVE = (
    f"SELECT request_id, object_ids, retrieved_chunks FROM {request_contexts()}"
)

STREAM_MATCH_RESPONSES = f"""
SELECT response_id, request_id, question, passages AS retrieved_chunks,
       epoch_us(answered_at) - epoch_us(requested_at) AS latency_us
FROM {VALID_RESPONSES} JOIN {REQUESTS} USING (request_id)
WHERE latency_us BETWEEN 0 AND 60000000
"""

STREAM_RELEVANCY_DAILY = f"""
SELECT make_timestamp(epoch_us(retrieved_at))::DATE AS retrieved_day, count(*) AS n_contexts,
       count(*) FILTER (n_chunks = 0) AS n_without_chunks, {METRIC_MEANS}
FROM {judged("retrieved_contexts")} GROUP BY 1
"""

STREAM_CONFIG_LEADERBOARD = f"""
SELECT *, row_number() OVER (ORDER BY {CONFIG_RANK_ORDER})::INT AS place
FROM (
    SELECT config_id, count(DISTINCT run_id) AS n_runs, count(context_relevancy) AS n_scored,
           avg(context_relevancy) AS context_relevancy
    FROM {CURRENT_SCORES} GROUP BY config_id
)
"""
