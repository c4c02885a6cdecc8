"""DuckDB reference queries for the vector store jobs."""

from passagelab.queries.sql_parts import (
    CHANGED_CORPUS,
    CORPUS_INDEX,
    VALID_RESPONSES,
    LATEST_CHANGES,
    METRIC_MEANS,
    OBJECTS,
    REQUESTS,
    all_finite,
    chunks,
    distance,
    hashed,
    judged,
    request_contexts,
    request_hits,
    strip_whitespace,
    is_valid_vector,
)

VALIDATE_STORED_VECTORS = f"""
SELECT object_id, collection_name, len(embedding)::INT AS dimension, CASE
    WHEN embedding IS NULL THEN 'no_vector'
    WHEN len(embedding) <> 64 THEN 'wrong_length'
    WHEN NOT {all_finite("embedding")} THEN 'not_finite'
    WHEN NOT {is_valid_vector("embedding")} THEN 'zero_vector'
    WHEN text IS NULL OR text = '' THEN 'no_text'
    ELSE 'ok'
END AS status
FROM {OBJECTS}
"""

EXPORT_TO_STORE = f"""
SELECT collection_name, chunk_id, object_id, text, embedding
FROM {OBJECTS} WHERE text <> '' AND len(embedding) = 64 AND {is_valid_vector("embedding")}
QUALIFY row_number() OVER (PARTITION BY collection_name, chunk_id ORDER BY written_at DESC, object_id DESC) = 1
"""

INDEX_INTO_STORE = f"""
SELECT collection_name, chunk_id, text, embedding FROM ({EXPORT_TO_STORE}) WHERE collection_name <> 'index'
UNION ALL SELECT 'index', id, text, embedding FROM {CORPUS_INDEX} WHERE {is_valid_vector("embedding")}
"""

SYNC_LIVE_STORE = f"""
SELECT collection_name, chunk_id, CASE
    WHEN old.text IS NULL THEN 'inserted'
    WHEN new.text IS NULL THEN 'deleted'
    WHEN old.text <> new.text OR old.embedding <> new.embedding THEN 'updated'
    ELSE 'kept'
END AS action, new.text, new.embedding
FROM ({INDEX_INTO_STORE}) AS old FULL JOIN (
    SELECT collection_name, chunk_id, text, embedding FROM ({EXPORT_TO_STORE}) WHERE collection_name <> 'index'
    UNION ALL SELECT 'index', id, text, embedding FROM {hashed(chunks(CHANGED_CORPUS))} WHERE {is_valid_vector("embedding")}
) AS new USING (collection_name, chunk_id)
"""

STORE_LOOKUP = f"""
WITH calls AS (
    SELECT response_id, row_number() OVER (PARTITION BY request_id ORDER BY answered_at, response_id) AS n
    FROM (SELECT DISTINCT * FROM store_responses)
),
successes AS (
    SELECT request_id, n, passages FROM calls JOIN {VALID_RESPONSES} USING (response_id)
    WHERE n <= 3 QUALIFY n = min(n) OVER (PARTITION BY request_id)
)
SELECT request_id, coalesce(n, 3)::INT AS n_calls, n IS NOT NULL AS succeeded, passages AS retrieved_chunks
FROM {REQUESTS} LEFT JOIN successes USING (request_id)
"""

EVALUATE_THROUGH_STORE = f"""
WITH looked_up AS MATERIALIZED (
    SELECT * FROM ({STORE_LOOKUP}) JOIN {REQUESTS} USING (request_id) SEMI JOIN {OBJECTS} USING (collection_name)
),
answers AS (SELECT request_id, question, retrieved_chunks FROM looked_up WHERE succeeded)
SELECT collection_name, count(n_calls) > 0 AS is_present, count(*) AS n_requests,
       coalesce(sum(n_calls), 0)::BIGINT AS n_calls, count(*) - count(n_chunks) AS n_failed,
       count(*) FILTER (n_chunks = 0) AS n_without_hits, {METRIC_MEANS}
FROM {REQUESTS}
LEFT JOIN (SELECT request_id, n_calls FROM looked_up) USING (request_id)
LEFT JOIN {judged("answers")} USING (request_id)
GROUP BY collection_name
"""

COLLECTION_CATALOG = f"""
SELECT collection_name, objects IS NOT NULL AS is_present, coalesce(objects, 0) AS n_objects,
       coalesce(chunk_ids, 0) AS n_chunk_ids, dimension, last_written_at, coalesce(requests, 0) AS n_requests
FROM (
    SELECT collection_name, count(*) AS objects, count(DISTINCT chunk_id) AS chunk_ids,
           max(written_at) AS last_written_at
    FROM {OBJECTS} GROUP BY ALL
)
LEFT JOIN (
    SELECT collection_name, first(n ORDER BY times DESC, n)::INT AS dimension
    FROM (SELECT collection_name, len(embedding) AS n, count(*) AS times FROM {OBJECTS} GROUP BY ALL)
    WHERE n IS NOT NULL GROUP BY ALL
) USING (collection_name)
FULL JOIN (SELECT collection_name, count(*) AS requests FROM {REQUESTS} GROUP BY ALL) USING (collection_name)
"""

RECONCILE_STORE = f"""
SELECT doc_id, coalesce(n, 0) AS n_objects, CASE
    WHEN n IS NULL THEN 'missing' WHEN wanted IS NULL THEN 'orphaned'
    WHEN changed_at > written_at THEN 'stale' ELSE 'current'
END AS status
FROM (SELECT doc_id, true AS wanted FROM {CHANGED_CORPUS} WHERE {strip_whitespace("text")} <> '')
FULL JOIN (
    SELECT original_document_id AS doc_id, count(*) AS n, max(written_at) AS written_at
    FROM stored_chunks WHERE original_document_id IS NOT NULL GROUP BY ALL
) USING (doc_id)
LEFT JOIN {LATEST_CHANGES} USING (doc_id)
"""

EMBEDDING_DRIFT = f"""
SELECT object_id, previous_object_id, text IS DISTINCT FROM old_text AS text_changed,
       CASE WHEN {is_valid_vector("embedding")} AND {is_valid_vector("old_embedding")} AND len(embedding) = len(old_embedding)
           THEN {distance("embedding", "old_embedding")} END AS distance
FROM (
    SELECT *, lag(object_id) OVER writes AS previous_object_id, lag(text) OVER writes AS old_text,
           lag(embedding) OVER writes AS old_embedding
    FROM {OBJECTS} WINDOW writes AS (PARTITION BY collection_name, chunk_id ORDER BY written_at, object_id)
)
WHERE previous_object_id IS NOT NULL
"""

STORE_HEALTH_DAILY = f"""
SELECT collection_name, make_timestamp(epoch_us(requested_at))::DATE AS request_day, count(*) AS n_requests,
       count(*) FILTER (n IS NULL) AS n_unanswered, count(*) FILTER (n > 0 AND good_at IS NULL) AS n_failed,
       count(*) FILTER (n > 1) AS n_retried, avg(latency) AS mean_latency_ms, max(latency) AS max_latency_ms
FROM (
    SELECT *, if(good_at < requested_at, 0, (epoch_us(good_at) - epoch_us(requested_at)) / 1000) AS latency
    FROM {REQUESTS}
    LEFT JOIN (SELECT request_id, count(DISTINCT response_id) AS n FROM store_responses GROUP BY ALL) USING (request_id)
    LEFT JOIN (SELECT request_id, min(answered_at) AS good_at FROM {VALID_RESPONSES} GROUP BY ALL) USING (request_id)
)
GROUP BY 1, 2
"""

AUDIT_STORE_RECALL = f"""
SELECT collection_name, count(*) AS n_requests, sum(len(retrieved_chunks))::BIGINT AS n_expected,
       sum(len(list_filter(retrieved_chunks, lambda passage, n:
           len(list_filter(retrieved_chunks[1:n], lambda p: p IS NOT DISTINCT FROM passage))
               <= len(list_filter(passages, lambda p: p IS NOT DISTINCT FROM passage))
       )))::BIGINT AS n_found,
       n_found / nullif(n_expected, 0) AS recall
FROM {request_contexts()} JOIN (
    SELECT request_id, passages FROM {VALID_RESPONSES}
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY answered_at, response_id) = 1
) USING (request_id)
GROUP BY collection_name
"""

INDEX_COVERAGE = f"""
SELECT collection_name, count(*) AS n_objects, count(n) AS n_retrieved, coalesce(sum(n), 0)::BIGINT AS n_hits,
       count(n) / count(*) AS coverage, first(object_id ORDER BY n DESC, object_id) FILTER (n > 0) AS top_object_id,
       max(n) AS top_hits
FROM {OBJECTS} LEFT JOIN (SELECT object_id, count(*) AS n FROM {request_hits()} GROUP BY ALL) USING (object_id)
GROUP BY collection_name
"""
