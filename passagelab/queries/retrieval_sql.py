"""DuckDB reference SQL for the exact retrieval jobs."""

from passagelab.queries.sql_parts import (
    CHANGED_CORPUS,
    CORPUS_INDEX,
    EMBEDDED_QUESTIONS,
    METRIC_MEANS,
    REQUEST_CANDIDATES,
    REQUESTS,
    centroid,
    chunks,
    contexts,
    distance,
    hashed,
    judged,
    keyword_hits,
    request_contexts,
    request_hits,
    tokens,
    is_valid_vector,
)

RETRIEVE_CHUNKS = f"""
SELECT question_id, question, retrieved_chunks, chunk_ids, distances FROM {contexts(EMBEDDED_QUESTIONS, CORPUS_INDEX)}
"""

KNN_SEARCH = f"SELECT * FROM {request_hits()}"

SEARCH_REFRESHED_KEYWORDS = f"SELECT question_id, hit_rank, id AS chunk_id, score FROM {keyword_hits(CHANGED_CORPUS)}"

RETRIEVE_DOCUMENTS = f"""
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY distance, original_document_id)::INT AS hit_rank,
       original_document_id, object_id, distance
FROM (
    SELECT request_id, top_k, original_document_id, object_id, distance
    FROM {REQUEST_CANDIDATES} JOIN stored_chunks USING (object_id)
    WHERE original_document_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id, original_document_id ORDER BY distance, object_id) = 1
)
QUALIFY hit_rank <= top_k
"""

VECTOR_DISTANCE = f"""
WITH pairs AS (
    SELECT context_id, embedding AS asked, generate_subscripts(retrieved_chunks, 1)::INT AS hit_rank,
           unnest(retrieved_chunks) AS text
    FROM {hashed("retrieved_contexts", "question")}
)
SELECT context_id, hit_rank,
       CASE WHEN {is_valid_vector("asked")} AND {is_valid_vector("embedding")} THEN {distance("asked", "embedding")} END AS distance
FROM {hashed("pairs")}
"""

IDF_WEIGHTED_RETRIEVAL = f"""
WITH all_chunks AS MATERIALIZED {chunks()},
weights AS MATERIALIZED (
    SELECT word, ln(((SELECT count(*) FROM all_chunks) + 1) / (count(DISTINCT id) + 1)) AS weight
    FROM (SELECT id, unnest({tokens("text")}) AS word FROM all_chunks) GROUP BY word
),
weighted_questions AS {hashed("eval_questions", "question", 256, "weights")},
weighted_chunks AS {hashed("all_chunks", "text", 256, "weights")}
SELECT question_id, generate_subscripts(chunk_ids, 1)::INT AS hit_rank, unnest(chunk_ids) AS chunk_id,
       unnest(distances) AS distance
FROM {contexts("weighted_questions", "weighted_chunks")}
"""

KNOWN_PASSAGE_HITS = f"""
WITH sources AS MATERIALIZED (
    SELECT item_id, doc_id FROM benchmark JOIN documents ON contains(documents.text, benchmark.text)
),
hits AS (
    SELECT item_id, generate_subscripts(chunk_ids, 1) AS hit_rank,
           split_part(unnest(chunk_ids), '_', 1)::BIGINT AS doc_id
    FROM {contexts(hashed("benchmark"), hashed(chunks("documents")), 25, "item_id")}
)
SELECT item_id, coalesce(n, 0) AS n_sources, best::INT AS first_source_rank,
       coalesce(best <= 2, false) AS found_in_top_2
FROM benchmark
LEFT JOIN (SELECT item_id, count(*) AS n FROM sources GROUP BY ALL) USING (item_id)
LEFT JOIN (
    SELECT item_id, min(hit_rank) AS best FROM hits JOIN sources USING (item_id, doc_id) GROUP BY ALL
) USING (item_id)
"""

RELEVANCY_BY_DISTANCE = f"""
WITH single_hits AS (
    SELECT question, [passage] AS retrieved_chunks, distance FROM {request_hits()} JOIN {REQUESTS} USING (request_id)
)
SELECT (round(distance * 1e9)::BIGINT // 100000000)::INT AS bucket, count(*) AS n_hits,
       sum(n_useful)::BIGINT AS n_useful, sum(n_sentences)::BIGINT AS n_sentences,
       sum(n_relevant)::BIGINT AS n_relevant,
       if(sum(n_sentences) = 0, 0, sum(n_relevant) / sum(n_sentences)) AS relevant_share
FROM {judged("single_hits")} GROUP BY 1
"""

TOP_K_SWEEP = f"""
WITH depths AS (SELECT unnest([1, 2, 5, 10, 25]) AS top_k),
cut AS (
    SELECT top_k, request_id, question, retrieved_chunks[1:top_k] AS retrieved_chunks
    FROM {request_contexts("25")}, depths
)
SELECT top_k, count(request_id) AS n_requests, coalesce(sum(n_chunks), 0)::BIGINT AS n_hits, {METRIC_MEANS},
       avg(coalesce(list_sum(list_transform(retrieved_chunks, lambda c: length(c))), 0))
           FILTER (request_id IS NOT NULL) AS mean_context_chars
FROM depths LEFT JOIN {judged("cut")} USING (top_k) GROUP BY top_k
"""

COMPARE_EMBEDDERS = f"""
WITH by_hash AS {contexts(EMBEDDED_QUESTIONS, CORPUS_INDEX, 25)},
by_centroid AS {contexts(centroid("eval_questions", "question"), centroid(chunks()), 25)}
SELECT question_id, h.context_relevancy AS hashed_relevancy, c.context_relevancy AS centroid_relevancy,
       len(list_intersect(h.chunk_ids[1:2], c.chunk_ids[1:2]))::INT AS n_shared_top_2,
       len(list_intersect(h.chunk_ids, c.chunk_ids))::INT AS n_shared_top_25
FROM {judged("(SELECT * REPLACE (retrieved_chunks[1:2] AS retrieved_chunks) FROM by_hash)")} AS h
JOIN {judged("(SELECT * REPLACE (retrieved_chunks[1:2] AS retrieved_chunks) FROM by_centroid)")} AS c
    USING (question_id)
"""
