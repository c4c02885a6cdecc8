"""DuckDB reference SQL for the indexing jobs."""

from passagelab.queries.sql_parts import (
    CHANGED_CORPUS,
    CORPUS_INDEX,
    VALID_CHUNKING,
    chunks,
    hashed,
    strip_whitespace,
)

CHUNK_SPLIT = f"""
SELECT doc_id::VARCHAR AS id, coalesce(texts, []) AS chunks
FROM corpus
LEFT JOIN (SELECT doc_id, list(text ORDER BY chunk_index) AS texts FROM {chunks()} GROUP BY 1) USING (doc_id)
"""

CHUNK_DOCUMENTS = f"SELECT id, original_document_id, chunk_index, text FROM {chunks()}"

CUSTOM_CHUNK_COMPONENT = rf"""
SELECT doc_id || '_' || ((n - 1) // 3) AS id, doc_id::VARCHAR AS original_document_id,
       string_agg({strip_whitespace("sentence")}, ' ' ORDER BY n) AS text
FROM (
    SELECT doc_id, unnest(found) AS sentence, generate_subscripts(found, 1) AS n
    FROM (
        SELECT doc_id, list_filter(
            regexp_extract_all(text, '[^.!?\n]+[.!?]*'), lambda s: regexp_matches(s, '[\p{{L}}\p{{N}}]')
        ) AS found
        FROM corpus
    )
)
GROUP BY 1, 2
"""

CHUNKING_PROFILE = f"""
WITH pairs AS (SELECT DISTINCT chunk_size, chunk_overlap FROM param_grid WHERE {VALID_CHUNKING})
SELECT chunk_size, chunk_overlap, count(DISTINCT doc_id) AS n_documents,
       count(DISTINCT doc_id) FILTER (chunk_index > 0) AS n_split, count(text) AS n_chunks,
       coalesce(sum(length(text)), 0)::BIGINT AS n_chars, avg(length(text)) AS mean_length,
       max(length(text))::INT AS max_length
FROM pairs LEFT JOIN {chunks(chunkings="pairs")} USING (chunk_size, chunk_overlap)
GROUP BY ALL
"""

INDEX_CORPUS = f"SELECT id, original_document_id, text, embedding FROM {CORPUS_INDEX}"

INDEX_SCAN = (
    f"SELECT id, text AS passage, 'hashed' AS embedder, 64 AS dimension FROM {chunks()}"
)

REFRESH_INDEX = f"""
SELECT id, original_document_id, text, embedding, text IN (SELECT text FROM {chunks()}) AS reused
FROM {hashed(chunks(CHANGED_CORPUS))}
"""

RESUME_INDEXING = f"""
SELECT doc_id, count(id) AS n_chunks, coalesce(sum(length(stored.text)), 0)::BIGINT AS n_chars,
       coalesce(sum(list_sum(list_transform(embedding, lambda x: x * x))), 0)::BIGINT AS sum_squares
FROM corpus LEFT JOIN {CORPUS_INDEX} AS stored USING (doc_id)
GROUP BY doc_id
"""

_STAGE_COLUMNS = {
    "load": ("loaded", ["id", "text"]),
    "chunk": ("indexed", ["id", "original_document_id", "text"]),
    "embed": ("indexed", ["id", "original_document_id", "text", "embedding"]),
}
_COLUMN_PROFILES = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{column}' AS column_name, count(*) AS n_rows, count(*) - count({column}) AS n_null,
           count(*) FILTER (length({column}) = 0) AS n_empty, min(length({column}))::INT AS min_length,
           avg(length({column})) AS mean_length, max(length({column}))::INT AS max_length
    FROM {table}"""
    for stage, (table, columns) in _STAGE_COLUMNS.items()
    for column in columns
)

PROFILE_INDEX_STAGES = f"""
WITH loaded AS (SELECT doc_id::VARCHAR AS id, text FROM corpus), indexed AS MATERIALIZED {CORPUS_INDEX}
{_COLUMN_PROFILES}
"""

_BOTH_CHUNKINGS = "(SELECT unnest([512, 256]) AS chunk_size, 32 AS chunk_overlap)"
_BINNED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{stage}' AS stage, '{column}' AS column_name, coalesce(length({column}) // 16 * 16, -1)::INT AS bin_start,
           chunk_size
    FROM {table}"""
    for stage, (table, columns) in _STAGE_COLUMNS.items()
    for column in columns
)

COMPARE_STAGE_PROFILES = f"""
WITH loaded AS (SELECT doc_id::VARCHAR AS id, text, chunk_size FROM corpus, {_BOTH_CHUNKINGS}),
indexed AS MATERIALIZED {hashed(chunks(chunkings=_BOTH_CHUNKINGS))}
SELECT *, sum(n_before) OVER so_far / nullif(sum(n_before) OVER whole, 0) AS share_before,
       sum(n_after) OVER so_far / nullif(sum(n_after) OVER whole, 0) AS share_after
FROM (
    SELECT stage, column_name, bin_start, count(*) FILTER (chunk_size = 512) AS n_before,
           count(*) FILTER (chunk_size = 256) AS n_after
    FROM ({_BINNED_VALUES}) GROUP BY ALL
)
WINDOW whole AS (PARTITION BY stage, column_name), so_far AS (PARTITION BY stage, column_name ORDER BY bin_start)
"""
