"""DuckDB reference SQL for the loading jobs."""

from passagelab.queries.sql_parts import VALID_RESPONSES

SCAN_PARQUET = "SELECT doc_id::VARCHAR AS id, text FROM corpus"

LIMIT_ROWS = f"{SCAN_PARQUET} ORDER BY doc_id LIMIT 100"

SCAN_CSV = "SELECT DISTINCT request_id::VARCHAR AS id, question FROM search_requests"

TYPED_PROJECTION = """
SELECT object_id::VARCHAR AS object_id, original_document_id::VARCHAR AS original_document_id, text, embedding
FROM stored_chunks
"""

COLUMN_MAPPING = "SELECT context_id::VARCHAR AS id, question, retrieved_chunks AS contexts FROM retrieved_contexts"

APPEND_COLUMN = "SELECT *, nfc_normalize(text) AS composed_text FROM corpus"

LOAD_DATASET_ROWS = """
SELECT doc_id::VARCHAR AS id, dataset, text FROM corpus
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY doc_id) <= 100
"""

# Tokenizes each file into fields and counts line endings, whereas the Spark job splits it into records first.
LOAD_QUESTION_FILES = r"""
WITH lexed AS (
    SELECT file_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS n
    FROM (
        SELECT file_id, regexp_extract_all(
            regexp_replace(file_text, '^\x{FEFF}', '') || chr(13) || chr(10), '("[^"]*")*[^;\n]*[;\n]'
        ) AS parts
        FROM question_files
    )
),
fields AS (
    SELECT file_id, n, regexp_replace(part, '(;|\r?\n)$', '') AS raw,
           count_if(part[-1] <> ';') OVER (PARTITION BY file_id ORDER BY n DESC) AS lines_left
    FROM lexed
),
records AS (
    SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY lines_left DESC) - 1)::INT AS record_number,
           list(if(regexp_full_match(raw, '(?s)".*"'), replace(raw[2:-2], '""', '"'), raw) ORDER BY n) AS cells
    FROM fields GROUP BY file_id, lines_left HAVING list(raw) <> ['']
),
headers AS (
    SELECT file_id, cells AS names FROM records
    WHERE record_number = 0
        AND len(list_filter(cells, lambda c: c = 'id')) = 1 AND len(list_filter(cells, lambda c: c = 'question')) = 1
)
SELECT file_id, record_number, cells[list_position(names, 'id')]::BIGINT AS id,
       nullif(cells[list_position(names, 'question')], '') AS question
FROM records JOIN headers USING (file_id)
WHERE len(cells) = len(names) AND regexp_full_match(cells[list_position(names, 'id')], '[0-9]{1,18}')
"""

EXTRACT_RESPONSE_PASSAGES = f"""
SELECT response_id, generate_subscripts(passages, 1)::INT AS hit_rank, request_id, collection_name,
       unnest(passages) AS passage, unnest(distances) AS distance
FROM {VALID_RESPONSES}
"""
