"""Brute-force DuckDB SQL reference implementations of selected training-data jobs."""

EXACT_COPIES = r"""
SELECT doc_id, min(doc_id) OVER same_text AS keep_id, count(*) OVER same_text AS group_size,
       row_number() OVER (PARTITION BY text_sha256 ORDER BY doc_id NULLS LAST) = 1 AS kept, text_sha256
FROM (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
WINDOW same_text AS (PARTITION BY text_sha256)
"""

_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH docs AS MATERIALIZED (SELECT row_number() OVER () AS row, doc_id, {_WORDS} AS words FROM documents),
windows AS MATERIALIZED (
    SELECT item_id, words[start : start + 9] AS passage
    FROM (
        SELECT *, unnest(range(1, greatest(len(words) - 9, 1) + 1)) AS start
        FROM (SELECT item_id::VARCHAR AS item_id, {_WORDS} AS words FROM benchmark)
        WHERE len(words) > 0
    )
),
stretches AS (
    SELECT row, start,
           list(word) OVER (PARTITION BY row ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS next
    FROM (SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM docs)
),
hits AS (
    SELECT row, count(DISTINCT position) AS n_hit, list_sort(list_distinct(list(item_id))) AS item_ids
    FROM (
        SELECT row, item_id, unnest(range(start, start + len(passage))) AS position
        FROM stretches JOIN windows ON next[1] = passage[1] AND next[1 : len(passage)] = passage
    )
    GROUP BY row
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
       sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (row)
"""
