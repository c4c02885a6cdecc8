"""DuckDB reference queries for the hyperparameter search jobs."""

from passagelab.queries.sql_parts import (
    BASELINE_ID,
    CONFIG_RANK_ORDER,
    METRIC_MEANS,
    VALID_CONFIG,
    centroid,
    chunks,
    contexts,
    hashed,
    judged,
)

_INDEX_KEY = "chunk_size, chunk_overlap, embed_model"


def _embed_with_both_models(relation: str, text: str) -> str:
    return f"""(
        SELECT *, 'hashed' AS embed_model FROM {hashed(relation, text)}
        UNION ALL BY NAME SELECT * EXCLUDE (n_known), 'centroid' AS embed_model FROM {centroid(relation, text)}
    )"""


# Common table expressions that score every valid config on every question.
_TRIALS = f"""
configs AS MATERIALIZED (SELECT * FROM param_grid WHERE {VALID_CONFIG}),
chunkings AS (SELECT DISTINCT chunk_size, chunk_overlap FROM configs),
trial_chunks AS MATERIALIZED {chunks(chunkings="chunkings")},
trial_indexes AS MATERIALIZED {_embed_with_both_models("trial_chunks", "text")},
trial_questions AS (SELECT * FROM {_embed_with_both_models("eval_questions", "question")}, chunkings),
trial_contexts AS (
    SELECT config_id, question_id, question, retrieved_chunks[1:top_k] AS retrieved_chunks
    FROM {contexts("trial_questions", "trial_indexes", "(SELECT max(top_k) FROM configs)", within=_INDEX_KEY)}
    JOIN configs USING ({_INDEX_KEY})
),
trial_scores AS MATERIALIZED {judged("trial_contexts")},
trial_means AS MATERIALIZED (
    SELECT * FROM configs LEFT JOIN (SELECT config_id, {METRIC_MEANS} FROM trial_scores GROUP BY ALL) USING (config_id)
)"""

TUNE_PARAMETER_GRID = f"""
WITH {_TRIALS}
SELECT config_id, is_valid, if(is_valid, coalesce(n, 0), NULL) AS n_chunks, context_relevancy, context_precision
FROM (SELECT config_id, {VALID_CONFIG} AS is_valid FROM param_grid)
LEFT JOIN trial_means USING (config_id)
LEFT JOIN (SELECT chunk_size, chunk_overlap, count(*) AS n FROM trial_chunks GROUP BY ALL)
    USING (chunk_size, chunk_overlap)
"""

PUBLISH_BEST_INDEX = f"""
WITH {_TRIALS}
SELECT id, original_document_id, text, embedding, config_id
FROM trial_indexes
JOIN (SELECT * FROM trial_means WHERE context_relevancy IS NOT NULL ORDER BY {CONFIG_RANK_ORDER} LIMIT 1) USING ({_INDEX_KEY})
"""

GREEDY_PARAMETER_SEARCH = f"""
WITH RECURSIVE {_TRIALS},
moves AS MATERIALIZED (
    SELECT a.config_id, a.context_relevancy, count(b.config_id)::INT AS n_neighbours,
           first(b.config_id ORDER BY round(b.context_relevancy, 9) DESC, b.config_id)
               FILTER (round(b.context_relevancy, 9) > round(a.context_relevancy, 9)) AS better
    FROM trial_means AS a LEFT JOIN trial_means AS b
        ON (a.chunk_size <> b.chunk_size)::INT + (a.chunk_overlap <> b.chunk_overlap)::INT
            + (a.embed_model <> b.embed_model)::INT + (a.top_k <> b.top_k)::INT = 1
    GROUP BY 1, 2
),
walk AS (
    SELECT 0 AS step, * FROM moves WHERE config_id = {BASELINE_ID}
    UNION ALL SELECT step + 1, moves.* FROM walk JOIN moves ON moves.config_id = walk.better
)
SELECT step, config_id, context_relevancy, n_neighbours, better IS NULL AS is_final FROM walk
"""

SUCCESSIVE_HALVING_SEARCH = f"""
WITH RECURSIVE {_TRIALS},
running AS MATERIALIZED (
    SELECT config_id, (count(*) OVER so_far)::INT AS n_questions,
           avg(context_relevancy) OVER so_far AS context_relevancy, count(*) OVER (PARTITION BY config_id) AS n_all
    FROM trial_scores WINDOW so_far AS (PARTITION BY config_id ORDER BY question_id)
),
heats AS (
    SELECT 1 AS round_number, *, row_number() OVER (ORDER BY {CONFIG_RANK_ORDER})::INT AS place, count(*) OVER () AS field
    FROM running WHERE n_questions = least(25, n_all)
    UNION ALL
    SELECT *, row_number() OVER (ORDER BY {CONFIG_RANK_ORDER})::INT, count(*) OVER ()
    FROM (
        SELECT round_number + 1, running.* FROM heats JOIN running
            ON running.config_id = heats.config_id AND running.n_questions = least(2 * heats.n_questions, heats.n_all)
        WHERE field > 1 AND heats.n_questions < heats.n_all AND place <= ceil(field / 2)
    )
)
SELECT round_number, config_id, n_questions, context_relevancy, place,
       place <= if(n_questions = n_all, 1, ceil(field / 2)) AS survives
FROM heats
"""
