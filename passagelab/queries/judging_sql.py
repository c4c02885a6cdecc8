"""DuckDB reference SQL for the judging jobs."""

from passagelab.queries.sql_parts import (
    METRIC_MEANS,
    average_precision,
    judged,
    sentences,
    tokens,
)

_JUDGED_CONTEXTS = judged("retrieved_contexts")
_SUCCEEDED = "coalesce(http_status = 200 AND reply IS NOT NULL, false)"
_N_SENTENCES = f"len(flatten(list_transform(coalesce(retrieved_chunks, []), lambda c: {sentences('c')})))::INT"
_N_EXTRACTED = f"""CASE
    WHEN {tokens("reply")} = ['insufficient', 'information'] THEN 0
    WHEN reply IS NOT NULL THEN len({sentences("reply")})
END::INT"""
_REPLY_SCORE = f"""CASE
    WHEN reply IS NOT NULL THEN if({_N_SENTENCES} = 0, 0, least(1, {_N_EXTRACTED} / {_N_SENTENCES}))
END"""

CONTEXT_RELEVANCY = f"SELECT context_id, n_sentences, n_relevant, context_relevancy FROM {_JUDGED_CONTEXTS}"

CONTEXT_PRECISION = (
    f"SELECT context_id, n_chunks, n_useful, context_precision FROM {_JUDGED_CONTEXTS}"
)

MEAN_METRICS = f"""
SELECT count(*) AS n_questions, count(*) FILTER (n_chunks = 0) AS n_without_hits, count(*) AS n_scored, {METRIC_MEANS}
FROM {_JUDGED_CONTEXTS}
"""

# Covers all columns of judge_with_retries except error_text.
RETRIED_JUDGEMENTS = f"""
SELECT context_id, coalesce(n, 3)::INT AS n_calls, {_REPLY_SCORE} AS context_relevancy
FROM retrieved_contexts LEFT JOIN (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY context_id ORDER BY replied_at, reply_id) AS n
        FROM (SELECT DISTINCT * FROM judge_replies WHERE judge = 'arbiter_large')
    )
    WHERE n <= 3 AND {_SUCCEEDED} QUALIFY n = min(n) OVER (PARTITION BY context_id)
) USING (context_id)
"""

# Covers all columns of judge_within_rate_limit except call_times.
THROTTLED_JUDGEMENTS = f"""
WITH made AS (
    SELECT *, {_SUCCEEDED} AS succeeded, http_status IS NOT DISTINCT FROM 429 AS throttled
    FROM (SELECT DISTINCT * FROM judge_replies WHERE judge = 'arbiter_large')
    WINDOW earlier AS (
        PARTITION BY context_id ORDER BY replied_at, reply_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) FILTER (succeeded) OVER earlier = 0 AND count(*) FILTER (NOT throttled) OVER earlier < 3
)
SELECT context_id, if(reply IS NULL, coalesce(waits, 0) + 3, calls)::INT AS n_calls,
       coalesce(waits, 0)::INT AS n_throttled, {_REPLY_SCORE} AS context_relevancy
FROM retrieved_contexts LEFT JOIN (
    SELECT context_id, count(*) AS calls, count(*) FILTER (throttled) AS waits, max(reply) FILTER (succeeded) AS reply
    FROM made GROUP BY context_id
) USING (context_id)
"""

SCORE_JUDGE_REPLIES = f"""
SELECT context_id, judge, reply_id, {_N_EXTRACTED} AS n_extracted, {_N_SENTENCES} AS n_sentences,
       {_REPLY_SCORE} AS context_relevancy
FROM (SELECT DISTINCT context_id, judge FROM judge_replies)
JOIN retrieved_contexts USING (context_id)
LEFT JOIN (
    SELECT * FROM judge_replies WHERE {_SUCCEEDED}
    QUALIFY row_number() OVER (PARTITION BY context_id, judge ORDER BY replied_at DESC, reply_id DESC) = 1
) USING (context_id, judge)
"""

JUDGE_AGREEMENT = f"""
SELECT judge, count(*) AS n_contexts, avg(model) AS model_mean, avg(lexical) AS lexical_mean,
       avg(abs(model - lexical)) AS mean_abs_gap, count(*) FILTER (sign(model) = sign(lexical)) AS n_same_verdict,
       if(count(DISTINCT model) > 1 AND count(DISTINCT lexical) > 1, corr(model, lexical), NULL) AS correlation
FROM (SELECT context_id, judge, context_relevancy AS model FROM ({SCORE_JUDGE_REPLIES}))
JOIN (SELECT context_id, context_relevancy AS lexical FROM {_JUDGED_CONTEXTS}) USING (context_id)
WHERE model IS NOT NULL GROUP BY judge
"""

JUDGE_USAGE_DAILY = f"""
SELECT judge, make_timestamp(epoch_us(replied_at))::DATE AS reply_day, count(*) AS n_calls,
       count(DISTINCT context_id) AS n_contexts, count(*) FILTER (NOT {_SUCCEEDED}) AS n_failed,
       count(*) FILTER (http_status = 429) AS n_throttled, coalesce(sum(billed_tokens), 0)::BIGINT AS billed_tokens,
       coalesce(sum(billed_tokens) FILTER (was_judged), 0)::BIGINT AS repeat_tokens
FROM (
    SELECT *, bool_or({_SUCCEEDED}) OVER (
        PARTITION BY judge, context_id ORDER BY replied_at, reply_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS was_judged
    FROM (SELECT DISTINCT * FROM judge_replies)
)
GROUP BY 1, 2
"""

LABEL_RANKING_METRICS = f"""
SELECT config_id, count(*) AS n_contexts, avg((list_position(human_labels, true) IS NOT NULL)::INT) AS hit_rate,
       avg(coalesce(1 / list_position(human_labels, true), 0)) AS reciprocal_rank,
       avg({average_precision("human_labels")}) AS context_precision
FROM retrieved_contexts
WHERE config_id IS NOT NULL AND len(retrieved_chunks) > 0 AND len(human_labels) = len(retrieved_chunks)
GROUP BY config_id
"""

CALIBRATE_LEXICAL_JUDGE = f"""
WITH examples AS (
    SELECT label, coalesce(list_max(list_transform(
        {sentences("chunk")}, lambda said: len(list_intersect({tokens("said")}, coalesce({tokens("question")}, [])))
    )), 0) AS shared
    FROM (
        SELECT question, unnest(retrieved_chunks) AS chunk,
               human_labels[generate_subscripts(retrieved_chunks, 1)] AS label
        FROM retrieved_contexts
    )
),
matrices AS (
    SELECT min_shared, count(*) FILTER (shared >= min_shared AND label) AS true_positives,
           count(*) FILTER (shared >= min_shared AND NOT label) AS false_positives,
           count(*) FILTER (shared < min_shared AND label) AS false_negatives,
           count(*) FILTER (shared < min_shared AND NOT label) AS true_negatives,
           coalesce(2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0), 0) AS f1
    FROM (SELECT unnest([1, 2, 3, 4, 5, 6]) AS min_shared) LEFT JOIN examples ON true GROUP BY min_shared
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, min_shared) = 1 AS is_best FROM matrices
"""
