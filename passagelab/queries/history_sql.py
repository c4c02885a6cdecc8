"""DuckDB reference SQL for the run history reports."""

from passagelab.queries.sql_parts import (
    BASELINE_ID,
    CONFIG_RANK_ORDER,
    CURRENT_SCORES,
    METRIC_MEANS,
)

_RELEVANCY_SCORES = (
    f"(SELECT * FROM {CURRENT_SCORES} WHERE context_relevancy IS NOT NULL)"
)

RUN_MEANS = f"""
SELECT run_id, config_id, count(*) AS n_questions, count(context_relevancy) AS n_scored, {METRIC_MEANS},
       max(scored_at) AS finished_at
FROM {CURRENT_SCORES} GROUP BY run_id, config_id
"""

RESULTS_HISTORY = f"""
SELECT run_id, config_id, finished_at, context_relevancy, max(context_relevancy) OVER history AS best_so_far,
       context_relevancy IS NOT NULL AND coalesce(round(context_relevancy, 9) > round(
           max(context_relevancy) OVER (history ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 9
       ), true) AS is_record
FROM ({RUN_MEANS}) WINDOW history AS (ORDER BY finished_at, run_id, config_id)
"""

ATTACH_SCORES = f"""
SELECT run_id, config_id, question_id, question,
       CASE WHEN score_id IS NULL THEN 'missing' WHEN context_relevancy IS NULL THEN 'failed' ELSE 'scored' END
           AS status,
       context_relevancy
FROM (SELECT DISTINCT run_id, config_id, question_set FROM run_scores JOIN eval_questions USING (question_id))
JOIN eval_questions USING (question_set)
LEFT JOIN {CURRENT_SCORES} USING (run_id, config_id, question_id)
"""

HARDEST_QUESTIONS = f"""
SELECT *, row_number() OVER (ORDER BY round(mean_relevancy, 9) NULLS LAST, question_id)::INT AS place
FROM (
    SELECT question_id, count(context_relevancy) AS n_scores, count(*) FILTER (context_relevancy = 0) AS n_zero,
           avg(context_relevancy) AS mean_relevancy
    FROM eval_questions LEFT JOIN {_RELEVANCY_SCORES} USING (question_id) GROUP BY ALL
)
LEFT JOIN (
    SELECT question_id, first(config_id ORDER BY {CONFIG_RANK_ORDER}) AS best_config_id
    FROM (SELECT question_id, config_id, {METRIC_MEANS} FROM {_RELEVANCY_SCORES} GROUP BY ALL) GROUP BY ALL
) USING (question_id)
"""

BEST_CONFIG = f"""
SELECT *, row_number() OVER (ORDER BY {CONFIG_RANK_ORDER})::INT AS place,
       place = 1 AND context_relevancy IS NOT NULL AS is_best
FROM (
    SELECT config_id, count(DISTINCT run_id) AS n_runs, {METRIC_MEANS}
    FROM param_grid LEFT JOIN {CURRENT_SCORES} USING (config_id) GROUP BY config_id
)
"""

COMPARE_WITH_BASELINE = f"""
WITH means AS (SELECT config_id, question_id, avg(context_relevancy) AS score FROM {_RELEVANCY_SCORES} GROUP BY ALL)
SELECT config_id, count(*) AS n_questions, count(*) FILTER (gain > 1e-6) AS n_better,
       count(*) FILTER (gain < -1e-6) AS n_worse, avg(gain) AS mean_gain,
       stddev_samp(gain) / sqrt(count(*)) AS std_error
FROM (
    SELECT other.config_id, other.score - base.score AS gain
    FROM means AS other JOIN means AS base USING (question_id)
    WHERE base.config_id = {BASELINE_ID} AND other.config_id <> base.config_id
)
GROUP BY config_id
"""

PARAMETER_EFFECTS = f"""
SELECT parameter_name, parameter_value, count(*) AS n_configs, avg(score) AS mean_relevancy,
       max(score) AS best_relevancy, round(avg(score) - any_value(overall), 12) AS effect
FROM (
    SELECT score, overall, unnest(['chunk_size', 'chunk_overlap', 'embed_model', 'top_k']) AS parameter_name,
           unnest([chunk_size::VARCHAR, chunk_overlap::VARCHAR, embed_model, top_k::VARCHAR]) AS parameter_value
    FROM (
        SELECT *, avg(score) OVER () AS overall
        FROM param_grid
        JOIN (SELECT config_id, avg(context_relevancy) AS score FROM {_RELEVANCY_SCORES} GROUP BY ALL) USING (config_id)
    )
)
WHERE parameter_value IS NOT NULL GROUP BY 1, 2
"""

PARETO_CONFIGS = f"""
WITH merits AS MATERIALIZED (
    SELECT config_id, context_relevancy, context_precision, chunk_size::BIGINT * top_k AS context_budget,
           round(context_relevancy, 9) AS r, round(context_precision, 9) AS p
    FROM ({BEST_CONFIG}) JOIN param_grid USING (config_id)
    WHERE context_relevancy + context_precision + context_budget IS NOT NULL
)
SELECT * EXCLUDE (r, p), n_dominating = 0 AS on_front
FROM (
    SELECT *, (
        SELECT count(*) FROM merits AS rival
        WHERE rival.r >= own.r AND rival.p >= own.p AND rival.context_budget <= own.context_budget
            AND (rival.r > own.r OR rival.p > own.p OR rival.context_budget < own.context_budget)
    )::INT AS n_dominating
    FROM merits AS own
)
"""

HELD_OUT_CONFIG_CHOICE = f"""
WITH question_sets AS (SELECT DISTINCT question_set AS held_out FROM eval_questions),
means AS (
    SELECT held_out, config_id, avg(context_relevancy) FILTER (question_set <> held_out) AS tuned,
           avg(context_relevancy) FILTER (question_set = held_out) AS tested
    FROM question_sets LEFT JOIN ({_RELEVANCY_SCORES} JOIN eval_questions USING (question_id)) ON true GROUP BY ALL
)
SELECT held_out AS question_set, if(tuned IS NULL, NULL, config_id) AS config_id, tuned AS tuned_relevancy,
       if(tuned IS NULL, NULL, tested) AS held_out_relevancy, max(tested) OVER (PARTITION BY held_out) AS best_relevancy
FROM means
QUALIFY row_number() OVER (PARTITION BY held_out ORDER BY round(tuned, 9) DESC NULLS LAST, means.config_id) = 1
"""
