"""Shared DuckDB SQL fragments used to build the ``*_sql`` modules.

These are direct, brute-force reference implementations that share no code with the Spark implementation.
Functions with a ``relation`` argument accept a table name or parenthesised subquery and return a subquery.
"""

from __future__ import annotations

_WHITE_SPACE = r"\t\n\v\f\r\x{85}\p{Z}"
_SEPARATORS = ("chr(10) || chr(10)", "chr(10)", "' '", "''")

DEFAULT_CHUNKING = "(SELECT 512 AS chunk_size, 32 AS chunk_overlap)"
VALID_CHUNKING = "chunk_size >= 2 AND chunk_overlap >= 0 AND chunk_overlap < chunk_size"
VALID_CONFIG = f"coalesce({VALID_CHUNKING} AND top_k >= 1 AND embed_model IN ('hashed', 'centroid'), false)"
BASELINE_ID = """(
    SELECT min(config_id) FROM param_grid
    WHERE chunk_size = 512 AND chunk_overlap = 32 AND embed_model = 'hashed' AND top_k = 2
)"""


def tokens(text: str) -> str:
    """Build an expression that splits text into a list of lowercase tokens."""
    return rf"regexp_extract_all(lower({text}), '[\p{{L}}\p{{N}}]+')"


def sentences(text: str) -> str:
    """Build an expression that splits text into sentences; null text yields an empty list."""
    return rf"list_filter(regexp_split_to_array(coalesce({text}, ''), '[.!?\n]'), lambda s: len({tokens('s')}) > 0)"


def strip_whitespace(text: str) -> str:
    """Build an expression that trims leading and trailing whitespace."""
    return f"regexp_replace(regexp_replace({text}, '^[{_WHITE_SPACE}]+', ''), '[{_WHITE_SPACE}]+$', '')"


def all_finite(vector: str) -> str:
    """Build a predicate checking that no element is null, NaN or infinite."""
    return f"(len(list_filter({vector}, lambda x: isfinite(x))) = len({vector}))"


def is_valid_vector(vector: str) -> str:
    """Build a predicate checking that the vector is finite and non-zero."""
    return f"coalesce({all_finite(vector)} AND len(list_filter({vector}, lambda x: x <> 0)) > 0, false)"


def distance(left: str, right: str) -> str:
    """Build an expression for the rounded cosine distance between two valid vectors."""
    return f"round(1 - list_cosine_similarity({left}::DOUBLE[], {right}::DOUBLE[]), 9)"


def average_precision(flags: str) -> str:
    """Build an expression for the average precision of a ranked list of relevance flags."""
    relevant_ranks = f"list_filter(range(1, len({flags}) + 1), lambda i: {flags}[i])"
    return (
        f"coalesce(list_avg(list_transform({relevant_ranks}, lambda r, n: n / r)), 0)"
    )


def chunks(relation: str = "corpus", chunkings: str = DEFAULT_CHUNKING) -> str:
    """Chunk each document (``doc_id``, ``text``) for every ``chunk_size`` and ``chunk_overlap`` pair."""
    key = "doc_id, chunk_size, chunk_overlap"
    split_ctes = "".join(f"""
        pieces_{level} AS MATERIALIZED (
            SELECT {key}, {level} AS level, origin, piece,
                   origin + (sum(length(piece)) OVER so_far)::BIGINT AS stop,
                   count_if(length(piece) >= chunk_size) OVER so_far AS run
            FROM (
                SELECT {key}, origin, unnest(parts) AS piece, generate_subscripts(parts, 1) AS n
                FROM (
                    SELECT *, list_transform(string_split(text, {sep}), lambda p, i: if(i = 1, p, {sep} || p)) AS parts
                    FROM texts_{level}
                )
            )
            WHERE piece <> ''
            WINDOW so_far AS (PARTITION BY {key}, origin ORDER BY n)
        ),
        texts_{level + 1} AS (
            SELECT {key}, stop - length(piece) AS origin, piece AS text
            FROM pieces_{level} WHERE length(piece) >= chunk_size
        ),""" for level, sep in enumerate(_SEPARATORS))
    all_pieces = " UNION ALL ".join(
        f"SELECT * FROM pieces_{level}" for level in range(len(_SEPARATORS))
    )
    chunk_end = "list_max(list_filter(cuts, lambda c: c <= start + chunk_size))"
    return f"""(
        WITH RECURSIVE whole AS MATERIALIZED (SELECT doc_id, text FROM {relation}),
        texts_0 AS (SELECT {key}, 0 AS origin, text FROM whole, {chunkings}),{split_ctes}
        runs AS (
            SELECT {key}, min(stop - length(piece)) AS start, list(stop ORDER BY stop) AS cuts
            FROM ({all_pieces}) WHERE length(piece) < chunk_size GROUP BY {key}, level, origin, run
        ),
        packed AS (
            SELECT {key}, cuts, start, {chunk_end} AS stop FROM runs
            UNION ALL
            SELECT {key}, cuts, start, {chunk_end}
            FROM (
                SELECT {key}, cuts, list_min(list_filter(cuts, lambda c: c >= earliest)) AS start
                FROM (
                    SELECT *, cuts[list_position(cuts, stop) + 1] AS next_cut,
                           greatest(stop - chunk_overlap, next_cut - chunk_size) AS earliest
                    FROM packed WHERE stop < cuts[-1]
                )
            )
        )
        SELECT doc_id || '_' || chunk_index AS id, doc_id::VARCHAR AS original_document_id, *
        FROM (
            SELECT {key}, text, (row_number() OVER (PARTITION BY {key} ORDER BY start) - 1)::INT AS chunk_index
            FROM (
                SELECT {key}, start, {strip_whitespace("substring(whole.text, start + 1, stop - start)")} AS text
                FROM packed JOIN whole USING (doc_id)
            )
            WHERE text <> ''
        )
    )"""


def keyword_hits(relation: str = "corpus") -> str:
    """Select the top 25 chunks per question by BM25, scoring every chunk that shares a token with the question."""
    return f"""(
    WITH sized AS MATERIALIZED (SELECT id, {tokens("text")} AS words FROM {chunks(relation)}),
    postings AS (
        SELECT *, count(*) OVER (PARTITION BY token) AS n
        FROM (SELECT *, count(*) AS f FROM (SELECT id, len(words) AS size, unnest(words) AS token FROM sized) GROUP BY ALL)
    )
    SELECT question_id, row_number() OVER (PARTITION BY question_id ORDER BY score DESC, id)::INT AS hit_rank, id, score
    FROM (
        SELECT question_id, id, round(fsum(
            ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * size / mean_size))
        ), 9) AS score
        FROM (SELECT DISTINCT question_id, unnest({tokens("question")}) AS token FROM eval_questions)
        JOIN postings USING (token), (SELECT count(*) AS total, avg(len(words)) AS mean_size FROM sized)
        GROUP BY ALL
    )
    QUALIFY hit_rank <= 25
    )"""


def hashed(
    relation: str, text: str = "text", dimension: int = 64, weights: str | None = None
) -> str:
    """Add a feature-hashed ``embedding`` of a text column; with ``weights``, it is weighted and uses doubles."""
    return f"""(
        WITH to_hash AS MATERIALIZED (SELECT * FROM {relation}),
        cells AS (
            SELECT hashed_text, ('0x' || md5(word)[1:8])::BIGINT % {dimension} AS position,
                   fsum(if(md5(word)[9] < '8', n, -n) * {"weight" if weights else "1"}) AS value
            FROM (
                SELECT hashed_text, word, count(*) AS n
                FROM (
                    SELECT hashed_text, unnest({tokens("hashed_text")}) AS word
                    FROM (SELECT DISTINCT {text} AS hashed_text FROM to_hash)
                )
                GROUP BY ALL
            ) {f"JOIN {weights} USING (word)" if weights else ""}
            GROUP BY ALL
        )
        SELECT to_hash.*, CASE WHEN {text} IS NOT NULL THEN
            list_transform(range({dimension}), lambda p: coalesce(sparse[p], 0))
        END::{"DOUBLE" if weights else "FLOAT"}[] AS embedding
        FROM to_hash LEFT JOIN (
            SELECT hashed_text, map_from_entries(list((position, value))) AS sparse FROM cells GROUP BY ALL
        ) ON hashed_text = {text}
    )"""


def occurrence_weight() -> str:
    """Build an expression that down-weights frequent words using min-max scaled ``occurrences``."""
    min_count = "min(occurrences) OVER ()"
    max_count = "max(occurrences) OVER ()"
    return f"if({max_count} = {min_count}, 1, 1 - 0.75::DOUBLE * (occurrences - {min_count}) / ({max_count} - {min_count}))"


def centroid(relation: str, text: str = "text") -> str:
    """Add the word-centroid ``embedding`` of a text column and its in-vocabulary token count, ``n_known``."""
    weighted_means = ", ".join(
        f"fsum(weight * vector[{position}]) / fsum(weight)" for position in range(1, 65)
    )
    return f"""(
        WITH to_average AS MATERIALIZED (SELECT * FROM {relation})
        SELECT to_average.*, coalesce(known, 0)::INT AS n_known, CASE WHEN {text} IS NOT NULL THEN
            coalesce(mean, list_transform(range(64), lambda p: 0))
        END::FLOAT[] AS embedding
        FROM to_average LEFT JOIN (
            SELECT averaged_text, count(*) AS known, [{weighted_means}] AS mean
            FROM (
                SELECT averaged_text, unnest({tokens("averaged_text")}) AS word
                FROM (SELECT DISTINCT {text} AS averaged_text FROM to_average)
            )
            JOIN (SELECT *, {occurrence_weight()} AS weight FROM word_vectors) USING (word)
            WHERE len(vector) = 64 AND {all_finite("vector")}
            GROUP BY averaged_text
        ) ON averaged_text = {text}
    )"""


def candidates(
    queries: str, index: str, query_key: str, object_id: str, condition: str = "true"
) -> str:
    """Join valid query vectors (``q``) to valid object vectors (``o``) on ``condition`` and compute distances."""
    query_columns = ", ".join(f"q.{column}" for column in query_key.split(", "))
    return f"""(
        SELECT {query_columns}, o.{object_id}, {distance("q.embedding", "o.embedding")} AS distance
        FROM (SELECT * FROM {queries} WHERE {is_valid_vector("embedding")}) AS q
        JOIN (SELECT * FROM {index} WHERE {is_valid_vector("embedding")}) AS o
            ON len(q.embedding) = len(o.embedding) AND {condition}
    )"""


def contexts(
    queries: str,
    index: str,
    top_k: int | str = 2,
    key: str = "question_id",
    within: str = "",
) -> str:
    """Add the ``retrieved_chunks``, ``chunk_ids`` and ``distances`` of each query's nearest chunks."""
    extra_keys = f", {within}" if within else ""
    condition = (
        " AND ".join(f"q.{column} = o.{column}" for column in within.split(", "))
        if within
        else "true"
    )
    return f"""(
        WITH asked AS MATERIALIZED (SELECT * FROM {queries}), searched AS MATERIALIZED (SELECT * FROM {index}),
        nearest AS (
            SELECT * FROM {candidates("asked", "searched", key + extra_keys, "id", condition)}
            QUALIFY row_number() OVER (PARTITION BY {key}{extra_keys} ORDER BY distance, id) <= {top_k}
        )
        SELECT asked.* EXCLUDE (embedding), coalesce(texts, []) AS retrieved_chunks, coalesce(ids, []) AS chunk_ids,
               coalesce(found_at, []) AS distances
        FROM asked LEFT JOIN (
            SELECT {key}{extra_keys}, list(text ORDER BY distance, id) AS texts, list(id ORDER BY distance, id) AS ids,
                   list(distance ORDER BY distance) AS found_at
            FROM nearest JOIN searched USING (id{extra_keys}) GROUP BY ALL
        ) USING ({key}{extra_keys})
    )"""


def judged(relation: str) -> str:
    """Add the lexical judge's counts and metrics to each retrieved context."""
    is_relevant = f"len(list_intersect({tokens('said')}, asked)) >= 2"
    return f"""(
        SELECT * EXCLUDE (asked, verdicts, useful), len(useful)::INT AS n_chunks,
               len(list_filter(useful, lambda u: u))::INT AS n_useful,
               if(n_sentences = 0, 0, n_relevant / n_sentences) AS context_relevancy,
               {average_precision("useful")} AS context_precision
        FROM (
            SELECT *, len(flatten(verdicts))::INT AS n_sentences,
                   len(list_filter(flatten(verdicts), lambda v: v))::INT AS n_relevant,
                   list_transform(verdicts, lambda v: list_contains(v, true)) AS useful
            FROM (
                SELECT *, list_transform(
                    coalesce(retrieved_chunks, []),
                    lambda chunk: list_transform({sentences("chunk")}, lambda said: {is_relevant})
                ) AS verdicts
                FROM (SELECT *, coalesce({tokens("question")}, []) AS asked FROM {relation})
            )
        )
    )"""


EMBEDDED_QUESTIONS = hashed("eval_questions", "question")
CORPUS_INDEX = hashed(chunks())

LATEST_CHANGES = """(
    SELECT * FROM corpus_changes
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

CHANGED_CORPUS = f"""(
    SELECT doc_id, text FROM corpus ANTI JOIN corpus_changes USING (doc_id)
    UNION ALL SELECT doc_id, text FROM {LATEST_CHANGES} WHERE NOT is_delete
)"""

OBJECTS = (
    "(SELECT * REPLACE (lower(collection_name) AS collection_name) FROM stored_chunks)"
)

REQUESTS = """(
    SELECT DISTINCT ON (request_id) * REPLACE (lower(collection_name) AS collection_name, coalesce(top_k, 25) AS top_k)
    FROM search_requests
)"""

REQUEST_CANDIDATES = candidates(
    REQUESTS,
    OBJECTS,
    "request_id, top_k",
    "object_id",
    "q.collection_name = o.collection_name",
)


def request_hits(top_k: str = "top_k") -> str:
    """Select the exact nearest-neighbour hits for each logged request."""
    return f"""(
        SELECT request_id, hit_rank, object_id, text AS passage, distance
        FROM (
            SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY distance, object_id)::INT AS hit_rank
            FROM {REQUEST_CANDIDATES} QUALIFY hit_rank <= {top_k}
        ) JOIN stored_chunks USING (object_id)
    )"""


def request_contexts(top_k: str = "top_k") -> str:
    """Aggregate each logged request's hits into lists ordered by rank."""
    return f"""(
        SELECT request_id, collection_name, question, coalesce(ids, []) AS object_ids,
               coalesce(texts, []) AS retrieved_chunks, coalesce(found_at, []) AS distances
        FROM {REQUESTS} LEFT JOIN (
            SELECT request_id, list(object_id ORDER BY hit_rank) AS ids, list(passage ORDER BY hit_rank) AS texts,
                   list(distance ORDER BY hit_rank) AS found_at
            FROM {request_hits(top_k)} GROUP BY ALL
        ) USING (request_id)
    )"""


VALID_RESPONSES = """(
    SELECT response_id, request_id, answered_at, collection_name,
           list_transform(hits, lambda h: h ->> 'passage') AS passages,
           list_transform(hits, lambda h: try_cast(h ->> '$._additional.distance' AS DOUBLE)) AS distances
    FROM (
        SELECT *, json_keys(document, '$.data.Get')[1] AS collection_name, json_extract(members[1], '$[*]') AS hits
        FROM (
            SELECT *, json_extract(document, '$.data.Get.*') AS members
            FROM (SELECT DISTINCT *, if(json_valid(body), body, 'null')::JSON AS document FROM store_responses)
        )
    )
    WHERE coalesce(json_array_length(document, '$.errors'), 0) = 0
        AND len(members) = 1 AND json_type(members[1]) = 'ARRAY'
        AND len(list_filter(hits, lambda h: json_type(h) = 'OBJECT')) = len(hits)
)"""

CURRENT_SCORES = """(
    SELECT * REPLACE (
        if(isfinite(context_relevancy), context_relevancy::DOUBLE, NULL) AS context_relevancy,
        if(isfinite(context_precision), context_precision::DOUBLE, NULL) AS context_precision
    )
    FROM run_scores
    QUALIFY row_number() OVER (PARTITION BY run_id, config_id, question_id ORDER BY scored_at DESC, score_id DESC) = 1
)"""

METRIC_MEANS = "avg(context_relevancy) AS context_relevancy, avg(context_precision) AS context_precision"
CONFIG_RANK_ORDER = "round(context_relevancy, 9) DESC NULLS LAST, config_id"
