"""Retrieval diagnostics: hit traces, parameter sweeps and comparisons of search results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.functions.metrics import average_precision, relevancy, useful_flags
from passagelab.functions.scalars import (
    COMPARED_DECIMALS,
    array_sum,
    coalesce_zero,
    ratio_or_zero,
)
from passagelab.functions.text import text_digest
from passagelab.functions.vectors import cosine_distance
from passagelab.learning.cells import IvfCells
from passagelab.operators.chunking import document_of
from passagelab.operators.containment import with_source_counts
from passagelab.operators.embedding import Embedder, embed_per_model
from passagelab.operators.grouping import aggregate_to_rows
from passagelab.operators.hits import SearchColumns
from passagelab.operators.hot_keys import skew_join
from passagelab.operators.judging import Judge, LexicalJudge
from passagelab.operators.search import (
    EVALUATION_TOP_K,
    STORE_TOP_K,
    nearest_neighbours,
    retrieve_contexts,
)
from passagelab.operators.stored import (
    REQUEST_SEARCH,
    deduplicate_requests,
    normalize_collection_names,
    search_stored,
    retrieve_stored_contexts,
)
from passagelab.sources.scratch import materialize


def trace_hits(
    contexts: DataFrame, corpus: DataFrame, judge: LexicalJudge = LexicalJudge()
) -> DataFrame:
    """Return each retrieved hit with its first offset in the source document and the judge's verdict."""
    zipped = F.arrays_zip("chunk_ids", "distances", "retrieved_chunks")
    hits = contexts.select(
        "question_id", "question", F.posexplode(zipped).alias("position", "hit")
    )
    hits_with_doc_id = materialize(
        hits.withColumn("doc_id", document_of("hit.chunk_ids").cast("bigint")), "hits"
    )
    hits_with_documents = skew_join(hits_with_doc_id, corpus, "doc_id")
    return hits_with_documents.withColumn(
        "verdict", judge.verdicts(F.array("hit.retrieved_chunks"))[0]
    ).select(
        "question_id",
        (F.col("position") + 1).alias("hit_rank"),
        F.col("hit.chunk_ids").alias("chunk_id"),
        F.col("hit.distances").alias("distance"),
        "doc_id",
        "dataset",
        (F.position("hit.retrieved_chunks", "text") - 1).alias("first_offset"),
        "verdict.*",
    )


def compute_context_distances(contexts: DataFrame, embedder: Embedder) -> DataFrame:
    """Compute each chunk's cosine ``distance`` to its question with ``embedder``; null for null or zero vectors."""
    hits = embedder.embed(contexts, "question", "asked").select(
        "context_id",
        "asked",
        F.posexplode("retrieved_chunks").alias("position", "text"),
    )
    return embedder.embed(hits).select(
        "context_id",
        (F.col("position") + 1).alias("hit_rank"),
        cosine_distance("asked", "embedding").alias("distance"),
    )


def find_known_passages(
    passages: DataFrame,
    documents: DataFrame,
    index: DataFrame,
    embedder: Embedder,
    top_k: int = STORE_TOP_K,
) -> DataFrame:
    """Search for each passage's ``text``, and add ``n_sources`` and ``first_source_rank``.

    A source is a document that contains the whole passage, which provides ground truth without a judge.
    """
    questions = passages.select(
        text_digest("text").alias("question_id"), F.col("text").alias("passage")
    ).distinct()
    hits = nearest_neighbours(embedder.embed(questions, "passage"), index, top_k)
    hits_with_doc_id = materialize(
        hits.withColumn("id", document_of("id")).join(questions, "question_id"), "hits"
    )
    first_ranks = (
        skew_join(hits_with_doc_id, documents, "id")
        .where(F.contains("text", "passage"))
        .groupBy(F.col("passage").alias("text"))
        .agg(F.min("hit_rank").alias("first_source_rank"))
    )
    return with_source_counts(passages, documents).join(first_ranks, "text", "left")


def summarize_relevance_by_distance(
    log: DataFrame, objects: DataFrame, judge: LexicalJudge = LexicalJudge()
) -> DataFrame:
    """Count hits and relevant sentences per distance bucket of width 0.1."""
    questions = deduplicate_requests(log).select(*REQUEST_SEARCH.query, "question")
    hits = search_stored(log, objects, with_passages=True).join(
        questions, REQUEST_SEARCH.query
    )
    bucket = F.floor(
        F.col("distance").cast(f"decimal(12, {COMPARED_DECIMALS})") * 10
    ).cast("int")
    totals = (
        hits.select(
            bucket.alias("bucket"), F.inline(judge.verdicts(F.array("passage")))
        )
        .groupBy("bucket")
        .agg(
            F.count("*").alias("n_hits"),
            F.count_if(F.col("n_relevant") > 0).alias("n_useful"),
            F.sum("n_sentences").alias("n_sentences"),
            F.sum("n_relevant").alias("n_relevant"),
        )
    )
    return totals.withColumn(
        "relevant_share", ratio_or_zero("n_relevant", "n_sentences")
    )


def sweep_top_k(
    log: DataFrame,
    objects: DataFrame,
    top_ks: Sequence[int] = (1, 2, 5, 10, STORE_TOP_K),
    judge: LexicalJudge = LexicalJudge(),
) -> DataFrame:
    """Compute metrics and context length per ``top_k``. Hits are retrieved and judged once, at the largest value."""
    judged = retrieve_stored_contexts(
        deduplicate_requests(log), objects, max(top_ks)
    ).select(
        judge.verdicts().alias("verdicts"),
        F.transform(
            "retrieved_chunks", lambda chunk: coalesce_zero(F.length(chunk))
        ).alias("lengths"),
    )

    def build_metrics(top_k: int) -> list[Column]:
        verdicts = F.slice("verdicts", 1, top_k)
        return [
            F.lit(top_k).alias("top_k"),
            F.count("*").alias("n_requests"),
            coalesce_zero(F.sum(F.size(verdicts))).alias("n_hits"),
            F.avg(relevancy(verdicts)).alias("context_relevancy"),
            F.avg(average_precision(useful_flags(verdicts))).alias("context_precision"),
            F.avg(array_sum(F.slice("lengths", 1, top_k))).alias("mean_context_chars"),
        ]

    return aggregate_to_rows(judged, map(build_metrics, top_ks))


def compare_two_embedders(
    chunks: DataFrame,
    questions: DataFrame,
    embedders: Mapping[str, Embedder],
    top_k: int = EVALUATION_TOP_K,
    depth: int = STORE_TOP_K,
    judge: Judge = LexicalJudge(),
) -> DataFrame:
    """Compare two models per question by relevancy at ``top_k`` and hit overlap at ``top_k`` and ``depth``."""
    model_a, model_b = embedders
    queries = embed_per_model(questions, embedders, "question")
    index = embed_per_model(chunks, embedders)
    contexts = retrieve_contexts(
        queries, index, depth, SearchColumns(within=["embed_model"])
    )
    scored = judge.score(
        contexts.withColumn("retrieved_chunks", F.slice("retrieved_chunks", 1, top_k))
    )

    def get_model_value(model: str, column: str) -> Column:
        return F.first(
            F.when(F.col("embed_model") == model, F.col(column)), ignorenulls=True
        )

    def count_shared_hits(n: int) -> Column:
        shared = F.array_intersect(
            F.slice(get_model_value(model_a, "chunk_ids"), 1, n),
            F.slice(get_model_value(model_b, "chunk_ids"), 1, n),
        )
        return F.size(shared).alias(f"n_shared_top_{n}")

    relevancies = (
        get_model_value(model, "context_relevancy").alias(f"{model}_relevancy")
        for model in embedders
    )
    return scored.groupBy("question_id").agg(
        *relevancies, count_shared_hits(top_k), count_shared_hits(depth)
    )


def compute_recall_by_probes(
    log: DataFrame,
    objects: DataFrame,
    cells: IvfCells,
    probe_counts: Sequence[int] = (1, 2, 4, 8, 16, 32, 64),
) -> DataFrame:
    """Compute recall against exact search and the fraction of candidates scanned for each IVF probe count.

    Candidates are counted per collection and cell, so counting them needs no join of requests to objects.
    """
    vectors = normalize_collection_names(objects).select(
        "collection_name", "object_id", "embedding"
    )
    assignments = materialize(
        cells.assign(vectors).select("collection_name", "object_id", "cell"),
        "cell-members",
    )
    requests = deduplicate_requests(log)
    hits = search_stored(log, vectors).join(
        assignments, ["collection_name", "object_id"]
    )

    def count_by_cell(
        df: DataFrame, keys: Sequence[str], output_column: str
    ) -> DataFrame:
        counts = df.groupBy(*keys, "cell").count().groupBy(*keys)
        return counts.agg(
            F.map_from_entries(F.collect_list(F.struct("cell", "count"))).alias(
                output_column
            )
        )

    def to_probe_order(column: str) -> Column:
        return F.transform(
            "probe_order", lambda cell: coalesce_zero(F.try_element_at(column, cell))
        ).alias(column)

    request_keys = REQUEST_SEARCH.query
    request_counts = requests.groupBy("collection_name").count()
    requests_with_hits = cells.with_probe_order(requests).join(
        count_by_cell(hits, request_keys, "hits"), request_keys
    )
    candidate_counts = materialize(
        count_by_cell(assignments, ["collection_name"], "candidates"), "cell-sizes"
    )
    per_position = (
        skew_join(
            requests_with_hits,
            candidate_counts,
            "collection_name",
            sizes=request_counts,
        )
        .select(
            F.posexplode(
                F.arrays_zip(to_probe_order("hits"), to_probe_order("candidates"))
            )
        )
        .groupBy("pos")
        .agg(
            F.sum("col.hits").alias("hits"), F.sum("col.candidates").alias("candidates")
        )
    )

    def build_metrics(n_probes: int) -> list[Column]:
        def compute_probed_fraction(column: str) -> Column:
            return F.try_divide(
                F.sum(F.when(F.col("pos") < n_probes, F.col(column))), F.sum(column)
            )

        return [
            F.lit(n_probes).alias("n_probes"),
            coalesce_zero(F.sum("hits")).alias("n_exact_hits"),
            coalesce_zero(F.sum("candidates")).alias("n_candidates"),
            compute_probed_fraction("hits").alias("recall"),
            compute_probed_fraction("candidates").alias("scanned_share"),
        ]

    return aggregate_to_rows(per_position, map(build_metrics, probe_counts))
