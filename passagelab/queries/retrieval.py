"""Run exact nearest-neighbour search over chunks and analyze the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.operators.chunk_vectors import chunk_vectors
from passagelab.operators.chunking import split_documents
from passagelab.operators.dictionaries import CentroidEmbedder
from passagelab.operators.embedding import HashedEmbedder
from passagelab.operators.parameters import offline_embedders
from passagelab.operators.search import (
    EVALUATION_TOP_K,
    STORE_TOP_K,
    nearest_neighbours,
    retrieve_contexts,
)
from passagelab.operators.stored import search_stored, search_stored_documents
from passagelab.plans.indexing import (
    build_idf_weighted_collection,
    build_refreshable_collection,
    chunk_and_embed,
    refresh_collection,
)
from passagelab.plans.keyword_indexes import get_or_build_keyword_index
from passagelab.queries.embedding import embed_questions, train_word_vectors
from passagelab.reports.retrieval import (
    compare_two_embedders,
    compute_context_distances,
    find_known_passages,
    summarize_relevance_by_distance,
    sweep_top_k,
)
from passagelab.sources.collections import Collection
from passagelab.sources.files import get_file_count_and_size
from passagelab.sources.scratch import materialize, resolve_output_folder
from passagelab.sources.tables import Tables


def retrieve_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question with the texts, ids and distances of its two nearest chunks in the corpus."""
    return retrieve_contexts(
        embed_questions(spark, data_dir),
        chunk_and_embed(Tables(spark, data_dir).documents()),
    )


def knn_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact k-NN search for each logged request against its collection."""
    tables = Tables(spark, data_dir)
    hits = search_stored(
        tables.read("search_requests"),
        tables.read("stored_chunks", spread=True),
        with_passages=True,
    )
    return hits.select("request_id", "hit_rank", "object_id", "passage", "distance")


def retrieve_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's nearest distinct documents, so that one long document cannot dominate the hits."""
    tables = Tables(spark, data_dir)
    hits = search_stored_documents(
        tables.read("search_requests"), tables.read("stored_chunks", spread=True)
    )
    return hits.select(
        "request_id", "hit_rank", "original_document_id", "object_id", "distance"
    )


def search_refreshed_keywords(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the keyword index from the change log and return each question's top 25 chunks by BM25.

    The collection and its keyword index are built from the corpus first if they do not exist.
    """
    tables = Tables(spark, data_dir)
    collection = Collection(spark, resolve_output_folder(spark, output_dir))
    if not collection.exists():
        _, corpus_bytes = get_file_count_and_size(spark, tables.path("corpus"))
        build_refreshable_collection(tables.documents(), collection, corpus_bytes)
        get_or_build_keyword_index(collection)
    refresh_collection(collection, tables.read("corpus_changes"))
    hits = get_or_build_keyword_index(collection).search(
        tables.read("eval_questions"), STORE_TOP_K
    )
    return hits.withColumnRenamed("id", "chunk_id")


def vector_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each retrieved chunk and its question using the default embedder."""
    return compute_context_distances(
        Tables(spark, data_dir).read("retrieved_contexts", spread=True),
        HashedEmbedder(),
    )


def idf_weighted_retrieval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each question's two nearest chunks using IDF-weighted embeddings."""
    tables = Tables(spark, data_dir)
    collection = Collection(spark, resolve_output_folder(spark, output_dir))
    embedder = build_idf_weighted_collection(tables.documents(), collection)
    questions = embedder.embed(tables.read("eval_questions"), text="question")
    hits = nearest_neighbours(questions, collection.read(embedder), EVALUATION_TOP_K)
    return hits.withColumnRenamed("id", "chunk_id")


def known_passage_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether searching for a known passage retrieves a document that contains it. No judge is required."""
    tables = Tables(spark, data_dir)
    documents = tables.documents("documents")
    index = materialize(chunk_vectors(documents), "chunk-vectors")
    source_ranks = find_known_passages(
        tables.read("benchmark"), documents, index, HashedEmbedder()
    )
    in_top_2 = (
        (F.col("first_source_rank") <= 2).eqNullSafe(True).alias("found_in_top_2")
    )
    return source_ranks.select("item_id", "n_sources", "first_source_rank", in_top_2)


def relevancy_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hit relevance by distance bucket to assess the model's ranking quality."""
    tables = Tables(spark, data_dir)
    return summarize_relevance_by_distance(
        tables.read("search_requests"), tables.read("stored_chunks", spread=True)
    )


def top_k_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relevancy, precision and context length for top-k values of 1, 2, 5, 10 and 25."""
    tables = Tables(spark, data_dir)
    return sweep_top_k(
        tables.read("search_requests"), tables.read("stored_chunks", spread=True)
    )


def compare_embedders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the hashed and centroid embedders per question, including the overlap between their hits."""
    tables = Tables(spark, data_dir)
    embedders = offline_embedders(tables.read("word_vectors"))
    return compare_two_embedders(
        split_documents(tables.documents()), tables.read("eval_questions"), embedders
    )


def compare_dictionaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare retrieval quality per question between the supplied word vectors and ones trained on the corpus."""
    tables = Tables(spark, data_dir)
    embedders = {
        "supplied": CentroidEmbedder(tables.read("word_vectors")),
        "learned": CentroidEmbedder(train_word_vectors(spark, data_dir, output_dir)),
    }
    return compare_two_embedders(
        split_documents(tables.documents()), tables.read("eval_questions"), embedders
    )
