"""Chunk the corpus, and build, refresh and inspect its collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.operators.chunking import Chunking, split_documents
from passagelab.operators.sentence_chunker import SentenceChunker
from passagelab.operators.steps import apply_step
from passagelab.plans.indexing import (
    INDEX_STAGES,
    DocumentSource,
    build_collection,
    build_collection_in_stages,
    build_refreshable_collection,
    refresh_collection,
)
from passagelab.reports.corpus import (
    compare_length_histograms,
    summarize_chunks_by_document,
    compute_embedding_load,
    profile_chunkings,
    profile_stages,
)
from passagelab.sources.collections import Collection
from passagelab.sources.files import get_file_count_and_size
from passagelab.sources.scratch import resolve_output_folder
from passagelab.sources.stages import LENGTH_BIN_WIDTH, Stages
from passagelab.sources.tables import Tables


def chunk_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an array of chunks for each document, including documents that produce no chunks."""
    return (
        Tables(spark, data_dir)
        .documents()
        .select("id", Chunking().split("text").alias("chunks"))
    )


def chunk_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each document at natural boundaries into overlapping chunks of at most 512 characters."""
    return split_documents(Tables(spark, data_dir).documents())


def custom_chunk_component(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents into three-sentence chunks using a custom step instead of the built-in splitter."""
    return apply_step(
        Tables(spark, data_dir).documents(), SentenceChunker(sentences_per_chunk=3)
    )


def chunking_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile chunk counts and lengths for each chunk size and overlap in the parameter grid."""
    tables = Tables(spark, data_dir)
    return profile_chunkings(tables.documents(), tables.read("param_grid"))


def estimate_embedding_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chunks, tokens and distinct texts that each dataset would send to an embedding model."""
    return compute_embedding_load(Tables(spark, data_dir).read("corpus", spread=True))


def index_corpus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, chunk, embed and store the corpus, and return the stored collection."""
    return build_collection(
        Tables(spark, data_dir).documents(),
        Collection(spark, resolve_output_folder(spark, output_dir)),
    )


def index_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the collection's passages and embedder metadata. The collection name is case-insensitive."""
    collection = Collection(spark, resolve_output_folder(spark, output_dir), "Index")
    if not collection.exists():
        index_corpus(spark, data_dir, collection.root)
    properties = collection.properties
    return collection.read().select(
        "id",
        F.col("text").alias("passage"),
        *(F.lit(properties[key]).alias(key) for key in ("embedder", "dimension")),
    )


def refresh_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change log into the corpus collection, building the collection first if it does not exist."""
    tables = Tables(spark, data_dir)
    collection = Collection(spark, resolve_output_folder(spark, output_dir))
    if not collection.exists():
        _, corpus_bytes = get_file_count_and_size(spark, tables.path("corpus"))
        build_refreshable_collection(tables.documents(), collection, corpus_bytes)
    return refresh_collection(collection, tables.read("corpus_changes"))


def resume_indexing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stop indexing after checkpointing the chunk stage, resume, and summarize the stored chunks per document."""
    tables = Tables(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    source = DocumentSource(tables.path("corpus"))
    collection = Collection(spark, folder)
    build_collection_in_stages(
        source, Stages(spark, folder, "indexing"), collection, stop_after="chunk"
    )
    indexed_chunks = build_collection_in_stages(
        source, Stages(spark, folder, "indexing"), collection
    )
    return summarize_chunks_by_document(tables.read("corpus"), indexed_chunks)


def profile_index_stages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Checkpoint the output of each indexing stage and profile its columns."""
    folder = resolve_output_folder(spark, output_dir)
    source = DocumentSource(Tables(spark, data_dir).path("corpus"))
    stages = Stages(spark, folder, "indexing")
    build_collection_in_stages(source, stages, Collection(spark, folder))
    renames = {
        "n_zero": "n_empty",
        **{f"{stat}_measure": f"{stat}_length" for stat in ("min", "mean", "max")},
    }
    return profile_stages(
        {stage: stages.read(stage) for stage in INDEX_STAGES}
    ).withColumnsRenamed(renames)


def compare_stage_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    bin_width: int = LENGTH_BIN_WIDTH,
) -> DataFrame:
    """Compare each indexing stage's length histograms, collected at write time, for chunk sizes 512 and 256."""
    folder = resolve_output_folder(spark, output_dir)
    source = DocumentSource(Tables(spark, data_dir).path("corpus"))
    before, after = (
        Stages(spark, folder, run, bin_width=bin_width) for run in ("before", "after")
    )
    for stages, chunking in ((before, Chunking(512, 32)), (after, Chunking(256, 32))):
        build_collection_in_stages(
            source, stages, Collection(spark, stages.path), chunking
        )
    return compare_length_histograms(before, after, INDEX_STAGES)
