"""Corpus indexing reports: chunk volumes, embedding load, word counts and stage profiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField

from passagelab.functions.scalars import coalesce_zero
from passagelab.functions.text import tokens
from passagelab.functions.vectors import dot
from passagelab.operators.chunking import (
    Chunking,
    batch_chunkings,
    is_valid_chunking,
    split_documents_per_chunking,
)
from passagelab.operators.dictionaries import with_occurrence_weights
from passagelab.operators.grouping import aggregate_to_rows
from passagelab.sources.literals import collect_settings
from passagelab.sources.scratch import materialize
from passagelab.sources.stages import Stages

# 2**14 HyperLogLog registers give a standard error below 1%.
_SKETCH_BITS = 14


def profile_chunkings(documents: DataFrame, grid: DataFrame) -> DataFrame:
    """Compute chunk counts and lengths for each distinct valid chunk size and overlap in the grid."""
    keys = ["chunk_size", "chunk_overlap"]
    pairs = grid.where(is_valid_chunking()).select(*keys).distinct()
    chunkings = sorted(Chunking(*pair) for pair in collect_settings(pairs))
    chunk_dfs = [
        split_documents_per_chunking(documents, batch)
        for batch in batch_chunkings(chunkings)
    ]
    chunks = reduce(
        DataFrame.unionByName,
        chunk_dfs,
        split_documents_per_chunking(documents.limit(0), [Chunking()]),
    )
    totals = chunks.groupBy(*keys).agg(
        F.count_if(F.col("chunk_index") == 0).alias("n_documents"),
        F.count_if(F.col("chunk_index") == 1).alias("n_split"),
        F.count("*").alias("n_chunks"),
        F.sum(F.length("text")).alias("n_chars"),
        F.avg(F.length("text")).alias("mean_length"),
        F.max(F.length("text")).alias("max_length"),
    )
    return pairs.join(totals, keys, "left").fillna(
        0, ["n_documents", "n_split", "n_chunks", "n_chars"]
    )


def compute_embedding_load(
    corpus: DataFrame, chunking: Chunking = Chunking()
) -> DataFrame:
    """Count chunks and tokens per ``dataset``, and estimate distinct chunk texts with HyperLogLog."""
    distinct_texts = F.hll_sketch_estimate(
        F.hll_sketch_agg(F.col("chunk").cast("binary"), _SKETCH_BITS)
    )
    return (
        corpus.select("dataset", F.explode_outer(chunking.split("text")).alias("chunk"))
        .groupBy("dataset")
        .agg(
            F.count("chunk").alias("n_chunks"),
            coalesce_zero(F.sum(F.array_size(tokens("chunk")))).alias("n_tokens"),
            F.least(distinct_texts, F.count("chunk")).alias("distinct_texts"),
        )
    )


def word_occurrences(documents: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Return each word's occurrence count, document frequency, centroid weight and whether it has a vector."""
    # Append each document's distinct words to its tokens so that one aggregation computes both counts.
    tokenized = documents.select(tokens("text").alias("words")).select(
        F.size("words").alias("n_words"),
        F.concat("words", F.array_distinct("words")).alias("listed"),
    )
    is_occurrence = F.col("position") < F.col("n_words")
    counts = (
        tokenized.select(
            "n_words", F.posexplode_outer("listed").alias("position", "word")
        )
        .groupBy("word")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("n_documents"),
        )
        .where(F.col("occurrences") > 0)
    )
    vocabulary = word_vectors.select("word", F.lit(True).alias("has_vector"))
    weighted = with_occurrence_weights(materialize(counts, "word-counts"))
    return weighted.join(vocabulary, "word", "left").fillna(False, ["has_vector"])


def summarize_chunks_by_document(corpus: DataFrame, collection: DataFrame) -> DataFrame:
    """Return the stored chunk count, total text length and sum of squared embedding norms per ``doc_id``."""
    chunk_stats = collection.groupBy(
        F.col("original_document_id").cast("bigint").alias("doc_id")
    ).agg(
        F.count("*").alias("n_chunks"),
        F.sum(F.length("text")).alias("n_chars"),
        F.sum(dot("embedding", "embedding")).cast("bigint").alias("sum_squares"),
    )
    return corpus.select("doc_id").join(chunk_stats, "doc_id", "left").fillna(0)


def profile_stages(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the null count, zero count and range of every column, scanning each stage once.

    Numeric columns are measured by value, arrays by size and all other types by string length.
    """
    profiles = [
        aggregate_to_rows(df, (_profile_column(stage, field) for field in df.schema))
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, profiles)


def compare_length_histograms(
    before: Stages, after: Stages, stages: Sequence[str]
) -> DataFrame:
    """Compare two runs' stored length histograms by count and cumulative share per stage, column and bin."""
    runs = {"before": before, "after": after}
    column_window = Window.partitionBy("stage", "column_name")
    histograms = (
        store.lengths(stage).withColumns({"run": F.lit(run), "stage": F.lit(stage)})
        for run, store in runs.items()
        for stage in stages
    )
    counts = (
        coalesce_zero(F.sum(F.when(F.col("run") == run, F.col("n")))).alias(f"n_{run}")
        for run in runs
    )
    totals = {run: F.sum(f"n_{run}") for run in runs}
    cumulative_window = column_window.orderBy("bin_start")
    shares = {
        f"share_{run}": F.try_divide(
            total.over(cumulative_window), total.over(column_window)
        )
        for run, total in totals.items()
    }
    combined = reduce(DataFrame.unionByName, histograms)
    return (
        combined.groupBy("stage", "column_name", "bin_start")
        .agg(*counts)
        .withColumns(shares)
    )


def _profile_column(stage: str, field: StructField) -> list[Column]:
    values = F.col(field.name)
    if isinstance(field.dataType, NumericType):
        measure = values
    else:
        measure = (
            F.array_size(values)
            if isinstance(field.dataType, ArrayType)
            else F.length(values.cast("string"))
        )
    return [
        F.lit(stage).alias("stage"),
        F.lit(field.name).alias("column_name"),
        F.count("*").alias("n_rows"),
        F.count_if(values.isNull()).alias("n_null"),
        F.count_if(measure == 0).alias("n_zero"),
        F.min(measure).alias("min_measure"),
        F.avg(measure).alias("mean_measure"),
        F.max(measure).alias("max_measure"),
    ]
