"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and ``benchmark`` tables. Every
stage except the last returns the retained documents with the input columns. Null text is treated as empty,
duplicate rows and null ids are allowed, and empty input produces empty output.

Stages that pass text to Python workers reduce the session's Arrow batch size; see :func:`limit_arrow_batch_bytes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.llm.batches import limit_arrow_batch_bytes
from passagelab.llm.decontamination import drop_contaminated
from passagelab.llm.encoding import tokenizer_path
from passagelab.llm.jaccard_join import drop_near_copies
from passagelab.llm.line_dedup import drop_repeated_chunks
from passagelab.llm.packing import pack_documents
from passagelab.llm.quality import drop_low_quality
from passagelab.llm.queries import (
    PACKING_TOKENIZER,
    train_quality_from_labels,
    read_table,
)
from passagelab.sources.scratch import create_scratch_folder, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on their labels. Keep all documents if there are no labels."""
    limit_arrow_batch_bytes(spark)
    return drop_low_quality(docs, train_quality_from_labels(spark, docs, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate blocks of lines, drop documents that contained nothing else, and recompute ``n_chars``."""
    return drop_repeated_chunks(docs).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    If line deduplication removed a near duplicate's shared lines, it no longer matches the original and is kept.
    """
    limit_arrow_batch_bytes(spark)
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, splitting those that are too long."""
    limit_arrow_batch_bytes(spark)
    return pack_documents(docs, tokenizer_path(PACKING_TOKENIZER))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each writes its output to shared storage and cleans up its scratch tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{create_scratch_folder(spark, name)}/rows"
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
