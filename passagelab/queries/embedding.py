"""Embed questions, chunks and stored objects, and maintain the word dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.clients.models import UNIT_HASHED, parse_model, select_model
from passagelab.learning.word_vectors import fit_word_vectors
from passagelab.operators.chunking import split_documents
from passagelab.operators.dictionaries import CentroidEmbedder
from passagelab.operators.embedding import HashedEmbedder
from passagelab.operators.stored import fill_vectors
from passagelab.plans.indexing import chunk_and_embed
from passagelab.plans.migration import reembed_objects
from passagelab.reports.corpus import word_occurrences
from passagelab.session import get_required_setting
from passagelab.sources.collections import Collection
from passagelab.sources.scratch import resolve_output_folder
from passagelab.sources.tables import Tables
from passagelab.sources.versioned import keep

# Spark config key for the model used by embed_sentence_model, e.g. onnx:384:/models/encoder.
SENTENCE_MODEL_CONF_KEY = "spark.passagelab.sentenceModel"


def embed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each question with the embedder used to search the default collection."""
    questions = (
        Tables(spark, data_dir).read("eval_questions").select("question_id", "question")
    )
    return HashedEmbedder().embed(questions, text="question")


def embed_word_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each chunk as the weighted mean of its word vectors, with total and in-vocabulary token counts."""
    tables = Tables(spark, data_dir)
    embedded = CentroidEmbedder(tables.read("word_vectors")).embed_with_counts(
        split_documents(tables.documents())
    )
    return embedded.select("id", "n_tokens", "n_known", "embedding")


def embed_sentence_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each chunk with the local or hosted pretrained sentence model set in the session config.

    No weights ship with the library, so this raises an error if no model is configured.
    """
    embedder = parse_model(get_required_setting(spark, SENTENCE_MODEL_CONF_KEY))
    chunks = chunk_and_embed(Tables(spark, data_dir).documents(), embedder=embedder)
    return chunks.withColumn("model", F.lit(embedder.name))


def fill_missing_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing embeddings with word centroids, write all objects and report which were filled."""
    tables = Tables(spark, data_dir)
    filled = fill_vectors(
        tables.read("stored_chunks", spread=True),
        CentroidEmbedder(tables.read("word_vectors")),
    )
    new_embedding = F.when(F.col("origin") == "default", F.col("embedding")).alias(
        "new_embedding"
    )
    return keep(filled, f"{resolve_output_folder(spark, output_dir)}/objects").select(
        "object_id", "origin", new_embedding
    )


def reembed_with_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Re-embed all stored objects with the built-in model at 128 dimensions."""
    embedder = select_model("builtin", UNIT_HASHED, 128)
    target = Collection(spark, resolve_output_folder(spark, output_dir), UNIT_HASHED)
    reembedded = reembed_objects(
        Tables(spark, data_dir).read("stored_chunks"), embedder, target
    )
    return reembedded.select("object_id", "embedding")


def count_word_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute word counts and weights from the corpus, flagging out-of-vocabulary words."""
    tables = Tables(spark, data_dir)
    return word_occurrences(tables.documents(), tables.read("word_vectors"))


def train_word_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train word vectors on the corpus as a drop-in replacement for the ``word_vectors`` table."""
    dictionary = fit_word_vectors(Tables(spark, data_dir).documents())
    return keep(dictionary, f"{resolve_output_folder(spark, output_dir)}/word_vectors")
