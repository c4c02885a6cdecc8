"""Predefined training-data jobs over a directory with ``documents``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.llm.alignment import align_tokenizers
from passagelab.llm.decontamination import mark_contamination
from passagelab.llm.encoding import tokenizer_path
from passagelab.llm.exact_dedup import find_copies
from passagelab.llm.jaccard_join import link_near_copies
from passagelab.llm.language_id import identify_languages, train_language_model
from passagelab.llm.line_dedup import remove_repeated_chunks
from passagelab.llm.packing import Packing, pack_documents
from passagelab.llm.personal_data import bootstrap_tagger, find_personal_data
from passagelab.llm.personal_patterns import CHECKED_KINDS
from passagelab.llm.quality import QualityModel, score_quality, train_quality_model
from passagelab.llm.sharding import ShardTable, write_shards
from passagelab.llm.simhash import link_fingerprints
from passagelab.llm.spelling import group_spelling_variants, extract_word_occurrences
from passagelab.llm.token_counts import count_tokens
from passagelab.sources.parquet import read_parquet
from passagelab.sources.scratch import resolve_output_folder
from passagelab.sources.tables import Tables

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id string, text string",
}
PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
ALIGNED_TOKENIZERS = "byte_bpe_50k.json", "piece_bpe_32k.model"
N_SHARDS = 32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the three input tables. Documents are repartitioned if there are too few files to use all cores."""
    return read_parquet(
        spark,
        Tables(spark, data_dir).path(name),
        SCHEMAS[name],
        spread=name == "documents",
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout set excluded from all training. Null ids are not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def train_quality_from_labels(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the quality model on the labelled documents outside the holdout set."""
    return train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~is_held_out())
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to balanced shards using consistent hashing, and return the written rows."""
    path = f"{resolve_output_folder(spark, output_dir)}/shards"
    return write_shards(
        read_table(spark, data_dir, "documents"), ShardTable.numbered(N_SHARDS), path
    )


def pack_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document, or each chunk of a long one, in packed 4096-token sequences."""
    return pack_documents(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(PACKING_TOKENIZER, tokenizer_dir),
    )


def near_copy_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and how many documents share 80% of their five-word shingles with it."""
    return link_near_copies(read_table(spark, data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept among its exact duplicates, after normalizing whitespace."""
    return find_copies(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good quality and whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(docs, train_quality_from_labels(spark, docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines seen earlier in the corpus from each document, and report how much was removed."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    marked = mark_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return marked.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the sequence length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > Packing.capacity).alias("over_limit"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's personal data spans, with counts and a digest of the validated pattern matches."""

    def count_spans(kind: str) -> Column:
        return F.array_size(
            F.filter("checked_spans", lambda span: span["kind"] == kind)
        ).cast("bigint")

    def serialize_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    docs = read_table(spark, data_dir, "documents")
    return find_personal_data(docs, bootstrap_tagger(docs)).select(
        "doc_id",
        *(count_spans(kind).alias(f"n_{kind}") for kind in CHECKED_KINDS),
        F.sha2(serialize_spans("checked_spans"), 256).alias("base_sha256"),
        serialize_spans("spans").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the language predicted from each document's text and whether the document was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, train_language_model(docs.where(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each long word in the documents to its canonical spelling, a much more frequent word one edit away."""
    return group_spelling_variants(
        extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the first document in its connected component (Hamming distance <= 3)."""
    components = link_fingerprints(read_table(spark, data_dir, "documents"))
    return components.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the byte-level and SentencePiece tokenizations of each document."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", groups).otherwise(F.sha2(groups, 256))

    paths = (tokenizer_path(name, tokenizer_dir) for name in ALIGNED_TOKENIZERS)
    alignment = align_tokenizers(
        read_table(spark, data_dir, "documents"), *paths, shorten_groups=hash_groups
    )
    return alignment.documents.withColumnRenamed("groups", "groups_sha256")
