"""Align two tokenizers over a corpus, for transferring embeddings or logits between vocabularies.

Documents are deduplicated by their full text, so each task shuffles a text only once and each distinct text is
tokenized and aligned once. The linked token id pairs are materialized, counted using each text's row count as a
weight, and joined to those counts. Only the resulting metrics are joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passagelab.functions.scalars import coalesce_zero
from passagelab.llm.batches import batch_bounds, release_memory
from passagelab.llm.documents import materialize_summary, text_or_empty
from passagelab.llm.encoding import distribute_encoder
from passagelab.llm.token_counts import ENCODING_BATCH_BYTES
from passagelab.llm.token_links import Aligner
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize

# Maximum number of id pairs (17 bytes each) to broadcast. Larger tables use a shuffle join.
BROADCAST_PAIRS = 4_000_000

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_ALIGNED = (
    "digest binary, copies bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
    "groups string, pairs array<bigint>, repeats array<int>"
)


@dataclass(frozen=True)
class Alignment:
    """The token alignment between two tokenizers, A and B, over a corpus.

    A link connects a token occurrence from A to one from B whose byte span overlaps it. A group ends at each token
    boundary that both tokenizers share.

    Attributes:
        pairs: one row per linked ``a_id`` and ``b_id``, with its document frequency (``n_documents``) and
            whether that is the highest for the ``a_id``, including ties (``is_best``).
        documents: one row per input row, with ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``
            (the number of links from best pairs), ``count_sum`` (``n_documents`` summed over all links) and
            ``groups``, serialized with decimal ids as in ``a1,a2|b1;a3|b2,b3``.
    """

    pairs: DataFrame
    documents: DataFrame


def align_tokenizers(
    docs: DataFrame,
    path_a: str,
    path_b: str,
    shorten_groups: Callable[[Column], Column] | None = None,
    broadcast_pairs: int = BROADCAST_PAIRS,
) -> Alignment:
    """Align two byte-level or SentencePiece tokenizers on each text, prefixed with a space.

    Special token strings are treated as plain text. A text that is null or empty, or that either tokenizer cannot
    round-trip byte for byte, gets zero counts and no groups. Every row counts as a document, including duplicates
    and rows with a null id. Other columns are ignored. Task memory is about 20 times the size of the longest text.

    The serialized groups are several times larger than the texts. Pass ``shorten_groups`` to reduce that column
    before it is materialized.
    """
    distinct_texts = docs.groupBy(text_or_empty().alias("text")).agg(
        F.count("*").alias("copies")
    )
    aligned = _align(distinct_texts.select(_digest(), "copies", "text"), path_a, path_b)
    if shorten_groups:
        aligned = aligned.withColumn("groups", shorten_groups(F.col("groups")))
    aligned = materialize(
        aligned.withColumn("serial", F.monotonically_increasing_id()), "aligned-texts"
    )

    pair_counts = _count_pairs(aligned)
    metrics = aligned.join(
        _aggregate_link_weights(aligned, pair_counts, broadcast_pairs), "serial", "left"
    ).select(
        "digest",
        *_COUNTS,
        coalesce_zero("n_best").alias("n_best"),
        coalesce_zero("count_sum").alias("count_sum"),
        "groups",
    )
    doc_metrics = skew_join(
        docs.select("doc_id", _digest()),
        metrics,
        "digest",
        sizes=aligned["digest", "copies"],
    )
    id_exprs = "int(shiftright(pair, 32)) AS a_id", f"int(pair & {2**32 - 1}) AS b_id"
    return Alignment(
        pair_counts.selectExpr(*id_exprs, "n_documents", "is_best"),
        doc_metrics.drop("digest"),
    )


def _digest() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def _align(texts: DataFrame, path_a: str, path_b: str) -> DataFrame:
    encoder_loaders = [
        distribute_encoder(texts.sparkSession, path, specials_are_text=True)
        for path in (path_a, path_b)
    ]
    schema = to_arrow_schema(StructType.fromDDL(_ALIGNED))

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*(load_encoder() for load_encoder in encoder_loaders))
        for batch in batches:
            for sub_batch in (
                batch[bounds]
                for bounds in batch_bounds(batch["text"], ENCODING_BATCH_BYTES)
            ):
                yield pa.record_batch(
                    [
                        sub_batch["digest"],
                        sub_batch["copies"],
                        *zip(*aligner.align(sub_batch["text"])),
                    ],
                    schema,
                )
            release_memory()

    return texts.mapInArrow(align_batches, _ALIGNED)


def _count_pairs(aligned: DataFrame) -> DataFrame:
    exploded_pairs = aligned.select(F.explode("pairs").alias("pair"), "copies")
    pair_counts = exploded_pairs.groupBy("pair").agg(
        F.sum("copies").alias("n_documents")
    )
    # Each window partition is bounded by the size of the other vocabulary.
    max_count = F.max("n_documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return materialize_summary(
        pair_counts.withColumn("is_best", F.col("n_documents") == max_count),
        "token-pairs",
    )


def _aggregate_link_weights(
    aligned: DataFrame, pair_counts: DataFrame, broadcast_pairs: int
) -> DataFrame:
    links = aligned.select(
        "serial", "repeats", F.posexplode("pairs").alias("place", "pair")
    )
    links = links.select("serial", "pair", F.get("repeats", "place").alias("repeats"))
    if pair_counts.count() <= broadcast_pairs:
        weighted_links = links.join(F.broadcast(pair_counts), "pair")
    else:
        weighted_links = skew_join(
            links, pair_counts, "pair", sizes=pair_counts.select("pair", "n_documents")
        )
    return weighted_links.groupBy("serial").agg(
        F.sum(F.when(F.col("is_best"), F.col("repeats"))).alias("n_best"),
        F.sum(F.col("repeats") * F.col("n_documents")).alias("count_sum"),
    )
