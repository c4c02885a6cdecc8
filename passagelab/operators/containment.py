"""Count the documents that contain each passage, using an equi-join on winnowing fingerprints.

A document that contains a passage has all of its fingerprints, so joining on the rarest one is enough. A single scan
collects the document fingerprints that occur in any passage, which also gives their frequencies. Only documents with
a passage's rarest fingerprint are fetched, deduplicated and checked for a substring match. This avoids a cross join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.functions.matrices import run_starts
from passagelab.functions.scalars import coalesce_zero
from passagelab.functions.text import text_digest
from passagelab.functions.winnowing import EXACT_BYTES, SCALES, fingerprints
from passagelab.operators.bloom import apply_bloom_filter
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize, materialize_if_expensive

# Limit memory use: at the scales used for short passages, a text's fingerprints are many times its size.
_BYTES_AT_ONCE = 1 << 20


def with_source_counts(passages: DataFrame, documents: DataFrame) -> DataFrame:
    """Add ``n_sources``: the number of documents whose ``text`` contains the passage's ``text`` as a substring.

    An empty passage matches every non-null text. A null text on either side never matches.
    """
    scale = F.array_max(
        F.filter(F.lit(SCALES), lambda min_length: min_length <= F.octet_length("text"))
    )
    distinct_passages = (
        passages.select("text")
        .dropna()
        .distinct()
        .select("text", text_digest("text").alias("passage"))
    )
    distinct_passages = materialize(
        distinct_passages.withColumn("scale", scale), "passages"
    )
    passage_fingerprints = materialize(
        _fingerprints(distinct_passages, "passage", F.array("scale")),
        "passage-fingerprints",
    )

    texts = materialize_if_expensive(documents.select("text").dropna(), "texts")
    scales = F.lit(
        sorted(distinct_passages.agg(F.collect_set("scale")).first()[0])
    ).cast("array<int>")
    doc_fingerprints = materialize(
        apply_bloom_filter(
            _fingerprints(texts, "document", scales),
            passage_fingerprints,
            "fingerprint",
        ),
        "fingerprints",
    )
    frequencies = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(F.count("*").alias("n")),
        "fingerprint-counts",
    )
    rarest = (
        skew_join(passage_fingerprints, frequencies, "fingerprint", "left")
        .groupBy("passage")
        .agg(
            F.min(F.struct(coalesce_zero("n").alias("n"), "fingerprint")).alias(
                "rarest"
            )
        )
    )
    probes = materialize(
        distinct_passages.join(rarest.select("passage", "rarest.*"), "passage").where(
            "n > 0"
        ),
        "probes",
    )

    is_exact = F.col("scale") <= EXACT_BYTES
    candidates = skew_join(
        doc_fingerprints,
        probes.where(~is_exact)["fingerprint", "text"],
        "fingerprint",
        sizes=frequencies,
    )
    counts = (
        probes.where(is_exact)
        .select("text", "n")
        .unionByName(_verified_counts(candidates, texts))
    )
    joined = skew_join(passages, counts.withColumnRenamed("n", "_n"), "text", "left")
    return joined.select(*passages.columns, coalesce_zero("_n").alias("n_sources"))


def _fingerprints(rows: DataFrame, key: str, scales: Column) -> DataFrame:
    """Return one row per ``fingerprint`` of each ``text`` at the given ``scales``, with the text digest as ``key``."""

    def winnow(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = run_starts(
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // _BYTES_AT_ONCE
            ).tolist()
            for sub_batch in (
                batch[start:end] for start, end in zip(starts, [*starts[1:], None])
            ):
                hashes = [
                    *map(
                        fingerprints,
                        sub_batch["text"].cast(pa.binary()).to_pylist(),
                        sub_batch["scales"].to_pylist(),
                    )
                ]
                hash_lists = pa.ListArray.from_arrays(
                    np.cumsum([0, *map(len, hashes)]), np.concatenate(hashes)
                )
                yield pa.record_batch(
                    [sub_batch[key], hash_lists], [key, "fingerprints"]
                )

    keyed_texts = rows.select(
        text_digest("text").alias(key), "text", scales.alias("scales")
    )
    fingerprinted = keyed_texts.mapInArrow(
        winnow, f"{key} binary, fingerprints array<bigint>"
    )
    return fingerprinted.select(key, F.explode("fingerprints").alias("fingerprint"))


def _verified_counts(suspects: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_pairs = materialize(
        suspects.groupBy("document", "text").agg(F.count("*").alias("copies")),
        "suspected-sources",
    )
    keyed_texts = texts.select(
        text_digest("text").alias("document"), F.col("text").alias("whole")
    )
    candidate_docs = apply_bloom_filter(
        keyed_texts, candidate_pairs, "document"
    ).dropDuplicates(["document"])
    matches = skew_join(candidate_pairs, candidate_docs, "document").where(
        F.contains("whole", "text")
    )
    return matches.groupBy("text").agg(F.sum("copies").alias("n"))
