"""Normalize spelling in texts by replacing each variant with its root (canonical spelling).

The variants table grows with the corpus, so it is not broadcast. A join gives each text only the replacements it
needs, and a Bloom filter keeps most other words, and most texts without a variant, out of the shuffles.
"""

from __future__ import annotations

import re
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.llm.documents import (
    materialize_summary,
    row_key,
    unused_column_name,
    join_document_results,
)
from passagelab.llm.spelling import Spelling, extract_word_occurrences
from passagelab.operators.bloom import apply_bloom_filter, split_by_bloom_filter
from passagelab.operators.hot_keys import skew_join

_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_TO_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def normalize_spelling(
    docs: DataFrame, groups: DataFrame, config: Spelling = Spelling()
) -> DataFrame:
    """Return all rows of ``docs`` with each whole word in ``text`` replaced by its ``root`` from ``groups``.

    ``groups`` is the output of ``group_spelling_variants`` on these or other documents. All-caps words and leading
    capitals keep their case (ASCII only). The rest of the text, null and empty texts, duplicate rows and other
    columns are preserved. Memory per task is a few times the size of its batch of texts.
    """
    variants = materialize_summary(
        groups.where("word <> root").select("word", "root"), "variants"
    )
    words = extract_word_occurrences(
        docs.select(row_key().alias("doc_id"), "text"), config
    )
    candidates = materialize_summary(
        apply_bloom_filter(words, variants, "word").distinct(), "suspect-words"
    )
    by_text = skew_join(candidates, variants, "word").groupBy(
        F.col("doc_id").alias("row")
    )
    replacements = materialize_summary(
        by_text.agg(F.collect_list(F.array("word", "root")).alias("roots")),
        "respellings",
    )

    def normalize_batch(texts: pa.Array, roots: pa.Array) -> pa.Array:
        word_pattern = re.compile(f"[{config.letters}]+")
        pairs = zip(texts, roots.to_pylist())
        return pa.array(
            (
                mapping
                and _replace_with_roots(text.as_py(), dict(mapping), word_pattern)
                for text, mapping in pairs
            ),
            pa.string(),
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            "text": F.coalesce(
                F.arrow_udf(normalize_batch, "string")("text", result["roots"]), "text"
            )
        }

    key_col = unused_column_name(docs, "row")
    candidate_docs, unchanged_docs = split_by_bloom_filter(
        docs.withColumn(key_col, row_key()),
        replacements.select(F.col("row").alias(key_col)),
        key_col,
    )
    return unchanged_docs.drop(key_col).unionByName(
        join_document_results(
            candidate_docs.drop(key_col), replacements, build_output_columns
        )
    )


def _replace_with_roots(
    text: str, roots: dict[str, str], word_pattern: re.Pattern
) -> str:
    def replace_match(match: re.Match) -> str:
        original = match[0]
        word = original.translate(_TO_LOWER)
        if word not in roots:
            return original
        root = roots[word]
        if original != word and original == original.translate(_TO_UPPER):
            return root.translate(_TO_UPPER)
        return (
            root if original[0] == word[0] else root[0].translate(_TO_UPPER) + root[1:]
        )

    return word_pattern.sub(replace_match, text)
