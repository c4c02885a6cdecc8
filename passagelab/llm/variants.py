"""Reduce a large group of near-duplicates to representatives while preserving all pairwise similarities.

A shingle unique to one text in the group adds to that text's set size but not to any intersection. Texts with the
same set size and the same shared shingles are therefore equally similar to every other text. Such variants, like
templated pages that differ only in dates or serial numbers, can share a single representative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.functions.scalars import coalesce_empty_array
from passagelab.llm.documents import materialize_summary
from passagelab.llm.shingle_sets import shingle_column
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize


def find_variants(members: DataFrame, shingle_words: int) -> DataFrame:
    """Map each shingle set to its representative, given its ``node``, ``text``, ``copies`` and group ``label``.

    Returns ``node``, ``copies``, ``model`` (the lowest node among equivalent variants), ``n_rows`` (their total
    copies) and their pairwise Jaccard ``similarity``. Common shingles are aggregated map-side and never joined.
    """
    shingled = members.select(
        "label", "node", "copies", shingle_column(shingle_words).alias("shingles")
    )
    shingle_sets = materialize(shingled, "shingles")
    unique_shingles = (
        shingle_sets.select("label", "node", F.explode("shingles").alias("shingle"))
        .groupBy("label", "shingle")
        .agg(F.count("*").alias("n_holders"), F.min("node").alias("node"))
        .where("n_holders = 1")
        .groupBy("node")
        .agg(F.collect_list("shingle").alias("private"))
    )
    size = F.array_size("shingles")
    n_shared = F.array_size("shared")
    keyed_sets = (
        shingle_sets.join(unique_shingles, "node", "left")
        .withColumn(
            "shared", F.array_except("shingles", coalesce_empty_array("private"))
        )
        .select(
            "node",
            "copies",
            F.sha2(F.struct("label", size, "shared").cast("string"), 256).alias("kind"),
            (n_shared / (2 * size.cast("bigint") - n_shared)).alias("similarity"),
        )
    )
    variant_keys = materialize_summary(keyed_sets, "variant-kinds")
    representatives = variant_keys.groupBy("kind").agg(
        F.min("node").alias("model"), F.sum("copies").alias("n_rows")
    )
    representatives = materialize_summary(representatives, "models")
    variants = skew_join(
        variant_keys,
        representatives,
        "kind",
        sizes=representatives.select("kind", "n_rows"),
    )
    return materialize(variants.drop("kind"), "variants")
