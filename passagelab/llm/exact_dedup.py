"""Exact deduplication that handles heavy hitters separately to avoid skew, using only built-in functions.

Shuffling by digest would send all duplicates of a very common text to one task. Instead, each task builds a
fixed-size Misra-Gries summary to identify candidate frequent digests. An exact count verifies the candidates
and selects a representative row for each. These are broadcast, so their duplicates are resolved without a shuffle.
The summary guarantees that every other digest is rare enough for an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagelab.llm.documents import (
    deduplicate_by_key,
    unused_column_name,
    text_or_empty,
)
from passagelab.sources.scratch import materialize

# With this many counters, any digest not treated as a heavy hitter accounts for under 0.03% of the rows.
N_COUNTERS = 30_000

# Match a run of ASCII whitespace, except a single space, which is already normalised.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SUMMARIES_PER_MERGE = 32


def text_digest() -> Column:
    """Return the hex SHA-256 of ``text``, collapsing ASCII whitespace runs to one space and treating null as empty."""
    return F.sha2(F.regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " "), 256)


def find_copies(docs: DataFrame, n_counters: int = N_COUNTERS) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row, reading texts once.

    Rows are grouped by :func:`text_digest`, so null and empty texts share a group. Exactly one row per group
    is kept: the one with the lowest id (nulls last), even if that row is itself duplicated.
    Other columns are ignored. ``n_counters`` limits the broadcast size and does not affect the result.
    """
    digests = _compute_digests(docs)
    joined = digests.join(
        F.broadcast(_frequent_digest_representatives(digests, n_counters)),
        "text_sha256",
        "left",
    )
    digest_window = Window.partitionBy("text_sha256")
    infrequent = joined.where(F.isnull("winner")).withColumns(
        {
            "winner": F.min("rank").over(digest_window),
            "group_size": F.count("*").over(digest_window),
        }
    )
    return (
        joined.where(F.isnotnull("winner"))
        .unionByName(infrequent)
        .select(
            "rank.doc_id",
            F.col("winner.doc_id").alias("keep_id"),
            "group_size",
            (F.col("rank.serial") == F.col("winner.serial")).alias("kept"),
            "text_sha256",
        )
    )


def drop_exact_duplicates(docs: DataFrame, n_counters: int = N_COUNTERS) -> DataFrame:
    """Return the full rows that :func:`find_copies` keeps. Duplicates of frequent texts are not shuffled."""
    digest_col = unused_column_name(docs, "digest")
    representative_col = unused_column_name(docs, "winner")
    representatives = (
        _frequent_digest_representatives(_compute_digests(docs), n_counters)
        .select("text_sha256", "winner")
        .toDF(digest_col, representative_col)
    )
    candidates = (
        docs.withColumn(digest_col, text_digest())
        .join(F.broadcast(representatives), digest_col, "left")
        .where(
            F.isnull(representative_col)
            | F.col(representative_col)["doc_id"].eqNullSafe(F.col("doc_id"))
        )
    )
    return deduplicate_by_key(candidates.drop(representative_col), digest_col).drop(
        digest_col
    )


def find_frequent_values(df: DataFrame, column: str, n_counters: int) -> DataFrame:
    """Return at most ``n_counters`` values of ``column``, including all found in over ``8 / n_counters`` of the rows.

    Spark's ``approx_top_k`` is the mergeable Misra-Gries summary of Anderson et al. (IMC 2017): when all counters
    are in use, they are decremented and those at zero are freed. Each task emits one summary. Summaries are merged
    a few dozen at a time, and the remaining counters are then summed.
    """
    summary = F.call_function(
        "approx_top_k", F.col(column), F.lit(n_counters), F.lit(n_counters)
    )
    merged = df.groupBy(
        (F.spark_partition_id() / _SUMMARIES_PER_MERGE).cast("int")
    ).agg(summary.alias("counters"))
    totals = (
        merged.select(F.inline("counters"))
        .groupBy("item")
        .agg(F.sum("count").alias("total"))
    )
    return (
        totals.orderBy(F.desc("total"), "item")
        .limit(n_counters)
        .select(F.col("item").alias(column))
    )


def _compute_digests(docs: DataFrame) -> DataFrame:
    # The serial number breaks ties between identical rows. It is materialised so that task retries cannot change it.
    rank = F.struct(
        F.isnull("doc_id").alias("is_unnamed"),
        "doc_id",
        F.monotonically_increasing_id().alias("serial"),
    )
    return materialize(
        docs.select(text_digest().alias("text_sha256"), rank.alias("rank")), "digests"
    )


def _frequent_digest_representatives(digests: DataFrame, n_counters: int) -> DataFrame:
    candidates = F.broadcast(find_frequent_values(digests, "text_sha256", n_counters))
    groups = (
        digests.join(candidates, "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("rank").alias("winner"), F.count("*").alias("group_size"))
    )
    return materialize(groups.where(F.col("group_size") > 1), "frequent-digests")
