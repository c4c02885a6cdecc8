"""Self-join 64-bit fingerprints on Hamming distance using multi-index hashing (Norouzi et al., CVPR 2012).

Each fingerprint is indexed in two hash tables, one per half. Two fingerprints that differ in r bits differ in at most
r / 2 bits in one half, so each probes the Hamming ball of that radius around both halves, and candidates are verified
on all 64 bits. With 32-bit halves, buckets stay nearly empty up to billions of fingerprints.

Near-duplicates can still produce oversized buckets. These are split instead of compared pairwise: their members agree
on one half, so they are re-indexed on the halves of the other, and probes continue with their remaining radius. After
two such splits only eight bits are free, so no bucket can hold more than 256 fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.llm.documents import materialize_summary
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize

_SEGMENT_BITS = 32, 16, 8


def find_hamming_pairs(
    fingerprints: DataFrame, radius: int, max_bucket_size: int = 256
) -> DataFrame:
    """Return all (``fingerprint``, ``other``) pairs within ``radius`` bits, given materialised, distinct fingerprints.

    A pair appears once per hash table in which it matches. Buckets larger than ``max_bucket_size`` are split, which
    does not affect the set of pairs.
    """
    return reduce(
        DataFrame.unionByName,
        _iter_pairs_by_level(fingerprints, radius, max_bucket_size),
    )


def _iter_pairs_by_level(
    fingerprints: DataFrame, radius: int, max_bucket_size: int
) -> Iterator[DataFrame]:
    # Rows are bucketed by the bits of variant selected by mask. The remaining bits start at free_from.
    entries = probes = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS variant", "0L AS mask", "0 AS free_from"
    )
    for bits in _SEGMENT_BITS:
        entries = _bucket_by_bit_halves(entries, bits, 0)
        probes = _bucket_by_bit_halves(probes, bits, radius)
        if bits == _SEGMENT_BITS[-1]:
            break
        oversized = materialize_summary(
            entries.groupBy("bucket").count().where(F.col("count") > max_bucket_size),
            "crowded-buckets",
        )
        if oversized.isEmpty():
            break
        # Members of an oversized bucket all probe the same neighbouring buckets, making those hot keys too.
        hot_probe_counts = materialize_summary(
            probes.groupBy("bucket").count().where(F.col("count") > max_bucket_size),
            "probed-buckets",
        )
        small_bucket_entries = skew_join(
            entries, oversized, "bucket", "left_anti", sizes=oversized
        )
        yield _verify_pairs(
            skew_join(
                probes, _table(small_bucket_entries), "bucket", sizes=hot_probe_counts
            ),
            radius,
        )
        entries = materialize(
            skew_join(entries, oversized, "bucket", "left_semi", sizes=oversized),
            "crowded-entries",
        )
        probes = materialize(
            skew_join(probes, oversized, "bucket", "left_semi", sizes=hot_probe_counts),
            "crowded-probes",
        )
    yield _verify_pairs(probes.join(_table(entries), "bucket"), radius)


def _bucket_by_bit_halves(df: DataFrame, bits: int, radius: int) -> DataFrame:
    """Explode each row over both halves of its free bits and the Hamming ball around each, adding ``bucket``."""
    flip_masks = [
        sum(1 << bit for bit in positions)
        for n in range(radius // 2 + 1)
        for positions in combinations(range(bits), n)
    ]
    is_within_radius = (
        f"2 * bit_count(flips) + bit_count(variant ^ fingerprint) <= {radius}"
    )
    # Bit flips are symmetric between two fingerprints, so the first flips only need to probe smaller values.
    is_canonical_direction = (
        "variant <> fingerprint OR variant ^ shiftleft(flips, start) <= fingerprint"
    )
    return (
        df.withColumn(
            "start", F.explode(F.array("free_from", F.col("free_from") + bits))
        )
        .withColumn(
            "flips",
            F.explode(
                F.expr(f"array({', '.join(f'{flips}L' for flips in flip_masks)})")
            ),
        )
        .where(f"{is_within_radius} AND ({is_canonical_direction})")
        .selectExpr(
            "fingerprint",
            "variant ^ shiftleft(flips, start) AS variant",
            f"mask | shiftleft({(1 << bits) - 1}L, start) AS mask",
            f"if(start = free_from, free_from + {bits}, free_from) AS free_from",
        )
        .withColumn("bucket", F.expr("xxhash64(mask, variant & mask)"))
    )


def _table(entries: DataFrame) -> DataFrame:
    # Use a sort-merge join: Spark cannot estimate the size after explode and might broadcast too many rows.
    return entries.select("bucket", F.col("fingerprint").alias("other")).hint("merge")


def _verify_pairs(candidates: DataFrame, radius: int) -> DataFrame:
    is_match = f"bit_count(fingerprint ^ other) <= {radius} AND (variant <> fingerprint OR other < fingerprint)"
    return candidates.where(is_match).select("fingerprint", "other")
