"""Test SimHash against a reference implementation, and the Hamming join against an all-pairs comparison."""

import random
import re
import string

import numpy as np
import pytest
import xxhash

from passagelab.llm import queries
from passagelab.llm.hamming_join import find_hamming_pairs
from passagelab.llm.simhash import (
    SimHashConfig,
    deduplicate_by_simhash,
    link_fingerprints,
)
from passagelab.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    generated_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    check_passthrough_and_collect,
)
from tests.support import (
    data_dir,
    get_physical_plan,
    rows_of,
    override_hot_key_threshold,
)


def reference_simhash(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(1, len(words) - 2))
        if words
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force(rows):
    """Yield each row's id, fingerprint, component id and component size using all-pairs Hamming distances."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = {value: {value} for value in fingerprints}
    for a, b in (
        (a, b) for a in components for b in components if (a ^ b).bit_count() <= 3
    ):
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        member_ids = [
            other_id
            for (other_id, _), value in zip(rows, fingerprints)
            if value in components[fingerprint]
        ]
        yield doc_id, fingerprint, min(
            (other_id for other_id in member_ids if other_id is not None), default=None
        ), len(member_ids)


def test_job_matches_brute_force(spark):
    expected = sort_rows(
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id, _ in brute_force(
            generated_rows("sf0.001")
        )
    )
    assert rows_of(queries.simhash_components(spark, data_dir("sf0.001"))) == expected


def test_edge_case_rows_and_revision_chain_match_brute_force(spark):
    words = generate_text(600, "chain").split()
    rows = [
        *make_edge_case_rows(),
        (20, "ONE"),
        (21, "a\x0bb"),
        (22, f"A{' ' * 200_000}B"),
    ]
    for revision in range(60):
        words[revision * 10] = f"Edit{revision}"
        rows.append((200 - revision, " ".join(words)))
    expected = sort_rows(brute_force(rows))
    assert (
        max(
            len(
                {
                    fingerprint
                    for _, fingerprint, component_id, _ in expected
                    if component_id == row[2]
                }
            )
            for row in expected
        )
        > 5
    )

    docs = make_documents_with_extra_columns(
        spark, rows, "fingerprint", "bucket", "copies"
    )
    component_rows = rows_of(link_fingerprints(docs, SimHashConfig(bucket_size=2)))
    assert (
        sort_rows(
            (doc_id, fingerprint % 2**64, *rest)
            for doc_id, fingerprint, *rest in component_rows
        )
        == expected
    )
    deduplicated_df = deduplicate_by_simhash(docs)
    assert deduplicated_df.columns == docs.columns
    representatives = {
        (doc_id, fingerprint)
        for doc_id, fingerprint, component_id, _ in expected
        if doc_id == component_id
    }
    assert check_passthrough_and_collect(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id, _ in representatives
    )


@pytest.mark.parametrize(
    ("radius", "bucket_size"), [(3, 10_000), (3, 4), (5, 40), (1, 1)]
)
def test_hamming_join_finds_all_pairs_in_skewed_buckets(spark, radius, bucket_size):
    rng = random.Random(radius)
    base = rng.getrandbits(64)
    variable_bits = rng.sample(range(63), 11) + [63]
    fingerprints = {
        base ^ sum(1 << bit for bit in variable_bits if rng.random() < 0.5)
        for _ in range(300)
    }
    fingerprints |= {
        base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(300)
    }
    fingerprints |= {base ^ rng.getrandbits(9) << 20 for _ in range(200)} | {
        0,
        1,
        2**63,
        2**64 - 1,
    }
    signed = np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()
    with override_hot_key_threshold(spark, 200):
        pairs_df = find_hamming_pairs(
            create_local_dataframe(spark, zip(signed), "fingerprint bigint"),
            radius,
            bucket_size,
        )
    expected = {
        (a, b)
        for a in signed
        for b in signed
        if a < b and ((a ^ b) % 2**64).bit_count() <= radius
    }
    assert {
        (min(pair), max(pair)) for pair in pairs_df.distinct().collect()
    } == expected
    assert "NestedLoop" not in get_physical_plan(
        pairs_df
    ) and "Cartesian" not in get_physical_plan(pairs_df)


def test_fingerprints_with_same_high_bits_avoid_all_pairs_comparison(spark):
    # Comparing all pairs would take 20 billion comparisons. Each fingerprint has a match at Hamming distance 1.
    low_bits_df = spark.range(100_000).selectExpr(
        f"(id * 2654435761) % {2**31} AS half"
    )
    fingerprints_df = low_bits_df.selectExpr(
        f"explode(array(half, half + {2**31})) AS fingerprint"
    )
    pairs_df = (
        find_hamming_pairs(fingerprints_df, 1)
        .where(f"abs(fingerprint - other) = {2**31}")
        .distinct()
    )
    assert pairs_df.count() == 100_000
