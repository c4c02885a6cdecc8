"""Test that each text in a large near-duplicate group is routed to all blocks containing its matches and few others."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from passagelab.llm.jaccard_join import JaccardJoin, link_near_copies
from passagelab.llm.partner_blocks import find_partner_blocks
from tests.llm.corpora import documents, generate_text
from tests.support import rows_of, override_hot_key_threshold


def make_revision_chain(n_texts):
    """Build a chain of overlapping texts with a shared footer, each offset by three words from the previous one."""
    words = [f"word{n}" for n in range(100 + 3 * n_texts)]
    footer = generate_text(12, "footer")
    return [
        (n, " ".join([*words[3 * n : 3 * n + 100], footer])) for n in range(n_texts)
    ]


def links_by_brute_force(rows, n_words=5):
    def get_shingles(words):
        return {
            tuple(words[start : start + n_words])
            for start in range(max(len(words) - n_words + 1, 1))
        }

    shingle_sets = {n: get_shingles((text or "").split()) for n, text in rows}
    return [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    ]


def partners_in_blocks_of_one(spark, rows, n_words=5):
    members = documents(spark, rows).withColumns(
        {"label": F.lit(0), "node": F.col("doc_id"), "block": F.col("doc_id")}
    )
    return dict(find_partner_blocks(members, n_words, 0.8).collect())


def test_long_chain_routes_texts_only_to_nearby_blocks(spark):
    rows = make_revision_chain(500)
    partner_blocks = partners_in_blocks_of_one(spark, rows)
    links = links_by_brute_force(rows)
    assert len(links) > len(rows) and all(
        b in partner_blocks[a] and a in partner_blocks[b] for a, b in links
    )
    assert all(
        abs(block - node) <= 100 // 3
        for node, blocks in partner_blocks.items()
        for block in blocks
    )


def test_preserves_links_at_threshold_and_between_edge_case_texts(spark):
    rng = random.Random(5)
    words = generate_text(16, "few words").split()
    random_texts = [" ".join(rng.sample(words, rng.randint(1, 16))) for _ in range(200)]
    rows = list(enumerate([None, "", " ", "a b c d", "a b c d e", *random_texts]))
    with override_hot_key_threshold(spark, 20):
        partner_blocks = partners_in_blocks_of_one(spark, rows, n_words=1)
    links = links_by_brute_force(rows, n_words=1)
    assert {(0, 1), (3, 4)} < set(links) and all(
        b in partner_blocks[a] and a in partner_blocks[b] for a, b in links
    )


def test_links_match_brute_force_for_filtered_chain_and_small_group(spark):
    pair = [(n, f"{generate_text(90, 'pair')} end{n}") for n in (200, 201)]
    rows = [*make_revision_chain(120), *pair]
    endpoints = [node for link in links_by_brute_force(rows) for node in link]
    linked = link_near_copies(
        documents(spark, rows), JaccardJoin(block_sets=4, unfiltered_blocks=2)
    )
    assert rows_of(linked) == [
        (n, *((0, 120) if n < 200 else (200, 2)), endpoints.count(n)) for n, _ in rows
    ]
