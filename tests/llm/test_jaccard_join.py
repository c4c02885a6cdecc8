"""Test the Chosen Path similarity join against a brute-force all-pairs comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from passagelab.llm import chosen_path, jaccard_join, queries
from passagelab.llm.chosen_path import ChosenPathConfig
from passagelab.llm.components import (
    LABELS_SCHEMA,
    label_local_components,
    merge_labels,
)
from passagelab.llm.jaccard_join import (
    JaccardJoin,
    drop_near_copies,
    link_near_copies,
    find_similar_pairs,
)
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    documents,
    generated_rows,
    sort_rows,
    count_text_shuffles,
    make_edge_case_rows,
    plan_without_broadcasts,
    generate_text,
    check_passthrough_and_collect,
)
from tests.support import data_dir, rows_of, settings


def get_shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def all_links(rows):
    shingle_sets = [get_shingles(text) for _, text in rows]
    similarities = (
        (a, b, n_shared / (len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared))
        for a, b in combinations(range(len(rows)), 2)
        if 0.8 <= len(shingle_sets[a]) / len(shingle_sets[b]) <= 1.25
        for n_shared in [len(shingle_sets[a] & shingle_sets[b])]
    )
    return [link for link in similarities if link[2] >= 0.8]


def brute_force(rows):
    components = [{index} for index in range(len(rows))]
    n_links = defaultdict(int)
    for a, b, _ in all_links(rows):
        n_links[a], n_links[b] = n_links[a] + 1, n_links[b] + 1
        for member in (merged := components[a] | components[b]):
            components[member] = merged
    component_ids = [
        min({rows[member][0] for member in members} - {None}, default=None)
        for members in components
    ]
    return sort_rows(
        (rows[index][0], component_ids[index], len(components[index]), n_links[index])
        for index in range(len(rows))
    )


def edited(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_adversarial_rows():
    """Build a large, partly linked near-duplicate group, a chain, and pairs at and just below the threshold."""
    rng = random.Random(5)
    template = generate_text(150, "template")
    chain_words = generate_text(400, "strip").split()
    texts = [edited(template, rng.randrange(4), rng) for _ in range(120)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 8)]
    texts += [
        generate_text(104, "on"),
        generate_text(84, "on").upper(),
        generate_text(104, "below"),
        generate_text(83, "below"),
    ]
    texts += [generate_text(60, n) for n in range(100)]
    return [*make_edge_case_rows(), *enumerate(rng.sample(texts, len(texts)), start=10)]


SMALL_TASK_JOIN = JaccardJoin(search=ChosenPathConfig(bucket_size=6), block_sets=25)


@pytest.mark.parametrize(
    ("join", "n_partitions"), [(JaccardJoin(), 1), (SMALL_TASK_JOIN, 7)]
)
def test_components_and_link_counts_match_brute_force(spark, join, n_partitions):
    docs = make_documents_with_extra_columns(
        spark, make_adversarial_rows(), "class_id", "set", "copies"
    ).repartition(n_partitions)
    assert rows_of(link_near_copies(docs, join)) == brute_force(make_adversarial_rows())


def test_template_variants_with_unique_words_collapse_to_one_candidate(
    spark, monkeypatch
):
    def fill_template(seed, n_words, placeholder_positions, variant_id):
        words = generate_text(n_words, seed).split()
        return " ".join(
            f"own{variant_id}" if position in placeholder_positions else word
            for position, word in enumerate(words)
        )

    # Variants of "a" link directly, variants of "b" link only through its short version, and variants of "c" do not link.
    templates = [
        ("a", 104, [10]),
        ("a", 104, [10, 50]),
        ("b", 104, [89, 94, 99]),
        ("b", 89, []),
        ("c", 104, [10, 30, 50]),
    ]
    rows = [(n, fill_template(*templates[n % 5], n % 280)) for n in range(300)]
    candidate_counts = []
    original_compare = jaccard_join._compare_exactly

    def count_and_compare(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_compare(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_compare_exactly", count_and_compare)
    assert rows_of(
        link_near_copies(documents(spark, rows), SMALL_TASK_JOIN)
    ) == brute_force(rows)
    assert candidate_counts == [len(templates)]


def test_keeps_exactly_one_row_per_component(spark):
    docs = make_documents_with_extra_columns(
        spark,
        [
            *make_edge_case_rows(),
            (9, generate_text(90, 1)),
            (10, generate_text(91, 1)),
            (0, generate_text(92, 1)),
        ],
    )
    deduplicated = drop_near_copies(docs)
    assert deduplicated.columns == docs.columns
    retained_ids = [
        doc_id for (doc_id,) in check_passthrough_and_collect(deduplicated, "doc_id")
    ]
    assert retained_ids == [None, -5, 0, 1, 4, 4, 6, 7, 8, 2**63 - 1]


def test_dropping_near_duplicates_adds_one_text_shuffle(spark):
    assert count_text_shuffles(plan_without_broadcasts(spark, drop_near_copies)) == 1


def test_returns_each_similar_pair_of_distinct_sets_once(spark):
    rows = [
        (3, generate_text(104, 1)),
        (2, generate_text(94, 1)),
        (1, generate_text(80, 1)),
        (4, generate_text(104, 1)),
        (5, generate_text(50, 2)),
    ]
    assert rows_of(find_similar_pairs(documents(spark, rows))) == [
        (1, 2, 76 / 90),
        (2, 3, 0.9),
    ]


def test_job_matches_brute_force(spark):
    assert rows_of(queries.near_copy_classes(spark, data_dir("sf0.01"))) == brute_force(
        generated_rows("sf0.01")
    )


def test_adds_runs_until_pairs_at_threshold_reach_target_recall(spark, monkeypatch):
    # Underestimate the path depth so that the initial number of runs is too low.
    monkeypatch.setattr(chosen_path, "_EXPECTED_DEPTH", 1)
    rows = [
        (2 * n + side, generate_text(n_words, n))
        for n in range(500)
        for side, n_words in enumerate((54, 44))
    ]
    linked = link_near_copies(
        documents(spark, rows), JaccardJoin(search=ChosenPathConfig(recall=0.97))
    )
    assert linked.where("n_links = 1").count() >= 0.96 * len(rows)


def test_recall_increases_with_run_count_and_decreases_with_depth():
    config = ChosenPathConfig()
    assert (
        0
        == config.recall_of([])
        < config.recall_of([9])
        < config.recall_of([3])
        < config.recall_of([3, 3])
        < 1
    )
    assert config.recall_of([1]) == pytest.approx(0.75 * 0.8 + 0.25 * 0.96, abs=1e-3)
    assert ChosenPathConfig(threshold=1).recall_of([9]) == 1


def test_merges_chain_and_star_components_across_partitions(spark):
    links = (
        [(n, n + 1) for n in range(60)]
        + [(n, 999) for n in range(100, 160)]
        + [(70, 71)]
    )
    local_labels = pa.Table.from_batches(
        label_local_components(np.array([a]), np.array([b])) for a, b in links
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        labels = rows_of(
            merge_labels(spark.createDataFrame(local_labels, LABELS_SCHEMA))
        )
    components = defaultdict(list)
    for node, label in labels:
        components[label].append(node)
    assert sorted(components.values()) == [
        list(range(61)),
        [70, 71],
        [*range(100, 160), 999],
    ]
