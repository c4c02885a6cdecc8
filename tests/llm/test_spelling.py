"""Test that the Bloom filters have no false negatives and the join drops false positives. All words are synthetic."""

import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from passagelab.llm import queries
from passagelab.llm.edit_filters import (
    N_LANES,
    BloomFilters,
    FilterLayout,
    WordBatch,
    shard_for_lengths,
)
from passagelab.llm.spelling import (
    Spelling,
    group_spelling_variants,
    extract_word_occurrences,
)
from passagelab.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    generated_rows,
    sort_rows,
    make_edge_case_rows,
)
from tests.support import data_dir, rows_of, override_hot_key_threshold

GROUPED_SCHEMA = (
    "word:string,form:string,root:string,n:bigint,n_near:bigint,form_n:bigint"
)


def extract_words(rows):
    lowercase_table = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    return [
        word.translate(lowercase_table)
        for _, text in rows
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or "")
    ]


def is_one_edit_apart(shorter, longer):
    edit_index = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter != longer
        and shorter[edit_index + (len(shorter) == len(longer)) :]
        == longer[edit_index + 1 :]
    )


def brute_force(words, config=Spelling()):
    """Compare all pairs of similar-length words that share a prefix or suffix, as words one edit apart always do."""
    counts = {
        w: n
        for w, n in Counter(words).items()
        if len(w) >= config.min_length and n >= config.min_count
    }
    affix_length = (config.min_length - 1) // 2
    words_by_affix = defaultdict(list)
    neighbors = defaultdict(set)
    for word in counts:
        words_by_affix[word[:affix_length], None].append(word)
        words_by_affix[None, word[len(word) - affix_length :]].append(word)
    for group in words_by_affix.values():
        for shorter, longer in (
            (a, b)
            for a in group
            for b in group
            if len(b) - len(a) in (0, 1) and is_one_edit_apart(a, b)
        ):
            neighbors[shorter].add(longer)
            neighbors[longer].add(shorter)

    def find_dominant_form(word):
        best = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        return (
            best if best and counts[best] >= config.dominance * counts[word] else None
        )

    def find_root(word):
        return find_root(find_dominant_form(word)) if find_dominant_form(word) else word

    return sort_rows(
        (
            w,
            find_dominant_form(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(find_dominant_form(w)),
        )
        for w, n in counts.items()
    )


def occurrences(spark, words):
    return create_local_dataframe(spark, [(word,) for word in words], "word string")


def test_forms_require_dominance_break_ties_by_code_point_and_resolve_to_root(spark):
    counts = {
        "spelling": 20_000,
        "speling": 2000,
        "spelong": 200,
        "spulong": 20,
        "spulongs": 2,
        "spelongs": 21,
    }
    counts |= {
        "tiedwordé": 30,
        "tiedwordz": 30,
        "tiedword": 3,
        "tiedwor": 1,
        "spelin": 50,
    }
    with override_hot_key_threshold(spark):
        variants_df = group_spelling_variants(
            occurrences(spark, [None, None, *Counter(counts).elements()])
        )
    assert rows_of(variants_df) == [
        ("speling", "spelling", "spelling", 2000, 2, 20_000),
        ("spelling", None, "spelling", 20_000, 1, None),
        ("spelong", "speling", "spelling", 200, 3, 2000),
        ("spelongs", None, "spelongs", 21, 2, None),
        ("spulong", "spelong", "spelling", 20, 2, 200),
        ("spulongs", "spelongs", "spelongs", 2, 2, 21),
        ("tiedword", "tiedwordz", "tiedwordz", 3, 2, 30),
        ("tiedwordz", None, "tiedwordz", 30, 2, None),
        ("tiedwordé", None, "tiedwordé", 30, 2, None),
    ]


@pytest.mark.parametrize(
    "sizes",
    [{}, {"bits_per_word": 1, "broadcast_bytes": 384}],
    ids=["roomy", "full and split"],
)
def test_dense_vocabulary_matches_brute_force(spark, sizes):
    rng = random.Random(11)
    config = Spelling(min_length=1, min_count=1, dominance=2, **sizes)
    words = [
        "".join(rng.choices("abé😀", [8, 4, 2, 1], k=rng.randrange(1, 8)))
        for _ in range(3000)
    ]
    words += [
        "a" * length + suffix
        for length in (62, 63, 64, 65, 66, 127, 128)
        for suffix in "ab"
    ]
    assert rows_of(
        group_spelling_variants(occurrences(spark, words), config)
    ) == brute_force(words, config)


def test_edge_case_rows_and_very_long_words_match_brute_force(spark):
    rows = [
        *make_edge_case_rows(),
        (9, "x" * 200_000),
        *[(None, f"{'x' * 199_999} {'x' * 1000}y{'x' * 198_999}")] * 2,
    ]
    rows += [
        (
            10,
            "ÉCOLIERS Écoliers écoliers,écoliers 1écolier2 écolier aaa×bbb÷ AAA×BBB÷ŁŁ",
        )
    ]
    variants_df = group_spelling_variants(
        extract_word_occurrences(
            make_documents_with_extra_columns(spark, rows, "word", "run", "n")
        )
    )
    assert rows_of(variants_df) == brute_force(extract_words(rows))


def test_job_matches_brute_force(spark):
    assert rows_of(
        queries.spelling_variants(spark, data_dir("sf0.001"))
    ) == brute_force(extract_words(generated_rows("sf0.001")))


def test_bloom_filter_false_positive_rate_is_low():
    rng = random.Random(5)
    words = WordBatch(
        pa.array(
            ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(20_000)]
        )
    )
    layout = FilterLayout(
        np.array([12]), np.array([0, 20_000 * Spelling.bits_per_word // 512])
    )
    bit_array, (blocks, bits) = np.zeros(
        (layout.offsets[-1], N_LANES), np.uint64
    ), layout.marks(words)
    np.bitwise_or.at(bit_array, blocks, np.column_stack(bits))
    n_false_positives = sum(
        len(indices)
        for indices, _ in BloomFilters(layout, 0, bit_array).passing_edits(
            words, string.ascii_lowercase
        )
    )
    assert n_false_positives < 0.0005 * 20_000 * 12 * 12.5


def test_shard_count_is_bounded_across_word_lengths():
    lengths = np.unique(np.geomspace(1, 2**31 - 1, 100_000).astype(np.int64))
    assert len(set(shard_for_lengths(lengths))) < 900 and shard_for_lengths(lengths)[
        :63
    ].tolist() == list(range(1, 64))
