"""Test that prefix filtering finds the same matches as comparing every window at every position."""

import hashlib
import random
import re
import string
from collections import defaultdict

import pytest

from passagelab.llm import queries, queries_sql
from passagelab.llm.decontamination import (
    WindowMatchConfig,
    drop_contaminated,
    find_matches,
    mark_contamination,
)
from passagelab.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    documents,
    generated,
    generated_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    check_passthrough_and_collect,
    write_corpus,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    get_physical_plan,
    rows_of,
    run_sql,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_marks_and_drops_contamination_with_conflicting_column_names(spark):
    items = [(9, "a b c d e f g h i j k"), (10, "A, b c d e f g h i j"), (11, "Été x")]
    items += [(None, "zed"), (12, "?"), (13, None)]
    rows = [
        (1, "x A-b c d e f g h i j k y"),
        (2, "a b c d e f g h i"),
        (3, "été x Été X"),
        (4, "zed zed"),
        (5, None),
    ]
    docs = make_documents_with_extra_columns(
        spark, [*rows, rows[2]], "n_hit", "item_ids"
    )
    items = create_local_dataframe(spark, items * 2, ITEMS_SCHEMA)
    marked = mark_contamination(docs, items)
    assert check_passthrough_and_collect(
        marked, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == [
        (1, 13, 11, ["10", "9"], True),
        (2, 9, 0, [], False),
        (3, 4, 2, ["11"], True),
        (3, 4, 2, ["11"], True),
        (4, 2, 2, [], True),
        (5, 0, 0, [], False),
    ]
    assert not any(
        keyword in get_physical_plan(marked)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    decontaminated = drop_contaminated(docs, items)
    assert decontaminated.columns == docs.columns and check_passthrough_and_collect(
        decontaminated, "doc_id"
    ) == [(2,), (5,)]


def test_job_matches_sql_on_generated_and_edge_case_data(spark, tmp_path):
    rows = [*make_edge_case_rows(), (20, "la " * 3000), (21, "ΟΔΟΣ οδος")]
    items = [
        (1, generate_text(30, "repeated")),
        (1, generate_text(8, 77)),
        (2, "ONE"),
        (3, "la " * 12),
        (None, generate_text(12, "no id")),
    ]
    edge_case_dir = write_corpus(
        tmp_path, rows, items=[*items, (4, ""), (5, None), (6, "οδος"), (7, "Ünï 語")]
    )
    for corpus_dir in (data_dir("sf0.001"), edge_case_dir):
        expected = run_sql(queries_sql.BENCHMARK_OVERLAP, corpus_dir)
        assert any(expected["contaminated"].to_pylist())
        assert_same_rows(queries.benchmark_overlap(spark, corpus_dir), expected)


def brute_force(words, items, config):
    def get_positional_shingles(span_words):
        return set(
            enumerate(
                zip(*(span_words[shift:] for shift in range(config.shingle_words)))
            )
        )

    window_size = config.window_words
    matched_positions = set()
    item_ids = set()
    for item_id, item in enumerate(items):
        for window in (
            item[start : start + window_size]
            for start in range(max(len(item) - window_size, 0) + 1)
        ):
            for start in range(len(words) - len(window) + 1):
                shared = get_positional_shingles(window) & get_positional_shingles(
                    words[start : start + len(window)]
                )
                if (
                    len(shared) / len(get_positional_shingles(window))
                    >= config.containment
                ):
                    matched_positions.update(range(start, start + len(window)))
                    item_ids.add(str(item_id))
    return len(matched_positions), sorted(item_ids)


@pytest.mark.parametrize(
    "matching",
    [WindowMatchConfig(6, 2, broadcast_shingles=4), WindowMatchConfig(8, 1, 0.8)],
)
def test_matches_brute_force_on_small_vocabulary(spark, matching):
    rng = random.Random(4)
    texts = [rng.choices("abc", k=rng.randrange(60)) for _ in range(60)]
    items = [rng.choices("abc", k=rng.randrange(3, 12)) for _ in range(8)]
    docs = documents(spark, enumerate(map(" ".join, texts)))
    marked = mark_contamination(
        docs,
        create_local_dataframe(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA),
        matching,
    )
    expected = [
        (doc_id, *brute_force(words, items, matching))
        for doc_id, words in enumerate(texts)
    ]
    assert rows_of(marked, "doc_id", "n_hit", "item_ids") == expected


def reference_overlap(rows, items):
    """Yield the expected job output by looking up each document span in an index of all benchmark windows."""

    def extract_words(text):
        lowercased = (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased))

    item_ids_by_window = defaultdict(set)
    for item_id, words in ((item_id, extract_words(text)) for item_id, text in items):
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_window[words[start : start + 10]].add(str(item_id))
    for doc_id, words in ((doc_id, extract_words(text)) for doc_id, text in rows):
        spans = (
            (start, end)
            for end in range(len(words) + 1)
            for start in range(max(0, end - 10), end)
        )
        matches = [
            (start, end)
            for start, end in spans
            if words[start:end] in item_ids_by_window
        ]
        matched_positions = {position for span in matches for position in range(*span)}
        ids = sorted(
            set().union(
                *(item_ids_by_window[words[start:end]] for start, end in matches)
            )
        )
        yield doc_id, len(words), len(matched_positions), len(ids), hashlib.sha256(
            ",".join(ids).encode()
        ).hexdigest(), bool(matched_positions)


def test_job_matches_reference_implementation(spark):
    items = zip(
        *generated("sf0.001", "benchmark")
        .select(["item_id", "text"])
        .to_pydict()
        .values()
    )
    expected = sort_rows(reference_overlap(generated_rows("sf0.001"), items))
    assert rows_of(queries.benchmark_overlap(spark, data_dir("sf0.001"))) == expected


def test_prompt_shared_by_many_items_does_not_inflate_occurrence_row_size(
    spark, tmp_path
):
    prompt = generate_text(60, "prompt")
    items = [(n, f"{prompt} question{n} {generate_text(12, n)}") for n in range(1000)]
    rows = [
        (n, f"{generate_text(5, -n)} {items[n][1] if n % 10 == 0 else prompt}")
        for n in range(200)
    ]
    overlap = queries.benchmark_overlap(
        spark, write_corpus(tmp_path, rows, items=items)
    )
    assert rows_of(overlap) == sort_rows(reference_overlap(rows, items))
    occurrences = find_matches(
        documents(spark, rows), create_local_dataframe(spark, items, ITEMS_SCHEMA)
    ).occurrences.toArrow()
    assert occurrences.nbytes < 100 * occurrences.num_rows
