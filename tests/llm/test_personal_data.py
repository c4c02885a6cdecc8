"""Test PII patterns against reference regexes, and the tagger against exact inference and held-out texts.

All names, addresses, numbers and credentials here are synthetic.
"""

import hashlib
import itertools
import random
import re
import time
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagelab.llm import queries
from passagelab.llm.personal_data import (
    SPANS_SCHEMA,
    bootstrap_tagger,
    find_personal_data,
    fit_tagger,
    mask_personal_data,
    train_tagger,
)
from passagelab.llm.personal_patterns import checked_spans, find_heuristic_spans
from passagelab.llm.skip_chain import UNKNOWN, SkipChain, TokenGraph
from passagelab.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    documents,
    generated_rows,
    make_edge_case_rows,
    generate_text,
    check_passthrough_and_collect,
)
from tests.support import data_dir, get_physical_plan, rows_of

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    "a",
    "é",
    "😀",
    "@",
    ".",
    "-",
    "_",
    "+",
    " ",
    "(",
    ")",
    "\n",
    "0",
    "7",
    "255",
    "256",
    "0000",
]
FRAGMENTS += ["b@c.d", "1.2.3", "4111 1111 1111 1111", "+1 (555) 010-9999"]


def reference_spans(text):
    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(
            int(part)
            for i, digit in enumerate(digits[::-1])
            for part in str(digit * (1 + i % 2))
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def letters(n, seed):
    """Generate texts that introduce a person by title, then mention that person and a place in the same context."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        person, place = (
            generate_text(3, rng.random()).replace(" ", "").title() for _ in range(2)
        )
        mentions = " ".join(
            f"{generate_text(15, rng.random())} by {name} and"
            for name in rng.sample([person, place], 2)
        )
        texts.append(
            f"{generate_text(5, rng.random())} Dr {person} wrote {mentions} {generate_text(5, rng.random())}"
        )
    return texts


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_checked_spans_match_reference_patterns(text):
    assert (
        fit_tagger(pa.array([], pa.string()), []).find(pa.array([text]))
        == ([reference_spans(text)],) * 2
    )


def test_repetitive_input_is_scanned_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "1", "1.", "1 ", "+1", "a.", "a@", "0"):
        assert checked_spans(fragment * 200_000 + "!a@b.c")[-1].kind == "email"
    assert time.process_time() - start_time < 10


@pytest.mark.parametrize(
    ("ties", "tolerance"), [(([], []), 1e-5), (([0, 1], [3, 4]), 0.02)]
)
def test_message_passing_is_exact_on_chains_and_approximate_on_loopy_graphs(
    ties, tolerance
):
    rng = np.random.default_rng(7)
    crf = SkipChain(
        *(0.7 * rng.normal(size=(n, 3)).astype(np.float32) for n in (7, 3, 3))
    )
    graph = TokenGraph(
        np.arange(7)[None],
        np.array([5]),
        *(np.array(endpoints, int) for endpoints in ties),
    )
    exact = np.zeros((3, 7))
    for labels in (
        labels for labels in itertools.product(range(3), repeat=7) if labels[6] == 2
    ):
        score = sum(crf.emissions[token, label] for token, label in enumerate(labels))
        score += sum(
            crf.transitions[labels[token], labels[token + 1]]
            for token in (0, 1, 2, 3, 5)
        )
        exact[labels, range(7)] += np.exp(
            score + sum(crf.ties[labels[a], labels[b]] for a, b in zip(*ties))
        )
    marginals = crf.marginals(graph, np.array([UNKNOWN] * 6 + [2]))
    assert marginals == pytest.approx(exact / exact.sum(axis=0), abs=tolerance)


def make_mention_chain(n_mentions, use_skip_edges):
    """Build a CRF and a token chain linked by transitions or skip edges, with evidence only on the first token."""
    same_label_weights = 6 * np.eye(2, dtype=np.float32)
    zero_weights = np.zeros((2, 2), np.float32)
    emissions = np.array([[0, 8], [0, 0]], np.float32)
    tokens = np.arange(1 + n_mentions)
    crf = SkipChain(
        emissions,
        *(
            (zero_weights, same_label_weights)
            if use_skip_edges
            else (same_label_weights, zero_weights)
        ),
    )
    linked_tokens = tokens if use_skip_edges else tokens[:0]
    return crf, TokenGraph(
        np.minimum(tokens, 1)[None], tokens[:0], linked_tokens[:-1], linked_tokens[1:]
    )


@pytest.mark.parametrize("by_ties", [True, False])
@pytest.mark.parametrize("n_mentions", [50, 500])
def test_evidence_propagates_to_all_later_mentions(n_mentions, by_ties):
    crf, graph = make_mention_chain(n_mentions, by_ties)
    exact = (1 + np.tanh(4) * np.tanh(3) ** np.arange(1 + n_mentions)) / 2
    assert crf.marginals(graph)[1] == pytest.approx(exact, abs=0.01)


def test_marginals_are_unchanged_when_batched_with_slower_converging_text():
    (crf, short_graph), (_, long_graph) = make_mention_chain(
        50, True
    ), make_mention_chain(500, True)
    skip_edges = np.append(short_graph.earlier, long_graph.earlier + 51), np.append(
        short_graph.later, long_graph.later + 51
    )
    batched_graph = TokenGraph(
        np.hstack([short_graph.features, long_graph.features]),
        np.array([51]),
        *skip_edges,
    )
    assert crf.marginals(batched_graph)[:, :51] == pytest.approx(
        crf.marginals(short_graph), abs=1e-5
    )


def test_skip_edges_distinguish_names_from_places_where_linear_chain_fails():
    train_texts = letters(300, "training")
    test_texts = letters(100, "held out")
    tagger = fit_tagger(
        pa.array(train_texts), [find_heuristic_spans(text) for text in train_texts]
    )
    linear_chain_tagger = replace(
        tagger, field=replace(tagger.field, ties=0 * tagger.field.ties)
    )

    def compute_accuracy(model):
        return np.mean(
            [
                predicted == find_heuristic_spans(text)
                for text, predicted in zip(
                    test_texts, model.find(pa.array(test_texts))[1]
                )
            ]
        )

    assert all(len(find_heuristic_spans(text)) == 2 for text in test_texts)
    assert (
        compute_accuracy(tagger) >= 0.95
        and compute_accuracy(linear_chain_tagger) <= 0.5
    )


def test_tagger_learns_and_masks_new_entity_types_from_labeled_spans(spark):
    texts = [
        f"é😀 {generate_text(6, n)} badge Z{n:04d} {generate_text(6, -n - 1)}"
        for n in range(60)
    ]
    spans = [
        [{"kind": "badge", "start": text.index("Z"), "end": text.index("Z") + 5}]
        for text in texts
    ]
    edge_cases = [
        (None, None),
        ("plain", []),
        ("flawed", [None, {"kind": None, "start": 0, "end": 1}]),
    ]
    tagger = train_tagger(
        create_local_dataframe(
            spark,
            [*zip(texts, spans), *edge_cases],
            f"text string, spans {SPANS_SCHEMA}",
        )
    )
    docs = documents(
        spark,
        [
            (1, "語 our badge Z9999 is at a@b.org"),
            (2, None),
            (3, "+4111111111111111, 1.2.3.4@x.y"),
        ],
    )
    assert rows_of(mask_personal_data(docs, tagger)) == [
        (1, "語 our badge <BADGE> is at <EMAIL>"),
        (2, None),
        (3, "+<CARD>, <EMAIL>"),
    ]


def test_edge_case_rows_keep_checked_spans_in_one_pass_without_shuffle(spark):
    rows = [
        *make_edge_case_rows(),
        (9, "😀 a@b.c 1.2.3.4"),
        (9, "😀 a@b.c 1.2.3.4"),
        (10, "a@b.c " * 20_000),
    ]
    docs = make_documents_with_extra_columns(spark, rows, "spans", "is_promising")
    tagged_df = find_personal_data(docs, bootstrap_tagger(docs))
    results = check_passthrough_and_collect(tagged_df, "text", "checked_spans", "spans")
    assert len(results) == len(rows)
    assert all(
        checked == spans == checked_spans(text or "")
        for text, checked, spans in results
    )
    assert get_physical_plan(tagged_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(tagged_df)


def test_job_keeps_checked_spans_and_detects_credentials_without_flagging_clean_texts(
    spark,
):
    texts = dict(generated_rows("sf0.1"))
    outcomes = Counter()
    for row in queries.personal_data_spans(spark, data_dir("sf0.1")).collect():
        text = texts.pop(row.doc_id)
        base_spans = reference_spans(text) if re.search("[0-9@]", text) else []
        expected, actual = [
            f"{kind}:{start}:{end}" for kind, start, end in base_spans
        ], row.spans.split(",")
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in base_spans)
            for kind in REFERENCE_PATTERNS
        )
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [span for span in actual if span in expected] == expected
        outcomes.update(
            f"secret:{m.start(1)}:{m.end(1)}" in actual
            for m in re.finditer('token = "(\\w+)"', text)
        )
        outcomes["false alarm"] += bool(row.spans) and not re.search("[0-9]{2}|@", text)
    assert (
        not texts
        and outcomes[True] > 20 * outcomes[False]
        and not outcomes["false alarm"]
    )
