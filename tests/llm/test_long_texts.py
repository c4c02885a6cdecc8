"""Test that processing long texts in windows bounds model memory without changing results. All texts are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from passagelab.llm import batches, language_id, quality, skip_chain
from passagelab.llm.personal_data import _TaggingBatch, bootstrap_tagger, fit_tagger
from passagelab.llm.personal_patterns import find_heuristic_spans
from tests.llm.corpora import documents, make_edge_case_rows, generate_text


def letter(seed):
    name, place = (
        generate_text(3, f"{seed} {entity_type}").replace(" ", "").title()
        for entity_type in ("name", "place")
    )
    body = f"{generate_text(9, seed)} {name} {generate_text(5, -seed)} {place} {generate_text(5, seed + 1)} {place}"
    return f"Dear Dr {name}, {body}.\nuser{seed}@example.org"


@pytest.fixture(scope="module")
def tagger():
    letters = [letter(seed) for seed in range(150)]
    return fit_tagger(
        pa.array(letters), [find_heuristic_spans(text) for text in letters]
    )


@pytest.mark.parametrize(
    "features",
    [
        quality.ngrams_of,
        language_id.ngrams_of,
        lambda texts: _TaggingBatch(texts).graph(),
    ],
)
def test_features_are_independent_of_window_size(monkeypatch, features):
    texts = pa.array(
        [
            letter(1) * 3,
            *(text for _, text in make_edge_case_rows() if len(text or "") < 1000),
            letter(2),
        ]
    )
    expected = features(texts)
    monkeypatch.setattr(batches, "_WINDOW", 7)
    assert all(map(np.array_equal, features(texts), expected))


def test_segmented_inference_matches_full_text_inference(monkeypatch, tagger):
    texts = pa.array(
        [" ".join(letter(200 + seed % 5) for seed in range(8)), "", letter(300)]
    )
    graph = _TaggingBatch(texts).graph()
    expected_marginals = tagger.field.marginals(graph)
    expected_spans = tagger.find(texts)
    monkeypatch.setattr(skip_chain, "_SEGMENT_TOKENS", 11)
    assert (
        np.abs(tagger.field.marginals(graph) - expected_marginals).max() < 0.01
        and tagger.find(texts) == expected_spans
    )
    assert sum(span.kind == "name" for span in expected_spans[1][0]) == 16


def test_peak_memory_is_under_200_mb_for_8_mb_text(tagger):
    page = "\n".join(
        f"{generate_text(6, n).replace(' ', '', 3)} {generate_text(6, -n).replace(' ', '', 3)}"
        for n in range(500)
    )
    texts = pa.array([(f"{letter(1)} {page}\n" * 500)[: 8 << 20]])
    for extract in (quality.ngrams_of, language_id.ngrams_of, tagger.find):
        tracemalloc.start()
        extract(texts)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak_bytes < 200 << 20, extract.__qualname__


def test_long_text_does_not_dominate_training_sample(spark, tagger):
    rows = [(seed, letter(seed)) for seed in range(150)] + [
        (-1, generate_text(524_000, "long"))
    ]
    assert bootstrap_tagger(documents(spark, rows)).kinds == tagger.kinds
