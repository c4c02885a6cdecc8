"""Test the quality and language classifiers on held-out data, along with their solver and sampling."""

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from passagelab.llm import queries
from passagelab.llm.language_id import (
    fit_language_model,
    identify_languages,
    train_language_model,
)
from passagelab.llm.linear_models import _BIAS_FEATURE, SparseRows, fit_sigmoid, fit_svm
from passagelab.llm.quality import (
    drop_low_quality,
    log_count_ratios,
    score_quality,
    train_quality_model,
)
from passagelab.llm.sampling import SampleBound, draw_sample
from passagelab.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    documents,
    generated,
    make_edge_case_rows,
    generate_text,
    check_passthrough_and_collect,
    write_corpus,
)
from tests.support import data_dir, get_physical_plan, rows_of

LABELS_SCHEMA = "doc_id bigint, quality int"


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return SparseRows(offsets, columns, matrix[rows, columns].astype(np.float32))


def test_fit_svm_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(200, 5))
    labels = np.sign(features @ [1, -2, 0, 0.5, 0] + rng.normal(size=200) + 0.5)
    hyperplane = fit_svm(
        to_sparse_rows(features), labels > 0, 5, cost=0.5, tolerance=1e-3
    )

    def objective(weights, bias):
        hinge_loss = np.maximum(0, 1 - labels * (features @ weights + bias)).sum()
        return (weights @ weights + (bias / _BIAS_FEATURE) ** 2) / 2 + 0.5 * hinge_loss

    perturbations = 0.05 * rng.normal(size=(500, 6))
    assert (
        objective(*hyperplane)
        <= min(
            objective(hyperplane.weights + delta[:5], hyperplane.bias + delta[5])
            for delta in perturbations
        )
        + 1e-2
    )


def test_fit_sigmoid_recovers_true_parameters():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    is_positive = rng.random(20_000) < 1 / (1 + np.exp(1 - 2 * margins))
    assert fit_sigmoid(margins, is_positive) == pytest.approx((2, -1), abs=0.1)


def test_log_count_ratios_reflect_class_frequencies_and_ignore_unseen_ngrams():
    indicators = to_sparse_rows(np.array([[1, 0, 1, 0], [1, 0, 1, 0], [0, 1, 1, 0]]))
    ratios = log_count_ratios(indicators, np.array([True, True, False]))
    assert ratios[:4] == pytest.approx([np.log(2), -np.log(2), 0, 0])


def test_sample_is_bounded_stratified_deduplicated_and_deterministic(spark):
    rows = [(f"text {n:03d}", "common") for n in range(500)] + [
        (f"text {n % 5:03d}", "rare") for n in range(200)
    ]
    examples = create_local_dataframe(
        spark, [*rows, ("x" * 1000, "rare")], "text string, lang string"
    )
    samples = [
        draw_sample(examples.repartition(n), SampleBound(40, 240), "lang")
        for n in (1, 5)
    ]
    assert samples[0] == samples[1] and Counter(samples[0]["lang"].to_pylist()) == {
        "common": 25,
        "rare": 5,
    }
    assert draw_sample(examples, SampleBound(7, 10_000)).num_rows == 7


def test_predicts_quality_for_held_out_documents(spark):
    true_labels = dict(
        zip(
            *generated("sf0.1", "labels")
            .select(["doc_id", "quality"])
            .to_pydict()
            .values()
        )
    )
    rows = rows_of(queries.quality_scores(spark, data_dir("sf0.1")))
    assert [row[:2] for row in rows] == [
        (n, is_held_out(n)) for n in sorted(generated("sf0.1")["doc_id"].to_pylist())
    ]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for *_, score, predicted in rows
    )
    confusion_matrix = Counter(
        (true_labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in rows
        if held_out
    )
    assert (
        confusion_matrix[1, 0] <= 0.01 * confusion_matrix[1, 1]
        and confusion_matrix[0, 1] <= 0.05 * confusion_matrix[0, 0]
    )


def test_predicts_languages_for_held_out_documents(spark):
    true_labels = dict(
        zip(*generated("sf0.01").select(["doc_id", "lang"]).to_pydict().values())
    )
    rows = rows_of(queries.document_languages(spark, data_dir("sf0.01")))
    assert [row[:2] for row in rows] == [
        (doc_id, is_held_out(doc_id)) for doc_id in sorted(true_labels)
    ]
    assert all(0 <= row[3] <= 1 for row in rows)
    assert (
        np.mean(
            [
                true_labels[doc_id] == predicted
                for doc_id, held_out, predicted, _ in rows
                if held_out
            ]
        )
        >= 0.98
    )


@pytest.mark.parametrize("job", [queries.quality_scores, queries.document_languages])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory, job):
    def make_corpus(flip_held_out):
        labels = [(n % 2) ^ (flip_held_out and is_held_out(n)) for n in range(60)]
        rows = [
            (n, generate_text(20, n) + " QQ!" * (n % 2), ["xx", "yy"][labels[n]])
            for n in range(60)
        ]
        return write_corpus(tmp_path_factory.mktemp("corpus"), rows, enumerate(labels))

    assert rows_of(job(spark, make_corpus(False))) == rows_of(
        job(spark, make_corpus(True))
    )


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark):
    rows = [
        *make_edge_case_rows(),
        *(
            (
                n,
                (
                    generate_text(40, n)
                    if n % 3
                    else generate_text(40, n).replace(" ", " $$ ")
                ),
            )
            for n in range(10, 70)
        ),
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(10, 55)]
    labels += [(None, 0), (1, 0), (2, None), (3, 7), (4, 0), (4, 1), (99, 0)]
    docs = make_documents_with_extra_columns(spark, rows, "score", "quality", "is_good")
    model = train_quality_model(
        docs, create_local_dataframe(spark, labels * 2, LABELS_SCHEMA)
    )
    scored = check_passthrough_and_collect(
        score_quality(docs, model), "doc_id", "text", "score", "predicted"
    )
    assert [row[2] for row in scored] == [
        model.probabilities(pa.array([row[1] or ""]))[0].as_py() for row in scored
    ]
    assert len(scored) == len(rows) and all(
        row[3] == (row[0] % 3 > 0) for row in scored if row[0] in range(55, 70)
    )
    filtered_docs = drop_low_quality(docs, model)
    assert check_passthrough_and_collect(filtered_docs, "doc_id", "text") == [
        row[:2] for row in scored if row[3]
    ]
    assert get_physical_plan(filtered_docs).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(filtered_docs)


def test_unmatched_labels_do_not_affect_scores(spark):
    docs, labels = (
        queries.read_table(spark, data_dir("sf0.001"), name)
        for name in ("documents", "labels")
    )
    unmatched_labels = spark.range(1_000_000, 2_000_000).selectExpr(
        "id AS doc_id", "int(id % 2) AS quality"
    )
    baseline_scores, scores_with_unmatched = (
        rows_of(
            score_quality(docs, train_quality_model(docs, training_labels)),
            "doc_id",
            "score",
        )
        for training_labels in (labels, labels.unionByName(unmatched_labels))
    )
    assert (
        baseline_scores == scores_with_unmatched
        and len({score for _, score in baseline_scores}) > 100
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75), ([(1, 0)], 1 / 3)]
)
def test_scores_fall_back_to_smoothed_prior_with_fewer_than_two_classes(
    spark, labels, score
):
    docs = documents(spark, [(1, "one"), (2, "two"), (3, None)])
    scored = score_quality(
        docs,
        train_quality_model(docs, create_local_dataframe(spark, labels, LABELS_SCHEMA)),
    )
    assert [value for (value,) in rows_of(scored, "score")] == pytest.approx(
        [score] * 3
    )


def test_distinguishes_related_languages_within_a_family():
    # Synthetic languages: each shares most syllables with its family and has one unique syllable.
    family_syllables = {
        "north": ["ka", "ri", "tu", "sen"],
        "south": ["ol", "ma", "bé", "du"],
        "alone": ["жу", "ко"],
    }
    languages = {
        "n1": ("north", "vo"),
        "n2": ("north", "ny"),
        "n3": ("north", "sk"),
        "s1": ("south", "za"),
    }
    languages |= {"s2": ("south", "qui"), "x": ("alone", "ты")}
    rng = random.Random(6)
    labels = np.array(list(languages) * 60, object)

    def random_text(family, unique_syllable):
        return " ".join(
            "".join(rng.choices([*family_syllables[family] * 2, unique_syllable], k=3))
            for _ in range(25)
        )

    texts = pa.array([random_text(*languages[label]) for label in labels])
    families = {"north": ["n1", "n2", "n3", "unseen"], "south": ["s1", "s2"]}
    model = fit_language_model(pa.chunked_array([texts[:180]]), labels[:180], families)
    assert [(family.languages, len(family.duels)) for family in model.families] == [
        (["n1", "n2", "n3"], 3),
        (["s1", "s2"], 1),
        (["x"], 0),
    ]
    assert (
        np.mean(
            model.predict(texts[180:]).field("lang_pred").to_numpy(False)
            == labels[180:]
        )
        >= 0.98
    )


@pytest.mark.parametrize("languages", [["en", "de", None], ["en"], [None]])
def test_edge_case_rows_get_a_known_language_unless_they_have_no_letters(
    spark, languages
):
    training_rows = [
        (text, languages[n % len(languages)])
        for n, (_, text) in enumerate(make_edge_case_rows())
    ]
    model = train_language_model(
        create_local_dataframe(spark, training_rows, "text string, lang string")
    )
    predictions = identify_languages(
        make_documents_with_extra_columns(
            spark, make_edge_case_rows(), "lang_pred", "Score"
        ),
        model,
    )
    rows = check_passthrough_and_collect(predictions, "text", "lang_pred", "score")
    assert len(rows) == len(make_edge_case_rows())
    for text, language, score in rows:
        assert model.predict(pa.array([text], pa.string()))[0].as_py() == {
            "lang_pred": language,
            "score": score,
        }
        if any(languages) and any(map(str.isalpha, text or "")):
            assert language in languages and 0 < score <= 1
        else:
            assert (language, score) == ("und", 0)
