"""Tests that check fitted models against NumPy, held-out labels and refits on repartitioned data."""

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from passagelab.functions.matrices import normalize_rows
from passagelab.learning.cells import IvfCells, fit_ivf_cells
from passagelab.learning.codes import fit_codebook
from passagelab.learning.kmeans import FitError
from passagelab.learning.projection import fit_projection
from passagelab.learning.relevance import (
    TEXT_FEATURES,
    LearnedJudge,
    Reranker,
    RelevanceModel,
    chunk_examples,
    cross_fit,
)
from passagelab.learning.word_vectors import fit_word_vectors
from passagelab.operators.dictionaries import CentroidEmbedder
from passagelab.operators.embedding import HashedEmbedder
from passagelab.plans.vector_indexes import add_to_cell_index, write_cell_index
from passagelab.queries import (
    evaluation,
    evaluation_sql,
    judging,
    retrieval,
    retrieval_sql,
)
from passagelab.queries.sql_parts import (
    CORPUS_INDEX,
    EMBEDDED_QUESTIONS,
    contexts,
    is_valid_vector,
)
from passagelab.sources.collections import EmbedderMismatchError
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.results import read_results
from passagelab.sources.scratch import materialize
from passagelab.sources.tables import Tables
from passagelab.sources.versioned import VersionedTable
from tests.support import data_dir, rows_of, run_sql


def unit_vectors(input_dir):
    sql = f"SELECT embedding FROM stored_chunks WHERE len(embedding) = 64 AND {is_valid_vector('embedding')} ORDER BY object_id"
    return normalize_rows(np.array(run_sql(sql, input_dir)["embedding"].to_pylist()))


def average_precision(labels):
    return np.mean(
        [sum(labels[:rank]) / rank for rank, label in enumerate(labels, 1) if label]
    )


@pytest.fixture(params=["generated", "awkward"])
def vectors_dir(request, awkward_dir):
    return data_dir("sf0.01") if request.param == "generated" else awkward_dir


def test_duplicate_vectors_share_a_cell_and_small_inputs_use_fewer_cells(spark):
    vectors = create_local_dataframe(
        spark,
        [([1, 0],)] * 9 + [([4, 0],), ([0, 1],), ([0, 0],), (None,)],
        "embedding array<float>",
    )
    assigned = fit_ivf_cells(vectors, 64, dimension=2).assign(vectors)
    assert sorted(
        row[1:] for row in assigned.groupBy("cell", "distance").count().collect()
    ) == [(0, 1), (0, 10)]


def test_add_to_cell_index_is_incremental_and_idempotent(spark, awkward_dir, tmp_path):
    vectors = (
        Tables(spark, awkward_dir)
        .read("stored_chunks")
        .select("object_id", "embedding")
    )
    initial_rows = rows_of(
        write_cell_index(vectors.where("object_id < 60"), str(tmp_path), 4)
    )
    initial_dirs = VersionedTable(spark, f"{tmp_path}/members").folders_in_use()
    for condition in ("object_id > 75", "true", "true"):
        members = add_to_cell_index(vectors.where(condition), str(tmp_path))
    cells = IvfCells.from_frame(VersionedTable(spark, f"{tmp_path}/centroids").read())
    assert rows_of(members) == initial_rows + rows_of(
        cells.admit(vectors.where("object_id >= 60"))
    )
    assert initial_dirs < VersionedTable(spark, f"{tmp_path}/members").folders_in_use()
    assert all(
        path.parent.name.startswith("cell=")
        for path in tmp_path.glob("members/**/*.parquet")
    )


def test_fit_raises_when_convergence_or_distortion_threshold_is_not_met(spark):
    chunks = Tables(spark, data_dir("sf0.01")).read("stored_chunks")
    with pytest.raises(FitError, match="settled"):
        fit_ivf_cells(chunks, 4, settled_share=1, max_passes=1)
    with pytest.raises(FitError, match="distort"):
        fit_codebook(chunks, code_bytes=1)


def test_fits_do_not_depend_on_row_order_or_partitioning(spark):
    chunks = Tables(spark, data_dir("sf0.01")).read("stored_chunks")
    shuffled = chunks.repartition(5, "chunk_id").sortWithinPartitions(
        F.desc("object_id")
    )
    assert (
        fit_ivf_cells(chunks, 8).centroids == fit_ivf_cells(shuffled, 8).centroids
    ).all()
    assert (
        fit_codebook(chunks, min_passes=2).words
        == fit_codebook(shuffled, min_passes=2).words
    ).all()
    assert (
        fit_projection(chunks).directions == fit_projection(shuffled).directions
    ).all()


def test_learned_word_vectors_cluster_by_topic(spark):
    rng = random.Random(1)
    topics = [[f"s{topic}w{word}" for word in range(15)] for topic in range(6)]
    texts = [
        " ".join(rng.choices(topics[n % 6] + ["the"] * 8, k=40)) for n in range(300)
    ]
    documents = create_local_dataframe(
        spark,
        [(text,) for text in [*texts, None, "", "lonely", "once the"]],
        "text string",
    )
    entries = rows_of(fit_word_vectors(documents))
    rare_words = [
        (word, round(np.linalg.norm(vector), 6), n) for word, vector, n in entries[:2]
    ]
    assert rare_words == [("lonely", 1, 1), ("once", 1, 1)]
    words, vectors, counts = zip(*entries[2:-1])
    assert list(words) == sorted(sum(topics, []))
    assert list(counts) == [" ".join(texts).split().count(word) for word in words]
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(1, abs=1e-6)
    nearest = (np.inner(vectors, vectors) - 2 * np.eye(len(words))).argmax(axis=1)
    assert all(
        words[neighbor][:2] == word[:2] for word, neighbor in zip(words, nearest)
    )


def test_centroid_embedder_works_with_learned_dictionary(spark):
    input_dir = data_dir("sf0.001")
    _, supplied, learned, *_ = zip(
        *rows_of(retrieval.compare_dictionaries(spark, input_dir))
    )
    expected = run_sql(
        f"{retrieval_sql.COMPARE_EMBEDDERS} ORDER BY question_id", input_dir
    )["centroid_relevancy"]
    assert list(supplied) == pytest.approx(expected.to_pylist())
    assert np.mean(learned) >= 0.5 * np.mean(supplied) > 0


def test_learned_judge_is_accurate_calibrated_and_reloadable(spark, folder):
    tables = Tables(spark, data_dir("sf0.01"))
    rows = judging.train_relevance_judge(spark, tables.data_dir, folder).collect()
    positives, negatives = (
        np.array([row.probability for row in rows if row.label is label])
        for label in (True, False)
    )
    roc_auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert roc_auc >= 0.75
    assert np.mean([*positives, *negatives]) == pytest.approx(
        len(positives) / (len(positives) + len(negatives)), abs=0.05
    )
    schema = (
        "n_labels bigint, useful_share double, mean_probability double, roc_area double"
    )
    assert read_results(
        spark, f"{folder}/quality", schema
    ).first().roc_area == pytest.approx(roc_auc, abs=1e-3)

    embedder = CentroidEmbedder(tables.read("word_vectors"))
    judge = LearnedJudge(
        RelevanceModel.load(spark, f"{folder}/model", embedder), embedder
    )
    scored = judge.score(tables.read("retrieved_contexts")).where(
        "size(human_labels) > 0"
    )
    precision_by_label = dict(
        scored.groupBy(F.get("human_labels", 0)).avg("context_precision").collect()
    )
    assert precision_by_label[True] > precision_by_label[False] + 0.3
    with pytest.raises(EmbedderMismatchError):
        RelevanceModel.load(spark, f"{folder}/model", HashedEmbedder())


def test_cross_fit_does_not_leak_labels_within_a_context(spark, awkward_dir):
    retrieved = Tables(spark, awkward_dir).read("retrieved_contexts")
    examples = materialize(chunk_examples(retrieved, HashedEmbedder()), "examples")
    sql = "SELECT context_id, generate_subscripts(retrieved_chunks, 1) AS n, human_labels[n] FROM retrieved_contexts"
    expected = sorted(
        tuple(row.values()) for row in run_sql(sql, awkward_dir).to_pylist()
    )
    assert rows_of(examples, "context_id", "hit_rank", "label") == expected

    is_target = F.col("context_id") == next(
        context_id for context_id, _, label in expected if label
    )
    flipped = examples.withColumn("label", F.col("label") != is_target)
    before, after = (cross_fit(df, TEXT_FEATURES)[1] for df in (examples, flipped))
    assert rows_of(before.where(is_target), "probability") == rows_of(
        after.where(is_target), "probability"
    )
    assert rows_of(before, "probability") != rows_of(after, "probability")
    assert all(
        0 <= probability <= 1 for (probability,) in rows_of(before, "probability")
    )


def test_reranking_improves_held_out_precision(spark, folder):
    tables = Tables(spark, data_dir("sf0.01"))
    new_order = defaultdict(list)
    reranked = judging.train_reranker(spark, tables.data_dir, folder)
    for context, new_rank, hit_rank in rows_of(
        reranked, "context_id", "new_rank", "hit_rank"
    ):
        new_order[context].append(hit_rank - 1)
        assert new_rank == len(new_order[context])
    precisions = []
    for context in tables.read("retrieved_contexts").collect():
        order, labels = new_order[context.context_id], dict(
            enumerate(context.human_labels or [])
        )
        is_null = [context.retrieved_chunks[position] is None for position in order]
        assert sorted(order) == list(
            range(len(context.retrieved_chunks or []))
        ) and is_null == sorted(is_null)
        label_lists = [
            [labels[p] for p in ranking if labels.get(p) is not None]
            for ranking in (sorted(order), order)
        ]
        if len(set(label_lists[0])) == 2:
            precisions.append(
                [average_precision(ranked_labels) for ranked_labels in label_lists]
            )
    before, after = np.mean(precisions, axis=0)
    assert after >= before + 0.05
    schema = "n_contexts bigint, precision_before double, precision_after double"
    reported = read_results(spark, f"{folder}/quality", schema).first()
    assert tuple(reported) == pytest.approx((len(precisions), before, after))


def test_reranker_reorders_and_truncates_parallel_arrays(spark):
    rows = [
        ("red fox", [None, "rain", "red", "red fox"], [0, 1, 2, 3]),
        ("red fox", [], []),
        (None, [None, "a"], [0, 1]),
    ]
    retrieved = create_local_dataframe(
        spark,
        rows,
        "question string, retrieved_chunks array<string>, chunk_ids array<int>",
    )
    reranker = Reranker(RelevanceModel(0.0, {"chunk_overlap": 1.0}), HashedEmbedder())
    assert rows_of(
        reranker.rerank(retrieved, 3, ["retrieved_chunks", "chunk_ids"])
    ) == [
        (None, ["a", None], [1, 0]),
        ("red fox", [], []),
        ("red fox", ["red fox", "red", "rain"], [3, 2, 1]),
    ]


def test_evaluation_with_reranker_selects_from_nearest_chunks(spark):
    input_dir = data_dir("sf0.001")
    sql = f"SELECT question_id, chunk_ids FROM {contexts(EMBEDDED_QUESTIONS, CORPUS_INDEX, 25)}"
    nearest = {
        row["question_id"]: row["chunk_ids"]
        for row in run_sql(sql, input_dir).to_pylist()
    }
    selected = dict(
        rows_of(
            evaluation.evaluate_with_reranker(spark, input_dir),
            "question_id",
            "chunk_ids",
        )
    )
    assert all(
        len(set(selected[question_id]) & set(ids)) == min(2, len(ids))
        for question_id, ids in nearest.items()
    )
    assert any(selected[question_id] != ids[:2] for question_id, ids in nearest.items())


def test_reranker_improves_context_relevancy(spark):
    baseline = run_sql(evaluation_sql.EVALUATE_RETRIEVAL, data_dir("sf0.01"))[
        "context_relevancy"
    ][0].as_py()
    reranked = (
        evaluation.evaluate_with_reranker(spark, data_dir("sf0.01"))
        .agg(F.avg("context_relevancy"))
        .first()[0]
    )
    assert reranked >= 1.5 * baseline > 0
