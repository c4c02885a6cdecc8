"""End-to-end tests for the CLI commands, from input files to output files."""

import csv
import json
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import cloudpickle

from passagelab.cli import main
from passagelab.clients.stores import read_folder_store
from passagelab.sources.collections import (
    Collection,
    EmbedderMismatchError,
    UnknownCollectionError,
)
from passagelab.sources.versioned import VersionedTable
from tests.awkward_tables import write_table
from tests.support import timestamp_at, rows_of


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a temporary directory containing sample inputs."""
    corpus = [
        (1, "d", "The red fox ran. Rain fell."),
        (2, "d", "Cats sleep all day."),
        (10, "d", "Red fox"),
    ]
    write_table(corpus, "corpus", tmp_path / "datasets" / "animals" / "0.parquet")
    write_table(
        [(1, 2, True, None, timestamp_at(0), timestamp_at(0))],
        "corpus_changes",
        tmp_path / "changes.parquet",
    )
    write_table(
        [(1, 512, 32, "hashed", 2), (2, 16, 0, "hashed", 1)],
        "param_grid",
        tmp_path / "grid.parquet",
    )
    (tmp_path / "questions.csv").write_text(
        "id;question\n0;Where is the red fox?\n1;???\n"
    )
    return lambda command: main(
        [arg.replace("@", str(tmp_path)) for arg in command.split()]
    )


def read_csv_output(folder: Path) -> list[dict]:
    return [
        row
        for path in sorted(folder.rglob("*.csv"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def test_index_evaluate_and_refresh(spark, run, tmp_path):
    evaluate_cmd = "evaluate --root @ --collection ZOO --questions @/questions.csv --results @/results --top-k 1"
    with pytest.raises(UnknownCollectionError):
        run(evaluate_cmd)
    run(
        "index --source @/datasets/animals --root @ --collection zoo --chunk-size 8 --chunk-overlap 0 --stages @/kept"
    )
    run(
        "index --source @/datasets --dataset animals --limit 2 --root @ --collection Zoo"
    )
    assert rows_of(Collection(spark, str(tmp_path), "zoo").read(), "id") == [
        ("1_0",),
        ("2_0",),
    ]

    with pytest.raises(EmbedderMismatchError):
        run(f"{evaluate_cmd} --model builtin:64:unit-hashed")
    run(evaluate_cmd)
    (summary,) = read_csv_output(tmp_path / "results")
    assert (
        summary["n_questions"],
        summary["n_without_hits"],
        summary["context_relevancy"],
    ) == ("2", "1", "0.25")

    run("refresh --root @ --collection zoo --changes @/changes.parquet")
    assert rows_of(Collection(spark, str(tmp_path), "zoo").read(), "id") == [("1_0",)]


def test_approximate_evaluation_persists_index_and_rebuilds_after_refresh(
    spark, run, tmp_path
):
    evaluate_cmd = "evaluate --root @ --questions @/questions.csv --results @/results --top-k 3 --search approximate"
    refresh_cmd = "refresh --root @ --changes @/changes.parquet"
    centroids_path = f"{tmp_path}/collection-index/cells/centroids"
    versions = []
    for command in (
        "index --source @/datasets/animals --root @",
        evaluate_cmd,
        evaluate_cmd,
        refresh_cmd,
        evaluate_cmd,
    ):
        run(command)
        versions.append(VersionedTable(spark, centroids_path).version)
    assert versions == [0, 1, 1, 1, 2]
    scores = [
        float(summary["context_relevancy"])
        for summary in read_csv_output(tmp_path / "results")
    ]
    assert scores == pytest.approx([1 / 4, 1 / 4, 1 / 3])


def fixed_answer_client(passage: str) -> SimpleNamespace:
    body = json.dumps({"data": {"Get": {"Zoo": [{"passage": f"red {passage}"}]}}})
    return SimpleNamespace(
        has_collection=lambda name, _: name == "zoo",
        search=lambda _: body,
        close=lambda: None,
    )


def test_store_index_and_store_evaluate(spark, run, tmp_path):
    writer_args = (
        "--client passagelab.clients.stores:FolderStoreClient --client-argument @/store"
    )
    run(
        f"store-index --source @/datasets/animals {writer_args} --collection Zoo --output-dir @/out --limit 2"
    )
    assert rows_of(
        read_folder_store(spark, f"{tmp_path}/store"), "collection_name", "chunk_id"
    ) == [
        ("zoo", "1_0"),
        ("zoo", "2_0"),
    ]
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    reader_args = f"--client {__name__}:fixed_answer_client --client-argument fox"
    run(
        f"store-evaluate {reader_args} --collection Zoo --questions @/questions.csv --results @/results"
    )
    (summary,) = read_csv_output(tmp_path / "results")
    assert (
        summary["is_present"],
        summary["n_calls"],
        summary["context_relevancy"],
    ) == ("true", "2", "0.5")


def test_tune_and_publish(spark, run, tmp_path):
    input_args = (
        "--source @/datasets/animals --questions @/questions.csv --grid @/grid.parquet"
    )
    run(f"tune {input_args} --results @/results")
    scores = {
        row["chunk_size"]: float(row["context_relevancy"])
        for row in read_csv_output(tmp_path / "results")
    }
    assert scores == pytest.approx({"512": 1 / 3, "16": 0.5})
    run(f"publish {input_args} --results @/ranking --root @")
    assert Collection(spark, str(tmp_path)).properties["chunking"] == {
        "chunk_size": 16,
        "chunk_overlap": 0,
    }


def test_builtin_job_prints_and_saves_result(spark, run, tmp_path, awkward_dir, capsys):
    run(f"run run_means {awkward_dir} --output-dir @/out")
    assert "finished_at" in capsys.readouterr().out
    assert (
        VersionedTable(spark, f"{tmp_path}/out/run_means").read().count()
        == len(read_csv_output(tmp_path / "out"))
        > 0
    )


def test_keyword_evaluation_persists_index_and_rebuilds_after_refresh(
    spark, run, tmp_path
):
    evaluate_cmd = "evaluate --root @ --questions @/questions.csv --results @/results --top-k 1 --method"
    index_cmd = "index --source @/datasets/animals --root @"
    refresh_cmd = "refresh --root @ --changes @/changes.parquet"
    terms = VersionedTable(spark, f"{tmp_path}/collection-index/keywords/terms")
    versions = []
    for command in (
        index_cmd,
        f"{evaluate_cmd} keyword",
        f"{evaluate_cmd} hybrid",
        refresh_cmd,
        f"{evaluate_cmd} keyword",
    ):
        run(command)
        versions.append(terms.version)
    assert versions == [0, 1, 1, 1, 2] and ("cats",) not in rows_of(
        terms.read(), "token"
    )
    assert [
        summary["n_without_hits"] for summary in read_csv_output(tmp_path / "results")
    ] == ["1"] * 3


def test_compare_runs_and_judge_external_contexts(run, tmp_path, capsys):
    for run_name, chunk_size in (("wide", 512), ("narrow", 8)):
        run(
            f"index --source @/datasets/animals --root @ --chunk-size {chunk_size} --chunk-overlap 0 --stages @ --run {run_name}"
        )
    run("compare-runs --stages @ wide narrow")
    assert "share_after" in capsys.readouterr().out
    write_table(
        [(1, 1, "red fox", ["Red fox. Rain."], None, timestamp_at(0))],
        "retrieved_contexts",
        tmp_path / "found.parquet",
    )
    run("judge --contexts @/found.parquet --results @/judged")
    assert [
        summary["context_relevancy"] for summary in read_csv_output(tmp_path / "judged")
    ] == ["0.5"]
