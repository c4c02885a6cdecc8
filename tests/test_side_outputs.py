"""Test that job side outputs can be read back and that unnecessary writes are skipped."""

import csv
from collections import Counter
from pathlib import Path

import pytest

from passagelab.clients.models import UNIT_HASHED
from passagelab.queries import embedding, history, loading, store, tuning
from passagelab.sources.collections import Collection
from passagelab.sources.datasets import UnknownDatasetError, export_datasets
from passagelab.sources.tables import Tables
from passagelab.sources.versioned import VersionedTable
from tests.awkward_tables import VALID_BODIES, LONG_NAME, make_edge_case_tables
from tests.support import assert_same_rows, rows_of

TABLES = make_edge_case_tables()


def read_csv_records(folder: Path) -> list[dict]:
    return [
        record
        for path in folder.rglob("*.csv")
        for record in csv.DictReader(path.read_text().splitlines())
    ]


def test_failed_lookups_are_written_with_their_last_error(spark, awkward_dir, folder):
    failed_ids = rows_of(
        store.store_lookup(spark, awkward_dir, folder).where("NOT succeeded"),
        "request_id",
    )
    written_df = (
        VersionedTable(spark, f"{folder}/failed-requests")
        .read()
        .where("error_text <> ''")
    )
    assert failed_ids and rows_of(written_df, "request_id") == failed_ids


def test_invalid_response_bodies_are_quarantined_with_reason(
    spark, awkward_dir, folder
):
    loading.extract_response_passages(spark, awkward_dir, folder)
    quarantined_df = (
        VersionedTable(spark, f"{folder}/responses")
        .read()
        .where("outcome = 'quarantined' AND fault <> ''")
    )
    expected = {
        (response_id, body)
        for response_id, _, body, _ in TABLES["store_responses"]
        if body not in VALID_BODIES
    }
    assert rows_of(quarantined_df, "response_id", "body") == sorted(expected)


def test_greedy_search_writes_each_evaluated_config_once(spark, awkward_dir, tmp_path):
    steps = tuning.greedy_parameter_search(spark, awkward_dir, str(tmp_path)).collect()
    records = read_csv_records(tmp_path / "evaluated")
    scores = {
        int(record["config_id"]): float(record["context_relevancy"])
        for record in records
    }
    assert len(scores) == len(records) > steps[0].n_neighbours
    assert all(scores[step.config_id] == step.context_relevancy for step in steps)


def test_history_archive_is_partitioned_by_utc_day(spark, awkward_dir, tmp_path):
    finished_at = history.results_history(spark, awkward_dir, str(tmp_path)).toArrow()[
        "finished_at"
    ]
    row_counts = {
        partition.name: len(read_csv_records(partition))
        for partition in tmp_path.rglob("day=*")
    }
    assert row_counts == Counter(
        f"day={day}" for day in finished_at.to_numpy().astype("datetime64[D]")
    )


def test_supplied_vectors_are_written_unchanged(spark, awkward_dir, folder):
    embedding.fill_missing_vectors(spark, awkward_dir, folder)
    written_df = (
        VersionedTable(spark, f"{folder}/objects").read().where("origin = 'supplied'")
    )
    supplied_df = (
        Tables(spark, awkward_dir).read("stored_chunks").where("embedding IS NOT NULL")
    )
    assert_same_rows(written_df.select(*supplied_df.columns), supplied_df)


def test_reembedding_records_model_and_preserves_collection_names(
    spark, awkward_dir, folder
):
    embedding.reembed_with_model(spark, awkward_dir, folder)
    target = Collection(spark, folder, UNIT_HASHED)
    assert target.properties == {"embedder": f"builtin:{UNIT_HASHED}", "dimension": 128}
    assert rows_of(
        target.read().where(f"collection_name = '{LONG_NAME}'"), "object_id"
    ) == [(87,), (89,)]


def test_datasets_are_loaded_in_place_or_from_their_exports(
    spark, awkward_dir, tmp_path
):
    tables = Tables(spark, awkward_dir)
    export_dir = str(tmp_path / "exports")
    export_datasets(tables.read("corpus"), export_dir)
    for source in (None, export_dir):
        loaded_df = loading.load_dataset_rows(
            spark, awkward_dir, [LONG_NAME], 1, source
        )
        assert rows_of(loaded_df) == [("4", LONG_NAME, "é😀" * 400)]
        assert all(
            (source or tables.path("corpus")) in path for path in loaded_df.inputFiles()
        )
        with pytest.raises(UnknownDatasetError):
            loading.load_dataset_rows(
                spark, awkward_dir, ["main", "MAIN"], exports=source
            )
