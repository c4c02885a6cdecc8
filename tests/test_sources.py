"""Test readers and writers for lossless round trips, atomic replacement and clear errors."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from passagelab.operators.columns import SchemaError
from passagelab.operators.embedding import HashedEmbedder
from passagelab.sources.collections import (
    Collection,
    EmbedderMismatchError,
    UnknownCollectionError,
)
from passagelab.sources.datasets import (
    UnknownDatasetError,
    export_datasets,
    read_datasets,
)
from passagelab.sources.files import exists
from passagelab.sources.keyed import KeyedTable
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.parquet import read_documents
from passagelab.sources.questions import (
    parse_question_files,
    read_questions,
    write_questions,
)
from passagelab.sources.results import read_results, write_results
from passagelab.sources.scratch import (
    SHARED_FOLDER_SETTING,
    create_scratch_folder,
    scratch_scope,
)
from passagelab.sources.versioned import VersionedTable, write_with_quarantine
from tests.awkward_tables import DATASETS, EDGE_CASE_QUESTIONS, write_table
from tests.support import timestamp_at, rows_of, table


def pairs(spark, rows):
    return create_local_dataframe(spark, rows, "key int, value string")


def create_failing_df(spark):
    return spark.range(1).select(
        F.lit(1).alias("key"),
        F.raise_error(F.lit("lost")).cast("string").alias("value"),
    )


def test_failed_write_leaves_table_unchanged(spark, folder):
    target = VersionedTable(spark, folder)
    snapshot_df = target.replace(pairs(spark, [(1, "old")]), {"note": "first"})
    with pytest.raises(Exception, match="lost"):
        target.replace(create_failing_df(spark))
    assert (rows_of(target.read()), target.properties, target.version) == (
        [(1, "old")],
        {"note": "first"},
        1,
    )
    assert rows_of(target.replace(pairs(spark, [(2, "new")]))) == [(2, "new")]
    assert rows_of(snapshot_df) == [(1, "old")]


def test_upserts_are_preserved_across_log_merges(spark, tmp_path):
    target = KeyedTable(VersionedTable(spark, f"{tmp_path}/it's 100% odd"), ["key"])
    expected = [
        (9, "kept"),
        (0, "start"),
        *((key, f"{key**5:x}") for key in range(10, 1000)),
    ]
    target.base.append(pairs(spark, expected))
    for step in range(9):
        new_rows = [(step % 3, f"step {step}")] * (step % 4)
        expected = [row for row in expected if row[0] != step % 3] + new_rows
        current_df = target.upsert(
            pairs(spark, new_rows), pairs(spark, [(step % 3, None)]), {"step": step}
        )
        assert rows_of(current_df) == sorted(expected)
    assert 1 < target.base.version < 9 and target.properties == {"step": 8}
    assert (
        rows_of(target.merge()) == sorted(expected)
        and not target.log.exists()
        and target.properties == {"step": 8}
    )
    for write in (target.base.append, lambda df: target.upsert(df, df)):
        with pytest.raises(ValueError, match="columns"):
            write(spark.range(1))


def test_many_small_upserts_do_not_rewrite_a_large_table(spark, folder):
    target = KeyedTable(VersionedTable(spark, folder), ["key"])
    expected = {n: f"{n**3:x}" for n in range(20_000)}
    target.base.replace(pairs(spark, expected.items()))
    for batch_id in range(20):
        keys_df = pairs(spark, [(batch_id % 7, None), (100 + batch_id, None)]).select(
            "key"
        )
        target.upsert(pairs(spark, [(batch_id % 7, str(batch_id))]), keys_df)
        expected[batch_id % 7] = str(batch_id)
        del expected[100 + batch_id]
    assert target.base.version == 1 and rows_of(target.read()) == sorted(
        expected.items()
    )


def test_compaction_preserves_rows_and_properties(spark, folder):
    target = VersionedTable(spark, folder)
    for batch_id in range(2):
        target.append(pairs(spark, [(batch_id, "row")]), {"last_batch": batch_id})
    assert rows_of(target.compact()) == [(0, "row"), (1, "row")]
    assert target.properties == {"last_batch": 1} and len(target.folders_in_use()) == 1


def test_collections_are_case_insensitive_and_reject_mismatched_embedder(spark, folder):
    assert not Collection(spark, folder, "Index").exists()
    with pytest.raises(UnknownCollectionError):
        Collection(spark, folder, "Index").read()
    Collection(spark, folder, "Zoë/Index").write(
        pairs(spark, [(1, "a")]), HashedEmbedder()
    )
    collection = Collection(spark, folder, "ZOË/INDEX")
    assert collection.exists() and collection.properties == {
        "embedder": "hashed",
        "dimension": 64,
    }
    assert rows_of(collection.read(HashedEmbedder())) == [(1, "a")]
    with pytest.raises(EmbedderMismatchError):
        collection.read(HashedEmbedder(128))


def test_results_round_trip_is_lossless(spark, folder):
    rows = [
        (text, 1 / (i + 3), timestamp_at(i + 0.123456), i % 2 == 0)
        for i, text in enumerate(EDGE_CASE_QUESTIONS)
    ]
    results_df = create_local_dataframe(
        spark,
        [*rows, (None, None, None, None)],
        "a string, b double, c timestamp, d boolean",
    )
    assert rows_of(write_results(results_df, folder)) == rows_of(results_df)


def test_results_are_versioned_and_incomplete_versions_are_ignored(spark, folder):
    write_results(pairs(spark, [(1, "a")]), folder, partition_by="key")
    write_results(pairs(spark, [(2, "b")]), folder, partition_by="key")
    Path(folder, "version-000000003").mkdir()
    assert rows_of(read_results(spark, folder, "key int, value string")) == [(2, "b")]
    assert rows_of(
        read_results(spark, folder, "key int, value string", every_version=True)
    ) == [(1, "a"), (2, "b")]


def test_version_numbering_continues_after_old_versions_expire(spark, folder):
    Path(folder, "version-000000041").mkdir()
    write_results(pairs(spark, [(1, "a")]), folder)
    assert Path(folder, "version-000000042").is_dir()
    assert rows_of(read_results(spark, folder, "key int, value string")) == [(1, "a")]


def test_questions_round_trip_is_lossless(spark, folder):
    write_questions(
        create_local_dataframe(
            spark, enumerate(EDGE_CASE_QUESTIONS), "question_id int, question string"
        ),
        f"{folder}/q",
    )
    expected = [
        (str(question_id), question)
        for question_id, question in enumerate(EDGE_CASE_QUESTIONS)
    ]
    assert rows_of(read_questions(spark, f"{folder}/q"), "id", "question") == expected


def test_question_csv_columns_are_resolved_by_name(spark, tmp_path):
    path = tmp_path / "questions.csv"
    content = 'question;note;id\r\n"Who sang ""Moss; Lamp""?";x;1\r\nWhy, Zoë?;y;1\r\nWhy, Zoë?;y;1'
    path.write_bytes(content.encode("utf-8-sig"))
    questions_df = read_questions(spark, str(path))
    assert rows_of(questions_df, "question") == [
        ('Who sang "Moss; Lamp"?',),
        ("Why, Zoë?",),
        ("Why, Zoë?",),
    ]
    assert questions_df.select("question_id").distinct().count() == 3
    path.write_text("id;query\n1;why")
    with pytest.raises(SchemaError, match="question"):
        read_questions(spark, str(path))


def test_malformed_uploads_are_quarantined_with_reason(spark, folder):
    # Synthetic files that are intentionally malformed.
    uploads = [
        None,
        "a;b\n1;2",
        "id;question\nx;why\n1\n2;fine",
        'id;question\n3;"never closed',
    ]
    files_df = table(
        spark,
        "question_files",
        [(file_id, "d", text) for file_id, text in enumerate(uploads)],
    )
    valid_df, quarantined_df = write_with_quarantine(
        parse_question_files(files_df), folder, "reason"
    )
    assert rows_of(valid_df, "file_id", "record_number", "id") == [(2, 3, 2), (3, 1, 3)]
    assert rows_of(
        quarantined_df, "file_id", "record_number", "reason", "raw_text"
    ) == [
        (0, None, "empty_file", None),
        (1, None, "bad_header", "a;b"),
        (2, 1, "bad_id", "x;why"),
        (2, 2, "wrong_field_count", "1"),
    ]


def test_datasets_are_resolved_by_exact_name(spark, tmp_path):
    root = str(tmp_path / "datasets")
    export_datasets(
        table(
            spark, "corpus", [(n, name, name) for name in DATASETS for n in (10, 9, 11)]
        ),
        root,
    )
    limited_df = read_datasets(
        spark, root, "doc_id bigint, text string", DATASETS[1:], limit=2
    )
    assert rows_of(limited_df) == sorted(
        (n, name, name) for name in DATASETS[1:] for n in (9, 10)
    )
    assert read_datasets(spark, root, "doc_id bigint").count() == 3 * len(DATASETS)
    with pytest.raises(UnknownDatasetError):
        read_datasets(spark, root, "text string", ["MAIN"])
    with pytest.raises(SchemaError):
        read_datasets(spark, root, "title string", ["main"])


def test_mirrored_dataset_is_read_from_all_shards(spark, tmp_path):
    for doc_id, shard in enumerate(["train/0000", "train/0001", "test/0000"]):
        write_table(
            [(doc_id, "wiki", "same")],
            "corpus",
            tmp_path / "org" / "wiki" / f"{shard}.parquet",
        )
    (tmp_path / "org" / "wiki" / "README.md").write_text("not data")
    assert rows_of(
        read_datasets(spark, str(tmp_path), "doc_id int", ["org/wiki"]), "doc_id"
    ) == [(0,), (1,), (2,)]
    documents_df = read_documents(
        spark, str(tmp_path / "org" / "wiki" / "train"), id_column=None
    )
    assert documents_df.select("id").distinct().count() == 2


def test_scratch_folder_uses_shared_storage_and_is_deleted_on_scope_exit(spark):
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    outer_dir = create_scratch_folder(spark, "outer")
    with scratch_scope():
        inner_dir = create_scratch_folder(spark, "inner")
        assert inner_dir.startswith(shared_dir) and exists(spark, inner_dir)
    assert exists(spark, outer_dir) and not exists(spark, inner_dir)


def test_scratch_folder_requires_shared_storage_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "any")
