"""Test that an incremental sync matches a full rebuild, sends only changes and never empties the collection."""

from contextlib import closing
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from passagelab.clients.stores import (
    OBJECT_SCHEMA,
    FolderStoreClient,
    read_folder_store,
)
from passagelab.clients.sync import digest_of, create_folder_sync_factory
from passagelab.operators import store_sync
from passagelab.operators.calls import RetryPolicy
from passagelab.operators.embedding import ModelEmbedder
from passagelab.plans.external import index_to_store, sync_to_store
from passagelab.queries.store import sync_live_store
from passagelab.sources.literals import create_local_dataframe
from tests.support import timestamp_at, get_physical_plan, rows_of, get_rows_read

TEXTS_BEFORE = {str(n): f"the passage {n}" for n in range(3000)}
TEXTS_AFTER = TEXTS_BEFORE | {
    "7": "the passage 7!",
    "8": None,
    "9": "?!",
    "new": "a new passage",
}
EXPECTED_ACTIONS = [
    ("7_0", "updated"),
    ("8_0", "deleted"),
    ("9_0", "deleted"),
    ("new_0", "inserted"),
]


def documents(spark, texts):
    return create_local_dataframe(spark, texts.items(), "id string, text string")


def held(spark, folder):
    return rows_of(
        read_folder_store(spark, f"{folder}/store"),
        "collection_name",
        "chunk_id",
        "text",
        "embedding",
    )


def rebuild_store(spark, folder, texts, collection_name="index"):
    index_to_store(
        documents(spark, texts),
        partial(FolderStoreClient, f"{folder}/store"),
        folder,
        collection_name,
    )


def run_sync(spark, folder, texts, failing_method=None, **options):
    """Run a sync and return its actions and a ``(method, row count)`` pair for each logged client call."""
    client_factory = create_folder_sync_factory(spark, f"{folder}/store")
    log_path = Path(folder, "calls")
    log_path.write_text("")

    class RecordingClient:
        def __getattr__(self, method):
            def call(*args):
                if method == failing_method:
                    raise ConnectionError("busy")
                response = getattr(client_factory(), method)(*args)
                if method not in ("declare", "close"):
                    with log_path.open("a") as log_file:
                        log_file.write(
                            f"{method} {len(args[-1] if response is None else response)}\n"
                        )
                return response

            return call

    retries = RetryPolicy(backoff_seconds=0)
    actions = rows_of(
        sync_to_store(
            documents(spark, texts),
            RecordingClient,
            folder,
            "Index",
            retries=retries,
            **options,
        )
    )
    return actions, [
        (method, int(n))
        for method, n in map(str.split, log_path.read_text().splitlines())
    ]


def test_sync_lists_only_changed_ranges_and_sends_only_changes(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(store_sync, "LEAF_OBJECTS", 1)
    for root, texts in ((folder, TEXTS_BEFORE), (f"{folder}/rebuilt", TEXTS_AFTER)):
        rebuild_store(spark, root, {"8": "same key elsewhere"}, "other")
        rebuild_store(spark, root, texts)
    actions, calls = run_sync(spark, folder, TEXTS_AFTER, batch_size=1)
    assert actions == EXPECTED_ACTIONS and held(spark, folder) == held(
        spark, f"{folder}/rebuilt"
    )
    assert sum(n for method, n in calls if method == "list_digests") == 3
    assert calls[-4:] == [("upsert", 1)] * 2 + [("delete", 1)] * 2
    assert {method for method, _ in calls[:-4]} == {"summarize", "list_digests"}

    actions, calls = run_sync(spark, folder, TEXTS_AFTER)
    assert not actions and {method for method, _ in calls} == {"summarize"}


def test_failed_sync_deletes_nothing_and_completes_on_restart(spark, folder):
    rebuild_store(spark, folder, TEXTS_BEFORE)
    for failing_method, expected_count in (("upsert", 3000), ("delete", 3001)):
        with pytest.raises(
            PythonException, match="refused a call 3 times: ConnectionError: busy"
        ):
            run_sync(spark, folder, TEXTS_AFTER, failing_method)
        assert len(held(spark, folder)) == expected_count
    assert (
        run_sync(spark, folder, TEXTS_AFTER)[0] == EXPECTED_ACTIONS[1:3]
        and len(held(spark, folder)) == 2999
    )


def test_sync_creates_missing_collection_and_detects_embedding_only_change(
    spark, folder
):
    assert run_sync(spark, folder, {"1": "red fox"})[0] == [("1_0", "inserted")]
    new_embedder = ModelEmbedder(
        "ones", 64, lambda: lambda texts: [[1.0] * 64] * len(texts)
    )
    assert run_sync(spark, folder, {"1": "red fox"}, embedder=new_embedder)[0] == [
        ("1_0", "updated")
    ]
    assert held(spark, folder) == [("index", "1_0", "red fox", [1.0] * 64)]


def test_sync_rereads_only_files_with_changes(spark, folder, monkeypatch):
    rebuild_store(spark, folder, TEXTS_BEFORE)
    read_counts = []
    original_send = store_sync.send_batches

    def send_and_count_reads(*args):
        n_before = get_rows_read(spark)
        original_send(*args)
        read_counts.append(get_rows_read(spark) - n_before)

    monkeypatch.setattr(store_sync, "send_batches", send_and_count_reads)
    changes_df = documents(
        spark, {"new": "a new passage", "blank": " ", "null": None}
    ).coalesce(1)
    for expected in ([("new_0", "inserted")], []):
        client_factory = create_folder_sync_factory(spark, f"{folder}/store")
        assert (
            rows_of(
                sync_to_store(
                    documents(spark, TEXTS_BEFORE).union(changes_df),
                    client_factory,
                    folder,
                )
            )
            == expected
        )
    assert max(read_counts) < 10 and len(held(spark, folder)) == 3001


def test_sync_rejects_null_id_before_writing_and_sends_duplicate_id_per_file(
    spark, folder
):
    rebuild_store(spark, folder, {"1": "red fox", "2": "old"})
    documents_df = documents(spark, {"1": "red fox", "2": "new"})
    client_factory = create_folder_sync_factory(spark, f"{folder}/store")
    with pytest.raises(PythonException):
        sync_to_store(
            documents_df.union(documents(spark, {None: "no id"})),
            client_factory,
            folder,
        )
    assert [text for _, _, text, _ in held(spark, folder)] == ["red fox", "old"]
    assert (
        rows_of(sync_to_store(documents_df.union(documents_df), client_factory, folder))
        == [("2_0", "updated")] * 2
    )
    assert [text for _, _, text, _ in held(spark, folder)] == ["red fox", "new"]


def test_folder_store_listing_scans_once_and_skips_other_collections(spark, folder):
    rebuild_store(spark, folder, TEXTS_BEFORE)
    rebuild_store(spark, folder, {"8": "same key elsewhere"}, "other")
    for collection_filter, n_objects in ((None, 3001), ("Other", 1)):
        n_before = get_rows_read(spark)
        client_factory = create_folder_sync_factory(
            spark, f"{folder}/store", collection_filter
        )
        # The scan also reads the tombstones of the two dropped collections.
        assert n_objects <= get_rows_read(spark) - n_before <= n_objects + 2
    with pytest.raises(ValueError, match="opened for the collection 'other'"):
        client_factory().list_digests("index", ["00"])


def test_list_digests_returns_latest_versions_and_excludes_deleted_objects(
    spark, folder
):
    versions = [
        ("a", 1, "old", 0),
        ("a", 2, "tied", 1),
        ("a", 3, "new", 1),
        ("blank", 4, None, 0),
        ("gone", 5, "x", 0),
    ]
    rows = [
        ("index", chunk_id, object_id, text, [1.0], timestamp_at(time))
        for chunk_id, object_id, text, time in versions
    ]
    with closing(create_folder_sync_factory(spark, folder)()) as client:
        client.declare("index", 1)
        client.upsert(create_local_dataframe(spark, rows * 2, OBJECT_SCHEMA).toArrow())
        client.delete("index", ["gone", "never there"])
    listing = create_folder_sync_factory(spark, folder)().list_digests(
        "index", list("0123456789abcdef")
    )
    digests = sorted(
        zip(listing["chunk_id"].to_pylist(), listing["digest"].to_pylist())
    )
    assert digests == [
        ("a", digest_of("a", "new", [1.0])),
        ("blank", digest_of("blank", "", [1.0])),
    ]


def test_sync_report_shuffles_objects_once(spark, awkward_dir, folder):
    plan = get_physical_plan(sync_live_store(spark, awkward_dir, folder))
    assert (
        plan.count("Exchange hashpartitioning")
        == plan.count("Exchange hashpartitioning(collection_name")
        == 2
    )
