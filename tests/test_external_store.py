"""Tests for external store access: batching, retries, client cleanup and response parsing."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from passagelab.clients.stores import FolderStoreClient, read_folder_store
from passagelab.operators import calls
from passagelab.operators.calls import RetryPolicy
from passagelab.operators.embedding import HashedEmbedder
from passagelab.operators.external_store import (
    StoreAccess,
    look_up_passages,
    upsert_objects,
)
from passagelab.operators.responses import (
    BadResponseError,
    parse_responses,
    parse_passages,
)
from passagelab.plans.evaluation import Evaluation
from passagelab.plans.external import evaluate_store, index_to_store
from passagelab.plans.migration import export_objects
from passagelab.queries import loading, store
from passagelab.reports.store import has_collection
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.versioned import VersionedTable
from tests.awkward_tables import (
    INVALID_BODIES,
    VALID_BODIES,
    LONE_SURROGATE_BODY,
    NAN_BODY,
    REPEATED_KEYS_BODY,
    write_tables,
)
from tests.support import timestamp_at, get_physical_plan, rows_of, table

NO_BACKOFF = RetryPolicy(backoff_seconds=0)


def objects(spark, rows):
    chunk_rows = [
        (n, "Index", key, 1, text, [1.0, n], timestamp_at(time_offset))
        for n, key, text, time_offset in rows
    ]
    return table(spark, "stored_chunks", chunk_rows)


def make_logging_client_class(log_path: str, n_failures: int):
    class LoggingClient:
        def __init__(self):
            self.failures_left = n_failures
            self.note("open")

        def note(self, event):
            with open(log_path, "a") as log_file:
                log_file.write(f"{event} ")

        def declare(self, name, dimension):
            self.note(f"declare:{name}:{dimension}")

        def upsert(self, batch):
            self.note(f"upsert:{batch.num_rows}")
            self.failures_left -= 1
            if self.failures_left >= 0:
                raise ConnectionError("busy")

        def close(self):
            self.note("close")

    return LoggingClient


def test_has_collection_ignores_case_but_not_whitespace(spark):
    objects_df = objects(spark, [(1, "key", "text", 0)])
    assert [
        has_collection(objects_df, name) for name in ("INDEX", "index ", "other")
    ] == [True, False, False]


def test_retry_policy_backs_off_and_limits_attempts(monkeypatch):
    delays, divisors = [], iter([0, 0, 4])
    monkeypatch.setattr(calls.time, "sleep", delays.append)
    assert RetryPolicy(5, 0.5).run(lambda: 8 / next(divisors)) == (3, 2.0, None)
    assert delays == [0.5, 1.0]
    assert RetryPolicy(2, 0).run(int, "x").error_text.startswith("ValueError")


def test_upsert_declares_collection_first_and_retries_bounded_batches(spark, tmp_path):
    log_path = str(tmp_path / "events")
    objects_df = objects(spark, [(n, f"key {n}", "text", 0) for n in range(5)])
    assert (
        upsert_objects(
            objects_df,
            make_logging_client_class(log_path, n_failures=1),
            2,
            batch_size=3,
            retries=NO_BACKOFF,
        )
        == 5
    )
    assert (
        Path(log_path).read_text()
        == "open declare:Index:2 close open upsert:3 upsert:3 upsert:2 close "
    )


def test_upsert_raises_and_closes_client_when_retries_are_exhausted(spark, tmp_path):
    log_path = str(tmp_path / "events")
    with pytest.raises(
        PythonException, match="refused a call 3 times: ConnectionError: busy"
    ):
        upsert_objects(
            objects(spark, [(1, "key", "text", 0)]),
            make_logging_client_class(log_path, 99),
            2,
            retries=NO_BACKOFF,
        )
    assert Path(log_path).read_text().endswith("open upsert:1 upsert:1 upsert:1 close ")


def test_exports_are_idempotent_and_order_independent(spark, folder):
    newer = [(2, "a", "new", 5), (3, "a", "", 9)]
    older = [(9, "a", "old", 0), (4, "b", "other", 0)]
    for rows in (newer + older, older, newer):
        export_objects(
            objects(spark, rows),
            partial(FolderStoreClient, f"{folder}/store"),
            f"{folder}/refused",
            2,
        )
    stored_df = read_folder_store(spark, f"{folder}/store")
    assert rows_of(stored_df, "collection_name", "chunk_id", "text") == [
        ("index", "a", "new"),
        ("index", "b", "other"),
    ]
    assert rows_of(
        VersionedTable(spark, f"{folder}/refused").read(), "object_id", "fault"
    ) == [(3, "no_text")]


def test_lookup_sends_request_and_distinguishes_failure_from_empty_result(spark):
    n_opened = spark.sparkContext.accumulator(0)
    n_closed = spark.sparkContext.accumulator(0)

    class EchoClient:
        def __init__(self):
            n_opened.add(1)

        def search(self, request):
            if request.collection_name == "down":
                return '{"errors": [{"message": "down"}]}'
            hit = (
                f'{{"passage": "{request.vector} {request.top_k}"}}'
                if request.vector
                else ""
            )
            return f'{{"data": {{"Get": {{"{request.collection_name}": [{hit}]}}}}}}'

        def close(self):
            n_closed.add(1)

    rows = [("a", [0.5], None), ("b", [], 2), ("down", [1.0], 2)]
    requests = create_local_dataframe(
        spark, rows, "collection_name string, embedding array<float>, top_k int"
    ).coalesce(1)
    result_df = look_up_passages(requests, EchoClient, NO_BACKOFF, concurrency=2)
    assert rows_of(
        result_df, "collection_name", "n_calls", "retrieved_chunks", "error_text"
    ) == [
        ("a", 1, ["[0.5] 25"], None),
        ("b", 1, [], None),
        ("down", 3, None, "BadResponseError: store_error"),
    ]
    assert result_df.where("succeeded").count() == 2
    assert n_opened.value == n_closed.value == 1


def test_spark_and_python_response_parsers_agree(spark):
    bodies = [(body,) for body in [*VALID_BODIES, *INVALID_BODIES, NAN_BODY]]
    parsed_df = parse_responses(create_local_dataframe(spark, bodies, "body string"))
    for response in parsed_df.collect():
        assert (response.fault is None) == (response.body in VALID_BODIES)
        if response.fault is None:
            assert parse_passages(response.body) == [
                hit.passage for hit in response.hits
            ]
        else:
            with pytest.raises(BadResponseError, match=response.fault):
                parse_passages(response.body)
    assert get_physical_plan(parsed_df.where("fault IS NULL")).count("from_json(") == 2


def test_parses_responses_with_duplicate_unknown_keys_or_lone_surrogate(
    spark, tmp_path
):
    bodies = dict(enumerate([REPEATED_KEYS_BODY, LONE_SURROGATE_BODY]))
    requests = [
        (n, "Index", "den", None, 2, timestamp_at(0), timestamp_at(0)) for n in bodies
    ]
    responses = [(n, n, body, timestamp_at(0)) for n, body in bodies.items()]
    folder = write_tables(
        {"search_requests": requests, "store_responses": responses}, tmp_path
    )
    assert rows_of(store.store_lookup(spark, folder)) == [
        (0, 1, True, ["den"]),
        (1, 1, True, ["a?"]),
    ]
    extracted_df = loading.extract_response_passages(spark, folder)
    assert rows_of(extracted_df, "response_id", "passage") == [(0, "den"), (1, "a?")]


def test_index_to_store_overwrites_target_collection_and_quarantines_invalid_chunks(
    spark, folder
):
    client_factory = partial(FolderStoreClient, f"{folder}/store")
    export_objects(
        objects(spark, [(1, "stale", "old", 10**9)]),
        client_factory,
        f"{folder}/refused",
        2,
    )
    documents = create_local_dataframe(
        spark, [("1", "red fox"), ("2", "?!"), ("3", None)], "id string, text string"
    )
    for name in ("other", "INDEX", "index"):
        index_to_store(documents, client_factory, folder, name)
    stored_rows = rows_of(
        read_folder_store(spark, f"{folder}/store"),
        "collection_name",
        "chunk_id",
        "text",
    )
    assert stored_rows == [("index", "1_0", "red fox"), ("other", "1_0", "red fox")]
    saved_chunks = VersionedTable(spark, f"{folder}/chunks").read()
    assert rows_of(saved_chunks, "chunk_id", "fault") == [
        ("1_0", None),
        ("2_0", "zero_vector"),
    ]


@pytest.mark.parametrize(
    ("name", "means", "failure"),
    [
        ("Index", (True, 3, 5, 1, 1, 0.5, 0.5), "TimeoutError: slow"),
        ("typo", (False, 3, 0, 3, 0, None, None), "the collection does not exist"),
        ("down", (None, 3, 0, 3, 0, None, None), "KeyError: 'down'"),
    ],
)
def test_failed_lookup_scores_null_and_missing_collection_skips_search(
    spark, folder, name, means, failure
):
    class StubClient:
        def has_collection(self, collection_name, metadata):
            return {"index": True, "typo": False}[collection_name]

        def search(self, request):
            if request.vector is None:
                raise TimeoutError("slow")
            assert (len(request.vector), request.top_k) == (8, 7)
            hit = '{"passage": "red fox"}' if any(request.vector) else ""
            return f'{{"data": {{"Get": {{"Index": [{hit}]}}}}}}'

        def close(self):
            pass

    questions = create_local_dataframe(
        spark, [(1, "red fox"), (2, "?"), (3, None)], "question_id int, question string"
    )
    summary = evaluate_store(
        questions,
        StoreAccess(StubClient, NO_BACKOFF),
        folder,
        name,
        Evaluation(HashedEmbedder(8), 7),
    )
    assert rows_of(summary) == [(name.lower(), *means)]
    saved_scores = VersionedTable(spark, f"{folder}/scores").read()
    assert rows_of(saved_scores, "question_id", "context_relevancy", "failure")[-1] == (
        3,
        None,
        failure,
    )
