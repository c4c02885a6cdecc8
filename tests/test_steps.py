"""Test column binding, schema validation and lifecycle hooks for user-defined steps."""

from pathlib import Path

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from passagelab.operators.columns import SchemaError
from passagelab.operators.sentence_chunker import SentenceChunker
from passagelab.operators.steps import BatchStep, TableWriter, apply_step, apply_writer
from passagelab.sources.literals import create_local_dataframe
from tests.support import rows_of, settings


@pytest.fixture
def questions(spark):
    rows = [("a", "One. Two!", 2**62 + 1), ("b", None, None), ("c", "...", 3)]
    return create_local_dataframe(
        spark, rows, "id string, question string, n bigint"
    ).coalesce(1)


def make_step(transform_fn, keeps_rows=False, log=None):
    class Step(BatchStep):
        consumes = "text string"
        produces = "length int"

        def note(self, event):
            if log:
                with open(log, "a") as log_file:
                    log_file.write(f"{event} ")

        def setup(self):
            self.note("setup")

        def transform(self, batch):
            self.note("batch")
            return transform_fn(batch)

        def teardown(self):
            self.note("teardown")

    Step.keeps_rows = keeps_rows
    return Step()


def test_step_can_emit_zero_or_more_rows_per_input(questions):
    chunks_df = apply_step(questions, SentenceChunker(1), bind={"text": "question"})
    assert rows_of(chunks_df) == [("a_0", "a", "One."), ("a_1", "a", "Two!")]
    assert apply_step(
        questions.where("id > 'a'"), SentenceChunker(), {"text": "question"}
    ).isEmpty()
    assert apply_step(
        questions.where("id > 'z'"), SentenceChunker(), {"text": "question"}
    ).isEmpty()


def test_passthrough_columns_are_aligned_by_id_not_position(questions):
    reversing_step = make_step(
        lambda batch: batch["text"].str.len().to_frame("length")[::-1], keeps_rows=True
    )
    result_df = apply_step(questions, reversing_step, {"text": "question"})
    assert rows_of(result_df) == [
        ("a", "One. Two!", 2**62 + 1, 9),
        ("b", None, None, None),
        ("c", "...", 3, 3),
    ]


def test_missing_input_column_raises_before_execution(questions):
    with pytest.raises(SchemaError, match="text"):
        apply_step(questions, SentenceChunker())


@pytest.mark.parametrize(
    ("function", "message"),
    [
        (lambda batch: batch, "did not produce"),
        (lambda batch: batch.assign(length="long"), "not of the declared type"),
        (lambda batch: batch.assign(length=1)[1:], "exactly once"),
    ],
)
def test_invalid_output_raises_and_teardown_still_runs(
    questions, tmp_path, function, message
):
    log_path = str(tmp_path / "events")
    with pytest.raises(PythonException, match=message):
        apply_step(
            questions, make_step(function, True, log_path), {"text": "question"}
        ).collect()
    assert Path(log_path).read_text().split() == ["setup", "batch", "teardown"]


def test_setup_runs_once_for_multiple_batches(spark, questions, tmp_path):
    log_path = str(tmp_path / "events")
    with settings(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "1"}):
        assert not apply_step(
            questions,
            make_step(lambda _: pd.DataFrame(), log=log_path),
            {"text": "question"},
        ).collect()
    assert Path(log_path).read_text().split() == [
        "setup",
        "batch",
        "batch",
        "batch",
        "teardown",
    ]


def test_writer_receives_full_table_with_declared_columns(questions):
    class SummaryWriter(TableWriter):
        consumes = "value double"

        def write(self, df):
            return df.columns, df.agg(F.count("*"), F.min("value")).first()

    assert apply_writer(questions, SummaryWriter(), {"value": "n"}) == (
        ["value"],
        (3, 3.0),
    )
