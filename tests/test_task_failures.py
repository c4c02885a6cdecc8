"""Tests that job output is unchanged when workers crash mid-task and Spark retries the task.

Task retries require a different Spark master setting, so the jobs run in a subprocess that executes this module.
"""

import os
import subprocess
import sys
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext

from passagelab.clients.stores import FolderStoreClient, read_folder_store
from passagelab.operators.embedding import ModelEmbedder, hashed_counts
from passagelab.plans.indexing import build_collection
from passagelab.plans.migration import export_objects
from passagelab.queries import indexing_sql, store_sql
from passagelab.session import build_session
from passagelab.sources.collections import Collection
from passagelab.sources.histograms import count_lengths
from passagelab.sources.stages import Stages
from passagelab.sources.tables import Tables
from tests.support import assert_same_rows, run_sql


def crash_on_first_attempt(marker_path: str) -> None:
    if TaskContext.get().attemptNumber() == 0:
        Path(marker_path).touch()
        os._exit(1)


def run_with_worker_crashes(tables_dir: str, output_dir: str) -> None:
    def crashing_model(texts):
        crash_on_first_attempt(f"{output_dir}/model-died")
        return hashed_counts(pa.array(texts), 64)

    class CrashingClient(FolderStoreClient):
        def upsert(self, objects):
            super().upsert(objects)
            crash_on_first_attempt(f"{output_dir}/client-died")

    spark = build_session("local[2, 3]", {"spark.sql.shuffle.partitions": "8"})
    tables = Tables(spark, tables_dir)
    build_collection(
        tables.documents(),
        Collection(spark, output_dir),
        embedder=ModelEmbedder("dying", 64, lambda: crashing_model),
    )

    def crash_after_last_batch(batches):
        yield from batches
        crash_on_first_attempt(f"{output_dir}/writer-died")

    documents_df = tables.documents()
    Stages(spark, output_dir, "run", bin_width=4).keep(
        "load", documents_df.mapInArrow(crash_after_last_batch, documents_df.schema)
    )
    client_factory = partial(CrashingClient, f"{output_dir}/store")
    export_objects(
        tables.read("stored_chunks"),
        client_factory,
        f"{output_dir}/refused",
        batch_size=5,
    )


def test_indexing_and_export_recover_from_worker_crashes(spark, awkward_dir, tmp_path):
    command = [sys.executable, "-m", __name__, awkward_dir, str(tmp_path)]
    result = subprocess.run(
        command,
        cwd=Path(__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert result.returncode == 0, result.stderr[-3000:]
    assert sorted(path.name for path in tmp_path.glob("*-died")) == [
        "client-died",
        "model-died",
        "writer-died",
    ]

    assert_same_rows(
        Collection(spark, str(tmp_path)).read(),
        run_sql(indexing_sql.INDEX_CORPUS, awkward_dir),
    )
    exported_df = read_folder_store(spark, f"{tmp_path}/store").drop("written_at")
    assert_same_rows(exported_df, run_sql(store_sql.EXPORT_TO_STORE, awkward_dir))
    stage_store = Stages(spark, str(tmp_path), "run", bin_width=4)
    assert_same_rows(
        stage_store.lengths("load"), count_lengths(stage_store.read("load"), 4)
    )


if __name__ == "__main__":
    run_with_worker_crashes(*sys.argv[1:])
