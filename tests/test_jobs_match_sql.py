"""Tests that built-in jobs match their reference SQL, where defined, on generated, edge-case and empty inputs."""

from __future__ import annotations

import importlib
import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from passagelab.cli import get_builtin_jobs
from tests.support import assert_same_rows, data_dir, run_sql

EXTERNAL_MODEL_JOBS = {"embed_sentence_model", "judge_with_chat_model"}
JOBS = {
    name: job
    for name, job in get_builtin_jobs().items()
    if name not in EXTERNAL_MODEL_JOBS
}


def get_reference_sql(name: str) -> str | None:
    module = f"{JOBS[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def folders(awkward_dir, empty_dir) -> dict[str, str]:
    return {
        "generated": data_dir("sf0.001"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Map each selected test case to a future. Jobs on small tables spend most time waiting, so run them concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name: str, tables: str):
        return JOBS[name](spark, folders[tables]).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(run_job, **case)
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["generated", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in JOBS if get_reference_sql(name)])
def test_job_matches_reference_sql(results, folders, name, tables):
    assert_same_rows(
        results[name, tables].result(),
        run_sql(get_reference_sql(name), folders[tables]),
    )
