"""Tests that length histograms computed on write are exact and can be compared without rescanning the data."""

from collections import Counter

import pytest

from passagelab.reports.corpus import compare_length_histograms
from passagelab.sources import histograms
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.stages import Stages
from tests.support import counting, rows_of

TEXTS = [None, "", "😀" * 3, *("x" * (n * n % 5003) for n in range(3000))]


def texts(spark, values):
    return create_local_dataframe(spark, zip(values), "text string")


def compute_expected_histogram(width):
    bins = Counter(-1 if text is None else len(text) // width * width for text in TEXTS)
    return sorted(("text", start, n) for start, n in bins.items())


@pytest.mark.parametrize("n_counters", [100_000, 10])
def test_large_histogram_is_exact_and_evaluates_input_once(
    spark, folder, monkeypatch, n_counters
):
    monkeypatch.setattr(histograms, "_COUNTERS", n_counters)
    if n_counters > 10:
        monkeypatch.setattr(histograms, "count_lengths", None)
    (df, n_computed), stages = counting(texts(spark, TEXTS).repartition(5)), Stages(
        spark, folder, "run", bin_width=2
    )
    stages.keep("load", df)
    assert rows_of(stages.lengths("load")) == compute_expected_histogram(
        2
    ) and n_computed.value == len(TEXTS)


def test_histogram_is_recomputed_when_stale_or_bin_width_differs(spark, folder):
    Stages(spark, folder, "run", bin_width=16).keep("load", texts(spark, ["old"]))
    Stages(spark, folder, "run").keep("load", texts(spark, TEXTS))
    for width in (16, 100):
        assert rows_of(
            Stages(spark, folder, "run", bin_width=width).lengths("load")
        ) == compute_expected_histogram(width)


def test_run_comparison_reads_only_histograms(spark, folder):
    for run, values in {"full": [None, "a", "b", "c" * 20], "empty": []}.items():
        Stages(spark, folder, run, bin_width=16).keep("load", texts(spark, values))
    comparison = compare_length_histograms(
        Stages(spark, folder, "full"), Stages(spark, folder, "empty"), ["load"]
    )
    bin_stats = [row[2:] for row in rows_of(comparison)]
    assert bin_stats == [
        (-1, 1, 0, 0.25, None),
        (0, 2, 0, 0.75, None),
        (16, 1, 0, 1, None),
    ]
    assert all("/lengths/" in path for path in comparison.inputFiles())
