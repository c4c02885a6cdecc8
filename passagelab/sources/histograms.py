"""Exact per-column histograms of value lengths, collected as observed metrics while a table is written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from passagelab.sources.literals import create_local_dataframe

HISTOGRAM_SCHEMA = "column_name string, bin_start int, n bigint"
NULL_BIN = -1

# Spark's frequent-items sketch is a mergeable map of counts that is exact as long as it has a counter for every bin.
# It only grows with the bins observed. At a bin width of 16, using half the counters takes lengths totaling 20 GB.
_COUNTERS = 100_000


class LengthObserver:
    """Collects length histograms for ``rows`` during a write, without an extra job or scan.

    The metrics are computed in the write tasks, and Spark counts each task once even if it is retried.
    """

    def __init__(self, rows: DataFrame, bin_width: int) -> None:
        self._observation = Observation()
        self._bin_width = bin_width
        summaries = (
            _summary(_length_bin(field, bin_width)).alias(field.name)
            for field in rows.schema
        )
        self.rows = rows.observe(self._observation, *summaries)

    def histogram(self, written_df: DataFrame) -> DataFrame:
        """Return the histogram for the completed write.

        Falls back to scanning ``written_df`` only if there are too many bins to guarantee exact counts.
        """
        summaries = self._observation.get
        if any(2 * summary.n_bins > _COUNTERS for summary in summaries.values()):
            return count_lengths(written_df, self._bin_width)
        counts = [
            (column, *entry)
            for column, summary in summaries.items()
            for entry in summary.counts or ()
        ]
        return create_local_dataframe(
            written_df.sparkSession, counts, HISTOGRAM_SCHEMA
        ).coalesce(1)


def count_lengths(rows: DataFrame, bin_width: int) -> DataFrame:
    """Scan ``rows`` to build a length histogram, with a count ``n`` per ``column_name`` and ``bin_start``.

    Length is the element count for arrays and the string length for all other types. Nulls get a separate bin.
    """
    bins = (
        F.struct(
            F.lit(x.name).alias("column_name"),
            _length_bin(x, bin_width).alias("bin_start"),
        )
        for x in rows.schema
    )
    return (
        rows.select(F.inline(F.array(*bins)))
        .groupBy("column_name", "bin_start")
        .agg(F.count("*").alias("n"))
    )


def _length_bin(field: StructField, bin_width: int) -> Column:
    column = F.col(field.name)
    length = (
        F.array_size(column)
        if isinstance(field.dataType, ArrayType)
        else F.length(column.cast("string"))
    )
    return F.coalesce(
        F.floor(length / bin_width).cast("int") * bin_width, F.lit(NULL_BIN)
    )


def _summary(bins: Column) -> Column:
    counts = F.call_function("approx_top_k", bins, F.lit(_COUNTERS), F.lit(_COUNTERS))
    return F.struct(
        counts.alias("counts"), F.approx_count_distinct(bins).alias("n_bins")
    )
