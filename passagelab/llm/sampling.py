"""Size-bounded sampling for model training."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.scratch import materialize

# Slack added to the rank cutoff, in case few rows hash to a low estimated rank.
_SAMPLE_MARGIN = 100


@dataclass(frozen=True)
class SampleBound:
    """The maximum number of rows and text bytes collected to the driver to fit a model.

    A text larger than half the byte budget would crowd out the others, so it is excluded from training.
    """

    rows: int
    text_bytes: int


def draw_sample(
    examples: DataFrame, bound: SampleBound, balance: str | None = None
) -> pa.Table:
    """Sample distinct rows with their full ``text``, in a pseudorandom order determined only by their content.

    Rows are selected in that order as long as they fit within ``bound``. With ``balance``, the sample is
    stratified about equally across that column's values, so a rare value is not crowded out.
    """
    hashed = examples.withColumn("_draw", F.xxhash64(*examples.columns))
    stratum = F.xxhash64(balance or F.lit(0)).alias("stratum")
    sizes = materialize(
        hashed.select(
            "_draw", F.octet_length("text").alias("size"), stratum
        ).distinct(),
        "draws",
    )
    # The hash is uniform, so it estimates a row's rank in its stratum well enough to avoid sorting the stratum.
    approx_rank = F.shiftrightunsigned("_draw", 11) / 2**53 * F.col("count")
    with_counts = sizes.join(
        materialize(sizes.groupBy("stratum").count(), "strata"), "stratum"
    )
    candidates = (
        with_counts.where(approx_rank < 2 * bound.rows + _SAMPLE_MARGIN)
        .orderBy(approx_rank, "_draw")
        .limit(bound.rows)
    )

    selected_hashes = []
    remaining_bytes = bound.text_bytes
    for row_hash, size in candidates.select("_draw", "size").collect():
        if size <= min(remaining_bytes, bound.text_bytes // 2):
            selected_hashes.append((row_hash,))
            remaining_bytes -= size
    selected_df = F.broadcast(
        create_local_dataframe(examples.sparkSession, selected_hashes, "_draw bigint")
    )
    sample = hashed.join(selected_df, "_draw", "left_semi").distinct().toArrow()
    return sample.sort_by("_draw").drop_columns("_draw")
