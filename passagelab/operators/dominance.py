"""Pareto dominance counting over three metrics, without pairwise comparisons (Bentley, CACM 1980).

The distinct points are ranked in three sort orders, each with a different leading metric. One point dominates another
if and only if it precedes it in all three. Any two ranks share a binary prefix, followed by a bit that is 0 in the
earlier rank and 1 in the later one. Using these prefixes from two of the orders as partition keys puts a point's
dominators in a few window partitions, where a running sum over the third order counts them. For n points, this sorts
about n * log(n)^2 / 2 narrow rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagelab.functions.scalars import coalesce_zero
from passagelab.operators.ordering import with_global_row_number
from passagelab.sources.scratch import materialize


def count_dominating(points: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each distinct triple of ``metrics`` with ``n_dominating``, the number of rows that dominate it.

    A dominating row is at least as high on every metric and higher on at least one. Rows with a null metric are ignored.
    """
    first, second, third = map(F.desc, metrics)
    distinct_points = (
        points.dropna(subset=list(metrics))
        .groupBy(*metrics)
        .agg(F.count("*").alias("_copies"))
    )
    ranked = with_global_row_number(
        with_global_row_number(distinct_points, [first, second, third], "_a"),
        [second, third, first],
        "_b",
    )
    ranked = materialize(ranked, "placed-points")
    levels = F.explode(
        F.sequence(F.lit(0), F.lit(max(ranked.count().bit_length() - 1, 0)))
    )

    def get_bit(rank_column: str) -> Column:
        return F.getbit(rank_column, F.col(f"{rank_column}_level"))

    rank_prefixes = (
        F.expr(f"shiftright({rank_column}, {rank_column}_level + 1)")
        for rank_column in ("_a", "_b")
    )
    prefix_window = Window.partitionBy("_a_level", "_b_level", *rank_prefixes).orderBy(
        third, first, second
    )
    counts = (
        ranked.withColumn("_a_level", levels)
        .withColumn("_b_level", levels)
        .where(get_bit("_a") == get_bit("_b"))
        .withColumn(
            "_n_rivals",
            F.sum(F.when(get_bit("_a") == 0, F.col("_copies"))).over(prefix_window),
        )
        .where(get_bit("_a") == 1)
        .groupBy("_a")
        .agg(F.sum("_n_rivals").alias("_n_rivals"))
    )
    return ranked.join(counts, "_a", "left").select(
        *metrics, coalesce_zero("_n_rivals").alias("n_dominating")
    )
