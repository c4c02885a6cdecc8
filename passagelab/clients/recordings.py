"""Join each row to its recorded calls, so clients can replay a call log without loading all of it into memory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.operators.calls import RetryPolicy
from passagelab.operators.grouping import first_n_per_key, ordered_list
from passagelab.operators.hot_keys import skew_join

# Replayed responses are fixed, so retries need no backoff.
REPLAY_RETRIES = RetryPolicy(max_calls=3, backoff_seconds=0)


def with_recordings(
    df: DataFrame,
    call_log: DataFrame,
    key: str,
    order: Sequence[str],
    max_calls: int,
    is_free: Column | None = None,
) -> DataFrame:
    """Add a ``recorded`` array of the distinct log entries per ``key`` that are reachable within ``max_calls`` calls.

    ``order`` must uniquely identify a call. Calls matching ``is_free`` do not count toward ``max_calls``. The array is
    null for rows with no log entries.
    """
    payload_cols = [
        column for column in call_log.columns if column != key and column not in order
    ]
    calls = call_log.distinct()
    reachable = first_n_per_key(
        calls if is_free is None else calls.where(~is_free), [key], order, max_calls
    )
    if is_free is not None:
        cutoffs = reachable.groupBy(key).agg(
            F.when(F.count("*") == max_calls, F.max(F.struct(*order))).alias("_end")
        )
        exempt_calls = skew_join(calls.where(is_free), cutoffs, key, "left")
        reachable = reachable.unionByName(
            exempt_calls.where(
                F.isnull("_end") | (F.struct(*order) < exempt_calls["_end"])
            ).drop("_end")
        )
    return df.join(
        reachable.groupBy(key).agg(
            ordered_list(order, *payload_cols).alias("recorded")
        ),
        key,
        "left",
    )
