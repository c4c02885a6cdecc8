"""A salted join for skewed keys that does not depend on the session's adaptive query execution settings."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passagelab.sources.scratch import materialize

# Session config for the approximate number of rows of one key per join task. It never affects the result.
SLICE_ROWS_CONF_KEY = "spark.passagelab.join.sliceRows"
_DEFAULT_SLICE_ROWS = 50_000

# Caps the broadcast size. Any key outside this many most frequent keys has under 0.001% of the rows.
_MAX_HOT_KEYS = 100_000
# More salt buckets would not distribute a key more evenly.
_SLICES_PER_PARTITION = 8
_UNHASHABLE_TYPE = re.compile(r"\bmap<|\bvariant\b")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute ``left.join(right, key, how)`` for a join key that may be heavily skewed in ``left``.

    Rows of each hot key, including null, are salted by a hash of their content, so task retries assign the
    same salt. Matching ``right`` rows are replicated once per salt bucket. Other keys are not replicated.

    ``sizes`` has two columns: each distinct key and its approximate row count. If omitted, ``left`` is read twice.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"A join of type {how} would return the copies of unmatched partners"
        )
    conf = left.sparkSession.conf
    rows_per_bucket = int(conf.get(SLICE_ROWS_CONF_KEY, str(_DEFAULT_SLICE_ROWS)))
    sizes = (left.groupBy(key).count() if sizes is None else sizes).toDF(
        "_hot_key", "size"
    )
    hot_key_counts = (
        sizes.where(F.col("size") > rows_per_bucket)
        .orderBy(F.desc("size"))
        .limit(_MAX_HOT_KEYS)
    )
    if hot_key_counts.first() is None:
        return left.join(right, key, how)

    max_buckets = _SLICES_PER_PARTITION * int(conf.get("spark.sql.shuffle.partitions"))
    n_buckets = F.least(F.ceil(F.col("size") / rows_per_bucket), F.lit(max_buckets))
    hot_keys = F.broadcast(
        materialize(
            hot_key_counts.select("_hot_key", n_buckets.alias("_n_slices")), "hot-keys"
        )
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys, F.col(key).eqNullSafe(F.col("_hot_key")), "left")
        return joined_df.withColumn("_slice", salt).drop(*hot_keys.columns)

    left_salt = F.when(F.isnull("_n_slices"), 0).otherwise(
        F.pmod(_content_hash(left), F.col("_n_slices"))
    )
    right_salts = F.explode(
        F.sequence(F.lit(0), F.coalesce(F.col("_n_slices") - 1, F.lit(0)))
    )
    return (
        with_salt(left, left_salt)
        .join(with_salt(right, right_salts), [key, "_slice"], how)
        .drop("_slice")
    )


def _content_hash(df: DataFrame) -> Column:
    hashable_columns = (
        name for name, dtype in df.dtypes if not _UNHASHABLE_TYPE.search(dtype)
    )
    return F.xxhash64(
        *("`" + name.replace("`", "``") + "`" for name in hashable_columns)
    )
