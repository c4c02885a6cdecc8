"""Merge-on-read upserts and deletes by key, without shuffling the large base table.

Changes are appended to a change log with a batch number and a delete marker. The current snapshot consists of the
base rows whose key is not in the log, plus the rows from the latest batch for each logged key. The base is bucketed
by the key, so the join only shuffles the log. Compaction writes the snapshot as the new base and starts an empty log.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.sources.buckets import BucketSpec
from passagelab.sources.versioned import Properties, VersionedTable, conform_to_schema


class KeyedTable:
    """A ``base`` table and its change log. The ``key`` does not have to be unique."""

    def __init__(self, base: VersionedTable, key: Sequence[str]) -> None:
        self.base = base
        self.key = list(key)

    @property
    def log(self) -> VersionedTable:
        """The change log for the current base version."""
        return VersionedTable(
            self.base.spark, f"{self.base.path}/changes-{self.base.version}"
        )

    @property
    def properties(self) -> dict[str, Any]:
        """The base table's properties, updated with those of the change log."""
        return self.base.properties | self.log.properties

    def read(self) -> DataFrame:
        """Read the current snapshot. The DataFrame remains valid and unchanged after later writes."""
        if not self.log.exists():
            return self.base.read()
        unchanged_df, changed_df = self._kept_and_changed()
        return unchanged_df.unionByName(changed_df)

    def changes_after(self, batch: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows as of ``batch`` and the current rows for all keys changed since that batch.

        Batch 0 is the base. These before and after images allow derived data to be updated incrementally.
        """
        base = self.base.read()
        if batch >= self.log.version:
            return base.limit(0), base.limit(0)
        log = self.log.read()
        is_later = F.col("_batch") > batch
        (earlier_keys, earlier_df), (changed_keys, after_df) = self._resolve(
            log.where(~is_later)
        ), self._resolve(log.where(is_later))
        base_before_df = base.join(
            changed_keys.join(earlier_keys, self.key, "left_anti"),
            self.key,
            "left_semi",
        )
        before_df = base_before_df.unionByName(
            earlier_df.join(changed_keys, self.key, "left_semi")
        )
        return before_df.select(*base.columns), after_df.select(*base.columns)

    def upsert(
        self, df: DataFrame, keys: DataFrame, properties: Properties | None = None
    ) -> DataFrame:
        """Replace all rows for ``keys`` with ``df`` and return the full table.

        Only the changes are written until the log grows larger than the base, which triggers compaction.
        """
        if not self.base.exists():
            return self.base.replace(df, properties)
        log = self.log
        inserts = conform_to_schema(
            df, self.base.read().schema, self.base.path
        ).withColumn("_is_delete", F.lit(False))
        tombstones = keys.select(*self.key, F.lit(True).alias("_is_delete"))
        changes = inserts.unionByName(tombstones, allowMissingColumns=True)
        log.append(changes.withColumn("_batch", F.lit(log.version + 1)), properties)
        return self.merge() if log.size > self.base.size else self.read()

    def merge(self) -> DataFrame:
        """Compact the current snapshot into a bucketed base. Shuffles the old base only if it has too few buckets."""
        buckets = self.base.buckets
        target_buckets = BucketSpec.for_size(self.base.spark, self.key, self.base.size)
        if buckets is None or buckets.number < target_buckets.number:
            return self.base.replace(
                target_buckets.deal(self.read()),
                self.properties,
                buckets=target_buckets,
            )
        if not self.log.exists():
            return self.base.read()
        unchanged_df, changed_df = self._kept_and_changed()
        return self.base.replace(
            unchanged_df.unionByName(buckets.deal(changed_df)),
            self.properties,
            buckets=buckets,
        )

    def ensure_buckets(self) -> None:
        """Bucket the base table if it is not already bucketed. This requires a one-time shuffle."""
        if self.base.exists() and self.base.buckets is None:
            self.merge()

    def _kept_and_changed(self) -> tuple[DataFrame, DataFrame]:
        base, (changed_keys, changed_df) = self.base.read(), self._resolve(
            self.log.read()
        )
        return base.join(changed_keys, self.key, "left_anti").select(
            *base.columns
        ), changed_df.select(*base.columns)

    def _resolve(self, log: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the keys changed in ``log`` and the rows from each key's latest batch, excluding tombstones."""
        latest_batches = log.groupBy(*self.key).agg(F.max("_batch").alias("_batch"))
        latest_rows = log.where("NOT _is_delete").join(
            latest_batches, [*self.key, "_batch"], "left_semi"
        )
        return latest_batches, latest_rows.drop("_is_delete", "_batch")
