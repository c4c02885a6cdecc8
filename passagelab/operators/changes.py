"""Apply a change log of document upserts and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.operators.columns import as_documents
from passagelab.operators.grouping import latest_per_key

# Order changes by event time, not arrival time.
CHANGE_ORDER = ["changed_at", "change_id"]


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each ``doc_id`` with the resulting ``text``, which is null for a delete."""
    text = F.when(~F.col("is_delete"), F.col("text")).alias("text")
    return latest_per_key(
        changes.select("doc_id", *CHANGE_ORDER, text), ["doc_id"], CHANGE_ORDER
    )


def apply_changes(documents: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the latest changes and return ``id`` and ``text``. Deleted documents are retained with a null text."""
    updates = as_documents(get_latest_changes(changes))
    return documents.join(updates, "id", "left_anti").unionByName(updates)
