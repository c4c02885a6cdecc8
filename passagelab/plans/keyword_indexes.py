"""Store a keyword index alongside a collection and update it incrementally as the collection is refreshed.

After a refresh, only chunks with changed text are tokenised, and their postings are appended. The terms table is
written last and records the versions of the other tables, so partial updates can be detected. A partial update or
a collection overwrite triggers a full index rebuild, which also discards all retractions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from passagelab.functions.scalars import coalesce_zero
from passagelab.operators.keywords import (
    KeywordIndex,
    postings_of,
    compute_term_stats,
    updated_terms,
)
from passagelab.sources.collections import Collection
from passagelab.sources.scratch import materialize, scratch_scope
from passagelab.sources.versioned import VersionedTable


def get_or_build_keyword_index(collection: Collection) -> KeywordIndex:
    """Return the collection's keyword index, building it on first use and updating it if it is stale."""
    index_store = _KeywordIndexStore(collection)
    metadata = index_store.terms.properties
    if metadata.get("versions") != index_store.versions():
        index_store.build()
    elif metadata["batch"] < index_store.batch:
        with scratch_scope():
            index_store.update(metadata["batch"], metadata["n_chunks"])
    return index_store.read()


class _KeywordIndexStore:
    def __init__(self, collection: Collection) -> None:
        self.collection = collection
        self.state = collection.state
        self.batch = collection.by_document.log.version
        self.postings, self.retracted, self.terms = (
            VersionedTable(
                collection.table.spark, f"{collection.table.path}/keywords/{table_name}"
            )
            for table_name in ("postings", "retracted", "terms")
        )

    def versions(self) -> list[int]:
        return [
            table.version
            for table in (self.collection.table, self.postings, self.retracted)
        ]

    def read(self) -> KeywordIndex:
        retracted = self.retracted.read() if self._is_updated() else None
        return KeywordIndex(self.postings.read(), self.terms.read(), retracted)

    def build(self) -> None:
        """Build the full index, observing the totals for mean chunk length during the write to avoid extra scans."""
        chunk_total = Observation()
        token_total = Observation()
        chunks = (
            self.collection.read()
            .select("id", "text")
            .observe(chunk_total, F.count("*").alias("n"))
        )
        postings = postings_of(chunks).observe(
            token_total, coalesce_zero(F.sum("frequency")).alias("n")
        )
        stored_postings = self.postings.replace(postings)
        n_chunks = chunk_total.get["n"]
        self._finish(
            compute_term_stats(stored_postings, n_chunks, token_total.get["n"]),
            n_chunks,
            is_updated=False,
        )

    def update(self, batch: int, n_chunks: int) -> None:
        before, after = (
            df.select("id", "text")
            for df in self.collection.by_document.changes_after(batch)
        )
        before = materialize(before, "earlier-chunks")
        deleted = materialize(before.exceptAll(after), "gone-chunks")
        inserted = materialize(after.exceptAll(before), "new-chunks")
        retracted, added = (
            materialize(postings_of(chunks), "changed-postings")
            for chunks in (deleted, inserted)
        )
        self.postings.append(added)
        (self.retracted.append if self._is_updated() else self.retracted.replace)(
            retracted
        )
        n_chunks += inserted.count() - deleted.count()
        self._finish(
            updated_terms(self.terms.read(), added, retracted, n_chunks),
            n_chunks,
            is_updated=True,
        )

    def _is_updated(self) -> bool:
        """Return whether the retractions apply to the current postings rather than to an earlier build."""
        return self.terms.properties["is_updated"]

    def _finish(self, terms: DataFrame, n_chunks: int, is_updated: bool) -> None:
        # A concurrent refresh may have been partially read, so force a full rebuild next time if the state changed.
        versions = self.versions() if self.collection.state == self.state else None
        metadata = {
            "versions": versions,
            "batch": self.batch,
            "n_chunks": n_chunks,
            "is_updated": is_updated,
        }
        self.terms.replace(terms, metadata)
