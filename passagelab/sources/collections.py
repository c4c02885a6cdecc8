"""Named, searchable collections of chunks and their embeddings."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.operators.embedding import Embedder
from passagelab.sources.buckets import BucketSpec
from passagelab.sources.keyed import KeyedTable
from passagelab.sources.versioned import Properties, VersionedTable

DEFAULT_COLLECTION = "index"


class UnknownCollectionError(LookupError):
    """Raised when the requested collection does not exist."""


class EmbedderMismatchError(ValueError):
    """Raised when a collection was built with a different embedder, so the vectors are not comparable."""


class Collection:
    """A collection stored under ``root`` and identified by a case-insensitive ``name``."""

    def __init__(
        self, spark: SparkSession, root: str, name: str = DEFAULT_COLLECTION
    ) -> None:
        self.root = root
        self.name = name.lower()
        self.table = VersionedTable(
            spark, f"{root}/collection-{quote(self.name, safe='')}"
        )
        self.by_document = KeyedTable(self.table, ["original_document_id"])

    @property
    def properties(self) -> dict[str, Any]:
        """The ``embedder``, its ``dimension`` and any other metadata stored with the chunks."""
        return self.by_document.properties

    @property
    def state(self) -> str:
        """A version token that changes whenever the chunks do, used to detect stale indexes."""
        return f"{self.table.version}.{self.by_document.log.version}"

    def exists(self) -> bool:
        """Return whether the collection has a committed version."""
        return self.table.exists()

    def read(self, embedder: Embedder | None = None) -> DataFrame:
        """Read the chunks. If ``embedder`` is given, validate that it matches the collection."""
        self.check(embedder)
        return self.by_document.read()

    def write(
        self,
        chunks: DataFrame,
        embedder: Embedder,
        properties: Properties | None = None,
        partition_by: Sequence[str] = (),
        buckets: BucketSpec | None = None,
    ) -> DataFrame:
        """Replace the collection and read it back. Readers see the old version until the new one is committed."""
        return self.table.replace(
            chunks, self._describe(embedder, properties), partition_by, buckets
        )

    def replace_documents(
        self,
        documents: DataFrame,
        chunks: DataFrame,
        embedder: Embedder,
        properties: Properties | None = None,
    ) -> DataFrame:
        """Delete all chunks for each ``id`` in ``documents``, insert ``chunks`` and return the updated collection."""
        if self.exists():
            self.check(embedder)
        keys = documents.select(F.col("id").alias("original_document_id"))
        return self.by_document.upsert(
            chunks, keys, self._describe(embedder, properties)
        )

    def check(self, embedder: Embedder | None = None) -> None:
        """Validate that the collection exists and, if ``embedder`` is given, was built with it."""
        if not self.exists():
            raise UnknownCollectionError(
                f"No collection named {self.name!r} under {self.root}"
            )
        metadata = self.table.properties
        if embedder and (metadata["embedder"], metadata["dimension"]) != (
            embedder.name,
            embedder.dimension,
        ):
            raise EmbedderMismatchError(
                f"Collection {self.name!r} was embedded by {metadata['embedder']} in {metadata['dimension']} "
                f"dimensions, not by {embedder.name} in {embedder.dimension}"
            )

    @staticmethod
    def _describe(embedder: Embedder, properties: Properties | None) -> dict[str, Any]:
        return {
            **(properties or {}),
            "embedder": embedder.name,
            "dimension": embedder.dimension,
        }
