"""Vector store client interfaces, with offline replay and file-based implementations."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, replace
from itertools import count
from typing import Any, Protocol

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from passagelab.operators.grouping import latest_per_key
from passagelab.sources.files import exists
from passagelab.sources.literals import create_local_dataframe

OBJECT_KEY = ["collection_name", "chunk_id"]
OBJECT_VERSION = ["written_at", "object_id"]
OBJECT_SCHEMA = (
    "collection_name string, chunk_id string, object_id bigint, text string, embedding array<float>, "
    "written_at timestamp"
)


@dataclass(frozen=True)
class SearchRequest:
    """A single search request. ``metadata`` holds the job's passthrough columns."""

    collection_name: str
    vector: list[float] | None
    top_k: int
    metadata: Mapping[str, Any]


class SearchClient(Protocol):
    """Interface for searching an external store."""

    def has_collection(self, collection_name: str, metadata: Mapping[str, Any]) -> bool:
        """Return whether the collection exists. ``metadata`` holds the job's passthrough columns."""

    def search(self, request: SearchRequest) -> str | None:
        """Return the raw response body. Exceptions count as failures; ``ConnectionRefusedError`` signals an outage."""

    def close(self) -> None:
        """Release the connection."""


class UpsertClient(Protocol):
    """Interface for writing to an external store. Every call must be idempotent."""

    def drop(self, collection_name: str) -> None:
        """Drop the collection and all its objects, if it exists."""

    def declare(self, collection_name: str, dimension: int) -> None:
        """Ensure the collection exists, with a text field and a vector field of the given dimension."""

    def upsert(self, objects: pa.Table) -> None:
        """Upsert ``OBJECT_SCHEMA`` rows, keeping the highest ``OBJECT_VERSION`` for each ``OBJECT_KEY``."""

    def close(self) -> None:
        """Release the connection."""


class RecordedSearchClient:
    """Client that replays a response log, consuming one of the request's ``recorded`` responses per call."""

    def has_collection(self, collection_name: str, metadata: Mapping[str, Any]) -> bool:
        """Return whether the store dump contains any objects from the collection."""
        return bool(metadata["n_dumped"])

    def search(self, request: SearchRequest) -> str | None:
        """Return the next recorded response body."""
        if not request.metadata["recorded"]:
            raise ConnectionError("no recorded response is left")
        return request.metadata["recorded"].pop(0)["body"]

    def close(self) -> None:
        """No-op: there are no resources to release."""


class InterruptedSearchClient(RecordedSearchClient):
    """Replay client that simulates a store outage after ``n_calls`` calls in the first pass."""

    def __init__(self, n_calls: int) -> None:
        self._calls_left = n_calls

    def search(self, request: SearchRequest) -> str | None:
        """Return the next recorded body, skipping the ``n_calls`` this request already consumed across all passes."""
        self._calls_left -= 1
        if self._calls_left < 0 and request.metadata["pass_number"] == 1:
            raise ConnectionRefusedError("the store is down")
        remaining_responses = (request.metadata["recorded"] or [])[
            request.metadata["n_calls"] :
        ]
        return super().search(
            replace(request, metadata={"recorded": remaining_responses})
        )


class FolderStoreClient:
    """Dry-run export target that writes each batch as a file in a folder shared by all executors.

    Storage is append-only. Dropping a collection starts a new generation, and only the latest generation is visible.
    """

    def __init__(self, folder: str) -> None:
        self._files, self._folder = FileSystem.from_uri(folder)
        self._generations: dict[str, int] = {}
        self._dimensions: dict[str, int] = {}

    def drop(self, collection_name: str) -> None:
        """Mark the current generation of the collection as dropped."""
        marker = pa.table(
            {
                "collection_name": [collection_name],
                "generation": [self._generation(collection_name)],
            }
        )
        self._put(marker, self._path("dropped", collection_name))
        self._generations[collection_name] += 1

    def declare(self, collection_name: str, dimension: int) -> None:
        """Record the vector dimension, which cannot change until the collection is dropped."""
        path = self._path("collections", collection_name)
        if not self._files.get_file_info(path).is_file:
            self._put(
                pa.table(
                    {"collection_name": [collection_name], "dimension": [dimension]}
                ),
                path,
            )
        self._check(collection_name, dimension)

    def upsert(self, objects: pa.Table) -> None:
        """Validate vector dimensions against the declared collections, then write the batch."""
        collection_names = objects["collection_name"].to_pylist()
        for name, dimension in set(
            zip(
                collection_names, pc.list_value_length(objects["embedding"]).to_pylist()
            )
        ):
            self._check(name, dimension)
        batch = objects.append_column(
            "generation", pa.array(map(self._generation, collection_names), pa.int64())
        )
        self._put(batch, f"{self._folder}/objects/{uuid.uuid4().hex}.parquet")

    def close(self) -> None:
        """No-op: there are no resources to release."""

    def _generation(self, collection_name: str) -> int:
        if collection_name not in self._generations:
            markers = (
                self._files.get_file_info(self._path("dropped", collection_name, n))
                for n in count()
            )
            self._generations[collection_name] = next(
                n for n, marker in enumerate(markers) if not marker.is_file
            )
        return self._generations[collection_name]

    def _path(
        self, subfolder: str, collection_name: str, generation: int | None = None
    ) -> str:
        gen_id = self._generation(collection_name) if generation is None else generation
        return f"{self._folder}/{subfolder}/{hashlib.sha256(collection_name.encode()).hexdigest()}-{gen_id}.parquet"

    def _check(self, collection_name: str, dimension: int) -> None:
        path = self._path("collections", collection_name)
        if path not in self._dimensions:
            with self._files.open_input_file(path) as metadata_file:
                self._dimensions[path] = (
                    pq.ParquetFile(metadata_file).read()["dimension"][0].as_py()
                )
        if dimension != self._dimensions[path]:
            raise ValueError(
                f"Collection {collection_name!r} takes no vectors of length {dimension}"
            )

    def _put(self, table: pa.Table, path: str) -> None:
        folder = path.rpartition("/")[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        self._files.create_dir(folder)
        pq.write_table(table, temp_path, filesystem=self._files)
        self._files.move(temp_path, path)


def read_folder_store(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current state of a store written by :class:`FolderStoreClient`."""
    versions = read_folder_versions(spark, folder)
    return latest_per_key(versions, OBJECT_KEY, OBJECT_VERSION).where(
        "embedding IS NOT NULL"
    )


def read_folder_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Read every object version written since its collection was last dropped. Tombstones have a null embedding."""
    if not exists(spark, f"{folder}/objects"):
        return create_local_dataframe(spark, [], OBJECT_SCHEMA)
    objects = spark.read.schema(f"{OBJECT_SCHEMA}, generation bigint").parquet(
        f"{folder}/objects"
    )
    if exists(spark, f"{folder}/dropped"):
        objects = objects.join(
            spark.read.parquet(f"{folder}/dropped"),
            ["collection_name", "generation"],
            "left_anti",
        )
    return objects.drop("generation")
