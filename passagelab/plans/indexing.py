"""Build a collection from documents and refresh it incrementally."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.operators.changes import get_latest_changes
from passagelab.operators.chunking import Chunking, split_documents
from passagelab.operators.columns import as_documents
from passagelab.operators.dictionaries import WeightedHashedEmbedder, fit_idf_weights
from passagelab.operators.embedding import Embedder, HashedEmbedder, embed_with_cache
from passagelab.sources.buckets import BucketSpec
from passagelab.sources.collections import Collection
from passagelab.sources.parquet import fingerprint_files, read_documents
from passagelab.sources.scratch import materialize
from passagelab.sources.stages import Stages
from passagelab.sources.versioned import Properties, VersionedTable, keep

INDEX_STAGES = ("load", "chunk", "embed")
STORE_STEP = "store"


@dataclass(frozen=True)
class DocumentSource:
    """A Parquet document source; see :func:`read_documents`."""

    path: str
    id_column: str | None = "doc_id"
    text_column: str = "text"
    limit: int | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the documents into ``id`` and ``text`` columns."""
        return read_documents(
            spark, self.path, self.id_column, self.text_column, self.limit
        )


def chunk_and_embed(
    documents: DataFrame,
    chunking: Chunking = Chunking(),
    embedder: Embedder = HashedEmbedder(),
) -> DataFrame:
    """Chunk and embed documents, returning ``id``, ``original_document_id``, ``text`` and ``embedding``."""
    return embedder.embed(_chunk_documents(documents, chunking))


def build_collection(
    documents: DataFrame,
    collection: Collection,
    chunking: Chunking = Chunking(),
    embedder: Embedder = HashedEmbedder(),
    properties: Properties | None = None,
) -> DataFrame:
    """Chunk, embed and write documents in one pass without a shuffle, and return the stored collection."""
    metadata = {**(properties or {}), "chunking": asdict(chunking)}
    return collection.write(
        chunk_and_embed(documents, chunking, embedder), embedder, metadata
    )


def build_refreshable_collection(
    documents: DataFrame,
    collection: Collection,
    expected_bytes: int,
    chunking: Chunking = Chunking(),
    embedder: Embedder = HashedEmbedder(),
) -> DataFrame:
    """Build a collection like :func:`build_collection`, bucketed by document to avoid a rewrite on the first refresh.

    Documents are shuffled before chunking so that the embeddings do not have to be shuffled later.
    """
    buckets = BucketSpec.for_size(
        documents.sparkSession, collection.by_document.key, expected_bytes
    )
    chunks = chunk_and_embed(
        buckets._replace(key=["id"]).deal(documents), chunking, embedder
    )
    return collection.write(
        chunks, embedder, {"chunking": asdict(chunking)}, buckets=buckets
    )


def build_idf_weighted_collection(
    documents: DataFrame, collection: Collection, chunking: Chunking = Chunking()
) -> WeightedHashedEmbedder:
    """Fit IDF weights on the chunks, build the collection with them, and return the embedder to use for questions.

    The weights are stored alongside the collection so that :func:`load_idf_embedder` can reload them.
    """
    weights_dir = f"weights-{collection.table.version + 1}"
    weights = keep(
        fit_idf_weights(_chunk_documents(documents, chunking)),
        f"{collection.table.path}/{weights_dir}",
    )
    embedder = WeightedHashedEmbedder(weights)
    build_collection(
        documents, collection, chunking, embedder, {"weights": weights_dir}
    )
    return embedder


def load_idf_embedder(collection: Collection) -> WeightedHashedEmbedder:
    """Load the embedder that :func:`build_idf_weighted_collection` used to build the collection."""
    table = collection.table
    metadata = collection.properties
    weights = VersionedTable(table.spark, f"{table.path}/{metadata['weights']}").read()
    return WeightedHashedEmbedder(weights, metadata["dimension"])


def build_collection_in_stages(
    source: DocumentSource,
    stages: Stages,
    collection: Collection,
    chunking: Chunking = Chunking(),
    embedder: Embedder = HashedEmbedder(),
    stop_after: str | None = None,
) -> DataFrame:
    """Build a collection like :func:`build_collection`, checkpointing each stage so that a restart can resume.

    A stage is reused if it already completed with the same arguments and input. Returns the collection, or
    the output of the stage named by ``stop_after``.
    """
    unknown_steps = {stop_after, *stages.no_reuse} - {None, *INDEX_STAGES, STORE_STEP}
    if unknown_steps:
        raise ValueError(f"Indexing has no steps named {sorted(unknown_steps)}")
    steps = {
        "load": (asdict(source), lambda: source.read(stages.spark)),
        "chunk": (
            asdict(chunking),
            lambda: _chunk_documents(stages.read("load"), chunking),
        ),
        "embed": (
            [embedder.name, embedder.dimension],
            lambda: embedder.embed(stages.read("chunk")),
        ),
    }
    upstream = fingerprint_files(stages.spark, source.path)
    for stage, (arguments, compute) in steps.items():
        stage_output = stages.reuse_or_keep(
            stage, {"arguments": arguments, "upstream": upstream}, compute
        )
        if stage == stop_after:
            return stage_output
        upstream = stages.identity(stage)

    inputs = {"upstream": upstream}
    if stages.can_reuse(STORE_STEP, collection.properties.get("inputs"), inputs):
        return collection.read()
    return collection.write(
        stage_output, embedder, {"chunking": asdict(chunking), "inputs": inputs}
    )


def refresh_collection(
    collection: Collection, changes: DataFrame, embedder: Embedder = HashedEmbedder()
) -> DataFrame:
    """Merge a change log into a collection, using the collection's existing chunking config.

    Only changed documents are chunked and written, and only texts not already in the collection are embedded.
    Returns the refreshed collection with a ``reused`` column, which is false for newly computed embeddings.

    The collection is bucketed by document (on the first refresh, if needed), so the merge never shuffles it.
    """
    collection.check(embedder)
    collection.by_document.ensure_buckets()
    existing = collection.read()
    chunking = Chunking(**collection.properties["chunking"])
    changed = materialize(
        as_documents(get_latest_changes(changes)), "changed-documents"
    )
    chunks = embed_with_cache(
        materialize(_chunk_documents(changed, chunking), "changed-chunks"),
        existing,
        embedder,
    )
    collection.replace_documents(changed, chunks.drop("reused"), embedder)
    changed_ids = changed.select(F.col("id").alias("original_document_id"))
    unchanged = existing.join(changed_ids, "original_document_id", "left_anti")
    return unchanged.select(*existing.columns, F.lit(True).alias("reused")).unionByName(
        chunks
    )


def _chunk_documents(documents: DataFrame, chunking: Chunking) -> DataFrame:
    return split_documents(documents, chunking).drop("chunk_index")
