"""Build, persist and search indexes over stored vectors."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from passagelab.functions.vectors import cosine_distance
from passagelab.learning.cells import IvfCells, fit_ivf_cells
from passagelab.learning.codes import Codebook, fit_codebook
from passagelab.learning.projection import fit_projection
from passagelab.operators.approximate import (
    ApproximateIndex,
    Probing,
    fit_approximate_index,
    measure_needs,
)
from passagelab.operators.blocks import GROUP, SizeLimits, join_group_stats
from passagelab.operators.cell_index import CellIndex
from passagelab.operators.code_search import nearest_codes
from passagelab.operators.hits import (
    SearchColumns,
    join_carried_columns,
    rank_hits,
    with_search_group,
    prepare_queries,
)
from passagelab.operators.quantiser import is_held_out, vector_hash
from passagelab.operators.search import nearest_neighbours
from passagelab.sources.collections import Collection
from passagelab.sources.results import write_results
from passagelab.sources.scratch import materialize
from passagelab.sources.versioned import Properties, VersionedTable, keep

_MAX_INT = 2**31 - 1
# Shortlist calibration: the number of queries searched both exactly and by code, and the maximum oversampling factor.
_MEASURED_QUERIES, _MAX_SURPLUS = 256, 64


def get_or_build_index(
    spark: SparkSession,
    folder: str,
    source: Properties,
    load_objects: Callable[[], DataFrame],
    columns: SearchColumns,
    model: str | None = None,
) -> ApproximateIndex:
    """Return the index in ``folder``, first fitting it on ``load_objects()`` unless it is up to date with ``source``.

    If only the source changed and the vectors come from the same named ``model``, the index is updated without refitting.
    """
    centroids, members, calibration = (
        VersionedTable(spark, f"{folder}/{x}")
        for x in ("centroids", "members", "needs")
    )

    def get_state() -> Properties:
        settings = {
            "within": list(columns.within),
            "object_id": columns.object_id,
            "model": model,
        }
        return {
            **source,
            **settings,
            "centroids": centroids.version,
            "members": members.version,
        }

    def load_index() -> ApproximateIndex:
        return ApproximateIndex(
            CellIndex(centroids.read(), members.read(), columns), calibration.read()
        )

    if calibration.properties != get_state():
        can_update = (
            model is not None and {**calibration.properties, **source} == get_state()
        )
        index = (
            load_index().updated(load_objects())
            if can_update
            else fit_approximate_index(load_objects(), columns)
        )
        members.replace(
            index.cells.members.hint("rebalance", "bucket"), partition_by=["bucket"]
        )
        centroids.replace(index.cells.centroids)
        calibration.replace(index.needs, get_state())
    return load_index()


def get_or_build_collection_index(
    collection: Collection, columns: SearchColumns = SearchColumns()
) -> ApproximateIndex:
    """Return a collection's stored approximate index, building it on first use and updating it after a refresh."""
    table = collection.table
    source = {"chunks": collection.state}
    model = collection.properties.get("embedder")
    return get_or_build_index(
        table.spark, f"{table.path}/cells", source, collection.read, columns, model
    )


def search_cells_exactly(
    queries: DataFrame, cells: CellIndex, top_k: int | Column, results_path: str
) -> DataFrame:
    """Return each query's exact nearest neighbours, and write the compared and total pair counts as CSV."""
    routes = cells.exact_routes(prepare_queries(queries, top_k, cells.columns))
    query_stats = routes.groupBy(GROUP).agg(
        F.count_distinct(*cells.columns.query).alias("n_queries"),
        F.sum("n_compared").alias("n_compared"),
    )
    costs = query_stats.join(
        cells.centroids.groupBy(GROUP).agg(F.sum("n_members").alias("n_members")), GROUP
    ).agg(
        F.sum("n_compared").alias("n_compared"),
        F.sum(F.col("n_queries") * F.col("n_members")).alias("n_pairs"),
    )
    write_results(
        costs.withColumn("compared_share", F.try_divide("n_compared", "n_pairs")),
        results_path,
    )
    return cells.search(routes)


def write_cell_index(
    vectors: DataFrame, output_dir: str, n_cells: int = 64
) -> DataFrame:
    """Write an IVF index: ``centroids``, and ``members`` partitioned by cell. Return the stored members."""
    spark = vectors.sparkSession
    cells = fit_ivf_cells(vectors, n_cells)
    keep(cells.to_frame(spark), f"{output_dir}/centroids")
    members = cells.assign(vectors).hint("rebalance", "cell")
    return VersionedTable(spark, f"{output_dir}/members").replace(
        members, partition_by=["cell"]
    )


def add_to_cell_index(
    vectors: DataFrame, index_dir: str, key: str = "object_id"
) -> DataFrame:
    """Append vectors whose ``key`` is not yet in the index to their nearest cells. Return all index members.

    The centroids and existing members are not rewritten, and partition pruning by cell still applies.
    """
    members = VersionedTable(vectors.sparkSession, f"{index_dir}/members")
    cells = IvfCells.from_frame(
        VersionedTable(vectors.sparkSession, f"{index_dir}/centroids").read()
    )
    new_vectors = vectors.join(members.read(), key, "left_anti")
    return members.append(cells.admit(new_vectors).hint("rebalance", "cell"))


def calibrate_cell_index(
    spark: SparkSession, index_dir: str, columns: SearchColumns
) -> None:
    """Write the ``calibration`` of a cell index: each collection's cell sizes and required probe counts."""
    cells = _load_cell_index(spark, index_dir, columns)
    keep(cells.centroids, f"{index_dir}/cell-sizes")
    keep(
        measure_needs(_with_calibration_queries(cells)),
        f"{index_dir}/calibration",
        _get_index_state(spark, index_dir, columns.within),
    )


def search_cells(
    queries: DataFrame,
    index_dir: str,
    top_k: int | Column,
    columns: SearchColumns,
    probing: Probing = Probing(),
) -> DataFrame:
    """Probe each query's nearest cells in a stored index, returning as many hits as an exact search would.

    Only the partitions of probed cells are read. However, if :func:`calibrate_cell_index` has not run since
    the members last changed, the search first calibrates itself with a full scan.
    """
    spark = queries.sparkSession
    calibration = VersionedTable(spark, f"{index_dir}/calibration")
    if calibration.properties == _get_index_state(spark, index_dir, columns.within):
        cells = _load_cell_index(
            spark,
            index_dir,
            columns,
            VersionedTable(spark, f"{index_dir}/cell-sizes").read(),
        )
        index = ApproximateIndex(cells, calibration.read())
    else:
        cells = _load_cell_index(spark, index_dir, columns)
        index = ApproximateIndex(
            cells, materialize(measure_needs(_with_calibration_queries(cells)), "needs")
        )
    return join_carried_columns(
        index.search(index.route(queries, top_k, probing)), cells.members, columns
    )


def _get_index_state(
    spark: SparkSession, index_dir: str, within: Sequence[str]
) -> Properties:
    return {
        "members": VersionedTable(spark, f"{index_dir}/members").version,
        "within": list(within),
    }


def _load_cell_index(
    spark: SparkSession,
    index_dir: str,
    columns: SearchColumns,
    centroids: DataFrame | None = None,
) -> CellIndex:
    members = (
        VersionedTable(spark, f"{index_dir}/members")
        .read()
        .withColumn("bucket", F.col("cell"))
    )
    members = with_search_group(members, columns.within)
    if centroids is None:
        centroid_vectors = (
            VersionedTable(spark, f"{index_dir}/centroids")
            .read()
            .selectExpr("cell", "centroid AS embedding")
        )
        cell_sizes = members.groupBy(GROUP, "cell", "bucket").agg(
            F.count("*").alias("n_members"),
            F.count_distinct(vector_hash()).alias("n_vectors"),
        )
        centroids = materialize(cell_sizes.join(centroid_vectors, "cell"), "cell-sizes")
    return CellIndex(centroids, members, columns)


def _with_calibration_queries(cells: CellIndex) -> CellIndex:
    """Flag a sample of members as calibration queries. The cells are large, so training leakage is negligible."""
    group_sizes = cells.centroids.groupBy(GROUP).agg(F.sum("n_vectors").alias("_size"))
    [members_with_size] = join_group_stats(
        [cells.members], materialize(group_sizes, "collection-sizes"), SizeLimits()
    )
    return replace(
        cells,
        members=members_with_size.withColumn(
            "is_held_out", is_held_out(F.col("_size"))
        ).drop("_size"),
    )


def write_codes(vectors: DataFrame, output_dir: str, code_bytes: int = 16) -> DataFrame:
    """Quantise vectors and write the ``codebook``, and ``codes`` with their ``distortion``. Return the decoded codes."""
    codebook = fit_codebook(vectors, code_bytes)
    keep(codebook.to_frame(vectors.sparkSession), f"{output_dir}/codebook")
    quantised = codebook.decode(codebook.encode(vectors)).withColumn(
        "distortion", cosine_distance("decoded", "embedding")
    )
    return codebook.decode(
        keep(quantised.drop("embedding", "decoded"), f"{output_dir}/codes")
    )


def search_codes(
    queries: DataFrame,
    index_dir: str,
    vectors: DataFrame,
    top_k: int | Column,
    columns: SearchColumns,
    recall: float = 0.98,
) -> DataFrame:
    """Shortlist objects by their stored codes, then rerank them by their full-precision vectors.

    The shortlist size is ``top_k`` times an oversampling factor, calibrated on a sample of the queries to reach
    ``recall``. Falls back to exact search if the codes are too coarse to reach it.
    """
    spark = queries.sparkSession
    join_keys = [*columns.within, columns.object_id]
    codebook = Codebook.from_frame(
        VersionedTable(spark, f"{index_dir}/codebook").read()
    )
    valid_queries = queries.select(
        *columns.query, "embedding", F.lit(top_k).alias("top_k")
    ).where("top_k > 0")
    valid_queries = materialize(
        valid_queries.where(F.array_size("embedding") == codebook.dimension), "queries"
    )

    def build_shortlist(query_df: DataFrame, factor: int) -> DataFrame:
        n_candidates = F.least(F.col("top_k").cast("bigint") * factor, F.lit(_MAX_INT))
        return nearest_codes(
            query_df,
            VersionedTable(spark, f"{index_dir}/codes").read(),
            codebook,
            n_candidates,
            columns,
        )

    sample = materialize(
        valid_queries.orderBy(F.xxhash64(*columns.query)).limit(_MEASURED_QUERIES),
        "measured-queries",
    )
    exact_hits = nearest_neighbours(
        sample, vectors, F.col("top_k"), replace(columns, carry=())
    ).drop("hit_rank")
    shortlist_ranks = exact_hits.join(
        build_shortlist(sample, _MAX_SURPLUS),
        [*columns.query, columns.object_id],
        "left",
    )
    required_factor = F.coalesce(
        _MAX_SURPLUS * (F.col("hit_rank") / F.col("top_k")), F.lit(math.inf)
    )
    oversampling_factor = (
        shortlist_ranks.agg(F.percentile_approx(required_factor, recall)).first()[0]
        or math.inf
    )
    if oversampling_factor == math.inf:
        return nearest_neighbours(valid_queries, vectors, F.col("top_k"), columns)

    shortlist = build_shortlist(valid_queries, math.ceil(oversampling_factor))
    rescored = (
        materialize(shortlist.select(*columns.query, columns.object_id), "shortlist")
        .join(vectors.select(*join_keys, F.col("embedding").alias("stored")), join_keys)
        .join(valid_queries, columns.query)
        .withColumn("distance", cosine_distance("embedding", "stored"))
    )
    return join_carried_columns(
        rank_hits(rescored, F.col("top_k"), columns), vectors, columns
    )


def write_reduced_vectors(
    vectors: DataFrame, output_dir: str, n_components: int = 16
) -> DataFrame:
    """Write the ``projection`` and the ``reduced`` vectors. Return the stored reduced vectors."""
    projection = fit_projection(vectors, n_components)
    keep(projection.to_frame(vectors.sparkSession), f"{output_dir}/projection")
    return keep(projection.project(vectors).drop("embedding"), f"{output_dir}/reduced")
