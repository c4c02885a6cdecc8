"""Distributed connected components, computed by merging the labels of task-local subgraphs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.llm.documents import materialize_summary
from passagelab.operators.hot_keys import skew_join

LABELS_SCHEMA = "node bigint, label bigint"


def label_local_components(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Return each ``node`` of an edge list in ascending order, with its component's minimum node id as ``label``."""
    nodes, edges = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    return pa.record_batch({"node": nodes, "label": nodes[roots]})


def merge_labels(labels: DataFrame, depth: int = 0) -> DataFrame:
    """Merge local labels into one row per ``node``, with a single ``label`` per connected component.

    The input is the output of :func:`label_local_components` from any number of tasks. Conflicting labels for a
    node are connected by edges, forming a smaller graph of labels that is solved recursively.
    Its edges are partitioned by an endpoint chosen pseudorandomly at each level, so even a long chain shrinks by a
    constant fraction per level. A task emits at most one label per node per batch, which limits skew from
    high-degree nodes.
    """
    label_sets = materialize_summary(
        labels.groupBy("node").agg(F.collect_set("label").alias("labels")), "labels"
    )
    min_labels = label_sets.select("node", F.array_min("labels").alias("label"))
    conflicts = label_sets.where(F.array_size("labels") > 1)
    if conflicts.isEmpty():
        return min_labels

    edges = conflicts.select(
        F.array_min("labels").alias("a"), F.explode("labels").alias("b")
    ).where("a <> b")
    keyed_edges = edges.withColumn(
        "end", F.greatest(*(F.xxhash64(endpoint, F.lit(depth)) for endpoint in "ab"))
    )
    # Labels depend on which edges share a batch. A total order keeps batches deterministic across task retries.
    contracted = (
        keyed_edges.hint("rebalance", "end")
        .sortWithinPartitions("end", "a", "b")
        .mapInArrow(_label_batches, LABELS_SCHEMA)
    )
    label_map = merge_labels(contracted, depth + 1).toDF("label", "merged")
    return skew_join(min_labels, label_map, "label", "left").select(
        "node", F.coalesce("merged", "label").alias("label")
    )


def _label_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        label_local_components(batch["a"].to_numpy(), batch["b"].to_numpy())
        for batch in batches
    )
