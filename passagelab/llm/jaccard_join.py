"""Self-join a corpus on the Jaccard similarity of word shingles and cluster the near-duplicates.

1. Compute a MinHash sketch of every text in one pass. Texts with identical shingles collapse into a single set.
2. Use Chosen Path search to group the sets that are likely to be similar.
3. Fetch only the texts in these candidate groups and verify every link against the full shingle sets.
   In a large group, texts that differ only in shingles unique to them, such as one template with many dates,
   share one representative. Groups that are still large are split into blocks, and each block pair is a task that
   counts links instead of listing them. With many blocks, a text is replicated only to those that could hold a match.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.functions.scalars import coalesce_zero
from passagelab.llm.batches import map_texts
from passagelab.llm.chosen_path import ChosenPathConfig, find_candidate_groups
from passagelab.llm.components import (
    LABELS_SCHEMA,
    label_local_components,
    merge_labels,
)
from passagelab.llm.documents import (
    selective_join,
    materialize_summary,
    filter_to_selected_rows,
    row_key,
)
from passagelab.llm.partner_blocks import find_partner_blocks
from passagelab.llm.shingle_sets import (
    SKETCH_SCHEMA,
    jaccard_matrix,
    compute_shingle_sets,
    compute_minhash_sketches,
)
from passagelab.llm.variants import find_variants
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize


@dataclass(frozen=True)
class JaccardJoin:
    """Configuration for the Jaccard similarity join.

    Attributes:
        shingle_words: number of words per shingle. Text is lowercased and split on whitespace.
        search: similarity threshold and recall of the candidate search.
        block_shingles: approximate number of shingles per block in the exact comparison.
        block_sets: approximate maximum number of sets per block.
        unfiltered_blocks: for groups with up to this many blocks, replicating each text to every block is cheaper
            than pruning blocks. None of the three block settings affects the result.
    """

    shingle_words: int = 5
    search: ChosenPathConfig = ChosenPathConfig()
    block_shingles: int = 1 << 20
    block_sets: int = 1024
    unfiltered_blocks: int = 16


def link_near_copies(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id``, ``class_size`` and ``n_links``, its number of near-duplicates.

    A class is a connected component of the similarity graph, identified by its lowest ``doc_id``. There are no
    false positives, and the false negative rate is bounded by the search's recall. The result is independent
    of the input partitioning.

    A text shorter than one shingle matches only texts with the same words, so null, empty and blank texts
    form one class. Duplicate rows are linked like any other duplicates. ``class_id`` is null only if every id
    in the class is null. Other columns are ignored.
    """
    sketches, sets = _distinct_sets(docs, join)
    clustered = _cluster_sets(docs, sets, join)
    clusters = clustered.groupBy("label").agg(
        F.min("row").alias("first"), F.sum("copies").alias("class_size")
    )
    clusters = materialize_summary(clusters, "classes")
    assignments = skew_join(
        clustered, clusters, "label", sizes=clusters.select("label", "class_size")
    ).select(
        "set_digest", F.col("first.doc_id").alias("class_id"), "class_size", "n_links"
    )
    rows = sketches.select("row.doc_id", "set_digest")
    return skew_join(
        rows, assignments, "set_digest", sizes=sets.select("set_digest", "copies")
    ).drop("set_digest")


def drop_near_copies(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Keep exactly one row per :func:`link_near_copies` class, the one with the lowest id, with all its columns."""
    sketches, sets = _distinct_sets(docs, join)
    return filter_to_selected_rows(
        docs,
        sketches,
        _cluster_sets(docs, sets, join).groupBy("label").agg(F.min("row").alias("row")),
    )


def find_similar_pairs(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return each similar pair once, as ``doc_id``, ``other_id`` and ``similarity``.

    Rows with identical shingles are represented by their lowest id. A group of n near-duplicates can still yield
    up to n^2 / 2 pairs, so prefer :func:`link_near_copies` for a corpus with large groups.
    """
    _, sets = _distinct_sets(docs, join)

    def list_links(
        members: pa.Table, left: np.ndarray, right: np.ndarray, similarities: np.ndarray
    ) -> pa.Table:
        return pa.table(
            {
                "a": members["node"].take(left),
                "b": members["node"].take(right),
                "similarity": similarities,
            }
        )

    links = _compare_exactly(
        _find_candidates(docs, sets, join),
        join,
        list_links,
        "a bigint, b bigint, similarity double",
    )
    for side in "ab":
        links = links.join(
            sets.select(F.col("node").alias(side), F.col("row").alias(f"row_{side}")),
            side,
        )
    first = F.least("row_a", "row_b")
    second = F.greatest("row_a", "row_b")
    return links.select(
        first["doc_id"].alias("doc_id"),
        second["doc_id"].alias("other_id"),
        "similarity",
    )


def _distinct_sets(docs: DataFrame, join: JaccardJoin) -> tuple[DataFrame, DataFrame]:
    """Return the per-row sketches and the distinct sets, each with its first ``row``, ``copies`` and ``node`` id."""
    sketch_col = map_texts(
        lambda texts: compute_minhash_sketches(texts, join.shingle_words), SKETCH_SCHEMA
    )
    rows = docs.select(row_key().alias("row"), sketch_col.alias("set"))
    sketches = materialize(rows.select("row", "set.*"), "sketches")
    sets = sketches.groupBy("set_digest", "n_shingles", "signature").agg(
        F.min("row").alias("row"), F.count("*").alias("copies")
    )
    return sketches, materialize_summary(
        sets.withColumn("node", F.monotonically_increasing_id()), "sets"
    )


def _cluster_sets(docs: DataFrame, sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return every set with its cluster ``label`` and its per-row link count, ``n_links``."""
    link_counts = _compute_links(_find_candidates(docs, sets, join), join)
    totals = link_counts.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked = merge_labels(link_counts.select("node", "label")).join(totals, "node")
    clustered = sets.join(linked, "node", "left").select(
        "set_digest",
        "row",
        "copies",
        F.coalesce("label", "node").alias("label"),
        (coalesce_zero("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    return materialize_summary(clustered, "classed-sets")


def _find_candidates(docs: DataFrame, sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return the sets that may have a match, each with its group ``label`` and a representative text."""
    members = sets.drop("set_digest", "signature").join(
        find_candidate_groups(sets, join.search), "node"
    )
    texts = selective_join(
        docs.select(row_key().alias("row"), "text"),
        materialize_summary(members, "groups"),
        "row",
    )
    return materialize(texts.drop("row").distinct(), "candidates")


def _compute_links(candidates: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return ``node``, ``label`` and partial ``n_links`` to sum per node. A node's labels are all in its cluster."""
    counts_schema = f"{LABELS_SCHEMA}, n_links bigint"
    large_groups = _block_counts(candidates, join).where("n_blocks > 1")
    if large_groups.isEmpty():
        return materialize(
            _compare_exactly(candidates, join, _count_links, counts_schema), "links"
        )

    variants = find_variants(
        _with_block_counts(candidates, large_groups, join), join.shingle_words
    )
    representatives = (
        candidates.join(variants.select("node", "model", "n_rows"), "node", "left")
        .where(F.col("node") == F.coalesce("model", "node"))
        .select(
            "label",
            "node",
            "n_shingles",
            F.coalesce("n_rows", "copies").alias("copies"),
            "text",
        )
    )
    link_counts = materialize(
        _compare_exactly(representatives, join, _count_links, counts_schema), "links"
    )

    # A variant inherits the links of its representative ("model") and links to its siblings if they meet the threshold.
    inherited = link_counts.groupBy(F.col("node").alias("model")).agg(
        F.sum("n_links").alias("n_inherited")
    )
    n_siblings = F.when(
        F.col("similarity") >= join.search.threshold, F.col("n_rows") - F.col("copies")
    )
    n_links = coalesce_zero(n_siblings) + coalesce_zero(
        F.when(F.col("node") != F.col("model"), F.col("n_inherited"))
    )
    linked = skew_join(
        variants, materialize_summary(inherited, "model-links"), "model", "left"
    )
    linked = linked.where(F.isnotnull("n_inherited") | n_siblings.isNotNull())
    return link_counts.unionByName(
        linked.select("node", F.col("model").alias("label"), n_links.alias("n_links"))
    )


def _block_counts(candidates: DataFrame, join: JaccardJoin) -> DataFrame:
    weight = F.greatest(
        F.col("n_shingles") / join.block_shingles, F.lit(1 / join.block_sets)
    )
    return materialize_summary(
        candidates.groupBy("label").agg(F.ceil(F.sum(weight)).alias("n_blocks")),
        "candidate-blocks",
    )


def _with_block_counts(
    candidates: DataFrame, counts: DataFrame, join: JaccardJoin
) -> DataFrame:
    return skew_join(
        candidates,
        counts,
        "label",
        sizes=counts.select("label", F.col("n_blocks") * join.block_sets),
    )


def _replicate_to_block_pairs(candidates: DataFrame, join: JaccardJoin) -> DataFrame:
    """Assign each candidate a ``block`` and replicate it to every (``low``, ``high``) block pair that needs it."""
    counts = _block_counts(candidates, join)
    assigned = _with_block_counts(candidates, counts, join).withColumn(
        "block", F.pmod(F.xxhash64("node"), "n_blocks")
    )
    needs_pruning = F.col("n_blocks") > join.unfiltered_blocks
    routed = assigned.where(~needs_pruning).withColumn(
        "partners", F.sequence(F.lit(0), F.col("n_blocks") - 1)
    )
    if not counts.where(needs_pruning).isEmpty():
        partners = find_partner_blocks(
            assigned.where(needs_pruning), join.shingle_words, join.search.threshold
        )
        routed = routed.unionByName(
            assigned.where(needs_pruning).join(partners, "node")
        )
    replicated = routed.withColumn("partner", F.explode("partners")).drop("partners")
    return replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _compare_exactly(
    candidates: DataFrame,
    join: JaccardJoin,
    report: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Compare each block pair exactly and apply ``report`` to its members, link endpoints and similarities."""

    def compare_blocks(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("block")
        is_same_block = block_pair["low"][0] == block_pair["high"][0]
        high_start = int(
            np.searchsorted(
                block_pair["block"].to_numpy(), block_pair["high"][0].as_py()
            )
        )
        shingles = compute_shingle_sets(
            block_pair["text"].combine_chunks(), join.shingle_words
        )
        similarities = jaccard_matrix(
            shingles,
            slice(None if is_same_block else high_start),
            slice(high_start, None),
        )
        is_link = similarities >= join.search.threshold
        left, right = np.nonzero(np.triu(is_link, 1) if is_same_block else is_link)
        return report(block_pair, left, high_start + right, similarities[left, right])

    return (
        _replicate_to_block_pairs(candidates, join)
        .groupBy("label", "low", "high")
        .applyInArrow(compare_blocks, schema)
    )


def _count_links(
    members: pa.Table, left: np.ndarray, right: np.ndarray, _: np.ndarray
) -> pa.Table:
    copies = members["copies"].to_numpy()
    n_links = np.bincount(left, copies[right], len(copies)) + np.bincount(
        right, copies[left], len(copies)
    )
    linked, labels = (
        column.to_numpy() for column in label_local_components(left, right).columns
    )
    nodes = members["node"].to_numpy()
    return pa.table(
        {
            "node": nodes[linked],
            "label": nodes[labels],
            "n_links": n_links[linked].astype(np.int64),
        }
    )
