"""Chosen Path set similarity search (Christiani, Pagh and Sivertsen, ICDE 2018).

A run starts with all sets in one bucket. Each bucket samples a few MinHash signature positions and splits
into one child per token at those positions, so two sets collide with probability equal to their Jaccard
similarity. Sampling ``1 / threshold`` positions on average keeps a similar pair together on some path while
separating dissimilar pairs. Small buckets are compared by brute force, larger ones are split again, and runs
are repeated until the target recall is reached.

Only ids and signatures are shuffled. Tasks emit connected component labels rather than candidate pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.llm.batches import positions_in_groups
from passagelab.llm.components import (
    LABELS_SCHEMA,
    label_local_components,
    merge_labels,
)
from passagelab.llm.documents import materialize_summary
from passagelab.llm.shingle_sets import SIGNATURE_TOKENS, TOKEN_BYTES, signature_matrix
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize

# Counting bucket sizes requires a shuffle, so it is only done after this many splits.
_SPLITS_PER_STEP = 3
# Path depth assumed when planning the initial runs. More runs are added if the paths are deeper.
_EXPECTED_DEPTH = 9
# Splitting is no longer worthwhile once a bucket's sets collide nearly as often as similar sets would.
_DENSE_SHARE_OF_THRESHOLD = 0.9
# Fraction of the false negative budget allocated to comparing signatures instead of full sets.
_SIGNATURE_SHARE_OF_MISSES = 0.02


@dataclass(frozen=True)
class ChosenPathConfig:
    """Configuration for the Chosen Path search.

    Attributes:
        threshold: the minimum Jaccard similarity for two sets to count as similar.
        recall: the minimum probability of finding a pair that is exactly at the threshold and on the longest path.
            Recall is much higher for more similar pairs and for those that reach a small bucket early.
        bucket_size: the maximum number of sets to compare by brute force instead of splitting again.
    """

    threshold: float = 0.8
    recall: float = 0.999
    bucket_size: int = 250

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_size > 1
        ):
            raise ValueError(
                "threshold must be in (0, 1], recall in (0, 1) and bucket_size at least 2"
            )

    @property
    def min_agreement(self) -> int:
        """The minimum number of matching signature tokens for two sets to be a candidate pair."""
        max_miss_rate = _SIGNATURE_SHARE_OF_MISSES * (1 - self.recall)
        return int(np.searchsorted(np.cumsum(self._agreement_chances()), max_miss_rate))

    def recall_of(self, depths: Sequence[int]) -> float:
        """Return the probability that runs of the given depths find a pair exactly at the similarity threshold."""
        agreement = np.arange(SIGNATURE_TOKENS + 1) / SIGNATURE_TOKENS
        p_extra_branch, n_branches = math.modf(1 / self.threshold)
        p_survival = [np.ones_like(agreement)]
        for _ in range(max(depths, default=0)):
            p_branch_miss = 1 - agreement * p_survival[-1]
            p_survival.append(
                1
                - p_branch_miss**n_branches
                * (1 - p_extra_branch + p_extra_branch * p_branch_miss)
            )
        p_miss = math.prod(
            (1 - p_survival[depth] for depth in depths), start=p_survival[0]
        )
        return float(
            (self._agreement_chances() * (1 - p_miss))[self.min_agreement :].sum()
        )

    def _agreement_chances(self) -> np.ndarray:
        n, p = SIGNATURE_TOKENS, self.threshold
        return np.array(
            [math.comb(n, k) * p**k * (1.0 - p) ** (n - k) for k in range(n + 1)]
        )


def find_candidate_groups(sets: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Assign a shared ``label`` to sets connected by candidate pairs, given each set's ``node`` and ``signature``.

    Sets with no candidate match are omitted.
    """
    depths: list[int] = []
    label_dfs: list[DataFrame] = []
    while search.recall_of(depths) < search.recall:
        expected_depth = max([_EXPECTED_DEPTH, *depths])
        n_runs = next(
            n
            for n in count(1)
            if search.recall_of(depths + n * [expected_depth]) >= search.recall
        )
        run_labels, depth = _run_searches(
            sets, range(len(depths), len(depths) + n_runs), search
        )
        label_dfs.append(run_labels)
        depths += n_runs * [depth]
    return merge_labels(reduce(DataFrame.unionByName, label_dfs))


def _run_searches(
    sets: DataFrame, runs: range, search: ChosenPathConfig
) -> tuple[DataFrame, int]:
    """Execute the given runs in parallel and return their labels and maximum path depth."""
    signatures = sets.select("node", "signature")
    is_small = F.col("size") <= search.bucket_size
    dense_ratio = (_DENSE_SHARE_OF_THRESHOLD * search.threshold) ** _SPLITS_PER_STEP
    is_dense = F.coalesce(
        F.col("size") >= F.col("parent_size") * dense_ratio, F.lit(False)
    )

    root_paths = F.explode(F.lit(list(runs)).cast("array<bigint>"))
    frontier = signatures.select(
        "*", root_paths.alias("path"), F.lit(None).cast("bigint").alias("parent_size")
    )
    step_dfs = []
    while True:
        step_dfs.append(_next_candidate_buckets(frontier, search))
        oversized = step_dfs[-1].where(~is_small & ~is_dense)
        if oversized.isEmpty():
            break
        frontier = oversized.select(
            "node", "path", F.col("size").alias("parent_size")
        ).join(signatures, "node")

    members = reduce(DataFrame.unionByName, step_dfs)
    # Large, dense buckets barely shrink when split, so pass each on as one group for exact blockwise comparison.
    dense_labels = members.where(~is_small & is_dense).select("node", "label")
    return _compare_within_buckets(
        members.where(is_small), signatures, search
    ).unionByName(dense_labels), _SPLITS_PER_STEP * len(step_dfs)


def _next_candidate_buckets(members: DataFrame, search: ChosenPathConfig) -> DataFrame:
    """Run one step of splits, drop singleton buckets, and add each bucket's ``size`` and ``label`` to its members."""
    for _ in range(_SPLITS_PER_STEP):
        members = _split_buckets(members, search.threshold)
    members = members.drop("signature")
    buckets = members.groupBy("path").agg(
        F.count("*").alias("size"), F.min("node").alias("label")
    )
    non_singletons = materialize_summary(buckets.where("size > 1"), "bucket-sizes")
    return materialize(
        skew_join(
            members, non_singletons, "path", sizes=non_singletons.select("path", "size")
        ),
        "buckets",
    )


def _split_buckets(members: DataFrame, threshold: float) -> DataFrame:
    """Assign each set to its child buckets. Sampling is based on hashes of the path, so tasks need no coordination."""
    uniform = F.shiftrightunsigned(F.xxhash64("path"), 11) / 2**53
    n_branches = F.floor(uniform + 1 / threshold).cast("int")
    position = F.pmod(F.xxhash64("path", "branch"), F.lit(SIGNATURE_TOKENS)).cast("int")
    token = F.substring("signature", position * TOKEN_BYTES + 1, TOKEN_BYTES)
    branched = members.withColumn("branch", F.explode(F.sequence(F.lit(1), n_branches)))
    return branched.withColumn("path", F.xxhash64("path", "branch", token)).drop(
        "branch"
    )


def _compare_within_buckets(
    members: DataFrame, signatures: DataFrame, search: ChosenPathConfig
) -> DataFrame:
    # Similar sets produce identical buckets on many paths, so deduplicate buckets by membership before comparing.
    bucket_nodes = members.groupBy("path").agg(
        F.sort_array(F.collect_list("node")).alias("nodes")
    )
    distinct_buckets = bucket_nodes.groupBy("nodes").agg(F.min("path").alias("path"))
    buckets = (
        distinct_buckets.select("path", F.explode("nodes").alias("node"))
        .join(signatures, "node")
        .groupBy("path")
        .agg(F.collect_list(F.struct("node", "signature")).alias("sets"))
    )
    # Labels depend on which buckets share a batch. A total order keeps batches deterministic across task retries.
    compare = partial(_compare_signatures, min_agreement=search.min_agreement)
    return buckets.sortWithinPartitions("path").mapInArrow(compare, LABELS_SCHEMA)


def _compare_signatures(
    batches: Iterable[pa.RecordBatch], min_agreement: int
) -> Iterator[pa.RecordBatch]:
    """Compare signatures pairwise within each bucket, by increasing row offset, and yield component labels."""
    for batch in batches:
        sets = batch["sets"].flatten()
        nodes = sets.field("node").to_numpy()
        signatures = signature_matrix(sets.field("signature"))
        bucket_positions = positions_in_groups(batch["sets"].value_lengths().to_numpy())
        labels = np.arange(len(nodes))
        for offset in range(1, bucket_positions.max(initial=0) + 1):
            indices = np.flatnonzero(bucket_positions >= offset)
            indices = indices[labels[indices] != labels[indices - offset]]
            indices = indices[
                (signatures[indices] == signatures[indices - offset]).sum(axis=1)
                >= min_agreement
            ]
            merged = label_local_components(labels[indices], labels[indices - offset])
            label_map = np.arange(len(nodes))
            label_map[merged["node"].to_numpy()] = merged["label"].to_numpy()
            labels = label_map[labels]
        is_linked = labels != np.arange(len(nodes))
        yield label_local_components(nodes[is_linked], nodes[labels[is_linked]])
