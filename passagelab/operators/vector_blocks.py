"""Nearest-neighbour search between a block of queries and a block of objects within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from passagelab.functions.matrices import (
    run_starts,
    to_normalized_matrix,
    valid_vector_mask,
)
from passagelab.functions.scalars import COMPARED_DECIMALS
from passagelab.operators.blocks import GROUP

# A query with a list of probed cells is compared only with objects in those cells.
CELL = "cell"
PROBED_CELLS = "probed_cells"
# Upper bound on the hit distance for a query with probed cells.
BOUND = "_bound"

_QUERIES_PER_MATMUL = 128
_SIMILARITIES_PER_MATMUL = 1 << 20
_QUERIES_PER_BATCH = 8192
_HITS_PER_BATCH = 4096
# Above this many queries, the relative cost of detecting duplicate object vectors is negligible.
_MIN_QUERIES_FOR_PRUNING = 256
_DISTANCE_UNITS = 10**COMPARED_DECIMALS


class Hits(NamedTuple):
    """Parallel arrays holding each hit's query index, object index and fixed-point integer distance."""

    queries: np.ndarray
    objects: np.ndarray
    distances: np.ndarray


class VectorBlock:
    """A block's rows with a valid ``embedding``, sorted by group and ``order``. Vectors in a group share a dimension.

    ``positions`` holds each row's index in the original block. If ``sorts_vectors`` is false, ``rows`` omits
    ``embedding``: the vectors keep their original order and are copied only on demand.
    """

    def __init__(
        self, rows: pa.Table, order: Sequence[str], sorts_vectors: bool = True
    ) -> None:
        positions = pc.sort_indices(
            rows, [(column, "ascending") for column in (GROUP, *order)]
        ).to_numpy()
        self.positions = positions[valid_vector_mask(rows["embedding"])[positions]]
        self.rows = (rows if sorts_vectors else rows.drop_columns("embedding")).take(
            self.positions
        )
        self._unsorted = (
            None
            if sorts_vectors
            else rows.select(["embedding"]).combine_chunks()["embedding"]
        )
        self.groups = group_spans(self.rows)

    def unit_vectors(self, span: slice) -> np.ndarray:
        """Return the L2-normalised vectors in ``span``, which must lie within one group."""
        if self._unsorted is None:
            return to_normalized_matrix(self.rows["embedding"][span])
        return to_normalized_matrix(self._unsorted.take(self.positions[span]))


class QueryBlock(VectorBlock):
    """A block of queries that tracks each query's running top-k distances across object blocks."""

    def __init__(self, rows: pa.Table) -> None:
        super().__init__(rows, ["top_k"], sorts_vectors=False)
        # Sorted keys of the best hits so far, each packing the query index and distance into one integer.
        self._best = np.empty(0, np.int64)

    def contenders(self, hits: Hits) -> Hits:
        """Update the running top-k and drop hits with at least ``top_k`` strictly nearer hits in earlier blocks."""
        top_k = self.rows["top_k"].to_numpy()
        keys = hits.queries << 32 | hits.distances
        n_nearer = np.searchsorted(self._best, keys) - np.searchsorted(
            self._best, hits.queries << 32
        )
        is_candidate = n_nearer < top_k[hits.queries]
        sorted_keys = np.sort(np.concatenate([self._best, keys[is_candidate]]))
        queries = sorted_keys >> 32
        self._best = sorted_keys[
            np.arange(len(sorted_keys)) - np.searchsorted(queries, queries)
            < top_k[queries]
        ]
        return Hits(*(column[is_candidate] for column in hits))


def group_spans(rows: pa.Table) -> dict[str, slice]:
    """Map each group to its slice of ``rows``, which must be sorted by group."""
    bounds = [*run_starts(_factorize(rows[GROUP])).tolist(), rows.num_rows]
    return {
        rows[GROUP][start].as_py(): slice(start, end)
        for start, end in zip(bounds, bounds[1:])
    }


def exact_hits(
    queries: np.ndarray,
    top_k: np.ndarray,
    candidates: np.ndarray,
    dedup_keys: np.ndarray,
) -> Iterator[Hits]:
    """Yield the exact nearest candidates, one per dedup key. Equal keys must be contiguous; ties break by position."""
    candidates_f32 = candidates.astype(np.float32)
    key_starts = run_starts(dedup_keys)
    batch_size = max(
        1, min(_QUERIES_PER_MATMUL, _SIMILARITIES_PER_MATMUL // len(candidates))
    )
    for start in range(0, len(queries), batch_size):
        span = slice(start, start + batch_size)
        k = min(int(top_k[span].max()), len(key_starts))
        shortlist = prune_candidates(
            queries[span].astype(np.float32), candidates_f32, key_starts, k
        )
        hits = rank_similarities(
            queries[span] @ candidates[shortlist].T, top_k[span], dedup_keys[shortlist]
        )
        yield Hits(start + hits.queries, shortlist[hits.objects], hits.distances)


def probed_hits(
    queries: np.ndarray,
    query_params: pa.Table,
    candidates: np.ndarray,
    cells: np.ndarray,
    dedup_keys: np.ndarray,
) -> Iterator[Hits]:
    """Yield each query's nearest candidates, one per dedup key, from the cells listed in ``query_params``."""
    indices_by_cell = dict(_positions_by_value(cells))
    top_k = query_params["top_k"].to_numpy()
    thresholds = similarity_thresholds(query_params)
    for start in range(0, len(queries), _QUERIES_PER_BATCH):
        probe_lists = query_params[PROBED_CELLS][
            start : start + _QUERIES_PER_BATCH
        ].combine_chunks()
        probe_to_query = start + np.repeat(
            np.arange(len(probe_lists)), probe_lists.value_lengths().to_numpy()
        )
        hit_batches = []
        for cell, probes in _positions_by_value(probe_lists.flatten().to_numpy()):
            if (object_indices := indices_by_cell.get(cell)) is not None:
                vectors = candidates[object_indices].T
                for query_indices in np.array_split(
                    probe_to_query[probes], 1 + len(probes) // _QUERIES_PER_MATMUL
                ):
                    similarities = queries[query_indices] @ vectors
                    matched = np.flatnonzero(
                        similarities.max(axis=1) >= thresholds[query_indices]
                    )
                    if len(matched):
                        hits = rank_similarities(
                            similarities[matched],
                            top_k[query_indices[matched]],
                            dedup_keys[object_indices],
                        )
                        hit_batches.append(
                            Hits(
                                query_indices[matched][hits.queries],
                                object_indices[hits.objects],
                                hits.distances,
                            )
                        )
        yield _top_k_hits(concatenate_hits(hit_batches), top_k, dedup_keys)


def similarity_thresholds(queries: pa.Table) -> np.ndarray:
    """Convert each query's distance ``BOUND`` to a minimum similarity, with a tolerance for rounding."""
    return 1 - queries[BOUND].to_numpy() - 2 / _DISTANCE_UNITS


def _top_k_hits(hits: Hits, top_k: np.ndarray, dedup_keys: np.ndarray) -> Hits:
    order = np.lexsort((hits.objects, hits.queries << 32 | hits.distances))
    order = order[
        np.sort(
            np.unique(
                hits.queries[order] << 32 | dedup_keys[hits.objects[order]],
                return_index=True,
            )[1]
        )
    ]
    sorted_queries = hits.queries[order]
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(sorted_queries, sorted_queries)
        < top_k[sorted_queries]
    ]
    return Hits(*(column[top_indices] for column in hits))


def nearest_in_block(
    queries: VectorBlock, objects: VectorBlock, one_per: str | None = None
) -> Iterator[Hits]:
    """Yield each query's ``top_k`` nearest objects within its group.

    Ties are broken by position in the object block. If ``one_per`` is set, the objects must be sorted
    by that column, and only the nearest object for each distinct value is ranked.
    """
    dedup_keys = (
        _factorize(objects.rows[one_per])
        if one_per
        else np.arange(objects.rows.num_rows)
    )
    top_k = queries.rows["top_k"].to_numpy()
    for group in objects.groups.keys() & queries.groups.keys():
        query_span = queries.groups[group]
        object_span = objects.groups[group]
        indices, candidates = np.arange(
            object_span.start, object_span.stop
        ), objects.unit_vectors(object_span)
        if query_span.stop - query_span.start > _MIN_QUERIES_FOR_PRUNING:
            retained_indices = _limit_duplicate_vectors(
                candidates, dedup_keys[object_span], top_k[query_span].max()
            )
            indices, candidates = (
                indices[retained_indices],
                candidates[retained_indices],
            )
        for start in range(query_span.start, query_span.stop, _QUERIES_PER_BATCH):
            batch = slice(start, min(start + _QUERIES_PER_BATCH, query_span.stop))
            if PROBED_CELLS in queries.rows.column_names:
                cells = objects.rows[CELL].take(indices).to_numpy()
                hit_batches = probed_hits(
                    queries.unit_vectors(batch),
                    queries.rows[batch],
                    candidates,
                    cells,
                    dedup_keys[indices],
                )
            else:
                hit_batches = exact_hits(
                    queries.unit_vectors(batch),
                    top_k[batch],
                    candidates,
                    dedup_keys[indices],
                )
            yield from (
                Hits(start + hits.queries, indices[hits.objects], hits.distances)
                for hits in hit_batches
            )


def take_unique_rows(
    rows: pa.Table, positions: np.ndarray
) -> tuple[pa.Table, np.ndarray]:
    """Return the rows at the distinct ``positions`` and each position's index among them. Copies no other rows."""
    is_selected = np.zeros(rows.num_rows, bool)
    is_selected[positions] = True
    return (
        rows.filter(is_selected).combine_chunks(),
        np.cumsum(is_selected)[positions] - 1,
    )


def hits_to_tables(
    hit_batches: Iterable[Hits], queries: pa.Table, objects: pa.Table
) -> Iterator[pa.Table]:
    """Convert hits to one or more tables with the query columns, object columns and ``distance``.

    Each hit repeats its object's columns, which may contain long texts, so hits are materialised in small batches.
    """
    for hits in chain([concatenate_hits([])], hit_batches):
        for start in range(0, max(1, len(hits.queries)), _HITS_PER_BATCH):
            batch = slice(start, start + _HITS_PER_BATCH)
            columns = [
                *queries.take(hits.queries[batch]).columns,
                *objects.take(hits.objects[batch]).columns,
            ]
            names = [*queries.column_names, *objects.column_names, "distance"]
            yield pa.table([*columns, hits.distances[batch] / _DISTANCE_UNITS], names)


def best_hits(
    hits: pa.Table,
    query: Sequence[str],
    tie_break: Sequence[str],
    one_per: str | None = None,
) -> pa.Table:
    """Return each query's ``top_k`` nearest hits from the materialised hits of multiple blocks."""
    # Sort only the key columns, since hits may contain long texts.
    sort_columns = list(dict.fromkeys([*query, "distance", *tie_break]))
    keys = (
        hits.select([*sort_columns, "top_k"])
        .append_column("_position", [np.arange(hits.num_rows)])
        .combine_chunks()
    )
    keys = keys.sort_by([(column, "ascending") for column in sort_columns])
    if one_per:
        keys = keys.take(_first_row_indices(keys, [*query, one_per]))
    starts = _first_row_indices(keys, query)
    ranks = np.arange(keys.num_rows) - np.repeat(
        starts, np.diff(starts, append=keys.num_rows)
    )
    is_top_k = np.zeros(hits.num_rows, bool)
    is_top_k[keys["_position"].to_numpy()] = ranks < keys["top_k"].to_numpy()
    return hits.filter(is_top_k).combine_chunks()


def concatenate_hits(hit_batches: Iterable[Hits]) -> Hits:
    """Concatenate zero or more batches of hits."""
    empty = np.empty(0, np.int64)
    return Hits(*map(np.concatenate, zip(Hits(empty, empty, empty), *hit_batches)))


def rank_similarities(
    similarities: np.ndarray, top_k: np.ndarray, dedup_keys: np.ndarray
) -> Hits:
    """Select the top-k hits from a similarity matrix. Packing distance and position avoids a second sort for ties."""
    n = len(dedup_keys)
    key_starts = run_starts(dedup_keys)
    k = min(int(top_k.max()), len(key_starts))
    sort_keys = np.rint((1 - similarities) * _DISTANCE_UNITS).astype(
        np.int64
    ) * n + np.arange(n)
    if len(key_starts) < n:
        sort_keys = np.minimum.reduceat(sort_keys, key_starts, axis=1)
    top_sort_keys = np.sort(np.partition(sort_keys, k - 1, axis=1)[:, :k], axis=1)
    rows, ranks = np.nonzero(np.arange(k) < top_k[:, None])
    distances, positions = np.divmod(top_sort_keys[rows, ranks], n)
    return Hits(rows, positions, distances)


def _factorize(column: pa.ChunkedArray) -> np.ndarray:
    """Encode a column as integer codes, with equal values sharing a code."""
    return column.combine_chunks().dictionary_encode().indices.to_numpy()


def _first_row_indices(rows: pa.Table, key_columns: Sequence[str]) -> np.ndarray:
    numbered = rows.select(list(key_columns)).append_column(
        "_number", [np.arange(rows.num_rows)]
    )
    first_rows = numbered.group_by(list(key_columns), use_threads=False).aggregate(
        [("_number", "min")]
    )
    return np.sort(first_rows["_number_min"].to_numpy())


def _positions_by_value(values: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    order = np.argsort(values, kind="stable")
    starts = run_starts(values[order])
    return zip(values[order][starts].tolist(), np.split(order, starts[1:]))


def prune_candidates(
    queries: np.ndarray, candidates: np.ndarray, key_starts: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of candidates that may be among any query's ``k`` nearest, using single precision.

    The best candidates of k segments are k distinct hits, so the k-th largest segment maximum is a lower bound
    on the k-th best similarity. Subtracting the worst-case rounding error ensures that no true hit is pruned.
    """
    segment_starts = key_starts[:: max(1, len(key_starts) // max(8 * k, 128))]
    similarities = queries @ candidates.T
    lower_bounds = np.partition(
        np.maximum.reduceat(similarities, segment_starts, axis=1), -k, axis=1
    )[:, -k]
    rounding_error = 2 * (queries.shape[1] + 4) * np.finfo(np.float32).eps
    return np.flatnonzero(
        (similarities >= (lower_bounds - rounding_error)[:, None]).any(axis=0)
    )


def _limit_duplicate_vectors(
    candidates: np.ndarray, dedup_keys: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each distinct vector's first ``k`` dedup keys. Later duplicates cannot reach the top k."""
    as_bytes = pa.Array.from_buffers(
        pa.binary(candidates[0].nbytes),
        len(candidates),
        [None, pa.py_buffer(candidates)],
    )
    vector_ids = as_bytes.dictionary_encode().indices.to_numpy().astype(np.int64)
    _, first_indices = np.unique((vector_ids << 32) | dedup_keys, return_index=True)
    duplicate_ranks = np.arange(len(first_indices)) - np.searchsorted(
        vector_ids[first_indices], vector_ids[first_indices]
    )
    return np.sort(first_indices[duplicate_ranks < k])
