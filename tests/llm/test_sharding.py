"""Test that shard lookup tables are balanced and stable, and that shard assignment needs no shuffle."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from passagelab.llm.sharding import (
    ShardTable,
    assign_shards,
    iter_slot_preferences,
    shard_sizes,
    write_shards,
)
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    documents,
    sort_rows,
    make_edge_case_rows,
    check_passthrough_and_collect,
)
from tests.support import get_physical_plan, rows_of

SHARD_TABLE = ShardTable.numbered(5, n_slots=503)


def test_slots_are_assigned_round_robin_by_shard_preference():
    preferences = {
        shard: list(iter_slot_preferences(shard, 503))
        for shard in sorted(set(SHARD_TABLE.owners))
    }
    assert all(sorted(order) == list(range(503)) for order in preferences.values())
    shard_by_slot = {}
    for i in range(503):
        shard = list(preferences)[i % 5]
        shard_by_slot[
            next(slot for slot in preferences[shard] if slot not in shard_by_slot)
        ] = shard
    assert SHARD_TABLE.owners == tuple(shard_by_slot[slot] for slot in range(503))


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(ShardTable.numbered(32).owners).values()) == {2048, 2049}
    assert Counter(ShardTable.weighted({"small": 1, "large": 3}, 401).owners) == {
        "small": 100,
        "large": 301,
    }


def test_adding_a_shard_reassigns_near_minimal_fraction_of_slots():
    assert (
        1 / 33 - 1e-4
        < ShardTable.numbered(32).share_moved(ShardTable.numbered(33))
        < 1 / 33 + 0.01
    )


@pytest.mark.parametrize(("n_shards", "n_slots"), [(0, 503), (5, 501), (6, 503)])
def test_rejects_zero_shards_and_non_prime_or_insufficient_slot_counts(
    n_shards, n_slots
):
    with pytest.raises(ValueError):
        ShardTable.numbered(n_shards, n_slots)


def test_edge_case_rows_are_assigned_by_key_only_without_shuffle(spark):
    sharded_df = assign_shards(
        make_documents_with_extra_columns(
            spark, make_edge_case_rows(), "slot", "SHARD"
        ),
        SHARD_TABLE,
    )
    rows = check_passthrough_and_collect(sharded_df, "doc_id", "text", "slot", "shard")
    assert [row[:2] for row in rows] == sort_rows(make_edge_case_rows())
    assert all(shard == SHARD_TABLE.owners[slot] for *_, slot, shard in rows)
    assert len({(doc_id, slot) for doc_id, _, slot, _ in rows}) == len(
        dict(make_edge_case_rows())
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        sharded_df
    ) and "hashpartitioning" not in get_physical_plan(sharded_df)


def test_write_shards_writes_each_row_once_and_does_not_overwrite(spark, folder):
    docs = documents(spark, [(doc_id, "é") for doc_id in range(5000)])
    written_df = write_shards(docs, SHARD_TABLE, f"{folder}/shards")
    assert rows_of(written_df) == rows_of(assign_shards(docs, SHARD_TABLE))
    assert len(list(Path(folder, "shards").glob("shard=*"))) == 5
    assert all(
        900 < n_docs < 1100 and n_bytes == 2 * n_docs
        for _, n_docs, n_bytes in rows_of(shard_sizes(written_df))
    )
    with pytest.raises(AnalysisException, match="exists"):
        write_shards(docs, SHARD_TABLE, f"{folder}/shards")
