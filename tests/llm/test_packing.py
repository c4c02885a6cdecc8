"""Test that sequence packing follows the sum-of-squares heuristic, wastes little capacity and preserves all tokens."""

import math
import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from passagelab.llm import queries
from passagelab.llm.encoding import tokenizer_path
from passagelab.llm.packing import (
    Packing,
    build_sequences,
    pack_documents,
    pack_pieces,
    pack_sum_of_squares,
)
from passagelab.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    documents,
    generated_rows,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_tokens import library_encoder
from tests.support import data_dir, rows_of

TOKENIZER = tokenizer_path(queries.PACKING_TOKENIZER)
PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]
PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
)


def encode_with_eos(text):
    return [*library_encoder(queries.PACKING_TOKENIZER)(text or ""), 1]


def expected_pieces(rows, capacity):
    return sort_rows(
        (
            doc_id,
            start // capacity,
            start,
            len(piece),
            zlib.crc32(struct.pack(f"<{len(piece)}I", *piece)),
        )
        for doc_id, ids in ((doc_id, encode_with_eos(text)) for doc_id, text in rows)
        for start in range(0, len(ids), capacity)
        for piece in [ids[start : start + capacity]]
    )


def check_sequence_lengths(packed, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the token count of each."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(gaps):
        return sum(
            count**2
            for gap, count in Counter(gaps.values()).items()
            if gap >= min(lengths)
        )

    gaps = {}
    for length, sequence_id, offset in zip(lengths, *pack_sum_of_squares(lengths, 12)):
        candidates = [
            gaps | {candidate_id: gap - length}
            for candidate_id, gap in (gaps | {len(gaps): 12}).items()
            if gap >= length
        ]
        assert offset == 12 - gaps.get(sequence_id, 12)
        gaps[sequence_id] = 12 - offset - length
        assert gaps in candidates and sum_of_squares(gaps) == min(
            map(sum_of_squares, candidates)
        )


@pytest.mark.parametrize(
    ("n_pieces", "length", "n_sequences"), [(1000, 700, 200), (5000, 100, 125)]
)
def test_unfillable_gaps_do_not_create_extra_sequences(n_pieces, length, n_sequences):
    assert len(set(pack_sum_of_squares([length] * n_pieces, 4096)[0])) == n_sequences


def test_job_matches_reference_tokenizer_with_near_optimal_sequence_count(spark):
    packed = queries.pack_sequences(spark, data_dir("sf0.01"))
    assert rows_of(packed, *PIECE_COLUMNS) == expected_pieces(
        generated_rows("sf0.01"), 4096
    )
    sequence_lengths = check_sequence_lengths(packed, 4096)
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 4096)


def test_preserves_all_tokens_for_edge_cases_and_boundary_lengths(spark):
    rows = [*make_edge_case_rows(), *((n, "cat " * n) for n in (62, 63, 64, 127))]
    config = Packing(capacity=64, pool_pieces=1000)
    packed = pack_documents(
        make_documents_with_extra_columns(spark, rows, "piece", "offset"),
        TOKENIZER,
        config,
    )
    assert packed.columns == [*PIECE_COLUMNS, "sequence_id", "offset"]
    assert rows_of(packed, *PIECE_COLUMNS) == expected_pieces(rows, 64)
    check_sequence_lengths(packed, 64)


def test_multi_pool_packing_is_efficient_and_independent_of_partitioning(spark):
    rng = random.Random(1)
    lengths = [min(256, 1 + int(rng.expovariate(1 / 60))) for _ in range(8000)]
    pieces = create_local_dataframe(
        spark, [(n, 0, 0, length, n) for n, length in enumerate(lengths)], PIECES_SCHEMA
    )
    packed = [
        pack_pieces(pieces.repartition(n), Packing(256, pool_pieces=2000))
        for n in (1, 7)
    ]
    assert rows_of(packed[0]) == rows_of(packed[1])
    sequence_lengths = check_sequence_lengths(packed[0], 256)
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 256


def test_identical_pieces_are_balanced_across_pools(spark):
    packed = pack_pieces(
        create_local_dataframe(spark, [(1, 0, 0, 3, 9)] * 1000, PIECES_SCHEMA),
        Packing(10, pool_pieces=100),
    )
    pool_sizes = Counter(
        sequence_id % 10 for (sequence_id,) in rows_of(packed, "sequence_id")
    )
    assert sum(pool_sizes.values()) == 1000 and max(pool_sizes.values()) < 150


def test_build_sequences_preserves_all_pieces(spark):
    rows = [(n % 20, generate_text(n % 20, n % 20)) for n in range(30)] + [(None, None)]
    sequences = build_sequences(
        documents(spark, rows), TOKENIZER, Packing(16)
    ).collect()
    actual = [
        row.ids[start:end]
        for row in sequences
        for start, end in zip(row.offsets, [*row.offsets[1:], None])
    ]
    encoded = [encode_with_eos(text) for _, text in rows]
    expected = [
        ids[start : start + 16] for ids in encoded for start in range(0, len(ids), 16)
    ]
    assert sorted(actual) == sorted(expected) and all(
        len(row.ids) <= 16 for row in sequences
    )
