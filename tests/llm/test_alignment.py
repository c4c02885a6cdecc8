"""Test tokenizer alignment against a per-document, byte-level reference built with the tokenizer libraries."""

import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest
import sentencepiece
import tokenizers

from passagelab.llm import queries, token_links
from passagelab.llm.alignment import align_tokenizers
from passagelab.llm.encoding import tokenizer_path
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    documents,
    generated_rows,
    sort_rows,
    make_edge_case_rows,
)
from tests.llm.test_tokens import FRAGMENTS
from tests.support import data_dir, rows_of, override_hot_key_threshold

TOKENIZER_PATHS = [tokenizer_path(name) for name in queries.ALIGNED_TOKENIZERS]
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(256 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*PRINTABLE_BYTES}))
}


@cache
def libraries():
    tokenizer_a = tokenizers.Tokenizer.from_file(TOKENIZER_PATHS[0])
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, sentencepiece.SentencePieceProcessor(
        model_file=TOKENIZER_PATHS[1]
    )


@cache
def aligned(text):
    """Return the token ids from tokenizers A and B, the id pair for each link, and the serialized groups."""
    tokenizer_a, tokenizer_b = libraries()
    encoding_a = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    ids_b = tokenizer_b.encode(text)
    ids_a = encoding_a.ids
    bytes_a = [bytes(map(CHAR_TO_BYTE.get, token)) for token in encoding_a.tokens]
    bytes_b = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(ids_b, map(tokenizer_b.id_to_piece, ids_b))
    ]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return [], [], [], []

    byte_to_token = [
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (bytes_a, bytes_b)
    ]
    shared_boundaries = sorted(
        {0, *accumulate(map(len, bytes_a))} & {0, *accumulate(map(len, bytes_b))}
    )
    groups = [
        "|".join(
            ",".join(map(str, ids[indices[start] : indices[end - 1] + 1]))
            for ids, indices in zip((ids_a, ids_b), byte_to_token)
        )
        for start, end in zip(shared_boundaries, shared_boundaries[1:])
    ]
    return (
        ids_a,
        ids_b,
        [(ids_a[i], ids_b[j]) for i, j in set(zip(*byte_to_token))],
        groups,
    )


def brute_force(rows):
    """Compute the expected rows of the ``pairs`` and ``documents`` outputs in plain Python."""
    alignments = [aligned(text or "") for _, text in rows]
    pair_counts = Counter(pair for _, _, links, _ in alignments for pair in set(links))
    max_counts = Counter()
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    is_best = {
        pair: count == max_counts[pair[0]] for pair, count in pair_counts.items()
    }
    doc_metrics = [
        (
            doc_id,
            *map(len, (ids_a, ids_b, groups, links)),
            sum(map(is_best.get, links)),
            sum(map(pair_counts.get, links)),
            ";".join(groups),
        )
        for (doc_id, _), (ids_a, ids_b, links, groups) in zip(rows, alignments)
    ]
    return sorted(
        (*pair, count, is_best[pair]) for pair, count in pair_counts.items()
    ), sort_rows(doc_metrics)


def test_alignment_job_matches_brute_force(spark):
    _, doc_metrics = brute_force(generated_rows("sf0.001"))
    expected = [
        (*row[:-1], row[-1] and hashlib.sha256(row[-1].encode()).hexdigest())
        for row in doc_metrics
    ]
    assert rows_of(queries.tokenizer_alignment(spark, data_dir("sf0.001"))) == expected


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 0])
def test_edge_cases_match_brute_force_with_and_without_broadcast(
    spark, broadcast_pairs
):
    rng = random.Random(13)
    rows = [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randrange(12))))
        for n in range(100, 1500)
    ]
    rows += [
        *make_edge_case_rows(),
        (20, "a \xa0 \xa0 b"),
        (21, " lead and trail  "),
        *((n, "one copy") for n in range(30, 90)),
    ]
    with override_hot_key_threshold(spark, 20):
        docs = make_documents_with_extra_columns(
            spark, rows, "digest", "copies", "groups"
        )
        alignment = align_tokenizers(
            docs, *TOKENIZER_PATHS, broadcast_pairs=broadcast_pairs
        )
    assert (rows_of(alignment.pairs), rows_of(alignment.documents)) == brute_force(rows)


def test_texts_without_tokens_have_zero_counts_and_no_groups(spark):
    alignment = align_tokenizers(
        documents(spark, [(1, None), (2, ""), (3, "a ▁ b")]), *TOKENIZER_PATHS
    )
    assert (
        rows_of(alignment.documents) == [(n, 0, 0, 0, 0, 0, 0, "") for n in (1, 2, 3)]
        and alignment.pairs.isEmpty()
    )


def test_each_distinct_text_is_aligned_once(spark, monkeypatch):
    n_aligned = spark.sparkContext.accumulator(0)

    class CountingAligner(token_links.Aligner):
        def align(self, texts):
            n_aligned.add(len(texts))
            return super().align(texts)

    monkeypatch.setattr("passagelab.llm.alignment.Aligner", CountingAligner)
    docs = documents(spark, [(n, f"text {n % 3}") for n in range(300)]).repartition(5)
    assert (
        len(align_tokenizers(docs, *TOKENIZER_PATHS).documents.collect()) == 300
        and n_aligned.value == 3
    )
