"""Test built-in jobs at default settings against Python reference implementations independent of the operators."""

import hashlib
import math
import re
import struct
from collections import Counter, defaultdict
from functools import reduce

import pytest
import xxhash

from passagelab.llm import queries
from passagelab.llm.language_id import train_language_model
from passagelab.llm.sharding import ShardTable
from tests.llm.corpora import generated_rows
from tests.support import data_dir, rows_of

ROWS = sorted(generated_rows("sf0.001"))


def test_documents_are_sharded_by_id_hash_slot(spark):
    owners = ShardTable.numbered(32).owners
    id_hashes = [
        (
            doc_id,
            struct.unpack(">q", xxhash.xxh64_digest(struct.pack("<q", doc_id), 42))[0],
        )
        for doc_id, _ in ROWS
    ]
    assignments = rows_of(
        queries.shard_documents(spark, data_dir("sf0.001")), "doc_id", "slot", "shard"
    )
    assert assignments == [
        (doc_id, id_hash % 65_537, owners[id_hash % 65_537])
        for doc_id, id_hash in id_hashes
    ]


def test_exact_duplicates_are_grouped_by_normalized_text(spark):
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = [
        (
            doc_id,
            ids[0],
            len(ids),
            doc_id == ids[0],
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert rows_of(queries.exact_copies(spark, data_dir("sf0.001"))) == sorted(expected)


def split_mix(*values):
    state = reduce(lambda acc, value: acc * 0x9E3779B97F4A7C15 + value, values) % 2**64
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    state = (state ^ state >> 27) * 0x94D049BB133111EB % 2**64
    return state ^ state >> 31


def chance(sigmoid, margin):
    return 1 / (1 + math.exp(-sigmoid.slope * margin - sigmoid.intercept))


def compute_margin(hyperplane, features):
    norm = math.hypot(*features.values()) or 1
    return (
        sum(
            float(hyperplane.weights[index]) * value
            for index, value in features.items()
        )
        / norm
        + hyperplane.bias
    )


def quality_ngrams(text):
    def hash_token(token):
        block_hashes = (
            split_mix(len(token) - n, int.from_bytes(token[n : n + 8], "little"))
            for n in range(0, len(token), 8)
        )
        return sum(block_hashes) % 2**64

    def get_token_shape(token):
        char_classes = rb"[a-z]", rb"[A-Z]", rb"[0-9]", rb"[\x80-\xff]"
        return (
            sum(
                1 << bit
                for bit, pattern in enumerate(char_classes)
                if re.search(pattern, token)
            )
            or 128 + token[0]
        )

    tokens = re.findall(rb"[A-Za-z0-9\x80-\xff]+|[^ \t\r\v\f]", f"{text}\n".encode())
    hashes = [hash_token(token.lower()) for token in tokens]
    seen_bigrams = set()
    shapes = []
    for token, prev_hash, token_hash, next_hash in zip(
        tokens, [0, *hashes], hashes, [*hashes[1:], 0]
    ):
        shapes.append(
            split_mix(
                get_token_shape(token),
                (token_hash, next_hash) in seen_bigrams,
                token_hash == prev_hash,
            )
        )
        seen_bigrams.add((token_hash, next_hash))
        yield from (token_hash, split_mix(token_hash, next_hash))
    for start, ngram in enumerate(shapes):
        for shape in [*shapes[start + 1 : start + 4], 0, 0, 0][:3]:
            yield (ngram := split_mix(ngram, shape))


def test_quality_score_is_calibrated_margin_of_scaled_ngrams(spark):
    input_dir = data_dir("sf0.001")
    model = queries.train_quality_from_labels(
        spark, queries.read_table(spark, input_dir, "documents"), input_dir
    )

    def score(text):
        features = {
            ngram >> 44: float(model.machine.ratios[ngram >> 44])
            for ngram in quality_ngrams(text)
        }
        return chance(model.sigmoid, compute_margin(model.machine.plane, features))

    scores = dict(rows_of(queries.quality_scores(spark, input_dir), "doc_id", "score"))
    assert scores == pytest.approx(
        {doc_id: score(text) for doc_id, text in ROWS}, abs=1e-4
    )


def test_language_is_predicted_by_one_vs_one_vote_in_top_scoring_family(spark):
    input_dir = data_dir("sf0.001")
    model = train_language_model(
        queries.read_table(spark, input_dir, "documents").where(~queries.is_held_out())
    )

    def predict(text):
        padded = (
            b"   "
            + re.sub(rb"[^a-z\x80-\xff]+", b" ", f"{text.lower()} ".encode()).lstrip()
        )
        ngrams = (
            padded[end - size : end]
            for size in (2, 3, 4)
            for end in range(4, len(padded) + 1)
        )
        counts = Counter(
            int.from_bytes(ngram, "big") * 0x9E3779B1 % 2**32 >> 16 for ngram in ngrams
        )
        features = {index: math.sqrt(count) for index, count in counts.items()}
        family = max(
            model.families,
            key=lambda family: compute_margin(family.gate.plane, features),
        )
        votes = Counter(
            pair[compute_margin(classifier.plane, features) < 0]
            for pair, classifier in family.duels.items()
        )
        return (
            family.languages[max(votes, key=votes.get, default=0)]
            if any(map(str.isalpha, text))
            else "und"
        )

    predicted = rows_of(
        queries.document_languages(spark, input_dir), "doc_id", "lang_pred"
    )
    assert predicted == [(doc_id, predict(text)) for doc_id, text in ROWS]
