"""Operators give the same rows when hot keys are cut into slices, and when workers die and tasks are run again.

Retries need a master of their own, so those runs take place in a second process: this file, as a module.
"""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from passagelab.llm.alignment import align_tokenizers
from passagelab.llm.decontamination import mark_contamination
from passagelab.llm.encoding import tokenizer_path
from passagelab.llm.exact_dedup import find_copies
from passagelab.llm.jaccard_join import JaccardJoin, link_near_copies
from passagelab.llm.language_id import identify_languages, train_language_model
from passagelab.llm.line_dedup import remove_repeated_chunks
from passagelab.llm.packing import Packing, pack_documents
from passagelab.llm.personal_data import bootstrap_tagger, mask_personal_data
from passagelab.llm.quality import score_quality, train_quality_model
from passagelab.llm.queries import (
    ALIGNED_TOKENIZERS,
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
)
from passagelab.llm.sharding import ShardTable, write_shards
from passagelab.llm.simhash import link_fingerprints
from passagelab.llm.spelling import (
    Spelling,
    group_spelling_variants,
    extract_word_occurrences,
)
from passagelab.llm.token_counts import count_tokens
from passagelab.session import build_session
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.scratch import create_scratch_folder
from tests.llm.corpora import documents, generate_text
from tests.support import rows_of, override_hot_key_threshold

COPIED = generate_text(60, "copied")
TEMPLATE = generate_text(80, "template")
# A third are copies of one text, a third are near copies of another, and the rest have nothing in common.
ROWS = [
    (n, [COPIED, f"{TEMPLATE}\nnumber{n}", generate_text(40, n)][n % 3])
    for n in range(60)
]


def leaks(docs):
    items = create_local_dataframe(
        docs.sparkSession, [("item", COPIED)], "item_id string, text string"
    )
    return mark_contamination(docs, items).select("doc_id", "n_hit")


def packed(docs):
    return pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), Packing(capacity=256, pool_pieces=25)
    )


def sharded(docs):
    return write_shards(
        docs,
        ShardTable.numbered(3, 307),
        f"{create_scratch_folder(docs.sparkSession, 'shards')}/rows",
    )


def counted(docs):
    return count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER))


def scored(docs):
    labels = docs.select(
        "doc_id", (F.col("doc_id") % 3 == 2).cast("int").alias("quality")
    )
    return score_quality(docs, train_quality_model(docs, labels))


def masked(docs):
    # The addresses are made up for the test.
    signed = docs.withColumn(
        "text", F.format_string("%s user%d@example.org", "text", "doc_id")
    )
    return mask_personal_data(signed, bootstrap_tagger(signed))


def identified(docs):
    labelled = docs.withColumn(
        "lang", F.when(F.col("doc_id") % 3 == 2, "en").otherwise("de")
    )
    return identify_languages(docs, train_language_model(labelled))


def spellings(docs):
    short_words = Spelling(min_length=3)
    return group_spelling_variants(
        extract_word_occurrences(docs, short_words), short_words
    )


def aligned(docs):
    return align_tokenizers(docs, *map(tokenizer_path, ALIGNED_TOKENIZERS)).documents


RETRIED_OPERATORS = [
    *(sharded, packed, link_near_copies, find_copies, scored),
    *(remove_repeated_chunks, leaks, counted, masked, identified),
    *(spellings, link_fingerprints, aligned),
]


def test_near_copies_are_linked_across_slices(spark):
    with override_hot_key_threshold(spark, 5):
        linked = link_near_copies(documents(spark, ROWS), JaccardJoin(block_sets=8))
    assert rows_of(linked) == [
        (n, n % 3, 20, 19) if n % 3 < 2 else (n, n, 1, 0) for n, _ in ROWS
    ]


def test_repeated_lines_are_removed_across_slices(spark):
    with override_hot_key_threshold(spark, 5):
        cleaned = remove_repeated_chunks(documents(spark, ROWS))
    rest = [(n, ["", f"number{n}", text][n % 3]) for n, text in ROWS[2:]]
    assert rows_of(cleaned, "doc_id", "text") == ROWS[:2] + rest


def test_a_leaked_passage_is_found_in_every_slice(spark):
    with override_hot_key_threshold(spark, 5):
        assert rows_of(leaks(documents(spark, ROWS))) == [
            (n, 0 if n % 3 else 60) for n, _ in ROWS
        ]


def run_with_worker_failures(folder: str) -> None:
    spark = build_session("local[2, 3]", {"spark.sql.shuffle.partitions": "4"})
    docs = documents(spark, ROWS)
    for operator in RETRIED_OPERATORS:
        path = f"{folder}/{operator.__name__}"

        def die_after_first_attempt(batches, marker=f"{path}-died"):
            yield from batches
            if TaskContext.get().attemptNumber() == 0:
                Path(marker).touch()
                os._exit(1)

        operator(docs.mapInArrow(die_after_first_attempt, docs.schema)).write.parquet(
            path
        )


@pytest.fixture(scope="module")
def retried_dir(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("retried")
    command = [sys.executable, "-m", __name__, str(folder)]
    finished = subprocess.run(
        command,
        cwd=Path(__file__).parents[2],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert finished.returncode == 0, finished.stderr[-3000:]
    return folder


@pytest.mark.parametrize(
    "operator", RETRIED_OPERATORS, ids=lambda operator: operator.__name__
)
def test_no_row_is_lost_or_doubled_when_workers_die(spark, retried_dir, operator):
    path = f"{retried_dir}/{operator.__name__}"
    assert Path(f"{path}-died").exists()
    assert rows_of(spark.read.parquet(path)) == rows_of(
        operator(documents(spark, ROWS))
    )


if __name__ == "__main__":
    run_with_worker_failures(*sys.argv[1:])
