"""Test that duplicate blocks of lines are removed at any offset and all other text is preserved."""

import random
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from passagelab.llm import queries
from passagelab.llm.line_dedup import (
    LineChunking,
    drop_repeated_chunks,
    remove_repeated_chunks,
)
from passagelab.session import build_session
from passagelab.sources.literals import create_local_dataframe
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    documents,
    generated_rows,
    sort_rows,
    count_text_shuffles,
    make_edge_case_rows,
    plan_without_broadcasts,
    generate_text,
    check_passthrough_and_collect,
    write_corpus,
)
from tests.support import data_dir, get_physical_plan, rows_of

RESULT_COLUMNS = ["doc_id", "text", "n_chunks_removed", "n_lines_removed"]


def block(n_lines, seed):
    return [generate_text(8, f"{seed} {line}") for line in range(n_lines)]


def brute_force(spark, rows, chunking=LineChunking()):
    """Deduplicate chunks sequentially in doc_id order. Spark is used only to hash the lines."""
    distinct_lines = {(line,) for _, text in rows for line in (text or "").split("\n")}
    line_hashes = dict(
        create_local_dataframe(spark, distinct_lines, "line string")
        .select("line", F.xxhash64("line"))
        .collect()
    )

    def is_anchor(recent_lines):
        rolling_hash = 0
        for line in recent_lines[-chunking.window :]:
            rolling_hash = (
                (rolling_hash << 1 | rolling_hash >> 63) ^ line_hashes[line]
            ) % 2**64
        return (
            rolling_hash - (rolling_hash >> 63 << 64)
        ) % chunking.anchor_spacing == 0

    def iter_paragraph_spans(lines, line_indices):
        for position, start in enumerate(line_indices):
            n_words = 0
            for end in line_indices[position:]:
                n_words += len(lines[end].encode().split())
                if n_words > (chunking.paragraph_words or 1e9):
                    yield min(start, end), max(start, end)
                    break

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines = (text or "").split("\n")
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.encode().strip()
        ]
        anchors = [
            index
            for position, index in enumerate(nonblank_indices)
            if position in (0, len(nonblank_indices) - 1)
            or is_anchor(
                [
                    lines[n]
                    for n in nonblank_indices[max(0, position - 63) : position + 1]
                ]
            )
        ]
        duplicate_spans = []
        for first, last in sorted(
            {
                *zip(anchors, anchors[1:]),
                *iter_paragraph_spans(lines, nonblank_indices),
                *iter_paragraph_spans(lines, nonblank_indices[::-1]),
            }
        ):
            content = "\n".join(lines[first : last + 1]).encode()
            if content in seen and len(content) >= chunking.min_bytes:
                duplicate_spans.append(range(first, last + 1))
            seen.add(content)
        removed_indices = set().union(*duplicate_spans)
        cleaned_text = (
            "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            )
            if removed_indices
            else text
        )
        results[doc_id, text] = (
            doc_id,
            cleaned_text,
            len(duplicate_spans),
            len(removed_indices),
        )
    return sort_rows(results[row] for row in rows)


def test_removes_duplicate_block_at_any_offset_and_keeps_first_occurrence(spark):
    shared_lines = block(40, "shared")
    rows = [
        (n, "\n".join([*block(n, f"head {n}"), *shared_lines, *block(3, f"tail {n}")]))
        for n in range(8)
    ]
    cleaned = remove_repeated_chunks(documents(spark, rows))
    texts = [text.split("\n") for _, text in rows_of(cleaned, "doc_id", "text")]
    assert texts[0] == rows[0][1].split("\n")
    for n, lines in enumerate(texts[1:], start=1):
        assert [line for line in lines if line not in shared_lines] == block(
            n, f"head {n}"
        ) + block(3, f"tail {n}")
        assert not set(lines) & set(shared_lines[6:-6])
    assert not any(
        keyword in get_physical_plan(cleaned)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_fully_removes_duplicate_passage_over_fifty_words_in_any_context(spark):
    layouts = [
        (25, 26),
        (17, 17, 17),
        (12, 13, 13, 13),
        (10, 10, 11, 10, 10),
        (8, 9, 8, 9, 8, 9),
    ]
    layouts += [(30, 30, 2, 1), (2, 60, 3), (25, 0, 26), (1,) * 51]
    rows, expected = [], []
    for words_per_line in layouts:
        passage = [
            generate_text(n_words, f"{words_per_line} {line}")
            for line, n_words in enumerate(words_per_line)
        ]
        for copy_index in range(8):
            doc_id = len(rows)
            head = block(copy_index % 4, f"head {doc_id}")
            tail = block(copy_index % 3, f"tail {doc_id}")
            rows.append((doc_id, "\n".join(head + passage + tail)))
            expected.append(
                (doc_id, "\n".join(head + tail)) if copy_index else rows[-1]
            )
    assert (
        rows_of(remove_repeated_chunks(documents(spark, rows)), "doc_id", "text")
        == expected
    )


def test_keeps_single_lines_and_small_chunks_but_removes_long_paragraphs(spark):
    footer = generate_text(50, "footer")
    paragraph = generate_text(51, "paragraph")
    rows = [
        (
            n,
            "\n".join(
                [generate_text(9, n), footer, generate_text(9, -n - 1), paragraph]
            ),
        )
        for n in (1, 5)
    ]
    rows += [(7, "}\n}"), (8, "}\n}")]
    docs = documents(spark, rows)
    expected = [rows[0], (5, rows[1][1].removesuffix(f"\n{paragraph}")), *rows[2:]]
    assert rows_of(remove_repeated_chunks(docs), "doc_id", "text") == expected
    assert (
        rows_of(
            remove_repeated_chunks(docs, LineChunking(paragraph_words=None)),
            "doc_id",
            "text",
        )
        == rows
    )


@pytest.mark.parametrize(
    "chunking", [LineChunking(), LineChunking(3, 3, min_bytes=0, fingerprint_bits=2)]
)
def test_edge_cases_match_brute_force_despite_fingerprint_collisions(spark, chunking):
    rng = random.Random(3)
    line_pool = [*block(6, "pool"), "", " \r", generate_text(60, "long")]
    rows = [
        *make_edge_case_rows(),
        *(
            (n, "\n".join(rng.choices(line_pool, k=rng.randrange(30))))
            for n in range(10, 80)
        ),
    ]
    cleaned = remove_repeated_chunks(
        make_documents_with_extra_columns(spark, rows, "n_lines_removed").repartition(
            3
        ),
        chunking,
    )
    assert check_passthrough_and_collect(cleaned, *RESULT_COLUMNS) == brute_force(
        spark, rows, chunking
    )


def test_drops_duplicate_documents_but_keeps_originally_blank_documents(spark):
    text = "\n\n".join(block(7, "copied"))
    docs = make_documents_with_extra_columns(
        spark, [(2, text), (1, text), (None, text), (3, ""), (4, None)]
    )
    deduplicated = drop_repeated_chunks(docs)
    assert deduplicated.columns == docs.columns
    assert check_passthrough_and_collect(deduplicated, "doc_id", "text") == [
        (1, text),
        (3, ""),
        (4, None),
    ]


def test_plan_shuffles_and_rebuilds_text_once(spark):
    plan = plan_without_broadcasts(spark, drop_repeated_chunks)
    assert count_text_shuffles(plan) == 1 and plan.count("array_except") == 1


def test_job_matches_brute_force_and_preserves_distinct_lines(spark):
    rows = generated_rows("sf0.01")
    cleaned = rows_of(queries.deduplicated_lines(spark, data_dir("sf0.01")))
    assert cleaned == brute_force(spark, rows)
    lines_before, lines_after = (
        {line for row in dataset for line in row[1].split("\n") if line.strip()}
        for dataset in (rows, cleaned)
    )
    assert lines_before == lines_after and sum(row[3] for row in cleaned) > 100


def test_duplicate_pages_with_huge_line_between_short_lines_fit_in_small_heap(
    spark, tmp_path
):
    page = "\n".join(
        [
            *generate_text(50, "menu").split(),
            "x" * (8 << 20),
            *generate_text(50, "footer").split(),
        ]
    )
    rows = [(1, page), (2, page), (3, page)]
    command = [sys.executable, "-m", __name__, write_corpus(tmp_path, rows)]
    process = subprocess.run(
        command,
        cwd=Path(__file__).parents[2],
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert process.returncode == 0, process.stderr[-3000:]
    assert rows_of(spark.read.parquet(f"{tmp_path}/cleaned")) == brute_force(
        spark, rows
    )


if __name__ == "__main__":
    session = build_session(
        "local[2]",
        {"spark.driver.memory": "1800m", "spark.sql.shuffle.partitions": "4"},
    )
    queries.deduplicated_lines(session, sys.argv[1]).write.parquet(
        f"{sys.argv[1]}/cleaned"
    )
