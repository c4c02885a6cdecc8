"""Test every job on empty input, and each stage of the corpus pipeline."""

import pytest

import corpus_pipeline
from passagelab.llm import queries
from passagelab.llm.__main__ import main
from passagelab.sources.scratch import materialize
from tests.llm.corpora import (
    make_documents_with_extra_columns,
    documents,
    make_edge_case_rows,
    generate_text,
    check_passthrough_and_collect,
    write_corpus,
)
from tests.llm.test_packing import (
    PIECE_COLUMNS,
    expected_pieces,
    check_sequence_lengths,
)
from tests.llm.test_spelling import GROUPED_SCHEMA
from tests.support import rows_of

PACKED_SCHEMA = "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint,offset:bigint"
SCHEMAS = {
    queries.shard_documents: "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint,slot:int,shard:string",
    queries.pack_sequences: PACKED_SCHEMA,
    queries.near_copy_classes: "doc_id:bigint,class_id:bigint,class_size:bigint,n_links:bigint",
    queries.exact_copies: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.deduplicated_lines: "doc_id:bigint,text:string,n_chunks_removed:bigint,n_lines_removed:bigint",
    queries.benchmark_overlap: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.personal_data_spans: (
        "doc_id:bigint,n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,base_sha256:string,spans:string"
    ),
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.spelling_variants: GROUPED_SCHEMA,
    queries.simhash_components: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.tokenizer_alignment: (
        "doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,n_best:bigint,count_sum:bigint,"
        "groups_sha256:string"
    ),
    corpus_pipeline.run: PACKED_SCHEMA,
}


@pytest.mark.parametrize("job", SCHEMAS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(spark, tmp_path, job):
    result = job(spark, write_corpus(tmp_path))
    assert (
        result.schema.simpleString() == f"struct<{SCHEMAS[job]}>"
        and result.collect() == []
    )


def test_cli_writes_results_and_shards(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [(1, "a b"), (2, "a  b")])
    for job in ("exact_copies", "shard_documents"):
        main([job, corpus_dir, f"{corpus_dir}/out"])
    assert rows_of(
        spark.read.parquet(f"{corpus_dir}/out/exact_copies"), "doc_id", "kept"
    ) == [(1, True), (2, False)]
    assert rows_of(spark.read.parquet(f"{corpus_dir}/out/shards"), "text") == [
        ("a  b",),
        ("a b",),
    ]


def test_each_stage_removes_only_its_injected_cases(spark, tmp_path):
    def make_article(seed):
        return "\n".join(generate_text(25, f"{seed} {line}") for line in range(6))

    benchmark_text = generate_text(12, "leak")
    passage = generate_text(60, "passage")
    single_line = generate_text(45, "one line")
    low_quality_rows = [
        (n, make_article(n).replace(" ", " $$$ ")) for n in range(100, 130)
    ]
    clean_rows = [(n, make_article(n)) for n in range(200, 260)]
    injected_rows = [
        (300, make_article(200)),
        (301, f"{make_article(301)}\n{passage}"),
        (302, f"{passage}\n{make_article(302)}"),
        (303, single_line),
        (304, f"{single_line} more"),
        (305, f"{make_article(305)} {benchmark_text}"),
    ]
    labels = [(n, 0) for n, _ in low_quality_rows[:20]] + [
        (n, 1) for n, _ in clean_rows[:40] + make_edge_case_rows()
    ]
    corpus_dir = write_corpus(
        tmp_path, labels=labels, items=[(1, benchmark_text), (2, None)]
    )

    docs = make_documents_with_extra_columns(
        spark,
        [*make_edge_case_rows(), *low_quality_rows, *clean_rows, *injected_rows],
        "n_chars",
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_columns = docs.columns
        docs = materialize(stage(spark, docs, corpus_dir), name)
        assert docs.columns == input_columns
        stage_outputs.append(check_passthrough_and_collect(docs, "doc_id", "text"))
    regular_rows_by_stage = [
        [row for row in output if row[0] in range(100, 400)] for output in stage_outputs
    ]
    assert regular_rows_by_stage[0] == clean_rows + injected_rows
    assert regular_rows_by_stage[1] == [
        *clean_rows,
        injected_rows[1],
        (302, make_article(302)),
        *injected_rows[3:],
    ]
    assert regular_rows_by_stage[2] == [
        row for row in regular_rows_by_stage[1] if row[0] != 304
    ]
    assert regular_rows_by_stage[3] == [
        row for row in regular_rows_by_stage[2] if row[0] != 305
    ]
    assert (
        len(set(stage_outputs[2])) == len(stage_outputs[2])
        and docs.where("n_chars <> length(text)").isEmpty()
    )

    packed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert rows_of(packed, *PIECE_COLUMNS) == expected_pieces(stage_outputs[-1], 4096)
    check_sequence_lengths(packed, 4096)


def test_dedup_stages_reduce_multiline_near_duplicate_to_its_unique_line(
    spark, tmp_path
):
    lines = [generate_text(60, line) for line in range(12)]
    edited_lines = [*lines[:5], f"{lines[5]} edited", *lines[6:]]
    docs = documents(spark, [(1, "\n".join(lines)), (2, "\n".join(edited_lines))])
    for name, stage in corpus_pipeline.STAGES[1:3]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
    assert rows_of(docs, "doc_id", "text") == [
        (1, "\n".join(lines)),
        (2, edited_lines[5]),
    ]
