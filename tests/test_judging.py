"""Tests for the lexical and chat-model judges. All questions, replies and keys are synthetic test data."""

import numpy as np
import pytest

from passagelab.operators.calls import RetryPolicy
from passagelab.operators.chat_judging import ChatJudge
from passagelab.operators.judging import LexicalJudge, summarize_scores
from passagelab.queries import judging, judging_sql
from passagelab.reports.judges import estimate_from_sample
from passagelab.sources.literals import create_local_dataframe
from tests.support import (
    RecordingJudge,
    assert_same_rows,
    get_physical_plan,
    rows_of,
    run_sql,
)

CONTEXTS_SCHEMA = "context_id bigint, config_id bigint, question string, retrieved_chunks array<string>"


def create_contexts_df(spark, chunk_lists, question="red fox den"):
    return create_local_dataframe(
        spark,
        [(n, 1, question, chunks) for n, chunks in enumerate(chunk_lists)],
        CONTEXTS_SCHEMA,
    )


def test_lexical_judge_matches_hand_computed_scores(spark):
    cases = [
        (["The red fox ran. Rain fell.", "Cats sleep."], 1 / 3, 1),
        (["Cats sleep.", "A fox den."], 1 / 2, 1 / 2),
        (["Red fox.", "Red car.", "Fox den."], 2 / 3, 5 / 6),
        ([None, "?!", "FOX, fox den\nfox fox"], 1 / 2, 1 / 3),
        ([], 0, 0),
        (None, 0, 0),
    ]
    scored_df = LexicalJudge().score(
        create_contexts_df(spark, [chunks for chunks, *_ in cases]).repartition(2)
    )
    actual = rows_of(scored_df, "context_id", "context_relevancy", "context_precision")
    assert [row[1:] for row in actual] == [pytest.approx(case[1:]) for case in cases]
    assert "Python" not in get_physical_plan(scored_df)


def test_summary_counts_failures_and_excludes_them_from_means(spark):
    rows = [(["a"], score, None) for score in (1.0, 0.5, float("nan"), None)]
    schema = "retrieved_chunks array<string>, context_relevancy float, context_precision float"
    scored_df = create_local_dataframe(spark, rows, schema)
    assert rows_of(summarize_scores(scored_df)) == [(4, 0, 2, 0.75, None)]


def test_chat_judge_renders_prompt_and_reports_failures(spark):
    class ScriptedClient:
        def complete(self, request):
            return {
                "why {x}?|One. Two.\nThree. Four.": "three",
                "why {x}?|Short.": "Far. Too. Much.",
                "why {x}?|Off topic.": "'insufficient INFORMATION'",
                "why {x}?|": None,
            }[request.prompt]

        def close(self):
            pass

    chunk_lists = [
        ["One. Two.", None, "Three. Four."],
        ["Short."],
        ["Off topic."],
        None,
    ]
    judge = ChatJudge(ScriptedClient, "{question}|{context}", RetryPolicy(2, 0))
    scored_df = judge.score(create_contexts_df(spark, chunk_lists, "why {x}?"))
    assert rows_of(
        scored_df,
        "context_id",
        "n_calls",
        "context_relevancy",
        "context_precision",
        "error_text",
    ) == [
        (0, 1, 0.25, 1 / 3, None),
        (1, 1, 1.0, 0.0, None),
        (2, 1, 0.0, 0.0, None),
        (3, 2, None, None, "ValueError: the model sent no reply"),
    ]


def test_chat_judge_rejects_unknown_prompt_placeholder():
    with pytest.raises(ValueError, match="answer"):
        ChatJudge(object, "{answer}")


def test_replayed_judging_matches_log(spark, tables_dir):
    scored_df = judging.judge_with_retries(spark, tables_dir)
    assert_same_rows(
        scored_df.drop("error_text"),
        run_sql(judging_sql.RETRIED_JUDGEMENTS, tables_dir),
    )
    assert all(
        bool(row.error_text) == (row.context_relevancy is None)
        for row in scored_df.collect()
    )


def test_judging_raises_when_chat_model_is_not_configured(spark, awkward_dir):
    with pytest.raises(LookupError, match=judging.CHAT_MODEL_SETTING):
        judging.judge_with_chat_model(spark, awkward_dir)


def test_sampling_is_uniform_and_deterministic_and_only_sampled_rows_are_judged(spark):
    rows = [
        (n, 1 if n < 3000 else [2, None][n % 2], "red fox", ["Red fox."] * (n < 1000))
        for n in range(3010)
    ]
    judge = RecordingJudge()
    large_group, small_group = rows_of(
        estimate_from_sample(
            create_local_dataframe(spark, rows, CONTEXTS_SCHEMA), 100, judge
        )
    )
    assert [large_group, small_group] == rows_of(
        estimate_from_sample(create_local_dataframe(spark, rows[::-1], CONTEXTS_SCHEMA))
    )
    assert small_group == (2, 5, 5, [3000, 3002, 3004, 3006, 3008], 0.0)
    assert large_group[:3] == (1, 3000, 100) and large_group[4] == np.mean(
        [n < 1000 for n in large_group[3]]
    )
    assert large_group[4] == pytest.approx(1 / 3, abs=0.15)
    assert (
        sorted(row.context_id for row in judge.seen) == large_group[3] + small_group[3]
    )
