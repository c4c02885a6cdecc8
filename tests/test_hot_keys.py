"""Tests that salting hot keys preserves join results and spreads each hot key across tasks."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from passagelab.operators.blocks import SizeLimits
from passagelab.operators.dictionaries import CentroidEmbedder
from passagelab.operators.hot_keys import skew_join
from passagelab.queries import (
    embedding,
    evaluation,
    evaluation_sql,
    indexing,
    indexing_sql,
    retrieval,
    retrieval_sql,
)
from passagelab.sources.literals import create_local_dataframe
from passagelab.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    rows_of,
    run_sql,
    settings,
    override_hot_key_threshold,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the join keys are 0, a third are null and the rest are unique."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 3 == 1, F.col("id"))
    return spark.range(3000).select(
        F.col("id").alias("a.b"), key.alias("key"), F.expr("map(1, 2)").alias("tags")
    )


@pytest.fixture
def partners(spark):
    return create_local_dataframe(
        spark,
        [(0, "x"), (0, "y"), (1, "z"), (2, "unused"), (None, "null")],
        "key bigint, name string",
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(spark, skewed, partners, how):
    with override_hot_key_threshold(spark, 20):
        joined_df = skew_join(skewed, partners, "key", how)
    expected_df = skewed.join(partners, "key", how)
    assert joined_df.columns == expected_df.columns and rows_of(
        joined_df.drop("tags")
    ) == rows_of(expected_df.drop("tags"))


def test_hot_and_null_keys_are_spread_across_partitions_without_aqe(
    spark, skewed, partners
):
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with override_hot_key_threshold(spark, 20), settings(spark, shuffle_join_conf):
        joined_df = skew_join(skewed, partners.where("name <> 'y'"), "key", "left")
        key_partition_counts = Counter(
            rows_of(joined_df.select("key", F.spark_partition_id()))
        )
    assert (
        key_partition_counts.total() == 3000
        and max(key_partition_counts.values()) < 300
    )


def test_skew_join_rejects_full_outer_join(skewed, partners):
    with pytest.raises(ValueError, match="full"):
        skew_join(skewed, partners, "key", "full")


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (indexing.refresh_index, indexing_sql.REFRESH_INDEX),
        (evaluation.trace_evaluation, evaluation_sql.TRACE_EVALUATION),
        (retrieval.known_passage_hits, retrieval_sql.KNOWN_PASSAGE_HITS),
    ],
    ids=["repeated texts", "popular hits", "popular sources"],
)
def test_jobs_match_reference_sql_when_all_duplicate_keys_are_salted(
    spark, awkward_dir, job, sql
):
    with override_hot_key_threshold(spark):
        assert_same_rows(job(spark, awkward_dir), run_sql(sql, awkward_dir))


def test_salting_frequent_words_does_not_change_vectors(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    corpus = tables.read("corpus")
    word_vectors = tables.read("word_vectors")
    with override_hot_key_threshold(spark):
        trained_vectors = embedding.train_word_vectors(spark, awkward_dir)
        joined_df = CentroidEmbedder(word_vectors, limits=SizeLimits(0)).embed(corpus)
    assert_same_rows(trained_vectors, embedding.train_word_vectors(spark, awkward_dir))
    assert_same_rows(joined_df, CentroidEmbedder(word_vectors).embed(corpus))
