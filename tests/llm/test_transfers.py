"""Test that Arrow batches sent to Python workers are kept small unless the session configures their size."""

from passagelab.llm.batches import TRANSFER_SETTING, limit_arrow_batch_bytes
from tests.support import settings


def test_byte_limit_splits_large_texts_across_arrow_batches(spark):
    def take_first_row_per_batch(batches):
        return (batch.select(["id"])[:1] for batch in batches)

    docs = spark.range(0, 16, 1, 1).selectExpr("id", "repeat('a', 1024 * 1024) AS text")
    spark.conf.unset(TRANSFER_SETTING)
    assert len(docs.mapInArrow(take_first_row_per_batch, "id bigint").collect()) == 1
    limit_arrow_batch_bytes(spark)
    assert len(docs.mapInArrow(take_first_row_per_batch, "id bigint").collect()) == 4


def test_configured_batch_size_is_not_overridden(spark):
    with settings(spark, {TRANSFER_SETTING: "32m"}):
        limit_arrow_batch_bytes(spark)
        assert spark.conf.get(TRANSFER_SETTING) == "32m"
