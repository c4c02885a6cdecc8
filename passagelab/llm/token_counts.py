"""Compute exact per-document token counts with a tokenizer."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.llm.documents import text_or_empty
from passagelab.llm.encoding import distribute_encoder

ENCODING_BATCH_BYTES = 4 << 20


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = ENCODING_BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8 length) and ``n_tokens`` (without BOS/EOS tokens, truncation or padding).

    This is a single narrow transformation. An Arrow UDF splits long texts at points that do not affect tokenization,
    encodes batches of about ``batch_bytes`` and returns only the lengths. Both counts are 0 for null and empty texts,
    and duplicate rows are each counted. Existing columns with either name are overwritten; others pass through.

    A span with no plain space cannot be split, and the tokenizer library needs about 50 times its size in memory.
    """
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_file)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().lengths(texts, batch_bytes))

    n_tokens = F.arrow_udf(count_batch_tokens, "bigint")("text")
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("bigint"),
            "n_tokens": n_tokens,
        }
    )
