"""Keep the rows that have no partner in a join out of its shuffle, by a Bloom filter in built-in functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The filter has 2²¹ words of 64 bits at most, which bounds its broadcast. A key sets three bits of one word.
_FILTER_WORD_BITS = 21
_BITS_PER_KEY = 3


def split_by_bloom_filter(
    rows: DataFrame, others: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """The rows that may have a partner among the stored ``others``, and those that surely have none.

    With too many keys the filter fills up and suspects all rows, which costs time but changes nothing.
    """
    hashed = f"xxhash64(`{key.replace('`', '``')}`)"
    word = F.expr(f"{hashed} >>> {64 - _FILTER_WORD_BITS}")
    bits = F.expr(
        " | ".join(
            f"shiftleft(1L, int(({hashed} >> {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    words = F.broadcast(
        others.groupBy(word.alias("_word")).agg(F.bit_or(bits).alias("_bits"))
    )
    may_match = (word == words["_word"]) & (bits.bitwiseAND(words["_bits"]) == bits)
    return rows.join(words, may_match, "left_semi"), rows.join(
        words, may_match, "left_anti"
    )


def apply_bloom_filter(rows: DataFrame, others: DataFrame, key: str) -> DataFrame:
    """All rows that have a partner among the stored ``others``, and few of the rest."""
    return split_by_bloom_filter(rows, others, key)[0]
