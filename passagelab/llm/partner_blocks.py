"""Find the candidate blocks for each text in a large group using prefix filtering, with no false negatives.

Chains of revisions connect texts that have nothing in common, so a group may be huge while each text has few
matches. Replicating every text to every block would then be quadratic in the group size. However, a set that
shares all but m of its shingles with another must share one of its m + 1 rarest (its prefix), and the rarest
shared shingle is in both prefixes. A text therefore only needs to be compared with blocks that contain a text
whose prefix overlaps its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.llm.documents import materialize_summary
from passagelab.llm.shingle_sets import shingle_column
from passagelab.operators.grouping import ordered_list
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize


def find_partner_blocks(
    members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the candidate blocks (``partners``) for each set, given its ``node``, ``text``, ``block`` and group ``label``.

    Two sets in a group whose similarity reaches ``threshold`` list each other's block. A set with no possible
    match may be omitted.
    """
    prefixes = materialize_summary(
        _prefix_tokens(members, shingle_words, threshold), "prefixes"
    )
    token_index = prefixes.groupBy("token").agg(
        F.count("*").alias("n_holders"), F.collect_set("block").alias("blocks")
    )
    shared_tokens = materialize_summary(
        token_index.where("n_holders > 1"), "prefix-holders"
    )
    matches = skew_join(
        prefixes,
        shared_tokens,
        "token",
        sizes=shared_tokens.select("token", "n_holders"),
    )
    candidates = matches.select("node", F.explode("blocks").alias("partner"))
    return materialize_summary(
        candidates.groupBy("node").agg(F.collect_set("partner").alias("partners")),
        "partner-blocks",
    )


def _prefix_tokens(
    members: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return one row per ``token`` in each set's prefix. Shingles unique to one set rank first and are omitted."""
    shingled = members.select(
        "label", "node", "block", shingle_column(shingle_words).alias("shingles")
    )
    tokens = (
        materialize(shingled, "shingles")
        .withColumn("size", F.array_size("shingles"))
        .withColumn("shingle", F.explode("shingles"))
        .select("node", "block", "size", F.xxhash64("label", "shingle").alias("token"))
    )
    token_counts = materialize_summary(
        tokens.groupBy("token").count().where("count > 1"), "shingle-counts"
    )
    ranked = (
        skew_join(tokens, token_counts, "token", sizes=token_counts)
        .groupBy("node", "block", "size")
        .agg(ordered_list(["count", "token"])["token"].alias("shared"))
    )
    min_overlap = F.ceil(F.round(F.col("size") * threshold, 6))
    prefix_length = F.greatest(F.array_size("shared") - min_overlap + 1, F.lit(0)).cast(
        "int"
    )
    return ranked.select(
        "node", "block", F.explode(F.slice("shared", 1, prefix_length)).alias("token")
    )
