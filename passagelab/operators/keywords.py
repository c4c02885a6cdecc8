"""BM25 keyword search over an inverted index, and reciprocal rank fusion.

Nearly every chunk shares a common word with a question, so joining on all query tokens would approach a cross join.
MaxScore pruning (Turtle and Flood, 1995) avoids this without losing hits. The rarest query tokens give a lower bound
on the score of the k-th hit. The most common tokens, whose combined maximum score is below that bound, generate no
candidates: they only add to the scores of candidates matched by the other tokens.

The index is updated incrementally without scanning existing postings. New chunks add postings, deleted chunks
retract theirs, and the resulting count deltas are applied to the term statistics.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagelab.functions.memory import release_memory, text_slices
from passagelab.functions.scalars import coalesce_zero, rounded
from passagelab.functions.text import tokens
from passagelab.functions.token_batches import tokenize_batch
from passagelab.operators.bloom import apply_bloom_filter
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize

# Standard BM25 parameters: k1 (term frequency saturation) and b (length normalization).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# Standard reciprocal rank fusion constant, which keeps a single top rank from outweighing two high ranks.
RANK_OFFSET = 60

# Tolerance well above any error from summation order or rounding, so ties are never pruned.
_SLACK = 1e-6


def postings_of(chunks: DataFrame) -> DataFrame:
    """Build postings of ``token``, chunk ``id``, term ``frequency`` and chunk ``length``, without a shuffle."""

    def build_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            full_batch[span]
            for full_batch in batches
            for span in text_slices(full_batch["text"])
        ):
            vocabulary, text_indices, token_ids = tokenize_batch(batch["text"])
            pairs, frequencies = np.unique(
                token_ids.astype(np.int64) << 32 | text_indices, return_counts=True
            )
            row_indices = pairs & 0xFFFFFFFF
            names = ["token", "id", "frequency", "length"]
            lengths = np.bincount(text_indices)[row_indices]
            yield pa.record_batch(
                [
                    vocabulary.take(pairs >> 32),
                    batch["id"].take(row_indices),
                    frequencies,
                    lengths,
                ],
                names,
            )
            release_memory()

    return chunks.select("id", "text").mapInArrow(
        build_postings, "token string, id string, frequency bigint, length bigint"
    )


def compute_term_stats(
    postings: DataFrame, n_chunks: int, n_tokens: int | None = None
) -> DataFrame:
    """Compute the BM25 statistics of each ``token``.

    These are ``n_holders`` (document frequency), ``n_uses`` (total occurrences), ``rarity`` (IDF),
    ``ceiling`` (maximum score) and ``mean_length`` (average chunk length).

    ``n_tokens`` is the sum of all term frequencies. If omitted, the postings are read twice.
    """
    mean_length = _mean_length(postings.select(*_count_deltas(1)), n_chunks, n_tokens)
    enriched_df = postings.withColumn("mean_length", F.lit(mean_length))
    return _aggregate_term_stats(
        enriched_df.select(*_count_deltas(1), _saturated_frequency().alias("peak")),
        n_chunks,
        mean_length,
    )


def updated_terms(
    terms: DataFrame, added: DataFrame, retracted: DataFrame, n_chunks: int
) -> DataFrame:
    """Apply ``added`` and ``retracted`` postings to the term statistics. ``n_chunks`` is the count after the update.

    The result matches :func:`compute_term_stats`, except that ``ceiling`` may overestimate the maximum score.
    Searches then prune less but return the same hits.
    """
    retractions = retracted.select(*_count_deltas(-1))
    mean_length = _mean_length(
        terms.select(*retractions.columns)
        .union(added.select(*_count_deltas(1)))
        .union(retractions),
        n_chunks,
    )
    # A saturated frequency grows by at most the same factor as the mean length.
    growth_factor = F.greatest(
        F.lit(1.0), F.try_divide(F.lit(mean_length), "mean_length")
    )
    max_saturated_tf = F.least(
        F.lit(SATURATION + 1), growth_factor * F.col("ceiling") / F.col("rarity")
    )
    enriched_df = added.withColumn("mean_length", F.lit(mean_length))
    partial_stats = terms.select(
        *retractions.columns, max_saturated_tf.alias("peak")
    ).union(enriched_df.select(*_count_deltas(1), _saturated_frequency()))
    return _aggregate_term_stats(
        partial_stats.unionByName(retractions, allowMissingColumns=True),
        n_chunks,
        mean_length,
    )


@dataclass(frozen=True)
class KeywordIndex:
    """An inverted index holding the stored results of :func:`postings_of` and :func:`compute_term_stats`.

    Each ``retracted`` row cancels one identical posting, so a chunk that is deleted and re-added appears once.
    """

    postings: DataFrame
    terms: DataFrame
    retracted: DataFrame | None = None

    def search(
        self, questions: DataFrame, top_k: int, key: Sequence[str] = ("question_id",)
    ) -> DataFrame:
        """Return ``hit_rank``, ``id`` and ``score`` for the top chunks that share a token with each ``question``.

        Query tokens are deduplicated. Scores are compared at 9 decimal places, with ties broken by the lowest id.
        """
        token_col = F.explode(F.array_distinct(tokens("question"))).alias("token")
        query_tokens = self._weigh_tokens(
            questions.select(F.struct(*key).alias("asker"), token_col), top_k
        )
        candidates = self._matches(query_tokens.where("NOT is_common")).groupBy(
            "asker", "id", "floor", "headroom"
        )
        candidates = candidates.agg(F.sum(_bm25_score()).alias("score")).where(
            "score + headroom >= floor"
        )
        candidates = materialize(
            candidates.select("asker", "id", "score"), "keyword-candidates"
        )

        common_tokens = query_tokens.where("is_common")
        common_postings = self._likely_postings(token=common_tokens, id=candidates)
        common_scores = (
            skew_join(candidates, common_tokens, "asker")
            .join(common_postings, ["token", "id"])
            .withColumn("score", _bm25_score())
        )
        ranked_df = _best(
            candidates.unionByName(common_scores.select(*candidates.columns)),
            top_k,
            ["asker"],
        )
        return ranked_df.select("asker.*", "hit_rank", "id", "score")

    def _weigh_tokens(self, query_tokens: DataFrame, top_k: int) -> DataFrame:
        """Return each question's indexed tokens with its MaxScore bounds.

        ``floor`` is the pruning threshold, and ``headroom`` is the maximum score that the common tokens can add.
        """
        indexed_tokens = materialize(
            skew_join(query_tokens, self.terms, "token"), "tokens"
        )
        query_window = Window.partitionBy("asker")
        rarer_window = query_window.orderBy("n_holders", "token").rowsBetween(
            Window.unboundedPreceding, -1
        )
        rarest_tokens = indexed_tokens.withColumn(
            "n_found", coalesce_zero(F.max("n_holders").over(rarer_window))
        ).where(F.col("n_found") < top_k)
        initial_hits = _best(
            self._matches(rarest_tokens).withColumn("score", _bm25_score()),
            top_k,
            ["asker"],
        )
        thresholds = initial_hits.where(F.col("hit_rank") == top_k).select(
            "asker", (F.col("score") - _SLACK).alias("floor")
        )

        is_common = F.sum("ceiling").over(
            query_window.orderBy(F.desc("n_holders"), "token")
        ) < F.col("floor")
        flagged_tokens = (
            indexed_tokens.join(thresholds, "asker", "left")
            .fillna(0, ["floor"])
            .withColumn("is_common", is_common)
        )
        max_common_score = coalesce_zero(
            F.sum(F.when(F.col("is_common"), F.col("ceiling"))).over(query_window)
        )
        return materialize(
            flagged_tokens.withColumn("headroom", max_common_score), "weighed-tokens"
        )

    def _matches(self, query_tokens: DataFrame) -> DataFrame:
        doc_frequencies = query_tokens.select("token", "n_holders").distinct()
        return skew_join(
            self._likely_postings(token=query_tokens),
            query_tokens,
            "token",
            sizes=doc_frequencies,
        )

    def _likely_postings(self, **filter_dfs: DataFrame) -> DataFrame:
        """Return the active postings that pass a Bloom filter on each join key.

        Filtering comes first, so only possible matches are shuffled to apply retractions.
        """

        def prefilter(df: DataFrame) -> DataFrame:
            for key, filter_df in filter_dfs.items():
                df = apply_bloom_filter(df, filter_df, key)
            return df

        postings = prefilter(self.postings)
        return (
            postings
            if self.retracted is None
            else postings.exceptAll(prefilter(self.retracted))
        )


def fuse_rankings(
    rankings: Iterable[DataFrame], top_k: int, key: Sequence[str] = ("question_id",)
) -> DataFrame:
    """Combine rankings with reciprocal rank fusion and return the ``top_k`` chunks per question."""
    rrf_scores = (
        hits.select(*key, "id", (1 / (RANK_OFFSET + F.col("hit_rank"))).alias("score"))
        for hits in rankings
    )
    return _best(reduce(DataFrame.unionByName, rrf_scores), top_k, key)


def _count_deltas(sign: int) -> list[Column]:
    """Return a posting's token and its signed contributions to that token's counts."""
    return [
        F.col("token"),
        F.lit(sign).alias("n_holders"),
        (sign * F.col("frequency")).alias("n_uses"),
    ]


def _mean_length(
    counts: DataFrame, n_chunks: int, n_tokens: int | None = None
) -> float:
    if n_tokens is None:
        n_tokens = counts.agg(coalesce_zero(F.sum("n_uses"))).first()[0]
    return n_tokens / max(1, n_chunks)


def _aggregate_term_stats(
    partial_stats: DataFrame, n_chunks: int, mean_length: float
) -> DataFrame:
    sums = (F.sum(column).alias(column) for column in ("n_holders", "n_uses"))
    term_counts = (
        partial_stats.groupBy("token")
        .agg(*sums, F.max("peak").alias("peak"))
        .where("n_holders > 0")
    )
    idf = F.log(1 + (n_chunks - F.col("n_holders") + 0.5) / (F.col("n_holders") + 0.5))
    weights = {
        "rarity": idf,
        "ceiling": idf * F.col("peak"),
        "mean_length": F.lit(mean_length),
    }
    return term_counts.withColumns(weights).drop("peak")


def _saturated_frequency() -> Column:
    length_norm = SATURATION * (
        1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.col("mean_length")
    )
    return (SATURATION + 1) * F.col("frequency") / (F.col("frequency") + length_norm)


def _bm25_score() -> Column:
    return F.col("rarity") * _saturated_frequency()


def _best(partial_scores: DataFrame, top_k: int, key: Sequence[str]) -> DataFrame:
    total_scores = partial_scores.groupBy(*key, "id").agg(
        rounded(F.sum("score")).alias("score")
    )
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("score"), "id"))
    return total_scores.select(*key, rank.alias("hit_rank"), "id", "score").where(
        F.col("hit_rank") <= top_k
    )
