"""Keyword, vector and hybrid (rank fusion) retrieval from a collection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.operators.hits import (
    SearchColumns,
    collect_contexts,
    join_carried_columns,
)
from passagelab.operators.keywords import fuse_rankings
from passagelab.operators.search import STORE_TOP_K, nearest_neighbours
from passagelab.plans.keyword_indexes import get_or_build_keyword_index
from passagelab.sources.collections import Collection
from passagelab.sources.scratch import materialize

KEYWORD, VECTOR, HYBRID = METHODS = "keyword", "vector", "hybrid"


def retrieve_per_method(
    questions: DataFrame,
    collection: Collection,
    top_k: int,
    methods: Sequence[str] = METHODS,
    columns: SearchColumns = SearchColumns(),
) -> DataFrame:
    """Return one row per embedded question and ``method``, with the same array columns as ``retrieve_contexts``.

    Each search runs once. Fusion uses the top ``max(top_k, 25)`` hits of each ranking. Only vector hits have distances.
    """
    if columns.within:
        raise ValueError(
            "A keyword index covers a whole collection, so it cannot be searched within a part of it"
        )
    key = columns.query
    depth = max(top_k, STORE_TOP_K) if HYBRID in methods else top_k
    rankings = {}
    if {KEYWORD, HYBRID}.intersection(methods):
        rankings[KEYWORD] = materialize(
            get_or_build_keyword_index(collection).search(questions, depth, key),
            "keyword-hits",
        )
    if {VECTOR, HYBRID}.intersection(methods):
        rankings[VECTOR] = materialize(
            nearest_neighbours(questions, collection.read(), depth, columns),
            "vector-hits",
        )
    if HYBRID in methods:
        rankings[HYBRID] = fuse_rankings(list(rankings.values()), top_k, key)

    def get_top_k_hits(method: str) -> DataFrame:
        distance = (
            F.col("distance")
            if method == VECTOR
            else F.lit(None).cast("double").alias("distance")
        )
        ranked = rankings[method].select(
            *key, F.lit(method).alias("method"), "hit_rank", "id", distance
        )
        return ranked.where(F.col("hit_rank") <= top_k)

    method_columns = replace(columns, query_key=[*key, "method"], carry=["text"])
    hits = join_carried_columns(
        reduce(DataFrame.unionByName, map(get_top_k_hits, methods)),
        collection.read(),
        method_columns,
    )
    return collect_contexts(
        questions.withColumn("method", F.explode(F.lit(list(methods)))),
        hits,
        method_columns,
    )
