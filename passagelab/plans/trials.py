"""Evaluate many parameter sets, computing shared work only once."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import astuple
from functools import cached_property, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.functions.metrics import METRICS
from passagelab.operators.chunking import (
    Chunking,
    batch_chunkings,
    split_documents_per_chunking,
)
from passagelab.operators.embedding import Embedder, embed_per_model
from passagelab.operators.hits import SearchColumns
from passagelab.operators.judging import Judge, LexicalJudge, metric_means
from passagelab.operators.parameters import PARAMETERS, Parameters
from passagelab.operators.search import retrieve_and_count
from passagelab.sources.literals import collect_settings, create_local_dataframe
from passagelab.sources.scratch import materialize

# The parameters that determine the contents of an index.
INDEX_PARAMETERS = ["chunk_size", "chunk_overlap", "embed_model"]

_SEARCH_SCHEMA = "chunk_size int, chunk_overlap int, embed_model string, depth int"
_RETRIEVED_COLUMN_TYPES = {
    "chunk_size": "int",
    "chunk_overlap": "int",
    "embed_model": "string",
    "retrieved_chunks": "array<string>",
}


class Trials:
    """Scores parameter sets on one corpus and one table of questions.

    Several chunkings and models share one corpus scan, and the trial indexes are searched on the fly,
    without being persisted or shuffled. Each index is searched once, with the largest ``top_k`` among its
    configs; a smaller ``top_k`` uses a prefix of those hits. Only the retrieved chunks and the index
    sizes are cached between calls.
    """

    def __init__(
        self,
        documents: DataFrame,
        questions: DataFrame,
        embedders: Mapping[str, Embedder],
        judge: Judge = LexicalJudge(),
    ) -> None:
        self.documents = documents.select("id", "text")
        self.questions = questions.select("question_id", "question")
        self.embedders = embedders
        self.judge = judge
        self._depths: dict[tuple[Chunking, str], int] = {}
        self._retrieved = self.questions.limit(0).withColumns(
            {c: F.lit(None).cast(t) for c, t in _RETRIEVED_COLUMN_TYPES.items()}
        )
        self._sizes = self._retrieved.select(
            *INDEX_PARAMETERS, F.lit(0).cast("bigint").alias("n_objects")
        )

    def contexts(self, configs: DataFrame, depth: int = 1) -> DataFrame:
        """Return ``retrieved_chunks`` per question and distinct parameter set. All ``configs`` must be valid.

        New searches request at least ``depth`` hits, so a later call with a larger ``top_k`` can reuse them.
        """
        spark = configs.sparkSession
        distinct_configs = configs.select(*PARAMETERS).distinct()
        param_sets = sorted(
            Parameters(*row) for row in collect_settings(distinct_configs)
        )
        required_depths = {
            (params.chunking, params.embed_model): params.top_k for params in param_sets
        }
        missing_depths = {
            index_key: k
            for index_key, k in required_depths.items()
            if k > self._depths.get(index_key, 0)
        }
        if missing_depths:
            self._search(
                {
                    index_key: max(depth, k)
                    for index_key, k in sorted(missing_depths.items())
                }
            )
        # Repartition because scoring costs far more per byte than Spark assumes when it sizes tasks.
        retrieved = self._retrieved.repartition(spark.sparkContext.defaultParallelism)
        contexts = retrieved.join(
            F.broadcast(
                create_local_dataframe(spark, param_sets, distinct_configs.schema)
            ),
            INDEX_PARAMETERS,
        )
        return contexts.withColumn(
            "retrieved_chunks", F.slice("retrieved_chunks", 1, F.col("top_k"))
        )

    def means(self, configs: DataFrame, depth: int = 1) -> DataFrame:
        """Return metric means per distinct parameter set in valid ``configs``. Every action reruns the judge."""
        return (
            self.judge.score(self.contexts(configs, depth))
            .groupBy(*PARAMETERS)
            .agg(*metric_means())
        )

    def score(self, configs: DataFrame, depth: int = 1) -> DataFrame:
        """Join valid ``configs`` to their metric means over all questions and materialize the result."""
        scored = configs.join(self.means(configs, depth), PARAMETERS, "left")
        return materialize(scored.select(*configs.columns, *METRICS), "trials")

    def chunk_counts(self) -> DataFrame:
        """Return ``n_chunks`` for each non-empty index searched so far, as counted during the search."""
        return self._sizes.distinct().withColumnRenamed("n_objects", "n_chunks")

    @cached_property
    def _embedded_questions(self) -> DataFrame:
        return materialize(
            embed_per_model(self.questions, self.embedders, "question"),
            "trial-questions",
        )

    def _search(self, depths: Mapping[tuple[Chunking, str], int]) -> None:
        models_by_chunking: dict[Chunking, list[str]] = defaultdict(list)
        for chunking, model in depths:
            models_by_chunking[chunking].append(model)
        chunkings_by_models: dict[tuple[str, ...], list[Chunking]] = defaultdict(list)
        for chunking, models in models_by_chunking.items():
            chunkings_by_models[tuple(models)].append(chunking)

        batch_results = [
            self._search_pass(batch, models, depths)
            for models, chunkings in chunkings_by_models.items()
            for batch in batch_chunkings(chunkings)
        ]
        new_contexts = materialize(
            reduce(DataFrame.unionByName, batch_results), "trial-contexts"
        )
        if any(index_key in self._depths for index_key in depths):
            self._retrieved = self._retrieved.join(
                new_contexts, [*INDEX_PARAMETERS, "question_id"], "left_anti"
            )
        self._retrieved = self._retrieved.unionByName(new_contexts)
        self._depths.update(depths)

    def _search_pass(
        self,
        chunkings: Sequence[Chunking],
        models: Sequence[str],
        depths: Mapping[tuple[Chunking, str], int],
    ) -> DataFrame:
        embedders = {model: self.embedders[model] for model in models}
        index = embed_per_model(
            split_documents_per_chunking(self.documents, chunkings), embedders
        )
        search_rows = [
            (*astuple(chunking), model, depths[chunking, model])
            for chunking in chunkings
            for model in models
        ]
        searches = create_local_dataframe(
            index.sparkSession, search_rows, _SEARCH_SCHEMA
        )
        queries = self._embedded_questions.join(F.broadcast(searches), "embed_model")
        contexts, sizes = retrieve_and_count(
            queries, index, F.col("depth"), SearchColumns(within=INDEX_PARAMETERS)
        )
        self._sizes = self._sizes.unionByName(sizes)
        return contexts.select(*self._retrieved.columns)
