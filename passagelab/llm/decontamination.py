"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in functions.

Each window of a benchmark item is a set of positional word shingles. A document span that matches all but m
of them must match at least one of any m + 1, so it is enough to search for the m + 1 rarest: the window's prefix
(Chaudhuri et al., ICDE 2006). Frequencies are counted over the whole corpus, which keeps false candidates low.

The corpus is scanned without shuffling its full text. Only positions that match a prefix shingle are passed, with
a few words of context, to the length and position filters and then to word-level verification. Many items may
share a window, so each occurrence references an item set, which is expanded to item ids once per document.
"""

from __future__ import annotations

import math
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passagelab.functions.scalars import coalesce_empty_array, coalesce_zero
from passagelab.llm.documents import (
    row_key,
    unused_column_name,
    text_or_empty,
    join_document_results,
)
from passagelab.operators.bloom import split_by_bloom_filter
from passagelab.operators.hot_keys import skew_join
from passagelab.sources.scratch import materialize

# Every non-alphanumeric ASCII character is a word separator.
_SEPARATORS = "".join(
    character for character in map(chr, range(0x80)) if not character.isalnum()
)


@dataclass(frozen=True)
class WindowMatchConfig:
    """Settings for matching benchmark passages against documents.

    Attributes:
        window_words: sliding window size in words. A shorter item forms a single window.
        shingle_words: shingle size in words. A shorter window forms a single shingle.
        containment: minimum fraction of a window's shingles that a span of the same length must match at the
            same offsets. A value of 1 requires identical words.
        broadcast_shingles: approximate number of 8-byte shingle hashes per broadcast. Each broadcast costs a scan.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0
    broadcast_shingles: int = 4_000_000

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                "Windows and shingles need at least one word, and containment must be in (0, 1]"
            )


class Matches(NamedTuple):
    """Results of searching the corpus for benchmark windows.

    Attributes:
        occurrences: window matches, with the document's ``row`` key, the ``start`` and ``end`` word offsets, and
            the ``item_set`` containing the window. Row size is independent of the number of items in the set.
        item_sets: the ``item_ids`` of each ``item_set``.
        lengths: the ``n_words`` of each ``row``.
    """

    occurrences: DataFrame
    item_sets: DataFrame
    lengths: DataFrame


def mark_contamination(
    docs: DataFrame, items: DataFrame, config: WindowMatchConfig = WindowMatchConfig()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``contaminated``, given ``items`` with ``item_id`` and ``text``.

    ``n_hit`` counts the words covered by any matching window. ``item_ids`` holds the distinct ids of the matching
    items as sorted strings; an item with a null id counts towards ``n_hit`` but is not listed. Null and empty texts
    have no words, in either input. Duplicate rows each get the result for their own text, and duplicate items
    have no effect. Other columns pass through unless they share a name with one of the four output columns.
    """
    matches = find_matches(docs, items, config)
    hits_by_doc = matches.occurrences.groupBy("row").agg(
        _count_covered_words(
            F.sort_array(F.collect_set(F.struct("start", "end")))
        ).alias("n_hit"),
        F.collect_set("item_set").alias("item_sets"),
    )
    hits_by_doc = materialize(hits_by_doc, "leaks")
    item_ids_by_doc = (
        skew_join(
            hits_by_doc.select("row", F.explode("item_sets").alias("item_set")),
            matches.item_sets,
            "item_set",
        )
        .select("row", F.explode("item_ids").alias("item_id"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )

    def derive_columns(result: Column) -> dict[str, Column]:
        n_hit = coalesce_zero(result["n_hit"])
        item_ids = coalesce_empty_array(result["item_ids"])
        return {
            "n_words": result["n_words"],
            "n_hit": n_hit,
            "item_ids": item_ids,
            "contaminated": n_hit > 0,
        }

    results = matches.lengths.join(hits_by_doc.drop("item_sets"), "row", "left").join(
        item_ids_by_doc, "row", "left"
    )
    return join_document_results(docs, results, derive_columns)


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: WindowMatchConfig = WindowMatchConfig()
) -> DataFrame:
    """Drop documents that match any benchmark window, leaving the remaining rows unchanged."""
    key = unused_column_name(docs, "row")
    occurrences = find_matches(docs, items, config).occurrences
    contaminated_keys = materialize(
        occurrences.select(F.col("row").alias(key)).distinct(), "leaks"
    )
    candidates, clean = split_by_bloom_filter(
        docs.withColumn(key, row_key()), contaminated_keys, key
    )
    return clean.unionByName(candidates.join(contaminated_keys, key, "left_anti")).drop(
        key
    )


def find_matches(
    docs: DataFrame, items: DataFrame, config: WindowMatchConfig = WindowMatchConfig()
) -> Matches:
    """Find matches in two passes over the corpus: count the benchmark shingles, then search for the rarest."""
    windows = materialize(_windows(items, config), "item-windows")
    widths = windows.agg(F.collect_set("width")).first()[0]
    item_shingles = windows.drop("item_ids").withColumn(
        "offset", F.explode(_shingle_offsets())
    )
    item_shingles = item_shingles.withColumn(
        "shingle", _shingle_hash("window", "offset")
    )
    doc_shingles = _document_shingles(docs, sorted(widths) or [config.shingle_words])

    frequencies = _scan_for_shingles(
        item_shingles, doc_shingles, _count_shingles, config
    )
    prefixes = materialize(
        _select_prefix_shingles(item_shingles, frequencies, config), "item-prefixes"
    )
    probes = _scan_for_shingles(
        prefixes, doc_shingles, lambda flagged: _build_probes(flagged, config), config
    )
    return Matches(
        occurrences=_verify_probes(probes.where(F.isnotnull("context")), prefixes),
        item_sets=windows.select("item_set", "item_ids").dropDuplicates(["item_set"]),
        lengths=probes.select("row", F.col("n_words").cast("bigint")).distinct(),
    )


def _scan_for_shingles(
    shingles: DataFrame,
    places: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    config: WindowMatchConfig,
) -> DataFrame:
    """Broadcast ``shingles`` in blocks, flag matches in ``places`` with ``is_wanted``, and apply ``transform``."""
    hashes = shingles.select("shingle", F.lit(True).alias("is_wanted")).distinct()
    n_blocks = max(1, math.ceil(hashes.count() / config.broadcast_shingles))
    blocks = (
        hashes.where(F.pmod("shingle", F.lit(n_blocks)) == block)
        for block in range(n_blocks)
    )
    flagged = (places.join(F.broadcast(block), "shingle", "left") for block in blocks)
    return reduce(
        DataFrame.unionByName,
        (materialize(transform(df), "found-shingles") for df in flagged),
    )


def _count_shingles(places: DataFrame) -> DataFrame:
    return (
        places.where("is_wanted")
        .groupBy("shingle")
        .agg(F.count("*").alias("frequency"))
    )


def _build_probes(places: DataFrame, config: WindowMatchConfig) -> DataFrame:
    """Return flagged positions with their ``context`` words, plus each text's first position to record its length."""
    context_radius = config.window_words - 1
    context_start = F.greatest(F.col("position") - context_radius, F.lit(0))
    return places.where(F.col("is_wanted") | (coalesce_zero("position") == 0)).select(
        "row",
        "shingle",
        "position",
        F.array_size("words").alias("n_words"),
        context_start.alias("context_start"),
        F.when(
            F.col("is_wanted"),
            F.slice("words", context_start + 1, 2 * context_radius + 1),
        ).alias("context"),
    )


def _verify_probes(probes: DataFrame, prefixes: DataFrame) -> DataFrame:
    start = F.col("position") - F.col("offset")
    length = F.array_size("window")
    is_long_enough = F.col("n_words") >= length
    is_in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    is_contained = _count_shared_shingles(start - F.col("context_start")) >= F.col(
        "n_needed"
    )
    return (
        skew_join(
            probes,
            prefixes,
            "shingle",
            sizes=prefixes.select("shingle", "frequency").distinct(),
        )
        .where(F.when(is_long_enough & is_in_bounds, is_contained))
        .select("row", start.alias("start"), (start + length).alias("end"), "item_set")
    )


def _words() -> Column:
    """Split ``text`` into words, lowercasing ASCII letters. This is several times faster than regex matching."""
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalized = F.translate(
        text_or_empty(), string.ascii_uppercase + _SEPARATORS, replacements
    )
    return F.array_remove(F.split(normalized, " "), "")


def _shingle_hash(words_col: str, position_col: str) -> Column:
    return F.xxhash64(F.slice(words_col, F.col(position_col) + 1, F.col("width")))


def _windows(items: DataFrame, config: WindowMatchConfig) -> DataFrame:
    """Return each distinct ``window`` with its ``item_ids``, their hash as ``item_set``, and its shingle ``width``."""
    last_start = F.greatest(F.array_size("words") - config.window_words, F.lit(0))
    return (
        items.select(F.col("item_id").cast("string"), _words().alias("words"))
        .where(F.array_size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(0), last_start)))
        .groupBy(
            F.slice("words", F.col("start") + 1, config.window_words).alias("window")
        )
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
        .withColumn("item_set", F.unhex(F.sha2(F.to_json("item_ids"), 256)))
        .withColumn(
            "width", F.least(F.array_size("window"), F.lit(config.shingle_words))
        )
    )


def _document_shingles(docs: DataFrame, widths: list[int]) -> DataFrame:
    # With a non-outer explode, Spark would split each text a second time to filter out empty ones.
    return (
        docs.select(row_key().alias("row"), _words().alias("words"))
        .select("*", F.posexplode_outer("words").alias("position", "word"))
        .withColumn("width", F.explode(F.lit(widths)))
        .withColumn("shingle", _shingle_hash("words", "position"))
    )


def _select_prefix_shingles(
    shingles: DataFrame, frequencies: DataFrame, config: WindowMatchConfig
) -> DataFrame:
    """Select each window's rarest shingles, one of which any match must contain. Skip those not in the corpus."""
    n_shingles = F.array_size(_shingle_offsets())
    n_needed = F.ceil(F.round(n_shingles * config.containment, 9))
    rank_window = Window.partitionBy("window").orderBy(
        F.asc_nulls_first("frequency"), "shingle", "offset"
    )
    return (
        shingles.join(frequencies, "shingle", "left")
        .withColumns({"n_needed": n_needed, "rank": F.row_number().over(rank_window)})
        .where((F.col("rank") <= n_shingles - n_needed + 1) & F.isnotnull("frequency"))
        .drop("rank")
    )


def _shingle_offsets() -> Column:
    return F.sequence(F.lit(0), F.array_size("window") - F.col("width"))


def _count_shared_shingles(start_in_context: Column) -> Column:
    def is_shared(offset: Column) -> Column:
        doc_shingle = F.slice("context", start_in_context + offset + 1, F.col("width"))
        return doc_shingle == F.slice("window", offset + 1, F.col("width"))

    return F.array_size(F.filter(_shingle_offsets(), is_shared))


def _count_covered_words(sorted_spans: Column) -> Column:
    def make_accumulator(total: Column, end: Column) -> Column:
        return F.struct(total.cast("bigint").alias("total"), end.alias("end"))

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return make_accumulator(
            acc["total"] + end - F.greatest(acc["end"], span["start"]), end
        )

    return F.aggregate(sorted_spans, make_accumulator(F.lit(0), F.lit(0)), merge_span)[
        "total"
    ]
