"""Parse raw JSON search responses from a vector store.

A valid body is a single complete JSON object with no errors and exactly one list of hits::

    {"data": {"Get": {"<collection>": [{"passage": "...", "_additional": {"distance": 0.25}}]}}}
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIT_LISTS_TYPE = (
    "map<string, array<struct<passage: string, _additional: struct<distance: string>>>>"
)
_BODY_SCHEMA = f"errors array<string>, data struct<Get: {_HIT_LISTS_TYPE}>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class BadResponseError(ValueError):
    """Raised when a response body has no usable result. The message is the ``fault`` code."""


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into ``collection_name`` and ``hits``, or set ``fault`` if it is invalid.

    Each hit has a ``passage`` and a ``distance``. Supports streaming DataFrames.
    """
    # Spark's JSON parser stops after the first value. To detect trailing content, wrap the body in an array
    # followed by its checksum, then verify that the second element is that checksum.
    checksum = F.xxhash64("body").cast("string")
    wrapped_body = F.concat(F.lit("["), "body", F.lit(","), checksum, F.lit("]"))

    def extract_parts(document: Column) -> Column:
        return F.struct(
            F.get(F.from_json(wrapped_body, "array<string>", _STRICT_JSON_OPTIONS), 1)
            .eqNullSafe(checksum)
            .alias("is_whole"),
            F.array_size(document["errors"]).alias("n_errors"),
            F.map_entries(document["data"]["Get"]).alias("members"),
        )

    parts = F.transform(
        F.array(F.from_json("body", _BODY_SCHEMA, _STRICT_JSON_OPTIONS)), extract_parts
    )
    # The generator blocks predicate pushdown, which would make downstream filters parse the body again.
    return responses.select("*", F.inline(F.transform(parts, _build_response_struct)))


def _build_response_struct(parts: Column) -> Column:
    member = F.get(parts["members"], 0)
    hits = member["value"]
    has_hit_list = (F.array_size(parts["members"]) == 1) & F.forall(
        hits, lambda hit: hit.isNotNull()
    )
    fault = (
        F.when(F.coalesce("body", F.lit("")) == "", "empty_body")
        .when(~parts["is_whole"], "not_json")
        .when(parts["n_errors"] > 0, "store_error")
        .when(~has_hit_list.eqNullSafe(True), "no_hit_list")
    )
    return F.struct(
        fault.alias("fault"),
        F.when(fault.isNull(), member["key"]).alias("collection_name"),
        F.when(fault.isNull(), F.transform(hits, _flatten_hit)).alias("hits"),
    )


def _flatten_hit(hit: Column) -> Column:
    distance = hit["_additional"]["distance"].try_cast("double")
    return F.struct(hit["passage"].alias("passage"), distance.alias("distance"))


def explode_response_hits(parsed: DataFrame) -> DataFrame:
    """Explode parsed responses into one row per hit, ranked by list position."""
    hits = parsed.select("*", F.posexplode("hits").alias("position", "hit"))
    rank = (F.col("position") + 1).alias("hit_rank")
    return hits.select(
        "response_id",
        rank,
        "request_id",
        "collection_name",
        "hit.passage",
        "hit.distance",
    )


def parse_passages(body: str | None) -> list[str | None]:
    """Parse the passages from a single response body, so a client can decide immediately whether to retry."""
    if not body:
        raise BadResponseError("empty_body")
    try:
        document = json.loads(
            body, parse_constant=_reject_json_constant, object_pairs_hook=_JsonObject
        )
    except ValueError:
        raise BadResponseError("not_json") from None
    if _get_member(document, "errors", list):
        raise BadResponseError("store_error")
    match _get_member(
        _get_member(document, "data", _JsonObject), "Get", _JsonObject
    ).listed:
        case [list(hits)] if all(isinstance(hit, dict) for hit in hits):
            return [_as_text(hit.get("passage")) for hit in hits]
    raise BadResponseError("no_hit_list")


class _JsonObject(dict):
    """A JSON object that maps duplicate keys to their last value and retains all values in ``listed``."""

    def __init__(self, members: Sequence[tuple[str, Any]] = ()) -> None:
        super().__init__(members)
        self.listed = [value for _, value in members]


def _get_member(parent: Any, name: str, expected_type: type) -> Any:
    value = parent.get(name) if isinstance(parent, dict) else None
    return value if isinstance(value, expected_type) else expected_type()


def _as_text(value: Any) -> str | None:
    return (
        value
        if value is None or isinstance(value, str)
        else json.dumps(value, separators=(",", ":"))
    )


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")
