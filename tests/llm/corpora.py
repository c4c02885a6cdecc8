"""Small test corpora and related helpers. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passagelab.sources.literals import create_local_dataframe
from tests.support import data_dir, rows_of, settings

# Names that operators use for temporary columns, and names that need quoting.
CLASHING_NAMES = [
    *(
        "_row",
        "__row",
        "_found",
        "_value",
        "_rank",
        "_digest",
        "_winner",
        "_slot",
        "_owner",
        "_draw",
        "_is_changed",
    ),
    *(
        "row",
        "label",
        "node",
        "words",
        "lines",
        "count",
        "first",
        "position",
        "text_sha256",
        "a.b",
        "c`d",
    ),
]


def generate_text(n_words: int, seed: int | str) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("bdfgklmnprst", k=2)) + rng.choice("aeiou")
        for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null and duplicate ids, exact duplicates, and null, empty, blank, unusual and long texts."""
    duplicate_text = generate_text(30, "repeated")
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n"),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, generate_text(30, "same id")),
        (None, duplicate_text),
        (None, generate_text(30, "no id")),
        (None, None),
        (-5, "?!... \x00\x1f"),
        (6, "Ünï 語 😀 café\xa0ΟΔΟΣ"),
        (7, "\n".join(generate_text(8, line) for line in range(10_000))),
        (8, "x" * 200_000),
        (2**63 - 1, "one"),
    ]


def documents(spark, rows) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` pairs."""
    return create_local_dataframe(spark, rows, "doc_id bigint, text string")


def make_documents_with_extra_columns(spark, rows, *extra_names: str) -> DataFrame:
    """Extend :func:`documents` with a null column, a map column, and a column per clashing name holding that name."""
    extra_columns = {name: F.lit(name) for name in (*CLASHING_NAMES, *extra_names)}
    return documents(spark, rows).withColumns(
        {
            "source": F.lit(None).cast("string"),
            "tags": F.create_map(F.lit("k"), F.lit(1)),
            **extra_columns,
        }
    )


def check_passthrough_and_collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` as sorted rows, asserting that names are unique and passthrough columns are unchanged."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    rows = rows_of(
        df, *columns, *("`" + name.replace("`", "``") + "`" for name in CLASHING_NAMES)
    )
    assert all(list(row[len(columns) :]) == CLASHING_NAMES for row in rows)
    return [row[: len(columns)] for row in rows]


def sort_rows(rows) -> list[tuple]:
    """Sort expected rows with nulls first, matching the order of ``rows_of``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def generated(scale: str, table_name: str = "documents") -> pa.Table:
    """Read a generated table at the given scale factor."""
    return pq.read_table(Path(data_dir(scale), f"{table_name}.parquet"))


def generated_rows(scale: str) -> list[tuple[int, str]]:
    """Return the generated documents as ``(doc_id, text)`` pairs."""
    return list(zip(*generated(scale).select(["doc_id", "text"]).to_pydict().values()))


def plan_without_broadcasts(spark, operator: Callable[[DataFrame], DataFrame]) -> str:
    """Return an operator's formatted plan on the generated documents, with auto-broadcast and AQE disabled."""
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        result = operator(
            spark.read.parquet(f"{data_dir('sf0.001')}/documents.parquet")
        )
        return spark._jvm.PythonSQLUtils.explainString(
            result._jdf.queryExecution(), "formatted"
        )


def count_text_shuffles(plan: str) -> int:
    """Count the shuffles in a formatted plan whose input includes a text column."""
    return len(re.findall(r"\) Exchange\nInput .*text#", plan))


def write_corpus(output_dir: Path, rows=(), labels=(), items=()) -> str:
    """Write the three input tables for the built-in jobs and return their directory."""
    long, string = pa.int64(), pa.string()
    tables = {
        "documents": (
            rows,
            {
                "doc_id": long,
                "text": string,
                "lang": string,
                "source": string,
                "n_chars": long,
            },
        ),
        "labels": (labels, {"doc_id": long, "quality": pa.int32()}),
        "benchmark": (items, {"item_id": long, "text": string}),
    }
    for name, (table_rows, column_types) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row)) for row in table_rows],
            pa.schema(column_types),
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
