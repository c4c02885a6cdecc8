"""Small versions of the standard tables, covering the edge cases most likely to break a job.

All texts, replies and response bodies are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passagelab.sources.tables import SCHEMAS
from tests.support import timestamp_at

WORDS = (
    "red fox den rain fell cats sleep über café жук 42 river stone moss lamp".split()
)
LONG_NAME = "語" * 300
DATASETS = ["main", "Main", "", "007", "a/b=c%*", "Zoë", LONG_NAME]
DAY = 86_400

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\xa0\u3000\t",
    "?!...",
    "\x1f",
    "x" * 1300,
    "é😀" * 400,
    "RED Fox_den cafe\u0301",
    "red\n\n\n\n\nfox" * 90,
    "\r\n".join(["rain fell on the red fox."] * 45),
    " " * 600 + "den" + " " * 600,
    "a" * 512,
    "a" * 511 + " " + "b" * 511,
]
EDGE_CASE_QUESTIONS = [
    None,
    "",
    "???",
    '  "red"; fox\r\nden\\',
    "RED FOX",
    "fox red",
    "unheard-of words",
    "\nred\rfox\n",
]

EDGE_CASE_FILES = [
    None,
    "",
    "\ufeff\r\n\n",
    "id;question",
    "id,question\n1,red fox",
    "1;red fox\n2;den",
    "id;question;id\n1;red fox;1",
    "ID;question\n1;red fox",
    '\ufeffid;question\r\n0;red fox\r\n\r\n1;"the ""red""; fox\r\nden"\r\n1;\r\n2;""\r\n3; padded \\',
    '\n\nnote;"question";id\nx;rain fell;007\n;cats sleep;"8"\ntoo;few\nfar;too;many;9\n""\n \ny;den;9\n',
    "id;question\n-1;red\n 1;red\n1234567890123456789;red\n123456789012345678;red fox\n٣;red\n;red\n5;a\rb",
    'id;question\n1;the 6" stone\n2;moss lamp\n"3\n";red',
    'id;question\n1;"' + 'red ""fox"" ' * 3000 + '"',
]


def _make_response_body(*passages, **extra_fields) -> str:
    hits = [
        {"_additional": {"distance": 0.1 * (i + 1)}, "passage": passage}
        for i, passage in enumerate(passages)
    ]
    return json.dumps({"data": {"Get": {"Index": hits}}, **extra_fields})


REPEATED_KEYS_BODY = '{"ext": {"a": 1, "a": 2}, "data": {"Get": {"Index": [{"x": 1, "passage": "den", "x": []}]}}}'
# DuckDB accepts NaN as valid JSON and rejects lone surrogates, so these two are excluded from tables read by SQL.
NAN_BODY = '{"data": {"Get": {"Index": [{"_additional": {"distance": NaN}}]}}}'
LONE_SURROGATE_BODY = r'{"data": {"Get": {"Index": [{"passage": "a\ud83d"}]}}}'
VALID_BODIES = [
    _make_response_body(),
    _make_response_body("red fox", None, "red fox", "жук 😀"),
    _make_response_body("den", errors=[]),
    _make_response_body("den", errors="not a list"),
    '{"errors": {"a": [1]}, "data": {"Get": {"Index": [{"_additional": [1], "passage": "x"}, {"passage": "y"}]}}}',
    _make_response_body("den", errors=None, extensions={"Get": {"A": 1, "B": 2}}),
    ' \n{"data": {"other": 1, "Get": {"a.b c": [{}, {"passage": "x", "_additional": null}]}}}\t\n',
    '{"data": {"Get": {"Index": [{"Passage": "no", "_additional": {"distance": 1}}]}}}',
    '{"data": {"Get": {"Index": [{"_additional": {"distance": 25e-3}}]}}}',
    REPEATED_KEYS_BODY,
]
INVALID_BODIES = [
    None,
    "",
    "  ",
    "null",
    "<html>gave up</html>",
    _make_response_body("red fox")[:-1],
    _make_response_body("red fox") + " trailing",
    _make_response_body("red fox") + "," + _make_response_body("den"),
    _make_response_body("red fox") + ",0]",
    f"[{_make_response_body('red fox')}]",
    _make_response_body("red fox").replace('"', "'"),
    _make_response_body("red fox", errors=[{"message": "one shard is down"}]),
    _make_response_body("red fox", errors=[None]),
    '{"data": {"Get": {}}}',
    '{"data": {"Get": {"Index": null}}}',
    '{"data": {"Get": {"Index": [], "Other": []}}}',
    '{"data": {"Get": {"Index": [], "Other": null}}}',
    '{"data": {"Get": {"Index": [{"passage": "a"}, null]}}}',
    '{"data": {"Get": {"Index": ["a"]}}}',
    '{"data": {"Get": {"Index": {"passage": "a"}}}}',
    '{"data": {"get": {"Index": []}}}',
    '{"data": {"Get": {"Index": [], "Index": []}}}',
    '{"data": {"Get": {"Index": [{"passage": "a"}, 7, {"passage": "b"}]}}}',
    '{"data": {"Get": {"Index": [[{"passage": "a"}]]}}}',
    '{"data": {"Get": {"Other": 1, "Index": []}}}',
    '{"data": {"Get": {"Index": "[]"}}}',
    '{"data": [{"Get": {"Index": []}}]}',
]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every standard table, keyed by table name."""
    rng = random.Random(7)

    def random_text(n_words: int) -> str:
        return "".join(
            rng.choice(WORDS) + rng.choice([" "] * 9 + [". ", "\n", "?\n\n"])
            for _ in range(n_words)
        )

    def random_vector(length: int = 64) -> list[float]:
        return [rng.gauss(0, 1) for _ in range(length)]

    def random_timestamp():
        return timestamp_at(rng.choice([0, 1, 60, DAY - 1e-6, DAY, 3 * DAY]))

    def shuffle_with_duplicates(rows: list[tuple]) -> list[tuple]:
        return rng.sample(rows + rows[:5] + rows[:1] * 10, len(rows) + 15)

    duplicate_text = random_text(150)
    duplicate_vector = random_vector()
    edge_case_vectors = [
        None,
        [],
        [0.0] * 64,
        random_vector(32),
        random_vector(32),
        [4 * x for x in duplicate_vector],
    ]
    edge_case_vectors += [
        random_vector(63) + [invalid_value]
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    texts = (
        EDGE_CASE_TEXTS
        + [duplicate_text] * 14
        + [random_text(rng.choice([3, 40, 400])) for _ in range(15)]
    )
    questions = EDGE_CASE_QUESTIONS + [random_text(5) for _ in range(52)]
    stored_vectors = (
        edge_case_vectors
        + [duplicate_vector] * 30
        + [random_vector() for _ in range(50)]
    )
    query_vectors = (
        edge_case_vectors
        + [duplicate_vector] * 3
        + [random_vector() for _ in range(27)]
    )
    requested_at = [random_timestamp() for _ in query_vectors]
    chunk_lists = [None, [], [None], ["..."]] + [
        [random_text(12), None, random_text(9), random_text(4)][: 1 + i % 4]
        for i in range(36)
    ]
    labels = [
        None,
        [],
        [True],
        [None],
        [False, True],
        [False, None, True],
        [True, False, False, True],
        [False] * 5,
    ]
    replies = [
        None,
        "",
        '"INSUFFICIENT information."',
        "Insufficient information here",
        random_text(3),
        random_text(60),
    ]
    scores = [None, math.nan, math.inf, 0.0, 0.0, 0.25, 1 / 3, 0.5, 1.0]
    collection_names = ["Index", "index", "INDEX", "Other", " other"]
    config_question_ranges = [
        (1, (-2, 40)),
        (2, (0, 18)),
        (3, (18, 54)),
        (5, (0, 9)),
        (77, (5, 6)),
    ]
    latencies = [-1, 0, 0.0015, 59, 60, 60.000001]

    return {
        "corpus": [(i - 2, DATASETS[i % 9 % 7], text) for i, text in enumerate(texts)],
        "corpus_changes": shuffle_with_duplicates(
            [
                (
                    i,
                    14 if i % 3 == 0 else rng.randrange(8, 50),
                    i % 4 == 1,
                    rng.choice(texts + [random_text(99)] * 9),
                )
                + (random_timestamp(), timestamp_at(i))
                for i in range(45)
            ]
        ),
        "eval_questions": [
            (i, "abcd"[min(i // 18, 3)], question)
            for i, question in enumerate(questions)
        ],
        "question_files": [
            (i, [*DATASETS, "unknown"][i % 8], text)
            for i, text in enumerate(EDGE_CASE_FILES * 2)
        ],
        "stored_chunks": [
            (
                i,
                (
                    ["Unasked", LONG_NAME][i % 2]
                    if i > 86
                    else collection_names[i % 5 if i > 9 else 0]
                ),
            )
            + (rng.choice(["1_0", "1_0", "A", "a", f"{i}_0"]),)
            + (
                rng.choice([None, 14, 14, 99, i]),
                rng.choice([None, "", "red fox", "den", random_text(20)]),
                vector,
                random_timestamp(),
            )
            for i, vector in enumerate(stored_vectors)
        ],
        "search_requests": shuffle_with_duplicates(
            [
                (
                    i,
                    [*collection_names, "Absent"][i % 6 if i > 12 else 1],
                    questions[i],
                    vector,
                )
                + (
                    [2, None, 100, 1, 3, 2, 5, 0, -1][i % 9],
                    requested_at[i],
                    timestamp_at(i),
                )
                for i, vector in enumerate(query_vectors)
            ]
        ),
        "store_responses": shuffle_with_duplicates(
            [
                (
                    i,
                    request_id,
                    body,
                    requested_at[request_id % 40]
                    + (timestamp_at(rng.choice(latencies)) - timestamp_at(0)),
                )
                for i, body in enumerate(VALID_BODIES * 9 + INVALID_BODIES * 2)
                for request_id in [11 if i % 3 == 0 else rng.randrange(43)]
            ]
        ),
        "retrieved_contexts": [
            (
                i,
                rng.choice([None, 1, 1, 2, 77]),
                questions[-i - 20],
                chunks,
                rng.choice(labels),
                random_timestamp(),
            )
            for i, chunks in enumerate(chunk_lists)
        ],
        "judge_replies": shuffle_with_duplicates(
            [
                (
                    i,
                    5 if i % 3 == 0 else rng.randrange(43),
                    rng.choice(["arbiter_large"] * 3 + ["Arbiter_Large"]),
                )
                + (
                    rng.choice([200, 200, 200, 429, 500, None]),
                    rng.choice(replies),
                    rng.choice([None, 7, 2**31 - 1]),
                )
                + (random_timestamp(),)
                for i in range(150)
            ]
        ),
        "run_scores": shuffle_with_duplicates(
            [
                (
                    i,
                    rng.randrange(4),
                    config_id,
                    rng.randrange(*question_range),
                    rng.choice(scores),
                    rng.choice(scores),
                    random_timestamp(),
                )
                for i in range(400)
                for config_id, question_range in [rng.choice(config_question_ranges)]
            ]
            + [
                (400, 9, 4, 1, None, None, timestamp_at(-5)),
                (401, 9, 6, 20, 1.0, 1.0, timestamp_at(5)),
            ]
        ),
        "param_grid": [
            (1, 512, 32, "hashed", 2),
            (2, 512, 32, "hashed", 2),
            (3, 512, 32, "centroid", 2),
            (4, 512, 32, "hashed", 7),
            (5, 40, 32, "hashed", 2),
            (6, 40, 32, "centroid", 1),
            (7, 40, 32, "hashed", 1),
            (8, 1, 0, "hashed", 2),
            (9, 64, 64, "hashed", 2),
            (10, 64, -1, "hashed", 2),
            (11, 512, 32, "Hashed", 2),
            (12, 512, 32, "hashed", 0),
            (13, None, None, None, None),
        ],
        "word_vectors": [
            (word, random_vector(), 10**i) for i, word in enumerate(WORDS[:11])
        ]
        + [
            ("river", random_vector(32), 10**12),
            ("stone", random_vector(63) + [math.nan], 5),
            ("moss", random_vector(63) + [None], 0),
        ],
        "documents": list(enumerate(texts)),
        "benchmark": list(
            enumerate(
                [
                    None,
                    "",
                    "red fox",
                    "red fox",
                    "Red Fox",
                    duplicate_text[30:200],
                    "😀é",
                    "?!",
                ]
            )
        ),
    }


def write_table(rows: list[tuple], name: str, path: Path) -> None:
    """Write rows of a standard table to one Parquet file."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_tables(tables: dict[str, list[tuple]], output_dir: Path) -> str:
    """Write all standard tables to ``output_dir``. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(tables.get(name, []), name, output_dir / f"{name}.parquet")
    return str(output_dir)
