"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.samples import create_df

_WORDS = [
    "".join(parts)
    for parts in product(("ka", "lo", "mi", "ner", "sü", "tha", "ven", "ro"), repeat=3)
]
_FUNCTION_WORDS = ["the", "of", "and", "to", "in"]

# Column names that collide with the operators' internal columns or require escaping.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "count",
        "first",
        "digest",
        "hits",
        "row",
        "place",
        "position",
        "origin",
        "content",
        "lines",
        "runs",
    ),
    *(
        "rate",
        "draw",
        "copies",
        "votes",
        "measures",
        "base",
        "spans",
        "_salt",
        "_slice",
        "_carried_0",
        "a.b `c`",
    ),
)


def prose(seed: object, words: int = 120) -> str:
    """Generate deterministic text with twelve words per sentence and three sentences per line."""
    rng = random.Random(str(seed))
    tokens = [
        rng.choice(_FUNCTION_WORDS if i % 4 == 1 else _WORDS) for i in range(words)
    ]
    sentences = [
        " ".join(tokens[start : start + 12]).capitalize() + "."
        for start in range(0, words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


# Null, empty, blank, very short and very long texts; null, duplicate and boundary IDs; duplicate rows.
EDGE_CASE_ROWS = [
    (-(2**63), None),
    (-5, ""),
    (-4, " \t\r\n"),
    (-3, "One"),
    (-2, "ÉCOLE 😀 İ\x00x   \x0btwo"),
    (-1, prose("long", 70_000)),
    (None, prose("unnamed")),
    (None, None),
    *[(9001, prose("twice"))] * 2,
    (9001, prose("same id")),
    (2**63 - 1, prose("twice")),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding each of ``CONFLICTING_COLUMNS`` with its own name as the value."""
    return create_df(spark, schema, rows).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def assert_conflicting_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)
