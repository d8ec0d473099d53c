"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aftercare.session import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    *(
        "row",
        "key",
        "key_check",
        "node",
        "kept",
        "size",
        "draw",
        "found",
        "scores",
        "group",
        "origin",
        "lines",
    ),
    *(
        "n_words",
        "n_tokens",
        "n_rows",
        "start",
        "shard",
        "taken",
        "turn",
        "id",
        "_piece",
        "_once",
        "odd.`name",
    ),
)

_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "si", "to", "vé", "zü")


def words(count: int, seed: float) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def make_text(count: int, seed: float) -> str:
    return " ".join(words(count, seed))


def make_documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from ``(doc_id, text)`` rows with optional language and source."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return create_local_df(spark, full_rows, SCHEMA)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def make_dirty_rows() -> list[tuple]:
    """Return rows with nulls in every column, blank and very long texts, duplicate rows and ids, and special characters."""
    duplicate_row = (20, make_text(80, 20), "en", "web")
    return [
        (1, None, "en", "web"),
        (2, "", None, "web"),
        (3, " \t\r\n\x0b\x0c ", "en", None),
        (4, "word", None, None),
        (
            5,
            f"{make_text(30_000, 5)}\n{make_text(70, 6)}\n{make_text(200, 7)}",
            "en",
            "books",
        ),
        (6, make_text(70, 6), "de", "books"),
        (7, "x" * 3000, "en", "web"),
        (
            8,
            "Über ALLES \x00\x00 日本語 😀\r\né İ ΟΔΟΣ\xa0<|endoftext|> it's\x1c\x85 12,5",
            "xx",
            "é",
        ),
        (-9, "to be " * 300, "en", "web"),
        duplicate_row,
        duplicate_row,
        (21, make_text(60, 21), "en", "web"),
        (21, make_text(60, 22), "en", "web"),
        (None, make_text(60, 23), "en", "web"),
        (None, make_text(70, 6), "en", None),
        (None, None, None, None),
    ]


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Convert rows to a multiset for order-insensitive comparison. Lists are converted to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )
