"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.colleges import table

Row = tuple[int | None, str | None]

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = """version own keep removed leak fields high position count mask node parent seed item
    features vector estimate classes label fold draw _salt doc_id_ a.b""".split()


def make_documents_df(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    return table(spark, "doc_id long, text string", *rows).repartition(partitions)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMNS``, with its own name as a literal value."""
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def words(
    rng: random.Random, count: int, alphabet: str = "abcdefghijklmnopqrstuvwxyzéß"
) -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)
    )


def make_edge_case_rows(first_id: int) -> list[Row]:
    """Return rows covering null, empty, blank and very long text, a null ID and a duplicate row."""
    rng = random.Random(first_id)
    duplicate_text = words(rng, 40)
    texts = [None, "", " \t\n\r\n", "\0", "😀" * 70, duplicate_text, words(rng, 70_000)]
    return [
        *enumerate(texts, first_id),
        (first_id + 5, duplicate_text),
        (None, duplicate_text),
    ]
