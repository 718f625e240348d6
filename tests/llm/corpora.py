"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu ra se ta vi zo an el är 水".split()

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row",
    "found",
    "cut",
    "size",
    "starts",
    "text_hash",
    "part",
    "score",
    "digest",
    "cell",
    "label",
    "a.b",
)


def prose(rng: random.Random, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = prose(rng, rng.randint(0, 2))
    return " ".join(words)


def create_test_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with up to three partitions and extra columns to test for name collisions."""
    return (
        spark.createDataFrame(list(rows), schema)
        .coalesce(3)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def make_edge_case_docs(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return documents with null, empty and very long text, very long words, duplicate rows and IDs, and null IDs."""
    rng = random.Random(first_id)
    long_text = prose(rng, 30_000)
    short_text = prose(rng, 40)
    texts = [
        None,
        None,
        "",
        "",
        " \t\n",
        long_text,
        f"{long_text} end",
        "x" * 100_000,
        "x" * 99_999 + "y",
        "la " * 3000,
        "la " * 20,
    ]
    duplicate_row_id = first_id - 1
    conflicting_id = first_id - 2
    return [
        *enumerate(texts, first_id),
        *[(duplicate_row_id, short_text)] * 2,
        (conflicting_id, prose(rng, 30)),
        (conflicting_id, short_text.upper()),
        (None, short_text),
        (None, None),
    ]
