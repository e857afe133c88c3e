"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.operators.relational import create_literal_table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"
# Names that collide with the operators' output or temporary columns, plus some that need quoting.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "tie",
    "row",
    "result",
    "score",
    "size",
    "kept",
    "count",
    "fingerprint",
    "Taken",
    "a.b",
    "x`y",
]

SYLLABLES = {
    "ka": ["ka", "ki", "ko", "ta", "to", "na", "shi"],
    "él": ["él", "eau", "oi", "que", "ment", "ré", "les"],
    "жу": ["жу", "ра", "ст", "во", "ни", "ка", "ль"],
}


def generate_text(seed: int, num_words: int, language: str = "ka") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in each column, empty, blank and very long texts, and duplicate rows and IDs."""
    return [
        (9001, None, "ka", "a"),
        (9002, "", None, "a"),
        (9003, " \t\r\n\x0b\x0c\n", "ka", None),
        (9004, "12345 !!! …", "ka", "b"),
        (9005, generate_text(9005, 40_000), "ka", "b"),
        *[(9006, generate_text(9006, 60, "él"), "él", "b")] * 2,
        (9007, generate_text(9007, 60, "жу"), "жу", ""),
        (9007, generate_text(9008, 60, "жу"), "жу", ""),
        (None, generate_text(9009, 60), None, None),
        (-(1 << 62), "no break here \x00 😀 😀", None, "😀"),
    ]


def documents(
    spark: SparkSession, rows: Sequence[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned DataFrame, padding short rows with nulls and adding ``CONFLICTING_COLUMN_NAMES``."""
    df = create_literal_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENTS_SCHEMA
    )
    return df.select(
        "*", *(F.lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    ).repartition(partitions)


def collect_in_corpus_order(docs: DataFrame) -> list[tuple]:
    """Collect distinct (doc_id, text) pairs, ordered by ID (nulls last) and then by text hash."""
    ordered_df = (
        docs.select("doc_id", "text")
        .distinct()
        .orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    )
    return [tuple(row) for row in ordered_df.collect()]


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def to_multiset(rows: Iterable) -> Counter:
    return Counter(map(tuple, rows))
