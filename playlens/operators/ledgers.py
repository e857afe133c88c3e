"""Id lists and the ledgers that track completed crawl keys. Keys are compared as exact strings, never as numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import trimmed


def parse_line_keys(lines: DataFrame, key_col: str = "key") -> DataFrame:
    """Return the trimmed ``raw_line`` of each non-blank line, keeping duplicates."""
    return lines.select(trimmed("raw_line").alias(key_col)).filter(F.col(key_col) != "")


def exclude_completed(
    df: DataFrame, key_col: str, ledger_lines: DataFrame
) -> DataFrame:
    """Return the rows whose ``key_col``, cast to string, is not in the ledger."""
    completed = parse_line_keys(ledger_lines, "finished_key").distinct()
    return df.join(
        completed, F.col(key_col).cast("string") == F.col("finished_key"), "left_anti"
    )


def get_pending_keys(requested_lines: DataFrame, ledger_lines: DataFrame) -> DataFrame:
    """Return each requested key missing from the ledger as ``pending_key``, with its occurrence count in ``mentions``."""
    requested = (
        parse_line_keys(requested_lines, "pending_key")
        .groupBy("pending_key")
        .agg(F.count("*").alias("mentions"))
    )
    return exclude_completed(requested, "pending_key", ledger_lines)
