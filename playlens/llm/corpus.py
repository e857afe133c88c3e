"""Helpers for document keys, pass-through columns, and checkpointing between an operator's stages."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.scratch import freed_shuffles, materialize

WORD = r"[^\x20\x09-\x0D]+"
# Composite key that identifies and orders documents. Neither column is ever null.
KEY = ["id", "tie"]

_LAST_ID = (1 << 63) - 1


def nest_with_key(docs: DataFrame) -> DataFrame:
    """Add the document key and nest all input columns in the ``row`` struct to avoid column name collisions."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST_ID)).alias("id"),
        F.xxhash64("text").alias("tie"),
        F.struct("*").alias("row"),
    )


def unnest_row(
    df: DataFrame, result_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct. Each result column replaces the column of the same name or is appended."""
    remaining = dict(result_columns or {})
    row_columns = [
        (
            remaining.pop(name.lower()).alias(name.lower())
            if name.lower() in remaining
            else F.col("row")[name].alias(name)
        )
        for name in df.schema["row"].dataType.names
    ]
    return df.select(
        *row_columns, *(column.alias(name) for name, column in remaining.items())
    )


def with_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to the documents as a top-level column."""
    nested = docs.select(F.struct("*").alias("row"), struct.alias("result"))
    return unnest_row(
        nested,
        {
            name: F.col("result")[name]
            for name in nested.schema["result"].dataType.names
        },
    )


def checkpoint_stage(df: DataFrame) -> DataFrame:
    """Write a stage's output to shared storage and free its shuffle files, which may be as large as the corpus."""
    with freed_shuffles(df.sparkSession):
        return materialize(df)


def sample_prefilter(random_key: Column, size: int, population: Column | int) -> Column:
    """Return a predicate for rows whose ``random_key`` could be among the ``size`` lowest, with a wide safety margin.

    With a limit alone, every task would send its own lowest rows to a single final task. Prefiltering leaves few to send.
    """
    return (random_key / 2.0**64 + 0.5) * population <= 2 * size + 100


def random_sample(df: DataFrame, random_key: Column, size: int) -> DataFrame:
    """Return the ``size`` rows with the lowest ``random_key``."""
    return (
        df.filter(sample_prefilter(random_key, size, df.count()))
        .orderBy(random_key, *df.columns)
        .limit(size)
    )


def num_groups(num_rows: int, rows_per_group: int) -> int:
    return max(1, math.ceil(num_rows / rows_per_group))
