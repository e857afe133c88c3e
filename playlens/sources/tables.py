"""Readers for the Parquet tables in a data folder, each stored as a file or folder named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.session import enable_skew_join_optimization
from playlens.sources import schemas


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        enable_skew_join_optimization(spark)
        .read.schema(schemas.TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Read the table's files as a streaming DataFrame."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", max_files_per_trigger
    )
    # The streaming file source accepts a single file only via a glob; the braces form one matching just this table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
