"""Readers that parse raw crawler files into input tables for the operators, and writers for those formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playlens.functions.documents import parse_json_object
from playlens.operators import catalog, ledgers, libraries
from playlens.operators.relational import with_row_number
from playlens.sources import schemas
from playlens.sources.formats import CSV, JSON_LINES, TEXT_LINES, Format
from playlens.sources.store import Store, open_text_store


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder into a ``raw_line`` column. Raise ``FileNotFoundError`` if it does not exist."""
    store = open_text_store(spark, path)
    if not store.exists():
        raise FileNotFoundError(path)
    return store.read()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or folder as ``line_no`` and ``raw_line``, numbered by file path, then position in the file."""
    lines_df = read_text(spark, path)
    positions_df = lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS place",
        "raw_line",
    )
    return with_row_number(positions_df, ["file", "block", "place"], "line_no").select(
        "line_no", "raw_line"
    )


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the trimmed, non-blank lines of an ID list or ledger into a ``key`` column."""
    return ledgers.parse_line_keys(read_text(spark, path))


def read_libraries(spark: SparkSession, path: str) -> DataFrame:
    """Read user libraries from JSON Lines and return the valid records."""
    return libraries.parse_valid_records(read_lines(spark, path))


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read catalog JSON Lines into the ``catalog_records`` schema, dropping lines without a parsable ``appid``."""
    parsed_df = read_lines(spark, path).select(
        "line_no",
        parse_json_object("raw_line", schemas.CATALOG_DOCUMENT_SCHEMA).alias("doc"),
    )
    return catalog.from_documents(
        parsed_df.filter("doc.appid IS NOT NULL").select("line_no", "doc.*")
    )


def read_app_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the game store's app list JSON and explode ``applist.apps.app[]`` into the ``app_list`` schema."""
    document_df = spark.read.json(
        path, schemas.APP_LIST_DOCUMENT_SCHEMA, multiLine=True, mode="FAILFAST"
    )
    apps_df = document_df.select(
        F.posexplode("applist.apps.app").alias("place", "app")
    ).filter("app.appid IS NOT NULL")
    return apps_df.selectExpr(
        "bigint(place) AS list_pos", "app.appid", "app.name AS app_name"
    )


def read_labeled_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    label_column: str,
    id_columns: Sequence[str],
) -> DataFrame:
    """Read training data from CSV, packing all columns except the IDs and label into a ``features`` struct."""
    df = Store(spark, path, schema, CSV).read()
    feature_columns = [
        column
        for column in df.columns
        if column != label_column and column not in id_columns
    ]
    return df.select(
        *id_columns, F.struct(*feature_columns).alias("features"), label_column
    )


def write_jsonl(df: DataFrame, path: str, mode: str = "append") -> None:
    """Append nested records as JSON Lines, or replace the existing records with ``mode="overwrite"``."""
    _write(df, path, JSON_LINES, mode)


def write_id_list(keys_df: DataFrame, path: str, mode: str = "append") -> None:
    """Write a single-column DataFrame as text, one key per line."""
    (column,) = keys_df.columns
    _write(keys_df.select(F.col(column).cast("string")), path, TEXT_LINES, mode)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a DataFrame as CSV with a header, serializing nested columns as JSON."""
    _write(df, path, CSV, mode)


def _write(df: DataFrame, path: str, file_format: Format, mode: str) -> None:
    store = Store(df.sparkSession, path, df.schema, file_format)
    if mode == "append":
        store.append(df)
    elif mode == "overwrite":
        store.replace(df)
    else:
        raise ValueError(f"mode is 'append' or 'overwrite', not {mode!r}")
