"""Transformations for the store catalog and app list.

Records are deduplicated to the first per app. An app is a *valid game* if the store lookup in that record succeeded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.relational import keep_first, keep_last, join_lookup

_GAME_FIELDS = [
    "app_name",
    "details.data.name AS store_name",
    "details.data.type AS app_type",
    "details.data.detailed_description AS description",
    "details.data.platforms.windows",
    "details.data.platforms.mac",
    "details.data.platforms.linux",
    "details.data.is_free",
    "details.data.required_age",
    "details.data.price_overview.initial AS price",
    "details.data.metacritic.score AS review_score",
    "details.data.achievements.total AS achievements",
    "details.data.release_date.date AS release_date",
    "array_compact(details.data.developers) AS developers",
    "array_compact(details.data.publishers) AS publishers",
    "array_compact(details.data.genres.description) AS genres",
    "array_compact(details.data.categories.description) AS categories",
    "array_compact(tags) AS tags",
]


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep each app's first record with all its columns, and count the removed duplicates in ``dropped``."""
    return keep_first(records, ["appid"], "line_no", count_as="dropped").withColumn(
        "dropped", F.expr("dropped - 1")
    )


def flatten_app_records(records: DataFrame) -> DataFrame:
    """Flatten each app's first record, adding a lookup ``success`` flag and removing nulls from arrays."""
    flattened = records.selectExpr(
        "appid", "line_no", "details.success <=> true AS success", *_GAME_FIELDS
    )
    return keep_first(flattened, ["appid"], "line_no").drop("line_no")


def get_valid_games(records: DataFrame) -> DataFrame:
    return flatten_app_records(records).filter("success").drop("success")


def exclude_types(games: DataFrame, types: Sequence[str]) -> DataFrame:
    """Return the games whose ``app_type`` is null or not in ``types``."""
    return games.filter(F.col("app_type").isNull() | ~F.col("app_type").isin(*types))


def get_descriptions(games: DataFrame) -> DataFrame:
    """Return ``appid``, ``store_name`` and ``text`` for games with a non-null description, even an empty one."""
    return games.filter("description IS NOT NULL").selectExpr(
        "appid", "store_name", "description AS text"
    )


def to_documents(records: DataFrame) -> DataFrame:
    """Convert records to the catalog's JSON Lines schema, where ``details`` is keyed by app id."""
    keyed = records.withColumn("details", F.expr("map(string(appid), details)"))
    return keyed.withColumnsRenamed({"app_name": "name", "stats_schema": "schema"})


def from_documents(documents: DataFrame) -> DataFrame:
    """Convert catalog documents back to records; the inverse of :func:`to_documents`."""
    unwrapped = documents.withColumn("details", F.expr("get(map_values(details), 0)"))
    return unwrapped.withColumnsRenamed({"name": "app_name", "schema": "stats_schema"})


def get_latest_app_names(app_list: DataFrame) -> DataFrame:
    """Return each app's name from its last app list entry, with its entry count in ``entries``."""
    return keep_last(app_list, ["appid"], "list_pos", count_as="entries").select(
        "appid", "app_name", "entries"
    )


def attach_names(
    df: DataFrame,
    app_list: DataFrame,
    key_col: str = "appid",
    name_col: str = "app_name",
) -> DataFrame:
    """Add the app name as ``name_col`` right after ``key_col``. The name is null for apps not in the app list."""
    columns = df.columns
    columns.insert(columns.index(key_col) + 1, name_col)
    return join_lookup(
        df,
        get_latest_app_names(app_list).drop("entries").toDF(key_col, name_col),
        key_col,
        "left",
    ).select(*columns)
