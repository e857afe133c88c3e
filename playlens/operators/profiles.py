"""Strict, lenient and categorical feature profiles of valid games for the content-based models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.functions.text import strip_non_ascii, parse_unsigned_int, trimmed
from playlens.operators.catalog import exclude_types

# Store app types that are not standalone games.
UNPLAYABLE_TYPES = ("demo", "dlc", "movie", "advertising", "video")

# Maps each play mode flag column to its store category.
PLAY_MODES = {
    "single_player": "Single-player",
    "co_op": "Co-op",
    "multi_player": "Multi-player",
    "mmo": "MMO",
    "local_co_op": "Local Co-op",
}


def _build_base_columns() -> list[Column | str]:
    return [
        "appid",
        "app_type",
        "windows",
        "mac",
        "linux",
        "is_free",
        parse_unsigned_int(trimmed(F.expr("right(release_date, 4)"))).alias(
            "release_year"
        ),
        parse_unsigned_int(trimmed("required_age")).alias("required_age"),
        "review_score",
        "price",
        F.expr("get(developers, 0) AS developer"),
    ]


def _build_play_mode_columns() -> list[Column]:
    return [
        F.expr(f"array_contains(categories, '{category}') <=> true AS {flag}")
        for flag, category in PLAY_MODES.items()
    ]


def filter_playable_games(games: DataFrame) -> DataFrame:
    return exclude_types(games, UNPLAYABLE_TYPES)


def build_strict_profiles(games: DataFrame) -> DataFrame:
    """Build profiles for games of any type, dropping those with a missing field."""
    with_categories = games.filter("categories IS NOT NULL")
    return with_categories.select(
        *_build_base_columns(),
        F.expr("get(genres, 0) AS genre"),
        *_build_play_mode_columns(),
    ).dropna()


def build_lenient_profiles(games: DataFrame) -> DataFrame:
    """Build profiles for playable games, allowing nulls. ``keywords`` are the user tags, falling back to genres."""
    keywords_expr = "array_sort(array_distinct(if(size(tags) > 0, tags, coalesce(genres, array())))) AS keywords"
    return filter_playable_games(games).select(
        *_build_base_columns(), *_build_play_mode_columns(), F.expr(keywords_expr)
    )


def categorical_profiles(games: DataFrame) -> DataFrame:
    """Build profiles with 0/1 flags and full arrays for clustering and random forests.

    Games of any type are included, and missing values stay null.
    """
    return games.withColumn("ascii_name", strip_non_ascii("app_name")).selectExpr(
        "appid",
        "ascii_name",
        "app_type",
        *(f"int({flag}) AS {flag}" for flag in ("windows", "mac", "linux", "is_free")),
        "int(achievements != 0) AS has_achievements",
        "price",
        "right(release_date, 4) AS year_text",
        "developers",
        "publishers",
        "genres",
        "categories",
        "tags",
    )
