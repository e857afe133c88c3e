"""Parse and validate raw library lines: one JSON object per fetch of a user's owned games.

A line is *valid* if it is one complete JSON object with a non-empty ``user``. Only valid lines are loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.documents import parse_json_object
from playlens.functions.text import trimmed
from playlens.operators.relational import keep_last, with_row_number
from playlens.sources import schemas

_STATUS_EXPR = """CASE
    WHEN ownedGames.response IS NULL THEN 'unreachable'
    WHEN ownedGames.response.game_count IS NULL THEN 'private'
    WHEN ownedGames.response.game_count = 0 THEN 'empty'
    ELSE 'public' END"""


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``user_id``, ``ownedGames`` and a ``rejection`` reason for invalid lines. Supports streaming input."""
    parsed = lines.select(
        "*", parse_json_object("raw_line", schemas.LIBRARY_SCHEMA).alias("doc")
    )
    rejection_reason = (
        F.when(F.expr("doc.user != ''"), F.lit(None))
        .when(F.expr("doc IS NOT NULL"), "no_user")
        .when(trimmed("raw_line") != "", "malformed")
        .otherwise("blank")
    )
    return parsed.select(
        *lines.columns,
        F.expr("doc.user AS user_id"),
        "doc.ownedGames",
        rejection_reason.alias("rejection"),
    )


def clear_valid_raw_lines(parsed: DataFrame) -> DataFrame:
    """Set ``raw_line`` to null for valid lines, so persisting them does not store the same data twice."""
    return parsed.withColumn(
        "raw_line", F.expr("if(rejection IS NULL, NULL, raw_line)")
    )


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines in the quarantine schema."""
    return parsed.filter("rejection IS NOT NULL").selectExpr(
        "line_no", "raw_line", "rejection AS problem"
    )


def get_valid_records(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``line_no``, ``user_id``, the nested ``ownedGames`` and any ``extra_cols`` from the valid lines."""
    return parsed.filter("rejection IS NULL").select(
        "line_no", "user_id", "ownedGames", *extra_cols
    )


def parse_valid_records(lines: DataFrame) -> DataFrame:
    return get_valid_records(parse_lines(lines))


def with_status(records: DataFrame) -> DataFrame:
    """Add the profile's ``status``, its reported ``game_count`` and ``n_entries``, the length of its games list."""
    return records.selectExpr(
        "*",
        f"{_STATUS_EXPR} AS status",
        "ownedGames.response.game_count",
        "coalesce(array_size(ownedGames.response.games), 0) AS n_entries",
    )


def find_validation_errors(parsed: DataFrame) -> DataFrame:
    """Return the first validation error for each rejected or internally inconsistent line."""
    validated = with_status(parsed).selectExpr(
        "line_no",
        """CASE
            WHEN rejection IS NOT NULL THEN rejection
            WHEN exists(ownedGames.response.games, game -> game.appid IS NULL) THEN 'no_appid'
            WHEN game_count != n_entries THEN 'count_mismatch' END AS problem""",
        "if(rejection IS NULL, user_id, NULL) AS user_id",
        "rejection IS NOT NULL AS rejected",
    )
    return validated.filter("problem IS NOT NULL")


def get_latest_user_status(records: DataFrame) -> DataFrame:
    """Return the status of each user's latest record: public, empty, private or unreachable."""
    statuses = with_status(records).select("user_id", "status", "game_count", "line_no")
    return keep_last(statuses, ["user_id"], "line_no", count_as="fetches")


def get_first_public_users(records: DataFrame, n: int = 1000) -> DataFrame:
    """Return the first ``n`` users with a visible library, ordered by id and numbered from 1."""
    public_users = (
        get_latest_user_status(records)
        .filter("game_count IS NOT NULL")
        .select("user_id", "game_count")
        .orderBy("user_id")
    )
    numbered = with_row_number(public_users.limit(n), ["user_id"], "place")
    return numbered.selectExpr("user_id", "int(place + 1) AS user_no", "game_count")


def holdings(records: DataFrame) -> DataFrame:
    """Return one row per user and owned game, keeping its last entry in the latest line that lists it."""
    entries = records.selectExpr(
        "user_id", "line_no", "posexplode(ownedGames.response.games) AS (place, game)"
    )
    flattened = entries.filter("game.appid IS NOT NULL").selectExpr(
        "user_id",
        "game.appid",
        "game.name AS game_name",
        "greatest(game.playtime_forever, 0) AS minutes",
        "line_no",
        "struct(line_no, place) AS position",
    )
    return keep_last(flattened, ["user_id", "appid"], "position").drop("position")


def get_played_game_lists(records: DataFrame) -> DataFrame:
    """Return the played games and their minutes from each user's latest record, sorted by appid.

    The arrays are transformed within each row to avoid exploding and regrouping them.
    """
    entries_expr = """transform(ownedGames.response.games,
        (game, place) -> struct(game.appid AS appid, place AS place, game.playtime_forever AS minutes))"""
    sorted_entries = records.selectExpr(
        "user_id", "line_no", f"sort_array({entries_expr}) AS entries"
    )
    played = keep_last(sorted_entries, ["user_id"], "line_no").selectExpr(
        "user_id",
        """coalesce(filter(entries, (entry, at) ->
            entry.appid IS NOT NULL AND entry.minutes > 0 AND NOT entry.appid <=> get(entries, at + 1).appid
        ), array()) AS played""",
    )
    return played.selectExpr(
        "user_id",
        "played.appid AS appids",
        "played.minutes",
        "size(played) AS n_played",
    )
