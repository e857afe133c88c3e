"""Game ownership and playtime transformations.

A *holding* is the current playtime for one user and game; a *play* is a holding with more than 0 minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.relational import cross_join_users, keep_last

KEY_COLUMNS = ["user_id", "appid"]
MINUTES_EXPR = "greatest(playtime_forever, 0) AS minutes"


def get_current_holdings(playtimes: DataFrame) -> DataFrame:
    """Return the latest playtime log entry for each user and game. Null and negative playtimes become 0 minutes."""
    entries = playtimes.selectExpr(*KEY_COLUMNS, "game_name", MINUTES_EXPR, "entry_id")
    return keep_last(entries, KEY_COLUMNS, "entry_id", count_as="versions")


def filter_played(holdings: DataFrame) -> DataFrame:
    return holdings.filter("minutes > 0").select(*KEY_COLUMNS, "minutes")


def filter_by_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return df.join(users, "user_id", "left_semi")


def exclude_games(df: DataFrame, games: DataFrame) -> DataFrame:
    return df.join(games, "appid", "left_anti")


def get_distinct_users(df: DataFrame) -> DataFrame:
    return df.select("user_id").dropna().distinct()


def get_unplayed_games(
    users: DataFrame, games: DataFrame, plays: DataFrame
) -> DataFrame:
    """Return each user's recommendation candidates, including games they own but have not played."""
    return cross_join_users(games, users).join(
        filter_by_users(plays, users), KEY_COLUMNS, "left_anti"
    )


def compute_game_means(holdings: DataFrame) -> DataFrame:
    """Compute each played game's mean minutes per player and per owner."""
    agg_exprs = [
        "count(*) AS owners",
        "count_if(minutes > 0) AS players",
        "sum(minutes) AS total_minutes",
    ]
    return compute_means_from_totals(
        holdings.groupBy("appid").agg(*map(F.expr, agg_exprs))
    )


def compute_means_from_totals(totals: DataFrame) -> DataFrame:
    return totals.filter("total_minutes > 0").selectExpr(
        "*",
        "total_minutes / players AS mean_played",
        "total_minutes / owners AS mean_owned",
    )


def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert crawled holdings into the existing ones, recording each row's ``outcome``. No rows are deleted."""
    old = existing.selectExpr(*KEY_COLUMNS, "struct(game_name, minutes) AS old")
    new = updates.selectExpr(*KEY_COLUMNS, "struct(game_name, minutes) AS new")
    return old.join(new, KEY_COLUMNS, "full").selectExpr(
        *KEY_COLUMNS,
        "coalesce(new, old).game_name AS game_name",
        "coalesce(new, old).minutes AS minutes",
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated' ELSE 'unchanged' END AS outcome",
    )
