"""Usage and catalog reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.relational import keep_last


def build_usage_report(records: DataFrame) -> DataFrame:
    """Summarize user count, games and playtime in one row, for users whose latest record has a visible library."""
    library_totals = records.selectExpr(
        "user_id",
        "line_no",
        "ownedGames.response.game_count",
        "aggregate(ownedGames.response.games, 0L, (sum, game) -> sum + greatest(game.playtime_forever, 0)) AS minutes",
    )
    public_users = keep_last(library_totals, ["user_id"], "line_no").filter(
        "game_count IS NOT NULL"
    )
    totals = public_users.selectExpr(
        "count(*) AS public_users",
        "coalesce(sum(game_count), 0) AS total_games",
        "coalesce(sum(minutes) FILTER (WHERE game_count != 0), 0) AS total_minutes",
    )
    mean_minutes_expr = "(total_minutes DIV nullif(public_users, 0))"
    return totals.selectExpr(
        "public_users",
        "total_games",
        "try_divide(total_games, public_users) AS mean_games",
        "total_minutes",
        "try_divide(total_minutes, public_users) AS mean_minutes",
        f"{mean_minutes_expr} DIV 60 AS mean_hours",
        f"int({mean_minutes_expr} % 60) AS rest_minutes",
    )


def compute_genre_playtime(holdings: DataFrame, games: DataFrame) -> DataFrame:
    """Compute mean minutes per genre over all holdings, played or not. A game counts toward each of its genres."""
    per_game = holdings.groupBy("appid").agg(
        F.expr("count(*) AS owners"), F.expr("sum(minutes) AS minutes")
    )
    per_genre = per_game.join(games, "appid").selectExpr(
        "explode(genres) AS genre", "owners", "minutes"
    )
    return per_genre.groupBy("genre").agg(
        F.expr("sum(owners) AS ownerships"),
        F.expr("sum(minutes) AS total_minutes"),
        F.expr("sum(minutes) / sum(owners) AS mean_minutes"),
    )


def compute_genre_distribution(apps: DataFrame) -> DataFrame:
    """Count valid games that have genres and a category list, grouped by their first genre.

    ``legacy_share`` excludes one game per genre from its denominator to stay comparable with older reports.
    ``record_count`` is the number of counted games plus the apps whose lookup failed.
    """
    included_apps = apps.filter(
        "NOT success OR (size(genres) > 0 AND categories IS NOT NULL)"
    )
    counts = included_apps.groupBy(
        F.expr("if(success, get(genres, 0), NULL) AS genre")
    ).agg(F.expr("count(*) AS games"))
    totals = counts.selectExpr(
        "struct(sum(games) FILTER (WHERE genre IS NOT NULL) AS games, count(genre) AS genres, sum(games) AS records)"
    )
    return (
        counts.filter("genre IS NOT NULL")
        .withColumn("total", totals.scalar())
        .selectExpr(
            "genre",
            "games",
            "round(games / total.games, 6) AS share",
            "round(try_divide(games, total.games - total.genres), 6) AS legacy_share",
            "total.records AS record_count",
        )
    )


def compute_category_distribution(games: DataFrame) -> DataFrame:
    """Count category occurrences among games with a genre, and express each as a share of all valid games."""
    categories = games.filter("size(genres) > 0").selectExpr(
        "explode(categories) AS category"
    )
    counts = categories.groupBy("category").agg(F.expr("count(*) AS games"))
    with_total = counts.withColumn("valid_games", games.selectExpr("count(*)").scalar())
    return with_total.selectExpr("*", "round(games / valid_games, 6) AS share")


def compute_achievement_stats(games: DataFrame) -> DataFrame:
    return games.selectExpr(
        "count(*) AS valid_games", "count_if(achievements != 0) AS with_achievements"
    )


def compute_catalog_coverage(plays: DataFrame, apps: DataFrame) -> DataFrame:
    """Return each played app with its catalog coverage status: ``valid``, ``failed`` or ``absent``."""
    played_apps = plays.groupBy("appid").agg(
        F.expr("count(*) AS players"), F.expr("sum(minutes) AS total_minutes")
    )
    return played_apps.join(apps, "appid", "left").selectExpr(
        *played_apps.columns,
        "CASE success WHEN true THEN 'valid' WHEN false THEN 'failed' ELSE 'absent' END AS coverage",
    )
