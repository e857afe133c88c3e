"""Recall and cohesion metrics that measure whether users play games from the same cluster."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.operators.relational import join_lookup, create_literal_table
from playlens.operators.sampling import split_random
from playlens.scratch import materialize


def sample_train_test_plays(
    plays: DataFrame, draws: DataFrame, seed: int = 0
) -> DataFrame:
    """Return each sampled user's plays, with an independent 80/20 train/test split per ``draw``."""
    return materialize(
        split_random(
            plays.join(draws, "user_id").drop("user_id"), ["draw", "appid"], seed=seed
        )
    )


def _count_cluster_hits(sampled_plays: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count clustered games and ``hits`` per ``k`` and draw. A hit is a test game whose cluster has a training game."""
    per_cluster = (
        sampled_plays.join(clusters, "appid")
        .groupBy("k", "draw", "cluster")
        .agg(
            F.expr("count_if(NOT is_test) AS n_train"),
            F.expr("count_if(is_test) AS n_test"),
        )
    )
    agg_exprs = [
        "sum(n_train) AS n_train",
        "sum(n_test) AS n_test",
        "sum(if(n_train > 0, n_test, 0)) AS hits",
    ]
    return per_cluster.groupBy("k", "draw").agg(*map(F.expr, agg_exprs))


def recall(
    plays: DataFrame, clusters: DataFrame, draws: DataFrame, seed: int = 0
) -> DataFrame:
    """Compute the smoothed recall on held-out games per draw, for recommendations from a single clustering."""
    sampled_plays = sample_train_test_plays(plays, draws, seed)
    per_draw = (
        sampled_plays.join(clusters, "appid", "left")
        .groupBy("draw")
        .agg(
            F.expr(
                "sort_array(collect_list(appid) FILTER (WHERE is_test AND cluster IS NOT NULL)) AS test_appids"
            ),
            F.expr("count_if(cluster IS NULL) AS n_missing"),
        )
    )
    stats = (
        draws.join(per_draw, "draw", "left")
        .join(_count_cluster_hits(sampled_plays, clusters), "draw", "left")
        .fillna(0)
    )
    return stats.selectExpr(
        "draw",
        "user_id",
        "int(n_train) AS n_train",
        "coalesce(test_appids, array()) AS test_appids",
        "int(n_missing) AS n_missing",
        "int(hits) AS hits",
        "(hits + 1) / (n_test + 1) AS recall",
    )


def evaluate_cluster_counts(
    plays: DataFrame,
    clusters: DataFrame,
    ks: Sequence[int],
    draws: DataFrame,
    seed: int = 0,
) -> DataFrame:
    """Compute mean recall and total distance for each ``k``, using the same draws and splits throughout."""
    sampled_plays = sample_train_test_plays(plays, draws, seed)
    n_draws = draws.count()
    n_missing = (
        sampled_plays.select("appid")
        .distinct()
        .join(clusters, "appid", "left_anti")
        .count()
    )
    # A draw without clustered games has recall 1, so summing miss rates (1 - recall) lets us skip those draws.
    miss_rates = (
        _count_cluster_hits(sampled_plays, clusters)
        .groupBy("k")
        .agg(F.expr("sum((n_test - hits) / (n_test + 1)) AS shortfall"))
    )
    distances = clusters.groupBy("k").agg(F.expr("sum(distance) AS total_distance"))
    k_values = create_literal_table(
        plays.sparkSession, [(k,) for k in sorted(set(ks))], "k INT"
    )
    return (
        k_values.join(miss_rates, "k", "left")
        .join(distances, "k", "left")
        .fillna(0)
        .selectExpr(
            "k",
            f"{n_draws}L AS draws",
            f"round(1 - try_divide(shortfall, {n_draws}), 12) AS mean_recall",
            f"{n_missing}L AS missing_games",
            "total_distance",
        )
    )


def game_cohesion(
    plays: DataFrame, groups: DataFrame, group_col: str, include_self: bool = True
) -> DataFrame:
    """Compute each game's ``players`` count and ``game_score``, the mean number of same-group games its players play."""
    group_plays = materialize(
        plays.join(groups, "appid").select("user_id", "appid", group_col)
    )
    user_group_counts = group_plays.groupBy("user_id", group_col).agg(
        F.expr(f"count(*) - {int(not include_self)} AS in_group")
    )
    scores = (
        join_lookup(group_plays, user_group_counts, ["user_id", group_col])
        .groupBy("appid")
        .agg(
            F.expr("count(*) AS players"),
            F.expr("sum(in_group) / count(*) AS game_score"),
        )
    )
    return (
        groups.select("appid", group_col)
        .join(scores, "appid", "left")
        .fillna(0, ["players", "game_score"])
    )


def cluster_cohesion(
    plays: DataFrame, clusters: DataFrame, include_self: bool = True
) -> DataFrame:
    """Compute :func:`game_cohesion` by cluster and add each cluster's mean game score as ``cluster_score``."""
    game_scores = materialize(game_cohesion(plays, clusters, "cluster", include_self))
    cluster_scores = game_scores.groupBy("cluster").agg(
        F.expr("avg(game_score) AS cluster_score")
    )
    return join_lookup(game_scores, cluster_scores, "cluster").select(
        *game_scores.columns, "cluster_score"
    )


def genre_cohesion(plays: DataFrame, games: DataFrame) -> DataFrame:
    """Compute cohesion by each game's first store genre, as a baseline for the learned clusters."""
    primary_genres = materialize(
        games.selectExpr("appid", "get(genres, 0) AS genre").dropna()
    )
    agg_exprs = [
        "count(*) AS games",
        "count_if(players > 0) AS played_games",
        "avg(game_score) AS cohesion",
    ]
    return (
        game_cohesion(plays, primary_genres, "genre")
        .groupBy("genre")
        .agg(*map(F.expr, agg_exprs))
    )
