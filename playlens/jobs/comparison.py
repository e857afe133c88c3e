"""Benchmark the recommenders on a shared holdout set."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playlens.evaluation.lists import hit_rates
from playlens.jobs.models import topic_design
from playlens.models import forest, kmodes, least_squares, linear_lists
from playlens.models.collaborative.recommend import fit_quintiles, scores
from playlens.operators import features, labels, profiles
from playlens.operators.holdings import KEY_COLUMNS, filter_by_users, exclude_games
from playlens.operators.relational import top_k_games, join_lookup
from playlens.operators.sampling import split_random
from playlens.scratch import materialize


def compare_recommenders(
    games: DataFrame,
    plays: DataFrame,
    blocklist: DataFrame,
    stop_words: DataFrame,
    users: DataFrame,
    k: int = 40,
    n_clusters: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Hold out 20% of the users' plays and compute hit rates for four recommenders.

    Only playable games are held out or recommended, and each list has at most ``k`` games. The cluster recommender
    produces no ranking, so its games are ranked by player count. Apps in ``blocklist`` are excluded from the
    linear model's labels; the other models treat them as played, matching their standalone jobs.
    """
    games, plays = materialize(games), materialize(plays)
    categorical = profiles.categorical_profiles(games)

    def filter_playable(df: DataFrame) -> DataFrame:
        return df.join(profiles.filter_playable_games(games), "appid", "left_semi")

    held_out = materialize(
        split_random(filter_playable(filter_by_users(plays, users)), seed=seed)
        .filter("is_test")
        .select(*KEY_COLUMNS)
    )
    train_plays = materialize(plays.join(held_out, KEY_COLUMNS, "left_anti"))

    def run_collaborative() -> DataFrame:
        return top_k_games(
            filter_playable(scores(fit_quintiles(train_plays), users)), k
        )

    def run_linear() -> DataFrame:
        train_labels = labels.log_labels(
            exclude_games(filter_by_users(train_plays, users), blocklist)
        )
        return linear_lists.recommend(
            least_squares.fit(topic_design(games, stop_words), train_labels), k
        )

    def run_forest() -> DataFrame:
        candidates = filter_playable(
            labels.forest_games(features.encoded_profiles(categorical))
        )
        return forest.recommend(candidates, train_plays, users, k, seed=seed)[0]

    def run_cluster() -> DataFrame:
        candidates = kmodes.recommend(
            kmodes.cluster(categorical, [n_clusters], seed), train_plays, users
        ).filter("NOT played")
        player_counts = train_plays.groupBy("appid").agg(
            F.expr("double(count(*)) AS score")
        )
        return top_k_games(
            join_lookup(
                filter_playable(candidates), player_counts, "appid", "left"
            ).fillna(0),
            k,
        )

    recommenders = {
        "collaborative": run_collaborative,
        "linear": run_linear,
        "forest": run_forest,
        "cluster": run_cluster,
    }
    return hit_rates(_build_concurrently(games.sparkSession, recommenders), held_out)


def _build_concurrently(
    spark: SparkSession, builders: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and materialize the DataFrames concurrently, so one model's small stages use cores another leaves idle."""
    with ThreadPoolExecutor(len(builders)) as pool:
        futures = {}
        for name, builder in builders.items():
            thread_target = inheritable_thread_target(spark)(
                lambda build: materialize(build())
            )
            futures[name] = pool.submit(copy_context().run, thread_target, builder)
        return {name: future.result() for name, future in futures.items()}
