"""Plans for clustering games and evaluating the clusters against play history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playlens.evaluation import clusters as scores
from playlens.jobs import models
from playlens.models import kmodes
from playlens.operators import catalog, ledgers
from playlens.plans.inputs import Inputs, resolve_work_folder
from playlens.scratch import materialize
from playlens.sources.store import publish


def cluster_games(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, k: int = 40
) -> DataFrame:
    """Assign each valid game to a cluster and export the clustered profiles and cluster sizes as CSV."""
    games = Inputs(spark, data_dir).games()
    folder = resolve_work_folder(spark, work_dir)
    clustered = models.cluster_games(
        games, f"{folder}/clusters", f"{folder}/cluster_sizes", f"{folder}/modes", k
    )
    return clustered.select("appid", "ascii_name", "cluster", "distance")


def cluster_new_games(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    k: int = 40,
    model: str | None = None,
) -> DataFrame:
    """Assign newly crawled games to clusters using a saved model, or fit one on the current catalog if omitted."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    if model is None:
        profiles = materialize(inputs.categorical_profiles())
        model = f"{folder}/modes"
        publish(kmodes.compute_modes(kmodes.cluster(profiles, [k]), profiles), model)
    pending = ledgers.exclude_completed(
        catalog.get_latest_app_names(inputs.table("app_list")),
        "appid",
        inputs.ledger("apps"),
    )
    new_apps = pending.join(
        inputs.table("catalog_records").select("appid").distinct(), "appid", "left_anti"
    )
    return models.cluster_new_games(
        new_apps, inputs.table("app_fetches"), model, f"{folder}/new_game_clusters"
    )


def cluster_summary(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Summarize each cluster's size, dispersion and representative features."""
    profiles = Inputs(spark, data_dir).categorical_profiles()
    return kmodes.summarize_clusters(kmodes.cluster(profiles, [k]), profiles, k)


def cluster_members(
    spark: SparkSession, data_dir: str, cluster: int = 0, k: int = 40
) -> DataFrame:
    """Return the names of the games in the given cluster."""
    profiles = Inputs(spark, data_dir).categorical_profiles()
    return kmodes.members(kmodes.cluster(profiles, [k]), profiles, cluster)


def recommend_by_cluster(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Recommend to each requesting user every game that shares a cluster with one they have played."""
    inputs = Inputs(spark, data_dir)
    users = inputs.requesters()
    return kmodes.recommend(
        kmodes.cluster(inputs.categorical_profiles(), [k]), inputs.plays(users), users
    )


def cluster_recall(
    spark: SparkSession, data_dir: str, k: int = 40, draws: int = 10_000
) -> DataFrame:
    """Compute the recall of cluster-based recommendations on each sampled library's held-out games."""
    inputs = Inputs(spark, data_dir)
    assignments = kmodes.cluster(inputs.categorical_profiles(), [k])
    sampled_users = inputs.draws(draws)
    return scores.recall(inputs.plays(sampled_users), assignments, sampled_users)


def sweep_cluster_count(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    ks: Sequence[int] = (10, 15, 20, 30, 40, 50),
    draws: int = 10_000,
) -> DataFrame:
    """Compute mean recall and save the cluster assignments for each cluster count in ``ks``."""
    inputs = Inputs(spark, data_dir)
    output_path = f"{resolve_work_folder(spark, work_dir)}/assignments"
    assignments = publish(
        kmodes.cluster(inputs.categorical_profiles(), ks), output_path
    )
    sampled_users = inputs.draws(draws)
    return scores.evaluate_cluster_counts(
        inputs.plays(sampled_users), assignments, ks, sampled_users
    )


def cluster_cohesion(spark: SparkSession, data_dir: str, k: int = 40) -> DataFrame:
    """Score cluster cohesion by how many games each game's players have played in the same cluster."""
    inputs = Inputs(spark, data_dir)
    return scores.cluster_cohesion(
        inputs.plays(), kmodes.cluster(inputs.categorical_profiles(), [k])
    )


def genre_cohesion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cohesion of store genres as a baseline for cluster cohesion."""
    inputs = Inputs(spark, data_dir)
    return scores.genre_cohesion(inputs.plays(), inputs.games())
