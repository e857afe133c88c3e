"""Compare the per-user linear models against direct fits on a dense matrix with one-hot encoded developers."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from playlens.models import margin
from playlens.operators.features import explode_features
from playlens.operators.relational import create_literal_table
from playlens.plans import features_sql, libraries_sql
from tests.support import run_sql_to_pandas


def pivot_features(features: pd.DataFrame) -> pd.DataFrame:
    return features.pivot(
        index="appid", columns="feature", values="feature_value"
    ).fillna(0)


def labels(data_dir: str, label_col: str) -> pd.DataFrame:
    """Return a label matrix with one row per game and one column per requesting user."""
    return run_sql_to_pandas(features_sql.CATALOG_LABELS, data_dir).pivot(
        index="appid", columns="user_id", values=label_col
    )


def load_profile_matrix(data_dir: str) -> pd.DataFrame:
    return pivot_features(
        run_sql_to_pandas(features_sql.PROFILE_FEATURES, data_dir)
    ).reindex(labels(data_dir, "liked").index, fill_value=0)


def compute_hat_matrix(x: pd.DataFrame) -> pd.DataFrame:
    """Return the projection matrix that maps labels to their least-squares fit with an intercept."""
    design_matrix = (x - x.median()).assign(one=1.0).loc[:, lambda df: df.any()]
    basis, singular_values, _ = np.linalg.svd(
        design_matrix / np.linalg.norm(design_matrix, axis=0), full_matrices=False
    )
    basis = basis[:, singular_values > 1e-12]
    return pd.DataFrame(basis @ basis.T, x.index, x.index)


def assert_top_k_matches(
    actual: pd.DataFrame, scores: pd.DataFrame, played: pd.DataFrame, k: int
) -> None:
    expected = (
        scores.mask(played)
        .rename_axis(columns="user_id")
        .stack()
        .rename("score")
        .reset_index()
    )
    expected = expected.assign(lack=-expected.score.round(6)).sort_values(
        ["user_id", "lack", "appid"]
    )
    expected = expected.groupby("user_id").head(k)
    actual = actual.sort_values(["user_id", "rank"])
    assert (
        actual[["user_id", "appid"]].to_numpy().tolist()
        == expected[["user_id", "appid"]].to_numpy().tolist()
    )
    assert (actual["rank"] == actual.groupby("user_id").cumcount() + 1).all()
    np.testing.assert_allclose(actual.score, expected.score, atol=1e-6)


def load_features_and_playtimes(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    x = pd.get_dummies(
        run_sql_to_pandas(features_sql.STRICT_PROFILES, data_dir)
        .set_index("appid")
        .sort_index()
    ).astype(float)
    plays = run_sql_to_pandas(libraries_sql.CURRENT_PLAYTIMES, data_dir).query(
        "played and appid in @x.index"
    )
    return x, plays.pivot(index="appid", columns="user_id", values="minutes").reindex(
        x.index
    ).fillna(0)


def compute_dual_lower_bound(x: pd.DataFrame, y: np.ndarray) -> float:
    """Return a lower bound on the SVM objective: the dual value at feasible multipliers on the full dense matrix."""
    alpha = margin.minimise(x.to_numpy(), np.full(len(x), -1), y, 1e-4).alpha
    assert alpha.min() >= 0 and alpha.max() <= 1 and abs(alpha @ y) < 1e-7
    return alpha.sum() - (((x - x.mean()).T @ (alpha * y)) ** 2).sum() / 2


def make_random_catalog(spark, num_games: int, num_tags: int, tags_per_game: int):
    """Generate features and playtimes, each as a Spark DataFrame and a dense matrix.

    One user plays a third of the games and the other plays only a few.
    """
    rng = np.random.default_rng(num_tags)
    rows = [
        (
            appid,
            f"dev{appid % 9}",
            {"price": 100.0 * appid + 99} | {f"tag{tag}": 1.0 for tag in sampled_tags},
        )
        for appid, sampled_tags in enumerate(
            rng.integers(num_tags, size=(num_games // 3, tags_per_game)).repeat(
                3, axis=0
            )
        )
    ]
    design_df = spark.createDataFrame(
        rows, "appid BIGINT, developer STRING, features MAP<STRING, DOUBLE>"
    )
    library_sizes = {"huge": num_games // 3, "small": 4}
    play_rows = [
        (user, game, 70 + game)
        for user in library_sizes
        for game in rng.choice(num_games, library_sizes[user], False).tolist()
    ]
    plays_df = create_literal_table(
        spark, play_rows, "user_id STRING, appid BIGINT, minutes BIGINT"
    )
    x = pivot_features(explode_features(design_df).toPandas())
    return (
        design_df,
        x,
        plays_df,
        plays_df.toPandas()
        .pivot(index="appid", columns="user_id", values="minutes")
        .reindex(x.index),
    )


def test_solver_returns_finite_weights_for_ill_conditioned_input():
    x = np.random.default_rng(0).random((40, 3)) * [1, 1e15, 1e150]
    y = np.repeat([1.0, -1.0], 20)
    with np.errstate(all="ignore"):
        assert np.isfinite(margin.minimise(x, np.full(40, -1), y, 1e-12).weights).all()
