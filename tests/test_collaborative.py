"""Compare the sparse and tiled implementations against a dense reference on the full rating matrix."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from playlens.operators import relational
from tests.support import settings

RATING_SCHEMES = ["ratio_owned", "log_rating"]


def compute_dense_predictions(
    ratings: pd.DataFrame, rating_col: str, prior: float = 0
) -> pd.DataFrame:
    """Return a user-by-game matrix of predicted ratings."""
    rating_matrix = ratings.pivot(index="user_id", columns="appid", values=rating_col)
    user_means = rating_matrix.mean(axis=1).to_numpy()[:, None]
    deviations = np.nan_to_num(rating_matrix.to_numpy() - user_means)
    rated_mask = 1.0 * rating_matrix.notna().to_numpy()
    squared_norms = (deviations * deviations) @ rated_mask.T
    similarity = (deviations @ deviations.T + 1) / (
        np.sqrt(squared_norms * squared_norms.T) + 1
    )
    total_weight = prior + np.abs(similarity) @ rated_mask
    offset = (prior + similarity @ deviations) / np.where(
        total_weight < 1e-12, np.inf, total_weight
    )
    return pd.DataFrame(user_means + offset, rating_matrix.index, rating_matrix.columns)


def lookup_scores(score_matrix: pd.DataFrame, pairs: pd.DataFrame) -> np.ndarray:
    return score_matrix.to_numpy()[
        score_matrix.index.get_indexer(pairs.user_id),
        score_matrix.columns.get_indexer(pairs.appid),
    ]


def check_top_k_precision(
    recommendations: pd.DataFrame, ratings: pd.DataFrame, k: int
) -> float:
    """Validate list lengths, ranks and scores; return the fraction of rows at or above the user's exact k-th score."""
    played = ratings.pivot(index="user_id", columns="appid", values="quintile").notna()
    exact_scores = compute_dense_predictions(ratings, "quintile").mask(played, -np.inf)
    np.testing.assert_allclose(
        recommendations.score, lookup_scores(exact_scores, recommendations), atol=1e-9
    )
    assert (
        recommendations.groupby("user_id").appid.nunique().to_dict()
        == (~played).sum(axis=1).clip(upper=k).to_dict()
    )
    ordered = recommendations.assign(lack=-recommendations.score.round(6)).sort_values(
        ["user_id", "lack", "appid"]
    )
    assert (ordered["rank"] == ordered.groupby("user_id").cumcount() + 1).all()
    kth_scores = pd.Series(np.sort(exact_scores.to_numpy())[:, -k], exact_scores.index)
    return (
        recommendations.score.round(6)
        >= recommendations.user_id.map(kth_scores).round(6)
    ).mean()


def test_salted_join_avoids_extra_shuffle(spark):
    left_df = spark.range(50).selectExpr("id", "id % 5 AS key")
    right_df = spark.range(10).selectExpr("id % 5 AS key")
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "50",
        },
    ):
        joined_df = relational.salted_join(left_df, right_df, "key", salt="id")
        assert len(joined_df.collect()) == 100
        plan_lines = (
            joined_df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        assert not [
            line
            for line in plan_lines
            if "_lane#" in line and "ENSURE_REQUIREMENTS" in line
        ]
        assert joined_df.count() == 100
