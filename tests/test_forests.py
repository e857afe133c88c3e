from __future__ import annotations

import numpy as np
import pytest

from playlens.models import forest

RARE_TAG_EXPR = "map('tag' || appid % 70, 1D)"


def make_synthetic_data(spark, start: int, stop: int):
    """Generate data for two users whose labels depend on different features, and include a noise feature."""
    features_expr = "map('price', pmod(hash(id, 1), 60), 'noise', pmod(hash(id, 2), 9), 'rpg', id % 2D) AS features"
    users_expr = "explode(array('likes_rpg', 'likes_cheap')) AS model"
    games_df = spark.range(start, stop).selectExpr(
        "id AS appid", users_expr, features_expr
    )
    label_expr = "if(model = 'likes_rpg', 2 + 4 * features.rpg, if(features.price < 30, 7D, 3D)) AS label"
    return games_df.selectExpr("*", label_expr)


@pytest.mark.parametrize("rows_per_task", [forest.ROWS_PER_TASK, 70])
def test_forests_predict_held_out_rows(spark, monkeypatch, rows_per_task):
    monkeypatch.setattr(forest, "ROWS_PER_TASK", rows_per_task)
    forests_df = forest.fit(make_synthetic_data(spark, 0, 200), [(40, 4)])
    errors = forest.compute_mse(
        forests_df, make_synthetic_data(spark, 200, 400)
    ).collect()
    assert len(errors) == 2 and all(row.mse < 1 for row in errors)


def test_fitted_forests_are_independent_of_task_size(spark, monkeypatch):
    train_df = make_synthetic_data(spark, 0, 300).filter(
        "model = 'likes_rpg' OR appid < 40"
    )
    features_expr = f"map_concat(features, {RARE_TAG_EXPR}) AS features"
    train_df = train_df.selectExpr(
        "model", "appid", "label + sin(appid) AS label", features_expr
    )
    expected = sorted(forest.fit(train_df, [(5, 4), (3, 2)]).collect())
    monkeypatch.setattr(forest, "ROWS_PER_TASK", 50)
    assert (
        sorted(forest.fit(train_df.repartition(5), [(5, 4), (3, 2)]).collect())
        == expected
    )
