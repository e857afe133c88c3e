"""Hyperparameter grid search for the random forest playtime model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.models import forest
from playlens.operators.sampling import split_random
from playlens.scratch import materialize

# The (trees, depth) combinations to evaluate.
PARAM_GRID = ((70, 4), (100, 4), (120, 4), (100, 6))


def evaluate_param_grid(
    games: DataFrame,
    plays: DataFrame,
    draws: DataFrame,
    grid: Sequence[tuple[int, int]] = PARAM_GRID,
    seed: int = 0,
) -> DataFrame:
    """Compute the test ``mse`` per draw and parameter combination, plus each combination's mean across draws.

    Each draw uses an 80/20 split of the user's library. Its ``mse`` is null if the training or test set is empty.
    """
    sampled_plays = split_random(
        plays.join(draws, "user_id"), ["draw", "appid"], seed=seed
    )
    dataset = materialize(
        sampled_plays.join(forest.feature_maps(games), "appid").selectExpr(
            "draw",
            "string(draw) AS model",
            "appid",
            "features",
            "ln(minutes) AS label",
            "is_test",
        )
    )
    errors = materialize(
        forest.compute_mse(
            forest.fit(dataset.filter("NOT is_test"), grid, seed),
            dataset.filter("is_test"),
        )
    )
    mean_errors = errors.groupBy("trees", "depth").agg(F.expr("avg(mse) AS mean_mse"))
    split_sizes = dataset.groupBy("draw").agg(
        F.expr("count_if(NOT is_test) AS n_train"),
        F.expr("count_if(is_test) AS n_test"),
    )
    trials = forest.with_param_grid(
        draws.join(split_sizes, "draw", "left").fillna(0), grid
    )
    results = trials.join(
        errors.withColumn("draw", F.expr("int(model)")),
        ["draw", "trees", "depth"],
        "left",
    )
    return results.join(mean_errors, ["trees", "depth"], "left").select(
        "draw", "trees", "depth", "user_id", "n_train", "n_test", "mse", "mean_mse"
    )
