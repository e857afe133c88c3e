"""Peak memory tests for Python workers. Tasks run in the test process so their allocations can be traced."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from playlens.evaluation import leave_one_out
from playlens.functions.arrays import dense, lists
from playlens.models import forest
from playlens.operators.relational import create_literal_table
from tests.support import measure_peak_memory


def make_dense_design_matrix(spark, num_games: int, width: int):
    entries_expr = f"transform(sequence(1, {width}), at -> struct('x' || at, double(pmod(hash(id, at), 100))))"
    columns = (
        "id AS appid",
        "'dev' || id % 7 AS developer",
        f"map_from_entries({entries_expr}) AS features",
    )
    return spark.range(0, num_games, 1, 1).selectExpr(*columns)


def make_labels(spark):
    rows = [("a", 3, 2.0), ("a", 11, 5.0), ("b", 40, 1.0)]
    return create_literal_table(
        spark, rows, "user_id STRING, appid BIGINT, label DOUBLE"
    )


def test_forest_scoring_does_not_copy_full_tile():
    num_games, width = forest.GAMES_PER_TILE, 20
    appids = np.random.default_rng(0).permutation(num_games)
    keys = pa.array([f"x{i}" for i in range(width)]).take(
        np.tile(np.arange(width), num_games)
    )
    features = pa.MapArray.from_arrays(
        np.arange(num_games + 1) * width, keys, (appids % 1000.0).repeat(width)
    )
    games = pa.table(
        {"appid": appids, "ascii_name": appids.astype(str), "features": features}
    )
    stump = {"trees": 1, "depth": 1, "lowest": 1.0, "highest": 3.0}
    stump |= {
        "feature": ["x0", None, None],
        "threshold": [998.5, 0.0, 0.0],
        "value": [2.0, 1.0, 3.0],
    }
    forests = pa.Table.from_pylist(
        [stump | {"model": "a", "n_train": 1}, stump | {"model": "b", "n_train": 42}]
    )

    candidates, peak_bytes = measure_peak_memory(
        lambda: forest._top_candidate_games(forests, games, k=10)
    )
    top_appids = list(range(999, num_games, 1000))
    assert candidates["appid"].to_pylist() == [*top_appids[:11], *top_appids, 0, 1]
    assert candidates["user_id"].to_pylist() == ["a"] * 11 + ["b"] * 52
    assert candidates["score"].tolist() == [3.0] * 61 + [1.0] * 2
    assert peak_bytes < games.nbytes


def test_leave_one_out_scoring_does_not_copy_tile(spark):
    scorer = leave_one_out._build_linear_ranking_task(
        make_dense_design_matrix(spark, 50, 2), make_labels(spark)
    ).scorer
    rng = np.random.default_rng(0)
    appids = rng.permutation(8000)
    features = rng.random((8000, 400))
    weights = rng.random((1, 400))
    games = pa.table({"appid": appids, "team": appids % 5, "z": lists(features)})
    tile = pa.Table.from_batches(games.to_batches(3000))
    fold = {
        "user_id": "a",
        "appid": 7,
        "offset": None,
        "weights": weights[0],
        "team": 2,
        "team_change": -0.5,
    }
    folds = pa.Table.from_pylist(
        [fold, {"user_id": "a", "appid": 7, "offset": -np.inf}]
    )

    [(_, ids, scores)], peak_bytes = measure_peak_memory(
        lambda: list(leave_one_out._score_folds(folds, tile, scorer))
    )
    expected = np.where(
        appids == 7, -np.inf, features @ weights[0] - 0.5 * (appids % 5 == 2)
    )
    assert ids.tolist() == list(range(8000))
    np.testing.assert_allclose(scores[0, appids], expected, rtol=0, atol=1e-6)
    assert peak_bytes < features.nbytes / 4
