"""Per-user random forest regression, trained on the games each user has played.

Each forest is stored as one row and grown by :mod:`playlens.models.trees`. Most libraries are small, so their forests
are trained in parallel, each within a single task. Larger libraries are sharded and their forests trained together,
one level per pass, from histograms aggregated by Spark. Both strategies produce identical forests.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import (
    top_k_per_row,
    combine_chunks,
    numbers,
    top_k_per_user,
    sort_table,
)
from playlens.functions.draws import random_bits, assign_shard
from playlens.functions.sparse import SparseRows
from playlens.models.trees import Histogram, Shard, predict, grow_level
from playlens.operators.holdings import KEY_COLUMNS, filter_by_users
from playlens.operators.labels import FOREST_NUMBERS
from playlens.operators.relational import (
    top_k_games,
    join_lookup,
    get_parallelism,
    top_k,
)
from playlens.operators.tiles import (
    TileGrid,
    compute_block_count,
    replicate_to_destinations,
    map_tiles,
)
from playlens.scratch import materialize

ROWS_PER_TASK = 20_000
GAMES_PER_TILE = 50_000
# Batch size for unpacking and scoring games within a task.
GAMES_PER_LOT = 4096
FORESTS_PER_TILE = 1000

_FOREST_KEY = ["model", "trees", "depth"]
_FOREST = """model STRING, trees INT, depth INT, n_train BIGINT, lowest DOUBLE, highest DOUBLE, seed BIGINT,
    sample ARRAY<STRUCT<appid: BIGINT, features: MAP<STRING, DOUBLE>>>,
    feature ARRAY<STRING>, threshold ARRAY<DOUBLE>, value ARRAY<DOUBLE>"""
_CELL_KEY = [*_FOREST_KEY, "node", "feature", "threshold", "third"]
_CELL = """model STRING, trees INT, depth INT, node BIGINT, feature STRING, threshold DOUBLE, third INT,
    size DOUBLE, total DOUBLE"""


def feature_maps(games: DataFrame) -> DataFrame:
    """Combine each game's numeric features and indicators into a ``features`` map. IDs and names remain columns."""
    numeric = ", ".join(f"'{name}', double({name})" for name in FOREST_NUMBERS)
    indicators = "map_from_arrays(indicators, array_repeat(1D, size(indicators)))"
    return games.selectExpr(
        "appid", "ascii_name", f"map_concat(map({numeric}), {indicators}) AS features"
    )


def with_param_grid(rows: DataFrame, settings: Sequence[tuple[int, int]]) -> DataFrame:
    """Replicate each row for every (``trees``, ``depth``) pair in ``settings``."""
    param_structs = ", ".join(
        f"struct({trees} AS trees, {depth} AS depth)" for trees, depth in settings
    )
    return rows.selectExpr("*", f"inline(array({param_structs}))")


def fit(
    rows: DataFrame,
    settings: Sequence[tuple[int, int]],
    seed: int = 0,
    max_bins: int = 32,
) -> DataFrame:
    """Fit a forest per ``model`` and (trees, depth) setting on rows of ``appid``, ``features`` and ``label``.

    Split statistics use all rows. Each feature is discretised into at most ``max_bins`` non-zero bins, with thresholds
    taken from that many games sampled from the library. Features are counts, codes and flags; negatives count as 0.
    """
    rows = rows.selectExpr(
        "model",
        "appid",
        "map_filter(features, (name, value) -> value > 0) AS features",
        "label",
    )
    forests = materialize(_init_forests(rows, settings, seed, max_bins))
    small, large = (
        forests.filter(f"n_train {op} {ROWS_PER_TASK}") for op in ("<=", ">")
    )
    n_tiles = compute_block_count(
        rows.count() * len(settings), ROWS_PER_TASK, at_least=get_parallelism(rows)
    )
    tile = assign_shard(n_tiles, *_FOREST_KEY).alias("tile")
    local_rows = rows.join(small.select(*_FOREST_KEY), "model")
    fitted = map_tiles(
        small.select("*", tile),
        local_rows.select("*", tile),
        n_tiles,
        _grow_locally,
        _FOREST,
    )
    if not large.isEmpty():
        fitted = fitted.unionByName(
            _grow_by_levels(large, rows, max(depth for _, depth in settings))
        )
    return materialize(fitted.drop("sample", "seed"))


def compute_mse(forests: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute each forest's mean squared error (``mse``) on the rows for its ``model``."""
    sharded, n_tiles = _shard_rows(rows)
    replicas = replicate_to_destinations(forests, sharded, ["model"], "tile", n_tiles)
    schema = "model STRING, trees INT, depth INT, n BIGINT, squares DOUBLE"
    partial_sums = map_tiles(replicas, sharded, n_tiles, _squared_errors, schema)
    return partial_sums.groupBy(*_FOREST_KEY).agg(
        F.expr("sum(squares) / sum(n) AS mse")
    )


def recommend(
    games: DataFrame,
    plays: DataFrame,
    users: DataFrame,
    k: int = 10,
    trees: int = 3,
    depth: int = 4,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Return each user's top ``k`` unplayed games, and the users skipped because they played none of ``games``."""
    games = materialize(feature_maps(games))
    played = filter_by_users(plays, users).join(games, "appid")
    rows = materialize(
        played.selectExpr(
            "user_id AS model", "appid", "features", "ln(minutes) AS label"
        )
    )
    forests = fit(rows, [(trees, depth)], seed)
    n_games = games.count()
    grid = TileGrid(
        compute_block_count(forests.count(), FORESTS_PER_TILE),
        compute_block_count(
            n_games,
            GAMES_PER_TILE,
            at_least=min(get_parallelism(games), n_games // 2000 + 1),
        ),
    )
    scores = map_tiles(
        grid.along_row(forests, "model"),
        grid.along_column(games, "appid"),
        grid.size,
        partial(_top_candidate_games, k=k),
        "user_id STRING, appid BIGINT, ascii_name STRING, score DOUBLE, n_train BIGINT",
    )
    unplayed = scores.join(
        rows.selectExpr("model AS user_id", "appid"), KEY_COLUMNS, "left_anti"
    )
    train_mse = compute_mse(forests, rows).selectExpr(
        "model AS user_id", "mse AS train_mse"
    )
    skipped_users = users.join(
        forests.selectExpr("model AS user_id"), "user_id", "left_anti"
    )
    return (
        top_k_games(unplayed, k, decimals=None).join(train_mse, "user_id"),
        skipped_users,
    )


def _init_forests(
    rows: DataFrame, settings: Sequence[tuple[int, int]], seed: int, max_bins: int
) -> DataFrame:
    sampled_rows = top_k(
        rows,
        ["model"],
        [random_bits("thresholds", seed, "model", "appid"), "appid"],
        max_bins,
    )
    sorted_sample = "array_sort(collect_list(struct(appid, features)), (a, b) -> if(a.appid < b.appid, -1, 1))"
    samples = sampled_rows.groupBy("model").agg(F.expr(f"{sorted_sample} AS sample"))
    agg_exprs = ["count(*) AS n_train", "min(label) AS lowest", "max(label) AS highest"]
    label_stats = rows.groupBy("model").agg(*map(F.expr, agg_exprs))
    node_defaults = {"feature": "string(NULL)", "threshold": "0D", "value": "0D"}
    n_nodes = "trees * (shiftleft(2, depth) - 1)"
    nodes = {
        name: F.expr(f"array_repeat({default}, {n_nodes})")
        for name, default in node_defaults.items()
    }
    models = label_stats.join(samples, "model").withColumn(
        "seed", random_bits("forest", seed, "model")
    )
    return with_param_grid(models, settings).withColumns(nodes)


def _shard_rows(rows: DataFrame) -> tuple[DataFrame, int]:
    """Assign each row a ``tile``, salting large libraries to bound rows per tile. Return the rows and tile count."""
    shard_counts = rows.groupBy("model").agg(
        F.expr(f"ceil(count(*) / {ROWS_PER_TASK}) AS parts")
    )
    n_tiles = compute_block_count(rows.count(), ROWS_PER_TASK)
    tile = assign_shard(n_tiles, "model", assign_shard(F.col("parts"), "appid"))
    return (
        join_lookup(rows, shard_counts, "model").select(
            "model", "appid", "features", "label", tile.alias("tile")
        ),
        n_tiles,
    )


def _grow_by_levels(forests: DataFrame, rows: DataFrame, max_depth: int) -> DataFrame:
    sharded, n_tiles = _shard_rows(rows.join(forests, "model", "left_semi"))
    sharded = materialize(sharded)
    tile = assign_shard(n_tiles, *_FOREST_KEY).alias("tile")
    for level in range(max_depth):
        active = forests.filter(f"depth > {level}")
        replicas = replicate_to_destinations(
            active, sharded, ["model"], "tile", n_tiles
        )
        partial_cells = map_tiles(
            replicas, sharded, n_tiles, partial(_histogram_cells, level=level), _CELL
        )
        cells = partial_cells.groupBy(*_CELL_KEY).agg(
            *(F.sum(name).alias(name) for name in ("size", "total"))
        )
        updated = map_tiles(
            active.select("*", tile),
            cells.select("*", tile),
            n_tiles,
            _split_by_histogram,
            _FOREST,
        )
        forests = materialize(updated.unionByName(forests.filter(f"depth <= {level}")))
    return forests


def _iter_forest_rows(
    forests: pa.Table, rows: pa.Table, keys: Sequence[str]
) -> Iterator[tuple[dict, pa.Table]]:
    """Yield each forest with the rows that match it on ``keys``, preserving row order."""
    indexed = rows.select(keys).append_column("row", [np.arange(len(rows))])
    groups = indexed.group_by(keys, use_threads=False).aggregate([("row", "list")])
    indices_by_key = dict(
        zip(zip(*(groups[key].to_pylist() for key in keys)), groups["row_list"])
    )
    for forest in forests.drop_columns("tile").to_pylist():
        yield forest, rows.take(
            indices_by_key[tuple(forest[key] for key in keys)].values
        )


def _to_columns(forests: list[dict]) -> dict:
    return {name: [forest[name] for forest in forests] for name in forests[0]}


def _grow_locally(forests: pa.Table, rows: pa.Table) -> dict:
    fitted = []
    for forest, forest_rows in _iter_forest_rows(forests, rows, _FOREST_KEY):
        shard = Shard(forest, forest_rows)
        for level in range(forest["depth"]):
            forest = grow_level(forest, shard.histogram(forest, level))
        fitted.append(forest)
    return _to_columns(fitted)


def _histogram_cells(forests: pa.Table, rows: pa.Table, level: int) -> dict:
    histograms = []
    for forest, forest_rows in _iter_forest_rows(forests, rows, ["model"]):
        features, thresholds, node, split, third, size, total = Shard(
            forest, forest_rows
        ).histogram(forest, level)
        cells = {key: pa.repeat(forest[key], len(node)) for key in _FOREST_KEY}
        cells |= {
            "node": node,
            "feature": features.take(split),
            "threshold": thresholds[split],
            "third": third,
        }
        histograms.append(pa.table(cells | {"size": size, "total": total}))
    table = pa.concat_tables(histograms)
    return dict(zip(table.column_names, table.columns))


def _split_by_histogram(forests: pa.Table, cells: pa.Table) -> dict:
    updated = []
    for forest, forest_cells in _iter_forest_rows(
        forests, sort_table(cells, *_CELL_KEY), _FOREST_KEY
    ):
        thresholds, node, *stats = (
            numbers(forest_cells[name])
            for name in ("threshold", "node", "third", "size", "total")
        )
        split = np.arange(len(forest_cells)) * numbers(
            forest_cells["feature"].is_valid()
        )
        updated.append(
            grow_level(
                forest,
                Histogram(
                    combine_chunks(forest_cells["feature"]),
                    thresholds,
                    node,
                    split,
                    *stats,
                ),
            )
        )
    return _to_columns(updated)


def _top_candidate_games(forests: pa.Table, games: pa.Table, k: int) -> dict:
    """Return each forest's top ``k + n_train`` games, so that ``k`` remain after filtering out played games."""
    appid = numbers(games["appid"])
    limits = k + numbers(forests["n_train"])
    fitted, candidates = forests.to_pylist(), []
    for start in range(0, len(games), GAMES_PER_LOT):
        batch = slice(start, start + GAMES_PER_LOT)
        x = SparseRows.of(games["features"][batch])
        id_order = np.argsort(appid[batch], kind="stable")
        for forest_idx, forest in enumerate(fitted):
            score = predict(forest, x)[id_order]
            _, top_idx, _ = top_k_per_row(
                score[None, :], limits[forest_idx], decimals=None
            )
            candidates.append(
                (
                    np.full(len(top_idx), forest_idx),
                    start + id_order[top_idx],
                    score[top_idx],
                )
            )
    model, game, score = map(np.concatenate, zip(*candidates))
    top_idx, rank = top_k_per_user(
        model, appid[game], score, limits.max(), decimals=None
    )
    top_idx = top_idx[rank <= limits[model[top_idx]]]
    model = model[top_idx]
    game = game[top_idx]
    score = score[top_idx]
    users = {
        "user_id": forests["model"].take(model),
        "n_train": forests["n_train"].take(model),
    }
    return users | {
        "appid": games["appid"].take(game),
        "ascii_name": games["ascii_name"].take(game),
        "score": score,
    }


def _squared_errors(forests: pa.Table, rows: pa.Table) -> dict:
    residuals = [
        predict(forest, SparseRows.of(forest_rows["features"]))
        - numbers(forest_rows["label"])
        for forest, forest_rows in _iter_forest_rows(
            forests, sort_table(rows, "appid"), ["model"]
        )
    ]
    keys = {name: forests[name] for name in _FOREST_KEY}
    return keys | {
        "n": [len(r) for r in residuals],
        "squares": [r @ r for r in residuals],
    }
