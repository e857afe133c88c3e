"""One linear SVM per user, classifying liked games against the rest of the catalog.

Only games near the margin affect the solution. In each iteration, a distributed scan of the full catalog selects a
bounded working set, and one task optimizes it with all other dual variables fixed (Joachims, 1999).
The dual value is a lower bound on the primal objective, which the scan computes, so the duality gap certifies
convergence. Features and weights stay sparse, and a large library only requires more iterations.
"""

from __future__ import annotations

import logging
import zlib
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property, partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import (
    combine_chunks,
    numbers,
    index_in,
    row_chunks,
    sort_table,
    unnest,
)
from playlens.functions.draws import assign_shard
from playlens.functions.sparse import SparseRows, to_map_entries
from playlens.models.margin import minimise
from playlens.models.moments import INTERCEPT, linear_scores
from playlens.operators.features import DEVELOPER_PREFIX, with_developer_indicator
from playlens.operators.holdings import KEY_COLUMNS
from playlens.operators.relational import top_k_games, join_lookup, get_parallelism
from playlens.operators.tiles import (
    TileGrid,
    compute_block_count,
    replicate_to_destinations,
    map_blocks,
    map_tiles,
)
from playlens.scratch import materialize

log = logging.getLogger(__name__)

# A model has converged once its relative duality gap is within this tolerance.
TOLERANCE = 0.08
MAX_ROUNDS = 500
WORKING_SET_SIZE = 5000
NEW_GAMES_PER_SCAN = 400
GAMES_PER_SHARD = 30_000
MODELS_PER_BLOCK = 128
# Number of models whose blocks share one copy of each catalog shard.
MODELS_PER_SCAN = 1024

MODEL_KEY = ["user_id", "held_out"]
# ``support`` lists the games with nonzero dual variables (``alpha``); ``bound`` is the best dual value so far.
_MODEL_SCHEMA = """user_id STRING, held_out BIGINT, support ARRAY<BIGINT>, alpha ARRAY<DOUBLE>, weights MAP<STRING, DOUBLE>,
    intercept DOUBLE, bound DOUBLE, settled BOOLEAN"""
# A scan emits one summary row per model, then one row per distinct game in each block's working sets.
_SCAN_SCHEMA = """tile INT, user_id STRING, held_out BIGINT, loss DOUBLE, working ARRAY<BIGINT>, y ARRAY<DOUBLE>,
    held_alpha DOUBLE, imbalance DOUBLE, appid BIGINT, features MAP<STRING, DOUBLE>"""


@dataclass(frozen=True)
class Catalog:
    """A materialized design matrix and its game count."""

    design: DataFrame
    size: int

    @classmethod
    def of(cls, design: DataFrame) -> Catalog:
        design = materialize(design)
        return cls(design, design.count())

    @property
    def games(self) -> DataFrame:
        return with_developer_indicator(self.design)

    @cached_property
    def shelves(self) -> int:
        return compute_block_count(self.size, GAMES_PER_SHARD)

    @cached_property
    def packed(self) -> DataFrame:
        """One row per shard (``shelf``), with its ``games`` serialized and compressed to reduce shuffle size."""
        sharded = self.games.withColumn("tile", assign_shard(self.shelves, "appid"))
        return materialize(
            map_blocks(
                sharded, self.shelves, _serialize_shard, "shelf INT, games BINARY"
            )
        )

    def liked(self, plays: DataFrame) -> DataFrame:
        """Return the keys of the ``liked`` plays for games in this catalog."""
        return materialize(
            plays.where("liked")
            .join(self.design, "appid", "left_semi")
            .select(*KEY_COLUMNS)
        )


def fit(catalog: Catalog, liked: DataFrame) -> DataFrame:
    """Return ``user_id``, ``feature`` and ``weight`` rows, with intercepts, for users who like some but not all games."""
    models = _fit_users(
        catalog,
        liked,
        liked.groupBy("user_id").count().where(f"count < {catalog.size}"),
    )
    weights_expr = f"explode(map_concat(weights, map('{INTERCEPT}', intercept))) AS (feature, weight)"
    return models.selectExpr("user_id", weights_expr)


def fit_folds(catalog: Catalog, liked: DataFrame) -> DataFrame:
    """Fit one model per user and ``held_out`` liked game, relabeled as negative. Requires at least two liked games.

    Each fold's working set is seeded with the support vectors of the user's full model, which are nearly the same as
    its own. No weights or dual variables are reused, so the held-out label cannot leak.
    """
    users = materialize(liked.groupBy("user_id").count().where("count > 1"))
    full_models = _fit_users(catalog, liked, users.where(f"count < {catalog.size}"))
    initial_support = full_models.select(
        "user_id", F.slice("support", 1, WORKING_SET_SIZE).alias("support")
    )
    folds = liked.join(users, "user_id", "left_semi").join(
        initial_support, "user_id", "left"
    )
    problems = folds.selectExpr(
        "user_id", "appid AS held_out", "coalesce(support, array()) AS support"
    )
    return _fit_until_converged(catalog, liked, problems)


def recommend(
    catalog: Catalog, weights: DataFrame, plays: DataFrame, k: int = 50
) -> DataFrame:
    """Return each user's top ``k`` unplayed games by margin, with ``n_liked`` and the model's ``objective``."""
    scores = materialize(
        linear_scores(catalog.design, weights).join(
            plays.select(*KEY_COLUMNS, "liked"), KEY_COLUMNS, "left"
        )
    )
    losses = scores.groupBy("user_id").agg(
        F.expr("count_if(liked) AS n_liked"),
        F.expr("sum(greatest(0D, 1 - if(liked, score, -score))) AS loss"),
    )
    penalties = weights.groupBy("user_id").agg(
        F.expr(f"sum(if(feature = '{INTERCEPT}', 0D, weight * weight)) / 2 AS penalty")
    )
    summary = losses.join(penalties, "user_id").selectExpr(
        "user_id", "n_liked", "penalty + loss AS objective"
    )
    return join_lookup(
        top_k_games(scores.where("liked IS NULL").drop("liked"), k), summary, "user_id"
    )


def margins(models: pa.Table, games: SparseRows) -> np.ndarray:
    """Score every game with each model's ``weights`` and ``intercept``."""
    return (
        games.scores(SparseRows.of(models["weights"], games.names).dense())
        + numbers(models["intercept"])[:, None]
    )


def _fit_users(catalog: Catalog, liked: DataFrame, users: DataFrame) -> DataFrame:
    problems = users.selectExpr(
        "user_id",
        "bigint(NULL) AS held_out",
        "cast(array() AS ARRAY<BIGINT>) AS support",
    )
    return _fit_until_converged(catalog, liked, problems)


def _fit_until_converged(
    catalog: Catalog, liked: DataFrame, problems: DataFrame
) -> DataFrame:
    """Alternate between scanning the catalog and refitting until all models converge or ``MAX_ROUNDS`` is reached."""
    # With an intercept of 0 every negative violates the margin, so the first scan fills a working set that has none.
    initial_models = problems.selectExpr(
        *MODEL_KEY,
        "support",
        "array_repeat(0D, size(support)) AS alpha",
        "cast(map() AS MAP<STRING, DOUBLE>) AS weights",
        "if(size(support) > 0, -1D, 0D) AS intercept",
        "0D AS bound",
        "false AS settled",
    )
    models = materialize(initial_models)
    n_shards = catalog.shelves
    scan = partial(
        _scan_shard,
        shelves=n_shards,
        room=max(WORKING_SET_SIZE // n_shards, 2),
        new=NEW_GAMES_PER_SCAN // n_shards + 1,
    )
    converged = []
    while (n_active := models.count()) and len(converged) < MAX_ROUNDS:
        n_cores = min(n_active, get_parallelism(models))
        grid = TileGrid(
            compute_block_count(
                n_active, MODELS_PER_SCAN, at_least=n_cores // n_shards
            ),
            n_shards,
        )
        n_blocks = compute_block_count(
            n_active, MODELS_PER_BLOCK, at_least=n_cores, multiple_of=grid.rows
        )
        grid_rows = models.select(
            "user_id", assign_shard(grid.rows, *MODEL_KEY).alias("grid_row")
        )
        labels = replicate_to_destinations(
            liked, grid_rows, ["user_id"], "grid_row", grid.rows
        )
        labels = labels.select(
            *KEY_COLUMNS,
            grid.tile(F.col("grid_row"), assign_shard(n_shards, "appid")).alias("tile"),
        )
        assigned = models.withColumn("block", assign_shard(n_blocks, *MODEL_KEY))
        models_and_labels = grid.along_row(assigned, *MODEL_KEY).unionByName(
            labels, allowMissingColumns=True
        )
        shards = catalog.packed.withColumn(
            "tile", F.expr(f"explode(sequence(shelf, {grid.size - 1}, {n_shards}))")
        )
        scanned = map_tiles(models_and_labels, shards, grid.size, scan, _SCAN_SCHEMA)
        model_blocks = assigned.withColumnRenamed("block", "tile")
        models = materialize(
            map_tiles(model_blocks, scanned, n_blocks, _refit_block, _MODEL_SCHEMA)
        )
        converged.append(models.where("settled"))
        models = models.where("NOT settled")
    if n_active:
        log.warning(
            "%d classifiers are not proven to be near their minimum after %d rounds",
            n_active,
            MAX_ROUNDS,
        )
    return reduce(DataFrame.unionByName, converged, models)


def _serialize_shard(games: pa.Table) -> dict:
    sink = pa.BufferOutputStream()
    pq.write_table(
        sort_table(games.select(["appid", "features"]), "appid"),
        sink,
        compression="zstd",
    )
    return {"shelf": games["tile"][:1], "games": [sink.getvalue().to_pybytes()]}


def _scan_shard(
    asking: pa.Table, shelf: pa.Table, shelves: int, room: int, new: int
) -> dict:
    """Compute each model's hinge loss on this shard, select its working set, and aggregate the fixed dual variables.

    ``asking`` contains both model rows and label rows. Label rows have a non-null ``appid`` and list liked games.
    """
    games = pq.ParquetFile(pa.BufferReader(shelf["games"][0].as_buffer())).read(
        use_threads=False
    )
    is_label = numbers(asking["appid"].is_valid())
    x = SparseRows.of(games["features"])
    appid = combine_chunks(games["appid"])
    models = asking.filter(~is_label)
    labels = asking.select(KEY_COLUMNS).filter(is_label)
    label_idx_by_user = labels.to_pandas().groupby("user_id").indices
    liked_game_idx = index_in(labels["appid"], appid)

    summaries = []
    block_masks = defaultdict(lambda: np.zeros(len(games), bool))
    for chunk in row_chunks(len(models), max(len(games), len(x.names))):
        batch = models[chunk]
        model_idx, support = unnest(batch["support"])
        alphas = np.full((len(batch), len(games) + 1), np.nan)
        alphas[model_idx, index_in(support, appid)] = numbers(unnest(batch["alpha"])[1])
        keys = batch.select([*MODEL_KEY, "block"]).to_pylist()
        for key, scores, alpha in zip(keys, margins(batch, x), alphas[:, :-1]):
            y = np.full(len(games), -1.0)
            y[liked_game_idx[label_idx_by_user.get(key["user_id"], [])]] = 1
            y[numbers(appid) == key["held_out"]] = -1
            working_set = _select_working_set(y, scores, alpha, room, new)
            block_masks[key["block"]][working_set], alpha[working_set] = True, 0
            fixed_alpha = np.nan_to_num(alpha)
            sums = {
                "loss": np.maximum(1 - y * scores, 0).sum(),
                "held_alpha": fixed_alpha.sum(),
                "imbalance": fixed_alpha @ y,
            }
            fixed_weights = (
                to_map_entries(x.names, x.weighted_sum(fixed_alpha * y))
                if fixed_alpha.any()
                else []
            )
            summaries.append(
                key
                | sums
                | {
                    "working": numbers(appid)[working_set],
                    "y": y[working_set],
                    "features": fixed_weights,
                }
            )

    block_idx, game_idx = np.nonzero(list(block_masks.values()))
    working_games = games.take(game_idx)
    columns = {
        name: [summary[name] for summary in summaries] + [None] * len(working_games)
        for name in summaries[0]
    }
    fixed_weight_maps = pa.array(
        columns["features"][: len(summaries)], working_games["features"].type
    )
    tile = np.r_[
        columns.pop("block")[: len(summaries)], np.array(list(block_masks))[block_idx]
    ]
    return columns | {
        "tile": tile,
        "appid": [None] * len(summaries) + working_games["appid"].to_pylist(),
        "features": pa.concat_arrays(
            [fixed_weight_maps, combine_chunks(working_games["features"])]
        ),
    }


def _select_working_set(
    y: np.ndarray, scores: np.ndarray, alpha: np.ndarray, room: int, new: int
) -> np.ndarray:
    """Select up to ``room`` games: positives, support vectors (non-NaN ``alpha``) and the worst margin violators.

    If they exceed the limit, sample at random, deprioritizing games whose dual variable is already at the right bound.
    Always taking the worst violators would oscillate, because they are similar to each other.
    """
    is_active = (y > 0) | ~np.isnan(alpha)
    violators = np.flatnonzero(~is_active & (scores > -1))
    top_violators = violators[
        np.argsort(-scores[violators], kind="stable")[: max(new, (y > 0).sum())]
    ]
    if is_active.sum() + len(top_violators) <= room:
        return np.r_[np.flatnonzero(is_active), top_violators]
    candidates = np.r_[np.flatnonzero(is_active), violators]
    candidate_alpha = np.nan_to_num(alpha)[candidates]
    violation = (1 - y * scores)[candidates]
    is_at_bound = np.where(
        violation > 0, candidate_alpha > 0.99, candidate_alpha < 0.01
    )
    random_keys = np.random.default_rng(zlib.crc32(candidate_alpha.tobytes())).random(
        len(candidates)
    )
    return candidates[np.argsort(random_keys + is_at_bound * np.abs(violation))[:room]]


def _refit_block(models: pa.Table, scanned: pa.Table) -> dict:
    is_game = numbers(scanned["appid"].is_valid())
    games, summaries = sort_table(
        scanned.select(["appid", "features"]).filter(is_game), "appid"
    ), scanned.filter(~is_game)
    models, summaries = sort_table(models.drop_columns("tile"), *MODEL_KEY), sort_table(
        summaries, *MODEL_KEY, "loss"
    )
    n_shards = len(summaries) // len(models)
    fitted = [
        _refit(model, summaries.slice(i * n_shards, n_shards), games)
        for i, model in enumerate(models.to_pylist())
    ]
    return {name: [model[name] for model in fitted] for name in models.column_names}


def _refit(model: dict, summaries: pa.Table, games: pa.Table) -> dict:
    """Mark the model as converged if its duality gap is within tolerance; otherwise optimize its working set."""
    loss, fixed_alpha_sum, imbalance = (
        numbers(summaries[name]).sum() for name in ("loss", "held_alpha", "imbalance")
    )
    if (
        sum(weight**2 for _, weight in model["weights"]) / 2 + loss
        <= (1 + TOLERANCE) * model["bound"]
    ):
        return model | {"settled": True}

    appid, y = (numbers(unnest(summaries[name])[1]) for name in ("working", "y"))
    feature_maps = combine_chunks(games["features"]).take(
        np.searchsorted(numbers(games["appid"]), appid)
    )
    names = (
        pa.concat_arrays(
            [feature_maps.keys, SparseRows.of(summaries["features"]).names]
        )
        .unique()
        .sort()
    )
    x = SparseRows.of(feature_maps, names)
    fixed_weights = SparseRows.of(summaries["features"], names).weighted_sum(
        np.ones(len(summaries))
    )
    weights, intercept, alpha = _solve(x, y, fixed_weights, imbalance)

    dual_weights = fixed_weights + x.weighted_sum(alpha * y)
    bound = fixed_alpha_sum + alpha.sum() - dual_weights @ dual_weights / 2
    # Prune games with negligible alpha to free capacity, but only while the bound is improving, to prevent cycling.
    # Skip pruning while any fixed dual variable is nonzero, because the whole working set balances their contribution.
    can_prune = bound > 1.02 * model["bound"] and not fixed_alpha_sum
    keep_working = (
        (y > 0) | (alpha >= 1e-3 * alpha[y < 0].max(initial=0)) | (not can_prune)
    )
    support = np.array(model["support"], np.int64)
    old_alpha = np.array(model["alpha"])
    keep_fixed = ~np.isin(support, appid) & (old_alpha > 0)
    return model | {
        "support": np.r_[appid[keep_working], support[keep_fixed]],
        "alpha": np.r_[alpha[keep_working], old_alpha[keep_fixed]],
        "weights": to_map_entries(names, weights),
        "intercept": intercept,
        "bound": max(bound, model["bound"]),
    }


def _solve(
    x: SparseRows, y: np.ndarray, fixed_weights: np.ndarray, imbalance: float
) -> tuple[np.ndarray, float, np.ndarray]:
    """Return a working set's weights, intercept and dual variables, given the ``fixed_weights`` from all other games."""
    is_developer = numbers(pc.starts_with(x.names, DEVELOPER_PREFIX))[x.column]
    developer = np.full(x.height, -1)
    developer[x.row[is_developer]] = x.column[is_developer]
    order = np.argsort(developer, kind="stable")
    shared_features = x.only(~is_developer)
    coordinates, to_weights = shared_features.compressed()
    offsets = (
        x.scores(fixed_weights[None])[0] if fixed_weights.any() else np.zeros(x.height)
    )
    shift = np.median(offsets)
    solution = minimise(
        coordinates[order],
        developer[order],
        y[order],
        TOLERANCE / 4,
        offsets[order] - shift,
        imbalance,
    )

    weights = fixed_weights + to_weights(solution.weights)
    weights[np.unique(developer[developer >= 0])] += solution.team_weights
    return weights, solution.intercept - shift, solution.alpha[np.argsort(order)]
