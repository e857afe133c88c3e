"""Elastic-net regression over the whole catalog, for any number of users at once.

Each model minimises ``mean(residual^2) / 2 + strength * (l1_share * sum(|w|) + (1 - l1_share) * sum(w^2) / 2)``.
The objective depends on the catalog only through the features' mean products (the Gram matrix), which are kept sparse.
"""

from __future__ import annotations

import warnings
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import combine_chunks, index_in, sort_table
from playlens.functions.sparse import SparseRows
from playlens.models.moments import INTERCEPT, linear_scores
from playlens.operators.features import with_developer_indicator
from playlens.operators.holdings import KEY_COLUMNS
from playlens.operators.relational import top_k_games
from playlens.operators.tiles import TileGrid, compute_block_count, map_tiles
from playlens.scratch import materialize

NUMBERS_PER_BLOCK = 2_000_000

_FEATURE_ENTRIES_SQL = (
    f"explode(map_concat(features, map('{INTERCEPT}', 1D))) AS (feature, value)"
)
_FEATURE_MAP_SQL = "map_from_entries(collect_list(struct(feature, value))) AS features"


def recommend(
    design: DataFrame,
    labels: DataFrame,
    k: int = 30,
    strength: float = 5.0,
    l1_share: float = 0.5,
) -> DataFrame:
    """Return the top ``k`` unlabelled games for each user with at least one labelled game in ``design``."""
    design = materialize(design)
    labels = materialize(labels)
    weights = materialize(fit(design, labels, strength, l1_share))
    return top_k_games(
        linear_scores(design, weights).join(labels, KEY_COLUMNS, "left_anti"), k
    )


def fit(
    design: DataFrame,
    labels: DataFrame,
    strength: float = 5.0,
    l1_share: float = 0.5,
    max_steps: int = 10_000,
) -> DataFrame:
    """Fit a model per user and return its intercept and non-zero weights as ``(user_id, feature, weight)`` rows.

    A weight can be non-zero only if the product of the feature and label standard deviations exceeds the L1 penalty.
    This screens out any number of rare indicators before the Gram matrix is computed. If the solver does not converge
    within ``max_steps``, it warns and returns the current weights.
    """
    if strength <= 0 or not 0 <= l1_share <= 1:
        raise ValueError("strength must be positive and l1_share between 0 and 1")
    games = with_developer_indicator(design)
    n = max(games.count(), 1)
    matched_labels = labels.join(games, "appid", "left_semi")
    entries = games.selectExpr("appid", _FEATURE_ENTRIES_SQL)
    variance = F.expr(
        f"sum(value * value) / {n} - pow(sum(value) / {n}, 2) AS variance"
    )
    max_label_variance = (
        matched_labels.selectExpr("user_id", "label AS value")
        .groupBy("user_id")
        .agg(variance)
        .agg(F.max("variance"))
    )
    is_candidate = (
        F.col("variance") * max_label_variance.scalar()
        > 0.999 * (strength * l1_share) ** 2
    )
    screened = materialize(
        entries.groupBy("feature")
        .agg(variance)
        .filter(is_candidate | (F.col("feature") == INTERCEPT))
    )
    pruned_design = materialize(
        entries.join(screened, "feature", "left_semi")
        .groupBy("appid")
        .agg(F.expr(_FEATURE_MAP_SQL))
    )

    def compute_mean_products(df: DataFrame, key: str, factor: str) -> DataFrame:
        terms = df.selectExpr(
            key, factor, "explode(features) AS (feature, value)"
        ).groupBy(key, "feature")
        return (
            terms.agg(F.expr(f"sum({factor} * value) / {n} AS value"))
            .groupBy(key)
            .agg(F.expr(_FEATURE_MAP_SQL))
        )

    products = compute_mean_products(
        pruned_design.selectExpr("features", "explode(features) AS (name, own)"),
        "name",
        "own",
    )
    moments = compute_mean_products(
        labels.join(pruned_design, "appid"), "user_id", "label"
    )
    grid = TileGrid(
        compute_block_count(
            matched_labels.select("user_id").distinct().count() * screened.count(),
            NUMBERS_PER_BLOCK,
        ),
        1,
    )
    solve = partial(_solve, strength=strength, l1_share=l1_share, max_steps=max_steps)
    tiled_inputs = grid.along_row(moments, "user_id"), grid.along_column(
        products, "name"
    )
    return map_tiles(
        *tiled_inputs, grid.size, solve, "user_id STRING, feature STRING, weight DOUBLE"
    )


def _solve(
    users: pa.Table,
    products: pa.Table,
    strength: float,
    l1_share: float,
    max_steps: int,
) -> dict:
    """Fit a block of users by accelerated proximal gradient descent with restarts (O'Donoghue and Candes, 2015).

    Coordinate descent would converge slowly when many tags always co-occur.
    """
    products = sort_table(products, "name")
    names = combine_chunks(products["name"])
    (intercept_idx,) = index_in(pa.array([INTERCEPT]), names)
    gram = SparseRows.of(products["features"], names)
    moments = SparseRows.of(users["features"], names).dense()
    means = gram.dense(np.array([intercept_idx]))[:, 0]
    mean_label = moments[:, intercept_idx]
    targets = moments - np.outer(mean_label, means)
    l1 = strength * l1_share
    l2 = strength * (1 - l1_share)
    diagonal = np.maximum(gram.value[gram.row == gram.column] - means**2, 1e-12) + l2

    def apply_hessian(weights: np.ndarray) -> np.ndarray:
        return gram.scores(weights) - np.outer(weights @ means, means) + l2 * weights

    # Precondition with the Hessian diagonal, then scale by the largest eigenvalue, estimated by power iteration.
    eigenvector = np.random.default_rng(0).random((1, len(names))) / np.sqrt(diagonal)
    for _ in range(40):
        eigenvector = apply_hessian(eigenvector) / diagonal
        max_eigenvalue = max(np.sqrt((eigenvector**2 * diagonal).sum()), 1.0)
        eigenvector /= max_eigenvalue
    step = 1 / (1.2 * max_eigenvalue * diagonal)

    weights, lookahead, momentum_steps = (
        np.zeros_like(moments),
        np.zeros_like(moments),
        np.zeros((len(moments), 1)),
    )
    for _ in range(max_steps):
        updated = lookahead + step * (targets - apply_hessian(lookahead))
        previous, weights = weights, np.sign(updated) * np.maximum(
            np.abs(updated) - step * l1, 0
        )
        gradient = (lookahead - weights) / step
        roundoff = 1e-14 * np.outer(np.abs(weights) @ np.abs(means), np.abs(means))
        if (np.abs(gradient) <= 1e-12 * np.sqrt(diagonal) + roundoff).all():
            break
        momentum_steps = (momentum_steps + 1) * (
            (gradient * (weights - previous)).sum(axis=1, keepdims=True) <= 0
        )
        lookahead = weights + momentum_steps / (momentum_steps + 3) * (
            weights - previous
        )
    else:
        warnings.warn(
            f"the elastic net still moved after {max_steps} steps", stacklevel=1
        )

    weights[:, intercept_idx] = mean_label - weights @ means
    user, feature = np.nonzero(
        (weights != 0) | (np.arange(len(names)) == intercept_idx)
    )
    return {
        "user_id": users["user_id"].take(user),
        "feature": names.take(feature),
        "weight": weights[user, feature],
    }
