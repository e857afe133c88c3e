"""Leave-one-out evaluation: hold out each of a user's games, refit, and rank it against the unplayed games."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.functions.arrays import (
    top_k_per_row,
    combine_chunks,
    round_half_up,
    join_indices,
    to_matrix,
    numbers,
    index_in,
    row_chunks,
    sort_table,
)
from playlens.functions.draws import assign_shard
from playlens.functions.sparse import SparseRows
from playlens.models import least_squares, svm
from playlens.models.svm import margins
from playlens.operators.holdings import KEY_COLUMNS
from playlens.operators.relational import join_lookup, get_parallelism, top_k
from playlens.operators.tiles import TileGrid, compute_block_count, map_tiles
from playlens.scratch import materialize

FOLDS_PER_BLOCK = 4096
NUMBERS_PER_BLOCK = 4_000_000
# Approximate number of values a task holds in memory per game for a sparse design matrix.
_SPARSE_WIDTH = 256

# Takes a table of games and returns a function that maps a table of folds to a (folds, games) score matrix.
Scorer = Callable[[pa.Table], Callable[[pa.Table], np.ndarray]]


@dataclass(frozen=True)
class _RankingTask:
    """Inputs for ranking games per fold.

    Each row of ``folds`` has a user, a held-out ``appid``, its ``score`` and a model. ``offsets`` holds
    per-user score adjustments.
    """

    folds: DataFrame
    offsets: DataFrame
    games: DataFrame
    scorer: Scorer
    size: int

    def ranks(self) -> DataFrame:
        """Return the ``rank`` of each fold's held-out game."""

        def count_higher_ranked(
            folds: pa.Table, appids: np.ndarray, scores: np.ndarray
        ) -> pa.Table:
            held_out_score, held_out_id = (
                numbers(folds[name])[:, None] for name in ("score", "appid")
            )
            n_higher = (
                (scores > held_out_score)
                | ((scores == held_out_score) & (appids < held_out_id))
            ).sum(axis=1)
            return folds.select([*KEY_COLUMNS, "score"]).append_column(
                "better", [n_higher]
            )

        counts = self._judged(
            count_higher_ranked,
            "user_id STRING, appid BIGINT, score DOUBLE, better BIGINT",
        )
        return counts.groupBy(*KEY_COLUMNS, "score").agg(
            F.expr("sum(better) + 1 AS rank")
        )

    def winners(self, n: int) -> DataFrame:
        """Return each fold's top ``n`` games as ``winner``, ``score`` and ``rank``."""

        def select_top_n(
            folds: pa.Table, appids: np.ndarray, scores: np.ndarray
        ) -> pa.Table:
            fold_idx, game_idx, _ = top_k_per_row(scores, n)
            top_games = (
                folds.select(KEY_COLUMNS)
                .take(fold_idx)
                .append_column("winner", [appids[game_idx]])
            )
            return top_games.append_column("score", [scores[fold_idx, game_idx]])

        candidates = self._judged(
            select_top_n, "user_id STRING, appid BIGINT, winner BIGINT, score DOUBLE"
        )
        return top_k(candidates, KEY_COLUMNS, [F.desc("score"), "winner"], n)

    def _judged(
        self,
        evaluate: Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``evaluate`` to the rounded fold-by-game scores in each tile."""
        parallelism = min(get_parallelism(self.games), self.size // 250_000 + 1)
        n_column_blocks = compute_block_count(
            self.size, NUMBERS_PER_BLOCK, at_least=parallelism
        )
        grid = TileGrid(
            compute_block_count(self.folds.count(), FOLDS_PER_BLOCK), n_column_blocks
        )
        user_blocks = self.folds.select(
            "user_id", assign_shard(grid.rows, *KEY_COLUMNS).alias("block")
        ).distinct()
        tile = grid.tile(F.col("block"), assign_shard(grid.columns, "appid"))
        tiled_offsets = join_lookup(self.offsets, user_blocks, "user_id").select(
            *KEY_COLUMNS, "offset", tile.alias("tile")
        )
        scorer = self.scorer

        def process_tile(left: pa.Table, games: pa.Table) -> dict:
            results = pa.concat_tables(
                evaluate(*chunk) for chunk in _score_folds(left, games, scorer)
            )
            return dict(zip(results.column_names, results.columns))

        left = grid.along_row(self.folds, *KEY_COLUMNS).unionByName(
            tiled_offsets, allowMissingColumns=True
        )
        return map_tiles(
            left,
            grid.along_column(self.games, "appid"),
            grid.size,
            process_tile,
            schema,
        )


def linear_hits(design: DataFrame, labels: DataFrame, k: int = 50) -> DataFrame:
    """Run leave-one-out evaluation for least squares.

    No refit is needed: setting a label to 0 just removes its term from the user's sums.
    """
    return _with_hit_rates(_build_linear_ranking_task(design, labels).ranks(), k)


def linear_misses(
    design: DataFrame, labels: DataFrame, k: int = 50, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` recommendations of each fold whose held-out game ranks outside the top ``k``."""
    task = _build_linear_ranking_task(design, labels)
    misses = materialize(
        task.ranks()
        .filter(f"rank > {k}")
        .selectExpr(*KEY_COLUMNS, "rank AS missed_rank")
    )
    top_games = replace(
        task, folds=task.folds.join(misses, KEY_COLUMNS, "left_semi")
    ).winners(top_n)
    return top_games.join(misses, KEY_COLUMNS).selectExpr(
        "user_id",
        "appid AS missed_appid",
        "missed_rank",
        "rank",
        "winner AS appid",
        "score",
    )


def svm_hits(design: DataFrame, plays: DataFrame, k: int = 50) -> DataFrame:
    """Run leave-one-out evaluation for the support vector classifier, refitting once per ``liked`` play.

    Holding out a user's only liked game leaves no positive examples, so it is a miss with a null score and rank.
    """

    def make_score_fn(games: pa.Table) -> Callable[[pa.Table], np.ndarray]:
        features = SparseRows.of(games["features"])
        return lambda folds: margins(folds, features)

    catalog = svm.Catalog.of(design)
    plays = materialize(plays)
    liked = catalog.liked(plays)
    models = (
        svm.fit_folds(catalog, liked)
        .withColumnRenamed("held_out", "appid")
        .join(catalog.games, "appid")
    )
    score_expr = "aggregate(map_entries(features), intercept, (sum, x) -> sum + x.value * coalesce(weights[x.key], 0D))"
    folds = materialize(
        models.selectExpr(
            *KEY_COLUMNS, f"round({score_expr}, 6) AS score", "weights", "intercept"
        )
    )
    task = _RankingTask(
        folds,
        _exclusion_offsets(plays),
        catalog.games,
        make_score_fn,
        catalog.size * _SPARSE_WIDTH,
    )
    return _with_hit_rates(liked.join(task.ranks(), KEY_COLUMNS, "left"), k)


def _build_linear_ranking_task(design: DataFrame, labels: DataFrame) -> _RankingTask:
    def make_score_fn(games: pa.Table) -> Callable[[pa.Table], np.ndarray]:
        z_chunks = [to_matrix(z) for z in games["z"].chunks if len(z)]
        team = numbers(games["team"])

        def compute_scores(folds: pa.Table) -> np.ndarray:
            held_out_team, team_change = (
                numbers(folds[name])[:, None] for name in ("team", "team_change")
            )
            weights = to_matrix(folds["weights"])
            return (
                np.hstack([weights @ z.T for z in z_chunks])
                + (held_out_team == team) * team_change
            )

        return compute_scores

    model = least_squares.fit(design, labels)
    team_means = materialize(model.team_means().drop("team_size"))
    terms = model.labels.join(model.games.select("appid", "z"), "appid").join(
        model.models, "user_id"
    )
    score_expr = "aggregate(zip_with(weights, z, (a, b) -> a * b), 0D, (sum, term) -> sum + term) + team_mean + team_change"
    folds = (
        terms.join(team_means, ["user_id", "team"])
        .selectExpr(
            "*",
            "zip_with(beta, z, (b, x) -> b - label * x) AS weights",
            "-label / team_size AS team_change",
        )
        .selectExpr(
            *KEY_COLUMNS,
            f"round({score_expr}, 6) AS score",
            "weights",
            "team",
            "team_change",
        )
    )
    offsets = model.games.join(team_means, "team").selectExpr(
        *KEY_COLUMNS, "team_mean AS offset"
    )
    offsets = offsets.unionByName(_exclusion_offsets(model.labels))
    games = model.games.select("appid", "team", "z")
    return _RankingTask(
        materialize(folds), offsets, games, make_score_fn, model.n_games * model.width
    )


def _exclusion_offsets(plays: DataFrame) -> DataFrame:
    return plays.selectExpr(*KEY_COLUMNS, "double('-inf') AS offset")


def _score_folds(
    left: pa.Table, games: pa.Table, scorer: Scorer
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield ``(folds, appids, scores)`` in chunks. ``left`` holds both offset rows and fold rows (null ``offset``).

    ``games`` dominates task memory, so it is scored unsorted and only the scores are reordered by appid.
    """
    left = sort_table(left, "user_id")
    game_order = np.argsort(numbers(games["appid"]), kind="stable")
    appids = combine_chunks(games["appid"]).take(game_order)
    user_idx = numbers(combine_chunks(left["user_id"]).dictionary_encode().indices)
    is_fold = numbers(left["offset"].is_null())
    column_idx = index_in(left["appid"], appids)
    offset_mask = ~is_fold & (column_idx >= 0)
    offset_user = user_idx[offset_mask]
    offset_column = column_idx[offset_mask]
    offsets = numbers(left["offset"])[offset_mask]
    folds = left.filter(is_fold)
    fold_user = user_idx[is_fold]
    score_fn = scorer(games)
    for chunk in row_chunks(len(folds), len(games)):
        scores = score_fn(folds[chunk]).take(game_order, axis=1)
        fold_idx, offset_idx = join_indices(fold_user[chunk], offset_user)
        np.add.at(scores, (fold_idx, offset_column[offset_idx]), offsets[offset_idx])
        yield folds[chunk], numbers(appids), round_half_up(scores)


def _with_hit_rates(ranked: DataFrame, k: int) -> DataFrame:
    results = materialize(
        ranked.selectExpr(
            *KEY_COLUMNS, "score", "rank", f"(rank <= {k}) <=> true AS hit"
        )
    )
    return join_lookup(
        results,
        results.groupBy("user_id").agg(F.expr("avg(int(hit)) AS user_hit_rate")),
        "user_id",
    )
