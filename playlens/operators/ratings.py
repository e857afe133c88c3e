"""Implicit ratings: a user's playtime normalized by the game's mean playtime."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlens.operators.holdings import compute_game_means, filter_played
from playlens.operators.quantiles import group_centres, percentiles
from playlens.operators.relational import (
    to_fixed_point_sql,
    join_lookup,
    create_literal_table,
)

SCHEMES = {
    "ratio_rating": "(minutes + 1) / (mean_played + 1)",
    "log_rating": "(ln(minutes) + 1) / (ln(mean_played) + 1)",
    "ratio_owned": "(minutes + 1) / (mean_owned + 1)",
    "log_owned": "(ln(minutes) + 1) / (ln(mean_owned) + 1)",
}
QUINTILES = (20, 40, 60, 80)
DECILES = (10, 20, 30, 40, 50, 60, 70, 80, 90)


def compute_playtime_ratings(holdings: DataFrame) -> DataFrame:
    """Return one row per user and played game, with a rating column for each of the ``SCHEMES``."""
    with_means = join_lookup(
        filter_played(holdings), compute_game_means(holdings), "appid"
    )
    return with_means.selectExpr(
        "user_id",
        "appid",
        "minutes",
        *(f"{formula} AS {scheme}" for scheme, formula in SCHEMES.items()),
    )


def bucketize_rating(rating_col: str, thresholds: Sequence[float]) -> Column:
    """Return 1 plus the number of thresholds at or below the rating. Both are rounded so ties share a level."""
    indicators = (
        f"int({to_fixed_point_sql(rating_col, 9)} >= {to_fixed_point_sql(f'{threshold!r}D', 9)})"
        for threshold in thresholds
    )
    return F.expr(" + ".join(["1", *indicators]))


def with_quantile_levels(
    ratings: DataFrame,
    level_specs: dict[str, tuple[str, Sequence[float]]],
    fit_on: DataFrame | None = None,
) -> DataFrame:
    """Add quantile level columns, each specified as ``name: (rating column, boundary percentiles)``.

    The thresholds are exact percentiles of ``fit_on``, which defaults to ``ratings``.
    """
    rating_cols = sorted({column for column, _ in level_specs.values()})
    all_pcts = sorted({pct for _, pcts in level_specs.values() for pct in pcts})
    quantiles = percentiles(
        ratings if fit_on is None else fit_on, rating_cols, all_pcts
    )
    return ratings.withColumns(
        {
            name: bucketize_rating(
                column,
                (
                    [quantiles[column].cuts[pct] for pct in pcts]
                    if column in quantiles
                    else []
                ),
            )
            for name, (column, pcts) in level_specs.items()
        }
    )


def with_equal_width_levels(ratings: DataFrame, n_levels: int = 10) -> DataFrame:
    """Bin ``rating`` into ``n_levels`` equal-width bins, adding the bin ``width`` and a 1-based ``rating_level``."""
    min_rating, width = ratings.selectExpr(
        "coalesce(min(rating), 0D)", f"(max(rating) - min(rating)) / {n_levels}"
    ).first()
    bin_expr = (
        f"floor(round((rating - {min_rating!r}D) / {width!r}D, 9))" if width else "0"
    )
    return ratings.selectExpr(
        "*",
        f"{width or 0.0!r}D AS width",
        f"int(least(1 + {bin_expr}, {n_levels})) AS rating_level",
    )


def summarize_ratings(ratings: DataFrame, schemes: Sequence[str]) -> DataFrame:
    """Compute the count, min, max, range and exact median of each rating column."""
    rows = [
        (
            scheme,
            count,
            cut_points[0],
            cut_points[100],
            cut_points[100] - cut_points[0],
            cut_points[50],
        )
        for scheme, (count, cut_points) in percentiles(
            ratings, schemes, [0, 50, 100]
        ).items()
    ]
    stats_ddl = "n_ratings BIGINT, min_rating DOUBLE, max_rating DOUBLE, rating_range DOUBLE, median_rating DOUBLE"
    return create_literal_table(
        ratings.sparkSession, rows, f"scheme STRING, {stats_ddl}"
    )


def compute_exact_quantiles(
    ratings: DataFrame, schemes: Sequence[str], pcts: Sequence[int]
) -> DataFrame:
    """Compute exact percentiles of each rating column."""
    quantiles = percentiles(ratings, schemes, pcts)
    rows = [
        (scheme, pct, value)
        for scheme, (_, cut_points) in quantiles.items()
        for pct, value in cut_points.items()
    ]
    return create_literal_table(
        ratings.sparkSession, rows, "scheme STRING, pct INT, cut DOUBLE"
    )


def compute_approximate_quantiles(
    ratings: DataFrame,
    schemes: Sequence[str],
    pcts: Sequence[int],
    accuracy: int = 4000,
) -> DataFrame:
    """Approximate percentiles in a single pass, with a relative rank error of at most ``1 / accuracy``."""
    fractions = ", ".join(f"{pct / 100}D" for pct in pcts)
    sketches_sql = ", ".join(
        f"'{scheme}', percentile_approx({scheme}, array({fractions}), {accuracy})"
        for scheme in schemes
    )
    per_scheme = ratings.selectExpr(
        "count(*) AS n_ratings", f"map({sketches_sql}) AS sketches"
    ).selectExpr("n_ratings", "explode(sketches) AS (scheme, cuts)")
    return per_scheme.selectExpr("*", "posexplode(cuts) AS (place, cut)").select(
        "scheme", F.lit(list(pcts))[F.col("place")].alias("pct"), "n_ratings", "cut"
    )


def compute_baselines(
    ratings: DataFrame, group_col: str, schemes: Sequence[str]
) -> DataFrame:
    """Compute ``n``, ``mean_<scheme>`` and ``median_<scheme>`` per ``user_id`` or per ``appid``."""
    return group_centres(
        ratings,
        group_col,
        schemes,
        unique_by="appid" if group_col == "user_id" else "user_id",
    )
