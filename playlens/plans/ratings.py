"""Plans for implicit ratings, rating levels and rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.operators import ratings
from playlens.operators.holdings import KEY_COLUMNS
from playlens.plans.inputs import Inputs

_LEVEL_SCHEMES = ["ratio_rating", "log_rating"]


def playtime_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each play's minutes by the game's mean, on linear and logarithmic scales."""
    return Inputs(spark, data_dir).ratings()


def rating_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize log ratings into quintiles and deciles."""
    level_specs = {
        "quintile": ("log_rating", ratings.QUINTILES),
        "decile": ("log_rating", ratings.DECILES),
    }
    return ratings.with_quantile_levels(
        Inputs(spark, data_dir).stored_ratings(*KEY_COLUMNS, "log_rating"), level_specs
    )


def equal_width_levels(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Bucketize ``ratio_owned`` ratings into ``n`` equal-width levels."""
    ratings_df = Inputs(spark, data_dir).stored_ratings(*KEY_COLUMNS, "ratio_owned")
    return ratings.with_equal_width_levels(
        ratings_df.withColumnRenamed("ratio_owned", "rating"), n
    )


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum, range and median of each rating scheme."""
    return ratings.summarize_ratings(
        Inputs(spark, data_dir).stored_ratings(*ratings.SCHEMES), list(ratings.SCHEMES)
    )


def rating_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and median log rating per user and per game."""
    log_ratings_df = Inputs(spark, data_dir).stored_ratings(*KEY_COLUMNS, "log_rating")
    user_baselines_df, game_baselines_df = (
        ratings.compute_baselines(
            log_ratings_df, key_column, ["log_rating"]
        ).selectExpr(
            f"'{entity_type}' AS side",
            f"string({key_column}) AS entity_id",
            "n AS n_ratings",
            "mean_log_rating AS mean_rating",
            "median_log_rating AS median_rating",
        )
        for entity_type, key_column in (("user", "user_id"), ("game", "appid"))
    )
    return user_baselines_df.unionByName(game_baselines_df)


def rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact deciles and maximum of the rating schemes used for bucketizing."""
    ratings_df = Inputs(spark, data_dir).stored_ratings(*_LEVEL_SCHEMES)
    return ratings.compute_exact_quantiles(
        ratings_df, _LEVEL_SCHEMES, [*ratings.DECILES, 100]
    )


def rating_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the deciles of :func:`rating_quantiles` with a single-pass quantile sketch."""
    return ratings.compute_approximate_quantiles(
        Inputs(spark, data_dir).ratings(), _LEVEL_SCHEMES, ratings.DECILES
    )
