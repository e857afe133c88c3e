"""Plans for library ingestion, holdings and usage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.jobs import holdings as jobs
from playlens.operators import catalog, holdings, libraries, sampling, statistics
from playlens.plans.inputs import Inputs, import_holdings, resolve_work_folder


def validate_library_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return rejected and internally inconsistent library lines, and quarantine the rejected ones."""
    lines_df = Inputs(spark, data_dir).table("library_lines")
    return libraries.find_validation_errors(
        jobs.parse_and_quarantine(
            lines_df, f"{resolve_work_folder(spark, work_dir)}/quarantine"
        )
    )


def load_libraries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Flatten the library lines into a table with one row per user and owned game."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    return jobs.load_libraries(
        inputs.table("library_lines"), f"{folder}/owned_games", f"{folder}/quarantine"
    )


def user_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each crawled user's latest status: public, empty, private or unreachable."""
    return libraries.get_latest_user_status(Inputs(spark, data_dir).records())


def user_libraries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per crawled user with arrays of played games and their minutes."""
    return libraries.get_played_game_lists(Inputs(spark, data_dir).records())


def first_public_users(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """Return the ``n`` public users with the lowest IDs as a reproducible cohort."""
    return libraries.get_first_public_users(Inputs(spark, data_dir).records(), n)


def user_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of public users, their library sizes and their playtime."""
    return statistics.build_usage_report(Inputs(spark, data_dir).records())


def current_playtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest holding for each user and game in the playtime log."""
    holdings_df = Inputs(spark, data_dir).holdings()
    return holdings_df.selectExpr(
        *holdings.KEY_COLUMNS,
        "game_name",
        "minutes",
        "minutes > 0 AS played",
        "versions",
    )


def upsert_playtimes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest crawl into the stored holdings."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    holdings_table = import_holdings(inputs, f"{folder}/holdings")
    return jobs.apply_crawl(
        inputs.table("library_lines"), holdings_table, f"{folder}/quarantine"
    )


def game_mean_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each game's mean minutes per player and per owner."""
    return holdings.compute_game_means(Inputs(spark, data_dir).holdings())


def genre_playtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean minutes per genre across all holdings, including unplayed games."""
    inputs = Inputs(spark, data_dir)
    return statistics.compute_genre_playtime(inputs.holdings(), inputs.games())


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which played games have catalog metadata and which the content models will miss."""
    inputs = Inputs(spark, data_dir)
    return statistics.compute_catalog_coverage(
        inputs.plays(), catalog.flatten_app_records(inputs.table("catalog_records"))
    )


def split_every_nth(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Number all plays in game and user order, and assign every n-th row to the test set."""
    return sampling.split_every_nth(Inputs(spark, data_dir).plays(), n)


def split_random(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Return all plays, each independently assigned to the test set with probability ``test_share``."""
    return sampling.split_random(
        Inputs(spark, data_dir).plays(), test_share=test_share, seed=seed
    )


def sample_users(
    spark: SparkSession, data_dir: str, draws: int = 10_000, seed: int = 0
) -> DataFrame:
    """Sample users uniformly with replacement."""
    return sampling.sample_users(
        Inputs(spark, data_dir).table("playtimes"), draws, seed
    )
