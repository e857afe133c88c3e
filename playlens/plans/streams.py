"""Plans that run the streaming jobs until all available files in the data folder are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playlens.operators.libraries import with_status
from playlens.plans.inputs import Inputs, resolve_work_folder
from playlens.sources.tables import stream_table
from playlens.streaming import crawl, playtimes


def stream_ingest_libraries(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Store each user's first valid library line."""
    folder = f"{resolve_work_folder(spark, work_dir)}/library_stream"
    crawl.ingest_libraries(
        stream_table(spark, data_dir, "library_lines"), folder
    ).awaitTermination()
    libraries_df = with_status(crawl.open_library_store(spark, folder).read())
    return libraries_df.select(
        "user_id", "line_no", "status", "game_count", "n_entries"
    )


def stream_pending_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate the user ID list and enqueue the users not yet marked complete in the ledger."""
    folder = f"{resolve_work_folder(spark, work_dir)}/user_stream"
    ledger_df = Inputs(spark, data_dir).ledger("users")
    crawl.queue_pending_users(
        stream_table(spark, data_dir, "user_id_lines"), ledger_df, folder
    ).awaitTermination()
    return (
        crawl.open_user_queue(spark, folder)
        .read()
        .withColumnRenamed("raw_line", "user_id")
    )


def stream_game_means(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    state_keys: int = 2048,
) -> DataFrame:
    """Incrementally update each game's mean playtime."""
    folder = f"{resolve_work_folder(spark, work_dir)}/playtime_stream"
    entries_df = stream_table(spark, data_dir, "playtimes")
    playtimes.track_game_means(
        entries_df, folder, state_keys=state_keys
    ).awaitTermination()
    return playtimes.read_game_means(spark, folder)


def stream_crawl_outcomes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Count the library crawl's lines by day and outcome."""
    folder = f"{resolve_work_folder(spark, work_dir)}/outcome_stream"
    crawl.count_outcomes(
        stream_table(spark, data_dir, "library_lines"), folder
    ).awaitTermination()
    return crawl.open_daily_outcomes_store(spark, folder).read()
