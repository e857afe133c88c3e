"""Streaming jobs for the library crawl: user queueing, response ingestion and progress metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playlens.operators import ledgers, libraries
from playlens.sources import schemas
from playlens.sources.store import KeyedStore, Store, open_text_store
from playlens.streaming.batches import computed_once, start


def open_library_store(spark: SparkSession, folder: str) -> KeyedStore:
    """Open the library table with compaction disabled, since records change only when an earlier line arrives late."""
    schema = f"user_id STRING, line_no BIGINT, ownedGames {schemas.OWNED_GAMES_TYPE}, raw_line STRING"
    return KeyedStore(
        spark, f"{folder}/libraries", schema, ["user_id"], compact_every=None
    )


def open_quarantine_store(spark: SparkSession, folder: str) -> Store:
    return Store(
        spark, f"{folder}/quarantine", "line_no BIGINT, raw_line STRING, problem STRING"
    )


def ingest_libraries(
    lines_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each user's valid record with the lowest ``line_no``, even if late, and quarantine invalid lines.

    Spark's state store tracks each user's earliest valid line, so a micro-batch never reads earlier output and
    writes only the users whose record changed. Each record retains its full ``raw_line``.
    """
    # Partial aggregation deduplicates frequently retried users before the shuffle. Invalid lines are keyed by line_no.
    # Rows in a micro-batch share a timestamp, so the earliest line is new iff it has its group's latest arrival time.
    keyed_df = libraries.parse_lines(lines_df).selectExpr(
        "if(rejection IS NULL, user_id, NULL) AS user",
        "if(rejection IS NULL, NULL, line_no) AS unsound",
        "struct(line_no, current_timestamp() AS arrived, raw_line) AS line",
    )
    earliest_df = keyed_df.groupBy("user", "unsound").agg(
        F.min("line").alias("line"), F.max("line.arrived").alias("latest")
    )
    changed_df = earliest_df.filter("line.arrived = latest").select(
        "line.line_no", "line.raw_line"
    )

    @computed_once
    def store_batch(batch_df: DataFrame, label: str) -> None:
        open_quarantine_store(batch_df.sparkSession, folder).append(
            libraries.rejected(batch_df), label
        )
        open_library_store(batch_df.sparkSession, folder).upsert(
            libraries.get_valid_records(batch_df, "raw_line"), label
        )

    return start(
        libraries.parse_lines(changed_df), folder, store_batch, trigger_interval
    )


def open_user_queue(spark: SparkSession, folder: str) -> Store:
    return open_text_store(spark, f"{folder}/queue")


def queue_pending_users(
    id_lines_df: DataFrame,
    ledger_df: DataFrame,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Enqueue each user ID on its first occurrence, unless it is already in the ledger."""
    # Unlike dropDuplicates, an aggregation combines the duplicates of a hot key before the shuffle. All rows in a
    # micro-batch share a timestamp, so an ID is new iff its first-seen and last-seen timestamps are equal.
    timestamped_ids_df = ledgers.parse_line_keys(id_lines_df, "user_id").withColumn(
        "seen", F.current_timestamp()
    )
    flagged_ids_df = timestamped_ids_df.groupBy("user_id").agg(
        F.expr("min(seen) = max(seen) AS is_new")
    )

    @computed_once
    def store_batch(batch_df: DataFrame, label: str) -> None:
        pending_df = ledgers.exclude_completed(
            batch_df.filter("is_new").select("user_id"), "user_id", ledger_df
        )
        open_user_queue(batch_df.sparkSession, folder).append(pending_df, label)

    return start(flagged_ids_df, folder, store_batch, trigger_interval)


def open_daily_outcomes_store(spark: SparkSession, folder: str) -> KeyedStore:
    schema = "fetch_day DATE, outcome STRING, n_lines BIGINT, total_games BIGINT"
    return KeyedStore(spark, f"{folder}/outcomes", schema, ["fetch_day", "outcome"])


def count_outcomes(
    lines_df: DataFrame, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Count lines and sum reported game counts per UTC day and outcome.

    No watermark is set: late data is always counted, and state grows by at most five rows per day.
    """
    outcomes_df = libraries.with_status(libraries.parse_lines(lines_df)).selectExpr(
        "date_from_unix_date(int(floor(unix_seconds(fetched_at) / 86400))) AS fetch_day",
        "if(rejection IS NULL, status, 'rejected') AS outcome",
        "if(rejection IS NULL, coalesce(game_count, 0), 0) AS games",
    )
    counts_df = outcomes_df.groupBy("fetch_day", "outcome").agg(
        F.expr("count(*) AS n_lines"), F.expr("sum(games) AS total_games")
    )

    @computed_once
    def store_batch(batch_df: DataFrame, label: str) -> None:
        open_daily_outcomes_store(batch_df.sparkSession, folder).upsert(batch_df, label)

    return start(counts_df, folder, store_batch, trigger_interval)
