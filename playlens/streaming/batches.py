"""Helpers for writing micro-batches to stored tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchWriter = Callable[[DataFrame, str], None]


def start(
    stream_df: DataFrame,
    folder: str,
    store_batch: BatchWriter,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``store_batch`` with a label that is stable across replays.

    The checkpoint is stored in ``folder`` alongside the tables to keep them in sync. The query runs every
    ``trigger_interval``, such as ``"1 minute"``; without an interval it processes all available data and stops.
    """
    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", f"{folder}/checkpoint"
    )
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(
        lambda batch_df, batch_id: store_batch(batch_df, f"batch-{batch_id}")
    ).start()


def computed_once(store_batch: BatchWriter) -> BatchWriter:
    """Wrap ``store_batch`` so that each micro-batch is fully evaluated once and cached for repeated reads.

    The state store requires this full evaluation even when a replay skips its committed writes and reads nothing.
    """

    def wrapper(batch_df: DataFrame, label: str) -> None:
        try:
            batch_df.persist().count()
            store_batch(batch_df, label)
        finally:
            batch_df.unpersist()

    return wrapper
